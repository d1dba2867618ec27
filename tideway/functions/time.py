"""Event-time expressions: event time, tumbling windows and zoned windows.

Times are epoch milliseconds in BIGINT columns. Every expression here is built
from Spark SQL functions, so it stays inside whole-stage code generation, and
none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for "no timestamp" on a record (Long.MinValue).
NO_TIMESTAMP = -9223372036854775808

_UNIT_MS = {
    "ms": 1,
    "millisecond": 1,
    "milliseconds": 1,
    "s": 1000,
    "second": 1000,
    "seconds": 1000,
    "min": 60_000,
    "minute": 60_000,
    "minutes": 60_000,
    "h": 3_600_000,
    "hour": 3_600_000,
    "hours": 3_600_000,
    "d": 86_400_000,
    "day": 86_400_000,
    "days": 86_400_000,
}

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_ms(length: int, unit: str = "ms") -> int:
    """Length of a duration in milliseconds; ``unit`` is kept separately for zoned windows."""
    try:
        return int(length) * _UNIT_MS[unit.lower()]
    except KeyError as exc:
        raise ValueError(f"unsupported duration unit: {unit!r}") from exc


def is_day_unit(unit: str) -> bool:
    return _UNIT_MS.get(unit.lower()) == 86_400_000


def event_time(ts_ms: str | Column) -> Column:
    """Event time as a TIMESTAMP instant taken from the payload's epoch milliseconds."""
    return F.timestamp_millis(_col(ts_ms))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (truncating sub-millisecond parts)."""
    return F.unix_millis(_col(ts))


def require_timestamp(ts_ms: str | Column) -> Column:
    """The timestamp itself, or a job failure when it is null or the no-timestamp marker.

    The guard lives inside the value so that any use of the column checks it;
    a separate assertion column would be pruned by the optimizer.
    """
    c = _col(ts_ms)
    return F.when(
        c.isNull() | (c == F.lit(NO_TIMESTAMP)),
        F.raise_error(
            F.lit(
                "A record has no timestamp (null or Long.MinValue marker); "
                "event-time windows need one on every record"
            )
        ),
    ).otherwise(c)


def timestamp_guard(ts_ms: str | Column) -> Column:
    """Boolean filter condition that fails the job on a missing timestamp, else true."""
    c = _col(ts_ms)
    return F.when(
        c.isNull() | (c == F.lit(NO_TIMESTAMP)),
        F.raise_error(F.lit("A record has no timestamp (null or Long.MinValue marker)")),
    ).otherwise(F.lit(True))


def window_start(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``: rounded down, also for negative times."""
    c = _col(ts_ms)
    return c - F.pmod(c, F.lit(size_ms).cast("long"))


def window_end(ts_ms: str | Column, size_ms: int) -> Column:
    """Exclusive end of the tumbling window holding ``ts_ms``."""
    return window_start(ts_ms, size_ms) + F.lit(size_ms).cast("long")


def zoned_window_end(start_ms: str | Column, zone: str | Column, length: int, unit: str) -> Column:
    """End of a window that starts at ``start_ms`` and lasts ``length`` ``unit`` in ``zone``.

    For day units the end is the start's local date-time in the zone plus that
    many calendar days, converted back to an instant: a local time in a gap
    moves later by the gap's length, and a local time that occurs twice keeps
    the offset in force at the start when it is one of the two, else takes the
    earlier one. Shorter units are plain durations. All arithmetic is done on
    TIMESTAMP_NTZ values, so the session time zone plays no part.
    """
    start = _col(start_ms)
    if not is_day_unit(unit):
        return start + F.lit(duration_ms(length, unit)).cast("long")
    days = int(length)
    z = _col(zone)
    start_utc_wall = F.timestamp_add("MILLISECOND", start, F.expr(_EPOCH_NTZ))
    local_start = F.convert_timezone(F.lit("UTC"), z, start_utc_wall)
    offset_ms = F.timestamp_diff("MILLISECOND", start_utc_wall, local_start)
    local_end = F.timestamp_add("DAY", F.lit(days), local_start)
    kept = F.timestamp_add("MILLISECOND", -offset_ms, local_end)
    kept_is_valid = F.convert_timezone(F.lit("UTC"), z, kept) == local_end
    resolved = F.convert_timezone(z, F.lit("UTC"), local_end)
    end_wall = F.when(kept_is_valid, kept).otherwise(resolved)
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), end_wall)
