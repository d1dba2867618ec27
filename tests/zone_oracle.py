"""A brute-force, row-at-a-time zoned window end used only to check the Spark expression."""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from zoneinfo import ZoneInfo

UTC = dt.timezone.utc


@lru_cache(maxsize=None)
def zoned_day_end(start_ms: int, zone: str, days: int = 1) -> int:
    """End of a window starting at ``start_ms`` and lasting ``days`` calendar days in ``zone``.

    A local end time in a gap moves later by the gap's length; one that occurs
    twice keeps the offset in force at the start if it is one of the two,
    else takes the earlier.
    """
    tz = ZoneInfo(zone)
    start = dt.datetime.fromtimestamp(start_ms / 1000, UTC).astimezone(tz)
    offset = start.utcoffset()
    local_end = start.replace(tzinfo=None) + dt.timedelta(days=days)
    candidates = []
    for fold in (0, 1):
        aware = local_end.replace(tzinfo=tz, fold=fold)
        back = aware.astimezone(UTC).astimezone(tz).replace(tzinfo=None)
        if back == local_end:
            candidates.append(aware)
    if candidates:
        kept = [c for c in candidates if c.utcoffset() == offset]
        chosen = kept[0] if kept else min(candidates, key=lambda c: c.astimezone(UTC))
        return int(chosen.astimezone(UTC).timestamp() * 1000)
    # A gap: shift the local time later by the gap's length (offset before the gap applies).
    before = local_end.replace(tzinfo=tz, fold=0)
    return int(before.astimezone(UTC).timestamp() * 1000)
