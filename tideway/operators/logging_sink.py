"""Record logging: levelled line sinks, pass-through taps and a drain.

Lines are built with Spark SQL string functions on the JVM and written by the
executors that hold the rows, through Python's ``logging`` in an Arrow-batched
``mapInArrow`` pass; nothing is gathered to the driver. Records are logged
under the ``tideway.records`` logger. Its level on the driver decides which
records are logged. In worker processes that have no handler for it, lines go
to standard error, which Spark keeps as the executor's log;
:func:`write_lines` keeps lines as text files in a folder instead.

Level names are error, warn, info, debug and trace, in any case. An unknown name warns once, on the driver, and logs at info.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_LOGGER = "tideway.records"
TRACE = 5
LEVELS = {"error": logging.ERROR, "warn": logging.WARNING, "info": logging.INFO, "debug": logging.DEBUG, "trace": TRACE}

_log = logging.getLogger("tideway")
_log.addHandler(logging.NullHandler())
logging.addLevelName(TRACE, "TRACE")


def resolve_level(name: str) -> str:
    """Lower-case level name; an unknown one warns once and becomes ``info``."""
    level = (name or "").lower()
    if level in LEVELS:
        return level
    _log.warning("No log level is called %r; lines go to info", name)
    return "info"


def _known(name: str) -> str:
    level = (name or "").lower()
    return level if level in LEVELS else "info"


def _record_logger(number: int) -> logging.Logger:
    """The record logger of a worker process, with a target and open to level ``number``."""
    logger = logging.getLogger(RECORD_LOGGER)
    targets = [*logger.handlers, *logging.getLogger("tideway").handlers, *logging.getLogger().handlers]
    if all(isinstance(h, logging.NullHandler) for h in targets):
        logger.addHandler(logging.StreamHandler(sys.stderr))
    if not logger.isEnabledFor(number):
        logger.setLevel(number)
    return logger


def _log_all(logger: logging.Logger, number: int, lines: list) -> None:
    """Log every line.

    A plain stream gets them as one record, which gives the same text without a
    write and a flush for each line; any other target gets one record a line.
    """
    targets = [*logger.handlers, *logging.getLogger("tideway").handlers, *logging.getLogger().handlers]
    targets = [h for h in targets if not isinstance(h, logging.NullHandler)]
    plain = all(type(h) is logging.StreamHandler and h.formatter is None and not h.filters for h in targets)
    if plain and lines and not logger.filters:
        lines = ["\n".join(map(str, lines))]
    for line in lines:
        logger.log(number, line)


def _lines(column) -> list:
    """The texts of an Arrow column, null as None; ``to_pylist`` makes them one by one and takes many times longer."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _logging_pass(level: str, line_col: str):
    number = LEVELS[level]

    def log_batches(batches):
        logger = _record_logger(number)
        for batch in batches:
            _log_all(logger, number, _lines(batch.column(line_col)))
            yield batch

    return log_batches


def records_enabled(level: str) -> bool:
    """Whether the application has enabled the record logger for ``level``.

    Applications configure logging on the driver; taps follow that decision,
    so a level nobody listens to costs no pass over the data.
    """
    return logging.getLogger(RECORD_LOGGER).isEnabledFor(LEVELS[_known(level)])


def log_column(
    df: DataFrame, line_col: str, level: str, enabled: bool | None = None
) -> DataFrame:
    """Log ``line_col`` of every row at ``level`` on the executors and pass the rows on unchanged.

    ``enabled`` forces (True) or skips (False) the logging pass; by default it
    follows :func:`records_enabled`.
    """
    resolved = _known(level)
    if enabled is None:
        enabled = records_enabled(resolved)
    if not enabled:
        return df
    return df.mapInArrow(_logging_pass(resolved, line_col), df.schema)


def tap(
    df: DataFrame, line: Column, level: str = "debug", enabled: bool | None = None
) -> DataFrame:
    """Log one line per row and pass the frame on with its columns, types and values unchanged.

    On a stream, apply the tap before ``withWatermark``: the Python pass keeps
    the rows but not the watermark metadata of its input.
    """
    resolved = _known(level)
    if enabled is None:
        enabled = records_enabled(resolved)
    if not enabled:
        return df
    tapped = log_column(df.withColumn("_tap_line", line), "_tap_line", resolved, True)
    return tapped.drop("_tap_line")


def _logging_drain(level: str):
    number = LEVELS[level]

    def log_and_drop(batches):
        logger = _record_logger(number)
        for batch in batches:
            _log_all(logger, number, _lines(batch.column(0)))
        return iter(())

    return log_and_drop


def log_rows(df: DataFrame, line: Column, level: str, enabled: bool | None = None) -> None:
    """Log one line per row of ``df`` at ``level`` on the executors (an action; no rows come back).

    Only the line text is sent to Python, one way. Use it on data that is
    cheap to read again, such as output a job has just written.
    """
    resolved = _known(level)
    if enabled is None:
        enabled = records_enabled(resolved)
    if not enabled:
        return
    lines = df.select(line.alias("_line"))
    lines.mapInArrow(_logging_drain(resolved), lines.schema).write.format("noop").mode(
        "overwrite"
    ).save()


def log_lines(
    df: DataFrame,
    line: Column,
    level: str = "error",
    keep_cols: tuple[str, ...] = ("seq",),
    enabled: bool | None = True,
) -> DataFrame:
    """The logging sink as a table: ``keep_cols``, ``level`` and ``line`` per row, each line logged."""
    resolved = resolve_level(level)
    lines = df.select(*keep_cols, F.lit(resolved).alias("level"), line.alias("line"))
    return log_column(lines, "line", resolved, enabled)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row into ``path`` (a folder of text files, one per task)."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def drain(df: DataFrame) -> None:
    """Evaluate a frame fully and discard its rows."""
    df.write.format("noop").mode("overwrite").save()
