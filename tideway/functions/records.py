"""Record-level expressions: composite keys, means and record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_COLUMNS = ("key_name", "key_value")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty_key(key_name: str | Column = "key_name", key_value: str | Column = "key_value") -> Column:
    """True for the empty composite key ``("", "")``."""
    return (_col(key_name) == F.lit("")) & (_col(key_value) == F.lit(""))


def mean(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as a double; null when the count is 0."""
    c = _col(count)
    return F.when(c == 0, F.lit(None).cast("double")).otherwise(
        _col(total).cast("double") / c.cast("double")
    )


def key_value_text(key_name: str | Column = "key_name", key_value: str | Column = "key_value") -> Column:
    """Text of a key record: ``KeyValue(<name>,<value>)``, strings inserted as they are."""
    return F.concat(F.lit("KeyValue("), _col(key_name), F.lit(","), _col(key_value), F.lit(")"))


def event_text(
    timestamp: str | Column = "timestamp",
    key_name: str | Column = "key_name",
    key_value: str | Column = "key_value",
    value: str | Column = "value",
) -> Column:
    """Text of a timestamped event, the default line of the logging sink.

    ``GenericKeyValue(<timestamp>,KeyValue(<name>,<value>),<value>)`` with
    integers in plain decimal and strings inserted unescaped.
    """
    return F.concat(
        F.lit("GenericKeyValue("),
        _col(timestamp).cast("string"),
        F.lit(","),
        key_value_text(key_name, key_value),
        F.lit(","),
        _col(value).cast("string"),
        F.lit(")"),
    )


def generated_text(key: str | Column = "key", value: str | Column = "value") -> Column:
    """Text of an untimed generator record: ``KeyValue(<key>,<value>)``."""
    return F.concat(F.lit("KeyValue("), _col(key), F.lit(","), _col(value).cast("string"), F.lit(")"))
