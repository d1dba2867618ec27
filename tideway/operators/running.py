"""Per-key running mean over a table in arrival order.

For each row, the mean of its key's values up to and including it in arrival
order. Late rows, redeliveries and rows without a real event time all count;
event time plays no part. Sums are 64-bit, never wrapped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tideway.functions import records
from tideway.operators.ordering import running_totals

KEYS = list(records.KEY_COLUMNS)


def running_mean(
    events: DataFrame,
    key_cols: Sequence[str] = KEYS,
    order_cols: str | Sequence[str] = "seq",
    value_col: str = "value",
    keep_cols: Sequence[str] = ("seq", "timestamp"),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Running mean per key in arrival order.

    ``seed`` optionally gives each key an initial ``sum`` and ``count`` (for
    example, state exported by an earlier job); keys without a seed row start
    at zero. Output: ``keep_cols``, the key columns and ``mean_value``.
    """
    totals = running_totals(events, key_cols, order_cols, value_col, initial=seed)
    return totals.select(
        *keep_cols, *key_cols, records.mean("running_sum", "running_count").alias("mean_value")
    )
