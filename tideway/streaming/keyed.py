"""Keyed stateful stream processors on ``transformWithStateInPandas``.

Every processor keeps named state per composite key in Spark's state store
(RocksDB), so a checkpoint holds it and :mod:`tideway.streaming.state_tables`
can read it back as a table. Processors run with ``timeMode="None"``: event
time plays no part and no row is dropped as late.

Within a micro-batch a key's rows may come in several chunks and in any
order; each processor concatenates them and sorts by the order column before
folding, which gives arrival order as long as micro-batches themselves follow
arrival order (see :mod:`tideway.streaming.landing`). A key's rows of one
micro-batch are held together, so the trigger's size bounds that memory
(``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

KEYS = ["key_name", "key_value"]

RUNNING_STATE = "totals"

RUNNING_OUTPUT = "seq long, timestamp long, key_name string, key_value string, mean_value double"


def _require_state_store(df: DataFrame) -> None:
    """Keyed processors need the RocksDB state store provider; set it when the session has another."""
    from tideway.session import ROCKSDB_PROVIDER

    key = "spark.sql.streaming.stateStore.providerClass"
    if df.sparkSession.conf.get(key, None) != ROCKSDB_PROVIDER:
        df.sparkSession.conf.set(key, ROCKSDB_PROVIDER)


def _ordered(rows: Iterator[pd.DataFrame], order_cols: Sequence[str]) -> pd.DataFrame:
    chunks = [c for c in rows if len(c)]
    if not chunks:
        return pd.DataFrame()
    pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    return pdf.sort_values(list(order_cols), kind="stable", ignore_index=True)


class RunningMeanProcessor(StatefulProcessor):
    """Per key, emits for every row the mean of all the key's values so far.

    State ``totals`` holds the 64-bit sum and the count and never expires.
    An initial state (``sum``, ``count`` per key) seeds keys before their first row.
    """

    def __init__(self, order_cols: Sequence[str] = ("seq",), out_cols: Sequence[str] = ("seq", "timestamp")):
        self.order_cols = list(order_cols)
        self.out_cols = list(out_cols)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState(RUNNING_STATE, "sum long, count long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, self.order_cols)
        if pdf.empty:
            return
        current = self.totals.get() if self.totals.exists() else None
        start_sum, start_count = (int(current[0]), int(current[1])) if current else (0, 0)
        sums = pdf["value"].astype("int64").cumsum().to_numpy() + start_sum
        counts = np.arange(1, len(pdf) + 1, dtype="int64") + start_count
        self.totals.update((int(sums[-1]), int(counts[-1])))
        out = pdf[self.out_cols].copy()
        out["key_name"] = key[0]
        out["key_value"] = key[1]
        out["mean_value"] = sums.astype("float64") / counts.astype("float64")
        yield out[[*self.out_cols, "key_name", "key_value", "mean_value"]]

    def handleInitialState(self, key, initialState, timerValues) -> None:
        seed = initialState.iloc[0]
        self.totals.update((int(seed["sum"]), int(seed["count"])))

    def close(self) -> None:
        pass


def running_mean_stream(
    events: DataFrame,
    seed: DataFrame | None = None,
    key_cols: Sequence[str] = KEYS,
    order_cols: Sequence[str] = ("seq",),
    out_cols: Sequence[str] = ("seq", "timestamp"),
    output_schema: str = RUNNING_OUTPUT,
) -> DataFrame:
    """Running mean per key over a stream, one output row per input row."""
    _require_state_store(events)
    processor = RunningMeanProcessor(order_cols, out_cols)
    grouped = events.groupBy(*key_cols)
    kwargs = {}
    if seed is not None:
        kwargs["initialState"] = seed.select(*key_cols, "sum", "count").groupBy(*key_cols)
    return grouped.transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode="Append", timeMode="None", **kwargs
    )
