"""User functions run per key over a stream, with value, list and map state.

A micro-batch deals its events and the saved states by key and sorts them, so
that a task runs the function over one key after another. A key's events are
passed on one by one and only the state of the current key is held, so a key
with very many events needs little memory; it is still one task, as its
function folds its events in order.

A batch saves the whole state of the keys that it touched, beside the rows
that the function returned; every ``MERGE_EVERY`` batches save all keys. What a
batch writes depends only on the states before it and on its own events, so one
that runs again after a failure overwrites its folder and changes nothing.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.streaming import versioned

MERGE_EVERY = 20
RESULTS = "results"
SAVED, SAVED_BATCH = "_saved", "_saved_batch"
# Rows, or entries of lists and maps, that a task sends on together.
CHUNK = 20_000


def _values(column: pa.Array) -> list:
    """The Python values of a column; the shorter way is many times faster."""
    kinds = (pa.types.is_integer, pa.types.is_floating, pa.types.is_string)
    if column.null_count == 0 and any(kind(column.type) for kind in kinds):
        return column.to_numpy(zero_copy_only=False).tolist()
    return [None] * len(column) if column.null_count == len(column) else column.to_pylist()


def _tuples(structs: pa.StructArray) -> Iterator[tuple]:
    return zip(*map(_values, structs.flatten()))


class ListState:
    """The list of one key: append to it, iterate over it or clear it. Long lists are held as Arrow arrays."""

    def __init__(self, entry: pa.DataType):
        self.entry = entry
        self.clear()

    def clear(self) -> None:
        self.packed, self.last = [], []

    def append(self, entry: tuple) -> None:
        self.last.append(entry)
        if len(self.last) == CHUNK:
            self.packed.append(pa.array(self.last, self.entry))
            self.last = []

    def __iter__(self) -> Iterator[tuple]:
        return chain(chain.from_iterable(map(_tuples, self.packed)), self.last)

    def __len__(self) -> int:
        return sum(map(len, self.packed)) + len(self.last)


class KeyedState:
    """The state of one key: ``value`` (a tuple or None), ``list`` (:class:`ListState`) and ``map`` (a dict of tuples)."""

    __slots__ = ("value", "list", "map", "batch")

    def __init__(self, entry: pa.DataType):
        self.value, self.list, self.map, self.batch = None, ListState(entry), {}, None

    def load(self, batch: int, saved: pa.StructScalar) -> None:
        """Add one saved part; the parts of a later batch replace those of earlier ones."""
        if batch != self.batch:
            self.value, self.map, self.batch = None, {}, batch
            self.list.clear()
        if saved["value"].is_valid:
            self.value = tuple(saved["value"].as_py().values())
        for entry in _tuples(saved["list"].values):
            self.list.append(entry)
        entries = saved["map"].values
        self.map.update(zip(_tuples(entries.field("key")), _tuples(entries.field("value"))))


def _schema(keys: Sequence[T.StructField], output: str, value: str, entry: str, map_key: str, map_value: str) -> T.StructType:
    """Rows of a batch's results: either an output row or a part of a key's state."""
    pair = T.StructType().add("key", T.StructType.fromDDL(map_key)).add("value", T.StructType.fromDDL(map_value))
    saved = T.StructType([*keys, T.StructField("part", T.IntegerType()), T.StructField("value", T.StructType.fromDDL(value))])
    saved = saved.add("list", T.ArrayType(T.StructType.fromDDL(entry))).add("map", T.ArrayType(pair))
    return T.StructType().add("output", T.StructType.fromDDL(output)).add("saved", saved)


def _task(fn: Callable, columns: Sequence[str], n_keys: int, results: pa.Schema, all_keys: bool) -> Callable:
    """Runs ``fn`` over sorted rows: the key, the other event columns, then the batch and content of a saved state."""
    output, saved = results.field("output").type, results.field("saved").type
    event = namedtuple("Event", columns, rename=True)
    entry = saved.field("list").type.value_type

    def outputs(rows: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(rows, output), pa.nulls(len(rows), saved)], schema=results)

    def states(rows: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([pa.nulls(len(rows), output), rows], schema=results)

    def packed(key: tuple, part: int, entries: pa.Array) -> pa.Array:
        row = pa.array([(*key, part, None, [], [])], saved)
        lists = pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries)
        return pa.StructArray.from_arrays([lists if f.name == "list" else row.field(f.name) for f in saved], fields=list(saved))

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            old = batch.column(len(columns) + 1)
            parts = [None] * len(old) if old.null_count == len(old) else [s if s.is_valid else None for s in old]
            yield from zip(*map(_values, batch.columns[:-1]), parts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, kept, size = [], [], 0
        for key, rows in groupby(rows_of(batches), key=lambda row: row[:n_keys]):
            state, first = KeyedState(entry), next(rows)
            while first is not None and first[-1] is not None:
                state.load(first[-2], first[-1])
                first = next(rows, None)
            if first is not None:
                for row in fn(key, (event._make(r[:-2]) for r in chain([first], rows)), state) or ():
                    made.append(row)
                    if len(made) == CHUNK:
                        yield outputs(made)
                        made = []
            elif not all_keys:
                continue
            for part, entries in enumerate(state.list.packed):
                yield states(packed(key, part, entries))
            kept.append((*key, len(state.list.packed), state.value, state.list.last, list(state.map.items())))
            size += 1 + len(state.list.last) + len(state.map)
            if size >= CHUNK:
                yield states(pa.array(kept, saved))
                kept, size = [], 0
        yield outputs(made)
        yield states(pa.array(kept, saved))

    return run


class KeyedFunctionJob:
    """Runs ``fn(key, events, state)`` for each key that a micro-batch touches and writes the rows that it returns.

    ``events`` are the key's events of the batch in arrival order, as named
    tuples; ``state`` is its :class:`KeyedState`. The function returns or yields
    any number of tuples in the order of ``output_schema``.
    """

    def __init__(
        self,
        fn: Callable[[tuple, Iterator[tuple], KeyedState], Iterable[tuple] | None],
        output_schema: str,
        checkpoint: str,
        output: str,
        key_cols: Sequence[str],
        value_schema: str = "v long",
        list_schema: str = "seq long, value int",
        map_key_schema: str = "k int",
        map_value_schema: str = "v long",
        order_cols: Sequence[str] = ("seq",),
    ):
        self.fn = fn
        self.schemas = (output_schema, value_schema, list_schema, map_key_schema, map_value_schema)
        self.root = f"{checkpoint.rstrip('/')}/keyed_state"
        self.output = output
        self.keys = list(key_cols)
        self.order_cols = list(order_cols)

    def _saved(self, spark: SparkSession, schema: T.StructType, batch_id: int) -> DataFrame:
        """What batches before ``batch_id`` saved, from the last that saved all keys on."""
        full = T.StructType([*schema.fields, T.StructField(versioned.BATCH_ID, T.LongType())])
        paths = [versioned.version_path(self.root, RESULTS, b) for b in range(max(0, batch_id - batch_id % MERGE_EVERY - 1), batch_id)]
        if not paths:
            return spark.createDataFrame([], full).select("saved", versioned.BATCH_ID)
        rows = spark.read.schema(full).option("basePath", f"{self.root}/{RESULTS}").parquet(*paths)
        return rows.filter("saved IS NOT NULL").select("saved", versioned.BATCH_ID)

    def states(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state of every key after ``batch_id``: key, ``value``, ``list`` and ``map``; a long list has several parts."""
        schema = spark.read.parquet(versioned.version_path(self.root, RESULTS, batch_id)).schema
        rows = self._saved(spark, schema, batch_id + 1).select("saved.*", versioned.BATCH_ID)
        newest = rows.groupBy(*self.keys).agg(F.max(versioned.BATCH_ID).alias(versioned.BATCH_ID))
        return rows.join(newest, [*self.keys, versioned.BATCH_ID]).drop(versioned.BATCH_ID)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batches for Python are cut by rows alone: their bytes would be added up again for every row, over all nested columns.
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))
        others = [c for c in batch.columns if c not in self.keys]
        schema = _schema([batch.schema[k] for k in self.keys], *self.schemas)
        arrow = spark.createDataFrame([], schema).toArrow().schema
        saved = self._saved(spark, schema, batch_id).select(
            *[F.col(f"saved.{k}").alias(k) for k in self.keys], F.col(versioned.BATCH_ID).alias(SAVED_BATCH), F.col("saved").alias(SAVED)
        )
        rows = (
            batch.unionByName(saved, allowMissingColumns=True)
            .select(*self.keys, *others, SAVED_BATCH, SAVED)
            .repartition(*self.keys)
            .sortWithinPartitions(*self.keys, F.asc_nulls_last(SAVED_BATCH), f"{SAVED}.part", *self.order_cols)
        )
        task = _task(self.fn, [*self.keys, *others], len(self.keys), arrow, (batch_id + 1) % MERGE_EVERY == 0)
        versioned.write_version(rows.mapInArrow(task, schema), self.root, RESULTS, batch_id)
        written = versioned.read_version(spark, self.root, RESULTS, batch_id, schema)
        made = written.filter("output IS NOT NULL").select("output.*")
        made.write.mode("overwrite").parquet(versioned.batch_path(self.output, batch_id))
