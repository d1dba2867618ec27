"""Packing of tokenised documents into sequences of a fixed length.

Every partition packs its own pieces best-fit: the longest first, each into
the fullest sequence that still has room. Sequences that are full or nearly
so are final. The others become items themselves; neighbouring partitions put
theirs together and pack again, in a tree, until one partition is left.

Two sequences only fit together if one of them is at most half full, and best
fit leaves at most one such sequence in a partition. So of the fuller ones, no
more of each fill go on than there are sequences to join them with.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tideway.llm.common import saved

# How byte-level BPE cuts a text before it merges bytes; the pattern of its public vocabulary.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTES_PER_ID = 4
# White space that is too long for the pattern above, which looks back over all of it.
LONG_GAP = re.compile(r"\s{100000}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, given its JSON definition.

    The ids are those of the tokenizers library. It encodes the texts that hold
    a special token or a very long run of white space; the same vocabulary in
    tiktoken, which is several times faster, encodes all others.
    """

    def __init__(self, definition: str):
        letters = byte_letters()
        parts = json.loads(definition)
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): k for t, k in parts["model"]["vocab"].items() if t not in special}
        self.plain = tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(definition)
        self.special = sorted(special)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special) or LONG_GAP.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.plain.encode_ordinary(text)


def best_fit(sizes: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence of each size, longest first into the fullest with room, and each sequence's fill.

    Bit r of ``rooms`` says that some sequence has exactly r places left.
    """
    sizes = np.fromiter(sizes, "i8")
    found, fill = [0] * len(sizes), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(fill)
            fill.append(0)
        fill[sequence] += size
        found[item] = sequence
        if room > size:
            by_room[room - size].append(sequence)
            rooms |= 1 << (room - size)
    return found, fill


def _packed(items: list[list[tuple]], sizes: list[int], capacity: int, level: int) -> Iterator[tuple[int, int, list[tuple]]]:
    """Sequences as (id, fill, pieces), where an item is a list of pieces that stay together."""
    found, fill = best_fit(sizes, capacity)
    held: list[list[tuple]] = [[] for _ in fill]
    for item, sequence in zip(items, found):
        held[sequence] += item
    first = (level << 56) + (TaskContext.get().partitionId() << 32)
    yield from zip(range(first, first + len(fill)), fill, held)


def _joinable(packed: DataFrame, capacity: int) -> DataFrame:
    """For each fill of ``packed``, ``upto``: sequences whose ``nth`` is below it may still be joined.

    ``nth`` counts the sequences of equal fill in a partition. All that are at
    most half full go on, and of each other fill at least as many as those.
    """
    half = capacity // 2
    counts = saved(packed.groupBy("fill", "nth").agg(F.count("*").alias("n")), "sequence-fills")
    partners = counts.filter(F.col("fill") <= half).agg(F.sum("n")).first()[0] or 0
    before = F.sum("n").over(Window.partitionBy("fill").orderBy("nth")) - F.col("n")
    open_ = counts.withColumn("before", before).filter((F.col("fill") <= half) | (F.col("before") < partners))
    return saved(open_.groupBy("fill").agg((F.max("nth") + 1).alias("upto")), "joinable-fills")


def pack(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
    nearly_full: float = 0.995,
    fan_in: int = 8,
) -> DataFrame:
    """Places for all documents' tokens in sequences of at most ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, read
    on the driver. A document is its ids and then ``end_id``. One that is
    longer than a sequence is cut: its first piece takes what is over, the
    others fill a sequence each.

    One row per piece: doc_id, piece (from 0), start (of its document's ids),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id, offset (in the sequence, without gaps from 0), and ``ids``
    if asked for. Null and empty texts are the end id alone. Repeated rows are
    packed each by itself. An empty table gives no rows. Other columns are not
    read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    piece = f"struct<doc_id:{id_type},piece:int,start:bigint,length:int,ids_crc32:bigint,ids:binary>"
    schema = f"sequence_id bigint, fill int, nth int, pieces array<{piece}>"
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def record(sequences: Iterable[tuple[int, int, list[tuple]]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        rows, seen = list(sequences), Counter()
        for at in range(0, len(rows), 5000):
            ids, fill, pieces = zip(*rows[at : at + 5000])
            nth = []
            for f in fill:
                nth.append(seen[f])
                seen[f] += 1
            flat = [p for held in pieces for p in held]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*flat), kind)]
            starts = np.cumsum([0, *map(len, pieces)])
            lists = pa.ListArray.from_arrays(pa.array(starts, "int32"), pa.StructArray.from_arrays(columns, fields=list(kind)))
            numbers = [pa.array(ids, "int64"), pa.array(fill, "int32"), pa.array(nth, "int32")]
            yield pa.RecordBatch.from_arrays([*numbers, lists], ["sequence_id", "fill", "nth", "pieces"])

    def fields(of: pa.DataType) -> list[pa.Field]:
        kinds = [of, pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        return [pa.field(n, k) for n, k in zip(names, kinds)]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, items, kind = Encoder(definition.value), [], None
        for batch in batches:
            kind = fields(batch.schema.field(0).type)
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = array("I", [*encoder.encode(body.as_py() or ""), end_id]).tobytes()
                total = len(ids) // BYTES_PER_ID
                start, number = 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    part = ids[start * BYTES_PER_ID : (start + length) * BYTES_PER_ID]
                    items.append([(key, number, start, length, zlib.crc32(part), part if with_ids else None)])
                    start, number = start + length, number + 1
        if items:
            yield from record(_packed(items, [i[0][3] for i in items], capacity, 0), kind)

    def again(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, sizes, kind = [], [], None
            for batch in batches:
                kind = list(batch.schema.field(3).type.value_type)
                sizes += batch.column(1).to_pylist()
                items += [[tuple(p.values()) for p in held] for held in batch.column(3).to_pylist()]
            if items:
                yield from record(_packed(items, sizes, capacity, level), kind)

        return run

    open_ = F.col("fill") < int(nearly_full * capacity)
    packed = saved(rows.mapInArrow(tokenise, schema), "sequences")
    groups = packed.select(F.max(F.shiftright("sequence_id", 32))).first()[0] or 0
    levels, level = [], 0
    while groups > 0:
        level, groups = level + 1, groups // fan_in
        upto = F.broadcast(_joinable(packed.filter(open_), capacity))
        marked = packed.join(upto, "fill", "left").withColumn("goes_on", F.coalesce(F.col("nth") < F.col("upto"), F.lit(False)))
        levels.append(marked.filter(~F.col("goes_on")).select(packed.columns))
        group = F.shiftright("sequence_id", 32).bitwiseAND((1 << 24) - 1)
        ready = marked.filter("goes_on").select(packed.columns).repartitionById(groups + 1, F.floor(group / fan_in).cast("int"))
        packed = saved(ready.mapInArrow(again(level), schema), "sequences")
    levels.append(packed)
    whole = levels[0]
    for more in levels[1:]:
        whole = whole.unionByName(more)

    before = lambda k: F.aggregate(F.slice("pieces", 1, k), F.lit(0), lambda sum_, p: sum_ + p["length"])
    return (
        whole.select("sequence_id", F.posexplode(F.transform("pieces", lambda p, k: F.struct(p.alias("p"), before(k).alias("offset")))).alias("k", "x"))
        .select(*(f"x.p.{n}" for n in names if n != "ids" or with_ids), "sequence_id", F.col("x.offset").cast("long").alias("offset"))
        .withColumn("length", F.col("length").cast("long"))
    )
