"""Synthetic key-value events: a random key and a small random value per record.

Each record has a key of 5 to 9 characters drawn from U+0001 to U+D7FE and a
value from 0 to 9. Fields are hashed from (seed, row id), so a replay gives
the same rows and generation is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Character range of generated keys: U+0001 .. U+D7FE (no surrogates).
FIRST_CHAR, LAST_CHAR = 0x0001, 0xD7FE
MIN_KEY_LENGTH, MAX_KEY_LENGTH = 5, 9
VALUE_BOUND = 10


def _uniform(seed: int, id_col: Column, salt: int, bound: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col, F.lit(salt)), F.lit(bound))


def _random_key(seed: int, id_col: Column) -> Column:
    span = MAX_KEY_LENGTH - MIN_KEY_LENGTH + 1
    length = F.lit(MIN_KEY_LENGTH) + _uniform(seed, id_col, -1, span)
    positions = F.sequence(F.lit(1), length.cast("int"))
    units = F.transform(
        positions,
        lambda i: F.lpad(
            F.hex(F.pmod(F.xxhash64(F.lit(seed), id_col, i), F.lit(LAST_CHAR - FIRST_CHAR + 1)) + F.lit(FIRST_CHAR)),
            4,
            "0",
        ),
    )
    return F.decode(F.unhex(F.array_join(units, "")), "UTF-16BE")


def synthetic_events(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` generated records: ``gen_seq``, ``key`` and ``value``."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return ids.select(
        F.col("id").alias("gen_seq"),
        _random_key(seed, F.col("id")).alias("key"),
        _uniform(seed, F.col("id"), -2, VALUE_BOUND).cast("int").alias("value"),
    )


def synthetic_stream(spark: SparkSession, rows_per_second: int = 1, seed: int = 0) -> DataFrame:
    """Generated records as an unbounded stream; ``emitted_at`` is wall-clock metadata."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(
        F.col("value").alias("gen_seq"),
        F.col("timestamp").alias("emitted_at"),
        _random_key(seed, F.col("value")).alias("key"),
        _uniform(seed, F.col("value"), -2, VALUE_BOUND).cast("int").alias("value"),
    )
