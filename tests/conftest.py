"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
# Python workers started by Spark inherit this and import the library from the checkout.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("keyed_events", "topic_messages", "generated_events", "window_partials", "state_export", "source_events")


def data(name: str) -> str:
    """Folder of one copy of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    folder = os.path.join(DATA_DIR, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no test tables in {folder}")
    return folder


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from tideway import session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = (
        SparkSession.builder.master("local[8]")
        .appName("tideway-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    session.configure(spark)
    yield spark
    spark.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    g = sorted(got, key=repr)
    e = sorted(expected, key=repr)
    if g != e:
        only_g = [r for r in g if r not in set(e)][:5]
        only_e = [r for r in e if r not in set(g)][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only in result: {only_g}; only expected: {only_e}"
        )


def assert_matches_sql(df, sql: str, folder: str) -> None:
    expected = [tuple(_norm(x) for x in r) for r in duck(folder).sql(sql).fetchall()]
    assert_same_rows(rows_of(df), expected)
