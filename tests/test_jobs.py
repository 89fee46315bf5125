"""Profiling, reconciliation, spec checks, extracts and incremental reads."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fanread import ReadSpec, duckdb_file, read_partitioned, read_query
from fanread.functions.profiling import approx_distinct, heavy_keys, key_counts, top_keys
from fanread.streaming.incremental import incremental_extract, next_watermark, snapshot_extract

from .fixtures import duckdb_database


@pytest.fixture(scope="module")
def duck(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("duck"))
    path = duckdb_database(folder)
    con = duckdb.connect(path)
    con.execute(
        "CREATE TABLE events AS SELECT i AS seq, i % 7 AS k, DATE '2024-01-01' + CAST(i % 40 AS INTEGER) AS day "
        "FROM range(1, 2001) t(i)"
    )
    con.close()
    return duckdb_file(path)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("a"), (F.col("id") % 37).alias("b"))
    got = {r.column_name: r.distinct_estimate for r in approx_distinct(df, ["a", "b"]).collect()}
    assert abs(got["a"] - 5000) / 5000 < 0.05 and abs(got["b"] - 37) / 37 < 0.05


def test_heavy_and_top_keys_match_brute_force(spark):
    keys = ["hot"] * 50 + ["warm"] * 6 + [f"k{i}" for i in range(44)] + [None] * 10
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    counts = key_counts(df, ["k"])
    heavy = {r.k: r.share_estimate for r in heavy_keys(counts, ["k"], 0.05).collect()}
    assert heavy == {"hot": 50 / 110, "warm": 6 / 110, None: 10 / 110}
    top = top_keys(counts, "k", 4).collect()
    assert [(r.position, r.k, r.n_rows) for r in top] == [(1, "hot", 50), (2, None, 10), (3, "warm", 6), (4, "k0", 1)]


SPECS = [
    (1, "t", ["a"], None, None, None, 1, "c"),
    (2, "t", [], None, None, None, 1, "c"),
    (3, "t", None, None, None, None, 1, "c"),
    (4, "t", ["a", " "], None, None, None, 1, "c"),
    (5, "t", ["a", None], None, None, None, 1, "c"),
    (6, "t", ["a"], None, None, None, 0, "c"),
    (7, " ", ["a"], None, None, None, 1, "c"),
    (8, "t", ["a"], "", None, None, 1, "c"),
    (9, "t", ["a"], None, "null", None, 1, None),
    (10, "t", ["a", "a"], None, "null", None, 2**63 - 1, "c"),
]
SPEC_DDL = (
    "spec_id INT, source_name STRING, key_columns ARRAY<STRING>, select_list STRING, where_text STRING, "
    "prefix_sql STRING, set_size BIGINT, connection_name STRING"
)


def test_incremental_and_snapshot_extracts(spark, duck):
    inc = incremental_extract(spark, duck, "events", "day", "day", dt.date(2024, 2, 1), set_size=5)
    assert inc.count() == 2000 * 9 // 40
    assert next_watermark(inc, "day") == dt.date(2024, 2, 9)
    snap = snapshot_extract(spark, duck, "events", "k", "seq", set_size=3)
    assert snap.count() == 2000


def test_snapshot_ignores_rows_appended_after_planning(spark, scratch):
    import sqlite3

    from fanread import sqlite_file

    path = os.path.join(scratch, "feed.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE feed (seq INTEGER, k TEXT, v INTEGER)")
    con.executemany("INSERT INTO feed VALUES (?, ?, ?)", [(i, f"k{i % 5}", i) for i in range(1, 101)])
    con.commit()
    snap = snapshot_extract(
        spark, sqlite_file(path), "feed", "k", "seq", set_size=2,
        schema="seq BIGINT, k STRING, v BIGINT", key_schema="k STRING",
    )
    # Rows written while the extract runs: an old key and a new one.
    con.executemany("INSERT INTO feed VALUES (?, ?, ?)", [(101, "k1", 0), (102, "new", 0)])
    con.commit()
    con.close()
    rows = snap.collect()
    assert len(rows) == 100 and max(r.seq for r in rows) == 100


def test_keep_key_tuples_matches_brute_force(spark):
    from fanread import keep_key_tuples

    rows = [(1, "gl", 1), (2, "GL", 1), (3, "GL ", 1), (4, None, None), (5, "GL", None), (6, "GL", 1)]
    df = spark.createDataFrame(rows, "id INT, book STRING, period INT")
    wanted = [("GL", 1), ("GL", 1), (None, None), ("ZZ", 14)]
    keys = spark.createDataFrame(wanted, "b STRING, p INT")
    got = sorted(r.id for r in keep_key_tuples(df, keys, ["book", "period"]).collect())
    brute = sorted(i for i, b, p in rows if any(b == wb and p == wp for wb, wp in wanted))
    assert got == brute == [2, 4, 6]
