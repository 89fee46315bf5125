"""Reads by ranges and by counted rows, selects for single keys, loosely compared text and sharded tables. All rows are made up."""

import random
import sqlite3
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from fanread import (
    count_keys, discover_keys, duckdb_file, read_keys, read_partitioned, read_shards,
)
from fanread.plans.spec import ReadSpec
from fanread.sources import equality
from fanread.sources.connections import ConnectionFactory, DuckDBFile
from fanread.sources.dbapi_reader import fetch_batches
from fanread.sources.dialects import Dialect, SQLiteDialect

from .fixtures import duckdb_database


@pytest.fixture(scope="module")
def db(tmp_path_factory):
    return duckdb_file(duckdb_database(str(tmp_path_factory.mktemp("duck"))))


class Loose:
    """A SQLite file in which texts that differ in case or trailing spaces are equal."""

    def __init__(self, path):
        self.path = path

    def __call__(self):
        conn = sqlite3.connect(self.path)
        fold = lambda t: t.rstrip(" ").lower()
        conn.create_collation("LOOSE", lambda a, b: (fold(a) > fold(b)) - (fold(a) < fold(b)))
        return conn


@pytest.fixture(scope="module")
def loose(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("loose") / "t.sqlite")
    conn = Loose(path)()
    conn.execute("CREATE TABLE t (id INTEGER, k TEXT COLLATE LOOSE)")
    conn.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(["ab", "AB", "ab  ", "Ab", "b", "B ", None, "", " ", "ä", "Ä", "a b"] * 5)))
    conn.commit()
    conn.close()
    return ConnectionFactory(Loose(path), SQLiteDialect())


@pytest.mark.parametrize("options", [{}, {"discovery_split": ("id", 7)}, {"discovery_split": ("id", 7), "split_rows": ("id", 4)}])
def test_no_spelling_is_lost_or_read_twice(spark, loose, options):
    rows = read_partitioned(spark, loose, "t", "k", batch_column="b", **options).collect()
    assert sorted(r["id"] for r in rows) == list(range(60))
    labels = {}
    for r in rows:
        # SQLite's lower() here is Python's, so both spellings of the umlaut are equal too.
        labels.setdefault(None if r["k"] is None else r["k"].rstrip(" ").lower(), set()).add(r["b"])
    assert len(labels) == 6 and all(len(b) == 1 for b in labels.values()) and len(set.union(*labels.values())) == 6


def test_few_alike_keys_are_merged_by_several_statements(spark, loose, monkeypatch):
    asked = []

    def fetch(batches, *args, **options):
        asked.append(batches.n_batches)
        return fetch_batches(batches, *args, **options)

    monkeypatch.setattr(equality, "fetch_batches", fetch)
    keys = spark.createDataFrame([("ab",), ("AB",), ("b",), ("B ",), ("a b",)], "k STRING")
    merged = equality.merge_equal_keys(keys, loose, ReadSpec.of("t", "k"))
    assert sorted(r["k"].rstrip(" ").lower() for r in merged.collect()) == ["a b", "ab", "b"]
    assert asked[0] > 1


def test_keys_are_merged_by_the_database(spark, loose, db):
    assert discover_keys(spark, loose, "t", "k", split=("id", 5)).count() == 6
    counts = count_keys(spark, loose, "t", "k", split=("id", 5)).collect()
    assert sorted(r["n_rows"] for r in counts) == [5, 5, 10, 10, 10, 20]
    wanted = spark.createDataFrame([("AB",), ("ab ",), ("none",)], "k string")
    assert read_keys(spark, loose, "t", "k", wanted).count() == 20
    # A database that compares exactly keeps the spellings apart.
    assert discover_keys(spark, db, "awkward_strings", "k", split=("id", 5)).count() == 13


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_distinct_and_windows_see_one_key(spark, db, size):
    read = lambda select: read_partitioned(spark, db, "partitions", "group_a", set_size=size, select=select).collect()
    assert Counter(r[0] for r in read("DISTINCT group_b")) == {0: 4, 1: 4, 2: 4}
    assert Counter(r[0] for r in read("CAST(row_number() OVER (ORDER BY id) AS INT) AS n")) == {n: 4 for n in range(1, 6)}


def test_many_composite_keys_in_one_statement(spark, tmp_path):
    path = str(tmp_path / "many.sqlite")
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE t (a INTEGER, b TEXT)")
    rows = [(i % 50 if i % 7 else None, str(i)) for i in range(2500)]
    conn.executemany("INSERT INTO t VALUES (?, ?)", rows)
    conn.commit()
    conn.close()
    factory = ConnectionFactory(lambda: sqlite3.connect(path), SQLiteDialect())
    assert sorted(map(str, read_partitioned(spark, factory, "t", ["a", "b"], set_size=2000).collect())) == sorted(f"Row(a={a}, b={b!r})" for a, b in rows)


def test_statements_have_about_the_same_size(spark, tmp_path):
    path = str(tmp_path / "hot.duckdb")
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE t AS SELECT i AS id, CASE WHEN i < 5000 THEN 0 WHEN i < 9000 THEN 1 + i % 10 ELSE 100 + i % 250 END AS k FROM range(10000) r(i)")
    df = read_partitioned(spark, duckdb_file(path), "t", "k", split_rows=("id", 500), batch_column="b")
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert df.rdd.getNumPartitions() == 20 and len(sizes) == 20 and sum(sizes) == 10_000 and max(sizes) <= 1000
    assert df.select("id").distinct().count() == 10_000 and df.select("k", "b").distinct().count() == 261
    with pytest.raises(ValueError):
        read_partitioned(spark, duckdb_file(path), "t", "k", select="DISTINCT id", split_rows=("id", 500))


def test_the_number_of_statements_does_not_grow_with_the_rows(spark, tmp_path):
    path = str(tmp_path / "large.duckdb")
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE t AS SELECT i AS id, i % 2 AS k FROM range(20000) r(i)")
    df = read_partitioned(spark, duckdb_file(path), "t", "k", split_rows=("id", 10))
    assert df.rdd.getNumPartitions() <= 8 * spark.sparkContext.defaultParallelism
    assert df.count() == df.select("id").distinct().count() == 20_000


def test_database_buffers_are_bounded(tmp_path):
    paths = [str(tmp_path / name) for name in ("a.duckdb", "b.duckdb")]
    for path in paths:
        duckdb.connect(path).close()
    limit = lambda conn: conn.execute("SELECT current_setting('memory_limit')").fetchone()[0]
    first, second = duckdb_file(paths[0]).connect(), duckdb_file(paths[1], memory="100MB").connect()
    assert limit(first) == "366.2 MiB" and limit(second) == "95.3 MiB"
    assert [path for path, *_ in DuckDBFile._instances] == paths[1:]
    # The first one can be opened again while it is still in use.
    assert limit(duckdb_file(paths[0]).connect()) == limit(first)


def test_composite_keys_are_found_by_their_first_column():
    sql, values = Dialect().bound_predicate(["a", "b"], [(a, i) for a in ("x", None) for i in range(500)])
    assert sql.startswith("(a IN (?) OR a IS NULL) AND ") and len(values) == sql.count("?") == 1002
    assert Dialect().from_key(["a", "b"], [1, 2])[0].startswith("(a >= ? AND ")
    assert Dialect().before_key(["a", "b"], [1, 2])[0].startswith("((a IS NULL OR a <= ?) AND ")


def test_key_ranges_match_the_order_of_the_keys():
    rng = random.Random(51)
    conn = sqlite3.connect(":memory:")
    conn.execute("CREATE TABLE t (a INTEGER, b TEXT, c INTEGER)")
    rows = [tuple(rng.choice([None, *values]) for values in ((1, 2, 3), "xY", (1, 2))) for _ in range(200)]
    conn.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
    for bound in set(rows):
        for (sql, values), keep in (
            (Dialect().from_key("abc", bound), lambda r: not is_before(r, bound)),
            (Dialect().before_key("abc", bound), lambda r: is_before(r, bound)),
            (Dialect().before_key("abc", bound, included=True), lambda r: is_before(r, bound) or r == bound),
        ):
            assert Counter(conn.execute(f"SELECT * FROM t WHERE {sql}", values)) == Counter(r for r in rows if keep(r)), bound


def is_before(a, b) -> bool:
    """Whether the tuple ``a`` comes before ``b``, with None first."""
    x, y = next(((x, y) for x, y in zip(a, b) if x != y), (0, 0))
    return x is None or (y is not None and x < y)


def test_shards_take_types_from_the_databases(spark, tmp_path):
    shards = {}
    for number, rows in enumerate([[], [(1, "a?", None), (2, None, 2.5)], [(3, "%s", None)]]):
        path = str(tmp_path / f"{number}.sqlite")
        conn = sqlite3.connect(path)
        conn.execute("CREATE TABLE t (id INTEGER, k TEXT, v REAL)")
        conn.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
        conn.commit()
        conn.close()
        shards[number] = ConnectionFactory(lambda path=path: sqlite3.connect(path), SQLiteDialect(), "named" if number == 2 else "qmark")
    df = read_shards(spark, shards, "t", "k", set_size=5)
    assert df.dtypes == [("id", "bigint"), ("k", "string"), ("v", "double"), ("shard", "int")]
    assert sorted(map(tuple, df.collect()), key=str) == [(1, "a?", None, 1), (2, None, 2.5, 1), (3, "%s", None, 2)]
