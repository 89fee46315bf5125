"""Copies kept up to date, extracts that break off, and reports over references between rows. All rows are made up."""

import datetime as dt
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from fanread import duckdb_file
from fanread.jobs.audit import Reference, audit_references
from fanread.jobs.changes import ChangeLog, sync_copy, version_history, write_copy
from fanread.jobs.resumable import extract_resumably
from fanread.sources.connections import ConnectionFactory

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def test_a_low_change_number_that_commits_late_is_applied(spark, tmp_path):
    path = str(tmp_path / "log.duckdb")
    changes = [
        (1, DAY[0], "insert", 1, "a"), (2, DAY[5], "update", 1, "late"), (3, DAY[1], "update", 1, "b"),
        (4, DAY[1], "insert", 2, None), (5, DAY[4], "update", 2, None), (6, None, "delete", 2, None),
        (7, DAY[0], "insert", 3, "c"), (8, DAY[3], "delete", 3, None), (9, DAY[4], "insert", 4, "d"), (10, DAY[4], "update", 4, "e"),
        (11, DAY[6], "insert", 5, "too late"), (12, DAY[3], "insert", 6, "x"), (13, DAY[4], "delete", 6, None),
    ]
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE log (change_no BIGINT, committed_at TIMESTAMPTZ, op VARCHAR, id BIGINT, v VARCHAR)")
        con.executemany("INSERT INTO log VALUES (?, ?, ?, ?, ?)", changes)
    log, db = ChangeLog("log", "id", ["v"]), duckdb_file(path)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    assert sorted(map(tuple, write_copy(spark, db, log, old, DAY[3]).collect())) == [(1, "b"), (2, None), (3, "c")]
    report = sync_copy(spark, db, log, old, DAY[3], new, DAY[6])
    assert sorted(map(tuple, report.collect())) == [(1, "changed", "late"), (2, "kept", None), (3, "deleted", None), (4, "added", "e")]
    full = write_copy(spark, db, log, str(tmp_path / "full"), DAY[6])
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, spark.read.parquet(new).collect()))
    with pytest.raises(ValueError):
        sync_copy(spark, db, log, old, DAY[3], new, DAY[2])


class GoesAway:
    """Opens a database until a file says that it is gone, after so many connections."""

    def __init__(self, path, most):
        self.path, self.most = path, most

    def __call__(self):
        with open(f"{self.path}.opened", "a+") as file:
            file.write("x")
            if file.tell() > self.most:
                raise ConnectionError("gone away")
        return duckdb.connect(self.path, read_only=True)


def test_a_broken_extract_is_finished_by_the_next_run(spark, tmp_path):
    path, folder = str(tmp_path / "t.duckdb"), str(tmp_path / "extract")
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE t AS SELECT i AS id, CASE WHEN i % 9 > 0 THEN chr(CAST(97 + i % 9 AS INT)) END AS k FROM range(300) r(i), range(2)")
    read = lambda factory: extract_resumably(spark, factory, "t", "k", folder, set_size=2, batches_per_commit=2)
    with pytest.raises(Exception, match="gone away"):
        read(ConnectionFactory(GoesAway(path, 6)))
    before = spark.read.parquet(folder)
    done = {r["k"] for r in before.collect()}
    assert 0 < len(done) < 9
    opened = str(tmp_path / "t.duckdb.opened")
    first = os.path.getsize(opened)
    rows = read(ConnectionFactory(GoesAway(path, 1000)))
    assert sorted(r["id"] for r in rows.collect()) == sorted([*range(300)] * 2)
    runs = {r["k"]: r["runs"] for r in rows.groupBy("k").agg(F.collect_set("run_no").alias("runs")).collect()}
    assert runs == {k: [1 if k in done else 2] for k in runs} and len(runs) == 9
    # A finished extract reads nothing more.
    second = os.path.getsize(opened)
    assert read(ConnectionFactory(GoesAway(path, 1000))).count() == 600 and os.path.getsize(opened) == second > first


def test_an_empty_extract_has_its_columns(spark, tmp_path):
    path = str(tmp_path / "t.duckdb")
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE t (id INT, k VARCHAR)")
    df = extract_resumably(spark, duckdb_file(path), "t", "k", str(tmp_path / "extract"))
    assert df.columns == ["id", "k", "run_no", "commit_no"] and df.count() == 0


def test_audit_counts_rows_without_a_target(spark):
    tables = {
        "a": spark.createDataFrame([("x",), ("x ",), ("X",), ("X",), (None,)], "k string"),
        "b": spark.createDataFrame([("x",), (None,)], "id string"),
        "empty": spark.createDataFrame([], "k string"),
        "n": spark.createDataFrame([(1, 2), (2, None), (3, 9)], "id int, up int"),
    }
    references = [Reference("a", "k", "b", "id"), Reference("empty", "k", "b", "id"), Reference("n", "up", "n", "id")]
    assert sorted(map(tuple, audit_references(tables, references).collect())) == [("a.k", 5, 1, 3, 2), ("empty.k", 0, 0, 0, 0), ("n.up", 3, 1, 1, 1)]


def test_history_has_a_row_for_each_unbroken_span(spark):
    columns = "id int, committed_at timestamp, change_no int, op string, v string, w int"
    changes = [
        (1, DAY[0], 1, "insert", "a", None), (1, DAY[1], 2, "update", "a", None), (1, DAY[2], 3, "delete", "a", None),
        (1, DAY[3], 4, "delete", None, None), (1, DAY[4], 6, "update", "a", None), (1, DAY[4], 5, "update", "b", None),
        (2, DAY[1], 7, "delete", None, None), (2, None, 8, "insert", "never", None),
        (3, DAY[5], 2, None, None, None), (3, DAY[1], 9, "Delete", "x ", 1), (3, DAY[1], 9, "Delete", "x ", 1), (3, DAY[2], 10, "update", "x", 1),
    ]
    log = ChangeLog("log", "id", ["v", "w"])
    day = {d.replace(tzinfo=None): i for i, d in enumerate(DAY)} | {None: None}
    for rows in (changes, changes[::-1]):
        history = version_history(spark.createDataFrame(rows, columns), log)
        got = {(r["id"], day[r["valid_from"]], day[r["valid_to"]], r["v"], r["w"]) for r in history.collect()}
        assert got == {(1, 0, 2, "a", None), (1, 4, None, "a", None), (3, 1, 2, "x ", 1), (3, 2, 5, "x", 1), (3, 5, None, None, None)}
        assert history.count() == 5
    assert version_history(spark.createDataFrame([], columns), log).count() == 0
