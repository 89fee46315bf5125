"""Fetch statements written for several kinds of servers. All keys are made up."""

import duckdb

from fanread.operators.statements import write_statements


def test_statements_of_each_server(spark):
    keys = spark.createDataFrame([("it's \\",), (None,), ("b",), ("b",)], "k string")
    found = write_statements(keys, "t", ["id", "k"], ["mysql", "postgresql", "sqlserver", "oracle"], set_size=2)
    got = {(r["server"], r["batch_id"]): (r["n_keys"], r["statement"]) for r in found.collect()}
    assert len(got) == 8
    assert got["mysql", 1] == (1, "SELECT `id`, `k` FROM `t` WHERE (`k` IN ('it''s \\\\'))")
    assert got["sqlserver", 1] == (1, "SELECT [id], [k] FROM [t] WHERE ([k] IN (N'it''s \\'))")
    assert got["oracle", 0] == (2, "SELECT \"id\", \"k\" FROM \"t\" WHERE (\"k\" IN ('b') OR \"k\" IS NULL)")
    assert write_statements(keys.limit(0), "t", ["id"], ["oracle"]).count() == 0


def test_statements_together_return_every_row_once(spark):
    with duckdb.connect() as con:
        con.execute("CREATE TABLE t AS SELECT i AS id, CASE WHEN i % 7 > 0 THEN repeat('''\\', CAST(i % 7 AS INT)) END AS k, i % 2 AS n FROM range(50) r(i)")
        keys = spark.createDataFrame(con.execute("SELECT DISTINCT k, n FROM t").fetchall(), "k string, n int")
        statements = write_statements(keys, "t", ["id"], ["postgresql"], set_size=3).collect()
        assert len(statements) == 5
        assert sorted(i for r in statements for (i,) in con.execute(r["statement"]).fetchall()) == list(range(50))
