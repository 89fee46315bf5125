"""Reads through drivers whose placeholders differ, on SQLite behind small stand-in drivers."""

import decimal
import os
import sqlite3
from collections import Counter

import pytest

from fanread import read_partitioned, sqlite_file
from fanread.sources.connections import ConnectionFactory
from fanread.sources.dialects import SQLiteDialect

# Made-up rows for the test, with placeholder-like and per cent signs in the keys.
ROWS = [(1, "a"), (2, "%"), (3, "%s"), (4, "?"), (5, ":1"), (6, None), (7, "a"), (8, "50%"), (8, "50%")]


def database(folder):
    path = os.path.join(folder, "t.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (id INTEGER, k TEXT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", ROWS)
    con.execute("CREATE TABLE prices (id INTEGER, price DECIMAL(10,2))")
    con.executemany("INSERT INTO prices VALUES (?, ?)", [(1, "0.10"), (2, "0.10"), (3, "12"), (4, None), (5, "-7.25")])
    con.commit()
    con.close()
    return path


def driver(path, paramstyle):
    """A connection factory that understands the placeholders of ``paramstyle`` alone."""

    def connect():
        import re
        import sqlite3

        class Cursor(sqlite3.Cursor):
            def execute(self, sql, values=None):
                if values is None:
                    return super().execute(sql)
                if paramstyle in ("format", "pyformat"):
                    return super().execute(sql % tuple("?" for _ in values), values)
                return super().execute(re.sub(r":(\d+)", r"?\1", sql), values)

        class Connection(sqlite3.Connection):
            def cursor(self):
                return super().cursor(Cursor)

        return sqlite3.connect(path, factory=Connection)

    return ConnectionFactory(connect, SQLiteDialect(), paramstyle)


@pytest.mark.parametrize("paramstyle", ["format", "pyformat", "numeric", "named"])
@pytest.mark.parametrize("keys,size", [(["k"], 1), (["k"], 4), (["id"], 3), (["k", "id"], 3)])
def test_read_equals_source(spark, scratch, paramstyle, keys, size):
    types = {"id": "id bigint", "k": "k string"}
    df = read_partitioned(
        spark, driver(database(scratch), paramstyle), "t", keys, set_size=size,
        where="k IS NULL OR k NOT LIKE '%zz%'",
        schema="id bigint, k string", key_schema=", ".join(types[k] for k in keys),
    )
    assert Counter(map(tuple, df.collect())) == Counter(ROWS)


def test_unknown_paramstyle_is_refused():
    with pytest.raises(ValueError, match="paramstyle"):
        ConnectionFactory(sqlite3.connect, SQLiteDialect(), "dollar")


@pytest.mark.parametrize("size", [1, 3])
def test_decimal_keys_on_sqlite(spark, scratch, size):
    df = read_partitioned(
        spark, sqlite_file(database(scratch)), "prices", ["price"], set_size=size,
        schema="id bigint, price decimal(10,2)", key_schema="price decimal(10,2)",
    )
    cents = decimal.Decimal
    assert sorted(df.collect()) == sorted([(1, cents("0.10")), (2, cents("0.10")), (3, cents("12.00")), (4, None), (5, cents("-7.25"))])
