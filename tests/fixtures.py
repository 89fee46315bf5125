"""Small databases built by the tests themselves.

``partitions`` is a stand-in for a 20-row grouped table: id 1..20, group_a
``a``..``d`` in runs of five, group_b = id % 3, value = id * 0.5. The edge
tables hold NULL keys, awkward strings, typed keys, repeated rows and a hot
key. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

PARTITIONS = [(i, "abcd"[(i - 1) // 5], i % 3, i * 0.5) for i in range(1, 21)]

NULL_KEYS = [
    (1, "x", 1), (2, None, 1), (3, "x", None), (4, None, None), (5, None, None), (6, "", 0), (7, "x", 1),
]

# Made-up awkward key text, including SQL-like and injection-like strings.
AWKWARD = [
    (1, ""), (2, "it's"), (3, "back\\slash"), (4, "?"), (5, "%"), (6, "ä"), (7, "x' OR '1'='1"),
    (8, "a"), (9, "a "), (10, "A"), (11, None), (12, "tab\there"), (13, "line\nbreak"), (14, "a"),
]

TYPED = [
    (1, 2**40 + 1, decimal.Decimal("999999999999999.99"), True, dt.date(2024, 2, 29),
     dt.datetime(2024, 1, 1, 0, 0, 0, 1), 0.1),
    (2, -(2**62), decimal.Decimal("-0.01"), False, dt.date(1970, 1, 1),
     dt.datetime(1999, 12, 31, 23, 59, 59, 999999), -0.0),
    (3, 0, decimal.Decimal("0.00"), None, None, None, None),
    (4, 2**40 + 1, decimal.Decimal("999999999999999.99"), True, dt.date(2024, 2, 29),
     dt.datetime(2024, 1, 1, 0, 0, 0, 1), 0.1),
]

FLOATS = [(1, float("nan")), (2, float("inf")), (3, float("-inf")), (4, -0.0), (5, 0.0), (6, None), (7, 0.1),
          (8, float("nan"))]

DUPLICATES = [("k", 1), ("k", 1), ("k", 1), ("j", 2), ("j", 2), (None, 3), (None, 3)]

SKEWED = [(i, "hot" if i % 10 else f"k{i}") for i in range(1, 201)]


def duckdb_database(folder: str) -> str:
    import duckdb

    path = os.path.join(folder, "fixtures.duckdb")
    con = duckdb.connect(path)
    con.execute("CREATE TABLE partitions (id INTEGER, group_a VARCHAR, group_b INTEGER, value FLOAT)")
    con.executemany("INSERT INTO partitions VALUES (?, ?, ?, ?)", PARTITIONS)
    con.execute("CREATE TABLE null_keys (id INTEGER, k1 VARCHAR, k2 INTEGER)")
    con.executemany("INSERT INTO null_keys VALUES (?, ?, ?)", NULL_KEYS)
    con.execute("CREATE TABLE awkward_strings (id INTEGER, k VARCHAR)")
    con.executemany("INSERT INTO awkward_strings VALUES (?, ?)", AWKWARD)
    con.execute(
        "CREATE TABLE typed_keys (id INTEGER, big BIGINT, amount DECIMAL(18,2), flag BOOLEAN, d DATE, "
        "ts TIMESTAMP, f DOUBLE)"
    )
    con.executemany("INSERT INTO typed_keys VALUES (?, ?, ?, ?, ?, ?, ?)", TYPED)
    con.execute("CREATE TABLE floats (id INTEGER, v FLOAT)")
    con.executemany("INSERT INTO floats VALUES (?, ?)", FLOATS)
    con.execute("CREATE TABLE duplicates (k VARCHAR, v INTEGER)")
    con.executemany("INSERT INTO duplicates VALUES (?, ?)", DUPLICATES)
    con.execute("CREATE TABLE skewed (id INTEGER, k VARCHAR)")
    con.executemany("INSERT INTO skewed VALUES (?, ?)", SKEWED)
    con.execute("CREATE TABLE empty_t (id INTEGER, k VARCHAR)")
    con.close()
    return path


def sqlite_database(folder: str) -> str:
    import sqlite3

    path = os.path.join(folder, "fixtures.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE partitions (id INTEGER, group_a TEXT, group_b INTEGER, value REAL)")
    con.executemany("INSERT INTO partitions VALUES (?, ?, ?, ?)", PARTITIONS)
    con.execute("CREATE TABLE awkward_strings (id INTEGER, k TEXT)")
    con.executemany("INSERT INTO awkward_strings VALUES (?, ?)", AWKWARD)
    con.commit()
    con.close()
    return path
