import datetime as dt
import decimal

import pytest

from fanread.sources.dialects import Dialect, DerbyDialect, SQLiteDialect, dialect_for_url


def test_string_literals_double_quotes_and_keep_everything_else():
    d = Dialect()
    # Made-up injection-like key text for the test.
    assert d.literal("x' OR '1'='1") == "'x'' OR ''1''=''1'"
    assert d.literal("a\\b%?") == "'a\\b%?'"
    assert d.literal("ä ") == "'ä '"


def test_backslash_escaping_dialects_double_backslashes():
    d = dialect_for_url("jdbc:mysql://h/db")
    assert d.literal("a\\b") == "'a\\\\b'"


def test_exact_numeric_literals():
    d = Dialect()
    assert d.literal(decimal.Decimal("999999999999999.99")) == "999999999999999.99"
    assert d.literal(0.1) == "0.1"
    assert d.literal(True) == "TRUE"
    assert d.literal(2**40) == str(2**40)
    with pytest.raises(ValueError):
        d.literal(float("nan"))
    with pytest.raises(ValueError):
        d.literal(float("inf"))


def test_dates_and_timestamps_keep_microseconds():
    d = Dialect()
    assert d.literal(dt.date(2024, 2, 29)) == "DATE '2024-02-29'"
    ts = dt.datetime(2024, 1, 1, 0, 0, 0, 5)
    assert d.literal(ts) == "TIMESTAMP '2024-01-01 00:00:00.000005'"
    aware = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    assert d.literal(aware) == "TIMESTAMP '2024-01-01 00:00:00.000000'"
    assert DerbyDialect().literal(dt.date(2024, 1, 2)) == "DATE('2024-01-02')"
    assert SQLiteDialect().literal(dt.date(2024, 1, 2)) == "'2024-01-02'"


def test_bound_predicate_single_key_with_null():
    pred, params = Dialect().bound_predicate(["k"], [("a",), (None,), ("b",)])
    assert pred == "k IN (?, ?) OR k IS NULL"
    assert params == ["a", "b"]


def test_bound_predicate_composite_keys():
    pred, params = Dialect().bound_predicate(["a", "b"], [("x", 1), (None, 2), ("y", None)])
    assert pred == "(a = ? AND b = ?) OR (a IS NULL AND b = ?) OR (a = ? AND b IS NULL)"
    assert params == ["x", 1, 2, "y"]


def test_long_batches_split_into_several_in_lists():
    d = SQLiteDialect()
    pred, params = d.bound_predicate(["k"], [(i,) for i in range(2000)])
    assert pred.count(" IN (") == 3 and len(params) == 2000


def test_derby_compares_strings_with_their_length():
    d = DerbyDialect()
    assert d.literal_predicate(["k"], [("a ",), (None,)]) == "(k = 'a ' AND LENGTH(k) = 2) OR (k IS NULL)"
    assert d.literal_predicate(["k"], [(1,), (2,)]) == "k IN (1, 2)"


def test_mysql_quotes_names_with_backticks():
    from fanread.sources.dialects import dialect_for_url

    mysql = dialect_for_url("jdbc:mysql://host/db")
    assert mysql.literal_predicate([mysql.quote("a`b")], [("x\\",)]) == "`a``b` IN ('x\\\\')"


def test_derby_compares_text_length_in_utf16_units():
    from fanread.sources.dialects import DerbyDialect

    assert DerbyDialect().equals_literal("k", "a🙂").endswith("LENGTH(k) = 3")


@pytest.mark.parametrize(
    "url, name, literals",
    [
        ("jdbc:mysql://h/db", "`a\"]``b`", ["TRUE", "0.1e0", "'it''s \\\\ ü'", "X'00FF'", "DATE '2024-02-29'", "TIMESTAMP '2024-01-01 00:00:00.000005'"]),
        ("jdbc:postgresql://h/db", '"a""]`b"', ["TRUE", "0.1", "'it''s \\ ü'", "'\\x00FF'::bytea", "DATE '2024-02-29'", "TIMESTAMPTZ '2024-01-01 00:00:00.000005+00'"]),
        ("jdbc:sqlserver://h;databaseName=db", "[a\"]]`b]", ["1", "0.1e0", "N'it''s \\ ü'", "0x00FF", "CAST('2024-02-29' AS DATE)", "CAST('2024-01-01 00:00:00.000005' AS DATETIME2(6))"]),
        ("jdbc:oracle:thin:@h:1521/db", '"a""]`b"', ["1", "0.1d", "'it''s \\ ü'", "HEXTORAW('00FF')", "DATE '2024-02-29'", "TIMESTAMP '2024-01-01 00:00:00.000005 +00:00'"]),
    ],
)
def test_names_and_literals_of_servers(url, name, literals):
    instant = dt.datetime(2024, 1, 1, 1, 0, 0, 5, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    d = dialect_for_url(url)
    assert d.quote('a"]`b') == name
    assert [d.literal(v) for v in (True, 0.1, "it's \\ ü", b"\x00\xff", dt.date(2024, 2, 29), instant)] == literals


def test_an_unknown_url_asks_for_a_dialect():
    from fanread import JdbcSettings

    with pytest.raises(ValueError, match="give one in JdbcSettings"):
        JdbcSettings("jdbc:h2:mem:x").sql_dialect()
    assert JdbcSettings("jdbc:h2:mem:x", dialect=Dialect()).sql_dialect().literal(1.5) == "1.5"


def test_marks_become_literals():
    d = dialect_for_url("jdbc:derby:memory:x")
    assert d.written("a > ? OR (a = ? AND b < ?)", ["x", "x", 2], "?") == "a > 'x' OR (a = 'x' AND b < 2)"
