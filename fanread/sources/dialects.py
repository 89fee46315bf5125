"""How key values reach a database: bound parameters or escaped literals.

Two places need database-specific text: the bound-parameter path builds
``IN (?, ?)`` lists and NULL tests, and the JDBC path renders values as SQL
literals because Spark's ``predicates`` cannot carry parameters. Every key
is matched exactly: NULL matches only NULL, text compares by code points with
no trimming or case folding, and decimals never pass through a float.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from typing import Any, Sequence


def any_of(terms: Sequence[str], most: int = 50) -> str:
    """The terms joined by OR, as a tree: some databases limit how deep an expression may be."""
    terms = list(terms)
    while len(terms) > most:
        terms = [f"({' OR '.join(terms[i : i + most])})" for i in range(0, len(terms), most)]
    return " OR ".join(terms) if terms else "1 = 0"


class Dialect:
    """ANSI-flavoured defaults, used as is for DuckDB."""

    name = "ansi"
    #: True where a backslash inside a quoted string is an escape character.
    backslash_escapes = False
    #: Most values a single ``IN`` list may hold; larger batches are split
    #: into several ORed lists (same rows, same single fetch).
    max_in_list = 10_000

    # ---------------------------------------------------------- identifiers
    def quote(self, name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    def mod(self, expr: str, m: int) -> str:
        """Non-negative remainder of an integer expression."""
        return f"MOD(MOD({expr}, {m}) + {m}, {m})"

    def first_rows(self, sql: str, n: int) -> str:
        """A query cut off after ``n`` rows, so that a driver which reads whole results stays small."""
        return f"{sql} LIMIT {n}"

    def in_order(self, sql: str, terms: Sequence[str]) -> str:
        """A query that keeps its order, by ``terms``, when it is read as the subquery of another."""
        return f"{sql} ORDER BY {', '.join(terms)}"

    # -------------------------------------------------------- bound values
    def bindable(self, value: Any) -> Any:
        """A key value in a form that the database's driver can bind."""
        return value

    def bound_predicate(
        self, key_exprs: Sequence[str], tuples: Sequence[tuple], mark: str = "?"
    ) -> tuple[str, list[Any]]:
        """Predicate true for rows equal to any of ``tuples``, with ``mark`` for each bound value.

        One key: ``k IN (?, ...)`` plus ``k IS NULL`` when the batch holds NULL.
        Several keys: for each value of the first one, a predicate for the
        others. Where few values lead many tuples, as in a run of consecutive
        keys, they are listed in front too, so that the database can look up
        or skip rows by them.
        """
        params: list[Any] = []
        if len(key_exprs) == 1:
            k = key_exprs[0]
            values = [t[0] for t in tuples if t[0] is not None]
            parts = []
            for start in range(0, len(values), self.max_in_list):
                chunk = values[start : start + self.max_in_list]
                parts.append(f"{k} IN ({', '.join(mark for _ in chunk)})")
                params.extend(chunk)
            if any(t[0] is None for t in tuples):
                parts.append(f"{k} IS NULL")
            return (" OR ".join(parts) if parts else "1 = 0"), params
        led: dict[Any, list[tuple]] = {}
        for first, *rest in tuples:
            led.setdefault(first, []).append(tuple(rest))
        ors = []
        if 2 * len(led) > len(tuples):
            for t in tuples:
                ors.append("(" + " AND ".join(f"{k} IS NULL" if v is None else f"{k} = {mark}" for k, v in zip(key_exprs, t)) + ")")
                params.extend(v for v in t if v is not None)
            return any_of(ors), params
        for first, rests in led.items():
            lead, value = self.bound_predicate(key_exprs[:1], [(first,)], mark)
            others, more = self.bound_predicate(key_exprs[1:], rests, mark)
            ors.append(f"({lead} AND ({others}))")
            params += value + more
        leads, values = self.bound_predicate(key_exprs[:1], [(first,) for first in led], mark)
        return f"({leads}) AND ({any_of(ors)})", values + params

    # ------------------------------------------------------------ key ranges
    #: Makes a comparison of texts follow their code points, whatever the column's own order; None where the database has no such form.
    code_point_order: str | None = None

    def from_key(self, key_exprs: Sequence[str], values: Sequence[Any], mark: str = "?") -> tuple[str, list[Any]]:
        """Predicate true for key tuples at or after ``values``, in the order of the keys in turn with NULL first."""
        (k, *others), (value, *rest) = key_exprs, values
        if not others:
            return ("1 = 1", []) if value is None else (f"{k} >= {mark}", [value])
        later, params = self.from_key(others, rest, mark)
        if value is None:
            return f"({k} IS NOT NULL OR {later})", params
        # The plain bound in front lets the database look up or skip rows by the first key.
        return f"({k} >= {mark} AND ({k} > {mark} OR {later}))", [value, value, *params]

    def before_key(
        self, key_exprs: Sequence[str], values: Sequence[Any], mark: str = "?", included: bool = False
    ) -> tuple[str, list[Any]]:
        """Predicate true for key tuples before ``values``, and for ``values`` itself if it is ``included``."""
        (k, *others), (value, *rest) = key_exprs, values
        if not others:
            if value is None:
                return (f"{k} IS NULL" if included else "1 = 0"), []
            return f"({k} IS NULL OR {k} {'<=' if included else '<'} {mark})", [value]
        earlier, params = self.before_key(others, rest, mark, included)
        if value is None:
            return f"({k} IS NULL AND {earlier})", params
        return f"(({k} IS NULL OR {k} <= {mark}) AND ({k} IS NULL OR {k} < {mark} OR {earlier}))", [value, value, *params]

    # ------------------------------------------------------------ literals
    #: How false and true are written.
    truth = ("FALSE", "TRUE")

    def literal(self, value: Any) -> str:
        """SQL literal for a key value; raises for values with no exact rule."""
        if value is None:
            raise ValueError("NULL has no literal; use IS NULL")
        if isinstance(value, bool):
            return self.truth[value]
        if isinstance(value, int):
            return str(value)
        if isinstance(value, float):
            if math.isnan(value) or math.isinf(value):
                raise ValueError(
                    "NaN and infinite keys cannot be written as literals; "
                    "read through a connection factory, which binds them"
                )
            return self.double_literal(value)
        if isinstance(value, decimal.Decimal):
            if not value.is_finite():
                raise ValueError("non-finite decimal key")
            return format(value, "f")
        if isinstance(value, str):
            return self.string_literal(value)
        if isinstance(value, _dt.datetime):
            return self.timestamp_literal(value)
        if isinstance(value, _dt.date):
            return self.date_literal(value)
        if isinstance(value, (bytes, bytearray)):
            return self.binary_literal(bytes(value).hex().upper())
        raise ValueError(
            f"no literal rule for key type {type(value).__name__}; "
            "read through a connection factory, which binds values"
        )

    def string_literal(self, s: str) -> str:
        body = s.replace("'", "''")
        if self.backslash_escapes:
            body = body.replace("\\", "\\\\")
        return "'" + body + "'"

    def double_literal(self, value: float) -> str:
        return repr(value)

    def binary_literal(self, digits: str) -> str:
        return f"X'{digits}'"

    def date_literal(self, d: _dt.date) -> str:
        return f"DATE '{d.isoformat()}'"

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        return f"TIMESTAMP '{utc_text(ts)}'"

    def written(self, predicate: str, values: Sequence[Any], mark: str) -> str:
        """A predicate with literals in the place of its marks."""
        first, *rest = predicate.split(mark)
        return first + "".join(self.literal(v) + text for v, text in zip(values, rest, strict=True))

    def equals_literal(self, expr: str, value: Any) -> str:
        """Exact equality of ``expr`` with a non-NULL value, as literal SQL."""
        return f"{expr} = {self.literal(value)}"

    def literal_predicate(self, key_exprs: Sequence[str], tuples: Sequence[tuple]) -> str:
        """Like :meth:`bound_predicate`, with escaped literals instead of parameters."""
        if len(key_exprs) == 1 and not self.needs_exact_string_guard(tuples):
            k = key_exprs[0]
            values = [t[0] for t in tuples if t[0] is not None]
            parts = []
            for start in range(0, len(values), self.max_in_list):
                chunk = values[start : start + self.max_in_list]
                parts.append(f"{k} IN ({', '.join(self.literal(v) for v in chunk)})")
            if any(t[0] is None for t in tuples):
                parts.append(f"{k} IS NULL")
            return " OR ".join(parts) if parts else "1 = 0"
        ors = []
        for t in tuples:
            ands = [
                f"{k} IS NULL" if v is None else self.equals_literal(k, v)
                for k, v in zip(key_exprs, t)
            ]
            ors.append("(" + " AND ".join(ands) + ")")
        return any_of(ors)

    def needs_exact_string_guard(self, tuples: Sequence[tuple]) -> bool:
        return False

    def exact_group_by(self, key_exprs: Sequence[str]) -> list[str]:
        """GROUP BY terms that keep every distinct key value in its own group."""
        return list(key_exprs)


class DuckDBDialect(Dialect):
    name = "duckdb"
    code_point_order = 'COLLATE "binary"'

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        # An instant must not depend on the time zone of the database session.
        if ts.tzinfo is not None:
            return f"TIMESTAMPTZ '{ts.astimezone(_dt.timezone.utc).isoformat(sep=' ', timespec='microseconds')}'"
        return super().timestamp_literal(ts)


class SQLiteDialect(Dialect):
    name = "sqlite"
    code_point_order = "COLLATE BINARY"

    def bindable(self, value: Any) -> Any:
        # The driver has no decimals; a numeric column compares with the number that the text spells.
        return str(value) if isinstance(value, decimal.Decimal) else value

    max_in_list = 900

    def mod(self, expr: str, m: int) -> str:
        return f"((({expr}) % {m}) + {m}) % {m}"

    def date_literal(self, d: _dt.date) -> str:
        return f"'{d.isoformat()}'"

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        return f"'{utc_text(ts)}'"


class DerbyDialect(Dialect):
    """Apache Derby, reached through Spark's JDBC reader.

    Derby compares VARCHAR values with blank padding, so ``'a' = 'a '`` is
    true there. To keep keys exact, string keys are discovered together with
    their length and every string comparison also checks the length.
    """

    name = "derby"
    max_in_list = 1000

    def date_literal(self, d: _dt.date) -> str:
        return f"DATE('{d.isoformat()}')"

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        return f"TIMESTAMP('{utc_text(ts)}')"

    def equals_literal(self, expr: str, value: Any) -> str:
        if isinstance(value, str):
            utf16_length = len(value.encode("utf-16-le", "surrogatepass")) // 2
            return f"{expr} = {self.literal(value)} AND LENGTH({expr}) = {utf16_length}"
        return super().equals_literal(expr, value)

    def needs_exact_string_guard(self, tuples: Sequence[tuple]) -> bool:
        return any(isinstance(v, str) for t in tuples for v in t)

    def exact_group_by(self, key_exprs: Sequence[str]) -> list[str]:
        # Grouping by the length too only splits groups that blank padding merged.
        return list(key_exprs) + [f"LENGTH({k})" for k in key_exprs]


class MySQLDialect(Dialect):
    """MySQL and MariaDB, where double quotes make a string and backticks a name."""

    name = "mysql"
    backslash_escapes = True

    def quote(self, name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def in_order(self, sql: str, terms: Sequence[str]) -> str:
        # Without a limit, the order of a subquery is dropped.
        return f"{super().in_order(sql, terms)} LIMIT {2**63 - 1}"

    def double_literal(self, value: float) -> str:
        return with_exponent(value)


class PostgreSQLDialect(Dialect):
    name = "postgresql"
    code_point_order = 'COLLATE "C"'

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        # An instant must not depend on the time zone of the database session.
        if ts.tzinfo is not None:
            return f"TIMESTAMPTZ '{utc_text(ts)}+00'"
        return super().timestamp_literal(ts)

    def binary_literal(self, digits: str) -> str:
        return f"'\\x{digits}'::bytea"


class SQLServerDialect(Dialect):
    """Microsoft SQL Server: names in square brackets, no boolean type, no MOD."""

    name = "sqlserver"
    truth = ("0", "1")

    def quote(self, name: str) -> str:
        return "[" + name.replace("]", "]]") + "]"

    def mod(self, expr: str, m: int) -> str:
        return f"((({expr}) % {m}) + {m}) % {m}"

    def first_rows(self, sql: str, n: int) -> str:
        return f"{sql} ORDER BY (SELECT NULL) OFFSET 0 ROWS FETCH NEXT {n} ROWS ONLY"

    def in_order(self, sql: str, terms: Sequence[str]) -> str:
        # A subquery may only be ordered together with a limit.
        return f"{super().in_order(sql, terms)} OFFSET 0 ROWS FETCH NEXT {2**63 - 1} ROWS ONLY"

    def string_literal(self, s: str) -> str:
        # Without the N, characters outside the database's code page turn into question marks.
        return "N" + super().string_literal(s)

    def double_literal(self, value: float) -> str:
        return with_exponent(value)

    def binary_literal(self, digits: str) -> str:
        return f"0x{digits}"

    def date_literal(self, d: _dt.date) -> str:
        return f"CAST('{d.isoformat()}' AS DATE)"

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        # A DATETIME2 compared with a column that has an offset counts as UTC.
        return f"CAST('{utc_text(ts)}' AS DATETIME2(6))"


class OracleDialect(Dialect):
    """Oracle Database, which takes at most 1,000 values in a list and reads '' as NULL."""

    name = "oracle"
    max_in_list = 1000
    truth = ("0", "1")

    def first_rows(self, sql: str, n: int) -> str:
        return f"{sql} FETCH FIRST {n} ROWS ONLY"

    def double_literal(self, value: float) -> str:
        # Without the suffix this would be a NUMBER, which ends at 1e-130.
        return f"{value!r}d"

    def binary_literal(self, digits: str) -> str:
        return f"HEXTORAW('{digits}')"

    def date_literal(self, d: _dt.date) -> str:
        return f"DATE '{d.isoformat()}'"

    def timestamp_literal(self, ts: _dt.datetime) -> str:
        return f"TIMESTAMP '{utc_text(ts)}{' +00:00' if ts.tzinfo is not None else ''}'"


def with_exponent(value: float) -> str:
    """A number that is read as a double, not as a decimal."""
    return repr(value) if "e" in repr(value) else f"{value!r}e0"


def utc_text(ts: _dt.datetime) -> str:
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return ts.isoformat(sep=" ", timespec="microseconds")


#: The dialect for each kind of JDBC URL.
DIALECTS = {
    "derby": DerbyDialect,
    "sqlite": SQLiteDialect,
    "duckdb": DuckDBDialect,
    "mysql": MySQLDialect,
    "mariadb": MySQLDialect,
    "postgresql": PostgreSQLDialect,
    "sqlserver": SQLServerDialect,
    "oracle": OracleDialect,
}


def dialect_for_url(url: str) -> Dialect:
    kind = url.lower().removeprefix("jdbc:").split(":")[0]
    if kind not in DIALECTS:
        raise ValueError(f"no dialect is known for {kind!r} databases; give one in JdbcSettings, such as Dialect() for standard SQL")
    return DIALECTS[kind]()
