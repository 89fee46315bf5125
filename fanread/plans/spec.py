"""Read specifications and the checks that run before any database query.

A partitioned read is described by the text that goes into two statements:
the key discovery (``SELECT DISTINCT keys FROM source WHERE filter``) and one
fetch per key batch (``SELECT select FROM source WHERE (batch keys) AND
(filter)``). All SQL fragments are trusted caller code; key *values* are
never pasted into SQL unescaped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from typing import Sequence

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

_SEVERAL_ROWS = re.compile(r"^\s*DISTINCT\b|\bOVER\s*(\(|\w)", re.IGNORECASE)


def is_identifier(text: str) -> bool:
    """True when ``text`` is a plain column name rather than an expression."""
    return bool(_IDENTIFIER.match(text.strip()))


def _blank(text: str | None) -> bool:
    return text is None or text.strip() == ""


@dataclass(frozen=True)
class ReadSpec:
    """What to read, how to split it and what to return.

    source:     table name, ``(subquery) alias`` or the name of a CTE that
                ``prefix_sql`` defines.
    keys:       partition key columns or SQL expressions, in order.
    key_names:  output names for the keys; defaults to the key text when it is
                a plain identifier, else ``k0``, ``k1``, ...
    set_size:   at most this many distinct key tuples per fetch.
    select:     select list of each fetch; ``None`` means all columns.
    where:      extra filter, applied to discovery and ANDed to every fetch.
    prefix_sql: text placed before both statements, such as a WITH clause.
    """

    source: str | None
    keys: tuple[str | None, ...] | None
    set_size: int = 1
    select: str | None = None
    where: str | None = None
    prefix_sql: str | None = None
    key_names: tuple[str, ...] | None = field(default=None)

    @classmethod
    def of(
        cls,
        source: str | None,
        keys: str | Sequence[str | None] | None,
        *,
        set_size: int = 1,
        select: str | None = None,
        where: str | None = None,
        prefix_sql: str | None = None,
        key_names: Sequence[str] | None = None,
    ) -> "ReadSpec":
        if isinstance(keys, str):
            keys = [keys]
        return cls(
            source=source,
            keys=None if keys is None else tuple(keys),
            set_size=set_size,
            select=select,
            where=where,
            prefix_sql=prefix_sql,
            key_names=None if key_names is None else tuple(key_names),
        )

    def with_(self, **changes) -> "ReadSpec":
        return replace(self, **changes)

    # ------------------------------------------------------------------ checks
    def problems(self) -> list[str]:
        """Every failed check, as text; empty when the spec is valid.

        The rules: a non-blank source; at least one key and no NULL or blank
        key entry; a positive integer batch size; a select list that is
        either absent (all columns) or not blank. A NULL filter means no
        filter; the text ``null`` is an ordinary filter.
        """
        found: list[str] = []
        if _blank(self.source):
            found.append("source is missing or blank")
        if self.keys is None or len(self.keys) == 0:
            found.append("no partition key given")
        elif any(_blank(k) for k in self.keys):
            found.append("a partition key entry is missing or blank")
        if isinstance(self.set_size, bool) or not isinstance(self.set_size, int):
            found.append("batch size must be an integer")
        elif self.set_size < 1:
            found.append("batch size must be at least 1")
        if self.select is not None and self.select.strip() == "":
            found.append("select list is empty")
        if self.key_names is not None and self.keys is not None:
            if len(self.key_names) != len(self.keys):
                found.append("key_names must name every key")
        return found

    def validate(self) -> "ReadSpec":
        found = self.problems()
        if found:
            raise ValueError("invalid read: " + "; ".join(found))
        return self

    # ------------------------------------------------------------- derived
    @property
    def names(self) -> tuple[str, ...]:
        """Output names of the key columns, unique and in key order."""
        assert self.keys is not None
        if self.key_names is not None:
            return tuple(self.key_names)
        names: list[str] = []
        for i, k in enumerate(self.keys):
            k = (k or "").strip()
            name = k if is_identifier(k) else f"k{i}"
            if name.lower() in (n.lower() for n in names):
                name = f"k{i}"
            names.append(name)
        return tuple(names)

    @property
    def compares_rows(self) -> bool:
        """Whether the select list looks at several rows at once, so that it matters which of them a statement reads."""
        return bool(self.select and _SEVERAL_ROWS.search(self.select))

    @property
    def select_list(self) -> str:
        return "*" if self.select is None else self.select


def check_connection(connection) -> list[str]:
    return [] if connection is not None else ["no connection given"]


def validate_all(spec: ReadSpec, connection) -> ReadSpec:
    """Raise ``ValueError`` before any query when the spec or connection is invalid."""
    found = spec.problems() + check_connection(connection)
    if found:
        raise ValueError("invalid read: " + "; ".join(found))
    return spec
