"""SQL text for discovery, fetch and schema probes.

Only caller fragments (source, select list, filter, prefix, key expressions)
are placed in the text. Key values go in through a :class:`Dialect`, either as
bound parameters or as escaped literals.
"""

from __future__ import annotations

from .spec import ReadSpec


def _prefix(spec: ReadSpec) -> str:
    return f"{spec.prefix_sql.strip()} " if spec.prefix_sql and spec.prefix_sql.strip() else ""


def _key_list(spec: ReadSpec, quote) -> str:
    return ", ".join(f"{k} AS {quote(n)}" for k, n in zip(spec.keys, spec.names))


def discovery_sql(spec: ReadSpec, quote) -> str:
    """Distinct key tuples of the filtered source; the select list plays no part."""
    where = f" WHERE ({spec.where})" if spec.where is not None else ""
    return f"{_prefix(spec)}SELECT DISTINCT {_key_list(spec, quote)} FROM {spec.source}{where}"


def counted_discovery_sql(spec: ReadSpec, quote, count_name: str) -> str:
    """Distinct key tuples with their row counts: the same work for the database as DISTINCT."""
    where = f" WHERE ({spec.where})" if spec.where is not None else ""
    group = ", ".join(spec.keys)
    return (
        f"{_prefix(spec)}SELECT {_key_list(spec, quote)}, COUNT(*) AS {quote(count_name)} "
        f"FROM {spec.source}{where} GROUP BY {group}"
    )


def key_probe_sql(spec: ReadSpec, quote, rows: bool = False) -> str:
    """Statement whose result has the key columns' types; without ``rows`` it returns none."""
    return f"{_prefix(spec)}SELECT {_key_list(spec, quote)} FROM {spec.source} WHERE 1 = {int(rows)}"


def fetch_sql(spec: ReadSpec, key_predicate: str, quote, *, per_key: bool = False) -> str:
    """One fetch: the batch's key predicate ANDed, in parentheses, with the filter.

    With ``per_key`` the select list is evaluated per key tuple: the keys lead
    the output and the statement groups by them, so an aggregate select gives
    one row per key whatever the batch size.
    """
    conds = [f"({key_predicate})"]
    if spec.where is not None:
        conds.append(f"({spec.where})")
    where = " AND ".join(conds)
    if per_key:
        group = ", ".join(spec.keys)
        return (
            f"{_prefix(spec)}SELECT {_key_list(spec, quote)}, {spec.select_list} "
            f"FROM {spec.source} WHERE {where} GROUP BY {group}"
        )
    return f"{_prefix(spec)}SELECT {spec.select_list} FROM {spec.source} WHERE {where}"


def union_sql(spec: ReadSpec, key_predicates: list[str], quote) -> str:
    """The select list run once for each predicate, as one statement; rows of different predicates stay apart."""
    bare = spec.with_(prefix_sql=None)
    selects = [f"SELECT * FROM ({fetch_sql(bare, p, quote)}) fr_{i}" for i, p in enumerate(key_predicates)]
    return _prefix(spec) + " UNION ALL ".join(selects)


def output_probe_sql(spec: ReadSpec, quote, *, per_key: bool = False, rows: bool = False) -> str:
    """Fetch used to learn the output schema before any task runs; without ``rows`` it returns none."""
    return fetch_sql(spec, f"1 = {int(rows)}", quote, per_key=per_key)
