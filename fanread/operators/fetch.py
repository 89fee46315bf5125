"""Parameter-driven fetch: one bound statement per row of a parameter DataFrame."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..sources import dbapi_reader
from ..sources.connections import ConnectionFactory


def fetch_each(
    params: DataFrame,
    connection: ConnectionFactory,
    sql: str,
    param_columns: Sequence[str],
    *,
    schema: StructType | str | None = None,
    carry: Sequence[str] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Run ``sql`` (with ``?`` placeholders) once per parameter row.

    ``param_columns`` are bound to the placeholders in order; a column may be
    listed more than once. Only the fetched rows are returned, preceded by the
    ``carry`` columns of their parameter row. Parameters stay on the
    executors: each task binds its own rows with its own connection. A
    repeated parameter row runs again and repeats its rows.
    """
    if not isinstance(connection, ConnectionFactory):
        raise ValueError("a parameter-driven fetch needs a ConnectionFactory, which binds values")
    if sql is None or not sql.strip():
        raise ValueError("invalid fetch: statement is empty")
    from .read import parse_schema

    declared = parse_schema(params.sparkSession, schema)
    return dbapi_reader.fetch_each(
        params, connection, sql, param_columns, declared, carry=carry, num_tasks=num_tasks
    )
