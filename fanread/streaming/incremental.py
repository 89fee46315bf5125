"""Incremental and snapshot-consistent extracts.

``incremental_extract`` is a top-up load: it reads only rows whose watermark
column is at or after the last load's high-water mark, so each periodic run
moves just the new rows. ``next_watermark`` gives the mark for the next run.

``snapshot_extract`` reads a source that is being appended to as one
consistent state: the current maximum of a monotonically increasing column
is pinned first, and discovery and every fetch add ``column <= pinned``, so
rows appended during the read are invisible to all statements alike. This
holds for append-only sources; updates and deletes need the database's own
snapshot export.
"""

from __future__ import annotations

from typing import Any, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.read import read_partitioned, read_query
from ..sources.connections import ConnectionFactory


def _and(a: str | None, b: str) -> str:
    return b if a is None else f"({a}) AND ({b})"


def incremental_extract(
    spark: SparkSession,
    connection,
    source: str,
    keys: str | Sequence[str],
    watermark_column: str,
    since: Any,
    *,
    where: str | None = None,
    **options,
) -> DataFrame:
    """Rows with ``watermark_column >= since``, read partitioned on ``keys``."""
    literal = connection.sql_dialect().literal(since)
    cond = f"{watermark_column} >= {literal}"
    return read_partitioned(spark, connection, source, keys, where=_and(where, cond), **options)


def next_watermark(df: DataFrame, watermark_column: str) -> Any:
    """Largest watermark value read (one row from a global aggregate), or None."""
    return df.agg(F.max(watermark_column).alias("m")).first()["m"]


def pin_marker(spark: SparkSession, connection, source: str, marker_column: str, prefix_sql: str | None = None):
    """Current maximum of the marker column: one scalar statement, run on the driver."""
    prefix = f"{prefix_sql.strip()} " if prefix_sql else ""
    sql = f"{prefix}SELECT MAX({marker_column}) AS pinned FROM {source}"
    if isinstance(connection, ConnectionFactory):
        conn = connection.connect()
        try:
            cur = conn.cursor() if hasattr(conn, "cursor") else conn
            cur.execute(sql)
            return cur.fetchone()[0]
        finally:
            conn.close()
    return read_query(spark, connection, sql).first()["pinned"]


def snapshot_extract(
    spark: SparkSession,
    connection,
    source: str,
    keys: str | Sequence[str],
    marker_column: str,
    *,
    where: str | None = None,
    prefix_sql: str | None = None,
    **options,
) -> DataFrame:
    """Partitioned read in which discovery and all fetches see the same rows.

    Returns the rows with ``marker_column`` at most the value pinned when the
    read was planned. An empty source gives an empty result.
    """
    pinned = pin_marker(spark, connection, source, marker_column, prefix_sql)
    if pinned is None:
        cond = "1 = 0"
    else:
        cond = f"{marker_column} <= {connection.sql_dialect().literal(pinned)}"
    return read_partitioned(
        spark, connection, source, keys, where=_and(where, cond), prefix_sql=prefix_sql, **options
    )
