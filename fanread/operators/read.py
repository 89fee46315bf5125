"""Partitioned reads: discover keys, batch them, fetch each batch as its own statement.

Every function returns an ordinary lazy DataFrame. With a row-wise select
list, a partitioned read returns the same multiset of rows as one
unpartitioned query, whatever the keys and batch size; NULL key tuples are
read through ``IS NULL`` so no row is lost.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

from ..plans.batching import Batches, assign_batches, plan_summary
from ..plans.spec import ReadSpec, validate_all
from ..sources import dbapi_reader, jdbc_reader
from ..sources.connections import ConnectionFactory, JdbcSettings
from ..sources.equality import merge_equal_keys

Connection = JdbcSettings | ConnectionFactory


def parse_schema(spark: SparkSession, schema: StructType | str | None) -> StructType | None:
    if schema is None or isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def _spec(source, keys, set_size, select, where, prefix_sql, key_names) -> ReadSpec:
    return ReadSpec.of(
        source, keys, set_size=set_size, select=select, where=where,
        prefix_sql=prefix_sql, key_names=key_names,
    )


def discover_keys(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    *,
    where: str | None = None,
    prefix_sql: str | None = None,
    key_names: Sequence[str] | None = None,
    split: tuple[str, int] | None = None,
) -> DataFrame:
    """Distinct key tuples of ``source`` after the filter, computed by the database.

    NULL forms its own key, and text compares exactly. The select list of a
    read plays no part in discovery. ``split=(int_expr, m)`` runs discovery
    as ``m`` parallel statements on a connection factory.
    """
    spec = validate_all(_spec(source, keys, 1, None, where, prefix_sql, key_names), connection)
    if isinstance(connection, JdbcSettings):
        return jdbc_reader.discover_keys(spark, connection, spec)
    return _discover(spark, connection, spec, None, split)


def count_keys(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    *,
    where: str | None = None,
    prefix_sql: str | None = None,
    key_names: Sequence[str] | None = None,
    split: tuple[str, int] | None = None,
    count_column: str = "n_rows",
) -> DataFrame:
    """Rows per distinct key tuple, counted by the database while it finds the keys.

    One ``GROUP BY`` statement (the same work as key discovery), or with
    ``split=(int_expr, m)`` ``m`` parallel statements whose partial counts
    Spark adds up. NULL forms its own key; text compares exactly.
    """
    spec = validate_all(_spec(source, keys, 1, None, where, prefix_sql, key_names), connection)
    if isinstance(connection, JdbcSettings):
        if split is not None:
            raise ValueError("parallel key counting needs a ConnectionFactory")
        return jdbc_reader.count_keys(spark, connection, spec, count_column)
    return _discover(spark, connection, spec, None, split, count_column)


def batch_keys(keys: DataFrame, set_size: int, names: Sequence[str] | None = None) -> DataFrame:
    """Key tuples with ``batch_id``: batches of ``set_size`` in key order, the last may be short."""
    names = list(names or keys.columns)
    return assign_batches(keys, names, set_size).frame


def plan_batches(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    *,
    set_size: int = 1,
    where: str | None = None,
    prefix_sql: str | None = None,
    key_names: Sequence[str] | None = None,
    split: tuple[str, int] | None = None,
) -> Batches:
    spec = validate_all(_spec(source, keys, set_size, None, where, prefix_sql, key_names), connection)
    found = discover_keys(spark, connection, source, keys, where=where, prefix_sql=prefix_sql, key_names=key_names, split=split)
    return assign_batches(found, spec.names, set_size)


def partition_plan(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    *,
    set_size: int = 1,
    where: str | None = None,
    prefix_sql: str | None = None,
    split: tuple[str, int] | None = None,
) -> DataFrame:
    """The read plan: one row per fetch with ``batch_id`` and ``n_keys`` it serves.

    ``split=(int_expr, m)`` discovers the keys with ``m`` parallel statements.
    """
    batches = plan_batches(spark, connection, source, keys, set_size=set_size, where=where, prefix_sql=prefix_sql, split=split)
    return plan_summary(batches)


def read_partitioned(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    *,
    set_size: int = 1,
    select: str | None = None,
    where: str | None = None,
    prefix_sql: str | None = None,
    key_names: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    batch_column: str | None = None,
    redistribute: int | None = None,
    split: tuple[str, int] | None = None,
    num_tasks: int | None = None,
    one_task_per_batch: bool = False,
    per_key: bool = False,
    key_frame: DataFrame | None = None,
    discovery_split: tuple[str, int] | None = None,
    key_schema: StructType | str | None = None,
    hot_split: tuple[str, int, float] | None = None,
    range_predicates: bool = False,
    split_rows: tuple[str, int] | None = None,
) -> DataFrame:
    """Read ``source`` with one statement per batch of distinct key tuples.

    source:       table, ``(subquery) alias``, or a CTE name defined by ``prefix_sql``.
    keys:         key columns or SQL expressions (an expression such as
                  ``MOD(id, 4)`` works as a key).
    set_size:     key tuples per statement, 1 or more.
    select:       select list of every fetch; it need not include the keys. One
                  that starts with DISTINCT or has a window function sees the
                  rows of one key at a time, whatever the batch size.
    where:        extra filter: it restricts discovery, so keys with no passing
                  row get no statement, and is ANDed, in parentheses, to
                  each key predicate.
    schema:       declared output types (``StructType`` or DDL); otherwise
                  inferred from the database.
    batch_column: name of a column that labels each row with its batch.
    redistribute: spread the output evenly over this many partitions.
    split:        ``(integer expr, m)``: run each batch as ``m`` statements on
                  ``MOD(expr, m)``, so one hot key is read by several tasks.
    num_tasks:    cap on fetch tasks; each task runs its batches' statements
                  one after another. Connection factories default to twice
                  the cores; JDBC reads default to one partition per batch.
    one_task_per_batch: give every statement its own task.
    per_key:      evaluate the select list per key tuple (``GROUP BY`` the
                  keys, keys leading the output), whatever the batch size.
    key_frame:    take the key tuples from this DataFrame (by position)
                  instead of discovering them.
    discovery_split: ``(integer expr, m)``: discover keys with ``m`` parallel
                  statements instead of one (connection factories only).
    key_schema:   declared key types, for connections that cannot report them.
    hot_split:    ``(integer expr, m, min_share)``: discovery also counts the
                  rows of every key (``GROUP BY`` instead of ``DISTINCT``),
                  and batches holding a key with at least ``min_share`` of
                  all rows are read as ``m`` statements on ``MOD(expr, m)``;
                  other batches stay single statements.
    split_rows:   ``(integer expr, n)``: discovery also counts the rows of every
                  key. Batches with more than ``n`` rows are read as several
                  statements on ``MOD(expr, parts)``, small ones share a task,
                  and there are as many tasks as ``n`` rows each need. Reads that
                  would need more than 8 tasks a core take more rows for each.
    range_predicates: on JDBC, read each batch as a range of keys instead of a
                  list even below ``max_driver_keys`` (connection factories
                  do so for numbers, dates and timestamps).
    """
    spec = validate_all(_spec(source, keys, set_size, select, where, prefix_sql, key_names), connection)
    declared = parse_schema(spark, schema)
    each_key = not per_key and spec.compares_rows
    if (per_key or each_key) and (split is not None or hot_split is not None or split_rows is not None):
        raise ValueError("a select list per key needs all rows of a key in one statement; give no split")
    if isinstance(connection, JdbcSettings):
        if discovery_split is not None or key_schema is not None or one_task_per_batch or split_rows is not None:
            raise ValueError("discovery_split, key_schema, one_task_per_batch and split_rows need a ConnectionFactory")
        df = jdbc_reader.read_partitioned(
            spark, connection, spec, schema=declared, batch_column=batch_column,
            per_key=per_key, key_frame=key_frame, split=split, num_tasks=num_tasks,
            hot_split=hot_split, range_predicates=range_predicates,
        )
    else:
        if key_frame is not None and (hot_split is not None or split_rows is not None):
            raise ValueError("splitting by rows counts the keys that it discovers; give no key_frame")
        if hot_split is not None:
            df = _read_splitting_hot_batches(
                spark, connection, spec, hot_split, declared, parse_schema(spark, key_schema),
                batch_column=batch_column, num_tasks=num_tasks, discovery_split=discovery_split,
                one_task_per_batch=one_task_per_batch,
            )
            return redistribute_rows(df, redistribute) if redistribute else df
        count = "fr_rows" if split_rows is not None else None
        if key_frame is not None:
            found = merge_equal_keys(key_frame.toDF(*spec.names).distinct(), connection, spec)
        else:
            found = _discover(spark, connection, spec, parse_schema(spark, key_schema), discovery_split, count)
        batches = assign_batches(found, spec.names, spec.set_size, carry=[count] if count else [], rows=count)
        out_schema = declared or dbapi_reader.output_schema(connection, spec, per_key=per_key)
        expr, rows = split_rows or (None, None)
        df = dbapi_reader.fetch_batches(
            batches, connection, spec, out_schema, batch_column=batch_column,
            per_key=per_key, split=(expr, 1) if expr else split, num_tasks=num_tasks,
            one_task_per_batch=one_task_per_batch, each_key=each_key and spec.set_size > 1, rows_per_statement=rows,
            ranges=key_frame is None and not each_key and _ordered_keys(found, spec),
        )
    if redistribute:
        df = redistribute_rows(df, redistribute)
    return df


def read_planned(
    spark: SparkSession,
    connection: ConnectionFactory,
    source: str,
    keys: str | Sequence[str],
    batches: DataFrame,
    *,
    select: str | None = None,
    where: str | None = None,
    prefix_sql: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Rows of some batches of an earlier plan: ``batches`` has the key columns and ``batch_id``, as ``plan_batches`` gives them."""
    spec = validate_all(_spec(source, keys, 1, select, where, prefix_sql, None), connection)
    if not isinstance(connection, ConnectionFactory):
        raise ValueError("reading planned batches needs a ConnectionFactory")
    first, last, n = batches.agg(F.min("batch_id"), F.max("batch_id"), F.count(F.lit(1))).first()
    frame = batches.withColumn("batch_id", F.col("batch_id") - F.lit(first or 0))
    planned = Batches(frame, n, last - first + 1 if n else 0, 1)
    out_schema = parse_schema(spark, schema) or dbapi_reader.output_schema(connection, spec)
    return dbapi_reader.fetch_batches(planned, connection, spec, out_schema, batch_column=None, ranges=_ordered_keys(batches, spec))


def _read_splitting_hot_batches(
    spark, connection, spec, hot_split, declared, key_schema, *, batch_column, num_tasks, discovery_split,
    one_task_per_batch=False,
) -> DataFrame:
    expr, parts, min_share = hot_split
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    found = _discover(spark, connection, spec, key_schema, discovery_split, "fr_rows")
    batches = assign_batches(found, spec.names, spec.set_size, carry=["fr_rows"])
    total = batches.frame.agg(F.sum("fr_rows").alias("t")).first()["t"] or 0
    # At most 1 / min_share keys can reach min_share of the rows, so the ids
    # of the batches holding them are few enough to collect.
    hot_ids = [
        r["batch_id"]
        for r in batches.frame.where(F.col("fr_rows") >= F.lit(float(min_share) * total))
        .select("batch_id").distinct().collect()
    ]
    out_schema = declared or dbapi_reader.output_schema(connection, spec)
    return dbapi_reader.fetch_batches(
        batches, connection, spec, out_schema, batch_column=batch_column,
        split=(expr, parts), split_batches=hot_ids, num_tasks=num_tasks,
        one_task_per_batch=one_task_per_batch, ranges=_ordered_keys(found, spec),
    )


def _ordered_keys(found: DataFrame, spec: ReadSpec) -> bool:
    """Whether the order of all keys is the same everywhere: numbers, dates, timestamps."""
    types = (*jdbc_reader._RANGE_TYPES, FractionalType)
    return all(isinstance(found.schema[n].dataType, types) for n in spec.names)


def _discover(
    spark: SparkSession,
    connection: ConnectionFactory,
    spec: ReadSpec,
    key_schema: StructType | None,
    split: tuple[str, int] | None,
    count_column: str | None = None,
) -> DataFrame:
    """Distinct keys, each in one spelling even if several statements found it."""
    found = dbapi_reader.discover_keys(spark, connection, spec, key_schema=key_schema, split=split, count_column=count_column)
    return merge_equal_keys(found, connection, spec, count_column) if split and split[1] > 1 else found


def read_keys(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    key_frame: DataFrame,
    **options,
) -> DataFrame:
    """Read the rows whose key tuple equals any tuple of ``key_frame``.

    NULL matches NULL and text compares exactly. A tuple listed several times
    does not repeat rows; tuples that match nothing add nothing.
    """
    return read_partitioned(spark, connection, source, keys, key_frame=key_frame, **options)


def aggregate_partitions(
    spark: SparkSession,
    connection: Connection,
    source: str,
    keys: str | Sequence[str],
    select: str,
    **options,
) -> DataFrame:
    """Run an aggregate select list once per key tuple, inside the fetches.

    ``select='COUNT(*) AS n'`` gives one row per key with its row count; the
    keys lead the output. The database aggregates, so only one row per key
    crosses into Spark.
    """
    options.setdefault("set_size", 1)
    return read_partitioned(spark, connection, source, keys, select=select, per_key=True, **options)


def read_query(
    spark: SparkSession,
    connection: Connection,
    sql: str,
    *,
    schema: StructType | str | None = None,
    split: tuple[str, int] | None = None,
) -> DataFrame:
    """Run one caller query and return its rows with the schema inferred from the result.

    With ``split=(integer expr, m)`` the query runs as ``m`` statements, each
    keeping the rows whose ``MOD(expr, m)`` is its part, so a whole-table read
    is spread over ``m`` tasks.
    """
    if not sql or not sql.strip():
        raise ValueError("invalid read: query text is empty")
    if connection is None:
        raise ValueError("invalid read: no connection given")
    declared = parse_schema(spark, schema)
    if isinstance(connection, JdbcSettings):
        return jdbc_reader.read_query(spark, connection, sql, schema=declared, split=split)
    return dbapi_reader.run_query(spark, connection, sql, schema=declared, split=split)


def redistribute_rows(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread rows evenly over ``num_partitions`` partitions; the rows do not change."""
    if num_partitions < 1:
        raise ValueError("redistribution needs at least one partition")
    return df.repartition(num_partitions)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with ``n_rows``, the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
