"""Bound-parameter read path: Spark tasks that open DB-API connections.

Key discovery runs as one Spark task; the discovered keys stay distributed.
Each fetch task receives the key tuples of its batches (routed by
``repartitionById`` so that a batch never spans two tasks), opens one
connection from the caller's factory, runs one statement per batch with the
keys bound as parameters and streams the result back as Arrow batches.
"""

from __future__ import annotations

from typing import Any, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..plans.batching import Batches
from ..plans.spec import ReadSpec
from ..plans.sql import counted_discovery_sql, discovery_sql, fetch_sql, key_probe_sql, output_probe_sql, union_sql
from .arrow_io import (
    FETCH_ROWS,
    arrow_to_spark,
    combine_small,
    execute_arrow,
    probe_arrow_schema,
    sample_arrow_schema,
    spark_to_arrow,
    with_column,
)
from .connections import MARK, ConnectionFactory, bind


#: Statements for each core that a read sized by rows may have.
STATEMENTS_PER_CORE = 8
#: Select lists for single keys that one statement may join; databases limit them.
SELECTS = 200


def probe_schema(factory: ConnectionFactory, sql: str, sample_sql: str | None = None, untyped: bool = False) -> StructType:
    """Column names and types of a statement, found on the driver.

    ``sql`` returns no rows and suffices where the driver reports types. Others
    run ``sample_sql``, the same statement with rows, and the types of its first
    rows' values count. A column without any value is text, or with ``untyped``
    keeps the null type.
    """
    conn = factory.connect()
    try:
        arrow = probe_arrow_schema(conn, sql)
        if arrow is None:
            arrow = sample_arrow_schema(conn, factory.dialect.first_rows(sample_sql or sql, FETCH_ROWS))
    finally:
        conn.close()
    if not untyped:
        arrow = pa.schema([f.with_type(pa.string()) if pa.types.is_null(f.type) else f for f in arrow])
    return arrow_to_spark(arrow)


def discover_keys(
    spark: SparkSession,
    factory: ConnectionFactory,
    spec: ReadSpec,
    key_schema: StructType | None = None,
    split: tuple[str, int] | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Distinct key tuples of the filtered source, computed by the database.

    With ``count_column`` each tuple comes with its number of rows (a
    ``GROUP BY`` instead of ``DISTINCT``: the same work for the database).

    By default one statement in one task. With ``split=(int_expr, m)`` the
    discovery runs as ``m`` statements in ``m`` tasks, each over the rows
    whose ``MOD(int_expr, m)`` is its part, and Spark merges their distinct
    keys (partial de-duplication before the shuffle).
    """
    quote = factory.dialect.quote
    if key_schema is None:
        key_schema = probe_schema(factory, key_probe_sql(spec, quote), key_probe_sql(spec, quote, rows=True))
    if count_column:
        key_schema = StructType(list(key_schema.fields) + [StructField(count_column, LongType(), True)])
    target = spark_to_arrow(key_schema)
    connect = factory.connect
    dialect = factory.dialect
    parts = split[1] if split else 1

    def text(s: ReadSpec) -> str:
        return counted_discovery_sql(s, quote, count_column) if count_column else discovery_sql(s, quote)

    def statement(part: int) -> str:
        if split is None:
            return text(spec)
        cond = f"{dialect.mod(split[0], parts)} = {part}"
        if part == 0:
            cond = f"({cond} OR ({split[0]}) IS NULL)"
        where = cond if spec.where is None else f"({spec.where}) AND {cond}"
        return text(spec.with_(where=where))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_ids = []
        for b in batches:
            part_ids.extend(b.column(0).to_pylist())
        conn = None
        try:
            for part in part_ids:
                conn = conn or connect()
                yield from execute_arrow(conn, statement(int(part)), [], target)
        finally:
            if conn is not None:
                conn.close()

    found = spark.range(0, parts, 1, parts).mapInArrow(run, key_schema)
    if parts == 1:
        return found
    if count_column:
        names = [f.name for f in key_schema.fields[:-1]]
        return found.groupBy(*names).agg(F.sum(count_column).alias(count_column))
    return found.distinct()


def run_query(
    spark: SparkSession,
    factory: ConnectionFactory,
    sql: str,
    schema: StructType | None = None,
    params: Sequence[Any] = (),
    split: tuple[str, int] | None = None,
) -> DataFrame:
    """One caller statement with the schema inferred from its result.

    Without ``split`` the statement runs in one task. With
    ``split=(int_expr, m)`` it runs as ``m`` statements in ``m`` tasks, part
    ``i`` keeping the rows whose ``MOD(int_expr, m)`` is ``i`` (NULLs in part 0).
    """
    if schema is None:
        schema = probe_schema(factory, f"SELECT * FROM ({sql}) fanread_probe WHERE 1 = 0", sql)
    target = spark_to_arrow(schema)
    connect = factory.connect
    bound = list(params)
    dialect = factory.dialect
    parts = split[1] if split else 1

    def statement(part: int) -> str:
        if split is None:
            return sql
        cond = f"{dialect.mod(split[0], parts)} = {part}"
        if part == 0:
            cond = f"({cond} OR ({split[0]}) IS NULL)"
        return f"SELECT * FROM ({sql}) fanread_q WHERE {cond}"

    def run(batches):
        part_ids = []
        for b in batches:
            part_ids.extend(b.column(0).to_pylist())
        conn = None
        try:
            for part in part_ids:
                conn = conn or connect()
                yield from execute_arrow(conn, statement(int(part)), bound, target)
        finally:
            if conn is not None:
                conn.close()

    return spark.range(0, parts, 1, parts).mapInArrow(run, schema)


def fetch_batches(
    batches: Batches,
    factory: ConnectionFactory,
    spec: ReadSpec,
    out_schema: StructType,
    *,
    batch_column: str | None = "batch_id",
    per_key: bool = False,
    split: tuple[str, int] | None = None,
    num_tasks: int | None = None,
    one_task_per_batch: bool = False,
    split_batches: Sequence[int] | None = None,
    ranges: bool = False,
    each_key: bool = False,
    rows_per_statement: int | None = None,
) -> DataFrame:
    """One statement per key batch (or per batch and split part), run in Spark tasks.

    ``split=(expr, m)`` divides every batch into ``m`` statements on
    ``MOD(expr, m)`` (NULLs go to part 0), so a single hot key is read by
    ``m`` tasks instead of one. By default there are at most twice as many
    tasks as the cluster has cores, each running its statements one after
    another on one connection; ``num_tasks`` sets another cap and
    ``one_task_per_batch`` gives every statement a task of its own. With
    ``split_batches`` (a short list of batch ids) only those batches are split.
    ``ranges`` binds the first and last key of each batch of ordered keys found
    by discovery (a batch is a run of consecutive keys), in place of a list of
    all its keys. ``each_key`` runs the select list for every key tuple by
    itself, joined by ``UNION ALL``. With ``rows_per_statement`` the batches
    come with their keys' row counts: each is divided into as many statements
    as it needs, and every task reads about as many rows.
    """
    spark = batches.frame.sparkSession
    names = list(spec.names)
    # In parentheses, so that a comparison used as a key stays one operand.
    key_exprs = [f"({k})" for k in spec.keys]
    dialect = factory.dialect
    quote = dialect.quote
    parts = split[1] if split else 1
    full_schema = out_schema
    if batch_column:
        full_schema = StructType(list(out_schema.fields) + [StructField(batch_column, LongType(), False)])
    if batches.n_batches == 0:
        return spark.createDataFrame([], full_schema)
    if rows_per_statement is not None:
        routed, tasks = _statements_by_rows(batches, names, rows_per_statement, num_tasks)
    else:
        cap = None if one_task_per_batch else num_tasks or 2 * spark.sparkContext.defaultParallelism
        routed, tasks = _statements(batches, names, parts, split_batches, cap)
    routed = routed.repartitionById(tasks, F.col("_fr_task").cast("int")).sortWithinPartitions("_fr_batch", "_fr_sub")

    data_target = spark_to_arrow(out_schema)
    full_target = spark_to_arrow(full_schema)
    connect = factory.connect
    paramstyle = factory.paramstyle
    split_expr = split[0] if split else None
    add_batch = bool(batch_column)

    def predicate(tuples: list[tuple]) -> tuple[str, list[Any]]:
        if not ranges:
            return dialect.bound_predicate(key_exprs, tuples, MARK)
        first, last = min(tuples, key=_rank), max(tuples, key=_rank)
        if len(names) > 1:
            low, params = dialect.from_key(key_exprs, first, MARK)
            high, more = dialect.before_key(key_exprs, last, MARK, included=True)
            return f"{low} AND {high}", params + more
        if last[0] is None:
            return f"{key_exprs[0]} IS NULL", []
        lowest = min((t for t in tuples if t[0] is not None), key=_rank)
        null = f" OR {key_exprs[0]} IS NULL" if first[0] is None else ""
        return f"{key_exprs[0]} BETWEEN {MARK} AND {MARK}{null}", [*lowest, *last]

    def statements(tuples: list[tuple], sub: int, n_parts: int) -> Iterator[tuple[str, list[Any]]]:
        if each_key:
            for at in range(0, len(tuples), SELECTS):
                found = [predicate([t]) for t in tuples[at : at + SELECTS]]
                yield union_sql(spec, [p for p, _ in found], quote), [v for _, params in found for v in params]
            return
        pred, params = predicate(tuples)
        if n_parts > 1:
            part = f"{dialect.mod(split_expr, n_parts)} = {sub}"
            if sub == 0:
                part = f"({part} OR ({split_expr}) IS NULL)"
            pred = f"({pred}) AND {part}"
        yield fetch_sql(spec, pred, quote, per_key=per_key), params

    def run(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = None
        current = None
        tuples: list[tuple] = []

        def flush():
            nonlocal conn
            batch_id, sub, n_parts = current
            for sql, params in statements(tuples, sub, n_parts):
                if conn is None:
                    conn = connect()
                for rb in execute_arrow(conn, *bind(sql, [dialect.bindable(v) for v in params], paramstyle), data_target):
                    yield with_column(rb, batch_column, batch_id, full_target) if add_batch else rb

        try:
            for rb in inputs:
                cols = rb.to_pydict()
                units = list(zip(cols["_fr_batch"], cols["_fr_sub"], cols["_fr_parts"]))
                for unit, key in zip(units, zip(*(cols[n] for n in names))):
                    if current is not None and unit != current:
                        yield from flush()
                        tuples = []
                    current = unit
                    tuples.append(key)
            if current is not None:
                yield from flush()
        finally:
            if conn is not None:
                conn.close()

    def run_combined(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from combine_small(run(inputs))

    return routed.mapInArrow(run_combined, full_schema)


def _rank(key: tuple) -> list[tuple]:
    """Sorts key tuples as Spark does: NULL first, NaN last."""
    return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in key]


def _statements(
    batches: Batches, names: Sequence[str], parts: int, split_batches: Sequence[int] | None, cap: int | None
) -> tuple[DataFrame, int]:
    """The keys of each statement with the task that runs it, and the number of tasks.

    Every batch, or only ``split_batches``, is divided into ``parts``
    statements. They are numbered without gaps, so that all tasks get equally
    many.
    """
    hot_ids = sorted(set(split_batches or ()))
    batch = F.col("batch_id")
    if split_batches is None:
        n_units, n_parts, earlier = batches.n_batches * parts, F.lit(parts), batch
    else:
        n_units = batches.n_batches + len(hot_ids) * (parts - 1)
        n_parts = F.when(batch.isin(hot_ids), parts).otherwise(1) if hot_ids else F.lit(1)
        earlier = sum((F.when(batch > h, 1).otherwise(0) for h in hot_ids), F.lit(0))
    unit = batch + earlier * (parts - 1) + F.col("_fr_sub")
    tasks = min(n_units, cap) if cap else n_units
    frame = batches.frame.withColumn("_fr_parts", n_parts).withColumn("_fr_sub", F.explode(F.sequence(F.lit(0), F.col("_fr_parts") - 1)))
    return frame.select(*names, batch.alias("_fr_batch"), "_fr_sub", "_fr_parts", F.pmod(unit, F.lit(tasks)).alias("_fr_task")), tasks


def _statements_by_rows(batches: Batches, names: Sequence[str], rows: int, num_tasks: int | None) -> tuple[DataFrame, int]:
    """Like ``_statements``, for about ``rows`` rows a statement, from the rows of each key and of the keys before it.

    All statements of a divided batch look at all of its rows, so in a large
    read they get more rows each: their number stays within what keeps the
    cores busy, and the work grows with the rows, not with their square.
    """
    total = batches.frame.agg(F.sum("fr_rows")).first()[0] or 1
    most = STATEMENTS_PER_CORE * batches.frame.sparkSession.sparkContext.defaultParallelism
    rows = max(rows, -(-total // most))
    tasks = num_tasks or -(-total // rows)
    batch = Window.partitionBy("batch_id")
    frame = batches.frame.select("*", F.sum("fr_rows").over(batch).alias("_fr_rows"), F.min("fr_before").over(batch).alias("_fr_start"))
    frame = frame.withColumn("_fr_parts", F.greatest(F.lit(1), F.ceil(F.col("_fr_rows") / rows)).cast("int"))
    frame = frame.withColumn("_fr_sub", F.explode(F.sequence(F.lit(0), F.col("_fr_parts") - 1)))
    start = F.col("_fr_start") + F.col("_fr_rows") * F.col("_fr_sub") / F.col("_fr_parts")
    task = F.least(F.floor(start / total * tasks), F.lit(tasks - 1))
    return frame.select(*names, F.col("batch_id").alias("_fr_batch"), "_fr_sub", "_fr_parts", task.alias("_fr_task")), tasks


def fetch_ranges(
    spark: SparkSession,
    factory: ConnectionFactory,
    spec: ReadSpec,
    bounds: DataFrame,
    n_ranges: int,
    key_exprs: Sequence[str],
    out_schema: StructType,
    range_column: str,
) -> DataFrame:
    """One statement, in a task of its own, for each row of ``bounds``.

    ``first`` and ``next`` are structs of key values: a range starts at the one
    and ends before the other; null leaves it open. ``range_id`` counts from 0.
    """
    full_schema = StructType(list(out_schema.fields) + [StructField(range_column, LongType(), False)])
    data_target, full_target = spark_to_arrow(out_schema), spark_to_arrow(full_schema)
    connect, dialect, paramstyle = factory.connect, factory.dialect, factory.paramstyle

    def run(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in inputs for row in batch.to_pylist()):
            low, params = dialect.from_key(key_exprs, list(row["first"].values()), MARK) if row["first"] else ("1 = 1", [])
            high, more = dialect.before_key(key_exprs, list(row["next"].values()), MARK) if row["next"] else ("1 = 1", [])
            bound = bind(fetch_sql(spec, f"{low} AND {high}", dialect.quote), [dialect.bindable(v) for v in params + more], paramstyle)
            conn = connect()
            try:
                for found in execute_arrow(conn, *bound, data_target):
                    yield with_column(found, range_column, row["range_id"], full_target)
            finally:
                conn.close()

    routed = bounds.select("range_id", "first", "next").repartitionById(n_ranges, F.col("range_id").cast("int"))
    return routed.mapInArrow(run, full_schema)


def output_schema(
    factory: ConnectionFactory, spec: ReadSpec, per_key: bool = False, untyped: bool = False
) -> StructType:
    quote = factory.dialect.quote
    with_rows = output_probe_sql(spec, quote, per_key=per_key, rows=True)
    return probe_schema(factory, output_probe_sql(spec, quote, per_key=per_key), with_rows, untyped)


def fetch_each(
    params: DataFrame,
    factory: ConnectionFactory,
    sql: str,
    param_columns: Sequence[str],
    schema: StructType | None = None,
    *,
    carry: Sequence[str] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Run ``sql`` once per row of ``params``, binding ``param_columns`` in order.

    The parameters never reach the driver: rows are spread over tasks and each
    task binds and runs them with its own connection. ``carry`` columns of the
    parameter row are put in front of every row its statement returns. A
    parameter row that repeats runs again and repeats its rows.
    """
    spark = params.sparkSession
    if schema is None:
        probe = sql
        conn = factory.connect()
        try:
            arrow = probe_arrow_schema(
                conn, f"SELECT * FROM ({probe}) fanread_probe WHERE 1 = 0"
            ) if "?" not in probe else _probe_with_nulls(conn, probe, len(param_columns))
        finally:
            conn.close()
        if arrow is None:
            raise ValueError("the connection cannot report result types; pass schema=")
        schema = arrow_to_spark(arrow)
    carry_fields = [params.schema[c] for c in carry]
    full_schema = StructType(carry_fields + list(schema.fields))
    data_target = spark_to_arrow(schema)
    full_target = spark_to_arrow(full_schema)
    cols = list(carry) + [c for c in param_columns]
    frame = params.select(*[F.col(c).alias(f"_fr_{i}") for i, c in enumerate(cols)])
    # Spread parameter rows round-robin so that requests for hot keys do not
    # pile up in the task that happened to read them.
    frame = frame.repartition(num_tasks or 2 * spark.sparkContext.defaultParallelism)
    connect = factory.connect
    n_carry = len(carry)
    n_params = len(param_columns)

    def run(inputs):
        conn = None
        try:
            for rb in inputs:
                data = rb.to_pydict()
                columns = [data[f"_fr_{i}"] for i in range(n_carry + n_params)]
                for i in range(rb.num_rows):
                    bound = [columns[n_carry + j][i] for j in range(n_params)]
                    if conn is None:
                        conn = connect()
                    for out in execute_arrow(conn, sql, bound, data_target):
                        if n_carry:
                            arrays = [
                                pa.repeat(pa.scalar(columns[j][i], full_target.field(j).type), out.num_rows)
                                for j in range(n_carry)
                            ] + list(out.columns)
                            yield pa.RecordBatch.from_arrays(arrays, schema=full_target)
                        else:
                            yield out
        finally:
            if conn is not None:
                conn.close()

    def run_combined(inputs):
        yield from combine_small(run(inputs))

    return frame.mapInArrow(run_combined, full_schema)


def _probe_with_nulls(conn, sql: str, n: int):
    from .arrow_io import _is_duckdb

    if not _is_duckdb(conn):
        return None
    return conn.sql(f"SELECT * FROM ({sql}) fanread_probe LIMIT 0", params=[None] * n).to_arrow_table().schema
