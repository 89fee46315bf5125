"""JDBC read path: Spark's own JDBC source with one predicate per key batch.

``spark.read.jdbc(url, table, predicates=[...])`` creates one partition per
predicate, so partition ``i`` is exactly batch ``i``. Predicates are plain
SQL text, so key values are rendered as escaped literals by the dialect.
They have to be known on the driver. A single integer, decimal, date or
timestamp key found by discovery needs only two values per batch: batches are
runs of consecutive keys in sort order, so ``k BETWEEN first AND last``
selects exactly one batch. Text and composite keys beyond ``max_driver_keys``
are put in order by the database itself, whose order of text may be any, and
read in ranges that start at every ``set_size``-th key. Only longer lists of
keys that the caller gives are refused, with a pointer to the
connection-factory path, where keys stay distributed.

Catalyst still prunes columns and pushes later simple filters into each
partition's statement.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ..plans.batching import assign_batches
from ..plans.spec import ReadSpec
from ..plans.sql import discovery_sql, key_probe_sql
from .connections import MARK, JdbcSettings

MAX_DRIVER_KEYS = 100_000


def _reader(spark: SparkSession, settings: JdbcSettings):
    r = spark.read.format("jdbc").option("url", settings.url)
    for k, v in settings.properties().items():
        r = r.option(k, v)
    return r


def query_frame(spark: SparkSession, settings: JdbcSettings, sql: str, prefix: str | None = None) -> DataFrame:
    """One statement; a WITH prefix goes through ``prepareQuery``, outside Spark's subquery."""
    reader = _reader(spark, settings).option("query", sql)
    if prefix:
        reader = reader.option("prepareQuery", prefix.strip() + " ")
    return reader.load()


def _hidden(i: int) -> str:
    return f"fr_key_{i}"


def discover_keys(spark: SparkSession, settings: JdbcSettings, spec: ReadSpec) -> DataFrame:
    dialect = settings.sql_dialect()
    quote = dialect.quote
    names = list(spec.names)
    bare = spec.with_(prefix_sql=None)
    prefix = spec.prefix_sql
    if dialect.name == "derby":
        # Derby compares VARCHAR with blank padding; discovering each string
        # key together with its length keeps 'a' and 'a ' apart.
        probe = query_frame(spark, settings, key_probe_sql(bare, quote), prefix).schema
        exprs = []
        for k, n, f in zip(spec.keys, names, probe.fields):
            exprs.append(f"{k} AS {quote(n)}")
            if isinstance(f.dataType, StringType):
                exprs.append(f"LENGTH({k}) AS {quote(n + '__len')}")
        where = f" WHERE ({spec.where})" if spec.where is not None else ""
        sql = f"SELECT DISTINCT {', '.join(exprs)} FROM {spec.source}{where}"
        return query_frame(spark, settings, sql, prefix).select(*names)
    return query_frame(spark, settings, discovery_sql(bare, quote), prefix)


def count_keys(spark: SparkSession, settings: JdbcSettings, spec: ReadSpec, count_column: str) -> DataFrame:
    """Rows per key tuple in one statement, grouped so that no two distinct keys merge."""
    dialect = settings.sql_dialect()
    quote = dialect.quote
    keys = ", ".join(f"{k} AS {quote(n)}" for k, n in zip(spec.keys, spec.names))
    where = f" WHERE ({spec.where})" if spec.where is not None else ""
    group = ", ".join(dialect.exact_group_by(spec.keys))
    sql = f"SELECT {keys}, COUNT(*) AS {quote(count_column)} FROM {spec.source}{where} GROUP BY {group}"
    return query_frame(spark, settings, sql, spec.prefix_sql)


_RANGE_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)


def _range_predicates(batches, name: str, ref: str, dialect) -> tuple[list[str], list[int]]:
    """One ``BETWEEN`` predicate per batch from its first and last key (one row per batch)."""
    col = F.col(name)
    bounds = (
        batches.frame.groupBy("batch_id")
        .agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.max(col.isNull().cast("int")).alias("has_null"))
        .orderBy("batch_id")
        .collect()
    )
    preds, labels = [], []
    for b in bounds:
        parts = []
        if b["lo"] is not None:
            parts.append(f"{ref} BETWEEN {dialect.literal(b['lo'])} AND {dialect.literal(b['hi'])}")
        if b["has_null"]:
            parts.append(f"{ref} IS NULL")
        preds.append(" OR ".join(parts))
        labels.append(b["batch_id"])
    return preds, labels


def _ordered_ranges(spark: SparkSession, settings: JdbcSettings, spec: ReadSpec, refs: list[str]) -> list[str]:
    """One predicate for each run of ``set_size`` keys in the database's own order, NULL first.

    Keys that the database holds to be equal are one key here.
    """
    dialect = settings.sql_dialect()
    names = [dialect.quote(n) for n in spec.names]
    order = [term for n in names for term in (f"CASE WHEN {n} IS NULL THEN 0 ELSE 1 END", n)]
    distinct = discovery_sql(spec.with_(prefix_sql=None), dialect.quote)
    keys = query_frame(spark, settings, dialect.in_order(f"SELECT * FROM ({distinct}) fr_keys", order), spec.prefix_sql)
    # One statement gives one partition, in which rows are numbered as they come.
    numbered = keys.toDF(*spec.names).select(F.struct(*spec.names).alias("first"), F.monotonically_increasing_id().alias("place"))
    starts = [tuple(r["first"]) for r in numbered.where(F.col("place") % spec.set_size == 0).orderBy("place").collect()]
    preds = []
    for i in range(len(starts)):
        ends = [dialect.from_key(refs, starts[i], MARK)] if i else []
        ends += [dialect.before_key(refs, starts[i + 1], MARK)] if i + 1 < len(starts) else []
        preds.append(" AND ".join(f"({dialect.written(sql, values, MARK)})" for sql, values in ends) or "1 = 1")
    return preds


def _key_groups(batches, names, max_keys, count_column=None) -> list[tuple[int, list[tuple], int, int]]:
    """(batch_id, key tuples, rows of the largest key, rows) per batch, collected to render literal predicates."""
    if batches.n_keys > max_keys:
        raise ValueError(
            f"{batches.n_keys} key tuples exceed max_driver_keys={max_keys} for a JDBC read; "
            "read through a ConnectionFactory, which keeps keys on the executors"
        )
    rows = batches.frame.orderBy("batch_id").collect()
    groups = []
    for batch_id, group in groupby(rows, key=lambda r: r["batch_id"]):
        group = list(group)
        tuples = [tuple(r[n] for n in names) for r in group]
        counts = [r[count_column] or 0 for r in group] if count_column else [0]
        groups.append((batch_id, tuples, max(counts), sum(counts)))
    return groups


def read_partitioned(
    spark: SparkSession,
    settings: JdbcSettings,
    spec: ReadSpec,
    *,
    schema: StructType | None = None,
    batch_column: str | None = None,
    per_key: bool = False,
    key_frame: DataFrame | None = None,
    split: tuple[str, int] | None = None,
    max_driver_keys: int = MAX_DRIVER_KEYS,
    num_tasks: int | None = None,
    hot_split: tuple[str, int, float] | None = None,
    range_predicates: bool = False,
) -> DataFrame:
    """One JDBC partition per batch (per batch and split part with ``split``).

    ``hot_split=(int_expr, m, min_share)`` counts rows per key during
    discovery and reads only the batches holding a key with at least
    ``min_share`` of all rows as ``m`` partitions. ``num_tasks`` coalesces
    the partitions after the batch label is taken, which caps the number of
    concurrent connections to the database. ``range_predicates`` asks for
    ranges of keys even below ``max_driver_keys``.
    """
    dialect = settings.sql_dialect()
    quote = dialect.quote
    names = list(spec.names)
    hidden = [_hidden(i) for i in range(len(names))]
    count_column = None
    if hot_split is not None:
        if key_frame is not None:
            raise ValueError("hot-key splitting discovers its keys; give no key_frame")
        count_column = "fr_rows"
        found = count_keys(spark, settings, spec, count_column)
        split = (hot_split[0], hot_split[1])
    elif key_frame is not None:
        found = key_frame.toDF(*names).distinct()
    else:
        found = discover_keys(spark, settings, spec)
    carry = [count_column] if count_column else []
    batches = assign_batches(found, names, spec.set_size, carry=carry)
    key_refs = [quote(h) for h in hidden]
    ranged = key_frame is None and hot_split is None and (range_predicates or batches.n_keys > max_driver_keys)
    groups = [] if ranged else _key_groups(batches, names, max_driver_keys, count_column)

    props = settings.properties()
    if spec.prefix_sql and spec.prefix_sql.strip():
        # Spark places each predicate around the table subquery; the WITH
        # prefix must come before all of it.
        props["prepareQuery"] = spec.prefix_sql.strip() + " "
    where = f" WHERE ({spec.where})" if spec.where is not None else ""
    keys_sql = ", ".join(f"{k} AS {quote(h)}" for k, h in zip(spec.keys, hidden))
    split_sql = ""
    if split is not None:
        split_sql = f", {split[0]} AS {quote('fr_split')}"
    if per_key:
        group = ", ".join(dialect.exact_group_by(spec.keys))
        inner = f"SELECT {keys_sql}, {spec.select_list} FROM {spec.source}{where} GROUP BY {group}"
    elif spec.select is None:
        # Some databases reject "*, expr"; qualify the star through an alias.
        inner = f"SELECT fr_src.*, {keys_sql}{split_sql} FROM (SELECT * FROM {spec.source}{where}) fr_src"
    else:
        inner = f"SELECT {spec.select_list}, {keys_sql}{split_sql} FROM {spec.source}{where}"
    table = f"({inner}) fanread_q"

    total = sum(g[3] for g in groups) if count_column else 0
    preds: list[str] = []
    labels: list[int] = []
    if ranged:
        if len(names) == 1 and isinstance(found.schema[names[0]].dataType, _RANGE_TYPES):
            preds, labels = _range_predicates(batches, names[0], key_refs[0], dialect)
        else:
            preds = _ordered_ranges(spark, settings, spec, key_refs)
            labels = list(range(len(preds)))
        if split is not None:
            ref, parts = quote("fr_split"), split[1]
            preds = [
                f"({p}) AND " + (f"({dialect.mod(ref, parts)} = 0 OR {ref} IS NULL)" if i == 0
                                 else f"{dialect.mod(ref, parts)} = {i}")
                for p in preds for i in range(parts)
            ]
            labels = [b for b in labels for _ in range(parts)]
    for batch_id, tuples, n_rows, _ in groups:
        pred = dialect.literal_predicate(key_refs, tuples)
        hot = hot_split is None or (count_column and n_rows >= hot_split[2] * total)
        if split is None or not hot:
            preds.append(pred)
            labels.append(batch_id)
            continue
        ref, parts = quote("fr_split"), split[1]
        for i in range(parts):
            cond = f"{dialect.mod(ref, parts)} = {i}"
            if i == 0:
                cond = f"({cond} OR {ref} IS NULL)"
            preds.append(f"({pred}) AND {cond}")
            labels.append(batch_id)
    df = spark.read.jdbc(settings.url, table, predicates=preds, properties=props)
    if batch_column:
        # Partition i of the scan runs predicate i.
        label = F.element_at(F.array(*[F.lit(b).cast("long") for b in labels]), F.spark_partition_id() + 1)
        df = df.withColumn(batch_column, label) if labels else df.withColumn(batch_column, F.lit(0).cast("long"))
    if per_key:
        out_cols = [F.col(h).alias(n) for h, n in zip(hidden, names)] + [
            F.col(c) for c in df.columns if c not in hidden and c != batch_column
        ]
        if batch_column:
            out_cols.append(F.col(batch_column))
        df = df.select(*out_cols)
    else:
        df = df.drop(*hidden, "fr_split")
    if schema is not None:
        df = cast_by_position(df, schema, keep=[batch_column] if batch_column else [])
    if num_tasks and num_tasks < len(preds):
        df = df.coalesce(num_tasks)
    return df


def cast_by_position(df: DataFrame, schema: StructType, keep: list[str] = ()) -> DataFrame:
    cols = [c for c in df.columns if c not in keep]
    if len(cols) != len(schema.fields):
        raise ValueError(f"declared schema has {len(schema.fields)} columns, the read returns {len(cols)}")
    out = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, schema.fields)]
    return df.select(*out, *[F.col(k) for k in keep])


def read_query(
    spark: SparkSession,
    settings: JdbcSettings,
    sql: str,
    *,
    schema: StructType | None = None,
    split: tuple[str, int] | None = None,
) -> DataFrame:
    if split is None:
        df = query_frame(spark, settings, sql)
    else:
        dialect = settings.sql_dialect()
        expr, parts = split
        preds = []
        for i in range(parts):
            cond = f"{dialect.mod(expr, parts)} = {i}"
            preds.append(f"({cond} OR ({expr}) IS NULL)" if i == 0 else cond)
        df = spark.read.jdbc(settings.url, f"({sql}) fanread_q", predicates=preds, properties=settings.properties())
    if schema is not None:
        df = cast_by_position(df, schema)
    return df
