"""Key profiling before a read: distinct counts, heavy keys and the largest keys.

These help choose partition keys and batch sizes. All of them are
aggregations with map-side partial aggregation, so only sketches or per-key
counts cross the shuffle, never rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanread.plans.batching import materialize


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct non-NULL values per column, in one pass.

    Uses HyperLogLog++ sketches (``approx_count_distinct``) merged across
    tasks; ``rsd`` is the relative standard deviation of each estimate.
    Output: ``column_name``, ``distinct_estimate`` (DOUBLE).
    """
    aggs = [F.approx_count_distinct(F.col(c), rsd).cast("double").alias(c) for c in columns]
    one_row = df.agg(*aggs)
    return one_row.unpivot([], list(columns), "column_name", "distinct_estimate")


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key tuple (NULL forms its own key); partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def heavy_keys(counts: DataFrame, keys: Sequence[str], min_share: float = 0.05) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their ``share_estimate``.

    ``counts`` has one row per key with ``n_rows``. The total is one global
    sum (a single number brought to the driver), so the result is exact
    whenever the counts are. At most ``1 / min_share`` keys can qualify.
    """
    counts = materialize(counts)  # read twice, counted once
    total = counts.agg(F.sum("n_rows").alias("t")).first()["t"] or 0
    if total == 0:
        return counts.select(*keys, F.lit(0.0).alias("share_estimate")).limit(0)
    share = F.col("n_rows") / F.lit(float(total))
    return counts.select(*keys, share.alias("share_estimate")).where(share >= F.lit(min_share))


def top_keys(counts: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` keys with most rows: ties by key in code-point order, NULL last.

    Output: ``position`` (1-based INT), the key, ``n_rows``. Spark keeps only
    the top ``n`` rows per task before merging.
    """
    ordering = [F.col("n_rows").desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*ordering).limit(n)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias("position"), key, "n_rows")
