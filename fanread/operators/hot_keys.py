"""Partitioned reads that split heavy keys over several tasks.

A key holding a large share of the rows is a single statement in a plain
partitioned read, so one task reads all of it. Here key discovery also
counts the rows of every key (``GROUP BY`` instead of ``DISTINCT``, the same
work for the database); batches holding a key with at least ``min_share`` of
all rows -- at most ``1 / min_share`` such keys exist -- are read in
``parts`` statements each, split on ``MOD(split_expr, parts)``, and all
other batches are read as usual, in the same pass.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from .read import read_partitioned


def read_splitting_hot_keys(
    spark: SparkSession,
    connection,
    source: str,
    keys: str | Sequence[str],
    split_expr: str,
    *,
    parts: int = 8,
    min_share: float = 0.05,
    **options,
) -> DataFrame:
    """Same rows as :func:`read_partitioned`; batches with a heavy key are read by ``parts`` tasks."""
    return read_partitioned(
        spark, connection, source, keys, hot_split=(split_expr, parts, min_share), **options
    )
