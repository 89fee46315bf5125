"""Key batching: number the distinct key tuples and cut them into batches.

Batch ``b`` holds the key tuples ranked ``b*S`` to ``b*S + S - 1`` in key
order (NULLs first), so every batch is full except possibly the last, and
there are exactly ``ceil(K / S)`` batches for ``K`` keys.

Key sets of every size are numbered distributed: a range-partitioned sort spreads
the keys over tasks, each partition's row count (one number per partition)
gives its offset, and each key's rank is its partition offset plus its
position inside the partition, so no single task or the driver holds the key
set. The sorted keys are materialized (checkpointed when the session names a checkpoint directory,
else persisted) so that every later use sees the same numbering and the
database is asked for its keys once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_order(names: Sequence[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` exactly once and cut its lineage where the session allows it.

    The rows are persisted first, so that the checkpoint write reuses them
    instead of computing them again. With ``spark.checkpoint.dir`` set (the
    shared folder of a cluster) they are then checkpointed there and the
    persisted copy is released; otherwise they stay persisted to memory and
    disk, which spares recomputation but keeps the lineage.
    """
    spark = df.sparkSession
    try:
        ckpt = spark.sparkContext.getCheckpointDir()
    except Exception:
        ckpt = None
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    if ckpt:
        out = held.checkpoint(eager=True)
        held.unpersist()
        return out
    held.count()
    return held


@dataclass(frozen=True)
class Batches:
    """Key tuples with their ``batch_id``, and the counts the plan needs."""

    frame: DataFrame
    n_keys: int
    n_batches: int
    set_size: int


def _persist(df: DataFrame) -> tuple[DataFrame, int]:
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    return held, held.count()


def number_keys(
    keys: DataFrame, names: Sequence[str], index_column: str = "key_index", carry: Sequence[str] = (), rows: str | None = None
):
    """Dense 0-based rank of each distinct key tuple in key order; returns (frame, K).

    ``carry`` columns (such as a per-key row count) travel with their key. If
    ``rows`` names one that counts rows, ``fr_before`` says how many rows the
    keys before this one have.
    """
    names, carry = list(names), list(carry)
    # The source is asked for its keys once: they are persisted and counted
    # before anything else reads them.
    found, k = _persist(keys.select(*names, *carry))
    if k == 0:
        before = [F.lit(0).cast("long").alias("fr_before")] if rows else []
        return found.select(*names, *carry, *before, F.lit(0).cast("long").alias(index_column)), 0
    ordered = materialize(found.orderBy(*key_order(names)))
    found.unpersist()
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_fr_part"),
        F.monotonically_increasing_id().alias("_fr_mono"),
    )
    weight = F.sum(rows) if rows else F.lit(0)
    parts = tagged.groupBy("_fr_part").agg(F.count(F.lit(1)).alias("k"), weight.alias("n")).collect()
    counts = {r["_fr_part"]: r["k"] for r in parts}
    n_parts = max(counts) + 1
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_fr_part") + 1)
    local = F.col("_fr_mono") - F.shiftleft(F.col("_fr_part").cast("long"), 33)
    if rows is None:
        return tagged.select(*names, *carry, (offset + local).alias(index_column)), running
    sums = {r["_fr_part"]: r["n"] for r in parts}
    starts = [0, *accumulate(sums.get(p, 0) for p in range(n_parts))]
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_fr_part") + 1)
    earlier = Window.partitionBy("_fr_part").orderBy("_fr_mono").rowsBetween(Window.unboundedPreceding, -1)
    before = (start + F.coalesce(F.sum(rows).over(earlier), F.lit(0))).alias("fr_before")
    return tagged.select(*names, *carry, before, (offset + local).alias(index_column)), running


def assign_batches(
    keys: DataFrame,
    names: Sequence[str],
    set_size: int,
    batch_column: str = "batch_id",
    carry: Sequence[str] = (),
    rows: str | None = None,
) -> Batches:
    """Attach ``batch_id = rank // set_size`` to every distinct key tuple; ``rows`` as in ``number_keys``."""
    if set_size < 1:
        raise ValueError("batch size must be at least 1")
    frame, k = number_keys(keys, names, carry=carry, rows=rows)
    before = ["fr_before"] if rows else []
    out = frame.select(*names, *carry, *before, F.expr(f"key_index div {int(set_size)}").alias(batch_column))
    n_batches = -(-k // set_size)
    return Batches(out, k, n_batches, set_size)


def plan_summary(batches: Batches, batch_column: str = "batch_id") -> DataFrame:
    """One row per batch with the number of key tuples it serves."""
    return batches.frame.groupBy(batch_column).agg(F.count(F.lit(1)).alias("n_keys"))
