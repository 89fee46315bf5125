"""Keeps an extracted copy of a live table up to date from its change log.

A change counts from the moment at which its transaction committed, not from
the number that it took when it was written: transactions stay open for hours,
so a low number may commit long after higher ones. Each run therefore reads the
changes that were committed since the copy's moment, and nothing that commits
later than the run's own moment.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.read import read_query


@dataclass(frozen=True)
class ChangeLog:
    """A table with one row for each change: which row of the live table it made, and when that was committed.

    Among changes committed at the same moment, the one with the highest
    ``number`` is the last. Rows whose ``operation`` is ``deletion`` remove the
    entry; changes without a commit time never count.
    """

    table: str
    key: str
    values: Sequence[str]
    committed: str = "committed_at"
    number: str = "change_no"
    operation: str = "op"
    deletion: str = "delete"


def committed_changes(
    spark: SparkSession, connection, log: ChangeLog, since: dt.datetime | None, until: dt.datetime | None, tasks: int = 8
) -> DataFrame:
    """Changes committed from ``since`` (None: from the start) to just before ``until`` (None: all), read by ``tasks`` tasks."""
    dialect = connection.sql_dialect()
    where = f"{log.committed} IS NOT NULL"
    if until is not None:
        where += f" AND {log.committed} < {dialect.literal(until)}"
    if since is not None:
        where += f" AND {log.committed} >= {dialect.literal(since)}"
    columns = ", ".join([log.key, log.committed, log.number, log.operation, *log.values])
    return read_query(spark, connection, f"SELECT {columns} FROM {log.table} WHERE {where}", split=(log.number, tasks))


def last_changes(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """The last change of each entry: its key, ``gone`` (whether it was deleted) and its values.

    The whole change is compared, so a task keeps one for each entry before
    anything is shuffled.
    """
    order = [log.committed, log.number, log.operation, *log.values]
    last = changes.groupBy(log.key).agg(F.max(F.struct(*order)).alias("last"))
    gone = F.coalesce(F.col(f"last.{log.operation}") == log.deletion, F.lit(False))
    return last.select(log.key, gone.alias("gone"), *[F.col(f"last.{v}").alias(v) for v in log.values])


def version_history(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Every entry as it stood at any moment: one row for each longest span in which its values stayed the same.

    ``valid_from`` is the commit time that began the span and ``valid_to`` the
    one that ended it, NULL for the present state. An entry has no row for the
    time before it was first written or while it was deleted. The order of
    ``changes`` plays no part.
    """
    order = [log.number, log.operation, *log.values]
    at_once = changes.where(F.col(log.committed).isNotNull()).groupBy(log.key, log.committed).agg(F.max(F.struct(*order)).alias("last"))
    gone = F.coalesce(F.col(f"last.{log.operation}") == log.deletion, F.lit(False))
    states = at_once.select(log.key, log.committed, F.when(~gone, F.struct(*[f"last.{v}" for v in log.values])).alias("state"))
    in_time = Window.partitionBy(log.key).orderBy(log.committed)
    # Before its first change an entry is in the same state as after a deletion: it does not exist.
    turns = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = turns.withColumn("valid_to", F.lead(log.committed).over(in_time)).where("state IS NOT NULL")
    return spans.select(log.key, F.col(log.committed).alias("valid_from"), "valid_to", *[F.col(f"state.{v}").alias(v) for v in log.values])


def refreshed(copy: DataFrame, changes: DataFrame, log: ChangeLog) -> DataFrame:
    """``copy`` (key and values) after ``changes``, all of which were committed later than those it holds."""
    last = last_changes(changes, log).select(F.col(log.key).alias("fr_key"), "gone", F.struct(*log.values).alias("fr_new"))
    both = copy.join(last, copy[log.key] == last["fr_key"], "full_outer").where("gone IS NULL OR NOT gone")
    value = lambda v: F.when(F.col("gone").isNull(), F.col(v)).otherwise(F.col(f"fr_new.{v}"))
    return both.select(F.coalesce(log.key, "fr_key").alias(log.key), *[value(v).alias(v) for v in log.values])


def compare_copies(before: DataFrame, after: DataFrame, log: ChangeLog) -> DataFrame:
    """What became of each entry of either copy: ``action`` is added, deleted, changed or kept; the values are the later ones."""
    old = before.select(F.col(log.key).alias("fr_key"), F.struct(*log.values).alias("fr_old"))
    new = after.select(log.key, F.struct(*log.values).alias("fr_new"), *log.values)
    both = new.join(old, F.col(log.key) == F.col("fr_key"), "full_outer")
    action = (
        F.when(F.col("fr_key").isNull(), "added")
        .when(F.col(log.key).isNull(), "deleted")
        .when(F.col("fr_old").eqNullSafe(F.col("fr_new")), "kept")
        .otherwise("changed")
    )
    return both.select(F.coalesce(log.key, "fr_key").alias(log.key), action.alias("action"), *log.values)


def write_copy(spark: SparkSession, connection, log: ChangeLog, path: str, moment: dt.datetime, tasks: int = 8) -> DataFrame:
    """Writes the table as it stood at ``moment``, from all changes committed before; returns it."""
    state = last_changes(committed_changes(spark, connection, log, None, moment, tasks), log)
    state.where("NOT gone").drop("gone").write.parquet(path)
    return spark.read.parquet(path)


def sync_copy(
    spark: SparkSession, connection, log: ChangeLog, path: str, moment: dt.datetime, new_path: str, new_moment: dt.datetime, tasks: int = 8
) -> DataFrame:
    """Writes the copy in ``path``, which holds the state at ``moment``, to ``new_path`` as of ``new_moment``.

    Reads only the changes committed between the two moments. Returns the
    comparison of both copies, see ``compare_copies``.
    """
    if new_moment < moment:
        raise ValueError("a copy cannot be taken back to an earlier moment")
    copy = spark.read.parquet(path)
    changes = committed_changes(spark, connection, log, moment, new_moment, tasks)
    refreshed(copy, changes, log).write.parquet(new_path)
    return compare_copies(copy, spark.read.parquet(new_path), log)
