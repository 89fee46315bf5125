"""Extracts that can break off at any time and be finished by a later run.

The batches of a read are written a few at a time. Each group is written to a
hidden folder first and then renamed to its place, so that a group is there
either with all of its rows or not at all: the finished folders themselves are
the record of what has been done. The plan, which key belongs to which batch,
is written once and kept, so that later runs cut the same batches.
"""

from __future__ import annotations

import re
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.read import plan_batches, read_planned
from ..sources.connections import ConnectionFactory


class Folder:
    """A folder of any file system that Spark knows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Paths of the files and folders that match, such as ``run_no=*``."""
        found = self._files.globStatus(self._hadoop.Path(f"{self.path}/{pattern}"))
        return [f.getPath().toString() for f in found or []]

    def publish(self, df: DataFrame, name: str) -> None:
        """Writes ``df`` as Parquet under ``name``, which appears at once when everything is written."""
        work, place = self._hadoop.Path(f"{self.path}/_work/{uuid.uuid4().hex}"), self._hadoop.Path(f"{self.path}/{name}")
        df.write.parquet(work.toString())
        self._files.mkdirs(place.getParent())
        if self._files.exists(place) or not self._files.rename(work, place):
            raise FileExistsError(f"{place.toString()} was written by another run")


def extract_resumably(
    spark: SparkSession,
    connection: ConnectionFactory,
    source: str,
    keys: str | Sequence[str],
    folder: str,
    *,
    set_size: int = 1,
    select: str | None = None,
    where: str | None = None,
    batches_per_commit: int = 32,
) -> DataFrame:
    """Copies ``source`` to ``folder`` with a partitioned read, skipping what earlier runs have finished.

    Run it again with the same arguments after a failure: it reads only the
    batches that no run has finished. Returns the rows of the folder with
    ``run_no``, the run that wrote them, and ``commit_no``, the group of batches
    written together. Files that a broken run left in ``_work`` are not part of
    the folder for any reader and may be removed.
    """
    target = Folder(spark, folder)
    if not target.names("_plan"):
        plan = plan_batches(spark, connection, source, keys, set_size=set_size, where=where)
        target.publish(plan.frame.withColumn("commit_no", F.expr(f"CAST(batch_id div {int(batches_per_commit)} AS INT)")), "_plan")
    plan = spark.read.parquet(f"{target.path}/_plan")
    done = [tuple(map(int, re.findall(r"run_no=(\d+)/commit_no=(\d+)", path)[-1])) for path in target.names("run_no=*/commit_no=*")]
    finished = {commit for _, commit in done}
    run = 1 + max((run for run, _ in done), default=0)
    commits = [r["commit_no"] for r in plan.select("commit_no").distinct().orderBy("commit_no").collect()]
    for commit in commits:
        if commit not in finished:
            batches = plan.where(F.col("commit_no") == commit).drop("commit_no")
            rows = read_planned(spark, connection, source, keys, batches, select=select, where=where)
            target.publish(rows, f"run_no={run}/commit_no={commit}")
    if not commits:
        rows = read_planned(spark, connection, source, keys, plan.drop("commit_no"), select=select, where=where)
        return rows.select("*", F.lit(run).alias("run_no"), F.lit(0).alias("commit_no"))
    return spark.read.parquet(target.path)
