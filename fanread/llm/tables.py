"""Shared steps of the corpus operators: reading tables, cutting lineage, connected components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's checkpoint folder.

    Only a session in local mode that names none gets a temporary folder of
    its own; on a cluster every executor must see the folder, so a missing
    ``spark.checkpoint.dir`` is an error there.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The files stay until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges (``a``, ``b``), both long.

    Returns ``node`` and ``component``, the smallest node that it reaches, for
    every node that reaches a smaller one; a node without a row is its own
    component. Null nodes are left out. Alternates the large-star and
    small-star steps until the edges no longer change; each step is a minimum
    per node, combined before the shuffle, joined back to the edges, so that a
    node with very many edges is never gathered in one task.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = _settled(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every edge now leads from the larger node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs, now = _settled(small.unionByName(least.select("a", F.col("m").alias("b"))))
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct pairs, written, with their number and a sum of hashes to tell a change by."""
    pairs = materialize(pairs.distinct())
    hashed = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return pairs, tuple(pairs.agg(F.count("*"), hashed).first())


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows; else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def maybe_among(df: DataFrame, column: str, keys: DataFrame, bits: int = 1 << 23) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among ``keys``, without a shuffle of ``df``.

    The keys set bits in a bitmap of fixed size, at most ``bits`` / 64 rows to
    broadcast; few keys leave few rows that are not among them. Join the result
    with the keys to be sure.
    """
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    marks = keys.select(place.alias("at")).groupBy(F.expr("at div 64").alias("word"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, CAST(at % 64 AS INT))")).alias("marks"))
    placed = df.withColumn("at", place).withColumn("word", F.expr("at div 64")).join(F.broadcast(marks), "word")
    return placed.where(F.expr("getbit(marks, CAST(at % 64 AS INT)) = 1")).select(*df.columns)


def runs(batches: Iterator[pa.RecordBatch], key: Sequence[str]) -> Iterator[list[dict]]:
    """Successive rows with the same key, from batches that are sorted by it."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and any(row[k] != held[0][k] for k in key):
                yield held
                held = []
            held.append(row)
    if held:
        yield held
