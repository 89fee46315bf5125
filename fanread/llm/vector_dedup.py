"""Near-duplicate vectors by p-stable hashing in Euclidean space.

Each of several tables projects a normalised vector on random Gaussian
directions and rounds the projections to steps; vectors at a small distance
mostly share the result. Vectors that share a bucket are compared exactly, in
blocks, so that a bucket of any size is spread over tasks. Tasks return only
the number of links of each vector and a forest that connects the linked ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanread.llm.tables import components, materialize, runs, table

TABLES = 14
PROJECTIONS = 6
#: Step of the rounding, in units of the distance between normalised vectors.
STEP = 1.0
#: Buckets are compared in blocks of about this many vectors.
BLOCK = 1000
#: A pair of blocks (i, j) of one bucket.
PAIR = ("table", "bucket", "label", "i", "j")


def hasher(tables: int, projections: int, step: float, seed: int = 11):
    """A function for mapInArrow: adds the vector's bucket in each table to ``node``, ``copies``, ``label`` and ``vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        mix = np.random.default_rng(seed).integers(1, 2**63, projections, np.uint64) | np.uint64(1)
        for batch in batches:
            buckets = []
            for vector, label in zip(batch.column("vector"), batch.column("label").to_pylist()):
                v = np.asarray(vector.values, np.float64)
                if len(v) not in directions:
                    r = np.random.default_rng([seed, len(v)])
                    directions[len(v)] = r.standard_normal((tables * projections, len(v))), r.uniform(0, step, tables * projections)
                a, b = directions[len(v)]
                steps = np.floor((a @ (v / np.linalg.norm(v)) + b) / step).astype(np.int64).astype(np.uint64).reshape(tables, projections)
                buckets.append(((steps * mix).sum(1) ^ np.uint64(label % 2**32 * 0x9E3779B97F4A7C15 % 2**64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), batch.column("label"), batch.column("vector"), pa.array(buckets, pa.list_(pa.int64()))],
                ["node", "copies", "label", "vector", "buckets"],
            )

    return run


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For ``size`` positions linked by the pairs (a, b): the smallest position that each one reaches."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def compare(rows: list[dict], cosine: float) -> tuple[list[int], list[int], list[int]]:
    """Links within one pair of blocks: node, number of linked vectors, and the node it hangs from."""
    left = [r for r in rows if r["block"] == r["i"]]
    same = rows[0]["i"] == rows[0]["j"]
    right = left if same else [r for r in rows if r["block"] == r["j"]]
    if not left or not right:
        return [], [], []
    every = left if same else left + right
    unit = np.array([r["vector"] for r in every], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit[: len(left)] @ unit[len(every) - len(right) :].T >= cosine
    a, b = np.nonzero(np.triu(near, 1) if same else near)
    b = b + len(every) - len(right)
    # A pair belongs to the first table in which its vectors meet.
    buckets = np.array([r["buckets"] for r in every])[:, : rows[0]["table"]]
    first = np.ones(len(a), bool)
    for column in buckets.T:
        first &= column[a] != column[b]
    a, b = a[first], b[first]
    copies = np.array([r["copies"] for r in every])
    links = np.bincount(a, copies[b], len(every)) + np.bincount(b, copies[a], len(every))
    root, node = forest(a, b, len(every)), [r["node"] for r in every]
    linked = np.flatnonzero(links)
    return [node[i] for i in linked], [int(links[i]) for i in linked], [node[root[i]] for i in linked]


def comparer(cosine: float):
    """A function for mapInArrow over rows sorted by PAIR."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, PAIR):
            if len(rows) > 1:
                node, links, root = compare(rows, cosine)
                if node:
                    yield pa.RecordBatch.from_pydict({"node": node, "links": links, "root": root})

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.98, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP) -> DataFrame:
    """Links rows of ``vectors`` (vec_id, embedding, label) with equal labels and a cosine of at least ``cosine``.

    Returns one row per vector: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable by links, itself included) and
    kept (whether that is its own). Vectors that are null, empty, zero or hold
    null or non-finite components, and vectors without a label, link with
    nothing; equal vectors are compared once and count as often as they occur.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    sound = F.coalesce(finite & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.when(sound, F.xxhash64("label", "embedding")).alias("node"))
    distinct = rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector"), F.min("vec_id").alias("first_id"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    hashed = materialize(distinct.select("node", "copies", "label", "vector").mapInArrow(hasher(tables, projections, step), f"node long, copies long, label long, vector {kind}, buckets array<long>"))

    each = F.posexplode("buckets").alias("table", "bucket")
    sizes = hashed.select("label", each).groupBy("label", "table", "bucket").count().where("count > 1")
    sizes = sizes.select("label", "table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    entries = hashed.select("*", each).join(sizes, ["label", "table", "bucket"])
    entries = entries.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    entries = entries.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")
    found = materialize(entries.repartition(*PAIR).sortWithinPartitions(*PAIR).mapInArrow(comparer(cosine), "node long, links long, root long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = distinct.select("node", "copies", "first_id").join(links, "node", "left").join(parts, "node", "left")
    linked = materialize(linked.withColumn("component", F.coalesce("component", "node")))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(least, "component").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("vec_id", "node").join(linked, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and duplicate groups of all embeddings."""
    return link_vectors(table(spark, sf_dir, "embeddings"))
