"""Joins documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Two such sets, each sorted by the same order, share one of their first few
shingles, whatever the order is. The first order puts frequent shingles last;
documents that share an early shingle there meet in a group named after one
member. Within a group, pairs must also share an early shingle under further
orders before they are compared exactly. Large groups are compared in blocks,
each of which returns only a forest that connects the linked documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from fanread.llm.tables import components, materialize, maybe_among, runs, table
from fanread.llm.vector_dedup import forest

WORDS = 5
#: Similarity in per cent from which documents link.
PERCENT = 80
#: Documents are counted for this many hash buckets of shingles, whatever their number; counts end at 255.
COUNTERS = 1 << 24
#: The counters are added up in this many parts.
PARTS = 64
#: Linked sets must have one early shingle in common for each so many shingles, and one more.
COMMON = 20
#: Multipliers that put shingles in further orders.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Groups are compared in blocks of about this many shingles.
BLOCK = 1 << 17

PAIR = ("leader", "i", "j")


def shingles(text: str | None, n: int = WORDS) -> np.ndarray:
    """The set of hashed ``n``-word shingles, sorted; A-Z count as lower case.

    A text with fewer words is one shingle; without words the set is empty.
    """
    # bytes.split and bytes.lower know ASCII white space and letters only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    out = np.full(len(words) - size + 1 if words else 0, size, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + len(out)]
    return np.unique(out)


def early(size: int, percent: int, common: int = 1) -> int:
    """How many first shingles must include ``common`` ones that the other set has among its first."""
    return min(size, size - (percent * size + 99) // 100 + common)


def counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: how many documents have a shingle in each hash bucket, compressed in PARTS."""
    counts = np.zeros(COUNTERS, np.uint8)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            at = shingles(text) % COUNTERS
            counts[at] += counts[at] < 255
    packed = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, PARTS)]
    yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "counts": packed})


def adder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: the sum of the counts of each part that the task gets."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            counts = np.frombuffer(zlib.decompress(packed), np.uint8)
            sums[part] = np.minimum(sums.get(part, np.uint16(0)) + counts.astype(np.uint16), 255).astype(np.uint16)
    packed = [zlib.compress(c.astype(np.uint8).tobytes(), 1) for c in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(packed, pa.binary())], ["part", "counts"])


def fingerprint(found: np.ndarray) -> int:
    return int(np.uint64(xxh64_intdigest(found.tobytes())).view(np.int64))


def signer(counts, percent: int):
    """A function for mapInArrow: size and fingerprint of each set, and its early shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, first = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                size.append(len(found))
                node.append(fingerprint(found) if len(found) else None)
                order = np.lexsort((found, counts.value[(found % COUNTERS).astype(np.int64)]))
                first.append(found[order[: early(len(found), percent, 1 + len(found) // COMMON)]].view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                ["doc_id", "version", "n_shingles", "node", "early"],
            )

    return run


def setter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: fingerprint and set of each text that has words."""
    for batch in batches:
        sets = [s for s in map(shingles, batch.column("text").to_pylist()) if len(s)]
        yield pa.RecordBatch.from_arrays([pa.array([fingerprint(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def overlaps(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """Sizes of all intersections of the sets."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), columns):
        part = slice(*np.searchsorted(column, [start, start + columns]))
        there = np.zeros((len(sets), columns), np.float32)
        there[owner[part], column[part] - start] = 1
        out += there @ there.T
    return out


def linked(rows: list[dict], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs within one pair of blocks."""
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    sizes, block = np.array([len(s) for s in sets]), np.array([r["block"] for r in rows])
    left, right = block == rows[0]["i"], block == rows[0]["j"]
    maybe = left[:, None] & right & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))
    np.fill_diagonal(maybe, False)
    for factor in ORDERS:
        if not maybe.any():
            return np.empty(0, int), np.empty(0, int)
        first = [np.partition(s * np.uint64(factor), k - 1)[:k] for s, k in ((s, early(len(s), percent)) for s in sets)]
        maybe &= overlaps(first) > 0
    rest = np.flatnonzero(maybe.any(0) | maybe.any(1))
    if not len(rest):
        return rest, rest
    common = overlaps([sets[i] for i in rest])
    union = np.add.outer(sizes[rest], sizes[rest]) - common
    a, b = np.nonzero(maybe[np.ix_(rest, rest)] & (100 * common >= percent * union))
    return rest[a], rest[b]


def linker(percent: int):
    """A function for mapInArrow over rows sorted by PAIR: edges that connect the linked documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = {"a": [], "b": []}
        for rows in runs(batches, PAIR):
            if len(rows) > 1:
                a, b = linked(rows, percent)
                root = forest(a, b, len(rows))
                for i in np.flatnonzero(root != np.arange(len(rows))):
                    found["a"].append(rows[i]["node"])
                    found["b"].append(rows[root[i]]["node"])
        yield pa.RecordBatch.from_pydict(found, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def group_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups ``documents`` (doc_id, text) that are linked by shingle similarity, directly or through others.

    Returns one row per document: doc_id, version (a hash of the text),
    n_shingles, component_id (the smallest doc_id that it reaches) and
    is_first, true for one text of each component, however often it is
    repeated. Equal sets are compared once. Null texts
    and texts without words have an empty set and link with nothing; a row
    without a doc_id has no component and links with nothing.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    counted = texts.select("text").mapInArrow(counter, "part long, counts binary").repartition("part").mapInArrow(adder, "part long, counts binary")
    parts = {r["part"]: np.frombuffer(zlib.decompress(r["counts"]), np.uint8) for r in counted.collect()}
    counts = np.concatenate([parts[k] for k in range(PARTS)]) if parts else np.zeros(COUNTERS, np.uint8)
    signed = materialize(texts.mapInArrow(signer(spark.sparkContext.broadcast(counts), percent), "doc_id long, version long, n_shingles long, node long, early array<long>"))
    known = signed.where("doc_id IS NOT NULL AND node IS NOT NULL")

    # Documents that share an early shingle meet in the group of the one with the smallest fingerprint.
    # A shingle has one row for each document at most, a small part of all rows, so one shuffle by shingle serves both uses.
    postings = known.select("node", F.explode("early").alias("shingle")).repartition("shingle")
    shared = postings.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    met = postings.join(shared, "shingle").select("shingle", "leader", "node").distinct()
    met = materialize(met.groupBy("leader", "node").agg(F.count("*").alias("n")))
    first = known.groupBy("node").agg(F.min(F.struct("doc_id", "version")).alias("first"), F.first("n_shingles").alias("size"))
    # The other set may be smaller, and then fewer common shingles are certain.
    enough = F.col("n") >= 1 + F.floor(F.lit(percent) * F.col("size") / (100 * COMMON))
    able = met.groupBy("node").agg(F.sum("n").alias("n")).join(first.select("node", "size"), "node").where(enough).select("node")
    members = materialize(met.join(able, "node").select("leader", "node"))

    wanted = materialize(first.join(members.select("node").distinct(), "node"))
    sets = maybe_among(texts, "doc_id", wanted.select("first.doc_id")).select("text").mapInArrow(setter, "node long, shingles binary")
    blocks = members.join(wanted, "node").groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    entries = members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    entries = entries.select("leader", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).join(sets, "node")
    edges = entries.repartition(*PAIR).sortWithinPartitions(*PAIR).mapInArrow(linker(percent), "a long, b long")

    parts = components(edges)
    parts = materialize(first.select("node", "first").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    found = parts.join(parts.groupBy("component").agg(F.min("first").alias("least")), "component").select("node", "least")
    out = signed.select("doc_id", "version", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")).join(found, "node", "left")
    alone = F.col("least").isNull()
    return out.select(
        "doc_id",
        "version",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (alone | (F.struct("doc_id", "version") == F.col("least"))).alias("is_first"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_similar(table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")
