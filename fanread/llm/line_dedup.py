"""Removes passages that an earlier document already has, line by line.

Every line leads from the documents that share it to the first of them, and so
does every sequence of short lines that holds enough words together: the first
document of a short line alone is rarely the one that shares the passage. A pair
is aligned if what leads there holds enough words. The alignment is a patience
diff on line hashes; common blocks go from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanread.llm.tables import SPACE, materialize, table

#: A common block is removed, and a pair aligned, from so many words on.
BLOCK_WORDS = 10

#: Base of the hashes of line sequences, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C17


def occurrences(lines: list[int]) -> Iterator[tuple[int, int]]:
    """Each line with the number of times that it came before."""
    seen: Counter = Counter()
    for line in lines:
        yield line, seen[line]
        seen[line] += 1


def anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """Lines that occur once in each range, in their longest common order.

    Without such lines, the first occurrence of a repeated line stands for its
    first in the other range, the second for the second, and so on.
    """
    once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    place = {line: j for j, line in enumerate(b[b0:b1], b0) if once_b[line] == 1}
    pairs = [(i, place[line]) for i, line in enumerate(a[a0:a1], a0) if once_a[line] == 1 and line in place]
    if not pairs:
        numbered = {key: j for key, j in zip(occurrences(b[b0:b1]), range(b0, b1))}
        pairs = [(i, numbered[key]) for key, i in zip(occurrences(a[a0:a1]), range(a0, a1)) if key in numbered]
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before.append(last[at - 1] if at else -1)
        if at == len(ends):
            ends.append(j)
            last.append(k)
        else:
            ends[at], last[at] = j, k
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of positions with equal lines, rising in both."""
    found, work = [], [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        if chain := anchors(a, b, a0, a1, b0, b1):
            found += chain
            ends = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            work += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:])]
    return sorted(found)


def common_lines(a: list[int], words: list[int], b: list[int], least: int) -> list[int]:
    """Positions in ``a`` of the blocks common with ``b`` that hold at least ``least`` words."""
    out: list[int] = []
    block: list[int] = []
    before = (-2, -2)
    for i, j in [*aligned(a, b), (-9, -9)]:
        if (i - 1, j - 1) != before:
            if sum(words[k] for k in block) >= least:
                out += block
            block = []
        block.append(i)
        before = i, j
    return out


def aligner(least: int):
    """A function for mapInArrow: the lines that each later document loses to one earlier document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("lines", "words", "earlier_lines"))
            lost = [common_lines(a, words, b, least) for a, words, b in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(lost, pa.list_(pa.int32()))], ["doc_id", "version", "lost"])

    return run


def sequences(lines: np.ndarray, words: np.ndarray, first: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest sequences of several lines with at least ``least`` words, from each line on and up to each line.

    ``first`` and ``end`` bound the document of each line. Every line of a
    passage with so many words is in a sequence that lies within the passage.
    Returns the position of each sequence's first line, and its hash.
    """
    at, total = np.arange(len(lines)), np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    stop = np.searchsorted(total, total[:-1] + least)
    onward = (words > 0) & (stop <= end) & (stop > at + 1)
    start = np.searchsorted(total, total[1:] - least, "right") - 1
    back = (words > 0) & (start >= first) & (start < at)
    back[back] = stop[start[back]] != at[back] + 1
    starts, stops = np.concatenate([at[onward], start[back]]), np.concatenate([stop[onward], at[back] + 1])

    def powers(base: int) -> np.ndarray:
        return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(len(lines), base, np.uint64))])

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * powers(BASE)[:-1], dtype=np.uint64)])
    return starts, ((sums[stops] - sums[starts]) * powers(pow(BASE, -1, 1 << 64))[starts]).astype(np.int64)


def passages(least: int):
    """A function for mapInArrow: the lines of every document and its sequences of short lines, with their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("lines", "words"))
            sizes = np.diff(batch.column("lines").offsets.to_numpy())
            ends = np.cumsum(sizes)
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes)
            starts, hashes = sequences(lines, words, np.repeat(ends - sizes, sizes), np.repeat(ends, sizes), least)
            full = words > 0
            columns = ([ids[full], ids[starts]], [lines[full], hashes], [words[full], np.full(len(starts), least, words.dtype)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["doc_id", "line", "words"])

    return run


def remove_shared_lines(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Removes from each of ``documents`` (doc_id, text) the passages of documents with a smaller doc_id.

    Returns ``row`` (a struct of the other columns, whatever their names),
    ``text`` without the removed lines, and ``n_removed``, their number. A line
    stays in the first document that has it. Rows that share a doc_id are not
    compared with each other; null texts and rows without an id stay as they are.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    version = F.xxhash64("text").alias("version")
    split = F.split("text", "\n")
    count = lambda line: F.size(F.filter(F.split(line, f"[{SPACE}]+"), lambda w: w != ""))
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", version, F.transform(split, lambda line: F.xxhash64(line)).alias("lines"), F.transform(split, count).alias("words"))
    texts = materialize(texts)

    lines = texts.select("doc_id", "lines", "words").mapInArrow(passages(block_words), "doc_id long, line long, words int")
    first = lines.groupBy("line").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where("earlier < last").drop("last")
    pairs = lines.join(first, "line").where("earlier < doc_id").groupBy("doc_id", "earlier").agg(F.sum("words").alias("shared")).where(F.col("shared") >= block_words)

    once = texts.dropDuplicates(["doc_id", "version"])
    earlier = once.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines"))
    both = pairs.select("doc_id", "earlier").join(once, "doc_id").join(earlier, "earlier")
    lost = both.select("doc_id", "version", "lines", "words", "earlier_lines").mapInArrow(aligner(block_words), "doc_id long, version long, lost array<int>")
    lost = materialize(lost.where(F.size("lost") > 0)).select("doc_id", "version", F.explode("lost").alias("at")).groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("lost"))

    rows = documents.select(F.struct(*rest).alias("row"), "text", "doc_id", version)
    joined = rows.join(lost.withColumnRenamed("doc_id", "of").withColumnRenamed("version", "as_of"), F.expr("doc_id = of AND version = as_of"), "left")
    kept = F.array_join(F.array_compact(F.transform(split, lambda text, i: F.when(~F.array_contains("lost", i), text))), "\n")
    return joined.select("row", F.when(F.col("lost").isNull(), F.col("text")).otherwise(kept).alias("text"), F.coalesce(F.size("lost"), F.lit(0)).alias("n_removed"))


def texts_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    done = remove_shared_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return done.select("row.doc_id", "text", "n_removed")
