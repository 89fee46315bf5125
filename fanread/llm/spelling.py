"""Groups spelling variants of words.

The words go into Bloom filters, one for each length, in blocks of one cache
line. Tasks then generate what one deleted or replaced letter makes of every
word and probe the filter of its length; an inserted letter is a deleted one
seen from the other word. Only edits that the filters let through are shuffled,
to an exact join with the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanread.llm.tables import materialize, runs

#: A letter of a word, as a character class.
LETTER = "[A-Za-zÀ-ÿ]"

SHORTEST = 7
FEWEST = 2
#: The usual form of a word is at least so many times as frequent.
TIMES = 10

#: Words longer than this share the filter of this length.
LONGEST = 40
#: 64-bit numbers of a block, a cache line; every word sets one bit in each of them.
BLOCK = 8
#: Words for each block, which let one in some 50,000 edits through by mistake.
LOAD = 16
#: Blocks of filters that are broadcast at a time, 64 MB. A larger vocabulary is probed in several passes.
BLOCKS = 1 << 20
#: Edits are generated for so many letters at a time.
PLACES = 1 << 13


def lower(text: str | None) -> str:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return (text or "").encode("utf-8", "replace").lower().decode()


def count_words(batches: Iterator[pa.RecordBatch], shortest: int = SHORTEST, most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: occurrences of each word, summed over up to ``most`` words at a time."""
    counts: Counter[str] = Counter()
    word = re.compile(f"{LETTER}{{{shortest},}}")

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    for texts in batches:
        for text in texts.column("text").to_pylist():
            counts.update(word.findall(lower(text)))
            if len(counts) > most:
                yield batch()
                counts.clear()
    if counts:
        yield batch()


def factors(n: int) -> np.ndarray:
    """Odd multipliers for the letters of a word, from its first on."""
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64)) | np.uint64(1)


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of the same length, one word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


class Filters:
    """Where the filter of each length lies among all blocks, and the letters of its words.

    ``counts`` has the number of words for each length and ``alphabets`` their letters.
    """

    def __init__(self, counts: dict[int, int], alphabets: dict[int, list[str]]):
        self.alphabets = {length: np.array(sorted(map(ord, found)), np.uint64) for length, found in alphabets.items()}
        self.at: dict[int, tuple[int, int]] = {}
        self.blocks = 0
        for length, n in sorted(counts.items()):
            self.at[length] = self.blocks, n // LOAD + 1
            self.blocks += n // LOAD + 1

    def find(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and a hash for the bits there, from the sums of a word's letters times their factors."""
        first, blocks = self.at[min(length, LONGEST)]
        h = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
        return (((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).view(np.int64) + first, h * np.uint64(0xD6E8FEB86659FD93)


def bit(second: np.ndarray, k: int) -> np.ndarray:
    """The bit that a hash uses in the ``k``-th number of its block."""
    return (second >> np.uint64(6 * k + 10)) & np.uint64(63)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """Words of the same length, PLACES letters at a time, from the column ``word``."""
    for batch in batches:
        words = sorted(batch.column("word").to_pylist(), key=len)
        while words:
            n, most = len(words[0]), max(1, PLACES // len(words[0]))
            same = [w for w in words[:most] if len(w) == n]
            yield same
            words = words[len(same) :]


def placer(filters: Filters):
    """A function for mapInArrow: the block of every word, with its second hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in by_length(batches):
            block, second = filters.find(letters(words) @ factors(len(words[0])), len(words[0]))
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(second.view(np.int64))], ["block", "second"])

    return run


def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow over rows sorted by ``block``: the bits of each block."""
    for rows in runs(batches, ["block"]):
        second = np.array([r["second"] for r in rows], np.int64).view(np.uint64)
        block = np.array([np.bitwise_or.reduce(np.uint64(1) << bit(second, k)) for k in range(BLOCK)])
        yield pa.RecordBatch.from_arrays([pa.array([rows[0]["block"]]), pa.array([block.tobytes()])], ["block", "bits"])


def edits(codes: np.ndarray, filters: Filters) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """What one changed letter makes of words of the same length: new length, sums, new letter (0: deleted) and which of them count.

    A letter is only replaced by greater ones, as the other word does the rest;
    within a run of equal letters, every deletion gives the same word.
    """
    n, factor = codes.shape[1], factors(codes.shape[1])
    sums = codes * factor
    without = sums.sum(1, keepdims=True) - sums
    for letter in filters.alphabets.get(min(n, LONGEST), ()):
        yield n, without + letter * factor, int(letter), codes < letter
    # Letters after a deleted one move up by one place.
    moved = np.zeros_like(codes)
    moved[:, :-1] = np.cumsum((codes[:, 1:] * factor[:-1])[:, ::-1], 1)[:, ::-1]
    first = np.ones(codes.shape, bool)
    first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    yield n - 1, np.cumsum(sums, 1) - sums + moved, 0, first


def prober(filters: Filters, first: int, bitmap):
    """A function for mapInArrow: pairs of a word and an edit of it that the blocks from ``first`` on let through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in by_length(batches):
            found: dict[str, list[str]] = {"word": [], "edit": []}
            for length, sums, letter, counts in edits(letters(words), filters):
                if min(length, LONGEST) not in filters.at:
                    continue
                block, second = filters.find(sums.ravel(), length)
                block -= first
                maybe = np.flatnonzero(counts.ravel() & (block >= 0) & (block < len(bitmap.value)))
                for k in range(BLOCK):
                    maybe = maybe[(bitmap.value[block[maybe], k] >> bit(second[maybe], k)) & np.uint64(1) > 0]
                for i in maybe.tolist():
                    word, place = words[i // len(words[0])], i % len(words[0])
                    found["word"].append(word)
                    found["edit"].append(word[:place] + (chr(letter) if letter else "") + word[place + 1 :])
            if found["word"]:
                yield pa.RecordBatch.from_pydict(found)

    return run


def near_pairs(words: DataFrame, most: int = BLOCKS) -> DataFrame:
    """Pairs (``word``, ``other``) of ``words`` (word, n) that differ by one letter, once each, with ``other_n`` and ``n``.

    At most ``most`` blocks of the filters are broadcast at a time.
    """
    spark = words.sparkSession
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    each = words.select(length, F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''")
    filters = Filters(dict(words.groupBy(length).count().collect()), dict(each.groupBy("length").agg(F.collect_set("letter")).collect()))
    placed = words.select("word").mapInArrow(placer(filters), "block long, second long")
    filled = materialize(placed.repartition("block").sortWithinPartitions("block").mapInArrow(fill, "block long, bits binary"))
    maybe = None
    for first in range(0, filters.blocks, most):
        bitmap = np.zeros((min(most, filters.blocks - first), BLOCK), np.uint64)
        for row in filled.where(F.col("block").between(first, first + most - 1)).toLocalIterator():
            bitmap[row["block"] - first] = np.frombuffer(row["bits"], np.uint64)
        passed = words.select("word").mapInArrow(prober(filters, first, spark.sparkContext.broadcast(bitmap)), "word string, edit string")
        maybe = passed if maybe is None else maybe.unionByName(passed)
    if maybe is None:
        return words.select("word", F.col("word").alias("other"), F.col("n").alias("other_n"), "n").limit(0)
    other = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return maybe.join(other, F.col("edit") == F.col("other")).drop("edit").join(words, "word")


def group_spellings(documents: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, times: int = TIMES) -> DataFrame:
    """Finds the usual form of each word in the column ``text`` of ``documents``.

    Words are runs of Latin letters of at least ``shortest`` letters that occur
    ``fewest`` times or more; A-Z count as lower case. Two words are near if one
    inserted, deleted or replaced letter makes one from the other. Returns for
    each word: form, the most frequent word near it (the first one if there are
    several) if that occurs at least ``times`` times as often, else null; root,
    the end of the chain of forms; n, n_near and form_n. Null and empty texts
    have no words; repeated rows count each.
    """
    counted = documents.select("text").mapInArrow(lambda batches: count_words(batches, shortest), "word string, n long")
    words = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))
    pairs = materialize(near_pairs(words))
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("other_n").alias("n")))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    usual = -F.col("best.n") >= times * F.col("n")
    found = materialize(found.select("word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")))

    # A form is more frequent than its word, so chains end; each round doubles the steps taken.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    found = found.join(roots.select("word", "root"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
