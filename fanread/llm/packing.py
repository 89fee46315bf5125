"""Packs tokenised documents into sequences of a fixed length, as few as it can.

Only the histogram of piece lengths reaches the driver: at most one number per
length. There, patterns of a few lengths that fill a sequence exactly get
repeat counts by non-negative least squares, rounded down; what remains is
packed best-fit, a whole pattern and all its repeats at a time. Every piece
then finds its place in the plan by its length and its rank among the pieces
of that length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanread.llm.tables import broadcast_if_small, materialize, table

SEQUENCE = 4096
#: Id that ends every document.
END = 1
#: Words whose ids a worker remembers between batches.
REMEMBERED = 800_000


class WordIds(dict):
    """Ids of white-space separated words, as little-endian bytes, worked out once for each word.

    A byte-level tokenizer that lower-cases and splits at white space gives a text the ids of its
    words in turn. Lower-cased ASCII and a final comma or full stop after a
    letter leave the ids as they are, which keeps the number of words down.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.names = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b",." and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            # A run of lower-case letters is one unit for the model; the steps before it change nothing but its bytes' names.
            plain = text.isalpha() and text == text.lower() and is_normalized("NFC", text)
            ids = self.letters(text) if plain else self.whole(text)
        self[word] = ids
        return ids

    def letters(self, text: str) -> bytes:
        named = text if text.isascii() else self.names.pre_tokenize_str(text)[0][0]
        return array("I", [t.id for t in self.model.tokenize(named)]).tobytes()

    def whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: str) -> bytes:
        lowered = text.encode("utf-8", "replace").lower()
        # Only the tokenizer knows a special token from the same text in capitals, which is ordinary.
        if any(t in lowered for t in self.special):
            return self.whole(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, lowered.replace(b"\n", b" ").split(b" ")))


_loaded: dict[str, WordIds] = {}


def tokenise(tokenizer: str, length: int):
    """A function for mapInArrow: the pieces of each document with their ids, numbered per length within the task."""
    names = ["doc_id", "piece", "start", "length", "token_ids", "checksum", "task", "rank"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(names, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _loaded:
            _loaded[tokenizer] = WordIds(tokenizer)
        ids, task, ranks = _loaded[tokenizer], TaskContext.get().partitionId(), np.zeros(length + 1, int)
        end = np.asarray([END], "<u4").tobytes()
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = ids.text(text or "") + end
                for piece, at in enumerate(range(0, len(data), 4 * length)):
                    part = data[at : at + 4 * length]
                    n = len(part) // 4
                    rows.append((doc, piece, at // 4, n, part, zlib.crc32(part), task, int(ranks[n])))
                    ranks[n] += 1
                size += len(data)
                if size > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    return run


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeats of each pattern by non-negative least squares on the counts, with multiplicative steps.

    ``patterns`` holds indexes into ``counts``, one pattern a row, padded with
    the index of a last count that is always 0.
    """
    used = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
    x = np.full(len(patterns), counts.sum() / max(patterns.size, 1))
    gain = counts[patterns].sum(1)
    for _ in range(rounds):
        fit = used(x)
        fit[-1] = 0
        x *= gain / np.maximum(fit[patterns].sum(1), 1e-9)
    return x


def exact_patterns(counts: np.ndarray, length: int, most: int = 200_000) -> np.ndarray:
    """Pairs and triples of occurring lengths that fill a sequence, the triples on a grid if there are very many."""
    there = np.flatnonzero(counts)
    first = there[there * 2 <= length]
    pairs = first[counts[length - first] > 0]
    found = [np.column_stack([pairs, length - pairs, np.full(len(pairs), length + 1)])]
    step = max(1, int(np.ceil(len(there) ** 2 / 6 / most)))
    for a in there[there * 3 <= length][::step]:
        b = there[(there >= a) & (2 * there <= length - a)]
        b = b[counts[length - a - b] > 0]
        found.append(np.column_stack([np.full(len(b), a), b, length - a - b]))
    return np.concatenate(found)


def plan_patterns(counts: np.ndarray, length: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths of one sequence) and their repeats, which use up ``counts`` exactly.

    ``counts[n]`` is the number of pieces of ``n`` tokens.
    """
    left = np.append(counts.astype(np.int64), 0)
    plan: list[tuple[list[int], int]] = []
    if left[length]:
        plan.append(([length], int(left[length])))
        left[length] = 0
    patterns = exact_patterns(left[:-1], length)
    if len(patterns):
        repeats = np.floor(fit_repeats(left.astype(float), patterns)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths = [int(n) for n in patterns[i] if n <= length]
            n = min(int(repeats[i]), *(int(left[k]) // lengths.count(k) for k in lengths))
            if n > 0:
                plan.append((lengths, n))
                np.subtract.at(left, lengths, n)
    # The largest piece left, then again and again the largest that still fits.
    while (there := np.flatnonzero(left)).size:
        room, lengths = length, []
        while (i := np.searchsorted(there, room, "right") - 1) >= 0:
            n = int(there[i])
            if lengths.count(n) == left[n]:
                there = np.delete(there, i)
                continue
            lengths.append(n)
            room -= n
        repeats = min(int(left[k]) // lengths.count(k) for k in set(lengths))
        plan.append((lengths, repeats))
        np.subtract.at(left, lengths, repeats)
    return plan


def slots(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan by length: (length, first rank, first sequence, repeats, offset)."""
    out, taken, sequence = [], {}, 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            out.append((n, taken.get(n, 0), sequence, repeats, offset))
            taken[n] = taken.get(n, 0) + repeats
            offset += n
        sequence += repeats
    return out


def pack(documents: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Packs the texts of ``documents`` (doc_id, text) into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that splits at white space;
    every node must have it. Each document's ids are followed by END, and only
    documents longer than a sequence are cut. Returns one row per piece:
    doc_id, piece, start, length, token_ids (little-endian 32-bit numbers),
    checksum (their CRC-32), sequence_id and offset. Null and empty texts become the single id END,
    repeated rows are packed each, and null ids stay null.
    """
    spark = documents.sparkSession
    columns = "doc_id long, piece int, start long, length int, token_ids binary, checksum long, task int, rank long"
    pieces = materialize(documents.select("doc_id", "text").mapInArrow(tokenise(tokenizer, length), columns), "zstd")
    # The rank among all pieces of a length is the rank within the task plus the pieces of earlier tasks.
    by_task = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    counts = np.zeros(length + 1, np.int64)
    for n, count in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[n] = count
    planned = slots(plan_patterns(counts, length)) or [(0, 0, 0, 1, 0)]
    plan = spark.createDataFrame(planned, "length int, first long, sequence long, repeats long, offset long")
    slot = F.struct("first", "sequence", "repeats", "offset")
    # One row for each length at most.
    by_length = plan.groupBy("length").agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    placed = pieces.join(broadcast_if_small(first), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = placed.join(F.broadcast(by_length), "length").withColumn("slot", F.expr("element_at(filter(slots, s -> s.first <= rank), -1)"))
    return placed.select(
        "doc_id", "piece", "start", "length", "token_ids", "checksum", (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"), F.col("slot.offset").alias("offset")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(table(spark, sf_dir, "documents"), tokenizer)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")
