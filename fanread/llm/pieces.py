"""SentencePiece encoding and decoding for models that merge pieces (BPE with byte fallback).

The frequent words are encoded as a lattice: their substrings are joined with
the piece table, the matches of a word become the edges of its lattice, and a
fold over the edges chooses the path. For this kind of model that is the path
of the best merges, one after another, not the one with the best sum. The words
then serve every document from a dictionary of bounded size; words too rare for
it are encoded where they occur.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanread.llm.tables import materialize, table

BLANK = "▁"
#: No piece holds a line feed or a blank after another character, so that these parts are encoded on their own.
WORD = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")

#: A word is frequent from one in so many on, which is also the most words that the dictionary can hold.
FREQUENT = 50_000


def load(model: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


def words(text: str | None) -> list[str]:
    """The parts of a text that no piece spans; the first one gets the blank that starts every text."""
    return WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []


def count_words(batches: Iterator[pa.RecordBatch], most: int = 100_000) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: occurrences of each word, summed over up to ``most`` words at a time."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(words(text))
            if len(counts) > most:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    if counts:
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})


def let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def encode_words(found: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """``ids`` for each distinct ``word``, from the table of ``pieces`` (piece, id, cost).

    Pieces have at most ``longest`` characters; the cheaper of two merges comes
    first, then the one further left. A character that is no piece has a null
    id; words with no piece at all are left out.
    """
    size = F.length("word")
    parts = found.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    parts = parts.select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, size))).alias("end"))
    parts = parts.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    # The piece table has a fixed size, that of the model.
    lattice = parts.join(F.broadcast(pieces), "piece").groupBy("word").agg(F.collect_list(F.struct("cost", "start", "end", "id")).alias("edges"))

    # The word is cut at every character first. For each cut, ``after`` holds the place of the next one; it is 0 elsewhere.
    def joins_two(edge: Column, after: Column) -> Column:
        middle = F.get(after, edge["start"])
        return (middle > 0) & (F.get(after, middle) == edge["end"])

    def merge(after: Column, _: Column) -> Column:
        best = F.array_min(F.filter("edges", lambda e: joins_two(e, after)))

        def without_middle(b: Column) -> Column:
            inside = lambda i: (i > b["start"]) & (i < b["end"])
            return F.transform(after, lambda a, i: F.when(i == b["start"], b["end"]).when(inside(i), 0).otherwise(a))

        return let(best, lambda b: F.when(b.isNull(), after).otherwise(without_middle(b)))

    places = F.sequence(F.lit(0), size)
    at_first = F.transform(places, lambda i: F.when(i < size, i + 1).otherwise(0))
    after = F.aggregate(F.sequence(F.lit(1), size), at_first, merge)
    cuts = let(after, lambda a: F.filter(places, lambda i: (i == size) | (F.get(a, i) > 0)))
    # Little data but much work: as many tasks as there are cores.
    lattice = lattice.repartition(found.sparkSession.sparkContext.defaultParallelism)
    folded = lattice.select("word", "edges", cuts.alias("cuts"))
    edge = lambda start, end: F.get(F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == end)), F.lit(0))["id"]
    ids = F.transform(F.slice("cuts", 2, F.size("cuts")), lambda end, i: edge(F.get("cuts", i), end))
    return folded.select("word", ids.alias("ids"))


class Dictionary(dict):
    """Ids of words as bytes; words that it lacks are encoded and kept until there are too many."""

    def __init__(self, known: dict[str, bytes], model: str, most: int = 120_000):
        super().__init__(known)
        self.known, self.model, self.most = known, load(model), most

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.most:
            self.clear()
            self.update(self.known)
        # The line feed keeps the blank that starts every text apart from the word.
        ids = self[word] = np.asarray(self.model.encode("\n" + word)[2:], np.int32).tobytes()
        return ids


#: The dictionary that the worker used last, by a number that each call of encode has of its own.
_last: dict[int, Dictionary] = {}


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of so many rows: ids take several times the memory of their text while they are put together."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encoder(known, number: int, model: str):
    """A function for mapInArrow: the ids of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if number not in _last:
            _last.clear()
            _last[number] = Dictionary(known.value, model)
        ids = _last[number]
        for batch in few_rows(batches):
            found = [b"".join(map(ids.__getitem__, words(text))) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "token_ids"])

    return run


def encode(documents: DataFrame, model: str, frequent: int = FREQUENT) -> DataFrame:
    """Encodes the column ``text`` of every row with the model in the file ``model``, which every node must have.

    Returns ``row`` (a struct of the other columns, whatever their names) and
    ``token_ids``, as the SentencePiece library would give them. Null and empty
    texts have no ids; repeated rows are encoded alike.
    """
    spark, loaded = documents.sparkSession, load(model)
    pieces = [(loaded.id_to_piece(i), i, -loaded.get_score(i)) for i in range(loaded.get_piece_size()) if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i))]
    if any("\n" in p or BLANK in p.lstrip(BLANK) for p, _, _ in pieces) or len(loaded.encode("\n")) != 2:
        raise ValueError("the model has pieces that span words or lines")
    counted = documents.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted)
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counted.where(F.col("n") * frequent >= total).select("word")
    coded = encode_words(common, spark.createDataFrame(pieces, "piece string, id int, cost double"), max(len(p) for p, _, _ in pieces))
    known = {r["word"]: np.asarray(r["ids"], np.int32).tobytes() for r in coded.collect() if None not in r["ids"]}
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*rest).alias("row"), "text")
    out = T.StructType().add(rows.schema["row"]).add("token_ids", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(encoder(spark.sparkContext.broadcast(known), uuid.uuid4().int, model), out)


def decoder(model: str):
    """A function for mapInArrow: the text behind each list of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = load(model)
        for batch in few_rows(batches):
            texts = [loaded.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("token_ids"), pa.array(texts, pa.string())], ["row", "token_ids", "text"])

    return run


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, decoded from ``token_ids``, to the rows that ``encode`` returns; empty for no ids."""
    out = T.StructType([*encoded.select("row", "token_ids").schema, T.StructField("text", T.StringType())])
    return encoded.select("row", "token_ids").mapInArrow(decoder(model), out)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return decode(encoded, model).select("row.doc_id", "token_ids", "text")
