"""Toxic passages as maximum-scoring segments of token log-odds.

Words get the log-odds of appearing in toxic rather than clean labelled
documents, with a Dirichlet prior that keeps rare words near zero. A document
is a sequence of scores: positive for telling words, slightly negative for all
others. The Ruzzo-Tompa scan finds every maximal-scoring passage in linear
time, and extreme-value statistics (Karlin-Altschul) give each of them a
p-value that allows for the document's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanread.llm.tables import materialize, table

WORD = re.compile(r"[^\W\d_]+")

#: Documents' worth of prior counts for each word, split as the classes are.
PRIOR = 5.0
#: Log-odds that a word must exceed to count as telling.
MARGIN = 1.5
#: Score of any other word.
GAP = -0.05
#: A telling word is in at least this share of the toxic documents. Their number
#: is therefore at most the mean count of words in a document times 1 / MIN_SHARE.
MIN_SHARE = 0.001
#: Passages are reported if a clean document of the same length has one as telling with at most this probability.
SIGNIFICANT = 0.05
#: The word scores are fitted on about this many labelled documents at most.
FIT_ROWS = 200_000


def lower(text: str) -> str:
    """Lower case that keeps every character's position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def count_words(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each word, summed over up to ``most`` words at a time."""
    counts = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_pydict(
            {"word": words, "clean": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]},
            schema=pa.schema([("word", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
        )
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(set(WORD.findall(lower(text))))
            if len(counts[0]) + len(counts[1]) > most:
                yield flush()
    yield flush()


def segments(events: list[tuple[int, float]], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first position, last position, score).

    ``events`` are the positions with a positive score; every position between
    them scores ``gap``. This is the Ruzzo-Tompa scan: each candidate keeps the
    running total before and after it, and is merged with the nearest earlier
    one that starts lower, as long as that ends lower too. Candidates also keep
    the place of the one that starts lower than they do, so that the search
    passes over the others at once and the whole scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for position, score in events:
        total += gap * (position - before - 1)
        before = position
        first, left, total = position, total, total + score
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, position, left, total, j))
                break
            first, _, left, _, lower = found[j]
            del found[j:]
            j = lower
    return [(first, last, right - left) for first, last, left, right, _ in found]


def scan(weights: dict[str, float]):
    """A function for mapInArrow: words, best segment and all segments of each text."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, best, passages = [], [], []
            for text in batch.column("text").to_pylist():
                low = lower(text or "")
                words = WORD.findall(low)
                events = [(i, weights[w]) for i, w in enumerate(words) if w in weights]
                found = segments(events)
                n_words.append(len(words))
                best.append(max((s for _, _, s in found), default=0.0))
                at = [m.span() for m in WORD.finditer(low)] if found else []
                passages.append([{"start": at[a][0], "end": at[b][1], "score": s} for a, b, s in found])
            ids = batch.column("doc_id"), batch.column("label")
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(n_words, pa.int64()), pa.array(best, pa.float64()), pa.array(passages, pa.list_(span))],
                ["doc_id", "label", "n_words", "best", "passages"],
            )

    return run


def decay(weights: dict[str, tuple[float, float]], gap: float = GAP) -> float:
    """The rate at which chance scores die out: the positive root of E[exp(rate * score)] = 1 over clean words.

    ``weights``: score and share of the clean words for each telling word.
    """
    telling = sum(share for _, share in weights.values())

    def excess(rate: float) -> float:
        return sum(p * math.exp(min(rate * s, 700)) for s, p in weights.values()) + (1 - telling) * math.exp(rate * gap) - 1

    low, high = 1e-3, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return low


def score_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Probability that each of ``documents`` (doc_id, text) is toxic.

    ``labels`` (doc_id, toxic) holds the documents to learn from, toxic or not;
    null labels and labels of unknown documents are ignored, and a document
    with several labels counts as toxic if any says so. Returns one row per
    document: doc_id, n_words, score, passages (start and end in characters,
    score and p_value, for all significant ones). Null and empty texts have no passage and get the lowest score;
    without labels of both classes all scores are the share of toxic labels.
    """
    spark = documents.sparkSession
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_rows / max(known.count(), 1))
    # At most about fit_rows rows of a number and a flag, so they can be broadcast.
    known = materialize(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    train = texts.join(F.broadcast(known), "doc_id")
    n_clean, n_toxic = (known.where(f"toxic = {k}").count() for k in (0, 1))
    prior = n_toxic / max(n_clean + n_toxic, 1)
    counted = (
        train.select("text", "toxic")
        .mapInArrow(count_words, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= max(2, MIN_SHARE * n_toxic))
    )
    total = F.col("clean") + F.col("toxic") + PRIOR
    odds = F.log((F.col("toxic") + PRIOR * prior) / (prior * total)) - F.log((F.col("clean") + PRIOR * (1 - prior)) / ((1 - prior) * total))
    telling = counted.withColumn("weight", odds - MARGIN).where("weight > 0").collect() if 0 < prior < 1 else []
    weights = spark.sparkContext.broadcast({r["word"]: r["weight"] for r in telling})

    marked = texts.join(F.broadcast(known.withColumnRenamed("toxic", "label")), "doc_id", "left")
    scanned = materialize(
        marked.select("doc_id", "label", "text").mapInArrow(
            lambda batches: scan(weights.value)(batches),
            "doc_id long, label int, n_words long, best double, passages array<struct<start:long,end:long,score:double>>",
        )
    )
    clean_words = scanned.where("label = 0").agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    rate = decay({r["word"]: (r["weight"], (r["clean"] + PRIOR * (1 - prior)) / (clean_words + 1)) for r in telling})
    # How many clean documents hold a passage, against exp(-rate * score) summed over all clean words.
    least = min((r["weight"] for r in telling), default=0.0)
    above = scanned.where("label = 0").where(F.col("best") >= least).count() if telling else 0
    factor = min(1.0, (above + 1) / ((clean_words + 1) * math.exp(-rate * least)))

    def p_value(best: Column) -> Column:
        return F.greatest(-F.expm1(-factor * F.col("n_words") * F.exp(-rate * best)), F.lit(1e-12))

    chance = p_value(F.col("best"))
    # The largest Bayes factor that a p-value below 1/e can stand for.
    evidence = F.when((F.col("best") > 0) & (chance < math.exp(-1)), -1 / (math.e * chance * F.log(chance))).otherwise(1.0)
    score = prior * evidence / (prior * evidence + (1 - prior)) if prior < 1 else F.lit(1.0)
    rated = F.transform("passages", lambda p: p.withField("p_value", p_value(p["score"])))
    return scanned.select("doc_id", "n_words", score.alias("score"), F.filter(rated, lambda p: p["p_value"] <= SIGNIFICANT).alias("passages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the third of the documents held out for testing."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = table(spark, sf_dir, "labels").where(~held_out())
    scored = score_toxicity(table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_words", "passages")
