"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which one measure (such as the share of repeated
words) reaches a cutoff. The labelled good documents of a stratum decide which
cutoffs are allowed: an exact binomial test must show, at the stated confidence
for all rules and strata together, that no more than the stated share of good
documents is rejected. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanread.llm.tables import SPACE, broadcast_if_small, materialize, table

BLANKS = " \t\n\x0b\f\r"

#: Measures from 0 to 1; the higher, the worse.
MEASURES = ("symbols", "dup_lines", "repeats", "capitals", "marks", "long_words")
#: Measures are compared in steps of one part in so many.
STEPS = 200

#: At most this share of the good documents of a stratum may be rejected, by all rules together,
RISK = 0.05
#: except with this probability, over all strata together.
DOUBT = 0.05
#: A cutoff must reject more than so many bad documents for each good one.
WORTH = 5


def text_counts(documents: DataFrame) -> DataFrame:
    """Adds the word, symbol, line and repetition counts of the column ``text`` (null: none)."""
    text = F.coalesce("text", F.lit(""))
    stripped = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = documents.withColumns(
        {
            "words": F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, f"[{SPACE}]+")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]{2}")).cast("long"),
            "n_marks": F.regexp_count(text, F.lit("[!?]")).cast("long"),
        }
    )
    # Three-word windows by hash and position, sorted, so that equal ones stand side by side.
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    counted = counted.withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"), "windows": F.sort_array(window)}).drop("words")
    same = lambda e, k: (F.get("windows", k)["h"] == e["h"])
    repeated = F.filter("windows", lambda e, k: F.coalesce(same(e, k - 1), F.lit(False)) | F.coalesce(same(e, k + 1), F.lit(False)))
    counted = counted.withColumn("starts", F.sort_array(F.transform(repeated, lambda e: e["i"]))).drop("windows")
    # Each repeated window covers three words, or fewer where the next one overlaps it.
    covered = F.aggregate("starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return counted.withColumn("n_repeat_words", covered).drop("starts")


def measures() -> Column:
    """The measures of a row with the counts, in whole steps."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = {
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") * 10 / words,
        "repeats": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") * 2 / chars,
        "marks": F.col("n_marks") / words,
        "long_words": F.col("word_chars") / words / 50,
    }
    return F.struct(*[F.least(F.floor(shares[m] * STEPS), F.lit(STEPS)).cast("int").alias(m) for m in MEASURES])


def allowed_rejections(n: Column, risk: float, doubt: Column) -> Column:
    """The most of ``n`` good documents that may be rejected with the true share shown to be at most ``risk``.

    That is the largest k with P(Binomial(n, risk) <= k) <= doubt, or -1 if
    even k = 0 is too likely. The terms are summed from their logarithms.
    """
    start = F.struct((n * F.log1p(F.lit(-risk))).alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("best"))

    def step(a: Column, k: Column) -> Column:
        total = a["sum"] + F.exp(a["term"])
        after = a["term"] + F.log(F.greatest(n - k, F.lit(1e-300)) / (k + 1)) + F.log(F.lit(risk / (1 - risk)))
        return F.struct(after.alias("term"), total.alias("sum"), F.when(total <= doubt, k).otherwise(a["best"]).alias("best"))

    upto = F.sequence(F.lit(0).cast("long"), F.ceil(n * risk).cast("long"))
    return F.aggregate(upto, start, step, lambda a: a["best"])


def certified_cutoffs(labelled: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """Cutoffs per stratum from rows with ``stratum``, ``good`` (boolean) and ``measures``.

    The allowed cutoffs of a rule are nested, so testing them from the loosest
    on needs no correction; the risk is divided among the rules and the doubt
    among all rules and strata. Of the allowed cutoffs, each rule takes the one
    that rejects most bad documents after WORTH for each good one, or none.
    """
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"measures.{m}").alias("step")) for m in MEASURES]))
    steps = labelled.select("stratum", "good", each.alias("m")).groupBy("stratum", "m.measure", "m.step")
    steps = steps.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    steps = materialize(steps)
    strata = steps.agg(F.countDistinct("stratum")).first()[0]
    whole = Window.partitionBy("stratum", "measure")
    above = whole.orderBy(F.desc("step"))
    tails = steps.select("stratum", "measure", "step", F.sum("good").over(above).alias("good"), F.sum("bad").over(above).alias("bad"), F.sum("good").over(whole).alias("n"))
    limits = tails.select("stratum", "measure", "n").distinct()
    share = F.lit(doubt / len(MEASURES) / max(strata, 1))
    limits = limits.withColumn("allowed", allowed_rejections(F.col("n"), risk / len(MEASURES), share)).drop("n")
    gain = F.col("bad") - WORTH * F.col("good")
    best = tails.join(limits, ["stratum", "measure"]).where((F.col("good") <= F.col("allowed")) & (gain > 0)).groupBy("stratum", "measure").agg(F.max_by("step", F.struct(gain, "step")).alias("cutoff"))
    cutoff = lambda m: F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(m)
    return best.groupBy("stratum").agg(F.struct(*[cutoff(m) for m in MEASURES]).alias("cutoffs"))


def judge_quality(documents: DataFrame, labels: DataFrame, keep_rows: bool = False, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """Applies certified quality rules to ``documents`` (doc_id, text, lang).

    ``labels`` (doc_id, quality) marks good documents with 1; null labels are
    ignored, and a document is good if all its labels say so. Strata are the
    languages, with null as one of its own; a stratum with too few labels to
    certify a cutoff rejects nothing. Returns doc_id, the counts, base_failed
    (fewer than 50 words, or over half of them repeated) and kept; with
    ``keep_rows`` also ``row``, a struct of all columns of ``documents``. Null
    and empty texts have no words and fail; repeated rows are judged alike.
    """
    row = [F.struct("*").alias("row")] if keep_rows else []
    # As the field of a struct, a null language equals itself in joins.
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = text_counts(documents.select("doc_id", "text", F.struct("lang").alias("stratum"), *row)).drop("text")
    carried = ["row"] if keep_rows else []
    measured = materialize(measured.select("doc_id", "stratum", *counts, measures().alias("measures"), *carried))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    labelled = measured.where(~failed).select("doc_id", "stratum", "measures").join(known, "doc_id")
    cutoffs = materialize(certified_cutoffs(labelled, risk, doubt)).withColumnRenamed("stratum", "of")
    judged = measured.join(broadcast_if_small(cutoffs), F.col("stratum").eqNullSafe(F.col("of")), "left")
    reached = [F.coalesce(F.col(f"measures.{m}") >= F.col(f"cutoffs.{m}"), F.lit(False)) for m in MEASURES]
    rejected = reached[0]
    for r in reached[1:]:
        rejected |= r
    return judged.select("doc_id", *counts, "base_failed", (~failed & ~rejected).alias("kept"), *carried)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
