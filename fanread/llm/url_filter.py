"""URL filter: explicit rules first, boosted trees on lexical features for every other URL.

Everything runs as DataFrame expressions and Spark ML, without Python on the
executors. Rules such as ``example.net/en/`` name a host and the start of a
path; they fit the host and its subdomains, and the longest one wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanread.llm.tables import materialize, table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: (rule, verdict): a host with the start of a path.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

FEATURES = (
    "url_length",
    "host_length",
    "path_depth",
    "host_depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "last_label_blocked",
    "last_two_labels_blocked",
)

#: Host suffixes are counted in this many hash buckets, which bounds the table that is broadcast.
SUFFIX_BUCKETS = 4096

#: The trees are fitted on about this many labelled URLs at most; suffixes are counted over all of them.
FIT_ROWS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, rule_verdict), null where none fits."""
    found = F.lit(None).cast("struct<rule:string,rule_verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("rule_verdict"))).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that depend on the URL alone, and the buckets of its host's suffixes."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    per_char = F.aggregate(
        F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""),
        F.lit(0.0),
        lambda total, c: total + _x_log_x((length - F.length(F.replace(url, c, F.lit("")))) / F.length(c)),
    )
    characters = F.greatest(length, F.lit(1)).cast("double")
    bucket = lambda labels: F.pmod(F.xxhash64(F.substring_index("host", ".", -labels), F.lit(labels)), F.lit(SUFFIX_BUCKETS))
    return urls.withColumns(
        {
            "url_length": length.cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_depth": F.length(F.regexp_replace("path", "[^/]", "")).cast("double"),
            "host_depth": F.length(F.regexp_replace("host", "[^.]", "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / characters,
            "entropy": F.log2(characters) - per_char / characters,
            "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]", "")).cast("double"),
            "bucket_1": bucket(1),
            "bucket_2": bucket(2),
        }
    )


def _x_log_x(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


class UrlModel:
    """Fitted trees with the share of blocked URLs per host suffix."""

    def __init__(self, prior: float, suffixes: DataFrame | None, trees: PipelineModel | None):
        self.prior, self.suffixes, self.trees = prior, suffixes, trees

    def features(self, urls: DataFrame) -> DataFrame:
        out = _lexical(urls)
        for labels, name in ((1, "last_label_blocked"), (2, "last_two_labels_blocked")):
            # At most SUFFIX_BUCKETS rows for each number of labels.
            known = self.suffixes.where(F.col("labels") == labels).select(F.col("bucket").alias(f"bucket_{labels}"), F.col("blocked").alias(name))
            out = out.join(F.broadcast(known), f"bucket_{labels}", "left").fillna(self.prior, name)
        return out

    def block_probability(self, urls: DataFrame) -> DataFrame:
        """Adds ``block_probability`` to rows with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("block_probability", F.lit(self.prior))
        scored = self.trees.transform(self.features(urls))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_probability"))


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS, trees: int = 12, depth: int = 4) -> UrlModel:
    """Fit on rows with ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

    Without rows, or with one class only, the model gives the share of blocked
    URLs (0 without rows) to each URL.
    """
    labelled = labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked")).where("blocked IS NOT NULL")
    n, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    prior = blocked / max(n, 1)
    if blocked in (0, n):
        return UrlModel(prior, None, None)
    suffix = F.explode(F.array(*[F.struct(F.lit(k).alias("labels"), F.col(f"bucket_{k}").alias("bucket")) for k in (1, 2)]))
    counted = (
        _lexical(labelled)
        .select("blocked", suffix.alias("s"))
        .groupBy("s.labels", "s.bucket")
        .agg(((F.sum("blocked") + 10 * F.lit(prior)) / (F.count("*") + 10)).alias("blocked"))
    )
    model = UrlModel(prior, materialize(counted), None)
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1, fit_rows / n))
    sample = materialize(model.features(labelled.where(chosen)).select("blocked", *FEATURES))
    if sample.agg(F.countDistinct("blocked")).first()[0] == 2:
        vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7)
        model.trees = PipelineModel([vector, boosted.fit(vector.transform(sample.coalesce(4)))])
    return model


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``allow`` or ``block`` for every row of ``pages`` (page_id, url).

    URLs that a rule fits are the labelled ones: they get the rule's verdict
    and train the trees, which judge the others. Returns page_id, host, path,
    rule (null where none fits), verdict and block_probability. A null URL has
    an empty host and path and is judged by the trees like any other; repeated
    rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select("page_id", "url", "host", "path", "found.*")
    labelled = urls.where("rule IS NOT NULL").withColumn("blocked", (F.col("rule_verdict") == "block").cast("int"))
    scored = fit(labelled, fit_rows).block_probability(urls)
    learned = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "block_probability")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for the URL of every crawled page."""
    return judge_urls(table(spark, sf_dir, "pages"))
