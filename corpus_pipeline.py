"""Cleans and packs a corpus: each stage takes the documents that the one before it kept.

``run`` writes every stage's result to the session's checkpoint folder and reads
it again, so that a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanread.llm.line_dedup import remove_shared_lines
from fanread.llm.ngram_join import group_similar
from fanread.llm.packing import pack
from fanread.llm.quality_rules import judge_quality
from fanread.llm.secret_scan import scan_secrets
from fanread.llm.tables import SPACE, materialize, table


def same_columns(changed: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """The columns of ``documents`` with a new text, from ``row`` and the column ``text``."""
    new = {"text": F.col(text).alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")) for c in documents.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    judged = judge_quality(docs, table(spark, sf_dir, "labels"), keep_rows=True)
    return judged.where("kept").select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of earlier documents, and documents of which no word is left."""
    done = remove_shared_lines(docs)
    return same_columns(done.where((F.col("n_removed") == 0) | F.col("text").rlike(f"[^{SPACE}]")), docs, "text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of similar ones."""
    first = group_similar(docs).where("is_first").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    version = F.xxhash64("text")
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (version == F.col("_version")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark."""
    return same_columns(scan_secrets(docs), docs, "redacted")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", without_secrets),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
