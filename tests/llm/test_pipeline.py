"""The pipeline on a small folder of tables."""

import os
import random


import corpus_pipeline
from tests.llm.test_operators import needs_tokenizers, prose


@needs_tokenizers
def test_stages_keep_clean_documents(spark, scratch):
    rng = random.Random(12)
    clean = [prose(rng, 90) for _ in range(6)]
    near = clean[2].replace(clean[2].split()[40], "changed", 1)
    # The credential is made up for the test.
    rows = [*enumerate(clean), (6, clean[0]), (7, near), (8, "too short"), (9, prose(rng, 80) + " token = abcdefghijkl123"), (10, None)]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 9]
    assert kept[9]["text"].endswith(" [secret]") and kept[9]["n_chars"] == len(kept[9]["text"])
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted({r["doc_id"] for r in packed.collect()}) == sorted(kept) and packed.select("sequence_id").distinct().count() == 1


def test_own_words_stay_when_a_shared_passage_goes(spark, scratch):
    rng = random.Random(13)
    shared, own = prose(rng, 60), prose(rng, 3)
    rows = [(0, shared), (1, f"{shared}\n{own}"), (2, f"{own}\n{shared}\n "), (3, f"{shared}\n "), (4, shared), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.new_lines(spark, docs, scratch).collect()}
    assert kept == {0: shared, 1: own, 2: f"{own}\n ", 5: ""}
