"""Stages of the corpus pipeline, on texts that the tests build."""

import random

from corpus_pipeline import keep_quality


def test_corpus_drops_shuffled_letters_of_any_script(spark, tmp_path):
    draw = random.Random(3)
    words = "вода хлеб дорога город зима лето река гора книга окно".split()
    good = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(100)]
    bad = [" ".join("".join(draw.sample(word, len(word))) for word in text.split()) for text in good[:20]]
    docs = spark.createDataFrame([(i, "ru", text, f"page {i}") for i, text in enumerate(good + bad)], "doc_id long, lang string, text string, source string")
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = keep_quality(spark, docs, str(tmp_path)).collect()
    assert {r.source for r in kept} == {f"page {r.doc_id}" for r in kept}
    assert len(kept) >= 90 and all(r.doc_id < 100 for r in kept)
