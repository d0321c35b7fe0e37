"""All stages of the corpus pipeline together. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_all_stages_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)]
    near = texts[7].replace(texts[7].split()[30], "changed")
    toxic = [" ".join([*rng.choices(words, k=60), "idiot", "stupid", "scum"]) for _ in range(20)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate([*texts, *texts[:5], near, *toxic])]
    spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id bigint, text string, source string, note string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i > 205)) for i in range(0, len(rows), 2)], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    made = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = Counter(i for r in made for i in r.doc_ids)
    assert set(held) <= set(range(200)) and len(held) > 150 and max(held.values()) <= 3
    assert all(0 < len(r.ids) <= 2048 for r in made)
