"""Toxicity scores on texts made up for the tests: neutral words, with or without insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from strata.llm import toxicity
from strata.llm.text_arrays import text_chunks

WORDS = "the river town makes paper while people walk along old roads near green hills and talk about rain".split()
HOSTILE = {"known": ["idiot", "moron", "scum"], "invented": ["zorbling", "zorblatt", "zorbles"]}


def made_texts(count, seed):
    """(doc_id, text, toxic, kind); every fourth text is toxic, half of these in words that no lexicon lists."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        kind = "clean" if i % 4 else ("known" if i % 8 else "invented")
        if kind != "clean":
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(HOSTILE[kind]))
        rows.append((i, " ".join(words), int(kind != "clean"), kind))
    return rows


def test_unseen_texts_are_told_apart(spark):
    rows = made_texts(480, 3)
    odd = [(1000, None), (1001, ""), (1002, "#### 12 $$"), (1003, "You idiot, you moron! " * 20_000), (None, "the river"), (4, rows[4][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*((r[0], r[1]) for r in rows), *odd]],
                                 "doc_id bigint, text string, score string")
    known = [(i, toxic) for i, _, toxic, _ in rows if i % 3] + [(5, None), (4, 1), (None, 1), (9999, 1)]
    scored = toxicity.toxicity_scores(docs, spark.createDataFrame(known, "doc_id bigint, toxic int"))
    assert scored.columns == ["doc_id", "score"]
    got = [tuple(r) for r in scored.collect()]
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for _, s in got)
    score = dict(got)
    unseen = [(kind, score[i] >= toxicity.TOXIC_FROM) for i, _, _, kind in rows if i % 3 == 0]
    for kind, least, most in (("clean", 0, 0.03), ("known", 0.95, 1), ("invented", 0.95, 1)):
        assert least <= np.mean([bad for k, bad in unseen if k == kind]) <= most, kind
    assert score[1003] >= 0.5 > max(score[1000], score[1001], score[1002], score[None])
    assert score[1000] == score[1001]


def test_measures_of_single_texts():
    chunk = next(text_chunks(pa.array(["You IDIOT!", "calm words", "id1ot suuuch", ""])))
    none = toxicity.Lexicon(np.empty(0, np.uint64), np.empty(0))
    strong, suspect, weight, insult, addressed, close, emphasis, sign, disguised, stretched, capital, size = \
        toxicity.measures(chunk, none).T
    assert not strong.any() and not suspect.any() and not weight.any()
    assert insult.tolist() == [0.5, 0, 0, 0] and addressed.tolist() == [0.5, 0, 0, 0] and close.tolist() == [0.5, 0, 0, 0]
    assert emphasis.tolist() == [0.5, 0, 0, 0] and capital.tolist() == [6 / 8, 0, 0, 0]
    assert disguised.tolist() == sign.tolist() == [0, 0, 1 / 3, 0] and stretched.tolist() == [0, 0, 1 / 3, 0]
    assert np.allclose(np.expm1(size), [2, 2, 2, 0])


def test_too_few_labels_give_the_share_of_toxic_ones(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(docs, labels).collect()] == [1.0, 1.0]
    assert [r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()] == [0.0, 0.0]
    assert toxicity.toxicity_scores(docs.limit(0), labels).collect() == []
