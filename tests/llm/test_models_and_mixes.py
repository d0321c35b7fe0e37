"""Models, packing, mixing and search on small rows. All texts and turns are made up for the tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.language_model import StateModel, score_texts
from strata.llm.mixing import capped_targets, mix_sources, repeat_to_mix, sainte_lague
from strata.llm.neighbours import nearest_neighbours
from strata.llm.packing import pack_sequences, packed_pieces
from strata.llm.preferences import format_preferences
from strata.llm.quality import labeller_accuracies, quality_scores

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_forward_recursion_matches_all_paths():
    rng = np.random.default_rng(2)
    move, emit = rng.dirichlet([1, 1], 2), rng.dirichlet(np.ones(4), 2).T
    model = StateModel(np.array([0.3, 0.7]), move, emit)
    text = np.array([0, 3, 1, 2])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * emit[text[0], path[0]]
        for t in range(1, 4):
            p *= move[path[t - 1], path[t]] * emit[text[t], path[t]]
        total += p
    got = model.log_likelihood(np.append(text, [1]), np.array([0, 4, 5]))
    assert got[0] == pytest.approx(math.log(total))


def test_language_scores(spark):
    rows = [(i, " ".join(["red green"] * 20 if i % 2 else ["uno Dos"] * 20)) for i in range(40)] + [(40, None), (41, "new")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*WORDS.findall((t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(words)
        assert got[i].n_known == sum(counts[w] > 0 for w in words) and got[i].held_out == (i % 5 == 0)
    assert got[5].score > got[5].base_score and math.isfinite(got[41].score)


def test_equal_rows_in_separate_partitions_are_counted_once_each(spark):
    part = spark.createDataFrame([(1, "red green red"), (2, "blue")], "doc_id bigint, text string").coalesce(1)
    got = score_texts(part.union(part), F.lit(False)).collect()
    counts = {"red": 4, "green": 2, "blue": 2, None: 4}
    for r in got:
        words = {1: ["red", "green", "red", None], 2: ["blue", None]}[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (12 + 0.1 * 5)) for w in words)
        assert (r.n_known, r.train_tokens) == (len(words), 12) and r.base_score == pytest.approx(base)
    assert len(got) == 4


def test_accuracies_from_votes_alone():
    rng = np.random.default_rng(4)
    truth, right = rng.random(4000) < 0.3, (0.9, 0.8, 0.7, 0.95)
    votes = np.column_stack([np.where(rng.random(4000) < p, truth, ~truth) for p in right]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    prior, accuracy, posterior = labeller_accuracies(Counter(map(tuple, votes.tolist())))
    assert prior == pytest.approx(0.3, abs=0.04) and np.allclose(accuracy.mean(0), right, atol=0.05)
    assert np.mean([(posterior[tuple(v)] > 0.5) == t for v, t in zip(votes.tolist(), truth, strict=True)]) > 0.9


def test_quality_on_held_out_annotations(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{n}.parquet") for n in ("documents", "labels"))
    given = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    got = quality_scores(docs, given.filter("doc_id % 3 > 0")).join(labels.filter("doc_id % 3 = 0"), "doc_id").select(
        "kept", "quality", labels["toxic"].alias("insults")).toPandas()
    clean = (got.quality == 1) & (got.insults == 0)
    assert got.kept[clean].mean() > 0.97 and got.kept[got.quality == 0].mean() < 0.5


def test_toxic_word_families_are_learned_from_annotations(spark):
    # Made-up words: every toxic text keeps returning to words of one invented family.
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("abdeiklmnorstu"), 6)) for _ in range(400)]
    rows = []
    for i in range(1200):
        words = list(rng.choice(plain, 120))
        if i % 10 == 0:
            words[::30] = [f"zorv{end}" for end in rng.choice(plain, 4)]
        rows.append((i, " ".join(words), 0, int(i % 10 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, junk int, toxic int")
    got = quality_scores(table.select("doc_id", "text"), table.filter("doc_id % 3 > 0").drop("text")).toPandas()
    held_out = got[got.doc_id % 3 == 0]
    toxic = held_out.doc_id % 10 == 0
    assert held_out.kept[toxic].mean() < 0.1 and held_out.kept[~toxic].mean() > 0.99


def test_few_annotations_do_not_replace_the_votes(spark):
    # Made-up texts: a tenth repeats insults; only five clean ones are annotated.
    rng = np.random.default_rng(9)
    plain = ["".join(rng.choice(list("abdeiklmnorstu"), 6)) for _ in range(300)]
    insults = ["idiot", "stupid", "scum"]
    rows = [(i, " ".join([*rng.choice(plain, 60), *(insults if i % 10 == 0 else [])])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    given = spark.createDataFrame([(i, 0, 0) for i in range(1, 6)], "doc_id bigint, junk int, toxic int")
    got = quality_scores(docs, given).toPandas()
    toxic = got.doc_id % 10 == 0
    assert got.kept[toxic].mean() < 0.1 and got.kept[~toxic].mean() > 0.99


def test_quality_keeps_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "   ")], "doc_id bigint, text string")
    assert [r.kept for r in quality_scores(docs).collect()] == [True] * 3
    assert quality_scores(docs.limit(0)).count() == 0


def test_texts_without_letters_are_judged(spark):
    # Made-up texts: a tenth are signs and digits alone; none are annotated.
    rng = np.random.default_rng(9)
    plain = ["".join(rng.choice(list("abdeiklmnorstu"), 6)) for _ in range(300)]
    rows = [(i, "#### $$$$ 1234 %%" * (1 + i % 7) if i % 10 == 0 else " ".join(rng.choice(plain, 60))) for i in range(400)]
    got = quality_scores(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    assert not got.kept[got.doc_id % 10 == 0].any() and got.kept[got.doc_id % 10 > 0].all()


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", None, "don't  stop,\tnow   x", "café's!! 12ab ", "word " * 5000, "<|endoftext|> a", "你好 　b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packed_pieces(docs, path).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i]
        ids = np.concatenate(own.ids.to_list())
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.length[1:]) <= {2048}
        assert own.ids_crc32.tolist() == [zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in own.ids]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 2048
    assert pack_sequences(docs, path).agg(F.sum(F.size("ids"))).first()[0] == pieces.length.sum()


def test_finished_sequences_hold_whole_pieces_in_place(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = np.random.default_rng(4)
    rows = [(i % 300, " word" * int(rng.integers(0, 700))) for i in range(400)] + [(None, "a b"), (900, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    made = pack_sequences(docs, path).toPandas()
    placed = packed_pieces(docs, path).toPandas()
    assert sum(map(len, made.ids)) == placed.length.sum() and made.sequence_id.is_unique
    assert len(made) <= 1.05 * placed.length.sum() / 2048 + 1
    for r in made.itertuples():
        assert r.offsets[0] == 0 and len(r.offsets) == len(r.doc_ids) and len(r.ids) <= 2048
        assert all(r.ids[at - 1] == 0 for at in r.offsets[1:]) or len(r.offsets) == 1
    assert packed_pieces(docs.limit(0), path).count() == pack_sequences(docs.limit(0), path).count() == 0


def test_crafted_long_words_keep_their_own_ids(spark):
    # A sequence made so that it and its opposite share any polynomial hash modulo a power of two.
    turns = [bin(i).count("1") % 2 for i in range(1024)]
    words = ["".join("ab"[t] for t in turns), "".join("ba"[t] for t in turns)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id bigint, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    first, second = (r.ids for r in packed_pieces(docs, path).orderBy("doc_id").collect())
    assert first != second


def test_seats_and_targets():
    assert sainte_lague([53, 24, 23], 7).tolist() == [3, 2, 2] and sainte_lague([1, 1], 3).tolist() == [2, 1]
    assert sainte_lague([5, 5], 9, [2, 4]).tolist() == [2, 4] and sainte_lague([], 3).tolist() == []
    assert capped_targets([100, 10], [1, 1], 165, 2).tolist() == [145, 20]


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "w " * int(rng.integers(0, 60)), [None, "a", "b", "c"][min(3, i % 7)]) for i in range(3000)]
    rows.append((9999, None, "b"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first, again = (mix_sources(docs.repartition(n)).orderBy("doc_id").collect() for n in (3, 7))
    assert first == again and all(0 <= r.taken <= 2 * r["size"] for r in first)
    taken, target = defaultdict(int), {}
    for r, (_, _, source) in zip(first, sorted(rows, key=lambda r: r[0]), strict=True):
        taken[source] += r.taken
        target[source] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def test_repeated_documents_hold_the_words_of_the_mix(spark):
    rows = [(i, "w " * (5 + i % 40), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    wanted = mix_sources(docs).agg(F.sum("taken")).first()[0]
    held = repeat_to_mix(docs).agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert held == pytest.approx(wanted, rel=0.03)


def test_neighbours_are_exact_at_factor_one(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, rng.normal(size=6).round(2).tolist()) for i in range(700)] + [(i, [1.0] * 6) for i in range(700, 760)]
    odd = [(800, None), (801, [0.0] * 6), (802, [float("nan")] * 6), (803, [None] * 6), (804, [1.0, 2.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").repartition(4)
    got = defaultdict(list)
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, 5, 1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for i, q in vectors[::20]:
        best = sorted((-round(float(np.dot(q, v)), 9), j) for j, v in vectors if j != i)[:5]
        assert got[i] == [j for _, j in best]
    assert set(got) == {i for i, _ in vectors[::20]}


def test_preference_formatting(spark):
    talk = "array<struct<role:string,text:string>>"
    rows = [(1, [("user", "hi"), ("assistant", "yes")], [("user", "hi"), ("assistant", "no"), ("user", "why")]),
            (2, [("user", "a")], [("user", "a")]), (3, None, [("assistant", None)]), (4, [], [])]
    got = {r.id: r for r in format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {talk}, rejected {talk}")).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].common_turns == 1
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert [s.trained for s in got[1].rejected] == [False, True, False, False]
    assert got[2].chosen == got[2].rejected == [] and got[3].common_turns == 0 and len(got[3].rejected) == 2
    assert got[4].prompt == ""
