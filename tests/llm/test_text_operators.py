"""Corpus operators on small rows against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.exact_dedup import CuckooTable, DigestIndex, drop_exact_duplicates, duplicate_groups, text_digests
from strata.llm.licenses import evaluate_expression, find_licenses
from strata.llm.mixing import repeat_to_mix
from strata.llm.near_dedup import _likely_members, drop_near_duplicates, near_duplicate_groups
from strata.llm.passages import SuffixLevels, _frequent_landmarks, remove_repeats
from strata.llm.quality import drop_poor_documents

SCHEMA = "doc_id bigint, text string, kept string, size int"  # the last two clash with result names
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)


def sentence(rng, n):
    return " ".join(f"w{x}" for x in rng.integers(0, 400, n))


def test_cuckoo_table_inserts_deletes_and_grows():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    table = CuckooTable(8)
    for i, key in enumerate(keys):
        table.insert(key, i)
    assert table.count == 5000 and all(table.find(k)[1] == i for i, k in enumerate(keys))
    assert all(table.delete(k) for k in keys[::2]) and not table.delete(keys[0])
    assert [table.find(k) is None for k in keys[:4]] == [True, False, True, False]


def test_exact_groups_with_null_empty_and_hot_texts(spark):
    rows = [(i, "same  text") for i in range(50, 90)] + [(3, "same\n\ttext"), (4, None), (5, ""), (6, "Same text"), (7, " ")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(frame(spark, rows)).collect()}
    assert got[3] == (3, 41, True) and got[60] == (3, 41, False)
    assert got[4] == (4, 2, True) and got[5] == (4, 2, False) and got[6] == (6, 1, True) and got[7] == (7, 1, True)
    assert {r.doc_id for r in drop_exact_duplicates(frame(spark, [*rows, (6, "Same text")])).collect()} == {3, 4, 6, 7}
    assert duplicate_groups(frame(spark, [])).count() == 0


def test_documents_stay_whatever_their_id(spark):
    rng, letters = np.random.default_rng(13), str.maketrans("0123456789", "abdeiklmno")
    texts = [sentence(rng, 50).translate(letters) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (2, texts[4]),
            (3, texts[5]), (None, texts[5])]
    docs = frame(spark, rows)
    others = frame(spark, [(100 + i, sentence(rng, 50).translate(letters)) for i in range(400)])
    fit = drop_poor_documents(docs.union(others)).filter(F.coalesce("doc_id", F.lit(0)) < 100)
    assert sorted(r.text for r in fit.collect()) == sorted(t for _, t in rows)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        got = drop(docs)
        assert got.columns == docs.columns and sorted(r.text for r in got.collect()) == sorted(texts)
        assert got.filter("doc_id = 3").count() == 1
    many = spark.createDataFrame([(None, f"{t} {i}", "a") for i in range(50) for t in texts], "doc_id bigint, text string, source string")
    assert repeat_to_mix(many).distinct().count() == pytest.approx(300, abs=5)


def test_index_grows_by_batches_and_forgets(spark):
    index = DigestIndex.empty(spark, 100).add(text_digests(frame(spark, [(5, "a"), (6, "b")])))
    index = index.add(text_digests(frame(spark, [(2, "a"), (7, "c")])))
    probe = text_digests(frame(spark, [(9, "a"), (10, "d")]))
    assert [(r.doc_id, r.keep_id, r.copies) for r in index.match(probe).collect()] == [(9, 2, 2)]
    assert index.remove(probe).match(probe).count() == 0


def test_near_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "ONE two"), (4, " \n ")]
    for group in range(12):
        words = sentence(rng, 120).split()
        for copy in range(6):
            changed = list(words)
            for at in rng.integers(0, 120, copy * group % 5):
                changed[at] = "new"
            rows.append((100 + 10 * group + copy, " ".join(changed)))
    sets = {}
    for i, text in rows:
        w = WORDS.findall((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group_of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group_of[a], group_of[b]))
                group_of = {k: low if v == high else v for k, v in group_of.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, rows), 85).collect()}
    assert got == {i: (len(sets[i]), group_of[i], group_of[i] == i) for i in sets}


def test_edited_copies_of_one_text_are_linked_with_little_work(spark):
    rng = np.random.default_rng(8)
    words = sentence(rng, 300).split()
    rows = [(5000, " ".join(words))]
    for i in range(900):
        changed = list(words)
        for at in rng.integers(0, 300, 6):  # copies are 0.9 like the text, but only 0.8 like each other
            changed[at] = f"new{i}"
        rows.append((i, " ".join(changed)))
    rows += [(6000 + i, " ".join(words[:200] + sentence(rng, 100).split())) for i in range(20)]  # share buckets, not alike
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, rows), 80).collect()}
    assert {got[i] for i, _ in rows[:901]} == {0}
    assert all(got[6000 + i] == 6000 + i for i in range(20))


def test_columns_named_like_helpers_stay(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame(
        [(i, text + (" eight" if i == 2 else ""), "a", 70 + i, "c", 5, "n") for i in range(1, 4)],
        "doc_id bigint, text string, source string, row_key int, copy string, times int, name string")
    assert [tuple(r)[3:] for r in drop_near_duplicates(docs, 70).collect()] == [(71, "c", 5, "n")]
    assert {tuple(r)[3:] for r in repeat_to_mix(docs).collect()} <= {(71, "c", 5, "n"), (72, "c", 5, "n"), (73, "c", 5, "n")}


def test_near_groups_of_no_documents(spark):
    assert near_duplicate_groups(frame(spark, []), 85).count() == 0


def brute_repeats(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        out[i] = (int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(5)
    shared = [sentence(rng, 40) for _ in range(3)]
    rows = [(1, "a" * 300), (2, "ab" * 120), (3, None), (4, ""), (5, "é" * 150), (6, "b" * 99)]
    rows += [(10 + i, sentence(rng, 20) + shared[i % 3][: 90 + 5 * i] + sentence(rng, 10) + shared[0]) for i in range(15)]
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeats(frame(spark, rows)).collect()}
    assert got == brute_repeats(rows)
    assert remove_repeats(frame(spark, [])).count() == 0


def test_strings_of_a_frequent_notice_are_spread(spark):
    rng = np.random.default_rng(11)
    notice = sentence(rng, 60)
    rows = [(i, sentence(rng, 25) + notice[i % 3 :] + sentence(rng, 25)) for i in range(400)]
    docs = frame(spark, rows)
    texts = docs.select(F.col("doc_id").alias("row_key"), "text", F.col("doc_id").alias("doc"))
    assert len(_frequent_landmarks(texts, sum(len(t) for _, t in rows), 16)) > 0
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect()} == brute_repeats(rows)


def test_rows_repeated_under_one_id_keep_their_text(spark):
    rng = np.random.default_rng(7)
    same, one, other, lost = (sentence(rng, 60) for _ in range(4))
    rows = [(1, same), (1, same), (2, one), (2, other[:150]), (2, "x " + one), (3, same + other), (None, lost), (None, lost)]
    earliest = {}
    for i, text in rows:
        for at in range(len(text) - 99):
            place = (i or 9, at)
            earliest[text[at:at + 100]] = min(place, earliest.get(text[at:at + 100], place))
    expected = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            gone[at:at + 100] |= earliest[text[at:at + 100]] < (i or 9, at)
        expected.append((i or 9, np.frombuffer(text.encode(), np.uint8)[~gone].tobytes()))
    got = [(r.doc_id or 9, bytes(r.kept)) for r in remove_repeats(frame(spark, rows)).collect()]
    assert sorted(got) == sorted(expected) and got.count((1, same.encode())) == 2


def test_suffix_levels_merge_geometrically():
    levels, seen = SuffixLevels(), set()
    rng = np.random.default_rng(1)
    for _ in range(9):
        batch = np.array([b"%03d" % x for x in rng.integers(0, 300, 50)])
        expected = []
        for suffix in batch.tolist():
            expected.append(suffix in seen)
            seen.add(suffix)
        assert levels.add(batch).tolist() == expected
    assert len(levels.levels) < 5


@pytest.mark.parametrize(("text", "value"), [
    ("MIT OR GPL-3.0-only", (1.0, ["mit", "gpl-3.0-only"])),
    ("MIT AND (GPL-2.0 OR MPL-2.0)", (0.7, ["mit", "gpl-2.0", "mpl-2.0"])),
    ("GPL-2.0 WITH Classpath-exception-2.0", (0.4, ["gpl-2.0"])),
    ("MIT AND", (1.0, ["mit"])), ("(MIT", None), ("", None), (") MIT", None)])
def test_licence_expressions(text, value):
    assert evaluate_expression(text) == value


def test_licence_places(spark):
    rows = [(1, "Under the MIT License. cc-by-nc cc by nc"), (2, "thunder the mit license"), (3, None),
            (4, "// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode"), (5, "cc by"), (6, "nc under")]
    got = {r.doc_id: r for r in find_licenses(frame(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 7, "cc-by-nc,mit")
    assert [got[i].n_base for i in range(2, 7)] == [0] * 5 and got[3].n_words == 0 and got[2].first_word is None
    assert got[4].labels == "apache-2.0,mit" and got[4].base_labels == "" and got[4].score == 1.0


def test_long_licence_expressions_are_read_to_their_end(spark):
    names = [f"licence-{i}" for i in range(400)]
    rows = [(1, f"SPDX-License-Identifier: {' AND '.join(names)} AND\u00a0AGPL-3.0\r\nAND MIT")]
    got = find_licenses(frame(spark, rows)).first()
    assert got.labels == ",".join(sorted([*names, "agpl-3.0"])) and got.score == 0.3


@pytest.mark.parametrize("end", ["", ":", ": ", ":\t \n", ":\nMIT"])
def test_licence_tag_without_expression(spark, end):
    rows = [(1, f"code SPDX-License-Identifier{end}"), (2, "SPDX-License-Identifier: MIT")]
    assert {r.doc_id: r.labels for r in find_licenses(frame(spark, rows)).collect()} == {1: "", 2: "mit"}


def test_results_ignore_clashing_columns(spark):
    docs = frame(spark, [(1, "a b")]).withColumn("component_id", F.lit("x")).withColumn("digest", F.lit(3))
    assert near_duplicate_groups(docs, 85).columns == ["doc_id", "n_shingles", "component_id", "kept"]


def test_texts_without_company_stay_where_they_are(spark):
    docs = spark.range(-500, 5000).selectExpr("id AS doc_id", "'some text' AS text")
    cells = docs.filter("doc_id % 50 = 0").select("doc_id")
    moved = {r.doc_id for r in _likely_members(docs, cells.union(cells)).collect()}
    wanted = set(range(-500, 5000, 50))
    assert wanted <= moved and len(moved) <= len(wanted) + 5
