"""Hard negatives against a plain search over all vectors, made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def brute(rows, anchor_step, k=5):
    kept = {}
    for i, v, label, _ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        v = tuple(math.floor(256 * float(np.float32(x))) for x in v)
        if sum(x * x for x in v) < 2**53:
            kept[i, label] = min(v, kept.get((i, label), v))
    out = set()
    for anchor in {i for i, _ in kept if i % anchor_step == 0}:
        label, own = min((c, v) for (i, c), v in kept.items() if i == anchor)
        scored = [(-sum(a * b for a, b in zip(own, v, strict=True)), i, c) for (i, c), v in kept.items() if len(v) == len(own)]
        for p, positive, _ in sorted(s for s in scored if s[2] == label and s[1] != anchor)[:k]:
            fits = sorted(s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:k], 1)}
    return out


def vectors(count, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (6, width))
    found = centres[rng.integers(0, 6, count)] + rng.normal(0, 0.05, (count, width))
    found *= rng.choice([0.2, 1.0, 3.0], count)[:, None]
    return [(i, v.tolist(), int(rng.integers(0, 4)), "other") for i, v in enumerate(found)]


@pytest.mark.parametrize("shard", [60, 50_000])
def test_negatives_equal_a_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(mining, "SHARD_VECTORS", shard)
    rows = vectors(300, 8, 1)
    rows += [(1000 + i, *rows[5][1:]) for i in range(40)]  # equal vectors tie
    rows += [*rows[:20], (10, rows[11][1], 3, ""), (400, None, 1, ""), (410, [1.0] * 7 + [None], 1, ""),
             (420, [float("nan")] * 8, 1, ""), (430, [0.0] * 8, 1, ""), (440, [1.0] * 8, None, ""), (450, [1e30] * 8, 1, ""),
             (None, [1.0] * 8, 2, ""), (460, [0.5, 0.5], 1, ""), (461, [0.5, 0.4], 1, ""), (462, [0.5, 0.3], 2, ""), (470, [], 1, "")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = {(a, p, r, n, s, t) for a, p, r, n, s, t in brute(rows, 10)}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_sorted_lists_leave_out_most_vectors_far_from_the_anchor():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 100, (20, 16))
    held = np.rint(centres[rng.integers(0, 20, 4000)] + rng.normal(0, 2, (4000, 16)))
    lists = mining.CoordinateLists(np.arange(4000), np.zeros(4000, int), held)
    scan = lists.scan(held[7])
    next(scan)
    least = 0.95 * float(held[7] @ held[7])
    rows, _ = scan.send(least)
    all_scores = lists.vectors @ held[7]
    assert set(np.flatnonzero(all_scores >= least)) <= set(rows.tolist()) and len(rows) < 1500


def test_search_over_many_buckets_equals_sorting_all_scores(monkeypatch):
    monkeypatch.setattr(mining, "BUCKET_VECTORS", 50)
    rows = vectors(900, 8, 3)
    held = np.floor(np.array([v for _, v, _, _ in rows]) * 256)
    labels = np.array([c for _, _, c, _ in rows])
    lists = mining.CoordinateLists(np.arange(900), labels, held)
    for anchor in range(0, 900, 30):
        scores = held @ held[anchor]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != anchor]
        ids, _ = mining.nearest_of_label(lists, anchor, held[anchor], 5)
        assert ids.tolist() == order[:5]
        positives = scores[order[:5]]
        found = mining.just_below(lists, held[anchor], labels[anchor], positives, 5, (80, 100))
        for p, (ids, _) in zip(positives, found, strict=True):
            assert ids.tolist() == [i for i in order if labels[i] != labels[anchor] and 0.8 * p <= scores[i] <= p][:5]


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
