"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Components become integers, so every score is an exact inner product. Vectors are spread over shards. A
shard orders its vectors into buckets of similar length and keeps, per bucket and coordinate, a sorted list of the
coordinate's values. A score that still matters sets a smallest cosine for a whole bucket; that leaves a
range of possible values on each of the anchor's largest coordinates. Only vectors inside all these
ranges are scored, and buckets of too short vectors are skipped whole. No vector that could
be in the result is left out. The ranges are narrow for high smallest cosines only; with many dimensions and a low
least share, nearly all vectors are scored.

A first pass finds the positives of every anchor within its own label. A second one looks for negatives whose
score lies between a share of the positive's score and the score itself. Each task builds the lists of a shard once and
then reads its anchors batch by batch; a label with many vectors is spread over many shards.

Defined results: rows without an id or label, and vectors that are NULL or hold NULL or non-finite
components, take no part; nor do vectors whose integer components have a squared length of 2**53 or more,
since their scores would not be exact. Zero vectors do take part. Rows that share id and label count once, with their
smallest vector; an anchor with several labels has the smallest. Vectors are only compared with those of
the same number of components. Equal scores go to the smaller id; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

POSITIVES, NEGATIVES = 5, 5
SCALE = 256
# A negative scores between these shares of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 80, 100
SHARD_VECTORS = 50_000  # the most that a task indexes at once
BUCKET_VECTORS = 4_096
FOCUS = 4  # coordinates of an anchor that are looked up in the sorted lists
SLACK = 1e-9  # room for rounding in every bound


@dataclass
class Bucket:
    """Vectors ``first:last`` of an index; ``values`` and ``rows`` are the sorted lists, one per coordinate."""

    first: int
    last: int
    longest: float
    values: np.ndarray
    rows: np.ndarray


class CoordinateLists:
    """Vectors in order of falling length, in buckets with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.labels, self.vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
        self.directions = self.vectors / np.maximum(lengths, 1)[:, None]
        self.buckets = []
        for first in range(0, len(ids), BUCKET_VECTORS):
            values = self.directions[first : first + BUCKET_VECTORS].T
            rows = np.argsort(values, axis=1)
            self.buckets.append(Bucket(first, first + values.shape[1], lengths[first],
                                       np.take_along_axis(values, rows, 1), rows))

    def within_reach(self, bucket: Bucket, direction: np.ndarray, length: float, focus: np.ndarray,
                     least: float) -> np.ndarray | slice:
        """The bucket's vectors that may score ``least`` or more."""
        reach = length * bucket.longest
        if least > reach * (1 + SLACK):
            return slice(0, 0)
        if least <= 0:
            return slice(bucket.first, bucket.last)
        # Two directions this close differ by no more than this angle from any coordinate axis.
        apart = np.arccos(min(least / reach, 1.0))
        to_axis = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(to_axis + apart, np.pi)) - SLACK
        high = np.cos(np.maximum(to_axis - apart, 0)) + SLACK
        ranges = [np.searchsorted(bucket.values[f], (a, b)) for f, a, b in zip(focus, low, high, strict=True)]
        narrow = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0], default=None)
        if narrow is None:
            return slice(bucket.first, bucket.last)
        found = bucket.first + bucket.rows[focus[narrow]][slice(*ranges[narrow])]
        for i, f in enumerate(focus):
            if i != narrow:
                values = self.directions[found, f]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found

    def scan(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) bucket by bucket; ``send`` the smallest score that still matters before each."""
        length = float(np.sqrt((anchor**2).sum()))
        direction = anchor / max(length, 1)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        least = yield
        for bucket in self.buckets:
            rows = self.within_reach(bucket, direction, length, focus, least)
            scores = self.vectors[rows] @ anchor
            if isinstance(rows, slice):
                rows = np.arange(rows.start, rows.stop)
            least = yield rows, scores


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= kth)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def nearest_of_label(lists: CoordinateLists, anchor_id: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a shard that holds one label only."""
    ids, scores = np.empty(0, np.int64), np.empty(0)
    scan = lists.scan(anchor)
    next(scan)
    for _ in lists.buckets:
        rows, found = scan.send(scores[-1] if len(scores) == k else -np.inf)
        other = lists.ids[rows] != anchor_id
        ids, scores = np.concatenate([ids, lists.ids[rows[other]]]), np.concatenate([scores, found[other]])
        best = best_first(scores, ids, k)
        ids, scores = ids[best], scores[best]
    return ids, scores


def just_below(lists: CoordinateLists, anchor: np.ndarray, label: int, positives: np.ndarray, k: int,
               percent: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score, ids and scores of the ``k`` best vectors of other labels within its range."""
    least = [percent[0] * p / 100 if percent[0] * p <= percent[1] * p else np.inf for p in positives]
    found = [(np.empty(0, np.int64), np.empty(0))] * len(positives)
    scan = lists.scan(anchor)
    next(scan)
    for _ in lists.buckets:
        rows, scores = scan.send(min(least))
        other = lists.labels[rows] != label
        rows, scores = rows[other], scores[other]
        for i, positive in enumerate(positives):
            fits = (100 * scores >= percent[0] * positive) & (100 * scores <= percent[1] * positive)
            ids = np.concatenate([found[i][0], lists.ids[rows[fits]]])
            fitting = np.concatenate([found[i][1], scores[fits]])
            best = best_first(fitting, ids, k)
            found[i] = ids[best], fitting[best]
            if len(best) == k:
                least[i] = fitting[best[-1]]
    return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def _by_shard(answer: Callable[[CoordinateLists, pa.RecordBatch], pa.RecordBatch]):
    """Run ``answer`` on every batch of anchors with the lists of its shard, whose vectors come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, lists = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("shard").dictionary_encode().indices.to_numpy() * 2 + batch.column("asks").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                rows = batch.slice(begin, end - begin)
                if rows.column("shard")[0].as_py() != shard:
                    shard, held, lists = rows.column("shard")[0].as_py(), [], None
                if not rows.column("asks")[0].as_py():
                    held.append([rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))])
                    continue
                if lists is None and held:
                    lists = CoordinateLists(*(np.concatenate(parts) for parts in zip(*held, strict=True)))
                    held = []
                if lists is not None:
                    yield answer(lists, rows)

    return run


def _answer_positives(k: int):
    def answer(lists: CoordinateLists, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids = anchors.column("id").to_numpy()
        found = [nearest_of_label(lists, i, v, k) for i, v in zip(ids, _matrix(anchors.column("vector")), strict=True)]
        return pa.record_batch({
            "anchor_id": np.repeat(ids, [len(f[0]) for f in found]),
            "positive_id": np.concatenate([f[0] for f in found]),
            "positive_score": np.concatenate([f[1] for f in found]).astype(np.int64)})

    return answer


def _answer_negatives(k: int, percent: tuple[int, int]):
    def answer(lists: CoordinateLists, anchors: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for anchor_id, label, vector, positives in zip(
                anchors.column("id").to_pylist(), anchors.column("label").to_pylist(),
                _matrix(anchors.column("vector")), anchors.column("positives").to_pylist(), strict=True):
            found = just_below(lists, vector, label, np.array([p["score"] for p in positives], float), k, percent)
            out += [(anchor_id, p["id"], int(i), p["score"], int(s))
                    for p, (ids, scores) in zip(positives, found, strict=True) for i, s in zip(ids, scores, strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 5
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    return answer


def _search(vectors: DataFrame, anchors: DataFrame, keys: list[str], answer, schema: str, spread: int) -> DataFrame:
    """``answer`` for every anchor and each shard of the vectors that share its ``keys``."""
    sizes = vectors.groupBy(keys).agg(F.count("*").alias("n")).select(
        *keys, F.greatest(F.ceil(F.col("n") / SHARD_VECTORS), F.least(F.lit(spread), F.ceil(F.col("n") / BUCKET_VECTORS)))
        .cast("int").alias("shards"))
    held = vectors.join(sizes, keys).withColumn("shard_no", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    asked = anchors.join(sizes, keys).withColumn("shard_no", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    both = held.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    return (both.withColumn("shard", F.concat_ws("/", *keys, "shard_no")).drop("shards", "shard_no", "width")
            .repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(_by_shard(answer), schema))


def _best(found: DataFrame, groups: list[str], score: str, ties: str, k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), ties)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), hardest negatives first.

    Every anchor is paired with its ``positives`` best vectors of the same label, and each pair with the
    ``negatives`` best vectors of other labels that score between both shares of the positive's score.
    """
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (vectors.filter(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                    whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna(subset=["id", "label"])
            .filter(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < 2.0**53))
    rows = stored(rows.groupBy("id", "label").agg(F.min("vector").alias("vector"), F.max("is_anchor").alias("is_anchor"))
                  .withColumn("width", F.size("vector")), "labelled-vectors")
    anchors = (rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "width")).alias("own"))
               .select("id", "own.*"))
    rows = rows.drop("is_anchor")
    spread = rows.sparkSession.sparkContext.defaultParallelism
    near = _search(rows, anchors, ["width", "label"], _answer_positives(positives),
                   "anchor_id bigint, positive_id bigint, positive_score bigint", spread)
    chosen = (_best(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    found = _search(rows, stored(anchors.join(chosen, "id"), "anchors"), ["width"],
                    _answer_negatives(negatives, (least_percent, most_percent)),
                    "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint", spread)
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
