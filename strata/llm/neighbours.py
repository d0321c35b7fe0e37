"""Nearest neighbours by inner product with vantage-point trees, one per shard of the vectors.

Vectors get one more coordinate that makes all of them equally long; then the largest inner
product is the smallest Euclidean distance, and distances obey the triangle inequality. A
tree splits its vectors by their distance to a vantage point. A search leaves out the far side
of a split when the query lies further from the boundary than its current k-th neighbour;
``relax`` multiplies that distance, so 1 is an exact search and more prunes harder. Every shard
is searched for every query, in blocks of queries, and the best k per query are merged.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite components take no
part; vectors are only compared with those of the same length; equal scores go to the smaller
id, also among thousands of equal vectors; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table

NEIGHBOURS = 20
QUERY_STEP = 20  # every vector whose id is divisible by this is a query
SHARD_VECTORS, QUERY_BLOCK = 10_000, 4_000
LEAF = 128
RELAX = 1.2


class VantageTree:
    """Balanced tree over ``points`` (rows of equal length), splitting by distance to a vantage point."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def distances(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(((self.points[rows] - to) ** 2).sum(1), 0))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return np.sort(rows)
        vantage = self.points[rows[0]]
        far = self.distances(rows, vantage)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        return (vantage, float(far[order[half - 1]]), float(far[order[half]]),
                self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, queries: np.ndarray, k: int, relax: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaves that may hold neighbours, as (queries, rows); ``send`` back every query's k-th distance."""
        reach = np.full(len(queries), np.inf)
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, asked, gap = stack.pop()
            asked = asked[gap * relax <= reach[asked]]
            if not len(asked):
                continue
            if isinstance(node, np.ndarray):
                reach = yield asked, node
                continue
            vantage, inner, outer, near, far = node
            away = np.sqrt(np.maximum(((queries[asked] - vantage) ** 2).sum(1), 0))
            to_near, to_far = np.maximum(away - inner, 0), np.maximum(outer - away, 0)
            first = to_near <= to_far
            # The side that holds the query is searched first, so that the other can be left out.
            stack += [(far, asked[first], to_far[first]), (near, asked[~first], to_near[~first]),
                      (far, asked[~first], to_far[~first]), (near, asked[first], to_near[first])]


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
            relax: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the k best vectors per query, -1 where there are fewer."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    squares = (vectors**2).sum(1)
    tree = VantageTree(np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]))
    lifted = np.column_stack([queries, np.zeros(len(queries))])
    lengths = (queries**2).sum(1) + squares.max()
    best = np.full((len(queries), k), -np.inf)
    rows = np.full((len(queries), k), len(ids))
    digits = 12 - int(np.ceil(np.log10(max(squares.max(), 1e-300))))  # equal vectors must tie exactly
    leaves = tree.search(lifted, k, relax)
    try:
        asked, leaf = next(leaves)
        while True:
            scores = np.round(queries[asked] @ vectors[leaf].T, digits)
            scores[query_ids[asked][:, None] == ids[leaf][None, :]] = -np.inf
            better = (scores >= best[asked, -1:]).any(1)
            who = asked[better]
            all_scores = np.concatenate([best[who], scores[better]], axis=1)
            all_rows = np.concatenate([rows[who], np.broadcast_to(leaf, (len(who), len(leaf)))], axis=1)
            kept = np.lexsort((all_rows, -all_scores), axis=1)[:, :k]
            best[who], rows[who] = np.take_along_axis(all_scores, kept, 1), np.take_along_axis(all_rows, kept, 1)
            reach = np.sqrt(np.maximum(lengths - 2 * best[:, -1], 0)) + 1e-9
            asked, leaf = leaves.send(reach)
    except StopIteration:
        pass
    found = np.isfinite(best)
    rows = np.where(found, rows, 0)
    exact = np.stack([(vectors[rows[i]] * queries[i]).sum(1) for i in range(len(queries))])
    return np.where(found, ids[rows], -1), exact


def _search(k: int, relax: float):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(vectors) and len(queries):
            matrices = [np.stack(t["vector"].to_pandas().to_numpy()).astype(float) for t in (vectors, queries)]
            query_ids = queries["vec_id"].to_numpy()
            ids, scores = nearest(vectors["vec_id"].to_numpy(), matrices[0], query_ids, matrices[1], k, relax)
            found = ids >= 0 if (ids < 0).any() else np.ones(ids.shape, bool)
            out = [np.repeat(query_ids, found.sum(1)), ids[found], scores[found]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    return search


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, relax: float = RELAX,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of every query, nearest first."""
    good = vectors.filter(F.coalesce(usable(F.col(vector_col)), F.lit(False)) & F.col(id_col).isNotNull())
    good = good.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                       F.size(vector_col).alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    counts = good.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-counts[0] // SHARD_VECTORS)), max(1, -(-counts[1] // QUERY_BLOCK))
    spread = F.xxhash64("vec_id")
    held = (good.withColumn("shard", F.pmod(spread, F.lit(shards)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("asks"))
    asked = (good.filter("asks").withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))).drop("asks"))
    keys = ["width", "shard", "block"]
    found = held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        _search(k, relax), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
