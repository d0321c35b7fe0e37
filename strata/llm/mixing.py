"""Mixing sources to target weights with Sainte-Laguë quotas of equal-token blocks.

Every source gets a target number of words from its weight; a source never gets more than
``max_repeats`` times its own size, and what it cannot take is shared out again. The targets
become whole blocks by the highest quotients (Sainte-Laguë), first over the sources, then
over the shards of each source. A shard lays its documents end to end in a seeded order,
takes whole passes over them while the quota allows, and spreads the blocks that remain
evenly over its length from a seeded start. How much of a document is taken follows from
where it lies, so no step looks at more than one shard, and a rerun gives the same mix.

Defined results: a NULL text has no words; a NULL source is a source of its own, the last;
rows with equal ids are placed by their size; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored, unused_name, with_row_keys

WEIGHTS = (5, 2, 1)  # by source in code point order, repeating
TOTAL_SHARE = 1.5  # words of the mix per word of the input
MAX_REPEATS = 2
SHARDS = 64  # per source
MAX_BLOCK_WORDS, MAX_BLOCKS = 256, 10**9
SEED = 7


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> np.ndarray:
    """Words per source: ``total`` by weight, none above ``max_repeats`` times its size, the excess shared again."""
    limits = np.asarray(sizes, float) * max_repeats
    weights = np.asarray(weights, float)
    capped = np.zeros(len(limits), bool)
    while True:
        rest = total - limits[capped].sum()
        targets = np.where(capped, limits, rest * weights / max(weights[~capped].sum(), 1e-300))
        over = ~capped & (targets > limits)
        if not over.any():
            return np.minimum(targets, limits)
        capped |= over


def sainte_lague(claims: Sequence[float], seats: int, limits: Sequence[int] | None = None) -> np.ndarray:
    """Whole seats per claim by the highest quotients claim / (2 * held + 1), at most ``limits`` each.

    A bisection over the smallest winning quotient seats all but the last few at once; those
    go one by one to the highest quotient, ties to the earlier claim.
    """
    claims = np.asarray(claims, float)
    limits = np.full(len(claims), np.iinfo(np.int64).max) if limits is None else np.asarray(limits, np.int64)
    limits = np.where(claims > 0, limits, 0)
    seats = min(seats, int(np.minimum(limits, seats).sum())) if len(claims) else 0

    def held_at(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((claims / quotient + 1) / 2), limits).astype(np.int64)

    low, high = 1e-12, max(float(claims.max(initial=0)), 1.0) * 2
    for _ in range(200):
        middle = (low * high) ** 0.5
        low, high = (low, middle) if held_at(middle).sum() <= seats else (middle, high)
    held = held_at(high)
    for _ in range(seats - int(held.sum())):
        held[int(np.argmax(np.where(held < limits, claims / (2 * held + 1), -1)))] += 1
    return held


def _quotas(shards: list, weights: Sequence[float], total_share: float, max_repeats: int) -> list[tuple]:
    """For every shard of every source: target, source size, words and blocks there, passes and blocks to take."""
    names = sorted({r.source for r in shards}, key=lambda s: (s is None, s or ""))
    held = {name: [r for r in shards if r.source == name] for name in names}
    sizes = [sum(r.words for r in held[name]) for name in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))],
                             total_share * sum(sizes), max_repeats)
    fine = np.clip(min((t for t in targets if t > 0), default=1) / 200, 1, MAX_BLOCK_WORDS)
    block = int(max(fine, targets.sum() / MAX_BLOCKS))
    quotas = sainte_lague(targets, round(targets.sum() / block))
    out = []
    for name, size, target, quota in zip(names, sizes, targets.tolist(), quotas.tolist(), strict=True):
        passes = min(max_repeats, int((quota * block + block / 2) // size)) if size else 0
        there = [max(1, round(r.words / block)) for r in held[name]]
        rest = max(0, round((min(target, quota * block) - passes * size) / block)) if passes < max_repeats else 0
        for row, blocks, taken in zip(held[name], there, sainte_lague([r.words for r in held[name]], rest, there).tolist(),
                                      strict=True):
            out.append((name, row.shard, target, size, max(1, row.words), blocks, passes, taken))
    return out


def _lot(id_col: str, text_col: str, seed: int) -> Column:
    """A seeded random number per document; rows without an id draw by their text."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col, F.lit(seed))).otherwise(F.xxhash64(id_col, F.lit(seed)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; ``taken`` counts words, repeats included.

    ``carried`` names further columns of ``docs`` to hand on.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    order = _lot(id_col, text_col, seed)
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size"),
                               order.alias("place"), F.pmod(order, F.lit(SHARDS)).cast("int").alias("shard"), *carried), "sizes")
    shards = sized.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect()
    quotas = spark.createDataFrame(
        _quotas(shards, weights, total_share, max_repeats),
        "of string, at int, target double, source_size bigint, extent bigint, there bigint, passes bigint, blocks bigint")
    lying = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    placed = sized.withColumn("end", F.sum("size").over(lying.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(F.broadcast(quotas), placed["source"].eqNullSafe(F.col("of")) & (placed["shard"] == F.col("at")))
    start = F.pmod(F.xxhash64("of", "at", F.lit(seed)), F.col("there"))

    def whole(value, unit):
        return F.call_function("div", value, unit)

    def chosen_before(block):
        """How many of the shard's chosen blocks lie before ``block``: they are evenly spaced from ``start`` on."""
        return whole(block * F.col("blocks") + start, F.col("there"))

    def taken_before(word):
        """Chosen words before ``word``, in whole numbers; a block is extent / there words long."""
        block = whole(word * F.col("there"), F.col("extent"))
        here = chosen_before(block + 1) - chosen_before(block)
        inside = word * F.col("there") - block * F.col("extent")
        return whole(chosen_before(block) * F.col("extent") + here * inside, F.col("there"))

    once = taken_before(F.col("end")) - taken_before(F.col("end") - F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("passes") * F.col("size") + once).cast("bigint").alias("taken"), *carried)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 over the sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: as often as their taken words fill them, rounded at random by id.

    A document taken by half stays whole in half of such cases, so the sources keep their shares
    and no text is cut; one that is taken twice appears twice.
    """
    key = unused_name(docs, "row_key")
    keyed = with_row_keys(docs, key)
    chance = F.pmod(_lot("doc_id", "text", SEED + 1), F.lit(1 << 20)) / (1 << 20)
    taken = mix_sources(keyed.withColumn("chance", chance), carried=(key, "chance"))
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + F.col("chance"))).otherwise(0).cast("int")
    copies = taken.select(key, F.explode(F.array_repeat(F.lit(1), times))).select(key)
    return keyed.join(copies, key).select(*docs.columns)
