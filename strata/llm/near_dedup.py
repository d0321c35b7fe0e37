"""Near-duplicate detection with SetSketch registers over word shingles.

1. Every document becomes the set of its distinct five-word shingles. A register holds the
   exponentially spaced, truncated minimum of the set under one hash function; registers of
   two sets agree with a probability close to their similarity, and the registers of a union
   are the larger ones of its parts.
2. Documents with equal sets form a class; its smallest doc_id stands for it from here on.
3. Bands of registers put similar classes into shared buckets. A class first meets the most
   prominent class of its buckets, the one with the most company: in a large group of edited
   copies that is the text they were made from, so one comparison each links nearly all.
4. Only buckets whose classes are still in different groups are searched further, block by
   block. Members of a family's largest group meet the other members, not each other. A joint
   likelihood of two sketches rules out pairs that are clearly below the threshold, the others
   are verified on their full sets.
5. Connected components of the verified links give every document its group.

The work grows with a family's size times the number of its blocks that stay outside the largest
group; it is quadratic only where many texts share buckets and yet are not alike.
With bands of ten registers, a pair exactly at similarity 0.85 misses all 56 buckets with a
probability of about 5e-6; higher similarities miss practically never.

Defined results: a text with fewer than five words is one shingle, its whole sequence; NULL,
empty and blank texts have no shingles and are linked with nothing. A row without id is linked
with nothing but equal texts, and rows that share an id share their links. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored, unused_name, with_row_keys
from strata.llm.text_arrays import find_words, hash_words, mix, powers, shingle_sets, text_chunks
from strata.operators.components import components_of_pairs

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 56, 10
# Register value k stands for minima in (SPACING**-k, SPACING**(1 - k)], k from 0 to MAX_REGISTER.
SPACING, MAX_REGISTER = 1.001, 65_534
BLOCK = 256  # classes of a family compared at once
GROUP_ROWS = 512  # rows of small cells handled together
# Pairs whose best similarity is this much likelier (log) than the threshold are not verified.
LIKELIHOOD_MARGIN = 12.0
FILTER_BITS = 1 << 25  # of the bitmap that tells which texts are compared, 4 MB
# A cell (family, low, high) holds the blocks low and high, whose classes are compared; equal labels are linked already.
CELL = ["doc_id", "label", "family", "low", "high", "block"]
SETS = "doc_id bigint, label bigint, family bigint, low int, high int, block int, shingles binary"
LINKS = "left_id bigint, right_id bigint"


def registers(values: np.ndarray, first: np.ndarray, count: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """SetSketch registers of non-empty sets ``values[first[i]:first[i + 1]]``, one row per set."""
    out = np.empty((len(first) - 1, count), np.uint16)
    scratch = np.empty_like(values)
    for i, factor in enumerate(powers(count + 1)[1:]):
        np.multiply(values, factor, out=scratch)
        smallest = np.minimum.reduceat(scratch, first[:-1])
        rate = -np.log1p(-(smallest.astype(np.float64) + 1) / 2**64.001)  # minimum of exponential variables
        out[:, i] = np.clip(np.floor(1 - np.log(rate) / np.log(SPACING)), 0, MAX_REGISTER)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            words = find_words(chunk)
            values, first = shingle_sets(hash_words(chunk, words), words.first, SHINGLE_WORDS)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            set_a, set_b = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            bands: list = [None] * len(sizes)
            if len(some):
                starts = first[some]
                set_a[some] = np.add.reduceat(mix(values + np.uint64(1)), starts)
                set_b[some] = np.add.reduceat(mix(values + np.uint64(2)), starts)
                marks = registers(values, np.append(starts, len(values))).astype(np.uint64)
                keys = np.zeros((len(some), BANDS), np.uint64)
                for i, factor in enumerate(powers(BAND_REGISTERS + 1)[1:]):
                    keys += marks[:, i::BAND_REGISTERS] * factor
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)).view(np.int64)
                for row, key in zip(some, keys, strict=True):
                    bands[row] = key
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(chunk.first, len(chunk)),
                "n_shingles": pa.array(sizes, pa.int64()), "set_a": pa.array(set_a.view(np.int64)),
                "set_b": pa.array(set_b.view(np.int64)), "bands": pa.array(bands, pa.list_(pa.int64()))})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words = find_words(chunk)
            values, first = shingle_sets(hash_words(chunk, words), words.first, SHINGLE_WORDS)
            rows = slice(chunk.first, chunk.first + len(chunk))
            sets = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            cell = {name: batch.column(name)[rows] for name in CELL}
            yield pa.record_batch(cell | {"shingles": pa.array(sets, pa.binary())})


def possible(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, size: int, threshold: float) -> np.ndarray:
    """Whether each sketch in ``left`` may belong to a set at least ``threshold`` similar to ``right``'s.

    Joint likelihood of the numbers of larger, smaller and equal registers given both set
    sizes. Set sizes alone rule out pairs whose smaller set is too small.
    """
    above = (left > right).sum(axis=1)
    below = (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    share = sizes / (sizes + size)

    def likelihood(similarity):
        more = np.maximum(share - (1 - share) * similarity, 1e-3)
        less = np.maximum((1 - share) - share * similarity, 1e-3)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(similarity, 1e-3))

    best = np.minimum(equal / left.shape[1], threshold)
    near_sizes = np.minimum(sizes, size) >= threshold * np.maximum(sizes, size)
    return near_sizes & (likelihood(best) - likelihood(np.full(len(sizes), threshold)) <= LIKELIHOOD_MARGIN)


def _links(sets: list[np.ndarray], labels: np.ndarray, split: int, percent: int,
           marks: np.ndarray | None) -> Iterator[tuple[int, int]]:
    """Verified links that connect what is alike in sets[:split] and sets[split:], or within one block if split is 0.

    Sets that labels or earlier links connect are not compared; with ``marks``, unlikely pairs neither.
    """
    parent = np.unique(labels, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets], np.float64)
    for i in range(split or len(sets)):
        begin = split or i + 1
        apart = begin + np.flatnonzero(parent[begin:] != parent[i])
        if marks is not None and len(apart):
            apart = apart[possible(marks[apart], marks[i], sizes[apart], sizes[i], percent / 100)]
        for j in apart:
            if parent[i] == parent[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[parent == parent[j]] = parent[i]
                yield i, int(j)


def _verify(percent: int, estimate: bool):
    def verify(group: pa.Table) -> pa.Table:
        keys = np.column_stack([group[c].to_numpy() for c in ("family", "low", "high", "block")])
        order = np.lexsort(keys.T[::-1])
        keys, ids, labels = keys[order], group["doc_id"].to_numpy()[order], group["label"].to_numpy()[order]
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"].take(pa.array(order)).to_pylist()]
        edges = np.flatnonzero((keys[1:, :3] != keys[:-1, :3]).any(axis=1)) + 1
        left, right = [], []
        for begin, end in zip([0, *edges], [*edges, len(keys)], strict=True):
            two_blocks = keys[begin, 1] != keys[begin, 2]
            split = int((keys[begin:end, 3] == keys[begin, 1]).sum()) if two_blocks else 0
            if end - begin == 1 or (two_blocks and split in (0, end - begin)):
                continue
            sets = shingles[begin:end]
            marks = registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)])) if estimate else None
            for i, j in _links(sets, labels[begin:end], split, percent, marks):
                left.append(ids[begin + i])
                right.append(ids[begin + j])
        return pa.table({"left_id": pa.array(left, pa.int64()), "right_id": pa.array(right, pa.int64())})

    return verify


def _likely_members(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``cells``, and a few others whose id falls on the same bit.

    The bitmap has the same size for any number of ids and goes to every task, so that texts without company stay where they are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmaps = (cells.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.ascii(F.decode(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    return (docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "bucket")
            .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns))


def _compared(docs: DataFrame, cells: DataFrame, percent: int, estimate: bool) -> DataFrame:
    """(left_id, right_id): the verified links of all cells."""
    cells = stored(cells.select(*CELL), "cells")
    groups = max(1, cells.count() // GROUP_ROWS)
    sets = _likely_members(docs, cells).join(cells, "doc_id").select("text", *CELL).mapInArrow(_full_sets, SETS)
    grouped = sets.withColumn("task_group", F.pmod(F.xxhash64("family", "low", "high"), F.lit(groups))).groupBy("task_group")
    return stored(grouped.applyInArrow(_verify(percent, estimate), LINKS), "links")


def _place(blocks) -> Column:
    """One of ``blocks`` blocks for each class, always the same."""
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _star_cells(company: DataFrame) -> DataFrame:
    """Cells in which every class meets the most prominent class of its buckets."""
    buckets = company.select("doc_id", "met", F.explode("buckets").alias("bucket"))
    centres = stored(buckets.groupBy("bucket").agg(F.max(F.struct("met", "doc_id")).alias("centre")), "centres")
    chosen = buckets.join(centres, "bucket").groupBy("doc_id").agg(F.max("centre").alias("centre"))
    chosen = stored(chosen.select("doc_id", F.col("centre.doc_id").alias("family")).filter("doc_id != family"), "chosen")
    stars = stored(chosen.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "stars")
    leaves = (chosen.join(stars, "family").withColumn("high", _place(F.col("blocks")) + 1)
              .select("doc_id", F.col("doc_id").alias("label"), "family", F.lit(0).alias("low"), "high", F.col("high").alias("block")))
    hubs = stars.select(F.col("family").alias("doc_id"), F.col("family").alias("label"), "family", F.lit(0).alias("low"),
                        F.explode(F.sequence(F.lit(1), "blocks")).alias("high"), F.lit(0).alias("block"))
    return leaves.unionByName(hubs)


def _open_cells(company: DataFrame, labels: DataFrame) -> DataFrame:
    """Cells for all pairs of classes that share a bucket and have different labels."""
    labelled = stored(company.join(labels, "doc_id", "left")
                      .select("doc_id", F.coalesce("label", "doc_id").alias("label"), F.explode("buckets").alias("bucket")), "labelled")
    mixed = stored(labelled.groupBy("bucket").agg(F.min("label").alias("first"), F.max("label").alias("last"))
                   .filter("first < last").select("bucket", "first"), "mixed-buckets")
    opened = stored(labelled.join(mixed, "bucket").select("doc_id", "label", "first").distinct(), "open")
    families = components_of_pairs(opened.select("label", "first").distinct(), "label", "first").select(
        F.col("item").alias("label"), F.col("component").alias("family"))
    members = stored(opened.select("doc_id", "label").distinct().join(families, "label"), "members")
    groups = members.groupBy("family", "label").agg(F.count("*").alias("n"))
    sizes = groups.groupBy("family").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("largest"))
    # A small family is one block. Else blocks below ``others`` hold those outside the largest group, the rest hold that group.
    small = F.col("n") <= BLOCK
    sizes = stored(sizes.select(
        "family", F.when(~small, F.col("largest.label")).alias("main"),
        F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("largest.n")) / BLOCK)).cast("int").alias("others"),
        F.when(small, 0).otherwise(F.ceil(F.col("largest.n") / BLOCK)).cast("int").alias("mains")), "family-sizes")
    in_main = F.col("label").eqNullSafe(F.col("main"))
    block = F.when(in_main, F.col("others") + _place(F.greatest("mains", F.lit(1)))).otherwise(_place(F.col("others")))
    last = F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("mains"))
    return (members.join(sizes, "family").withColumn("other", F.explode(F.sequence(F.lit(0), last))).withColumn("block", block)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def verified_links(docs: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """(left_id, right_id): links that connect all classes which are ``percent`` similar."""
    marks = bands.select("doc_id", F.explode("bands").alias("bucket"))
    shared = stored(marks.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "shared-buckets")
    company = stored(marks.join(shared, "bucket").groupBy("doc_id")
                     .agg(F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets")), "company")
    stars = _compared(docs, _star_cells(company), percent, estimate=False)
    labels = components_of_pairs(stars, "left_id", "right_id").select(
        F.col("item").alias("doc_id"), F.col("component").alias("label"))
    return stars.unionByName(_compared(docs, _open_cells(company, labels), percent, estimate=True))


def near_duplicate_groups(docs: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle sets;
    component_id is the smallest doc_id reachable through links, and the row that has it is kept.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(docs.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                                      "bands array<bigint>"), "sketches")
    filled = sketches.filter("n_shingles > 0")
    first = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "equal-sets")
    classes = stored(filled.select("doc_id", "n_shingles", "set_a", "set_b").join(first, ["set_a", "set_b"])
                     .select("doc_id", "n_shingles", "class_id"), "classes")
    standing = classes.filter("doc_id = class_id").select("doc_id").distinct()
    links = verified_links(docs, sketches.join(standing, "doc_id", "left_semi"), percent)
    components = components_of_pairs(links, "left_id", "right_id")
    linked = (classes.join(components, classes["class_id"] == components["item"], "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    alone = sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 percent alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), 85)


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with one row per group of near-duplicates, the one with the smallest doc_id."""
    key = unused_name(docs, "row_key")
    keyed = with_row_keys(docs, key)
    groups = near_duplicate_groups(keyed, percent, key).select(F.col("doc_id").alias(key), "component_id")
    names = keyed.select(key, F.col("doc_id").alias("name"))
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", key))
    kept = groups.join(names, key).groupBy("component_id").agg(first.alias("first")).select(F.col("first")[key].alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)
