"""Removing repeated passages: every byte covered by a 100-byte string that starts earlier too.

Comparing all 100-byte strings of a corpus would shuffle many times its size, so strings are
first grouped by a landmark: the 37-byte gram inside them with the smallest hash. Equal strings
have equal landmarks, and about 32 neighbouring strings share one, which makes them one stretch.

1. Stretches with equal bytes repeat each other as a whole: only the first stays. Copies within
   a task are settled there, so a passage that many documents share is one row per task.
2. Stretches with the same landmark but different bytes may still share strings. Only those go,
   as the 100-byte beginnings of their suffixes, into a logarithmic family of suffix arrays: a
   batch is sorted into a suffix array, merge-scanned against all existing levels for matches,
   and levels of equal size are merged.
   Where a shared notice begins, every document that has it adds such a stretch. Landmarks that
   are frequent in a sample are therefore never brought together: the strings of their stretches
   are spread one by one, by their own bytes, after copies within a task are settled.
3. The repeated strings of each document are united into runs of bytes, which are cut out.

Earlier means a smaller doc_id, or the same doc_id and a smaller start. Defined results: a NULL
text is empty; texts below 100 bytes keep all; of rows repeated under one doc_id, none is earlier
where strings start at the same byte, so equal rows stay alike; rows without a doc_id come last
and count as repeated under one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored, with_row_keys
from strata.llm.text_arrays import TextChunk, hash_spans, mix, text_chunks

LENGTH = 100
GRAM = 37  # leaves 64 grams in a string, so the smallest is found in six doublings
STRETCH_BYTES = 32  # of text per stretch, on average
SHARD_BYTES = 8 << 20  # of text whose stretches are compared together
BATCH_SUFFIXES = 1 << 14
SAMPLED = 8  # one of so many rows is searched for frequent landmarks
FREQUENT_SHARE, FREQUENT_LEAST = 1 / 4, 50  # stretches of a landmark that make it frequent: share of a shard, and number
SETTLED_SUFFIXES = 1 << 17  # of frequent landmarks, compared within a task
FOUND = "shard int, row_key bigint, doc bigint, start int, n int, landmark bigint, content bigint, state byte"
STRETCHES = "row_key bigint, start int, n int, landmark bigint, state byte"
REPEATED, OPEN = 1, 2
NO_ID = 2**63 - 1  # place of rows without a doc_id


def find_stretches(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, n, landmark hash) of maximal runs of neighbouring strings with the same landmark."""
    size = len(chunk.data)
    empty = np.empty(0, np.int64)
    if size < LENGTH:
        return empty, empty, empty.astype(np.uint64)
    begins = np.arange(size - GRAM + 1)
    value = hash_spans(chunk, begins, begins + GRAM, fold=False)
    place = begins.astype(np.int32)
    step = 1
    while step < LENGTH - GRAM + 1:
        smaller = value[step:] < value[:-step]
        value = np.where(smaller, value[step:], value[:-step])
        place = np.where(smaller, place[step:], place[:-step])
        step *= 2
    inside = np.zeros(len(place) + 1, np.int8)
    whole = np.diff(chunk.offsets) >= LENGTH
    np.add.at(inside, chunk.offsets[:-1][whole], 1)
    np.add.at(inside, chunk.offsets[1:][whole] - LENGTH + 1, -1)
    valid = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = valid.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~valid[:-1]
    new[chunk.offsets[:-1][whole]] = True
    start = np.flatnonzero(new)
    last = valid.copy()
    last[:-1] &= new[1:] | ~valid[1:]
    return start, np.flatnonzero(last) - start + 1, value[start]


def _later(new: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows, sorted by place within groups that begin at ``new``, lie after the first place of their group."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (start != start[first])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before; the first one does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _landmarks(shards: int, frequent: np.ndarray):
    """Stretches of every text; all but the first of equal ones in a chunk are repeated, frequent ones open."""

    def landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                start, n, landmark = find_stretches(chunk)
                content = hash_spans(chunk, start, start + n + LENGTH - 1, fold=False)
                row = np.searchsorted(chunk.offsets, start, "right") - 1
                doc, at = docs[chunk.first + row], start - chunk.offsets[row]
                order = np.lexsort((at, doc, content))
                again = np.zeros(len(order), bool)
                again[order] = _later(_changes(content[order]), doc[order], at[order])
                state = np.where(again, REPEATED, np.where(np.isin(landmark.view(np.int64), frequent), OPEN, 0))
                # Settled stretches need no company; their own place spreads them over the shards.
                shard = np.where(state > 0, mix(doc.view(np.uint64) + at.astype(np.uint64)), landmark) % np.uint64(shards)
                yield pa.record_batch({
                    "shard": pa.array(shard.astype(np.int32)), "row_key": pa.array(keys[chunk.first + row]),
                    "doc": pa.array(doc), "start": pa.array(at.astype(np.int32)),
                    "n": pa.array(n.astype(np.int32)), "landmark": pa.array(landmark.view(np.int64)),
                    "content": pa.array(content.view(np.int64)), "state": pa.array(state.astype(np.int8))})

    return landmarks


def _compare_stretches(group: pa.Table) -> pa.Table:
    """Stretches whose bytes came earlier are repeated; landmarks with different bytes stay open."""
    doc, start, landmark, content, state = (group[c].to_numpy() for c in ("doc", "start", "landmark", "content", "state"))
    state = state.copy()
    rest = np.flatnonzero(state == 0)
    rest = rest[np.lexsort((start[rest], doc[rest], content[rest], landmark[rest]))]
    new = _changes(landmark[rest], content[rest])
    later = _later(new, doc[rest], start[rest])
    mark = np.cumsum(_changes(landmark[rest])) - 1
    differing = np.bincount(mark, new)[mark] > 1 if len(rest) else later
    state[rest] = np.where(later, REPEATED, np.where(differing, OPEN, 0))
    kept = np.flatnonzero(state)
    return pa.table({c: group[c].take(pa.array(kept)) for c in ("row_key", "start", "n", "landmark")}
                    | {"state": pa.array(state[kept])})


class SuffixLevels:
    """Suffix arrays of geometrically growing size; suffixes are compared by their first ``LENGTH`` bytes."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
        """Whether each suffix of a batch, given in order of its place, matches one at an earlier place.

        Without ``place`` every suffix has its own; a place never continues in the next batch.
        """
        place = np.arange(len(suffixes)) if place is None else place
        order = np.argsort(suffixes, kind="stable")
        level = suffixes[order]
        new = _changes(level)
        seen = np.zeros(len(order), bool)
        seen[order] = _later(new, place[order], place[order])
        level = level[new]
        for known in self.levels:
            at = np.minimum(np.searchsorted(known, suffixes), len(known) - 1)
            seen |= known[at] == suffixes
        while self.levels and len(self.levels[-1]) <= len(level):
            level = np.union1d(level, self.levels.pop())
        self.levels.append(level)
        return seen


def _match_suffixes(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row_key, start, string, whether it came earlier) of all suffixes of some stretches, in order of their place.

    A string is given by its first byte among the bytes of all stretches.
    """
    key, doc, start = (group[c].to_numpy() for c in ("row_key", "doc", "start"))
    offsets, raw = _joined(group)
    counts = np.diff(offsets) - LENGTH + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start[owner] + inside
    order = np.lexsort((at, doc[owner]))
    owner, at, begin = owner[order], at[order], (offsets[owner] + inside)[order]
    new = _changes(doc[owner], at)
    place, places = np.cumsum(new), np.flatnonzero(new)
    edges = places[np.minimum(np.searchsorted(places, np.arange(0, len(owner), BATCH_SUFFIXES)), len(places) - 1)]
    edges = np.unique(np.append(edges, len(owner)))
    levels, seen = SuffixLevels(), np.zeros(len(owner), bool)
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        suffixes = _strings(raw, begin[low:high]).view(f"S{LENGTH}").ravel()
        seen[low:high] = levels.add(suffixes, place[low:high])
    return key[owner], at, begin, seen


def _joined(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries and bytes of all stretches, end to end."""
    pieces = pa.concat_arrays(group["bytes"].cast(pa.large_binary()).chunks)
    _, offsets, data = pieces.buffers()
    return np.frombuffer(offsets, np.int64)[pieces.offset : pieces.offset + len(pieces) + 1], np.frombuffer(data, np.uint8)


def _strings(raw: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, LENGTH)[begin])


def _scan_suffixes(group: pa.Table) -> pa.Table:
    """Repeated strings of the open stretches of some landmarks, as runs of starts."""
    sizes = pc.binary_length(group["bytes"])
    settled = group.filter(pc.equal(sizes, 0)).select(["row_key", "start", "n"])
    group = group.filter(pc.greater(sizes, 0))
    if not len(group):
        return settled
    key, at, _, seen = _match_suffixes(group)
    return pa.concat_tables([settled, _runs(key[seen], at[seen])])


PIECES = pa.schema([("row_key", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                    ("landmark", pa.int64()), ("bytes", pa.binary())])


def _single_strings(pieces: list[dict]) -> Iterator[pa.RecordBatch]:
    """The strings of stretches one by one, without landmark; those that came earlier are runs without bytes."""
    group = pa.Table.from_pylist(pieces, PIECES)
    key, at, begin, seen = _match_suffixes(group)
    docs = dict(zip(group["row_key"].to_pylist(), group["doc"].to_pylist(), strict=True))
    runs = _runs(key[seen], at[seen])
    none = pa.nulls(len(runs), pa.int64())
    yield from pa.table([runs["row_key"], none, runs["start"], runs["n"], none, pa.array([b""] * len(runs), pa.binary())],
                        schema=PIECES).to_batches()
    key, at, strings = key[~seen], at[~seen], _strings(_joined(group)[1], begin[~seen])
    ends = np.arange(len(key) + 1, dtype=np.int32) * LENGTH
    data = pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(strings.tobytes())])
    yield pa.record_batch([pa.array(key), pa.array([docs[k] for k in key.tolist()], pa.int64()), pa.array(at.astype(np.int32)),
                           pa.array(np.ones(len(key), np.int32)), pa.nulls(len(key), pa.int64()), data], schema=PIECES)


def _suffixes(frequent: np.ndarray):
    """The bytes of every open stretch, from which its suffixes are read; single strings for frequent landmarks."""
    known = frozenset(frequent.tolist())

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            often, size = [], 0
            for key, text, doc, stretches in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()),
                                                 batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                raw = memoryview(text.as_buffer())
                pieces = [{"row_key": key, "doc": doc, **s, "bytes": bytes(raw[s["start"] : s["start"] + s["n"] + LENGTH - 1])}
                          for s in stretches]
                yield pa.RecordBatch.from_pylist([p for p in pieces if p["landmark"] not in known], PIECES)
                single = [p for p in pieces if p["landmark"] in known]
                often += single
                size += sum(p["n"] for p in single)
                if size > SETTLED_SUFFIXES:
                    yield from _single_strings(often)
                    often, size = [], 0
            if often:
                yield from _single_strings(often)

    return suffixes


def _runs(key: np.ndarray, at: np.ndarray) -> pa.Table:
    """Starts of repeated strings, united into runs of neighbours within a row."""
    order = np.lexsort((at, key))
    key, at = key[order], at[order]
    first = np.flatnonzero(_changes(key, at - np.arange(len(at))))
    return pa.table({"row_key": pa.array(key[first]), "start": pa.array(at[first].astype(np.int32)),
                     "n": pa.array(np.diff(np.append(first, len(at))).astype(np.int32))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stays of every text after its repeated strings are cut out."""
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(raw) + 1, np.int64)
            if runs.is_valid:
                starts = runs.values.field(0).to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + runs.values.field(1).to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = raw[~gone].tobytes()
            rows.append((doc_id, len(raw), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), kept))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _frequent_landmarks(texts: DataFrame, size: int, shards: int) -> np.ndarray:
    """Landmarks whose stretches would fill a good part of a shard, at most a few per shard."""
    sampled = 1 if shards <= 16 else SAMPLED
    limit = max(FREQUENT_LEAST, FREQUENT_SHARE * size / STRETCH_BYTES / shards / sampled)
    rows = texts.filter(F.pmod(F.xxhash64("row_key"), F.lit(sampled)) == 0)
    counts = rows.mapInArrow(_landmarks(shards, np.empty(0, np.int64)), FOUND).filter("state = 0").groupBy("landmark").count()
    return np.array([r.landmark for r in counts.filter(F.col("count") > limit).collect()], np.int64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every text with its repeated passages cut out, as bytes."""
    docs = with_row_keys(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                     F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(16, size // SHARD_BYTES)
    texts = docs.select("row_key", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"))
    frequent = _frequent_landmarks(texts, size, shards)
    stretches = texts.mapInArrow(_landmarks(shards, frequent), FOUND)
    compared = stored(stretches.groupBy("shard").applyInArrow(_compare_stretches, STRETCHES), "stretches")
    opened = compared.filter(F.col("state") == OPEN).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "n", "landmark")).alias("stretches"))
    pieces = texts.join(opened, "row_key").select("row_key", "text", "doc", "stretches").mapInArrow(
        _suffixes(frequent), "row_key bigint, doc bigint, start int, n int, landmark bigint, bytes binary")
    # Equal strings meet by their landmark or by their own bytes; settled ones are spread by their place.
    meeting = F.when(F.octet_length("bytes") == 0, F.xxhash64("row_key", "start")).otherwise(
        F.coalesce("landmark", F.xxhash64("bytes")))
    shared = (pieces.withColumn("shard", F.pmod(F.xxhash64(meeting), F.lit(shards))).groupBy("shard")
              .applyInArrow(_scan_suffixes, "row_key bigint, start int, n int"))
    repeated = compared.filter(F.col("state") == REPEATED).select("row_key", "start", "n").unionByName(shared)
    runs = repeated.groupBy("row_key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.join(runs, "row_key", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
