"""Exact deduplication through a sharded cuckoo-filter index of live text digests.

The index holds every distinct text (SHA-256 of the text with white-space runs as one
space) with its smallest id and its number of copies. Digests are spread over shards.
Within a shard, a cuckoo filter of 16-bit fingerprints answers most lookups; a hit is
verified against the full digest kept in the same bucket, a full table is doubled and
refilled from the stored keys. Copies are merged per task before they are shuffled, so a
text that holds a third of all rows reaches its shard as one row per task.

Defined results: a NULL text counts as empty, all empty texts are copies of one another,
rows with a NULL id are counted but never chosen while a row with an id exists, and other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored

SLOTS = 4
MAX_KICKS = 200
KEYS_PER_SHARD = 20_000
INDEX_SCHEMA = "shard int, digest binary, keep_id bigint, copies bigint"


class CuckooTable:
    """Cuckoo filter whose buckets also hold the full keys and a value for each."""

    def __init__(self, capacity: int = 64):
        self._resize(capacity)

    def _resize(self, capacity: int) -> None:
        self.mask = max(1, 1 << (-(-capacity // SLOTS) - 1).bit_length()) - 1
        self.prints = [0] * ((self.mask + 1) * SLOTS)
        self.items: list = [None] * len(self.prints)
        self.count = 0

    def _place(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") | 1 << 16, int.from_bytes(key[2:10], "little") & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 >> 3)) & self.mask

    def find(self, key: bytes) -> list | None:
        """The [key, value] entry of ``key``: a fingerprint hit is verified against the stored key."""
        mark, bucket = self._place(key)
        for at in (bucket, self._other(bucket, mark)):
            for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.items[slot][0] == key:
                    return self.items[slot]
        return None

    def insert(self, key: bytes, value) -> None:
        """Add a key that is not in the table; doubles the table when no slot can be freed."""
        entry = [key, value]
        mark, bucket = self._place(key)
        at = bucket
        for kick in range(MAX_KICKS):
            for place in (at, self._other(at, mark)):
                for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.items[slot] = mark, entry
                        self.count += 1
                        return
            at = self._other(at, mark)
            slot = at * SLOTS + kick % SLOTS
            self.prints[slot], mark = mark, self.prints[slot]
            self.items[slot], entry = entry, self.items[slot]
        entries = [*self.entries(), entry]
        self._resize(2 * len(self.prints))
        for kept_key, kept in entries:
            self.insert(kept_key, kept)

    def delete(self, key: bytes) -> bool:
        mark, bucket = self._place(key)
        for at in (bucket, self._other(bucket, mark)):
            for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.items[slot][0] == key:
                    self.prints[slot], self.items[slot] = 0, None
                    self.count -= 1
                    return True
        return False

    def entries(self) -> Iterator[list]:
        return (item for item in self.items if item is not None)


def _digest(text_col: str) -> Column:
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(text, 256))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest) of every row; runs of ASCII white space count as one space."""
    return docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest"))


def _merge_copies(shards: int):
    """Per task: one row per digest and batch, with its smallest id and its copies."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (pa.Table.from_batches([batch]).append_column("copies", pa.array([1] * len(batch), pa.int64()))
                    .group_by("digest").aggregate([("doc_id", "min"), ("copies", "sum")]))
            digests = made["digest"].combine_chunks()
            shard = pa.array([int.from_bytes(d[10:14], "little") % shards for d in digests.to_pylist()], pa.int32())
            yield from pa.table({"shard": shard, "digest": digests, "keep_id": made["doc_id_min"],
                                 "copies": made["copies_sum"]}).combine_chunks().to_batches()

    return merge


def _rows(table: pa.Table) -> Iterator[tuple]:
    return zip(table["digest"].to_pylist(), table["keep_id"].to_pylist(), table["copies"].to_pylist(), strict=True)


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


def _update_shard(adding: bool):
    def update(known: pa.Table, batch: pa.Table) -> pa.Table:
        index = CuckooTable(2 * len(known) or 64)
        for digest, keep_id, copies in _rows(known):
            index.insert(digest, (keep_id, copies))
        for digest, keep_id, copies in _rows(batch):
            entry = index.find(digest)
            if not adding:
                index.delete(digest)
            elif entry is None:
                index.insert(digest, (keep_id, copies))
            else:
                entry[1] = (_smaller(entry[1][0], keep_id), entry[1][1] + copies)
        entries = list(index.entries())
        shard = (known if len(known) else batch)["shard"][0].as_py()
        return pa.table({"shard": pa.array([shard] * len(entries), pa.int32()),
                         "digest": pa.array([e[0] for e in entries], pa.binary()),
                         "keep_id": pa.array([e[1][0] for e in entries], pa.int64()),
                         "copies": pa.array([e[1][1] for e in entries], pa.int64())})

    return update


class DigestIndex:
    """The live digests of a corpus: ``entries`` has one row per distinct text."""

    def __init__(self, entries: DataFrame, shards: int):
        self.entries, self.shards = entries, shards

    @classmethod
    def empty(cls, spark: SparkSession, expected_rows: int) -> DigestIndex:
        return cls(spark.createDataFrame([], INDEX_SCHEMA), max(8, -(-expected_rows // KEYS_PER_SHARD)))

    def _apply(self, digests: DataFrame, adding: bool) -> DigestIndex:
        batch = digests.mapInArrow(_merge_copies(self.shards), INDEX_SCHEMA)
        updated = (self.entries.groupBy("shard").cogroup(batch.groupBy("shard"))
                   .applyInArrow(_update_shard(adding), INDEX_SCHEMA))
        return DigestIndex(stored(updated, "digest-index"), self.shards)

    def add(self, digests: DataFrame) -> DigestIndex:
        """Insert a batch of (doc_id, digest) rows; copies of known texts only raise their count."""
        return self._apply(digests, True)

    def remove(self, digests: DataFrame) -> DigestIndex:
        """Forget the texts of a batch, whoever holds them; they count as new when they return."""
        return self._apply(digests, False)

    def match(self, digests: DataFrame) -> DataFrame:
        """(doc_id, digest, keep_id, copies) for the rows whose text is in the index."""
        return digests.join(self.entries.drop("shard"), "digest").select("doc_id", "digest", "keep_id", "copies")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the copy of its text that stays, the size of its group and its text hash."""
    digests = stored(text_digests(docs, id_col, text_col), "digests")
    index = DigestIndex.empty(docs.sparkSession, digests.count()).add(digests)
    return index.match(digests).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: which row stays for each text, and how many there are."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row per distinct text, the one with the smallest doc_id.

    Different texts under one doc_id all stay, and so does a text that no row with a doc_id has.
    """
    digests = stored(text_digests(docs), "digests")
    index = DigestIndex.empty(docs.sparkSession, digests.count()).add(digests)
    rows = docs.select(F.struct("*").alias("row"), _digest("text").alias("text_digest"))
    chosen = (rows["text_digest"] == index.entries["digest"]) & rows["row.doc_id"].eqNullSafe(index.entries["keep_id"])
    return rows.join(index.entries, chosen, "left_semi").dropDuplicates(["text_digest"]).select("row.*")
