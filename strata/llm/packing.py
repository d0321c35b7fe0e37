"""Packing tokenized documents into fixed-length training sequences by sum of squares.

Documents are tokenized and closed with an end id; only those longer than a sequence are
cut. Pieces are placed one by one, longest first, each where the squared numbers of open
sequences per remaining gap add up to the least. That keeps gaps of many different sizes
open, so later pieces find one that fits. Pieces are dealt evenly over groups of a few
thousand, which are packed in parallel; each leaves only its last sequences unfilled.

Defined results: a NULL text counts as empty and is its end id alone; every document
appears, repeated rows each with pieces of their own; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.text_arrays import NOT_SPACE, TextChunk, hash_spans, text_chunks

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern of the byte-level BPE vocabulary, and its special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 0
SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 4000
REMEMBERED_SPANS = 1_000_000  # distinct spans of text whose ids a worker remembers
LONG_SPAN = 256  # bytes; crafted texts of a thousand bytes can share a polynomial hash

LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool)
for _byte in range(0x21, 0x7F):
    (LETTER if chr(_byte).isalpha() else MARK)[_byte] = True


class SpanTokenizer:
    """Byte-level BPE of whole texts that tokenizes each distinct span of text once.

    A span is at most white space and the word after it, or punctuation. The split pattern
    below always ends a token where a span ends, so the ids of a text are those of its spans.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={END_OF_TEXT: len(ranks)})
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.begin, self.size = array("I"), array("q"), array("q")

    def _cuts(self, chunk: TextChunk) -> np.ndarray:
        """Where spans start: texts, white space after another character, punctuation after a letter."""
        data = chunk.data
        solid, letter, mark = NOT_SPACE[data], LETTER[data], MARK[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = np.zeros(len(data), bool)
        cut[1:] = ~solid[1:] & solid[:-1]
        # White space outside ASCII: U+0085 and U+00A0 start with 0xC2, all others with 0xE1-0xE3.
        cut[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
        cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
        if END_OF_TEXT.encode() not in data.tobytes():  # the special token is never taken apart
            cut[1:] |= mark[1:] & letter[:-1]
        cut[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _slots(self, chunk: TextChunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each span's ids among those remembered; new spans are tokenized."""
        if len(self.known) > REMEMBERED_SPANS:
            self._forget()
        hashes = hash_spans(chunk, starts, ends, fold=False)
        for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
            digest = hashlib.blake2b(chunk.data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        hashes, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        slots = [self.known.get(h, -1) for h in hashes.tolist()]
        for i in np.flatnonzero(np.array(slots) < 0).tolist():
            span = chunk.data[starts[sample[i]] : ends[sample[i]]].tobytes().decode()
            ids = self.bpe.encode(span, allowed_special="all") if "<|" in span else self.bpe.encode_ordinary(span)
            slots[i] = self.known[int(hashes[i])] = len(self.begin)
            self.begin.append(len(self.ids))
            self.size.append(len(ids))
            self.ids.extend(ids)
        return np.array(slots)[which]

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the chunk, and where each text's ids begin."""
        starts = self._cuts(chunk)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(chunk) + 1, np.int64)
        slots = self._slots(chunk, starts, np.append(starts[1:], len(chunk.data)))
        lengths = np.frombuffer(self.size, np.int64)[slots]
        ends_at = np.cumsum(lengths)
        source = np.repeat(np.frombuffer(self.begin, np.int64)[slots] - (ends_at - lengths), lengths)
        source += np.arange(len(source))
        return np.frombuffer(self.ids, np.uint32)[source], np.append(0, ends_at)[np.searchsorted(starts, chunk.offsets)]


def _pieces(path: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SpanTokenizer(path)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for chunk in text_chunks(batch.column(1)):
                ids, first = tokenizer.encode(chunk)
                rows = []
                for row, (begin, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    text_ids = np.append(ids[begin:end], np.uint32(END_ID)).astype("<u4")
                    bounds = [0, *range(len(text_ids) % capacity or capacity, len(text_ids) + 1, capacity)]
                    for piece, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        part = text_ids[low:high]
                        rows.append((doc_ids[chunk.first + row], piece, low, high - low, zlib.crc32(part.tobytes()),
                                     part if with_ids else None))
                columns = list(zip(*rows, strict=True))
                arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                          *(pa.array(c, pa.int64()) for c in columns[2:5])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.array(columns[5], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    return cut


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed longest first where the sum of squares ends lowest."""
    counts = np.zeros(capacity + 1, np.int64)  # open bins by gap; gaps 0 and capacity are never counted
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        gaps = counts[size:capacity]
        change = counts[: capacity - size] - gaps
        change[:1] -= 1  # a bin that becomes full leaves no gap to count
        change[gaps == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change)) if len(change) else 0
        if len(change) and gaps[best]:
            gap = size + best
            bins[item] = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            gap, bins[item], made = capacity, made, made + 1
        offsets[item] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[item]))
            counts[gap - size] += 1
    return bins, offsets


def _placed(group: pa.Table, capacity: int) -> pa.Table:
    """The pieces of a group with the sequence and offset of each."""
    group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    bins, offsets = sum_of_squares(group["length"].to_numpy(), capacity)
    return (group.append_column("sequence_id", pa.array((group["pack_group"].to_numpy().astype(np.int64) << 32) + bins))
            .append_column("offset", pa.array(offsets)).drop_columns(["pack_group"]))


def _filled(group: pa.Table, capacity: int) -> pa.Table:
    """The finished sequences of a group of pieces."""
    pieces = _placed(group, capacity).select(["sequence_id", "offset", "doc_id", "ids"])
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).combine_chunks()
    sequence = pieces["sequence_id"].to_numpy()
    first = np.flatnonzero(np.diff(sequence, prepend=-1))
    ids = pieces["ids"].combine_chunks()
    piece_bounds = np.append(first, len(sequence)).astype(np.int32)
    id_bounds = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))[piece_bounds].astype(np.int32)
    return pa.table({"sequence_id": sequence[first], "ids": pa.ListArray.from_arrays(pa.array(id_bounds), ids.flatten()),
                     **{name: pa.ListArray.from_arrays(pa.array(piece_bounds), pieces[column].combine_chunks())
                        for name, column in (("doc_ids", "doc_id"), ("offsets", "offset"))}})


PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _dealt_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, with_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """All pieces, each with the group that it is packed in."""
    pieces = stored(docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        _pieces(tokenizer_path, capacity, with_ids), PIECE + ", ids array<int>" * with_ids), "pieces", "zstd")
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    return pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))


def packed_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document and place there, its sequence and offset there, and its ids."""
    schema = PIECE + ", ids array<int>" * with_ids + ", sequence_id bigint, offset bigint"
    return _dealt_pieces(docs, tokenizer_path, capacity, with_ids, id_col, text_col).groupBy("pack_group").applyInArrow(
        lambda group: _placed(group, capacity), schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer(), with_ids=False)


def pack_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(sequence_id, ids, doc_ids, offsets): finished training sequences, pieces in order of their offset.

    A group holds all pieces of its sequences, so the ids are shuffled once.
    """
    pieces = _dealt_pieces(docs, tokenizer_path or default_tokenizer(), capacity, True, id_col, text_col)
    return pieces.select("pack_group", "doc_id", "piece", "length", "ids").groupBy("pack_group").applyInArrow(
        lambda group: _filled(group, capacity), "sequence_id bigint, ids array<int>, doc_ids array<bigint>, offsets array<bigint>")
