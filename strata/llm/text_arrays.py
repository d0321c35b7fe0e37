"""Texts of an Arrow batch as numpy arrays: bytes, words, word hashes and shingles.

A batch is handled in chunks of a few megabytes, so memory stays flat whatever the
batch size; a single longer text is a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

# Bytes 0x09-0x0D and 0x20 separate words; A-Z are folded to a-z.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_rng = np.random.default_rng(20260810)
_BYTE_KEYS = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_KEYS = _BYTE_KEYS[LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX1
    x ^= x >> np.uint64(27)
    x *= _MIX2
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: np.uint64 = _STEP) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cached_powers = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; kept for chunks of the usual size."""
    global _cached_powers
    if len(_cached_powers[0]) >= n:
        return _cached_powers
    made = powers(max(n, CHUNK_BYTES + 1)), powers(max(n, CHUNK_BYTES + 1), np.uint64(pow(int(_STEP), -1, 2**64)))
    if n <= CHUNK_BYTES + 1:
        _cached_powers = made
    return made


@dataclass
class TextChunk:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """UTF-8 bytes of a string column, chunk by chunk; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield TextChunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a chunk: byte ranges, and ``first[i]:first[i + 1]`` are the words of row i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(chunk: TextChunk, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes that ``in_word`` marks, never across rows."""
    inside = in_word[chunk.data]
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(inside))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, chunk.offsets))


def hash_spans(chunk: TextChunk, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash of each byte range; with ``fold``, A-Z count as a-z.

    Hashes are differences of prefix sums of a polynomial in an odd base, so every range
    costs the same whatever its length.
    """
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = _base_powers(len(chunk.data) + 1)
    sums = np.zeros(len(chunk.data) + 1, np.uint64)
    np.cumsum((_FOLDED_KEYS if fold else _BYTE_KEYS)[chunk.data] * up[: len(chunk.data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def hash_words(chunk: TextChunk, words: Words) -> np.ndarray:
    """64-bit hash of each word with A-Z folded to lower case."""
    return hash_spans(chunk, words.start, words.end)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i, factor in enumerate(powers(size + 1)[1:]):
        out += hashes[i : i + n] * factor if n > 0 else 0
    return mix(out)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row, ascending, with the row boundaries.

    A row with fewer than ``size`` words, but at least one, has its whole sequence as
    its only shingle; a row without words has none.
    """
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    full = combine(hashes, size)
    inside = rows[: len(full)] == rows[size - 1 :] if len(full) else np.empty(0, bool)
    values, owners = [full[inside]], [rows[: len(full)][inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for i, factor in enumerate(powers(n + 1)[1:]):
                whole += hashes[first[short] + i] * factor
            values.append(mix(whole + np.uint64(n)))
            owners.append(short)
    value, owner = np.concatenate(values), np.concatenate(owners)
    if len(owners) > 1:
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        value[begin:end].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
