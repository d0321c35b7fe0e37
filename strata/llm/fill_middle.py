"""Fill-in-middle training examples: a text is cut in three and its middle is moved to the end.

Cuts fall between lines or between characters. Texts are handled as UTF-8 bytes, several at a time. A
sparse index lists only the characters of more than one byte, with the extra bytes up to each of them;
a binary search in it turns a place in bytes into a place in characters and back, and plain ASCII
stretches cost nothing but an addition.

Whether, how and where a document is cut follows from a hash of its id and the seed alone, so reruns and
other partitionings agree. Texts that are empty or already hold a marker stay as they are.

Defined results: a NULL text counts as empty; a NULL id draws like an empty one; repeated rows each give a
row, cut alike where their texts are equal; no length is cut short; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.text_arrays import TextChunk, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("line", "character")
SEED = 7
CUT_PERCENT = 100  # of the texts that can be cut
SUFFIX_FIRST_PERCENT = 50  # of the texts that are cut
NEWLINE = 0x0A


class WideCharacters:
    """The characters of a chunk that take more than one byte, which all other places are counted from."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.extra = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_character = self.at_byte - self.extra[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.extra[np.searchsorted(self.at_byte, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.extra[np.searchsorted(self.at_character, places)]


def line_ends(chunk: TextChunk) -> np.ndarray:
    """Where lines end: after each newline, and where a text stops without one."""
    ends = np.zeros(len(chunk.data) + 1, bool)
    ends[1:] = chunk.data == NEWLINE
    ends[chunk.offsets[1:][np.diff(chunk.offsets) > 0]] = True
    return np.flatnonzero(ends)


def cut_places(chunk: TextChunk, unit: str, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units per text, and its two cuts (rows x 2): as bytes of the chunk, and as characters of the text.

    ``draws`` (rows x 2) are any non-negative integers; each picks one of the places before, between and
    after the units.
    """
    wide = WideCharacters(chunk.data)
    starts = chunk.offsets[:-1, None]
    if unit == "line":
        ends = line_ends(chunk)
        first = np.searchsorted(ends, chunk.offsets, "right")
        units = np.diff(first)
        kept = np.sort(draws % (units[:, None] + 1), axis=1)
        last = np.maximum(first[:-1, None] + kept - 1, 0)
        places = np.where(kept > 0, ends[last] if len(ends) else 0, starts)
        return units, places, wide.to_characters(places) - wide.to_characters(starts)
    borders = wide.to_characters(chunk.offsets)
    units = np.diff(borders)
    characters = np.sort(draws % (units[:, None] + 1), axis=1)
    return units, wide.to_bytes(borders[:-1, None] + characters), characters


def _rearrange(unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    prefix, suffix, middle = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.column_stack([batch.column(name).to_numpy() for name in ("cut_a", "cut_b")])
            wanted, suffix_first = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cut", "suffix_first"))
            for chunk in text_chunks(batch.column("text")):
                rows = slice(chunk.first, chunk.first + len(chunk))
                units, places, characters = cut_places(chunk, unit, draws[rows])
                whole = chunk.data.tobytes()
                texts, forms = [], []
                for begin, end, (a, b), cut, spm in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(),
                                                        places.tolist(), wanted[rows].tolist(),
                                                        suffix_first[rows].tolist(), strict=True):
                    text = whole[begin:end]
                    if not cut or not text or prefix in text or suffix in text or middle in text:
                        parts, form = [text], "plain"
                    elif spm:
                        parts, form = [suffix, whole[b:end], prefix, whole[begin:a], middle, whole[a:b]], "spm"
                    else:
                        parts, form = [prefix, whole[begin:a], suffix, whole[b:end], middle, whole[a:b]], "psm"
                    texts.append(b"".join(parts))
                    forms.append(form)
                plain = np.array(forms) == "plain"
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[rows],
                    "units": pa.array(units, pa.int64()),
                    "form": pa.array(forms),
                    "prefix_chars": pa.array(characters[:, 0], pa.int64(), mask=plain),
                    "middle_chars": pa.array(characters[:, 1] - characters[:, 0], pa.int64(), mask=plain),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                })

    return rearrange


def fill_in_middle(docs: DataFrame, unit: str = "line", seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, text): every document as a training example.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' (unchanged, with
    NULL lengths). ``units`` counts the text's lines or characters.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")

    drawn = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        digest.alias("digest")).select(
        "doc_id", "text", draw(0).alias("cut_a"), draw(1).alias("cut_b"),
        (draw(2) % 100 < cut_percent).alias("cut"), (draw(3) % 100 < suffix_first_percent).alias("suffix_first"))
    return drawn.mapInArrow(_rearrange(unit), "doc_id bigint, units bigint, form string, prefix_chars bigint, "
                                              "middle_chars bigint, text string")


def original_text(form: str | Column = "form", text: str | Column = "text") -> Column:
    """The text that an example was made from."""
    form, text = (F.col(c) if isinstance(c, str) else c for c in (form, text))
    # A cut text holds no marker of its own, so it falls apart into '' and its three parts.
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut between lines, with checksums of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"))
