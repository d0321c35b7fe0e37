"""Finding licences in texts: Aho-Corasick for tags and notices, shunting-yard for expressions.

One automaton finds all notice phrases and the ``SPDX-License-Identifier`` tag in a single
pass over the words of a text. After a tag, the expression on its line ("MIT OR (Apache-2.0
AND BSD-3-Clause)") is parsed and evaluated: of alternatives the freest licence counts, of
combined ones the strictest, and an exception after WITH leaves the licence as it is.

The score says how freely a text may be reused: that of the strictest finding, from 1 for
permissive licences to 0 where no licence is found.

Defined results: a NULL text is empty; texts without findings have no labels and empty
strings; a broken expression counts up to its last complete part; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.text_arrays import LOWER, TextChunk, find_words, text_chunks

# Words here are runs of ASCII letters, digits and bytes of other scripts.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Notices every caller can rely on: phrase and label.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Further notices, with the label of the licence that they announce.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# How freely works under a licence may be reused, by the start of its identifier.
FREEDOM = {"mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by-nc": 0.2,
           "cc-by-sa": 0.6, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "agpl": 0.3, "gpl": 0.4, "all-rights-reserved": 0.1}
UNKNOWN_FREEDOM = 0.5
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
# All that may belong to the expression after a tag: characters of tokens, and blanks of any script but no line ends.
_AFTER_TAG = re.compile(rb"[: \t]*((?:[A-Za-z0-9.+() \t\x1f-]|\xc2\xa0|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xaf]|\xe2\x81\x9f|\xe3\x80\x80)*)")


def freedom(licence: str) -> float:
    name = licence.lower()
    return next((FREEDOM[k] for k in sorted(FREEDOM, key=len, reverse=True) if name.startswith(k)), UNKNOWN_FREEDOM)


def evaluate_expression(text: str) -> tuple[float, list[str]] | None:
    """Freedom and licence names of the longest complete expression that ``text`` starts with."""
    values: list[tuple[float, list[str]]] = []
    waiting: list[str] = []
    complete = None

    def reduce_one() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "WITH":
            values.append(left)
        else:
            values.append(((max if operator == "OR" else min)(left[0], right[0]), left[1] + right[1]))

    def result() -> tuple[float, list[str]]:
        kept = values[:], waiting[:]
        while waiting:
            reduce_one()
        out = values[0]
        values[:], waiting[:] = kept
        return out

    operand_next, end = True, 0
    for token in _TOKEN.finditer(text):
        word = token.group()
        if text[end : token.start()].strip():
            break  # anything but blanks between tokens ends the expression
        end = token.end()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word not in PRECEDENCE and word != ")":
            name = word.rstrip(".").lower()
            values.append((freedom(name), [name]))
            operand_next = False
        elif not operand_next and word in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[word]:
                reduce_one()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                reduce_one()
            waiting.pop()
        else:
            break
        if not operand_next and "(" not in waiting:
            complete = result()
    return complete


def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase, label in [*BASE_PHRASES.items(), *NOTICES.items(), (TAG, None)]:
        automaton.add_word(f"{phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_chunk(automaton, chunk: TextChunk) -> dict[str, list]:
    words = find_words(chunk, IN_WORD)
    n = len(chunk)
    # Words with one blank after each, and a line feed after each text.
    data = np.insert(chunk.data, np.repeat(chunk.offsets[1:], 2), np.tile(np.array([0x20, 0x0A], np.uint8), n))
    ends = chunk.offsets[1:] + 2 * np.arange(1, n + 1) - 1
    inside = IN_WORD[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    kept[ends] = True
    place = np.flatnonzero(kept)
    plain = np.where(inside[place], LOWER[data[place]], np.uint8(0x20))
    text_ends = np.searchsorted(place, ends)
    plain[text_ends] = 0x0A
    starts = np.flatnonzero((plain > 0x20) & np.insert(plain[:-1] <= 0x20, 0, True))
    found: dict[int, dict] = {}
    for end, (phrase, label) in automaton.iter(plain.tobytes().decode("latin-1")):
        begin = end - len(phrase)
        word = int(np.searchsorted(starts, begin))
        if word == len(starts) or starts[word] != begin:
            continue  # the phrase begins inside a word
        row = int(np.searchsorted(text_ends, begin))
        doc = found.setdefault(row, {"places": [], "base": set(), "labels": set(), "score": 1.0})
        if label is None:
            stop = int(ends[row]) - 1
            value = evaluate_expression(_AFTER_TAG.match(data, int(place[end]), stop).group(1).decode())
            if value:
                doc["labels"].update(value[1])
                doc["score"] = min(doc["score"], value[0])
            continue
        doc["labels"].add(label)
        doc["score"] = min(doc["score"], freedom(label))
        if phrase in BASE_PHRASES:
            doc["base"].add(label)
            doc["places"].append(word - int(words.first[row]))
    hits = [found.get(row) or {} for row in range(n)]
    places = [h.get("places") or [] for h in hits]
    return {"n_words": np.diff(words.first).tolist(), "n_base": [len(p) for p in places],
            "first_word": [min(p, default=None) for p in places], "last_word": [max(p, default=None) for p in places],
            "base_labels": [",".join(sorted(h.get("base", ()))) for h in hits],
            "labels": [",".join(sorted(h.get("labels", ()))) for h in hits],
            "score": [h["score"] if h.get("labels") else 0.0 for h in hits]}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            columns = _scan_chunk(automaton, chunk)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([batch.column(0)[chunk.first : chunk.first + len(chunk)],
                                   *(pa.array(c, k) for c, k in zip(columns.values(), kinds, strict=True))],
                                  names=["doc_id", *columns])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every text; labels are distinct, sorted and joined by commas."""
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        _scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
               "labels string, score double")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and tags in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
