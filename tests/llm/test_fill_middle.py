"""Fill-in-middle examples against a plain cut of every text. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from strata.llm.fill_middle import fill_in_middle, original_text

TEXTS = ["one\ntwo\nthree", "\n\n", "ends with one\n", "", None, "ä", "näh\nçé€\n🎈 a\nlast ß", "has <S> inside\nline",
         "<\nP>\n<", "a\r\nb\x0bc d", "x" * 5000 + "\n" + "ü" * 3000, "🎈🎈\n🎈", "same\nrows", "same\nrows"]


def expected(doc_id, text, unit, cut_percent):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    low, high = sorted([a % (len(parts) + 1), b % (len(parts) + 1)])
    prefix, middle, suffix = ("".join(p) for p in (parts[:low], parts[low:high], parts[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= cut_percent:
        return len(parts), "plain", None, None, text
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if d % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(parts), "spm" if d % 100 < 50 else "psm", len(prefix), len(middle), made


@pytest.mark.parametrize("unit, cut_percent", [("line", 100), ("character", 100), ("line", 50)])
def test_examples_equal_a_plain_cut(spark, unit, cut_percent):
    rows = [(i * 31 + j, text, "kept out") for i in range(12) for j, text in enumerate(TEXTS)] + [(None, "no\nid", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, units string")
    made = fill_in_middle(docs, unit, cut_percent=cut_percent).withColumn("restored", original_text())
    got = {r.doc_id: r for r in made.collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        r = got[doc_id]
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.text) == expected(doc_id, text, unit, cut_percent)
        assert r.restored == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_empty_table_and_unknown_unit(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert fill_in_middle(none).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(none, "page")
