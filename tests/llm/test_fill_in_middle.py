"""Fill-in-the-middle examples against plain slicing, on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from agroclima.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, n string, form int"
ODD = [None, "", "a", "<P", "x<S>y", "é漢😀\x00\n" * 700, "long text " * 300_000, "same", "same"]


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(4).integers(1, 9, 3000)
    units = fim.SkipList(widths)
    assert len(units._lanes) > 2
    assert [units.offset(r) for r in range(3001)] == [0, *np.cumsum(widths)]
    assert fim.SkipList(widths[:0]).offset(0) == 0


def expected(doc_id, text, starts=None):
    """Cut by slicing at the drawn ranks."""
    starts = [*range(len(text) + 1)] if starts is None else starts
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(starts[x % len(starts)] for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_match_slicing_and_are_restored(spark):
    texts = ODD + [f"text {i} " * (i % 7) for i in range(200)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = fim.fill_in_middle(df).withColumn("back", fim.restored()).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.form, r.prefix_chars, r.middle_chars, r.formatted) == expected(r.doc_id, text)
        assert r.n == len(text) and r.back == text


def test_words_stay_whole(spark):
    text = "one two  three\nfour five "
    starts = [0, 4, 9, 15, 20, len(text)]
    df = spark.createDataFrame([(i, text, "x", 1) for i in range(40)], SCHEMA)
    for r in fim.fill_in_middle(df, unit=r"\S+").collect():
        assert r.n == 5
        assert (r.form, r.prefix_chars, r.middle_chars, r.formatted) == expected(r.doc_id, text, starts)


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
