"""Passages repeated across documents against brute force, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from agroclima.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, kept string, _order int"


def brute_force(rows, length):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            first.setdefault(raw[i : i + length], doc)
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, dtype=bool)
        for i in range(len(raw) - length + 1):
            if first[raw[i : i + length]] < doc:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return sorted(out)


def made_up_texts():
    rng = np.random.default_rng(8)
    letters = np.array(list("abcdefg hij é漢"))
    shared = "".join(letters[rng.integers(0, len(letters), 900)])
    texts = [None, "", "short", "a" * 300, "a" * 120 + "b", "ab" * 90, "xyz" * 400, "\x00" * 80, "\x00" * 70 + "q" * 60]
    for i in range(150):
        own = "".join(letters[rng.integers(0, len(letters), rng.integers(0, 200))])
        a, size = rng.integers(0, 800), rng.integers(10, 100)
        # Every third text holds one passage; others cut anywhere into it.
        texts.append(own[:60] + (shared[:300] if i % 3 == 0 else shared[a : a + size]) + own[60:])
    return texts + texts[40:50] + [shared]


@pytest.mark.parametrize("length, chunk", [(50, 1 << 18), (50, 97), (32, 97), (71, 200)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(rp, "CHUNK", chunk)
    for name, size in (("HASHED", 4000), ("PIECED", 3000)):
        monkeypatch.setattr(rp, name, size)
    rows = [(int(i), t) for i, t in zip(np.random.default_rng(1).permutation(1000), made_up_texts())]
    rows += [(rows[20][0], rows[30][1]), rows[25], rows[25]]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    found = rp.remove_repeated_passages(df, length).select("doc_id", *rp.ADDED).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == brute_force(rows, length)


def test_slabs_fold_equal_pieces(spark, monkeypatch):
    """With all texts in one task, most equal pieces are settled before they are sent."""
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    found = rp.remove_repeated_passages(df).select("doc_id", *rp.ADDED).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == brute_force(list(enumerate(texts)), 50)


def test_no_documents_and_no_ids(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "passage " * 10, "x", 1), (None, "passage " * 10, "x", 1), (5, "passage " * 9, "x", 1)]
    found = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.n_removed for r in found) == [0, 80, 80]
