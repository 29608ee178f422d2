"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from agroclima.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label long, score string"


def brute_force(rows, every=100, n=5, scale=256):
    parts = {i: [int(np.floor(scale * x)) for x in v] for i, v, label in rows}
    labels = {i: label for i, v, label in rows}
    out = []
    for a in [i for i in parts if i % every == 0]:
        score = {i: sum(x * y for x, y in zip(parts[a], parts[i])) for i in parts}
        score = {i: max(1 - 2**63, min(2**63 - 1, s)) for i, s in score.items()}
        order = sorted((i for i in parts if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:n]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:n], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [hn.BLOCK, 170])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "TOGETHER", 3)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((8, 21))
    vectors = centres[rng.integers(0, 8, 900)] + 0.5 * rng.standard_normal((900, 21))
    # Long and short ones, one that a third of all rows repeat, zeros, and short arrays.
    vectors *= rng.choice([0.1, 1, 3], (900, 1))
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(1000, [0.0] * 21, 1), (1100, [], 1), (1200, [2.0], 0), (1300, [1.0] * 21, 77), (1400, [-1e300], 2)]
    odd = [(1500, None, 1), (1501, [None, 1.0], 1), (1502, [float("nan")], 1), (1503, [float("inf")], 0),
           (1504, [1.0], None), (None, [1.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:50]], SCHEMA)
    got = sorted(tuple(r) for r in hn.hard_negatives(df).collect())
    assert got == brute_force(rows)
    assert len(got) > 100


@pytest.mark.parametrize("size", [3e7, 1e12])
def test_large_components_score_exactly(spark, size):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 8)) + 2
    # Every fifth vector is long, so that scores pass 32, 53 and 64 bits.
    vectors[::5] *= size
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hn.hard_negatives(df).collect())
    assert got == brute_force(rows)
    assert got


def test_no_row_that_reaches_a_threshold_is_left_out():
    rng = np.random.default_rng(4)
    rows = np.floor(256 * rng.standard_normal((600, 40)) * rng.choice([0.2, 1, 1.5], (600, 40)))
    block = hn.Block(rows)
    anchors = block.turned(rows[:20])
    for level in hn.LEVELS:
        reach = level * block.longest
        for anchor, near in zip(anchors, block.reaching(anchors, reach)):
            best = np.flatnonzero(block.rows @ anchor >= reach * np.sqrt(anchor @ anchor))
            assert set(best) <= set(near)


def test_positives_are_searched_among_rows_of_their_label(monkeypatch):
    """Labels that only rows or only anchors have are left out, and the largest label is found."""
    compared = []
    scores = hn.Block.scores
    monkeypatch.setattr(hn.Block, "scores", lambda block, *args: compared.append(len(block.rows)) or scores(block, *args))
    labels = [7, 5, 2**63 - 1, 5, 2**63 - 1, 7, 5]
    parts = pa.array([[float(i), 1.0] for i in range(7)])
    rows = pa.table({"vec_id": range(7), "label": labels, "parts": parts})
    anchors = pa.table({
        "anchor_vec_id": [2, 1, 9], "anchor_label": [2**63 - 1, 5, 6], "anchor_parts": parts[:3],
        "anchor_ceilings": pa.nulls(3, pa.list_(pa.int64())),
    })
    found = hn._search(rows, anchors, 5, 80).to_pydict()
    assert sorted(zip(found["anchor_id"], found["vec_id"], found["score"])) == [(1, 3, 4), (1, 6, 7), (2, 4, 1)]
    assert set(compared) == {2, 3}


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
