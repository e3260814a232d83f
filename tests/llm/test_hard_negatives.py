"""Vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pumpwatch.llm import hard_negatives
from pumpwatch.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, every, positives=5, negatives=5, least=80):
    """Score every anchor with every row."""
    usable = {}
    for vec, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2], str(r[1]))):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec, ([math.floor(256 * x) for x in vector], label))
    out = []
    for anchor in (a for a in usable if a % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(usable[anchor][0], v)), vec, label) for vec, (v, label) in usable.items() if vec != anchor)
        own = usable[anchor][1]
        for score, positive, _ in [s for s in scored if s[2] == own][:positives]:
            inside = [s for s in scored if s[2] != own and least * -score <= 100 * -s[0] <= 100 * -score]
            out += [(anchor, positive, rank, n[1], -score, -n[0]) for rank, n in enumerate(inside[:negatives], 1)]
    return sorted(out)


def check(table, rows, every=7):
    items = table(rows, SCHEMA, wide=["id", "block", "score", "across"])
    got = mine_hard_negatives(items, F.col("vec_id") % every == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, every)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)


def test_equals_scoring_all_rows(table, small_blocks):
    draw = random.Random(5)
    near = [[draw.gauss(0, 0.2) for _ in range(6)] for _ in range(4)]
    rows = [(k, [x + draw.gauss(0, 0.02) for x in near[k % 4]], draw.randrange(5)) for k in range(300)]
    check(table, rows)


def test_ties_nulls_and_odd_vectors(table, small_blocks):
    draw = random.Random(6)
    rows = [(k, [draw.choice([0.25, 0.5]), 0.5], draw.randrange(3)) for k in range(90)]
    rows += [(None, [0.5, 0.5], 1), (98, None, 1), (105, [0.5, 0.5], None), (112, [0.5, None], 1), (119, [float("nan"), 0.5], 1),
             (126, [float("inf"), 0.5], 1), (133, [], 1), (140, [0.5], 2), (147, [-0.5, -0.5], 1), (7, rows[7][1], rows[7][2]), (8, rows[8][1], rows[8][2])]
    check(table, rows)


def test_anchor_alone_in_its_label_and_no_rows(table):
    check(table, [(0, [1.0], 1), (1, [1.0], 2), (2, [1.0], 2)])
    check(table, [])


def test_large_components_stay_exact(table):
    check(table, [(k, [100.0 + k / 256, 100.0], k % 2) for k in range(40)])
