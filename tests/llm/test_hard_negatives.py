"""Hard negatives against scoring every pair of rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<double>, nr string"


def plain(rows, positives=5, negatives=5):
    usable = [(i, lab, np.floor(256 * np.array(v)).astype(int)) for i, lab, v, _ in rows
              if None not in (i, lab, v) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: int(sum(x * y for x, y in zip(a, b)))
    out = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-score(vector, v), i, lab) for i, lab, v in usable)
        for top, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            inside = [r for r in ranked if r[2] != label and 80 * -top <= 100 * -r[0] <= 100 * -top][:negatives]
            out += [(anchor, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("vector", hn.quantised(F.col("vector")))
    return sorted(tuple(r) for r in hn.mine_hard_negatives(table, F.col("id") % 10 == 0).collect())


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_scoring_all_pairs(spark, monkeypatch, spread):
    # Small tiles and blocks, so that several take part.
    monkeypatch.setattr(hn, "ROWS_PER_TILE", 40)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 9)
    draw = random.Random(5)
    rows = []
    for i in range(200):
        centre = draw.choice([(1, 0, 0), (0.7, 0.7, 0), (0, 0, 1)])
        rows.append((i, draw.randrange(3), [c + draw.gauss(0, spread) for c in centre], "own"))
    rows[30:40] = [(30 + k, k % 2, [0.5, 0.5, 0.0], "own") for k in range(10)]  # ties
    # Odd rows: missing parts, a shorter vector, none at all, components that aren't finite.
    rows += [(None, 1, [1.0, 0.0, 0.0], "own"), (310, None, [1.0, 0.0, 0.0], "own"), (320, 1, None, "own"), (330, 1, [1.0, None, 0.0], "own"),
             (340, 1, [1.0, float("nan"), 0.0], "own"), (350, 1, [float("inf"), 0.0, 0.0], "own"), (360, 2, [0.9], "own"), (370, 2, [], "own")]
    assert mined(spark, rows) == plain(rows)


def test_empty_tables_and_lone_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [1.0], "own"), (11, 2, [1.0], "own")]) == []
    assert mined(spark, [(11, 1, [1.0], "own")]) == []


def test_far_rows_are_not_scored(monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS_PER_TREE", 16)
    draw = np.random.default_rng(1)
    anchors = draw.normal(0, 0.5, (30, 8)).round() + 200
    rows = np.concatenate([draw.normal(0, 1, (50, 8)).round() + 200, draw.normal(0, 1, (950, 8)).round()])
    least = 200 * 200 * 8 * 0.8
    scored = 0
    for anchor, near, scores in hn.tree_scores(rows, anchors, lambda _, low, high: high >= least):
        truth = rows @ anchors[anchor]
        hits = near[scores >= least]
        assert hits.tolist() == np.flatnonzero(truth >= least).tolist()
        scored += len(near)
    assert scored < 30 * 1000 * 0.15
