"""Hard negatives against a plain version of every score."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from swapyard.llm.negatives import bit_planes, exact_scores, hard_negatives, plane_array

VECTORS = "vec_id long, embedding array<double>, label int, id string, planes int"


def plain(rows, is_anchor, positives=5, negatives=3):
    """Every anchor against every row, in plain Python."""
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, own) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, other)), vec_id, kind) for vec_id, (kind, other) in usable.items() if vec_id != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fitting = [x for x in scored if x[2] != label and -50 * score <= -100 * x[0] <= -95 * score]
            found |= {(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(fitting[:negatives], 1)}
    return found


def test_scores_are_exact_inner_products():
    made = np.random.default_rng(1)
    candidates = [made.integers(-(2**width), 2**width, size) for width in (0, 3, 8, 17) for size in (0, 1, 8, 19, 24)]
    anchors = made.integers(-(2**17), 2**17, (7, 24))
    planes = plane_array([bit_planes(x) for x in candidates], np.array([-(-len(x) // 8) for x in candidates]))
    assert exact_scores(planes, anchors).tolist() == [[int(x @ a[: len(x)]) for a in anchors] for x in candidates]


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    """Several groups of anchors and candidates; repeated vectors make ties."""
    from swapyard.llm import negatives

    monkeypatch.setattr(negatives, "CANDIDATES", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 10)
    made = np.random.default_rng(2)
    centres = made.normal(size=(6, 12)) / 4
    rows = [(i, (centres[i % 6] + made.normal(size=12) / 8).round(2).tolist(), i % 4, "x", 1) for i in range(200)]
    rows += [(200 + i, rows[i % 3][1], i % 2, None, None) for i in range(40)]
    rows += [(300, None, 1, "", 0), (301, [None] * 12, 1, "", 0), (302, [math.nan] * 12, 1, "", 0), (303, [math.inf] * 12, 1, "", 0), (305, [0.1] * 12, None, "", 0)]
    rows += [(310, [], 1, "", 0), (310, [], 1, "", 0), (315, [0.5, 0.25], 2, "", 0)]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).collect()
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(got) == len(want) > 100
    assert {tuple(row) for row in got} == want


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives(none, F.col("vec_id") % 5 == 0).collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1, "", 0), (1, [1.0], 2, "", 0)], VECTORS)
    assert hard_negatives(alone, F.lit(True)).collect() == []
