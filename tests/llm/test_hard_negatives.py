"""Hard negatives against scoring every pair in plain Python."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm import hard_negatives as hn

ROW = "vec_id long, embedding array<float>, label int"


def plain(rows, positives=5, negatives=5):
    """What ``mined`` should return with every tenth id as an anchor."""
    held = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(held[a][0], held[b][0]))
    out = []
    for anchor in (i for i in held if i % 10 == 0):
        best = sorted((i for i in held if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in best if held[i][1] == held[anchor][1]][:positives]:
            p = score(anchor, positive)
            hard = [i for i in best if held[i][1] != held[anchor][1] and 80 * p <= 100 * score(anchor, i) <= 100 * p]
            out += [(anchor, positive, rank, i, p, score(anchor, i)) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, schema=ROW):
    usable = hn.usable(spark.createDataFrame(rows, schema))
    return sorted(map(tuple, hn.mined(usable, usable.where("vec_id % 10 = 0")).collect()))


def made_up(rng, count, dimensions=13):
    """Few directions, so that scores are close and often tied."""
    centres = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(4)]
    return [(i, [x + rng.choice([0, 0, 0.1, -0.1]) for x in rng.choice(centres)], rng.randint(0, 3)) for i in range(count)]


@pytest.mark.parametrize("per_block", [4_096, 7])
def test_negatives_match_all_pairs(spark, monkeypatch, per_block):
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", per_block)
    monkeypatch.setattr(hn, "ROWS_AT_ONCE", 50)
    rows = made_up(random.Random(4), 300)
    rows += [(i, rows[0][1], 1) for i in range(300, 340)]  # one common vector: all its scores are tied
    assert (got := mined(spark, rows)) == plain(rows) and len(got) > 100


def test_odd_rows(spark):
    rows = made_up(random.Random(6), 60)
    good = plain(rows)
    bad = [(None, rows[0][1], 1), (1_000, None, 1), (1_010, rows[0][1], None), (1_020, [float("nan")] * 13, 1), (1_030, [float("inf")] * 13, 1), (1_040, [None] * 13, 1)]
    assert mined(spark, rows + bad) == good
    assert mined(spark, rows + rows[:20]) == good  # repeated rows count once
    assert mined(spark, []) == []
    clash = [(*row, 0, "x") for row in rows]
    assert mined(spark, clash, ROW + ", score int, rank string") == good


def test_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for most in (1, 256, 1 << 20):
        left, right = rng.integers(-most, most + 1, (40, 24)), rng.integers(-most, most + 1, (9, 24))
        assert (hn.scores(hn.bit_planes(left), hn.subset_sums(right)) == left @ right.T).all()


def test_components_are_rounded_down_and_missing_ones_are_0():
    vectors = pa.array([[0.5, -0.001], [], [1.0, 2.0, 3.0, 4.0]], pa.list_(pa.float64()))
    assert hn.whole_numbers(vectors, 3).tolist() == [[128, -1, 0], [0, 0, 0], [256, 512, 768]]
