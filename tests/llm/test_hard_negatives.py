import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.llm import hard_negatives
from centrum.llm.hard_negatives import bounds, coarser, mine_hard_negatives, summaries


def expected(rows, anchor, n_positives, n_negatives, low, high):
    whole = {}
    for id_, vector, label in rows:
        if id_ is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[id_] = min(whole.get(id_, row), row)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, (label, v) in whole.items():
        if not anchor(a):
            continue
        scored = sorted((-dot(v, w), b, other) for b, (other, w) in whole.items() if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            near = [s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:n_negatives]
            out += [(a, positive, i + 1, b, -p, -s) for i, (s, b, _) in enumerate(near)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around four centres, with ties, repeated ids, nulls, other lengths and values beyond the exact range of doubles."""
    r = np.random.default_rng(4)
    centres = r.normal(size=(4, 20)) / 3
    rows = [(i, (centres[i % 4] + r.normal(size=20) / 6).astype(np.float32).tolist(), i % 4 if i % 9 else (i + 1) % 4) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1], i % 2) for i in range(30)] + rows[:4] + [(5, rows[9][1], 0)]
    rows += [(2000, None, 1), (2001, [float("nan")] * 20, 1), (2002, [None] + [0.1] * 19, 1), (2003, [float("inf")] * 20, 0), (2004, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(2010, [], 1), (2020, [0.5, 0.25], 1), (2030, [0.0] * 20, 2)]
    return rows + [(3000 + i, [3e5 + i, -2e5] + [float(i)] * 18, i % 2) for i in range(12)]


@pytest.mark.parametrize("n_positives,n_negatives,low,high", [(5, 3, 50, 95), (2, 8, 0, 120)])
def test_equals_brute_force(spark, rows, n_positives, n_negatives, low, high, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", 20)
    monkeypatch.setattr(hard_negatives, "PAIRS", 700)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).withColumn("score", F.lit(1)).withColumn("rank", F.lit(1))
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, n_positives, n_negatives, low, high)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 10 == 0, n_positives, n_negatives, low, high)


def test_bounds_hold_and_narrow():
    r = np.random.default_rng(3)
    x, y = (r.integers(-100, 100, (50, 64)) + r.integers(-90, 90, (50, 1)) for _ in range(2))
    exact = x @ y.T
    fine = bounds(summaries(x), summaries(y))
    coarse = bounds(coarser(summaries(x)), coarser(summaries(y)))
    assert (coarse[0] <= fine[0] + 1e-6).all() and (fine[0] <= exact).all() and (exact <= fine[1]).all() and (fine[1] <= coarse[1] + 1e-6).all()


def test_tables_without_rows_or_anchors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.lit(False)).collect() == []
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
