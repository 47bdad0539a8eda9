"""Seeds and weighted samples drawn by distance, and fits that leave out far points."""

import numpy as np
import pytest

from centrum.operators import kmeans as km
from centrum.operators import nearest
from centrum.operators.sampling import draw_distinct
from centrum.operators.seeding import distance_seeds, draw_coreset, fit_coreset


def groups(seed=1, n=600, k=6, d=3):
    """Groups of very different sizes, the largest with half of all points, and some exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 100, size=(k, d))
    sizes = rng.choice(k, n, p=[0.5, 0.2, 0.1, 0.1, 0.05, 0.05])
    points = centres[sizes] + rng.normal(0, 1.0, size=(n, d))
    return np.vstack([points, np.repeat(points[:1], 20, axis=0)])


def prepared(spark, points, partitions=3):
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "record_id long, features array<double>")
    return km.prepare_points(table, points.shape[1], keep=("record_id",), partitions=partitions)


def cost(points, centers):
    return nearest.nearest_centres(points, np.array(centers), [(0, 0, len(centers))], points.shape[1])[1].sum()


def test_seeds_by_distance_cost_less_than_uniform_ones(spark):
    points = groups()
    px = prepared(spark, points)
    far, uniform = [], []
    for seed in range(20):
        far.append(cost(points, distance_seeds(px, 3, 6, seed, rounds=2)))
        uniform.append(cost(points, [r["center"] for r in draw_distinct(km.vectors(px, 3, ("record_id",)), [(0, 6)], seed, n_points=len(points)).collect()]))
    assert np.mean(far) < 0.5 * np.mean(uniform)


def test_seeds_by_distance_do_not_depend_on_partitioning(spark):
    points = groups(2)
    assert distance_seeds(prepared(spark, points, 1), 3, 5, 7) == distance_seeds(prepared(spark, points, 5), 3, 5, 7)


def test_seeds_by_distance_need_distinct_points(spark):
    px = prepared(spark, np.array([[0.0, 1.0], [2.0, 1.0], [2.0, 1.0]] * 9))
    assert sorted(distance_seeds(px, 2, 2, 1)) == [(0.0, 1.0), (2.0, 1.0)]
    with pytest.raises(ValueError, match="distinct"):
        distance_seeds(px, 2, 3, 1)


def test_clustering_of_a_weighted_sample_costs_little_more_than_the_full_one(spark):
    points = groups(3, n=6000)
    px = prepared(spark, points)
    sample = draw_coreset(px, 3, 600, seed=5)
    rows = sample.collect()
    assert 450 < len(rows) < 750
    assert abs(sum(r["weight"] for r in rows) / len(points) - 1) < 0.15
    runs = fit_coreset(sample, 3, [1, 3, 6], seed=5)
    assert [(r.run_id, r.k, r.m) for r in runs] == [(0, 1, 1), (1, 3, 3), (2, 6, 6)]
    for run in runs:
        full = km.final_runs(km.fit(px, [run], prepared=px))[0]
        assert cost(points, run.centers) < 1.1 * cost(points, full.centers)


def test_weighted_sample_of_equal_points_and_of_none(spark):
    px = prepared(spark, np.ones((50, 2)))
    assert sum(r["weight"] for r in draw_coreset(px, 2, 1000, seed=1).collect()) == 50
    assert draw_coreset(px.where("record_id < 0"), 2, 10, seed=1).count() == 0
