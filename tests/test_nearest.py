"""The nearest-centre kernel against the plain definition, and points packed for repeated passes."""

import numpy as np
import pytest

from centrum.operators import kmeans as km
from centrum.operators import evaluation, nearest


@pytest.mark.parametrize("offset", [0.0, 1e6, 1e160])
def test_nearest_centre_is_that_of_the_squared_differences(offset):
    rng = np.random.default_rng(4)
    # Whole numbers on a small grid: many centres are equally far from a point.
    points, centers = rng.integers(0, 4, (3000, 3)) + offset, rng.integers(0, 4, (40, 3)) + offset
    (best,), (d2,) = nearest.nearest_centres(points, centers, [(0, 0, 40)], 3)
    with np.errstate(over="ignore"):
        expected = nearest.squared_distances(points, centers, 3)
    assert np.array_equal(best, expected.argmin(axis=1)) and np.array_equal(d2, expected.min(axis=1))


def test_packed_points_give_the_same_sums_from_few_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, p.tolist()) for i, p in enumerate(rng.random((500, 3)))]
    px = km.prepare_points(spark.createDataFrame(rows, "record_id long, features array<double>"), 3, partitions=2)
    packed = nearest.packed_points(px, 3)
    assert packed.count() == 2
    run = km.Run(0, 3, ((0.1, 0.1, 0.1), (0.5, 0.5, 0.5), (0.9, 0.9, 0.9)))
    a, b = km.cluster_totals(px, [run], 3)[0], km.cluster_totals(packed, [run], 3)[0]
    assert sum(t[0] for t in b.values()) == 500
    assert all(np.array_equal(a[j], b[j]) for j in (0, 1, 2))


def test_a_fit_keeps_one_copy_of_its_points(spark, monkeypatch):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(p.tolist(),) for p in rng.random((300, 3))], "features array<double>")
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, during, step = cached(), [], km.lloyd_step

    def watched(*args):
        found = step(*args)
        during.append(cached() - before)
        return found

    monkeypatch.setattr(km, "lloyd_step", watched)
    km.fit(df, [km.Run(0, 2, ((0.1, 0.1, 0.1), (0.9, 0.9, 0.9)))])
    assert set(during) == {1} and cached() == before


def test_packed_points_are_spread_and_judged_like_others(spark):
    rng = np.random.default_rng(7)
    df = spark.createDataFrame([(p.tolist(),) for p in rng.random((400, 3))], "features array<double>").repartition(3)
    runs = [km.Run(i, 3, tuple(map(tuple, rng.random((3, 3))))) for i in range(2)]
    px, packed = km.prepare_points(df, 3, partitions=2), km.pack_points(df, 3, partitions=5)
    assert packed.rdd.getNumPartitions() == 5
    a, b = evaluation.silhouettes(px, runs, 3), evaluation.silhouettes(packed, runs, 3)
    assert all(a[i][0] == b[i][0] and a[i][1] == pytest.approx(b[i][1]) for i in a)
    assert evaluation.agreement(px, runs, 3) == evaluation.agreement(packed, runs, 3)
