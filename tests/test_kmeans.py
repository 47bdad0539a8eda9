"""The k-means engine: hand-computed cases, a NumPy reference loop and its laws."""

import numpy as np
import pytest

from centrum.operators import kmeans as km
from tests.kmeans_reference import lloyd


def points_df(spark, pts, extra=None):
    rows = [(i, [float(v) for v in p]) + ((extra[i],) if extra else ()) for i, p in enumerate(pts)]
    schema = "record_id long, features array<double>" + (", tag string" if extra else "")
    return spark.createDataFrame(rows, schema)


def one_run(spark, pts, seeds, **kw):
    result = km.fit(points_df(spark, pts), [km.Run(0, len(seeds), tuple(map(tuple, seeds)))], **kw)
    return result.runs[0]


def test_two_groups(spark):
    r = one_run(spark, [(0, 0), (0, 4), (10, 0), (10, 4)], [(0, 0), (10, 0)], tol=1e-3, max_iter=10)
    assert r.centers == [[0.0, 2.0], [10.0, 2.0]]
    assert [t[1] for t in r.trace] == [4.0, 0.0]
    assert r.iterations == 2 and r.converged


def test_two_groups_cost(spark):
    pts = points_df(spark, [(0, 0), (0, 4), (10, 0), (10, 4)])
    result = km.fit(pts, [km.Run(0, 2, ((0.0, 0.0), (10.0, 0.0)))], tol=1e-3, max_iter=10)
    px = km.prepare_points(pts, 2)
    cost = km.cost_to_updated(px, result, 2).first()
    assert cost["sum_dist"] == 8.0 and cost["sse"] == 16.0


def test_iteration_cap_returns_updated_centres(spark):
    r = one_run(spark, [(0, 0), (0, 4), (10, 0), (10, 4)], [(0, 0), (10, 0)], tol=1e-3, max_iter=1)
    assert r.centers == [[0.0, 2.0], [10.0, 2.0]]
    assert r.iterations == 1 and not r.converged


def test_tie_goes_to_lowest_cluster(spark):
    px = km.prepare_points(points_df(spark, [(1, 0)]), 2)
    row = km.assignment(px, [km.Run(0, 2, ((0.0, 0.0), (2.0, 0.0)))], 2).first()
    assert row["cluster"] == 0


def test_last_dimension_counts_unless_excluded(spark):
    px = km.prepare_points(points_df(spark, [(0, 9)]), 2)
    run = km.Run(0, 2, ((0.0, 0.0), (1.0, 9.0)))
    assert km.assignment(px, [run], 2).first()["cluster"] == 1
    assert km.assignment(px, [run], 2, dims=1).first()["cluster"] == 0


def test_empty_cluster_keeps_centre(spark):
    r = one_run(spark, [(0, 0), (0, 4)], [(0, 0), (100, 100)], tol=1e-3, max_iter=10)
    assert r.centers == [[0.0, 2.0], [100.0, 100.0]]
    assert r.counts == [2, 0]
    assert r.iterations == 2


def test_empty_cluster_dropped(spark):
    r = one_run(spark, [(0, 0), (0, 4)], [(0, 0), (100, 100)], tol=1e-3, max_iter=10, on_empty="drop")
    assert r.centers == [[0.0, 2.0]]


def _random_data(seed, n=400, d=5, k=6):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 10, size=(k, d))
    pts = centres[rng.integers(0, k, n)] + rng.normal(0, 0.8, size=(n, d))
    # Odd rows: exact duplicates and a far outlier.
    pts = np.vstack([pts, pts[:5], [[50.0] * d]])
    return pts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_numpy_reference(spark, seed):
    pts = _random_data(seed)
    seeds = pts[[3, 50, 100, 150, 200, 250]]
    ref_c, ref_n, ref_it, ref_conv, ref_shifts = lloyd(pts, seeds, 1e-3, 100)
    r = one_run(spark, pts, seeds, tol=1e-3, max_iter=100)
    assert r.iterations == ref_it and r.converged == ref_conv
    assert r.counts == list(ref_n)
    np.testing.assert_allclose(np.array(r.centers), ref_c, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose([t[1] for t in r.trace], ref_shifts, rtol=1e-9, atol=1e-12)


def test_legacy_distance_matches_reference(spark):
    pts = _random_data(7)
    seeds = pts[[1, 2, 3]]
    ref_c, ref_n, ref_it, _, _ = lloyd(pts, seeds, 1e-3, 50, dims=4)
    r = one_run(spark, pts, seeds, tol=1e-3, max_iter=50, dims=4)
    assert r.iterations == ref_it and r.counts == list(ref_n)
    np.testing.assert_allclose(np.array(r.centers), ref_c, rtol=1e-12)


def test_multi_run_equals_single_runs(spark):
    pts = _random_data(11)
    df = points_df(spark, pts)
    runs = [km.Run(0, 2, tuple(map(tuple, pts[[0, 1]]))), km.Run(1, 4, tuple(map(tuple, pts[[5, 6, 7, 8]]))),
            km.Run(2, 4, tuple(map(tuple, pts[[9, 10, 11, 12]])))]
    together = km.fit(df, runs, tol=1e-3, max_iter=100).by_id()
    for run in runs:
        alone = km.fit(df, [run], tol=1e-3, max_iter=100).runs[0]
        assert together[run.run_id].centers == alone.centers
        assert together[run.run_id].iterations == alone.iterations


def test_result_independent_of_partitioning(spark):
    pts = _random_data(5)
    df = points_df(spark, pts)
    run = km.Run(0, 3, tuple(map(tuple, pts[[0, 100, 200]])))
    a = km.fit(df, [run], tol=1e-3, max_iter=100, prepared=km.prepare_points(df, 5, partitions=1)).runs[0]
    b = km.fit(df, [run], tol=1e-3, max_iter=100, prepared=km.prepare_points(df, 5, partitions=7)).runs[0]
    assert a.counts == b.counts and a.iterations == b.iterations
    np.testing.assert_allclose(np.array(a.centers), np.array(b.centers), rtol=1e-12)


def test_restart_equals_uninterrupted_fit(spark, tmp_path):
    pts = _random_data(3)
    df = points_df(spark, pts)
    run = km.Run(0, 6, tuple(map(tuple, pts[[3, 50, 100, 150, 200, 250]])))
    full = km.fit(df, [run], tol=1e-3, max_iter=100).runs[0]
    for stop in (1, 2, full.iterations):
        state = str(tmp_path / f"state-{stop}")
        km.fit(df, [run], tol=1e-3, max_iter=100, state_path=state, stop_after=stop)
        resumed = km.fit(df, [run], tol=1e-3, max_iter=100, state_path=state).runs[0]
        assert resumed.centers == full.centers
        assert resumed.trace == full.trace
        assert resumed.counts == full.counts


def test_saved_state_of_another_fit_is_refused(spark, tmp_path):
    df, state = points_df(spark, _random_data(3)), str(tmp_path / "state")
    run = km.Run(0, 2, ((0.0,) * 5, (1.0,) * 5))
    km.fit(df, [run], max_iter=2, state_path=state)
    with pytest.raises(ValueError, match="other initial centres"):
        km.fit(df, [km.Run(0, 3, (*run.centers, (2.0,) * 5))], max_iter=2, state_path=state)


def test_sse_never_rises(spark):
    pts = _random_data(9)
    seeds = pts[[0, 1, 2, 3]]
    _, _, _, _, _ = lloyd(pts, seeds, 0.0, 5)
    df = points_df(spark, pts)
    px = km.prepare_points(df, 5)
    sse = []
    run = km.Run(0, 4, tuple(map(tuple, seeds)))
    for _ in range(5):
        sse.append(km.run_costs(px, [run], 5).first()["sse"])
        step = km.lloyd_step(px, [run], 5)
        run = km.Run(0, 4, tuple(map(tuple, step[0][0])))
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))


def test_bad_seed_width_is_rejected(spark):
    with pytest.raises(ValueError):
        km.fit(points_df(spark, [(0, 0)]), [km.Run(0, 2, ((0.0, 0.0), (1.0,)))])


def test_sums_are_the_same_wherever_they_are_added(spark, monkeypatch):
    pts = _random_data(13)
    run = km.Run(0, 4, tuple(map(tuple, pts[[0, 100, 200, 300]])))
    px = km.prepare_points(points_df(spark, pts), 5, partitions=11)
    monkeypatch.setattr(km.nearest, "BLOCK", 3)
    on_driver = km.fit(px, [run], prepared=px).runs[0]
    monkeypatch.setattr(km, "DRIVER_COMBINE_ROWS", 0)
    on_executors = km.fit(px, [run], prepared=px).runs[0]
    assert on_driver.centers == on_executors.centers and on_driver.trace == on_executors.trace


def test_runs_whose_centres_cannot_travel_together(spark, monkeypatch):
    pts = _random_data(17)
    px = km.prepare_points(points_df(spark, pts), 5, partitions=2)
    runs = [km.Run(i, 2, tuple(map(tuple, pts[[i, 100 + i]]))) for i in range(5)]
    together = km.fit(px, runs, prepared=px)
    monkeypatch.setattr(km.nearest, "MAX_MODEL_VALUES", 25)
    assert [r.centers for r in km.fit(px, runs, prepared=px).runs] == [r.centers for r in together.runs]
