"""Fit queries against a NumPy Lloyd loop fed by an independent pipeline:
points and seeds computed by DuckDB from the reference SQL of their queries."""

import numpy as np
from centrum.plans import clustering, flights, text
from centrum.plans import sqltext as q
from tests.kmeans_reference import lloyd
from tests.oracle import duck


def _points(data_dir, sql, key):
    _, rows = duck(data_dir, sql)
    rows.sort(key=lambda r: r[0])
    return np.array([r[1] for r in rows], dtype=np.float64)


def _runs(data_dir, file_name):
    _, rows = duck(data_dir, f"WITH {q.seed_runs(file_name)} SELECT run_id, k, centers FROM runs ORDER BY run_id")
    return [(r[0], r[1], np.array(r[2], dtype=np.float64)) for r in rows]


def _check(got_rows, pts, runs, tol, max_iter, dims=None):
    got = {}
    for r in got_rows:
        got.setdefault(r["run_id"] if "run_id" in r else 0, {})[r["cluster"]] = (list(r["center"]), r["n"])
    for run_id, k, seeds in runs:
        centers, counts, _, _, _ = lloyd(pts, seeds, tol, max_iter, dims)
        mine = got[run_id]
        assert sorted(mine) == list(range(len(seeds)))
        np.testing.assert_allclose(np.array([mine[j][0] for j in sorted(mine)]), centers, rtol=1e-9, atol=1e-12)
        assert [mine[j][1] for j in sorted(mine)] == list(counts)


def test_kmeans_fit(spark, sf001):
    pts = _points(sf001, flights.FLIGHT_POINTS_SCALED_SQL, "record_id")
    rows = [r.asDict() for r in clustering.kmeans_fit(spark, sf001).collect()]
    _check(rows, pts, _runs(sf001, "seeds/single_k25.txt"), 1e-3, 200)


def test_kmeans_multi_fit(spark, sf001):
    pts = _points(sf001, flights.FLIGHT_POINTS_SCALED_SQL, "record_id")
    rows = [r.asDict() for r in clustering.kmeans_multi_fit(spark, sf001).collect()]
    _check(rows, pts, _runs(sf001, "seeds/range_k2_20.txt"), 1e-3, 100)


def test_kmeans_legacy_distance(spark, sf001):
    pts = _points(sf001, flights.FLIGHT_POINTS_SCALED_SQL, "record_id")
    rows = [r.asDict() for r in clustering.kmeans_legacy_distance(spark, sf001).collect()]
    _check(rows, pts, _runs(sf001, "seeds/grid_k2_7.txt"), 1e-3, 100, dims=12)


def test_point_file_kmeans(spark, sf001):
    pts = _points(sf001, f"SELECT point_id, features FROM ({text.POINT_LINES_READ_SQL})", "point_id")
    rows = [r.asDict() for r in clustering.point_file_kmeans(spark, sf001).collect()]
    _check(rows, pts, _runs(sf001, "seeds/points14_k2_3.txt"), 1e-3, 100)


def test_convergence_trace_laws(spark, sf001):
    trace = sorted((r.run_id, r.iteration, r.shift, r.converged) for r in
                   clustering.convergence_trace(spark, sf001).collect())
    by_run = {}
    for run_id, it, shift, conv in trace:
        by_run.setdefault(run_id, []).append((it, shift, conv))
    for rows in by_run.values():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert all(not r[2] and r[1] >= 1e-3 for r in rows[:-1])
        assert rows[-1][2] or len(rows) == 100
