"""Queries without a fixed answer, checked by the laws their results must obey."""

import math
import os

import numpy as np

from centrum.plans import clustering, flights, text
from tests.oracle import duck


def test_approx_distinct_words_within_5_percent(spark, sf001):
    est = text.approx_distinct_words(spark, sf001).first().n_distinct
    _, rows = duck(sf001, f"SELECT count(*) FROM ({text.WORD_COUNT_SQL})")
    assert abs(est - rows[0][0]) <= 0.05 * rows[0][0]


def test_approx_top_words_bounds(spark, sf001):
    _, exact = duck(sf001, text.WORD_COUNT_SQL)
    counts = dict(exact)
    total = sum(counts.values())
    got = text.approx_top_words(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert counts[r.word] <= r.n_est <= counts[r.word] + 0.0001 * total
    hundredth = sorted(counts.values(), reverse=True)[99]
    returned = {r.word for r in got}
    for w, n in counts.items():
        if n > hundredth + 0.0002 * total:
            assert w in returned


def test_approx_feature_quantiles_rank_error(spark, sf001):
    _, pts = duck(sf001, flights.FLIGHT_POINTS_SQL)
    cols = np.array([p[1] for p in pts])
    n = len(cols)
    rows = flights.approx_feature_quantiles(spark, sf001).collect()
    assert len(rows) == 13 * 7
    names = flights.FEATURES if hasattr(flights, "FEATURES") else None
    from centrum.schema import FEATURES

    by_feature = {}
    for r in rows:
        i = FEATURES.index(r.feature)
        values = np.sort(cols[:, i])
        target = math.ceil(r.p * n)
        lo = np.searchsorted(values, r.value, side="left") + 1
        hi = np.searchsorted(values, r.value, side="right")
        assert lo <= hi, "value is one of the feature's values"
        assert min(abs(target - lo), abs(target - hi)) <= 0.001 * n or lo <= target <= hi
        by_feature.setdefault(r.feature, []).append((r.p, r.value))
    for vals in by_feature.values():
        vals.sort()
        assert all(a[1] <= b[1] for a, b in zip(vals, vals[1:]))


def test_seeded_draws(spark, sf001):
    pts = {r.record_id: list(r.features) for r in flights.flight_points_scaled(spark, sf001).collect()}
    seeds = clustering.seed_centroids(spark, sf001).collect()
    assert sorted(r.cluster for r in seeds) == list(range(25))
    assert all(pts[r.record_id] == list(r.center) for r in seeds)
    assert len({tuple(r.center) for r in seeds}) == 25
    sets = clustering.seed_sets(spark, sf001).collect()
    per_run = {}
    for r in sets:
        per_run.setdefault((r.run_id, r.k), []).append(r)
    assert len(per_run) == 24 and all(len(v) == k for (_, k), v in per_run.items())
    sample = clustering.sample_rows(spark, sf001).collect()
    n = len(pts)
    assert abs(len(sample) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert all(pts[r.record_id] == list(r.features) for r in sample)


def test_random_fits(spark, sf001):
    n_points = flights.flight_points(spark, sf001).count()
    for query, k in ((clustering.flight_kmeans, 25),):
        rows = query(spark, sf001).collect()
        assert sorted(r.cluster for r in rows) == list(range(k))
        assert sum(r.n for r in rows) == n_points
        assert all(0.0 <= v <= 1.0 for r in rows for v in r.center)
    grid = clustering.random_restart_grid(spark, sf001).collect()
    assert len(grid) == 24
    assert all(1 <= r.iterations <= 100 and (r.converged or r.iterations == 100) for r in grid)


def test_model_reports(spark, sf001):
    n_points = flights.flight_points(spark, sf001).count()
    breakdown = clustering.cluster_cost_breakdown(spark, sf001).collect()
    assert sorted(r.cluster for r in breakdown) == list(range(25))
    assert sum(r.n for r in breakdown) == n_points
    mix = clustering.cluster_origin_mix(spark, sf001).collect()
    shares = {}
    for r in mix:
        shares[r.Origin] = shares.get(r.Origin, 0.0) + r.share
    assert all(abs(s - 1.0) < 1e-9 for s in shares.values())
    assert sum(r.n for r in mix) == n_points
    outliers = clustering.cluster_outliers(spark, sf001).collect()
    assert [r.rank for r in outliers] == list(range(1, 101))
    assert all(a.distance >= b.distance for a, b in zip(outliers, outliers[1:]))
    summary = clustering.kmeans_summary(spark, sf001).first()
    assert summary.k == 25 and summary.iterations <= 200 and (summary.converged or summary.iterations == 200)


def test_cluster_drift_covers_all_points_and_follows_from_the_centres(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = clustering.cluster_drift(spark, data).collect()
    assert [r.cluster for r in rows] == list(range(25))
    assert sum(r.n_old + r.n_new for r in rows) == flights.flight_points(spark, data).count()
    assert all(math.isclose(r.drift, math.dist(r.old_center, r.new_center)) for r in rows)
