"""Silhouettes, agreement of runs, prepared exports and saved models against plain computations."""

import math
from itertools import combinations

import numpy as np
import pytest

from centrum.operators import kmeans as km
from centrum.operators.evaluation import adjusted_rand, agreement, silhouettes
from centrum.operators.exports import check_exports
from centrum.operators.model import ScaledModel
from centrum.plans import clustering, flights, jobs
from centrum.plans.clustering import elbow
from centrum.schema import FEATURES


def nearest(points, centers):
    return ((points[:, None] - np.asarray(centers)[None]) ** 2).sum(2).argmin(1)


def silhouette_in_pairs(points, label):
    d2 = ((points[:, None] - points[None]) ** 2).sum(2)
    clusters = sorted(set(label))
    if len(clusters) < 2:
        return None
    total = 0.0
    for i, own in enumerate(label):
        if (label == own).sum() == 1:
            continue
        a = d2[i][label == own].sum() / ((label == own).sum() - 1)
        b = min(d2[i][label == c].mean() for c in clusters if c != own)
        total += (b - a) / max(a, b) if max(a, b) else 0
    return total / len(points)


def agreement_in_pairs(a, b):
    pairs = list(combinations(range(len(a)), 2))
    first, second, both = (sum(map(f, pairs)) for f in (
        lambda p: a[p[0]] == a[p[1]], lambda p: b[p[0]] == b[p[1]], lambda p: a[p[0]] == a[p[1]] and b[p[0]] == b[p[1]]))
    expected, mean = first * second / len(pairs) if pairs else 0, (first + second) / 2
    return (both - expected) / (mean - expected) if pairs and mean != expected else 1.0


@pytest.fixture(scope="module")
def small():
    """Groups of different spread, copies of one point, and runs with empty and single-point clusters."""
    r = np.random.default_rng(8)
    points = np.vstack([r.normal(c, s, (n, 3)) for c, s, n in ((0, 0.1, 30), (2, 0.5, 25), (5, 0.01, 10))] + [np.full((12, 3), 9.0), [[50.0, 50, 50]]])
    centers = [points[[0, 40, 60, 70, -1]], points[[1, 2, 45, 66, 70]], np.vstack([points[[0, 64]], [[1e3] * 3]]), points[:1], r.normal(3, 3, (5, 3))]
    return points, [km.Run(i, len(c), tuple(map(tuple, c.tolist()))) for i, c in enumerate(centers)]


def test_silhouettes_equal_those_of_pairs(spark, small):
    points, runs = small
    x = km.expand_points(spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>").repartition(3), 3)
    found = silhouettes(x, runs, 3)
    for run in runs:
        label = nearest(points, run.centers)
        n, value = found[run.run_id]
        assert n == len(set(label))
        assert value == pytest.approx(silhouette_in_pairs(points, label), abs=1e-9)
    turned = [km.Run(r.run_id, r.k, r.centers[::-1]) for r in runs[:2]]
    assert silhouettes(x, turned, 3)[1][1] == pytest.approx(found[1][1])


def test_agreement_equals_that_of_pairs(spark, small):
    points, runs = small
    x = km.expand_points(spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>").repartition(3), 3)
    found = agreement(x, runs, 3)
    assert [(k, a, b) for k, a, b, _ in found] == [(5, 0, 1), (5, 0, 4), (5, 1, 4)]
    for _, a, b, index in found:
        assert index == pytest.approx(agreement_in_pairs(nearest(points, runs[a].centers), nearest(points, runs[b].centers)))
    same = agreement(x, [runs[0], km.Run(9, 5, runs[0].centers[::-1])], 3)
    assert [v for *_, v in same] == [1.0]


@pytest.mark.parametrize("table", [[[1]], [[0]], [[5, 0], [0, 7]], [[3, 4], [2, 1]], [[6, 5]], [[1, 0], [0, 1]], [[2**40, 3], [1, 2**40]]])
def test_adjusted_rand(table):
    table = np.array(table)
    if table.sum() < 100:
        a, b = (np.repeat(i.ravel(), table.ravel()) for i in np.indices(table.shape))
        assert adjusted_rand(table) == pytest.approx(agreement_in_pairs(a, b))
    else:
        assert 0.999 < adjusted_rand(table) <= 1


def test_dates_and_clock_times(spark):
    """Made-up exports: each row changes some cells of a valid one."""
    valid = dict.fromkeys(FEATURES[1:], "1") | {"Year": "2024", "Month": "2", "DayofMonth": "29", "file_name": "f"}
    cases = [
        ({}, 60, 1, None), ({"DepTime": "2400"}, 60, 0, None), ({"DepTime": " 845.0"}, 60, 525, None), ({"DepTime": "0005"}, 60, 5, None), ({"DepTime": "2359"}, 60, 1439, None),
        ({"Year": "1900"}, None, 1, "DayofMonth"), ({"Year": "2000", "Month": "12", "DayofMonth": "31"}, 366, 1, None), ({"Year": "2023", "Month": "3", "DayofMonth": "1"}, 60, 1, None),
        ({"Month": "13"}, None, 1, "Month"), ({"Month": "4", "DayofMonth": "31"}, None, 1, "DayofMonth"), ({"DayofMonth": "0"}, None, 1, "DayofMonth"), ({"Year": "NA"}, None, 1, "Year"),
        ({"Year": "0"}, None, 1, "Year"), ({"DepTime": "1275"}, 60, None, "DepTime"), ({"DepTime": "2401"}, 60, None, "DepTime"), ({"DepTime": "12:30"}, 60, None, "DepTime"),
        ({"DepTime": "8.5"}, 60, None, "DepTime"), ({"DepTime": "-5"}, 60, None, "DepTime"), ({"TaxiOut": None, "ArrDelay": "?"}, 60, 1, "ArrDelay"), ({"DayofMonth": "1.5"}, None, 1, "DayofMonth"),
    ]
    rows = [(i, *(valid | changed).values()) for i, (changed, *_) in enumerate(cases)]
    table = spark.createDataFrame(rows * 2, "export_id long, " + ", ".join(f"{c} string" for c in valid))
    got = {r.export_id: r for r in check_exports(table).collect()}
    for i, (changed, day, departure, bad) in enumerate(cases):
        assert (got[i].DayofYear, got[i].DepTime, got[i].bad_column) == (day, departure, bad), cases[i]
        assert got[i].bad_value == (valid | changed).get(bad) and got[i].n_bad == (bad is not None) + ("TaxiOut" in changed)


def test_exports_feed_the_other_jobs(spark, sf001, tmp_path):
    exports = spark.read.parquet(f"{sf001}/flight_exports.parquet")
    features = spark.read.parquet(jobs.prepare_exports_job(spark, exports, str(tmp_path / "exports")))
    quarantined = spark.read.parquet(str(tmp_path / "exports/quarantine"))
    assert features.count() + quarantined.count() == exports.select("export_id").distinct().count()
    _, scaled = jobs.feature_scaling_job(spark, features, str(tmp_path / "scaled"))
    assert jobs.read_points(spark, scaled).count() == features.count()


def test_a_saved_model_scores_each_point_alone(spark, tmp_path):
    from centrum.operators.scaling import fit_scaler

    points = spark.createDataFrame([(i, [float(i % 7), 5.0, float(i * i)]) for i in range(40)], "record_id long, features array<double>")
    model = ScaledModel(fit_scaler(points, ["a", "b", "c"]), ((0.0, 0.5, 0.0), (1.0, 0.5, 1.0), (1.0, 0.5, 1.0)))
    model.save(spark, str(tmp_path / "model"))
    loaded = ScaledModel.load(spark, str(tmp_path / "model"))
    assert loaded == model
    together = {r.record_id: r for r in loaded.score(points).collect()}
    assert loaded.score(points.where("record_id = 33")).collect() == [together[33]]
    assert {r.cluster for r in together.values()} == {0, 1}


@pytest.mark.parametrize("costs,k", [((5, 1, 6), 3), ((5, 4, 5), 3), ((0.5, 0.4, 0.5), 3), ((9, 6, 3), 2), ((9, 8, 3), 2), ((9, 2, 2, 1), 3), ((4,), 2), ((4, 9), 2), ((8, 4, 2, 0), 3)])
def test_elbow(costs, k):
    curve = list(enumerate(costs, 2))
    assert elbow(curve) == elbow([(k, 1024.0 * c) for k, c in curve]) == k


def test_choose_k_automatically(spark, odd):
    row = clustering.choose_k_automatically(spark, odd).collect()
    best = {r.k: r for r in clustering.choose_k_job(spark, odd).collect()}
    k = elbow([(k, r.sum_dist) for k, r in best.items()])
    assert [r.asDict() for r in row] == [{"k": k, "run_id": best[k].run_id, "sum_dist": pytest.approx(best[k].sum_dist)}]
