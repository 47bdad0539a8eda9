"""Path-based jobs on small inputs written here: outputs, modes and round trips."""

import datetime as dt
import math
import statistics

import pytest

from centrum.plans import jobs
from centrum.schema import FEATURES, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from centrum.sources.centroids import read_centroids
from centrum.sources.csv import write_csv
from centrum.sources.text import read_numbered_lines


def flights(spark, n=60):
    # Made-up deliveries in two groups, one invalid row and one copy.
    rows = []
    t0 = dt.datetime(2026, 2, 1)
    for i in range(n):
        base = 10 if i % 2 else 500
        vals = [str(base + (i % 5)) for _ in FEATURES]
        rows.append((i, t0 + dt.timedelta(minutes=i), "f.csv", "NV01", "1", "T", "AAA", "BBB", *vals, "0", "0"))
    rows.append(rows[3])
    bad = list(rows[4])
    bad[1] = t0 + dt.timedelta(days=3)
    bad[8 + FEATURES.index("TaxiIn")] = "NA"
    rows.append(tuple(bad))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def test_flight_kmeans_job(spark, tmp_path):
    src = str(tmp_path / "csv")
    write_csv(flights(spark).select(*FLIGHT_COLUMNS), src)
    out = str(tmp_path / "model")
    report = jobs.flight_kmeans_job(spark, src, out, k=2, tol=1e-3, max_iter=20)
    assert report.converged and report.n_points == 59 and report.n_quarantined == 1
    centres = read_centroids(spark, f"{out}/centers").collect()
    assert sorted(r.cluster for r in centres) == [0, 1]
    with pytest.raises(Exception):
        jobs.flight_kmeans_job(spark, src, out, k=2)
    again = jobs.flight_kmeans_job(spark, src, out, k=2, tol=1e-3, max_iter=20, overwrite=True)
    assert again.iterations == report.iterations


def test_jobs_chain_from_a_csv_of_features(spark, tmp_path):
    src, out = str(tmp_path / "csv"), str(tmp_path / "out")
    current = flights(spark).where("TaxiIn <> 'NA'").dropDuplicates(["record_id"])
    write_csv(current.select(*reversed(FEATURES)), src)
    best = jobs.select_model(spark, src, [2, 3, 2], out).orderBy("k", "cluster").collect()
    assert [(r.k, r.cluster) for r in best] == [(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    points = [r.features for r in jobs.read_points(spark, f"{out}/scaling/scaled").collect()]
    assert len(points) == 60
    for k in (2, 3):
        rows = [r for r in best if r.k == k]
        nearest = [min((math.dist(p, r.center), r.cluster) for r in rows) for p in points]
        assert [sum(j == r.cluster for _, j in nearest) for r in rows] == [r.n for r in rows]
        assert all(math.isclose(r.sum_dist, sum(x for x, _ in nearest)) for r in rows)


def test_csv_without_a_feature_is_refused(spark, tmp_path):
    write_csv(flights(spark).select(*FEATURES[1:]), str(tmp_path / "csv"))
    with pytest.raises(ValueError, match=FEATURES[0]):
        jobs.read_flight_csv(spark, str(tmp_path / "csv"))


def test_unfinished_version_is_neither_read_nor_in_the_way(spark, tmp_path):
    table = str(tmp_path / "current")
    jobs.merge_current_versions(spark, flights(spark), table)
    # A write that stopped half-way: data without the marker of a finished job.
    (tmp_path / "current" / "version=2").mkdir()
    assert jobs.latest_version(spark, table) == 1
    assert jobs.merge_current_versions(spark, flights(spark, 5), table).endswith("version=3")
    assert jobs.read_current_versions(spark, table).count() == 60


def test_word_count_job(spark, tmp_path):
    src = tmp_path / "notes"
    src.mkdir()
    (src / "a.txt").write_text("a b  a\n\n   \nb\n")
    out = str(tmp_path / "counts")
    counts = sorted(tuple(r) for r in jobs.word_count_job(spark, str(src), out).collect())
    assert counts == [("", 2), ("a", 2), ("b", 2)]
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["(,2)", "(a,2)", "(b,2)"]
    with pytest.raises(Exception):
        jobs.word_count_job(spark, str(src), out)


def test_multi_run_job_and_seed_file(spark, tmp_path):
    pts = spark.createDataFrame([(i, [float(i % 2) * 10, float(i % 3)]) for i in range(30)],
                                "record_id long, features array<double>")
    pts_path = str(tmp_path / "points")
    pts.write.parquet(pts_path)
    seeds = str(tmp_path / "seeds")
    lines = jobs.seed_file_build_job(spark, pts, [2, 3], seeds, seed=5)
    assert [r.k for r in lines.orderBy("run_id").collect()] == [2, 3]
    assert [r.line_no for r in read_numbered_lines(spark, seeds).collect()] == [1, 2]
    out = str(tmp_path / "fit")
    result = jobs.multi_run_kmeans_job(spark, seeds, pts_path, out)
    assert [r.run_id for r in result.runs] == [0, 1]
    written = sorted(r.value for r in spark.read.text(f"{out}/centers").collect())
    assert len(written) == 2 and all(w.startswith("(") and w.endswith("))") for w in written)


def test_feature_table_load_and_scaling(spark, tmp_path):
    df = flights(spark)
    load = jobs.flight_features_load(spark, df, str(tmp_path / "load"))
    assert spark.read.parquet(load.features_path).count() == 59
    assert [r.bad_column for r in spark.read.parquet(load.quarantine_path).collect()] == ["TaxiIn"]
    stats_path, scaled_path = jobs.feature_scaling_job(spark, df, str(tmp_path / "scaled"))
    scaled = spark.read.parquet(scaled_path)
    assert scaled.columns == ["record_id"] + [f"{c}_Scaled" for c in FEATURES]
    assert all(0.0 <= v <= 1.0 for r in scaled.collect() for v in list(r)[1:])
    table = str(tmp_path / "current")
    first = jobs.merge_current_versions(spark, df, table)
    second = jobs.merge_current_versions(spark, df, table)
    assert first.endswith("version=1") and second.endswith("version=2")
    assert jobs.read_current_versions(spark, table).count() == 60


def test_scaled_points_are_fitted_straight_from_csv(spark, tmp_path):
    rows = [(float(i % 2), i / 30) for i in range(30)]
    write_csv(spark.createDataFrame(rows, "b double, a double"), str(tmp_path / "csv"))
    points = jobs.read_points(spark, str(tmp_path / "csv"), csv=True)
    assert sorted(tuple(r.features) for r in points.collect()) == sorted(rows)
    jobs.seed_file_build_job(spark, points, [2], str(tmp_path / "seeds"))
    run = jobs.multi_run_kmeans_job(spark, str(tmp_path / "seeds"), str(tmp_path / "csv"), str(tmp_path / "fit"), csv=True).runs[0]
    best = jobs.compare_runs_job(spark, str(tmp_path / "fit" / "centers"), str(tmp_path / "csv"), str(tmp_path / "best"), csv=True)
    assert sorted(r.n for r in best.collect()) == sorted(run.counts) and sum(run.counts) == 30


def test_csv_point_that_is_no_number_fails_the_fit(spark, tmp_path):
    write_csv(spark.createDataFrame([("1", "2"), ("x", "3")], "a string, b string"), str(tmp_path / "csv"))
    (tmp_path / "seeds.txt").write_text("1@0.0,0.0\n")
    with pytest.raises(Exception, match="finite values"):
        jobs.multi_run_kmeans_job(spark, str(tmp_path / "seeds.txt"), str(tmp_path / "csv"), str(tmp_path / "fit"), csv=True)


@pytest.mark.parametrize("method, mean, deviation", [("zscore", 0.0, 1.0), ("unit-std", None, 1.0)])
def test_scaling_methods_of_the_job(spark, tmp_path, method, mean, deviation):
    _, scaled = jobs.feature_scaling_job(spark, flights(spark), str(tmp_path / "out"), method=method)
    values = [r[1] for r in spark.read.parquet(scaled).collect()]
    assert math.isclose(statistics.stdev(values), deviation)
    assert mean is None or math.isclose(statistics.fmean(values), mean, abs_tol=1e-9)
