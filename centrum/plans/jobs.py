"""Batch jobs with explicit input and output paths.

These are what ``python -m centrum <job> ...`` (or ``spark-submit``) runs.
Inputs are never modified or deleted.  Outputs fail when they exist unless
``overwrite`` is set; versioned tables (current flight versions, the typed
feature table) add a new version instead of rewriting the one being read.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import WHITESPACE
from centrum.operators import kmeans as km
from centrum.operators.exports import check_exports
from centrum.operators.model import ScaledModel
from centrum.operators.nearest import cluster_partials
from centrum.operators.sampling import draw_distinct
from centrum.operators.scaling import ScalerStats, fit_scaler, scale_minmax, scale_unit_std, scale_zscore, stats_table
from centrum.operators.text import word_count
from centrum.operators.validation import feature_errors, valid_points
from centrum.operators.vectors import assemble
from centrum.operators.versions import current_versions
from centrum.schema import FEATURES, FLIGHT_COLUMNS
from centrum.sinks.text import centroid_lines, pair_lines, run_centroid_lines, write_lines
from centrum.sources.centroids import read_run_centroids
from centrum.sources.csv import read_csv_strings
from centrum.sources.seeds import check_seed_file, malformed_seed_lines, runs_of_file
from centrum.sources.text import read_lines, read_numbered_lines

log = logging.getLogger("centrum")


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


# --------------------------------------------------------------------------
# Flight records
# --------------------------------------------------------------------------

def read_flight_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Raw flight CSV exports (header, every column a string) typed to the flight schema.

    Columns are found by their header names, in any order.  ``record_id`` and
    ``loaded_at`` are cast; every feature stays text for validation.  A file
    with neither of the two holds no repeated deliveries: each line is a record
    of its own.  Other columns than the features may be missing and are null then.
    ``multi_line`` is needed for values with line breaks, and keeps Spark from
    splitting files.
    """
    raw = read_csv_strings(spark, path, multi_line=multi_line)
    missing = [c for c in FEATURES if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: no column {', '.join(missing)}")
    if ("record_id" in raw.columns) != ("loaded_at" in raw.columns):
        raise ValueError(f"{path}: record_id and loaded_at need each other to tell versions apart")
    if "record_id" in raw.columns:
        identity = [F.col("record_id").cast("long"), F.to_timestamp_ntz(F.col("loaded_at"))]
    else:
        identity = [F.monotonically_increasing_id(), F.lit(None).cast("timestamp_ntz")]
    text = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in FLIGHT_COLUMNS[2:]]
    return raw.select(identity[0].alias("record_id"), identity[1].alias("loaded_at"), *text)


def read_points(spark: SparkSession, path: str, csv: bool = False) -> DataFrame:
    """A table of points: its ``features`` array, or the ``<feature>_Scaled`` columns that the scaling job writes.

    With ``csv`` the points are CSV files with a header and are taken as they
    are: every column but ``record_id`` is a coordinate, in the header's order.
    A value that isn't a finite number fails the job that uses the points.
    """
    if csv:
        table = read_csv_strings(spark, path, multi_line=False)
        key = F.col("record_id").cast("long") if "record_id" in table.columns else F.monotonically_increasing_id()
        values = [F.expr(f"try_cast(`{c.replace('`', '``')}` AS double)") for c in table.columns if c != "record_id"]
        return table.select(key.alias("record_id"), F.array(*values).alias("features"))
    table = spark.read.parquet(path)
    if "features" in table.columns:
        return table
    scaled = [c for c in table.columns if c.endswith("_Scaled")]
    if not scaled:
        raise ValueError(f"{path}: neither a features column nor scaled ones")
    return assemble(table, scaled, keep=[c for c in table.columns if c == "record_id"])


def typed_flights(current: DataFrame) -> DataFrame:
    """Current rows with all features valid, typed: the feature table's rows."""
    pts = valid_points(current, FEATURES, keep=("record_id", "loaded_at", "UniqueCarrier", "Origin", "Dest"))
    return pts.select(
        "record_id", "loaded_at",
        F.upper(F.btrim("UniqueCarrier", F.lit(WHITESPACE))).alias("UniqueCarrier"),
        "Origin", "Dest",
        *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURES)],
    )


@dataclass
class LoadResult:
    features_path: str
    quarantine_path: str


def flight_features_load(spark: SparkSession, deliveries: DataFrame, output: str) -> LoadResult:
    """Load raw deliveries into the typed feature table and its quarantine.

    Per record the latest delivery decides; an invalid current row is
    quarantined (first invalid column, its raw value) and the record has no
    typed row, even if an older version was valid.  Each load writes both
    tables as a new version (``output/features/version=N`` and
    ``output/quarantine/version=N``), which replaces earlier loads for
    readers (``latest_version``) without deleting them.
    """
    current = current_versions(deliveries.select(*FLIGHT_COLUMNS))
    checked = feature_errors(current).persist()
    try:
        version = max(next_version(spark, f"{output}/{table}") for table in ("features", "quarantine"))
        features_path = f"{output}/features/version={version}"
        quarantine_path = f"{output}/quarantine/version={version}"
        (checked.where("n_bad > 0")
         .select("record_id", "loaded_at", "source_file", "bad_column", "bad_value", "n_bad")
         .write.mode("errorifexists").parquet(quarantine_path))
        typed_flights(checked.where("n_bad = 0")).write.mode("errorifexists").parquet(features_path)
    finally:
        checked.unpersist()
    return LoadResult(features_path, quarantine_path)


def merge_current_versions(spark: SparkSession, deliveries: DataFrame, table: str) -> str:
    """Upsert deliveries into the current-version table at ``table``.

    The table is a series of versions ``table/version=N``; the merge reads the
    latest version plus the new deliveries, keeps the latest row per
    record_id and writes version N + 1, so readers never see a half-written
    table and a failed merge leaves the previous version intact.  Returns the
    path of the new version.
    """
    latest = latest_version(spark, table)
    incoming = deliveries.select(*FLIGHT_COLUMNS)
    if latest is not None:
        incoming = incoming.unionByName(spark.read.parquet(f"{table}/version={latest}").select(*FLIGHT_COLUMNS))
    merged = current_versions(incoming).select(*FLIGHT_COLUMNS)
    target = f"{table}/version={next_version(spark, table)}"
    merged.write.mode("errorifexists").parquet(target)
    return target


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """The version numbers of a table's folders ``version=N``, and whether each write finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(table)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [status.getPath() for status in fs.listStatus(folder)]
    return {int(p.getName()[8:]): fs.exists(path(p, "_SUCCESS")) for p in found if p.getName().startswith("version=")}


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest version of a versioned table whose write finished, or None."""
    return max((v for v, finished in _versions(spark, table).items() if finished), default=None)


def next_version(spark: SparkSession, table: str) -> int:
    """The number after all versions, unfinished ones included."""
    return max(_versions(spark, table), default=0) + 1


def read_current_versions(spark: SparkSession, table: str) -> DataFrame:
    latest = latest_version(spark, table)
    if latest is None:
        raise FileNotFoundError(f"no version of {table}")
    return spark.read.parquet(f"{table}/version={latest}")


def prepare_exports_job(spark: SparkSession, exports: DataFrame, output: str, overwrite: bool = False) -> str:
    """Turn raw exports with calendar dates and clock times into the feature table that the other jobs read.

    Writes ``output/features`` (record_id, an empty loaded_at, month and the 13
    features) and ``output/quarantine``: exports with an invalid feature, with
    the first column at fault and its raw value.  Returns the features' path.
    """
    from pyspark import StorageLevel

    checked = check_exports(exports).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = checked.where("n_bad > 0").select("export_id", "file_name", "bad_column", "bad_value", "n_bad")
        bad.write.mode(_mode(overwrite)).parquet(f"{output}/quarantine")
        good = checked.where("n_bad = 0").select(F.col("export_id").alias("record_id"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "month", *FEATURES)
        good.write.mode(_mode(overwrite)).parquet(f"{output}/features")
    finally:
        checked.unpersist()
    return f"{output}/features"


def score_flights_job(spark: SparkSession, model: str, flights: DataFrame, output: str, overwrite: bool = False) -> None:
    """Assign valid current flights to the clusters of a saved model: ``output`` has record_id, cluster and distance."""
    points = valid_points(current_versions(flights.select("record_id", "loaded_at", *FEATURES)), FEATURES)
    ScaledModel.load(spark, model).score(points).write.mode(_mode(overwrite)).parquet(output)


# --------------------------------------------------------------------------
# Scaling
# --------------------------------------------------------------------------

#: How features can be scaled: to [0, 1], to mean 0 and deviation 1, or to deviation 1 alone.
SCALERS = {"minmax": scale_minmax, "zscore": scale_zscore, "unit-std": scale_unit_std}


def feature_scaling_job(spark: SparkSession, flights: DataFrame, output: str, overwrite: bool = False,
                        method: str = "minmax") -> tuple[str, str]:
    """Select the 13 features of valid current records, fit their statistics
    and write ``output/stats`` (feature, n, min, max, mean, std) and
    ``output/scaled`` (record_id, <feature>_Scaled ...), scaled by a method of ``SCALERS``."""
    current = current_versions(flights.select("record_id", "loaded_at", *FEATURES))
    points = valid_points(current, FEATURES).persist()
    try:
        stats = fit_scaler(points, FEATURES)
        stats_path, scaled_path = f"{output}/stats", f"{output}/scaled"
        stats_table(stats, spark).coalesce(1).write.mode(_mode(overwrite)).parquet(stats_path)
        scaled_table(points, stats, method).write.mode(_mode(overwrite)).parquet(scaled_path)
    finally:
        points.unpersist()
    return stats_path, scaled_path


def scaled_table(points: DataFrame, stats: ScalerStats, method: str = "minmax") -> DataFrame:
    scaled = SCALERS[method](points, stats)
    return scaled.select("record_id", *[F.col("features")[i].alias(f"{c}_Scaled") for i, c in enumerate(FEATURES)])


# --------------------------------------------------------------------------
# Clustering
# --------------------------------------------------------------------------

@dataclass
class FitReport:
    k: int
    iterations: int
    converged: bool
    sum_dist: float
    sse: float
    n_points: int
    n_quarantined: int


def flight_kmeans_job(spark: SparkSession, input_path: str, output: str, k: int = 25, tol: float = 1e-3,
                      max_iter: int = 200, seed: int = 42, overwrite: bool = False) -> FitReport:
    """Cluster raw flight CSV exports end to end.

    Reads the CSV with an explicit string schema, keeps the current version
    of every record, quarantines records with an invalid feature
    (``output/quarantine``), min-max scales the rest, draws ``k`` distinct
    random centres, fits until the summed shift is below ``tol`` or
    ``max_iter`` iterations, writes the centres as ``[v1,...,vd]`` lines in
    cluster order (``output/centers``), the scaling statistics
    (``output/stats``) and both as a model for ``score_flights_job``
    (``output/model``), and reports iterations, convergence and cost.
    """
    from pyspark import StorageLevel

    mode = _mode(overwrite)
    flights = read_flight_csv(spark, input_path)
    current = current_versions(flights.select("record_id", "loaded_at", "source_file", *FEATURES))
    # The checked rows feed both the quarantine and the points: merge and parse once.
    checked = feature_errors(current).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (checked.where("n_bad > 0")
         .select("record_id", "loaded_at", "source_file", "bad_column", "bad_value", "n_bad")
         .write.mode(mode).parquet(f"{output}/quarantine"))
        points = valid_points(checked.where("n_bad = 0"), FEATURES)
        stats = fit_scaler(points, FEATURES)
        stats.save(spark, f"{output}/stats", mode)
        scaled = scale_minmax(points, stats)
        px = km.prepare_points(scaled, len(FEATURES), keep=("record_id",), n_points=stats.n[0])
        px.count()
    finally:
        checked.unpersist()
    try:
        cached = px.select("record_id", F.array(*[F.col(f"_x{i}") for i in range(len(FEATURES))]).alias("features"))
        drawn = draw_distinct(cached, [(0, k)], seed, n_points=stats.n[0])
        rows = sorted(drawn.collect(), key=lambda r: r["cluster"])
        runs = [km.Run(0, k, tuple(tuple(r["center"]) for r in rows))]
        result = km.fit(scaled, runs, tol=tol, max_iter=max_iter, prepared=px)
        cost = km.cost_to_updated(px, result, len(FEATURES)).first()
    finally:
        px.unpersist()
    model = km.centroids_df(spark, result)
    write_lines(centroid_lines(model), f"{output}/centers", mode=mode, order_by=["cluster"])
    ScaledModel(stats, km.final_runs(result)[0].centers).save(spark, f"{output}/model", mode)
    n_quarantined = spark.read.parquet(f"{output}/quarantine").count()
    r = result.runs[0]
    report = FitReport(k, r.iterations, r.converged, float(cost["sum_dist"]), float(cost["sse"]), stats.n[0], n_quarantined)
    log.info("k-means: %s", report)
    return report


def multi_run_kmeans_job(spark: SparkSession, seed_file: str, points_path: str, output: str, tol: float = 1e-3,
                         max_iter: int = 100, overwrite: bool = False, width: int | None = None, csv: bool = False) -> km.FitResult:
    """Fit every run of one or more seed files on a table of points (see ``read_points``) and
    write each run's centres as one ``(k,List(List(...), ...))`` line.

    Runs are numbered over all files, in file and line order; ``output/runs``
    has the file of each.  Malformed seed lines are rejected (and written to ``output/malformed``);
    the fit fails when no line is well-formed or widths differ from the points.
    """
    lines = read_numbered_lines(spark, seed_file).withColumnRenamed("value", "line")
    points = read_points(spark, points_path, csv).select("features")
    d = width or len(points.first()["features"])
    runs, files = [], []
    for name in sorted(r["file_name"] for r in lines.select("file_name").distinct().collect()):
        check_seed_file(lines, name, d)
        for run in runs_of_file(lines, name):
            files.append((len(runs), name, run.run_id))
            runs.append(km.Run(len(runs), run.k, run.centers))
    malformed_seed_lines(lines).write.mode(_mode(overwrite)).parquet(f"{output}/malformed")
    spark.createDataFrame(files, "run_id int, file_name string, run_in_file int").write.mode(_mode(overwrite)).parquet(f"{output}/runs")
    result = km.fit(points, runs, tol=tol, max_iter=max_iter)
    write_lines(run_centroid_lines(km.centroids_df(spark, result)), f"{output}/centers", mode=_mode(overwrite),
                order_by=["run_id"])
    return result


def seed_file_build_job(spark: SparkSession, points: DataFrame, ks: list[int], output: str, seed: int = 42,
                        overwrite: bool = False) -> DataFrame:
    """Draw k distinct initial centres from ``points`` for every k of ``ks``
    (run ids by position) and write them as a seed file, one line per run."""
    from centrum.sinks.text import seed_set_lines

    n_points = points.count()
    log.info("seed file: %d points", n_points)
    grid = list(enumerate(ks))
    drawn = draw_distinct(points, grid, seed, n_points=n_points)
    labels = spark.createDataFrame(grid, "run_id int, k int")
    lines = seed_set_lines(drawn.join(labels, "run_id"))
    lines = spark.createDataFrame(lines.collect(), lines.schema)
    write_lines(lines, output, mode=_mode(overwrite), order_by=["run_id"])
    return lines.select("run_id", "k", "line")


def choose_k(spark: SparkSession, points: DataFrame, runs: list[km.Run], output: str | None = None, tol: float = 1e-3,
             max_iter: int = 100, overwrite: bool = False) -> DataFrame:
    """Fit all runs, cost each by distance to its nearest final centre, keep the
    cheapest restart per k label; optionally write ``(k,cost)`` lines per run."""
    from centrum.plans.clustering import best_per_label

    d = len(runs[0].centers[0])
    px = km.pack_points(points, d)
    try:
        result = km.fit(points, runs, tol=tol, max_iter=max_iter, prepared=px)
        costs = {r["run_id"]: r for r in km.run_costs(px, km.final_runs(result), d).collect()}
    finally:
        px.unpersist()
    rows = [(r.run_id, r.k, float(costs[r.run_id]["sum_dist"]), float(costs[r.run_id]["sse"]), r.iterations,
             r.converged) for r in result.runs]
    scored = spark.createDataFrame(rows, "run_id int, k int, sum_dist double, sse double, iterations int, converged boolean")
    if output is not None:
        cost_lines = pair_lines(scored, "k", "sum_dist", keep=("run_id",))
        write_lines(cost_lines, output, mode=_mode(overwrite), order_by=["run_id"])
    return best_per_label(scored).select("k", "run_id", "sum_dist", "sse", "iterations", "converged")


def compare_runs_job(spark: SparkSession, centers: str, points_path: str, output: str, overwrite: bool = False, csv: bool = False) -> DataFrame:
    """Cost fitted runs, read from their centre lines, on a table of points, and keep the cheapest for each k.

    A run costs the summed distance from every point to its nearest centre; ties
    go to the first run.  Writes and returns one row per k and cluster: k,
    cluster, center, n (its nearest points) and sum_dist (the run's cost).
    """
    runs = [km.Run(r["run_id"], r["k"], tuple(map(tuple, r["centers"]))) for r in read_run_centroids(spark, centers).collect()]
    if not runs:
        raise ValueError(f"{centers}: no runs")
    d = len(runs[0].centers[0])
    totals = cluster_partials(km.expand_points(read_points(spark, points_path, csv), d), runs, d).collect()
    cost = {run.run_id: math.fsum(t["sum_dist"] for t in totals if t["run_id"] == run.run_id) for run in runs}
    sizes = {(t["run_id"], t["cluster"]): t["n"] for t in totals}
    best = {}
    for run in sorted(runs, key=lambda r: (cost[r.run_id], r.run_id)):
        best.setdefault(run.k, run)
    rows = [(k, j, list(c), sizes.get((run.run_id, j), 0), cost[run.run_id]) for k, run in best.items() for j, c in enumerate(run.centers)]
    chosen = spark.createDataFrame(rows, "k int, cluster int, center array<double>, n long, sum_dist double")
    chosen.coalesce(1).write.mode(_mode(overwrite)).parquet(output)
    return spark.read.parquet(output)


def select_model(spark: SparkSession, flights_csv: str, ks: list[int], output: str, seed: int = 42) -> DataFrame:
    """From a flight CSV to the cheapest clustering for each k of ``ks`` (a repeated k is a restart).

    Runs the scaling, seeding, fitting and comparing jobs in turn; each reads
    what the one before wrote under ``output``.
    """
    _, scaled = feature_scaling_job(spark, read_flight_csv(spark, flights_csv), f"{output}/scaling")
    seed_file_build_job(spark, read_points(spark, scaled), ks, f"{output}/seeds", seed)
    multi_run_kmeans_job(spark, f"{output}/seeds", scaled, f"{output}/fit")
    return compare_runs_job(spark, f"{output}/fit/centers", scaled, f"{output}/best")


# --------------------------------------------------------------------------
# Word count
# --------------------------------------------------------------------------

def word_count_job(spark: SparkSession, input_path: str, output: str, overwrite: bool = False) -> DataFrame:
    """Count space-separated tokens over text files and write ``(word,count)`` lines."""
    counts = word_count(read_lines(spark, input_path), "value")
    write_lines(pair_lines(counts, "word", "n"), output, mode=_mode(overwrite))
    return counts
