"""Clustering queries over the scaled flight points.

Single-step queries show one Lloyd iteration from the 25 centres of the
single-run seed file; fit queries run whole fits with the multi-run engine
of ``centrum.operators.kmeans``.  Points are cached for the duration of a
fit and released before the function returns; only centres travel to the
driver.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.operators import kmeans as km
from centrum.operators import nearest
from centrum.operators.sampling import bernoulli_sample, draw_distinct
from centrum.plans import inputs
from centrum.schema import FEATURES

D = len(FEATURES)


# --------------------------------------------------------------------------
# One Lloyd step from the single-run seed file
# --------------------------------------------------------------------------

def _start(spark: SparkSession, data_dir: str):
    pts = inputs.scaled_flight_points(spark, data_dir).points
    run = inputs.seed_runs(spark, data_dir, inputs.SINGLE_K25)[0]
    return pts, run


def _centres_table(spark: SparkSession, centers, counts=None) -> DataFrame:
    rows = [(j, [float(v) for v in c], None if counts is None else int(counts[j])) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, n long")


def point_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance from every scaled point to each of the 25 seed centres."""
    pts, run = _start(spark, data_dir)
    px = km.expand_points(pts, D, keep=("record_id",))
    return nearest.all_distances(px, run, D, keep=("record_id",))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the 25 seed centres for every scaled point, ties to the lowest id."""
    pts, run = _start(spark, data_dir)
    px = km.expand_points(pts, D, keep=("record_id",))
    return km.assignment(px, [run], D, keep=("record_id",)).select(
        "record_id", "cluster", F.sqrt("d2").alias("distance"))


def _totals(spark: SparkSession, data_dir: str):
    pts, run = _start(spark, data_dir)
    px = km.expand_points(pts, D, keep=("record_id",))
    return nearest.cluster_partials(px, [run], D), run


def cluster_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and element-wise sum of the points of every non-empty cluster."""
    totals, _ = _totals(spark, data_dir)
    return totals.select("cluster", "n", F.array(*[F.col(f"_s{i}") for i in range(D)]).alias("sums"))


def _means(spark: SparkSession, data_dir: str):
    totals, run = _totals(spark, data_dir)
    old = _centres_table(spark, run.centers).select("cluster", F.col("center").alias("_old"))
    joined = old.join(F.broadcast(totals), "cluster", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    mean = F.array(*[F.col(f"_s{i}") / F.col("n") for i in range(D)])
    center = F.when(n > 0, mean).otherwise(F.col("_old"))
    return joined.select("cluster", n.alias("n"), center.alias("center"), "_old")


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """New centre of each of the 25 clusters: the mean of its points, or its old centre when empty."""
    return _means(spark, data_dir).select("cluster", "n", "center")


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed and largest centre movement of the step, and the number of empty clusters."""
    means = _means(spark, data_dir)
    diffs = F.zip_with("center", "_old", lambda a, b: (a - b) * (a - b))
    move = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))
    return means.select(move.alias("_move"), "n").agg(
        F.sum("_move").alias("shift"),
        F.max("_move").alias("max_move"),
        F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("int").alias("n_empty"),
    )


def ordered_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updated centres in cluster order, with their 0-based position."""
    means = _means(spark, data_dir)
    w = Window.orderBy("cluster")
    return means.select((F.row_number().over(w) - 1).cast("int").alias("position"), "cluster", "center")


def _assignment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, run = _start(spark, data_dir)
    px = km.prepare_points(pts, D, keep=("record_id",))
    try:
        step = km.lloyd_step(px, [run], D)
        new_centers = step[run.run_id][0]
    finally:
        px.unpersist()
    px = km.expand_points(pts, D, keep=("record_id",))
    fitted = km.FitResult([km.RunResult(run.run_id, run.k, new_centers, [], 1, False,
                                        previous_centers=[list(c) for c in run.centers])])
    joined = km.updated_distances(px, fitted, D, keep=("record_id",))
    return joined.select("record_id", "cluster", F.sqrt("d2").alias("distance"), F.col("d2").alias("_d2"))


def assignment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assigned point with the distance to its own cluster's updated centre."""
    return _assignment_join(spark, data_dir).drop("_d2")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, summed distance and summed squared distance to the updated centres."""
    return _assignment_join(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("distance").alias("sum_dist"),
        F.sum("_d2").alias("sse"),
    )


# --------------------------------------------------------------------------
# Whole fits
# --------------------------------------------------------------------------

class PreparedPoints:
    """Scaled flight points, cached for the passes of one query in the form that it asks for.

    ``raw`` and ``points`` read a stored table, so results may use them after the cache is released.
    """

    def __init__(self, spark: SparkSession, data_dir: str, keep=("record_id",)):
        scaled = inputs.scaled_flight_points(spark, data_dir, keep)
        self.raw, self.points, self.stats = scaled.raw, scaled.points, scaled.stats
        self.keep, self.cached = keep, []

    @cached_property
    def x(self) -> DataFrame:
        """Each point with its keys and coordinates in columns."""
        self.cached.append(km.prepare_points(self.points, D, keep=self.keep, n_points=self.stats.n[0]))
        return self.cached[-1]

    @cached_property
    def packed(self) -> DataFrame:
        """The coordinates alone, as fits and costs read them."""
        self.cached.append(km.pack_points(self.points, D, n_points=self.stats.n[0]))
        return self.cached[-1]

    def draw(self, grid: list[tuple[int, int]], seed: int) -> DataFrame:
        """Initial centres for each (run id, k)."""
        return draw_distinct(self.points.select("record_id", "features"), grid, seed, n_points=self.stats.n[0])

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        for table in self.cached:
            table.unpersist()


def fit_seed_file(spark: SparkSession, data_dir: str, file_name: str, max_iter: int, prepared: PreparedPoints,
                  dims: int | None = None, **kwargs) -> km.FitResult:
    runs = inputs.seed_runs(spark, data_dir, file_name)
    return km.fit(prepared.points, runs, tol=inputs.TOL, max_iter=max_iter, dims=dims,
                  prepared=prepared.packed, **kwargs)


def _model_rows(spark: SparkSession, result: km.FitResult) -> DataFrame:
    return km.centroids_df(spark, result).select("cluster", "center", "n")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k = 25 model fitted from the single-run seed file: cluster, center, n."""
    with PreparedPoints(spark, data_dir) as pp:
        result = fit_seed_file(spark, data_dir, inputs.SINGLE_K25, inputs.MAX_ITER_SINGLE, pp)
        return _model_rows(spark, result)


def kmeans_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the k = 25 fit ended: iterations, convergence, and its cost against the updated centres."""
    with PreparedPoints(spark, data_dir) as pp:
        result = fit_seed_file(spark, data_dir, inputs.SINGLE_K25, inputs.MAX_ITER_SINGLE, pp)
        cost = km.cost_to_updated(km.expand_points(pp.points, D), result, D).collect()[0]
    r = result.runs[0]
    row = (r.k, r.iterations, r.converged, float(cost["sum_dist"]), float(cost["sse"]))
    return spark.createDataFrame([row], "k int, iterations int, converged boolean, sum_dist double, sse double")


def kmeans_restart(spark: SparkSession, data_dir: str, stop_after: int = 3, state_path: str | None = None) -> DataFrame:
    """The k = 25 fit, stopped after ``stop_after`` iterations and resumed from its saved state."""
    from centrum.session import work_path

    state = state_path or work_path(spark, "kmeans-state")
    with PreparedPoints(spark, data_dir) as pp:
        fit_seed_file(spark, data_dir, inputs.SINGLE_K25, inputs.MAX_ITER_SINGLE, pp,
                      state_path=state, stop_after=stop_after)
        result = fit_seed_file(spark, data_dir, inputs.SINGLE_K25, inputs.MAX_ITER_SINGLE, pp, state_path=state)
        return _model_rows(spark, result)


def _fitted_model(spark: SparkSession, data_dir: str, pp: PreparedPoints) -> km.Run:
    result = fit_seed_file(spark, data_dir, inputs.SINGLE_K25, inputs.MAX_ITER_SINGLE, pp)
    return km.final_runs(result)[0]


def _predict(spark: SparkSession, data_dir: str, keep=("record_id",)):
    """Fit the k = 25 model and assign every point to its nearest final centre.

    Returns the lazy assignment (``keep`` columns, cluster, d2), the model and
    the scaling statistics.
    """
    with PreparedPoints(spark, data_dir, keep=keep) as pp:
        model = _fitted_model(spark, data_dir, pp)
        stats = pp.stats
        points = pp.points
    px = km.expand_points(points, D, keep=keep)
    return km.assignment(px, [model], D, keep=keep), model, stats


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scaled point assigned to the nearest centre of the fitted k = 25 model."""
    assigned, _, _ = _predict(spark, data_dir)
    return assigned.select("record_id", "cluster", F.sqrt("d2").alias("distance"))


def _multi(spark: SparkSession, data_dir: str, file_name: str, dims: int | None = None):
    with PreparedPoints(spark, data_dir) as pp:
        result = fit_seed_file(spark, data_dir, file_name, inputs.MAX_ITER_MULTI, pp, dims=dims)
        return result


def kmeans_multi_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of the k = 2..20 seed file fitted on the same points, each stopping on its own."""
    return km.centroids_df(spark, _multi(spark, data_dir, inputs.RANGE_K2_20))


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed centre shift of every run and iteration of the k = 2..20 multi-run fit."""
    return km.trace_df(spark, _multi(spark, data_dir, inputs.RANGE_K2_20))


def kmeans_legacy_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k = 2..7 multi-run fit with distances over the first 12 features only, means over all 13."""
    return km.centroids_df(spark, _multi(spark, data_dir, inputs.GRID_K2_7, dims=D - 1))


def _scored(spark: SparkSession, data_dir: str, file_name: str):
    with PreparedPoints(spark, data_dir) as pp:
        result = fit_seed_file(spark, data_dir, file_name, inputs.MAX_ITER_MULTI, pp)
        costs = km.run_costs(pp.packed, km.final_runs(result), D).collect()
    by_id = {r["run_id"]: r for r in costs}
    rows = []
    for r in result.runs:
        c = by_id[r.run_id]
        rows.append((r.run_id, r.k, float(c["sum_dist"]), float(c["sse"]), int(c["n"]), r.iterations, r.converged))
    schema = "run_id int, k int, sum_dist double, sse double, n long, iterations int, converged boolean"
    return spark.createDataFrame(rows, schema), result


def run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every run of the k = 2..20 fit: distances to the nearest final centre."""
    scored, _ = _scored(spark, data_dir, inputs.RANGE_K2_20)
    return scored.select("run_id", "k", "sum_dist", "sse", "n")


def best_per_label(scored: DataFrame) -> DataFrame:
    """Cheapest run per k label (ties to the lower run_id) and the number of runs with that label."""
    w = Window.partitionBy("k").orderBy("sum_dist", "run_id")
    n_runs = F.count(F.lit(1)).over(Window.partitionBy("k")).cast("int")
    return scored.select("*", F.row_number().over(w).alias("_r"), n_runs.alias("n_runs")).where("_r = 1").drop("_r")


def best_run_per_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-against-k curve of the two-centre seed file: the cheapest restart of each label."""
    scored, _ = _scored(spark, data_dir, inputs.TWO_CENTRES)
    return best_per_label(scored).select("k", "run_id", "sum_dist", "sse", "n_runs")


def choose_k_automatically(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cluster count picked from the cost-against-k curve by the elbow rule: k, run_id, sum_dist.

    The curve is the cheapest restart per k of the k = 2..7 grid.
    """
    scored, _ = _scored(spark, data_dir, inputs.GRID_K2_7)
    best = {r["k"]: r for r in best_per_label(scored).collect()}
    k = elbow([(k, r["sum_dist"]) for k, r in best.items()])
    return spark.createDataFrame([(k, best[k]["run_id"], best[k]["sum_dist"])], "k int, run_id int, sum_dist double")


def elbow(curve: list[tuple[int, float]]) -> int:
    """The k whose cost lies farthest below the line from the smallest k to the largest.

    Ties go to the smaller k, which is also the answer if no cost lies below the line.
    """
    curve = sorted(curve)
    (k0, c0), (k1, c1) = curve[0], curve[-1]
    # Times the width of the curve, so that nothing is divided.
    below = lambda k, cost: c0 * (k1 - k) + c1 * (k - k0) - cost * (k1 - k0)
    inner = [(-below(k, cost), k) for k, cost in curve[1:-1]]
    gap, k = min(inner, default=(0, k0))
    return k if gap < 0 else k0


# --------------------------------------------------------------------------
# Reports on the fitted k = 25 model
# --------------------------------------------------------------------------

def cluster_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the fitted model: size, summed and squared distances, largest distance."""
    assigned, model, _ = _predict(spark, data_dir)
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.sqrt("d2")).alias("sum_dist"),
        F.sum("d2").alias("sse"),
        F.sqrt(F.max("d2")).alias("max_dist"),
    )
    ids = spark.range(model.m).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(per, "cluster", "left").select(
        "cluster",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("sum_dist", F.lit(0.0)).alias("sum_dist"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "max_dist",
    )


def cluster_outliers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` points farthest from their centre in the fitted model (ties by record_id)."""
    assigned, _, _ = _predict(spark, data_dir)
    top = assigned.select("record_id", "cluster", F.sqrt("d2").alias("distance")).orderBy(
        F.col("distance").desc(), F.col("record_id").asc()).limit(n)
    w = Window.orderBy(F.col("distance").desc(), F.col("record_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "record_id", "cluster", "distance")


def cluster_origin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport and cluster: flights and their share of the origin's flights.

    Counts are aggregated first (origins x clusters rows), so the share's
    window runs over that small table, never over the flights.
    """
    assigned, _, _ = _predict(spark, data_dir, keep=("record_id", "Origin"))
    counts = assigned.groupBy("Origin", "cluster").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("Origin"))
    return counts.select("Origin", "cluster", "n", (F.col("n") / total).alias("share"))


def cluster_carrier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each carrier's flights spread over the clusters of the fitted model.

    Carrier codes are trimmed and upper-cased first (``nv01 `` and ``NV01``
    are one carrier).  Counts are aggregated before the share's window, which
    then runs over carriers x clusters rows; the largest carrier's flights
    collapse in the map-side partial aggregate.
    """
    from centrum.functions.numbers import WHITESPACE

    assigned, _, _ = _predict(spark, data_dir, keep=("record_id", "UniqueCarrier"))
    carrier = F.upper(F.btrim("UniqueCarrier", F.lit(WHITESPACE))).alias("carrier")
    counts = assigned.select(carrier, "cluster").groupBy("carrier", "cluster").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("carrier"))
    return counts.select("carrier", "cluster", "n", (F.col("n") / total).alias("share"))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the fitted model: size, mean raw features and the scaled centre.

    The raw vector rides along with each point through the assignment, so no
    join of points is needed.
    """
    from centrum.operators.scaling import scale_minmax

    with PreparedPoints(spark, data_dir) as pp:
        model = _fitted_model(spark, data_dir, pp)
    both = scale_minmax(pp.raw.withColumn("raw", F.col("features")), pp.stats)
    px = km.expand_points(both, D, keep=("raw",))
    assigned = km.assignment(px, [model], D, keep=("raw",))
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("raw")[i]) for i in range(D)]).alias("raw_center"),
    )
    centres = _centres_table(spark, model.centers).select("cluster", F.col("center").alias("scaled_center"))
    return centres.join(F.broadcast(per), "cluster", "left").select(
        "cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "raw_center", "scaled_center")


# --------------------------------------------------------------------------
# Sampling and random seeding
# --------------------------------------------------------------------------

def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Bernoulli sample of the scaled points at ``fraction``, reproducible from ``seed``."""
    pts = inputs.scaled_flight_points(spark, data_dir).points
    return bernoulli_sample(pts, fraction, seed, key="record_id")


def seed_centroids(spark: SparkSession, data_dir: str, k: int = 25, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """``k`` scaled points with pairwise different vectors, drawn uniformly: cluster, record_id, center."""
    scaled = inputs.scaled_flight_points(spark, data_dir)
    drawn = draw_distinct(scaled.points, [(0, k)], seed, n_points=scaled.stats.n[0])
    return drawn.select("cluster", "record_id", "center")


def seed_sets(spark: SparkSession, data_dir: str, grid_file: str = inputs.K_LIST, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """An independent draw of k initial centres for every run of a cluster-count list."""
    scaled = inputs.scaled_flight_points(spark, data_dir)
    grid = inputs.grid_of(spark, data_dir, grid_file)
    drawn = draw_distinct(scaled.points, [(r, k) for r, k, _ in grid], seed, n_points=scaled.stats.n[0])
    ks = spark.createDataFrame([(r, k) for r, k, _ in grid], "run_id int, k int")
    return drawn.join(ks, "run_id").select("run_id", "k", "cluster", "record_id", "center")


def runs_from_draw(drawn: DataFrame, labels: dict[int, int]) -> list[km.Run]:
    """Collect drawn centres (runs x k rows) into runs."""
    per: dict[int, dict[int, list[float]]] = {}
    for r in drawn.select("run_id", "cluster", "center").collect():
        per.setdefault(r["run_id"], {})[r["cluster"]] = list(r["center"])
    return [km.Run(rid, labels[rid], tuple(tuple(per[rid][j]) for j in sorted(per[rid]))) for rid in sorted(per)]


def random_restart_grid(spark: SparkSession, data_dir: str, grid_file: str = inputs.K_LIST,
                        seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Random initial centres for every run of a k list with restarts; fit all; cost and iterations per run."""
    grid = inputs.grid_of(spark, data_dir, grid_file)
    with PreparedPoints(spark, data_dir) as pp:
        drawn = pp.draw([(r, k) for r, k, _ in grid], seed)
        runs = runs_from_draw(drawn, {r: k for r, k, _ in grid})
        result = km.fit(pp.points, runs, tol=inputs.TOL, max_iter=inputs.MAX_ITER_MULTI, prepared=pp.packed)
        costs = {r["run_id"]: r for r in km.run_costs(pp.packed, km.final_runs(result), D).collect()}
    restart = {r: s for r, _, s in grid}
    rows = [(r.run_id, r.k, restart[r.run_id], r.iterations, r.converged, float(costs[r.run_id]["sum_dist"]))
            for r in result.runs]
    return spark.createDataFrame(rows, "run_id int, k int, restart int, iterations int, converged boolean, sum_dist double")


def flight_kmeans(spark: SparkSession, data_dir: str, k: int = 25, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Flights clustered end to end from ``k`` random initial centres: cluster, center, n."""
    with PreparedPoints(spark, data_dir) as pp:
        runs = runs_from_draw(pp.draw([(0, k)], seed), {0: k})
        result = km.fit(pp.points, runs, tol=inputs.TOL, max_iter=inputs.MAX_ITER_SINGLE, prepared=pp.packed)
        return _model_rows(spark, result)


def cluster_drift(spark: SparkSession, data_dir: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """How far each centre moves between the points loaded before ``since`` and those loaded later.

    The second model starts from the centres of the first, so that cluster ids
    correspond; both share one scale.
    """
    with PreparedPoints(spark, data_dir, keep=("record_id", "loaded_at")) as pp:
        later = F.col("loaded_at") >= F.to_timestamp_ntz(F.lit(since))
        runs = inputs.seed_runs(spark, data_dir, inputs.SINGLE_K25)
        models = []
        for part in (pp.x.where(~later), pp.x.where(later)):
            fitted = km.fit(pp.points, runs, tol=inputs.TOL, max_iter=inputs.MAX_ITER_SINGLE, prepared=part)
            models.append(fitted.runs[0])
            runs = km.final_runs(fitted)
    old, new = models
    rows = [(j, a, b, int(n), int(m), math.dist(a, b)) for j, (a, b, n, m) in enumerate(zip(old.centers, new.centers, old.counts, new.counts))]
    return spark.createDataFrame(rows, "cluster int, old_center array<double>, new_center array<double>, n_old long, n_new long, drift double")


def embedding_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Embeddings usable as points: non-null, finite, of the most common length (ties to the longer)."""
    from centrum.sources.tables import read_table

    emb = read_table(spark, data_dir, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    finite = F.forall(vec, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    ok = emb.where(F.col("embedding").isNotNull() & finite).select("vec_id", vec.alias("features"))
    lengths = ok.groupBy(F.size("features").alias("len")).count().orderBy(F.col("count").desc(), F.col("len").desc()).first()
    if lengths is None:
        raise ValueError("no usable embedding")
    return ok.where(F.size("features") == lengths["len"]), int(lengths["len"])


def embedding_kmeans(spark: SparkSession, data_dir: str, k: int = 10, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """The embedding vectors clustered into ``k`` groups from random initial centres."""
    pts, d = embedding_points(spark, data_dir)
    px = km.prepare_points(pts, d, keep=("vec_id",))
    try:
        drawn = draw_distinct(km.vectors(px, d, ("vec_id",)), [(0, k)], seed, id_col="vec_id")
        runs = runs_from_draw(drawn, {0: k})
        result = km.fit(pts, runs, tol=inputs.TOL, max_iter=inputs.MAX_ITER_MULTI, prepared=px)
    finally:
        px.unpersist()
    return _model_rows(spark, result)


LINEITEM_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_kmeans(spark: SparkSession, data_dir: str, k: int = 25, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Line items clustered on min-max scaled quantity, price, discount and tax (every row a point)."""
    from centrum.operators.scaling import fit_scaler, scale_minmax
    from centrum.sources.tables import read_table

    li = read_table(spark, data_dir, "lineitem")
    cols = [F.col(c).cast("double") for c in LINEITEM_FEATURES]
    ok = None
    for c in cols:
        cond = c.isNotNull() & (F.abs(c) < F.lit(float("inf")))
        ok = cond if ok is None else ok & cond
    # Line items have no unique key; a row's position within its file split is
    # enough to name the representative of a drawn vector.
    raw = li.where(ok).select(F.monotonically_increasing_id().alias("row_id"), F.array(*cols).alias("features"))
    stats = fit_scaler(raw, LINEITEM_FEATURES)
    pts = scale_minmax(raw, stats)
    d = len(LINEITEM_FEATURES)
    px = km.prepare_points(pts, d, keep=("row_id",), n_points=stats.n[0])
    try:
        drawn = draw_distinct(km.vectors(px, d, ("row_id",)), [(0, k)], seed, id_col="row_id", n_points=stats.n[0])
        runs = runs_from_draw(drawn, {0: k})
        result = km.fit(pts, runs, tol=inputs.TOL, max_iter=inputs.MAX_ITER_SINGLE, prepared=px)
    finally:
        px.unpersist()
    return _model_rows(spark, result)


def point_file_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-value point files clustered from the 14-dimensional seed sets, every run on its own."""
    from centrum.sources.points import parse_point_lines
    from centrum.sources.tables import read_table

    pts = parse_point_lines(read_table(spark, data_dir, "point_lines"), width=14)
    runs = inputs.seed_runs(spark, data_dir, inputs.POINTS14, width=14)
    px = km.prepare_points(pts, 14, keep=("point_id",))
    try:
        result = km.fit(pts, runs, tol=inputs.TOL, max_iter=inputs.MAX_ITER_MULTI, prepared=px)
    finally:
        px.unpersist()
    return km.centroids_df(spark, result)


def approx_run_cost(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Each run's cost (k = 2..20 fit) estimated from a ``fraction`` Bernoulli sample of the points.

    The sample sums are scaled by 1 / fraction; ``n_sample`` says how many
    points the estimate rests on.
    """
    with PreparedPoints(spark, data_dir) as pp:
        result = fit_seed_file(spark, data_dir, inputs.RANGE_K2_20, inputs.MAX_ITER_MULTI, pp)
        sample = bernoulli_sample(km.expand_points(pp.points, D, keep=("record_id",)), fraction, seed, key="record_id")
        costs = km.run_costs(sample, km.final_runs(result), D).collect()
    by_id = {r["run_id"]: r for r in costs}
    rows = []
    for r in result.runs:
        c = by_id.get(r.run_id)
        n = int(c["n"]) if c else 0
        rows.append((r.run_id, r.k, n, float(c["sum_dist"]) / fraction if c else 0.0,
                     float(c["sse"]) / fraction if c else 0.0))
    return spark.createDataFrame(rows, "run_id int, k int, n_sample long, sum_dist_est double, sse_est double")


def kmeans_yardstick(spark: SparkSession, data_dir: str, k: int = 25, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Spark ML's own k-means (k-means||, k = 25) on the same scaled points, as a yardstick:
    cluster, center, n and the training cost."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pts = inputs.scaled_flight_points(spark, data_dir).points
    data = pts.select(array_to_vector("features").alias("features")).repartition(
        max(1, spark.sparkContext.defaultParallelism)).cache()
    try:
        model = KMeans(k=k, seed=seed, tol=inputs.TOL, maxIter=inputs.MAX_ITER_SINGLE).fit(data)
        sizes = model.summary.clusterSizes
        cost = float(model.summary.trainingCost)
        centers = [[float(v) for v in c] for c in model.clusterCenters()]
    finally:
        data.unpersist()
    rows = [(j, centers[j], int(sizes[j]), cost) for j in range(len(centers))]
    return spark.createDataFrame(rows, "cluster int, center array<double>, n long, training_cost double")


def seed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed file: lines, well-formed runs, malformed lines, centres, widths and label mismatches."""
    from centrum.sources.seeds import seed_file_report

    return seed_file_report(inputs.seed_lines(spark, data_dir))


def seed_sets_read(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Every well-formed seed line as one row per centre: file_name, line_no, run_id, k, cluster, center.

    Malformed lines are reported as a table of file_name, line_no and reason at
    ``report``, a fresh folder in the work folder by default.
    """
    from centrum.session import work_path
    from centrum.sources.seeds import malformed_seed_lines, seed_centres

    lines = inputs.seed_lines(spark, data_dir)
    malformed_seed_lines(lines).write.parquet(report or work_path(spark, "malformed-seed-lines"))
    return seed_centres(lines)


# --------------------------------------------------------------------------
# Fits that write their results
# --------------------------------------------------------------------------

def _multi_run_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    with PreparedPoints(spark, data_dir) as pp:
        result = fit_seed_file(spark, data_dir, inputs.GRID_K2_7, inputs.MAX_ITER_MULTI, pp)
    return km.centroids_df(spark, result)


def multi_run_kmeans(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every run of the k = 2..7 seed file fitted on the scaled points; each run's
    centres written as one ``(k,List(List(...), ...))`` line."""
    from centrum.session import work_path
    from centrum.sinks.text import run_centroid_lines, write_lines

    model = _multi_run_centroids(spark, data_dir)
    write_lines(run_centroid_lines(model), output or work_path(spark, "multi-run-centres"), order_by=["run_id"])
    return model


def run_centroids_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The centres of every run of the multi-run fit as ``(k,List(List(v1, ...), ...))`` lines, written as text."""
    from centrum.session import work_path
    from centrum.sinks.text import run_centroid_lines, write_lines

    lines = run_centroid_lines(_multi_run_centroids(spark, data_dir))
    path = output or work_path(spark, "run-centres")
    write_lines(lines, path, order_by=["run_id"])
    return lines


def centroids_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The fitted k = 25 model's centres as ``[v1,...,vd]`` lines, written in cluster order."""
    from centrum.session import work_path
    from centrum.sinks.text import centroid_lines, write_lines

    lines = centroid_lines(kmeans_fit(spark, data_dir))
    write_lines(lines, output or work_path(spark, "centres"), order_by=["cluster"])
    return lines


def choose_k_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit every run of the k = 2..7 seed file, cost each run against its nearest
    final centres, keep the cheapest restart per k and write ``(k,cost)`` lines."""
    from centrum.plans.jobs import choose_k
    from centrum.session import work_path

    pts = inputs.scaled_flight_points(spark, data_dir).points
    runs = inputs.seed_runs(spark, data_dir, inputs.GRID_K2_7)
    return choose_k(spark, pts, runs, output or work_path(spark, "run-costs"), tol=inputs.TOL,
                    max_iter=inputs.MAX_ITER_MULTI)


def seed_file_build(spark: SparkSession, data_dir: str, output: str | None = None, seed: int = inputs.DEFAULT_SEED) -> DataFrame:
    """Draw k distinct initial centres for every k of the 2..20 list and write them as a seed file."""
    from centrum.plans.jobs import seed_file_build_job
    from centrum.session import work_path

    pts = inputs.scaled_flight_points(spark, data_dir).points
    ks = [k for _, k, _ in inputs.grid_of(spark, data_dir, inputs.K_RANGE)]
    return seed_file_build_job(spark, pts, ks, output or work_path(spark, "seed-file"), seed=seed)


def seed_sets_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parsed seed sets written back as ``label@x,..~x,..`` lines: one text file per
    seed file, lines in run order."""
    from centrum.session import work_path
    from centrum.sinks.text import seed_set_lines

    lines = seed_set_lines(seed_sets_read(spark, data_dir), group=["file_name"]).select("file_name", "run_id", "line")
    path = output or work_path(spark, "seed-sets")
    # One task per seed file (files are small), sorted by run so each file's
    # lines come out in order.
    (lines.repartition("file_name").sortWithinPartitions("file_name", "run_id")
     .select("line", F.regexp_replace("file_name", "[^A-Za-z0-9_.-]", "_").alias("file"))
     .write.partitionBy("file").text(path))
    return lines


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names)
# --------------------------------------------------------------------------

from centrum.plans import sqltext as _q

_WS = _q.WS
_NUM = _q.NUMBER

_SEED_PARSE = f"""parsed AS (
  SELECT file_name, line_no, t,
         CASE WHEN regexp_full_match(t, '[0-9]+@.*') THEN TRY_CAST(split_part(t, '@', 1) AS BIGINT) END AS label,
         string_split(substr(t, strpos(t, '@') + 1), '~') AS cs
  FROM (SELECT file_name, line_no, trim(line, {_WS}) AS t FROM seed_lines)
), checked AS (
  SELECT *, (label IS NOT NULL AND label BETWEEN 1 AND 2147483647
             AND substr(t, strpos(t, '@') + 1) <> ''
             AND list_bool_and(list_transform(cs, lambda c: list_bool_and(list_transform(string_split(c, ','),
                   lambda v: regexp_full_match(trim(v, {_WS}), '{_NUM}') AND isfinite(TRY_CAST(trim(v, {_WS}) AS DOUBLE))))))
             AND len(list_distinct(list_transform(cs, lambda c: len(string_split(c, ','))))) = 1) AS ok
  FROM parsed
)"""

SEED_SETS_READ_SQL = f"""WITH {_SEED_PARSE}, runs AS (
  SELECT file_name, line_no, label, cs,
         (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::INTEGER AS run_id
  FROM checked WHERE ok
)
SELECT file_name, line_no, run_id, label::INTEGER AS k, unnest(range(0, len(cs)))::INTEGER AS cluster,
       unnest(list_transform(cs, lambda c: list_transform(string_split(c, ','), lambda v: CAST(trim(v, {_WS}) AS DOUBLE)))) AS center
FROM runs"""

SEED_FILE_CHECK_SQL = f"""WITH {_SEED_PARSE}
SELECT file_name, count(*)::INTEGER AS n_lines, count(*) FILTER (WHERE ok)::INTEGER AS n_runs,
       count(*) FILTER (WHERE NOT ok)::INTEGER AS n_malformed,
       coalesce(sum(len(cs)) FILTER (WHERE ok), 0)::INTEGER AS n_centres,
       coalesce(list_sort(list_distinct(list(len(string_split(cs[1], ','))) FILTER (WHERE ok))), [])::INTEGER[] AS widths,
       count(*) FILTER (WHERE ok AND label <> len(cs))::INTEGER AS n_label_mismatch
FROM checked GROUP BY file_name"""

_STEP = f"""WITH {_q.CURRENT}, {_q.POINTS}, {_q.SCALED}, {_q.seed_centres(inputs.SINGLE_K25)},
dist AS (
  SELECT s.record_id, s.features, c.cluster, c.center, {_q.sqdist('s.features', 'c.center')} AS d2
  FROM scaled s, centres c
), assigned AS (
  SELECT record_id, features, cluster, d2 FROM dist
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY d2, cluster) = 1
), sums AS (
  SELECT cluster, count(*) AS n, [{", ".join(f"sum(features[{i}])" for i in range(1, D + 1))}] AS sums
  FROM assigned GROUP BY cluster
), means AS (
  SELECT c.cluster, coalesce(s.n, 0) AS n, c.center AS old,
         CASE WHEN s.n > 0 THEN [{", ".join(f"s.sums[{i}] / s.n" for i in range(1, D + 1))}] ELSE c.center END AS center
  FROM centres c LEFT JOIN sums s USING (cluster)
)"""

POINT_CENTROID_DISTANCES_SQL = f"{_STEP} SELECT record_id, cluster, sqrt(d2) AS distance FROM dist"

ASSIGN_CLUSTERS_SQL = f"{_STEP} SELECT record_id, cluster, sqrt(d2) AS distance FROM assigned"

CLUSTER_SUMS_SQL = f"{_STEP} SELECT cluster, n, sums FROM sums"

CLUSTER_MEANS_SQL = f"{_STEP} SELECT cluster, n, center FROM means"

CENTROID_SHIFT_SQL = f"""{_STEP}, moves AS (SELECT n, sqrt({_q.sqdist('center', 'old')}) AS move FROM means)
SELECT sum(move) AS shift, max(move) AS max_move, count(*) FILTER (WHERE n = 0)::INTEGER AS n_empty FROM moves"""

ORDERED_CENTROIDS_SQL = f"""{_STEP}
SELECT (row_number() OVER (ORDER BY cluster) - 1)::INTEGER AS position, cluster, center FROM means"""

ASSIGNMENT_JOIN_SQL = f"""{_STEP}
SELECT a.record_id, a.cluster, sqrt({_q.sqdist('a.features', 'm.center')}) AS distance
FROM assigned a JOIN means m USING (cluster)"""

CLUSTERING_COST_SQL = f"""{_STEP}, j AS (
  SELECT {_q.sqdist('a.features', 'm.center')} AS d2 FROM assigned a JOIN means m USING (cluster)
)
SELECT count(*) AS n, sum(sqrt(d2)) AS sum_dist, sum(d2) AS sse FROM j"""
