"""Lloyd's k-means for one or many runs, sharing every pass over the points.

Design
------
* Points are packed once into matrices, spread over the cluster's task slots
  and persisted; all passes read these.  They never leave the executors.
  Only steps that need each point's key keep them as scalar columns
  ``_x0 .. _x{d-1}`` instead.
* A *run* is one set of initial centres (a cluster-count label ``k`` and
  ``m`` centres).  Each iteration handles every active run in a single scan:
  each task compares its points with the centres of all active runs
  (``centrum.operators.nearest``) and emits per-(run, cluster) counts and
  coordinate sums.  These are added in the order of the partitions, so a fit
  can be repeated to the last bit.  Only runs x k rows leave a task, so a hot
  cluster never lands on one reducer.
* The nearest centre is the smallest squared distance; equal distances go to
  the lowest cluster id.
* The driver keeps only centres: it forms the means (an empty cluster keeps
  its centre), adds up the centre movements and drops runs that converged
  from the next pass.  Each pass reads the persisted points, so lineage never
  grows with the iteration count; a lost executor's partitions are rebuilt
  from the deterministic point pipeline.
* With ``state_path`` the fit saves centres, iteration number and trace after
  every iteration and resumes from the last complete save.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from centrum.operators import nearest
from centrum.operators.nearest import xcol
from centrum.session import default_parallelism, read_if_exists

@dataclass(frozen=True)
class Run:
    """One k-means run: an id, its cluster-count label and its current centres."""

    run_id: int
    k: int
    centers: tuple[tuple[float, ...], ...]

    @property
    def m(self) -> int:
        return len(self.centers)


@dataclass
class RunResult:
    run_id: int
    k: int
    centers: list[list[float]]
    counts: list[int]
    iterations: int
    converged: bool
    trace: list[tuple[int, float, bool]] = field(default_factory=list)
    previous_centers: list[list[float]] | None = None


@dataclass
class FitResult:
    runs: list[RunResult]

    def by_id(self) -> dict[int, RunResult]:
        return {r.run_id: r for r in self.runs}


CENTROID_SCHEMA = StructType([
    StructField("run_id", IntegerType()),
    StructField("k", IntegerType()),
    StructField("cluster", IntegerType()),
    StructField("center", ArrayType(DoubleType())),
    StructField("n", LongType()),
])

TRACE_SCHEMA = StructType([
    StructField("run_id", IntegerType()),
    StructField("iteration", IntegerType()),
    StructField("shift", DoubleType()),
    StructField("converged", BooleanType()),
])

SUMMARY_SCHEMA = StructType([
    StructField("run_id", IntegerType()),
    StructField("k", IntegerType()),
    StructField("iterations", IntegerType()),
    StructField("converged", BooleanType()),
])


# --------------------------------------------------------------------------
# Point preparation
# --------------------------------------------------------------------------

def expand_points(points: DataFrame, d: int, col: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the vector as scalar columns ``_x0 .. _x{d-1}``.

    A vector that is null, has another width or holds a value that isn't a
    finite number fails the job: it would be cut, or spoil a centre.
    """
    vector = F.col(col)
    valid = (F.size(vector) == d) & F.forall(vector, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    wrong = F.raise_error(F.concat(F.lit(f"every point must have {d} finite values: "), F.coalesce(vector.cast("string"), F.lit("null"))))
    return points.where(F.when(F.coalesce(valid, F.lit(False)), F.lit(True)).otherwise(wrong.cast("boolean"))).select(*keep, *[F.col(col)[i].alias(xcol(i)) for i in range(d)])


# Points per cached partition: each pass costs a fixed overhead per task, so
# small tables use few tasks and larger ones fill every task slot.  Beyond that
# partitions grow in number, not in size, so that one always fits a task's memory.
POINTS_PER_TASK = 5_000
MAX_POINTS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, n_points: int) -> int:
    wanted = min(default_parallelism(spark), math.ceil(n_points / POINTS_PER_TASK))
    return max(1, wanted, math.ceil(n_points / MAX_POINTS_PER_TASK))


def prepare_points(points: DataFrame, d: int, col: str = "features", keep: Sequence[str] = (),
                   partitions: int | None = None, n_points: int | None = None) -> DataFrame:
    """Expanded points spread evenly over ``partitions`` tasks and persisted for many passes.

    Without ``partitions`` the count of points (given, or counted here)
    decides (``partitions_for``).
    """
    spark = points.sparkSession
    if partitions is None:
        partitions = partitions_for(spark, points.count() if n_points is None else n_points)
    expanded = expand_points(points, d, col, keep).repartition(partitions)
    return expanded.persist(StorageLevel.MEMORY_AND_DISK)


def pack_points(points: DataFrame, d: int, col: str = "features", partitions: int | None = None, n_points: int | None = None) -> DataFrame:
    """The points alone, packed into matrices that are spread over ``partitions`` tasks and persisted.

    For fits, costs and comparisons of runs, which need no keys.  Whole
    matrices move between tasks, not points, and no other copy is kept.
    """
    if partitions is None:
        partitions = partitions_for(points.sparkSession, points.count() if n_points is None else n_points)
    return nearest.packed_points(expand_points(points, d, col), d).repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)


def vectors(points_x: DataFrame, d: int, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns and ``features``: prepared points back in vector form."""
    return points_x.select(*keep, F.array(*[F.col(xcol(i)) for i in range(d)]).alias("features"))


# --------------------------------------------------------------------------
# Passes
# --------------------------------------------------------------------------

def assignment(points_x: DataFrame, runs: Sequence[Run], d: int, keep: Sequence[str] = (),
               dims: int | None = None) -> DataFrame:
    """Per point and run: ``keep`` columns, run_id, cluster and squared distance ``d2``
    to the nearest centre (over the first ``dims`` coordinates)."""
    return nearest.assign_points(points_x, runs, d, keep, dims)


def _euclid(a: Sequence[float], b: Sequence[float], dims: int) -> float:
    acc = 0.0
    for i in range(dims):
        diff = a[i] - b[i]
        acc += diff * diff
    return math.sqrt(acc)


# Largest number of partial rows (tasks x clusters) that the driver adds; while
# there are more, Spark adds blocks of them first.  The sums are the same.
DRIVER_COMBINE_ROWS = 200_000


def cluster_totals(points_x: DataFrame, runs: Sequence[Run], d: int, dims: int | None = None,
                   n_partitions: int | None = None, costs: bool = True) -> dict[int, dict[int, np.ndarray]]:
    """{run_id: {cluster: totals}} for one assignment pass; totals are n, the coordinate sums and, with ``costs``, sum_dist and sse.

    The partials of ``nearest.BLOCK`` neighbouring partitions are added in
    their order, then those of as many neighbouring blocks, until one row is
    left.  Neither the order in which tasks end nor the place of the addition
    changes a bit of the result.
    """
    if n_partitions is None:
        n_partitions = points_x.rdd.getNumPartitions()
    totals: dict[int, dict[int, np.ndarray]] = {r.run_id: {} for r in runs}
    for group in nearest.model_groups(runs, d):
        partials = nearest.cluster_partials(points_x, group, d, dims, combine=False, costs=costs)
        n_clusters, parts = sum(r.m for r in group), n_partitions
        while parts > 1 and parts * n_clusters > DRIVER_COMBINE_ROWS:
            partials, parts = nearest.add_blocks(partials), math.ceil(parts / nearest.BLOCK)
        level = {(r[0], r[1], r[2]): np.array(r[3:], dtype=np.float64) for r in partials.collect()}
        while any(part for _, _, part in level):
            blocks: dict[tuple[int, int, int], np.ndarray] = {}
            for run_id, cluster, part in sorted(level):
                key = run_id, cluster, part // nearest.BLOCK
                blocks[key] = blocks.get(key, 0.0) + level[run_id, cluster, part]
            level = blocks
        for (run_id, cluster, _), values in level.items():
            totals[run_id][cluster] = values
    return totals


def lloyd_step(points_x: DataFrame, runs: Sequence[Run], d: int, dims: int | None = None,
               on_empty: str = "keep", n_partitions: int | None = None):
    """One iteration for every run: returns {run_id: (new centres, counts, shift)}."""
    per_run = cluster_totals(points_x, runs, d, dims, n_partitions, costs=False)
    dd = d if dims is None else dims
    out = {}
    for run in runs:
        got = per_run[run.run_id]
        new_centers, counts, shift = [], [], 0.0
        for j, old in enumerate(run.centers):
            n = int(got[j][0]) if j in got else 0
            if n > 0:
                new = [float(s) / n for s in got[j][1:d + 1]]
            elif on_empty == "keep":
                new = list(old)
            else:
                new = None
            counts.append(n)
            new_centers.append(new)
            if new is not None:
                shift += _euclid(old, new, dd)
        out[run.run_id] = (new_centers, counts, shift)
    return out


def fit(points: DataFrame, runs: Sequence[Run], tol: float = 1e-3, max_iter: int = 100,
        col: str = "features", dims: int | None = None, on_empty: str = "keep",
        state_path: str | None = None, stop_after: int | None = None,
        prepared: DataFrame | None = None) -> FitResult:
    """Fit every run to its own convergence.

    A run stops after the first iteration whose summed centre shift is below
    ``tol`` or after ``max_iter`` iterations.  ``prepared`` points (packed or
    not) are read in place of ``points``.  ``dims`` restricts distances
    (assignment and shift) to the first ``dims`` coordinates while means use
    all of them.  ``on_empty='keep'`` leaves an empty cluster's centre in
    place; ``'drop'`` removes it from the run.

    ``state_path`` saves the state after every iteration and resumes from the
    last complete save; ``stop_after`` ends this call after that many
    iterations in total (a later call with the same ``state_path`` continues).
    State saved for other initial centres or settings is an error.
    """
    if not runs:
        return FitResult([])
    runs = [Run(int(r.run_id), int(r.k), tuple(tuple(float(v) for v in c) for c in r.centers)) for r in runs]
    d = len(runs[0].centers[0])
    for r in runs:
        if r.m == 0 or any(len(c) != d for c in r.centers):
            raise ValueError(f"run {r.run_id}: every centre must have {d} values")
    if on_empty not in ("keep", "drop"):
        raise ValueError("on_empty must be 'keep' or 'drop'")
    spark = points.sparkSession
    own_cache = prepared is None or not nearest.is_packed(prepared)
    if prepared is None:
        packed = pack_points(points, d, col)
    else:
        packed = nearest.packed_points(prepared, d).persist(StorageLevel.MEMORY_AND_DISK) if own_cache else prepared
    n_partitions = packed.rdd.getNumPartitions()
    try:
        origin = _fingerprint(runs, dims, on_empty, tol)
        state = _load_state(spark, state_path, runs, origin) if state_path else None
        if state is None:
            current = {r.run_id: r for r in runs}
            results = {
                r.run_id: RunResult(r.run_id, r.k, [list(c) for c in r.centers], [0] * r.m, 0, False)
                for r in runs
            }
            done: set[int] = set()
            iteration = 0
        else:
            current, results, done, iteration = state
        while True:
            active = [current[rid] for rid in sorted(current) if rid not in done]
            if not active:
                break
            if stop_after is not None and iteration >= stop_after:
                break
            iteration += 1
            step = lloyd_step(packed, active, d, dims, on_empty, n_partitions)
            for run in active:
                new_centers, counts, shift = step[run.run_id]
                res = results[run.run_id]
                res.previous_centers = [list(c) for c in run.centers]
                kept = [(c, n) for c, n in zip(new_centers, counts) if c is not None]
                res.centers = [c for c, _ in kept]
                res.counts = [n for _, n in kept]
                res.iterations = iteration
                converged = shift < tol
                res.converged = converged
                res.trace.append((iteration, shift, converged))
                current[run.run_id] = replace(run, centers=tuple(tuple(c) for c in res.centers))
                if converged or iteration >= max_iter:
                    done.add(run.run_id)
            if state_path:
                _save_state(spark, state_path, iteration, results, done, len(runs), origin)
        return FitResult([results[rid] for rid in sorted(results)])
    finally:
        if own_cache:
            packed.unpersist()


# --------------------------------------------------------------------------
# Saved state (restart)
# --------------------------------------------------------------------------

_STATE_SCHEMA = StructType([
    StructField("origin", StringType()),
    StructField("iteration", IntegerType()),
    StructField("n_runs", IntegerType()),
    StructField("run_id", IntegerType()),
    StructField("k", IntegerType()),
    StructField("centers", ArrayType(ArrayType(DoubleType()))),
    StructField("prev_centers", ArrayType(ArrayType(DoubleType()))),
    StructField("counts", ArrayType(LongType())),
    StructField("iterations", IntegerType()),
    StructField("converged", BooleanType()),
    StructField("done", BooleanType()),
    StructField("trace", ArrayType(StructType([
        StructField("iteration", IntegerType()),
        StructField("shift", DoubleType()),
        StructField("converged", BooleanType()),
    ]))),
])


def _fingerprint(runs: Sequence[Run], dims: int | None, on_empty: str, tol: float) -> str:
    """Identifies the initial centres and the settings that decide how a fit goes on."""
    return hashlib.sha256(repr((list(runs), dims, on_empty, tol)).encode()).hexdigest()


def _save_state(spark: SparkSession, path: str, iteration: int, results: dict[int, RunResult],
                done: set[int], n_runs: int, origin: str) -> None:
    rows = [
        (origin, iteration, n_runs, r.run_id, r.k, r.centers, r.previous_centers, r.counts, r.iterations,
         r.converged, r.run_id in done, [tuple(t) for t in r.trace])
        for r in results.values()
    ]
    (spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{path}/step={iteration:06d}"))


def _load_state(spark: SparkSession, path: str, runs: Sequence[Run], origin: str):
    saved = read_if_exists(spark, path)
    if saved is None:
        return None
    if not saved.where(~F.col("origin").eqNullSafe(origin)).isEmpty():
        raise ValueError(f"{path} holds the state of a fit with other initial centres or settings")
    saved = saved.select(*_STATE_SCHEMA.fieldNames())
    complete = (saved.groupBy("iteration").agg(F.countDistinct("run_id").alias("c"), F.first("n_runs").alias("n"))
                .where("c = n").agg(F.max("iteration")).first()[0])
    if complete is None:
        return None
    rows = saved.where(F.col("iteration") == complete).dropDuplicates(["run_id"]).collect()
    results, current, done = {}, {}, set()
    labels = {r.run_id: r.k for r in runs}
    for row in rows:
        res = RunResult(row["run_id"], row["k"], [list(c) for c in row["centers"]], list(row["counts"]),
                        row["iterations"], row["converged"],
                        [(t["iteration"], t["shift"], t["converged"]) for t in row["trace"]],
                        [list(c) for c in row["prev_centers"]] if row["prev_centers"] is not None else None)
        results[res.run_id] = res
        current[res.run_id] = Run(res.run_id, labels.get(res.run_id, res.k), tuple(tuple(c) for c in res.centers))
        if row["done"]:
            done.add(res.run_id)
    return current, results, done, int(complete)


# --------------------------------------------------------------------------
# Results as tables
# --------------------------------------------------------------------------

def centroids_df(spark: SparkSession, fit_result: FitResult) -> DataFrame:
    rows = [
        (r.run_id, r.k, j, [float(v) for v in c], int(n))
        for r in fit_result.runs for j, (c, n) in enumerate(zip(r.centers, r.counts))
    ]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def trace_df(spark: SparkSession, fit_result: FitResult) -> DataFrame:
    rows = [(r.run_id, it, float(s), bool(c)) for r in fit_result.runs for it, s, c in r.trace]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def summary_df(spark: SparkSession, fit_result: FitResult) -> DataFrame:
    rows = [(r.run_id, r.k, r.iterations, r.converged) for r in fit_result.runs]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def final_runs(fit_result: FitResult) -> list[Run]:
    return [Run(r.run_id, r.k, tuple(tuple(c) for c in r.centers)) for r in fit_result.runs]


# --------------------------------------------------------------------------
# Costs
# --------------------------------------------------------------------------

def run_costs(points_x: DataFrame, runs: Sequence[Run], d: int, dims: int | None = None) -> DataFrame:
    """Per run: reassign every point to its nearest centre; n, sum_dist and sse."""
    rows = []
    for run_id, got in cluster_totals(points_x, runs, d, dims).items():
        if got:
            total = np.sum([got[j] for j in sorted(got)], axis=0)
            rows.append((run_id, int(total[0]), float(total[-2]), float(total[-1])))
    return points_x.sparkSession.createDataFrame(rows, "run_id int, n long, sum_dist double, sse double")


def cost_to_updated(points_x: DataFrame, fit_result: FitResult, d: int) -> DataFrame:
    """Per run: distances from each point to the *updated* centre of the cluster
    it had in the last assignment (the centres before the last update decide
    the cluster).  Returns run_id, n, sum_dist, sse."""
    return updated_distances(points_x, fit_result, d).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.sqrt("d2")).alias("sum_dist"),
        F.sum("d2").alias("sse"),
    )


def updated_distances(points_x: DataFrame, fit_result: FitResult, d: int, keep: Sequence[str] = ()) -> DataFrame:
    """Per point and run: the cluster under the centres before the last update
    and the squared distance ``d2`` to that cluster's updated centre."""
    before = [Run(r.run_id, r.k, tuple(tuple(c) for c in (r.previous_centers or r.centers)))
              for r in fit_result.runs]
    after = {r.run_id: r.centers for r in fit_result.runs}
    return nearest.assign_points(points_x, before, d, keep, updated=after)
