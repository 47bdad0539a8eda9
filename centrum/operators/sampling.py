"""Reproducible sampling and seeding.

Randomness comes from ``xxhash64`` of a seed and the row's content, so a
draw depends only on the seed and the data, never on partitioning, row order
or the number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_TWO_53 = float(2 ** 53)
_TWO_63 = float(2 ** 63)


def uniform(seed: int, *cols) -> "F.Column":
    """A pseudo-random double in [0, 1) from ``seed`` and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "record_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin of a row is a hash of the seed and its ``key``, so the same seed
    keeps the same rows whatever the partitioning; the filter is a narrow map.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform(seed, F.col(key)) < F.lit(fraction))


def _normalized(col: str):
    # -0.0 and 0.0 are the same value; hash them alike.
    return F.transform(F.col(col), lambda v: v + F.lit(0.0))


def draw_distinct(points: DataFrame, grid: Sequence[tuple[int, int]], seed: int,
                  col: str = "features", id_col: str = "record_id",
                  n_points: int | None = None, oversample: float = 4.0) -> DataFrame:
    """For each ``(run_id, k)`` of ``grid``, draw k points with pairwise different vectors.

    Each distinct vector gets 63 bits of ``xxhash64(seed, run_id, vector)`` as key; a
    run takes the k distinct vectors with the smallest keys, which makes every
    k-subset of distinct vectors equally likely, independently per run.  The
    representative ``record_id`` of a vector is its smallest one.

    To avoid shuffling every point, only keys below a threshold are kept.  The
    threshold admits about ``oversample * k + 64`` points per run; copies of a
    hot vector collapse in the map-side partial aggregate.  If a run comes up
    short (many duplicate vectors) the threshold widens and the draw repeats;
    at the full range the draw is exact over all points.  Fewer than k
    distinct vectors is an error.

    Returns run_id, cluster (0-based rank), record_id and center.
    """
    if not grid:
        raise ValueError("empty run grid")
    spark = points.sparkSession
    k_max = max(k for _, k in grid)
    if n_points is None:
        n_points = points.count()
    grid_schema = StructType([StructField("run_id", IntegerType()), StructField("k", IntegerType())])
    grid_df = spark.createDataFrame([(int(r), int(k)) for r, k in grid], grid_schema)
    fraction = min(1.0, (oversample * k_max + 64.0) / max(1, n_points))
    run_ids = F.array(*[F.lit(int(r)) for r, _ in grid])

    def keyed_run(run_id):
        h = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), run_id, _normalized(col)), 1)
        return F.struct(run_id.alias("run_id"), h.alias("_h"))

    while True:
        # Runs are filtered before a point is copied for each of them.
        drawn = F.transform(run_ids, keyed_run)
        if fraction < 1.0:
            bound = F.lit(int(fraction * _TWO_63))
            drawn = F.filter(drawn, lambda run: run["_h"] < bound)
        keyed = points.select(F.col(id_col), F.col(col), F.inline(drawn))
        distinct = keyed.groupBy("run_id", "_h", col).agg(F.min(id_col).alias(id_col))
        ranked = distinct.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("run_id").orderBy("_h", col)))
        # A literal bound first lets Spark cut each run's candidates to k_max
        # before the final, per-run bound.
        top = ranked.where(F.col("_rank") <= k_max).join(F.broadcast(grid_df), "run_id").where(F.col("_rank") <= F.col("k"))
        rows = top.select(
            F.col("run_id").cast("int").alias("run_id"),
            (F.col("_rank") - 1).cast("int").alias("cluster"),
            F.col(id_col).cast("long").alias(id_col),
            F.col(col).alias("center"),
        ).collect()
        got: dict[int, int] = {}
        for r in rows:
            got[r["run_id"]] = got.get(r["run_id"], 0) + 1
        short = [r for r, k in grid if got.get(int(r), 0) < k]
        if not short:
            schema = f"run_id int, cluster int, {id_col} long, center array<double>"
            out = [(r["run_id"], r["cluster"], r[id_col], [float(v) for v in r["center"]]) for r in rows]
            return spark.createDataFrame(out, schema)
        if fraction >= 1.0:
            raise ValueError(f"runs {short}: fewer distinct points than the requested number of centres")
        fraction = min(1.0, fraction * 16.0)
