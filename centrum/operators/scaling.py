"""Per-feature statistics and the scalers built on them.

``fit_scaler`` makes one pass over a table of ``array<double>`` points and
returns a small ``ScalerStats`` (n, mean, sample std, min, max per feature)
held on the driver: d x 5 numbers, whatever the data size.  The transforms
apply it as literals in one projection, so scaling is a narrow, fully
code-generated map with no join.  Stats can be saved as a table and loaded
again to scale a later table without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

STATS_SCHEMA = StructType([
    StructField("feature", StringType()),
    StructField("pos", LongType()),
    StructField("n", LongType()),
    StructField("mean", DoubleType()),
    StructField("std", DoubleType()),
    StructField("min", DoubleType()),
    StructField("max", DoubleType()),
])


@dataclass(frozen=True)
class ScalerStats:
    """Fitted statistics, one entry per feature position."""

    names: tuple[str, ...]
    n: tuple[int, ...]
    mean: tuple[float | None, ...]
    std: tuple[float | None, ...]
    min: tuple[float | None, ...]
    max: tuple[float | None, ...]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, i, self.n[i], self.mean[i], self.std[i], self.min[i], self.max[i])
            for i, name in enumerate(self.names)
        ]
        return spark.createDataFrame(rows, STATS_SCHEMA)

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        self.to_df(spark).coalesce(1).write.mode(mode).parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ScalerStats":
        return ScalerStats.from_df(spark.read.parquet(path))

    @staticmethod
    def from_df(df: DataFrame) -> "ScalerStats":
        rows = sorted(df.collect(), key=lambda r: r["pos"])
        return ScalerStats(
            names=tuple(r["feature"] for r in rows),
            n=tuple(int(r["n"]) for r in rows),
            mean=tuple(r["mean"] for r in rows),
            std=tuple(r["std"] for r in rows),
            min=tuple(r["min"] for r in rows),
            max=tuple(r["max"] for r in rows),
        )


def stats_aggregate(points: DataFrame, names: Sequence[str], col: str = "features") -> DataFrame:
    """One-row aggregate of count, mean, sample std, min and max per position.

    Partial aggregates are computed per map task, so only one small row per
    task is shuffled.
    """
    exprs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(names)):
        x = F.col(col)[i]
        exprs += [
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"std_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return points.agg(*exprs)


def fit_scaler(points: DataFrame, names: Sequence[str], col: str = "features") -> ScalerStats:
    """Fit per-feature statistics over ``points[col]`` (one pass, one small row back)."""
    row = stats_aggregate(points, names, col).first()
    d = len(names)
    n = int(row["n"])
    std = []
    for i in range(d):
        s = row[f"std_{i}"]
        # A constant column has sample std 0; rounding in the variance update
        # must not make it a tiny positive number.
        if row[f"min_{i}"] is not None and row[f"min_{i}"] == row[f"max_{i}"]:
            s = 0.0
        std.append(s)
    return ScalerStats(
        names=tuple(names),
        n=tuple(n for _ in range(d)),
        mean=tuple(row[f"mean_{i}"] for i in range(d)),
        std=tuple(std),
        min=tuple(row[f"min_{i}"] for i in range(d)),
        max=tuple(row[f"max_{i}"] for i in range(d)),
    )


def _apply(points: DataFrame, values: list, col: str, out: str) -> DataFrame:
    return points.withColumn(out, F.array(*values))


def scale_minmax(points: DataFrame, stats: ScalerStats, col: str = "features", out: str | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` per feature, 0.5 for a constant feature."""
    values = []
    for i in range(len(stats.names)):
        lo, hi = stats.min[i], stats.max[i]
        x = F.col(col)[i]
        if lo is None or hi is None:
            values.append(F.lit(None).cast("double"))
        elif hi == lo:
            values.append(F.lit(0.5))
        else:
            values.append((x - F.lit(lo)) / F.lit(hi - lo))
    return _apply(points, values, col, out or col)


def scale_zscore(points: DataFrame, stats: ScalerStats, col: str = "features", out: str | None = None) -> DataFrame:
    """``(x - mean) / std`` per feature, 0.0 where std is 0 or undefined."""
    values = []
    for i in range(len(stats.names)):
        m, s = stats.mean[i], stats.std[i]
        if s is None or s == 0.0 or m is None:
            values.append(F.lit(0.0))
        else:
            values.append((F.col(col)[i] - F.lit(m)) / F.lit(s))
    return _apply(points, values, col, out or col)


def scale_unit_std(points: DataFrame, stats: ScalerStats, col: str = "features", out: str | None = None) -> DataFrame:
    """``x / std`` per feature, without centring; 0.0 where std is 0 or undefined."""
    values = []
    for i in range(len(stats.names)):
        s = stats.std[i]
        if s is None or s == 0.0:
            values.append(F.lit(0.0))
        else:
            values.append(F.col(col)[i] / F.lit(s))
    return _apply(points, values, col, out or col)


def unscale_minmax(center, stats: ScalerStats) -> list[float]:
    """Map a scaled vector back to raw units: ``min + v * (max - min)``."""
    return [stats.min[i] + v * (stats.max[i] - stats.min[i]) for i, v in enumerate(center)]


def stats_table(stats: ScalerStats, spark: SparkSession) -> DataFrame:
    """The statistics as one row per feature: feature, n, mean, std, min, max."""
    return stats.to_df(spark).orderBy("pos").select("feature", "n", "mean", "std", "min", "max")
