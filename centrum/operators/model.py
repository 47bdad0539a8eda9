"""A fitted clustering with its scaling: saved as one table, applied to points it has never seen."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators import kmeans as km
from centrum.operators.scaling import ScalerStats, scale_minmax


@dataclass(frozen=True)
class ScaledModel:
    """Min-max statistics of the training points and the centres fitted on the scaled ones."""

    stats: ScalerStats
    centers: tuple[tuple[float, ...], ...]

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """One row, so that scaling and centres can't come apart."""
        row = (list(self.stats.names), self.stats.n[0], list(self.stats.mean), list(self.stats.std), list(self.stats.min), list(self.stats.max), [list(c) for c in self.centers])
        schema = "names array<string>, n long, mean array<double>, std array<double>, min array<double>, max array<double>, centers array<array<double>>"
        spark.createDataFrame([row], schema).coalesce(1).write.mode(mode).parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ScaledModel:
        rows = spark.read.parquet(path).collect()
        if len(rows) != 1:
            raise ValueError(f"{path} must hold one model, not {len(rows)}")
        r = rows[0]
        stats = ScalerStats(tuple(r["names"]), (r["n"],) * len(r["names"]), *(tuple(r[c]) for c in ("mean", "std", "min", "max")))
        return ScaledModel(stats, tuple(tuple(c) for c in r["centers"]))

    def score(self, points: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
        """``keep`` columns of the raw ``points``, the nearest centre (ties to the lowest cluster id) and its distance.

        Each row depends on its own point only.  Values outside the range of the
        training points are scaled beyond [0, 1], not clipped.
        """
        d = len(self.stats.names)
        x = km.expand_points(scale_minmax(points, self.stats), d, keep=keep)
        scored = km.assignment(x, [km.Run(0, len(self.centers), self.centers)], d, keep=keep)
        return scored.select(*keep, "cluster", F.sqrt("d2").alias("distance"))
