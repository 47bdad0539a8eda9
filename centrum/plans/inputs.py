"""Shared inputs of the queries: flight points, seed sets and grids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators.kmeans import Run
from centrum.operators.scaling import ScalerStats, fit_scaler, scale_minmax
from centrum.operators.validation import valid_points
from centrum.operators.versions import current_versions
from centrum.schema import FEATURES
from centrum.session import stored
from centrum.sources import seeds as seed_src
from centrum.sources.grids import run_grid
from centrum.sources.tables import read_table

# Seed files and cluster-count lists the standard queries use.
SINGLE_K25 = "seeds/single_k25.txt"
RANGE_K2_20 = "seeds/range_k2_20.txt"
GRID_K2_7 = "seeds/grid_k2_7.txt"
TWO_CENTRES = "seeds/two_centres.txt"
POINTS14 = "seeds/points14_k2_3.txt"
K_LIST = "grids/k_list.txt"
K_RANGE = "grids/k_range.txt"

# Standard fit settings: summed shift below 1e-3, 200 iterations for a
# single model and 100 for each run of a multi-run fit.
TOL = 1e-3
MAX_ITER_SINGLE = 200
MAX_ITER_MULTI = 100
DEFAULT_SEED = 42


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def current_flights(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current version of every record, carrying ``columns`` (default: all)."""
    return current_versions(flights(spark, data_dir), columns)


def flight_points(spark: SparkSession, data_dir: str, keep=("record_id",)) -> DataFrame:
    """Valid current records as points: ``keep`` columns and ``features``."""
    extra = [c for c in keep if c not in ("record_id",)]
    cur = current_flights(spark, data_dir, [*extra, *FEATURES])
    return valid_points(cur, FEATURES, keep)


@dataclass
class ScaledPoints:
    raw: DataFrame
    points: DataFrame
    stats: ScalerStats


def scaled_flight_points(spark: SparkSession, data_dir: str, keep=("record_id",),
                         stats: ScalerStats | None = None) -> ScaledPoints:
    """Flight points, the same min-max scaled, and the statistics used (fitted unless given).

    Fitting reads the points once more, so they are stored first: deliveries
    are merged and parsed once, however often a query reads its points.
    """
    raw = flight_points(spark, data_dir, keep)
    if stats is None:
        raw = stored(raw, "flight-points")
        stats = fit_scaler(raw, FEATURES)
    return ScaledPoints(raw, scale_minmax(raw, stats), stats)


def seed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seed_lines")


def seed_runs(spark: SparkSession, data_dir: str, file_name: str, width: int | None = len(FEATURES)) -> list[Run]:
    """The runs of one seed file, checked against the point width."""
    lines = seed_lines(spark, data_dir)
    if width is not None:
        seed_src.check_seed_file(lines, file_name, width)
    return seed_src.runs_of_file(lines, file_name)


def k_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "k_requests")


def grid_of(spark: SparkSession, data_dir: str, file_name: str) -> list[tuple[int, int, int]]:
    """``(run_id, k, restart)`` of one cluster-count list."""
    rows = run_grid(k_requests(spark, data_dir)).where(F.col("file_name") == file_name).orderBy("run_id").collect()
    return [(r["run_id"], r["k"], r["restart"]) for r in rows]
