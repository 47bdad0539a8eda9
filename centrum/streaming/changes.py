"""Change-set tables: per-batch folders merged on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(batch: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch's changes.

    A replay of the same batch appends the same rows again; readers merge
    per key (identical rows collapse), so nothing is ever deleted.
    """
    batch.write.mode("append").parquet(f"{table}/changes/batch_id={batch_id}")


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/changes")


def latest_per_key(changes: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the change with the greatest ``order`` values (a map-side
    combined aggregate, so a hot key never lands whole on one task)."""
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in columns if c not in order])).alias("_v")
    return changes.groupBy(*key).agg(latest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def compact(spark: SparkSession, table: str, key: Sequence[str], order: Sequence[str], columns: Sequence[str],
            snapshot: str) -> DataFrame:
    """Fold all change sets into one snapshot table at ``snapshot``."""
    merged = latest_per_key(read_changes(spark, table), key, order, columns)
    merged.write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot)
