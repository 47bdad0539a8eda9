"""Text sinks.

Every writer takes a ``mode``: ``errorifexists`` (the default) fails when the
output exists, ``overwrite`` replaces it.  Ordered files (centres in cluster
order, seed lines in run order) are small by nature - k lines per model, one
line per run - so they are written as one sorted part file; unordered outputs
such as word counts are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.vectors import vector_text
from centrum.sources.seeds import seed_line_text


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "errorifexists",
                order_by: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Write ``line_col`` as text lines.

    With ``order_by`` the lines are written in that order into one part file
    per output folder (use only for small, bounded outputs).
    """
    out = df
    if order_by is not None:
        out = out.repartition(1).sortWithinPartitions(*order_by)
    cols = [line_col] + (partition_by or [])
    writer = out.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """``cluster`` and ``line`` = ``[v1,...,vd]`` for a model's centres."""
    return centroids.select(
        "cluster", F.concat(F.lit("["), vector_text("center", ","), F.lit("]")).alias("line"))


def run_centroid_lines(centroids: DataFrame) -> DataFrame:
    """``run_id``, ``k`` and ``line`` = ``(k,List(List(v1, ...), ...))`` per run."""
    per_run = centroids.groupBy("run_id", "k").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("_cs"))
    lists = F.transform("_cs", lambda s: F.concat(F.lit("List("), vector_text(s["center"], ", "), F.lit(")")))
    line = F.concat(F.lit("("), F.col("k").cast("string"), F.lit(",List("), F.array_join(lists, ", "), F.lit("))"))
    return per_run.select("run_id", "k", line.alias("line"))


def seed_set_lines(seed_centres: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``k@x,..~x,..`` per run from rows of (..., run_id, k, cluster, center)."""
    keys = (group or []) + ["run_id", "k"]
    per_run = seed_centres.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("_cs"))
    centers = F.transform("_cs", lambda s: s["center"])
    return per_run.select(*keys, seed_line_text("k", centers).alias("line"))


def pair_lines(df: DataFrame, key: str, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key,value)`` text per row, key and value as plain text."""
    return df.select(
        *keep, F.col(key), F.concat(F.lit("("), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(","),
                             F.col(value).cast("string"), F.lit(")")).alias("line"))
