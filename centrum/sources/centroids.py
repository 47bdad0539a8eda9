"""Saved centres: one ``[v1,...,vd]`` line per cluster of a model, or one line per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.functions.numbers import NUMBER_PATTERN, WHITESPACE
from centrum.sources.text import read_numbered_lines

_INF = float("inf")


def parse_centroid_lines(lines: DataFrame, value_col: str = "value", position_col: str = "line_no") -> DataFrame:
    """``cluster`` (0-based line position) and ``center`` of every line, plus ``reason`` when malformed."""
    t = F.btrim(F.col(value_col), F.lit(WHITESPACE))
    inner = F.regexp_extract(t, r"^\[(.*)\]$", 1)
    vals = F.transform(F.split(inner, ",", -1), lambda v: F.btrim(v, F.lit(WHITESPACE)))
    doubles = F.transform(vals, lambda v: F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double")))
    reason = (
        F.when(~t.rlike(r"^\[.*\]$"), F.lit("not a bracketed list"))
        .when(~F.forall(doubles, lambda x: F.coalesce(F.abs(x) < F.lit(_INF), F.lit(False))), F.lit("value is not a finite number"))
    )
    return lines.select(
        (F.col(position_col) - 1).cast("int").alias("cluster"),
        doubles.alias("center"),
        reason.alias("reason"),
    )


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model; fails when a line is malformed or widths differ.

    A model is k lines; the check collects one small row per model.
    """
    lines = read_numbered_lines(spark, path)
    parsed = parse_centroid_lines(lines)
    check = parsed.agg(
        F.count(F.col("reason")).alias("bad"),
        F.countDistinct(F.size("center")).alias("widths"),
    ).first()
    if check["bad"]:
        raise ValueError(f"{path}: {check['bad']} malformed centre lines")
    if check["widths"] > 1:
        raise ValueError(f"{path}: centre lines differ in width")
    return parsed.select("cluster", "center")


def read_run_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``(k,List(List(v1, ...), ...))`` as run_id (by line, from 0), k and centers; any other line fails the read."""
    lines = read_numbered_lines(spark, path)
    parts = F.regexp_extract_all("value", F.lit(r"List\(([^()]*)\)"), F.lit(1))
    centers = F.transform(parts, lambda c: F.split(c, ", ").cast("array<double>"))
    valid = F.col("value").rlike(r"^\(\d+,List\(List\([^()]+\)(, List\([^()]+\))*\)\)$")
    wrong = F.raise_error(F.concat(F.lit("not the centres of a run: "), "value"))
    return lines.select(
        (F.row_number().over(Window.orderBy("file_name", "line_no")) - 1).alias("run_id"),
        F.when(valid, F.regexp_extract("value", r"^\((\d+),", 1)).otherwise(wrong).cast("int").alias("k"),
        centers.alias("centers"))
