"""Seed-set files: one run per line, ``label@x,..~x,..``.

A line, trimmed of white space, is well-formed when it is a decimal label of
at least 1, ``@``, then one or more centres separated by ``~``, every centre
the same number of comma-separated finite numbers (plain or exponent form).
Anything else is malformed and yields no rows; ``malformed_seed_lines``
reports it with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.functions.numbers import NUMBER_PATTERN, WHITESPACE
from centrum.operators.kmeans import Run

_LABEL = r"^([0-9]+)@(.*)$"
_INF = float("inf")


def _parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    t = F.btrim(F.col(line_col), F.lit(WHITESPACE))
    has_label = t.rlike(_LABEL)
    label_txt = F.regexp_extract(t, _LABEL, 1)
    body = F.regexp_extract(t, _LABEL, 2)
    parts = F.split(body, "~", -1)
    values = F.transform(parts, lambda c: F.split(c, ",", -1))
    all_numbers = F.forall(values, lambda vs: F.forall(
        vs, lambda v: F.coalesce(F.btrim(v, F.lit(WHITESPACE)).rlike(NUMBER_PATTERN), F.lit(False))))
    doubles = F.transform(values, lambda vs: F.transform(
        vs, lambda v: F.btrim(v, F.lit(WHITESPACE)).try_cast("double")))
    finite = F.forall(doubles, lambda vs: F.forall(vs, lambda x: F.coalesce(F.abs(x) < F.lit(_INF), F.lit(False))))
    widths = F.array_distinct(F.transform(values, lambda vs: F.size(vs)))
    label = label_txt.try_cast("long")
    reason = (
        F.when(t == "", F.lit("empty line"))
        .when(~has_label, F.lit("missing or non-integer label"))
        .when(label.isNull() | (label < 1) | (label > 2147483647), F.lit("label out of range"))
        .when(body == "", F.lit("no centres"))
        .when(~all_numbers, F.lit("value is not a number"))
        .when(~finite, F.lit("value is not finite"))
        .when(F.size(widths) != 1, F.lit("centres differ in width"))
    )
    return lines.select("*", reason.alias("reason"), label.cast("int").alias("_label"), doubles.alias("_centers"))


def malformed_seed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``file_name, line_no, reason`` for every malformed line."""
    p = _parsed(lines, line_col)
    return p.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def seed_runs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per well-formed line: file_name, line_no, run_id, k, centers (array<array<double>>).

    ``run_id`` is the 0-based position among the well-formed lines of the
    file, by ``line_no``; the label is kept as ``k`` even when it differs from
    the number of centres.
    """
    p = _parsed(lines, line_col).where(F.col("reason").isNull())
    w = Window.partitionBy("file_name").orderBy("line_no")
    return p.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        (F.row_number().over(w) - 1).cast("int").alias("run_id"),
        F.col("_label").alias("k"),
        F.col("_centers").alias("centers"),
    )


def seed_centres(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per centre of a well-formed line: file_name, line_no, run_id, k, cluster, center."""
    runs = seed_runs(lines, line_col)
    return runs.select(
        "file_name", "line_no", "run_id", "k",
        F.posexplode("centers").alias("cluster", "center"),
    ).withColumn("cluster", F.col("cluster").cast("int"))


def runs_of_file(lines: DataFrame, file_name: str, line_col: str = "line") -> list[Run]:
    """The runs of one seed file, collected (a seed file is small: runs x k x d values)."""
    rows = seed_runs(lines.where(F.col("file_name") == file_name), line_col).orderBy("run_id").collect()
    if not rows:
        raise ValueError(f"seed file {file_name!r} has no well-formed line")
    return [Run(r["run_id"], r["k"], tuple(tuple(float(v) for v in c) for c in r["centers"])) for r in rows]


def seed_file_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per file: lines, well-formed runs, malformed lines, centres, widths and label mismatches."""
    p = _parsed(lines, line_col)
    ok = F.col("reason").isNull()
    n_c = F.size("_centers")
    width = F.size(F.col("_centers")[0])
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("int").alias("n_runs"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("int").alias("n_malformed"),
        F.coalesce(F.sum(F.when(ok, n_c)), F.lit(0)).cast("int").alias("n_centres"),
        F.array_sort(F.collect_set(F.when(ok, width))).cast("array<int>").alias("widths"),
        F.sum(F.when(ok & (F.col("_label") != n_c), 1).otherwise(0)).cast("int").alias("n_label_mismatch"),
    )


def check_seed_file(lines: DataFrame, file_name: str, width: int, line_col: str = "line") -> None:
    """Fail before fitting when the file has no well-formed line or its widths differ from the points."""
    rows = seed_file_report(lines.where(F.col("file_name") == file_name), line_col).collect()
    if not rows or rows[0]["n_runs"] == 0:
        raise ValueError(f"seed file {file_name!r} has no well-formed line")
    widths = list(rows[0]["widths"])
    if widths != [width]:
        raise ValueError(f"seed file {file_name!r} has centre widths {widths}, points have {width}")


def seed_line_text(k_col, centers_col) -> "F.Column":
    """``k@x,..~x,..`` from a label and an ``array<array<double>>`` of centres."""
    centre_txt = F.transform(F.col(centers_col) if isinstance(centers_col, str) else centers_col,
                             lambda c: F.array_join(c.cast("array<string>"), ","))
    k = F.col(k_col) if isinstance(k_col, str) else k_col
    return F.concat(k.cast("string"), F.lit("@"), F.array_join(centre_txt, "~"))
