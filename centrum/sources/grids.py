"""Files listing cluster counts, one per line; a repeated k is a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.functions.numbers import WHITESPACE


def _parsed(requests: DataFrame, value_col: str = "value") -> DataFrame:
    t = F.btrim(F.col(value_col), F.lit(WHITESPACE))
    k = F.when(t.rlike(r"^[0-9]+$"), F.regexp_replace(t, "^0+(?=[0-9])", "").try_cast("long"))
    reason = (
        F.when(t == "", F.lit("empty"))
        .when(~t.rlike(r"^[0-9]+$"), F.lit("not a whole number"))
        .when(k.isNull() | (k > 2147483647), F.lit("too large"))
        .when(k < 2, F.lit("fewer than 2 clusters"))
    )
    return requests.select("*", reason.alias("reason"), k.cast("int").alias("_k"))


def run_grid(requests: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per valid line: file_name, line_no, run_id, k, restart.

    ``run_id`` is the position among the file's valid lines and ``restart``
    the number of earlier valid lines of the file with the same k.  List
    files are small, so the two windows are cheap.
    """
    ok = _parsed(requests, value_col).where(F.col("reason").isNull())
    by_file = Window.partitionBy("file_name").orderBy("line_no")
    by_k = Window.partitionBy("file_name", "_k").orderBy("line_no")
    return ok.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        (F.row_number().over(by_file) - 1).cast("int").alias("run_id"),
        F.col("_k").alias("k"),
        (F.row_number().over(by_k) - 1).cast("int").alias("restart"),
    )


def invalid_requests(requests: DataFrame, value_col: str = "value") -> DataFrame:
    """file_name, line_no, value and reason of every invalid line."""
    bad = _parsed(requests, value_col).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", F.col(value_col).alias("value"), "reason")
