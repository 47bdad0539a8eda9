"""Headerless comma-separated point files, one point per line.

A line, trimmed of white space (a trailing carriage return included), splits
on commas; each value is trimmed.  It is well-formed when it has exactly
``width`` values and each is a finite number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.numbers import NUMBER_PATTERN, WHITESPACE

_INF = float("inf")


def _parsed(lines: DataFrame, width: int, line_col: str = "line") -> DataFrame:
    t = F.btrim(F.col(line_col), F.lit(WHITESPACE))
    values = F.transform(F.split(t, ",", -1), lambda v: F.btrim(v, F.lit(WHITESPACE)))
    doubles = F.transform(values, lambda v: F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double")))
    reason = (
        F.when(t == "", F.lit("empty line"))
        .when(F.size(values) != width, F.concat(F.lit("expected %d values, found " % width), F.size(values).cast("string")))
        .when(~F.forall(doubles, lambda x: F.coalesce(F.abs(x) < F.lit(_INF), F.lit(False))), F.lit("value is not a finite number"))
    )
    return lines.select("*", reason.alias("reason"), doubles.alias("_values"))


def parse_point_lines(lines: DataFrame, width: int = 14, id_col: str = "point_id", line_col: str = "line") -> DataFrame:
    """One row per ``id_col`` with a well-formed line: id, file_name, features.

    Repeated rows of one id are copies, so they are merged by a
    ``dropDuplicates`` on the id: an aggregate whose map-side step collapses
    copies before the shuffle.
    """
    ok = _parsed(lines, width, line_col).where(F.col("reason").isNull())
    return ok.select(id_col, "file_name", F.col("_values").alias("features")).dropDuplicates([id_col])


def malformed_point_lines(lines: DataFrame, width: int = 14, id_col: str = "point_id", line_col: str = "line") -> DataFrame:
    """``id, file_name, reason`` for every malformed line (once per id)."""
    bad = _parsed(lines, width, line_col).where(F.col("reason").isNotNull())
    return bad.select(id_col, "file_name", "reason").dropDuplicates([id_col])
