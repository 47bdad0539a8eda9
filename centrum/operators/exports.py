"""Raw flight exports with calendar dates and clock times, turned into the 13 clustering features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.numbers import parse_finite
from centrum.schema import FEATURES

#: Features that exports write as clock times, hhmm.
CLOCK_TIMES = ("CRSDepTime", "CRSArrTime", "DepTime", "ArrTime")
DATE = ("Year", "Month", "DayofMonth")
_MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def whole_number(number: Column) -> Column:
    """The number if it is whole, else null."""
    return F.when(number == F.floor(number), number)


def clock_minutes(number: Column) -> Column:
    """Minutes after midnight of a time written hhmm (5 is 00:05, 845 is 08:45, 2400 is midnight); null for other numbers."""
    hours, minutes = F.floor(number / 100), number % 100
    is_time = (number == F.floor(number)) & (number >= 0) & (hours <= 23) & (minutes <= 59)
    return F.when(number == 2400, F.lit(0.0)).when(is_time, hours * 60 + minutes).cast("double")


def day_of_year(year: Column, month: Column, day: Column) -> Column:
    """1 for 1 January, leap days counted; null unless the whole numbers name a date in the years 1 to 9999."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    result = None
    before = 0
    for m, days in enumerate(_MONTH_DAYS, 1):
        last = F.when(leap, days + 1).otherwise(days) if m == 2 else F.lit(days)
        in_month = F.when((day >= 1) & (day <= last), day + before + (F.when(leap, 1).otherwise(0) if m > 2 else F.lit(0)))
        result = F.when(month == m, in_month) if result is None else result.when(month == m, in_month)
        before += days
    return F.when((year >= 1) & (year <= 9999), result).cast("double")


def check_exports(exports: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """One row per export_id: ``keep`` columns, month (yyyy-MM), the 13 features as doubles, bad_column, bad_value and n_bad.

    An invalid feature is null.  ``bad_column`` is the column of the export that
    makes the first one invalid, ``bad_value`` its raw text, ``n_bad`` the number
    of invalid features.  A date that doesn't exist is put down to its day.
    Rows with the same export_id are copies.
    """
    raw = [*DATE, *(c for c in FEATURES if c != "DayofYear")]
    rows = exports.select("export_id", *keep, *raw).dropDuplicates(["export_id"])
    typed = rows.select("*", *[parse_finite(c).alias(f"_{c}") for c in raw])
    date = [whole_number(F.col(f"_{c}")) for c in DATE]
    value = {c: clock_minutes(F.col(f"_{c}")) if c in CLOCK_TIMES else F.col(f"_{c}") for c in FEATURES if c != "DayofYear"}
    value["DayofYear"] = day_of_year(*date)
    typed = typed.select("*", *[value[c].alias(f"{c}_") for c in FEATURES])

    def error(c: str) -> Column:
        bad = lambda column: F.struct(F.lit(column).alias("column"), F.col(column).alias("value"))
        if c != "DayofYear":
            return F.when(F.col(f"{c}_").isNull(), bad(c))
        which = F.when(date[0].isNull() | (date[0] < 1) | (date[0] > 9999), bad("Year")).when(date[1].isNull() | (date[1] < 1) | (date[1] > 12), bad("Month"))
        return F.when(F.col("DayofYear_").isNull(), which.otherwise(bad("DayofMonth")))

    checked = typed.withColumn("errors", F.array_compact(F.array(*[error(c) for c in FEATURES])))
    month = F.when(F.col("DayofYear_").isNotNull(), F.format_string("%04d-%02d", F.col("_Year").cast("int"), F.col("_Month").cast("int")))
    return checked.select(
        "export_id", *keep, month.alias("month"), *[F.col(f"{c}_").alias(c) for c in FEATURES],
        F.get("errors", F.lit(0))["column"].alias("bad_column"), F.get("errors", F.lit(0))["value"].alias("bad_value"), F.size("errors").alias("n_bad"))
