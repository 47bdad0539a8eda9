"""CSV exports with a header line, read without type inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, every column a string.

    Column names and their order come from the header; a file whose header
    differs from the first one's fails the read.  Values keep their leading and
    trailing spaces, and quoting keeps commas, quotes and padding intact.
    ``multi_line=False`` lets Spark split large files whose values have no line
    breaks.  Without ``columns`` all are returned, in the header's order.
    """
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header])
    found = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return found if columns is None else found.select(*columns)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as CSV with a header, quoting every value that needs it."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
