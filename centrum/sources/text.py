"""Text files, one row per line, with the file name and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.text import split_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``value`` only.

    Lines split at ``\\n``, ``\\r\\n`` or ``\\r``; files are split across
    tasks, so this is the reader for large inputs (word count).
    """
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``file_name``, ``line_no`` (1-based) and ``value``.

    Line numbers need the whole file, so each file is read as one value and
    split into lines with their positions; use it for small files such as
    seed sets and cluster-count lists.  A line ends at ``\\n``; one carriage
    return before it belongs to the line ending and is dropped.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(split_lines("value")).alias("pos", "value"))
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r\\z", "").alias("value"),
    )
