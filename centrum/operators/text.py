"""Tokens and word counts.

Tokens are the pieces of a line split on the space character only (see
``centrum.functions.text.split_on_spaces``); case, punctuation and Unicode
form are kept, so precomposed and combining-accent spellings differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.functions.text import split_lines, split_on_spaces


def tokenize(lines: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_on_spaces(text_col)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Just the tokens, one row per occurrence (``word``)."""
    return lines.select(F.explode(split_on_spaces(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for every distinct token.

    The aggregate counts map-side first, so a very common word costs one
    partial row per task rather than a hot reducer.
    """
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: rank, word, n (ties by word, code point order).

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``n`` and only those meet in the final sort.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def document_lines(documents: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Lines of every document (split at line feeds), as rows of ``keep`` and ``text``."""
    return documents.select(*keep, F.explode(split_lines(text_col)).alias("text"))
