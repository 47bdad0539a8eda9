"""Queries over text lines: tokens, word counts and their approximate forms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.operators import text as ops
from centrum.session import work_path
from centrum.sources.grids import invalid_requests
from centrum.sources.points import malformed_point_lines
from centrum.sinks.text import pair_lines, write_lines
from centrum.sources.grids import run_grid as parse_grid
from centrum.sources.points import parse_point_lines
from centrum.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of every line: line_id, pos, word."""
    return ops.tokenize(text_lines(spark, data_dir), "text", keep=("line_id",))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` over all text lines, repeated lines included."""
    return ops.word_count(text_lines(spark, data_dir), "text")


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word counts over the text lines, written as ``(word,count)`` lines and read back."""
    from centrum.session import work_path

    path = output or work_path(spark, "word-count")
    counts_path = path + "-counts"
    word_counts(spark, data_dir).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    write_lines(pair_lines(counts, "word", "n"), path)
    return counts


def pairs_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word counts as ``(word,count)`` text lines, written as text."""
    from centrum.session import work_path

    lines = pair_lines(word_counts(spark, data_dir), "word", "n")
    path = output or work_path(spark, "word-pairs")
    lines.write.parquet(path + "-table")
    out = spark.read.parquet(path + "-table")
    write_lines(out, path)
    return out


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens: rank, word, n."""
    return ops.top_words(word_counts(spark, data_dir), n)


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over the documents table, each document read as lines of text."""
    docs = read_table(spark, data_dir, "documents")
    return ops.word_count(ops.document_lines(docs, "text", keep=()), "text")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, relative standard deviation ``rsd``)."""
    words = ops.words(text_lines(spark, data_dir), "text")
    return words.agg(F.approx_count_distinct("word", rsd).cast("long").alias("n_distinct"))


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 100, relative_error: float = 1e-4) -> DataFrame:
    """The most frequent tokens with upper-bound counts, within ``relative_error`` x tokens."""
    return most_frequent(ops.words(text_lines(spark, data_dir), "text"), n, relative_error)


def most_frequent(words: DataFrame, n: int, relative_error: float) -> DataFrame:
    """The ``n`` values of ``word`` with the largest estimated counts: rank, word, n_est.

    Spark's sketch keeps its error below 3.5 times the words over the items tracked.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {n}, {max(n, math.ceil(3.5 / relative_error))})").alias("top")).select(F.inline("top").alias("word", "n_est"))
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_est"), "word")).alias("rank"), "word", "n_est")


def run_grid(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Cluster-count lists read into runs: file_name, line_no, run_id, k, restart.

    Invalid lines are reported as a table at ``report``, a fresh folder in the
    work folder by default.
    """
    requests = read_table(spark, data_dir, "k_requests")
    invalid_requests(requests).write.parquet(report or work_path(spark, "invalid-requests"))
    return parse_grid(requests)


def point_lines_read(spark: SparkSession, data_dir: str, width: int = 14, report: str | None = None) -> DataFrame:
    """Well-formed 14-value point lines, once per point_id: point_id, file_name, features.

    Malformed lines are reported as a table with their reasons at ``report``, a
    fresh folder in the work folder by default.
    """
    lines = read_table(spark, data_dir, "point_lines")
    malformed_point_lines(lines, width).write.parquet(report or work_path(spark, "malformed-point-lines"))
    return parse_point_lines(lines, width=width)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names)
# --------------------------------------------------------------------------

_TOKENS = ("CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim({t}, ' '), ' ') END")

TOKENIZE_SQL = f"""SELECT line_id, unnest(range(0, len(toks)))::INTEGER AS pos, unnest(toks) AS word
FROM (SELECT line_id, {_TOKENS.format(t='text')} AS toks FROM text_lines)"""

WORD_COUNT_SQL = f"""SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS.format(t='text')}) AS word FROM text_lines) GROUP BY word"""

TOP_WORDS_SQL = f"""SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"""

PAIRS_WRITE_SQL = f"SELECT word, '(' || word || ',' || n || ')' AS line FROM ({WORD_COUNT_SQL})"

APPROX_DISTINCT_WORDS_EXACT_SQL = f"SELECT count(*) AS n_distinct FROM ({WORD_COUNT_SQL})"

DOCUMENTS_WORD_COUNT_SQL = f"""WITH lines AS (
  SELECT unnest(CASE WHEN text = '' THEN []::VARCHAR[]
                     ELSE string_split(CASE WHEN suffix(text, chr(10)) THEN text[1:len(text) - 1] ELSE text END, chr(10))
                END) AS line
  FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS.format(t='line')}) AS word FROM lines) GROUP BY word"""

RUN_GRID_SQL = """WITH v AS (
  SELECT file_name, line_no, trim(value, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS t FROM k_requests
), ok AS (
  SELECT file_name, line_no, CAST(t AS BIGINT) AS k FROM v
  WHERE regexp_full_match(t, '[0-9]+') AND length(t) <= 10 AND CAST(t AS BIGINT) BETWEEN 2 AND 2147483647
)
SELECT file_name, line_no,
       (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::INTEGER AS run_id,
       k::INTEGER AS k,
       (row_number() OVER (PARTITION BY file_name, k ORDER BY line_no) - 1)::INTEGER AS restart
FROM ok"""

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINT_LINES_READ_SQL = f"""WITH p AS (
  SELECT point_id, file_name,
         list_transform(string_split(trim(line, {_WS}), ','), lambda v: trim(v, {_WS})) AS vals
  FROM point_lines
), ok AS (
  SELECT DISTINCT point_id, file_name, vals FROM p
  WHERE len(vals) = 14
    AND list_bool_and(list_transform(vals, lambda v: regexp_full_match(v, '{_NUM}') AND isfinite(TRY_CAST(v AS DOUBLE))))
)
SELECT point_id, file_name, list_transform(vals, lambda v: CAST(v AS DOUBLE)) AS features FROM ok"""
