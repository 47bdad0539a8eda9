"""Quality rules: boilerplate lines that a host repeats across its documents, and text statistics.

Lines are normalised and hashed, and the distinct documents that hold a line are
counted for each host.  Lines above the host's limit are removed; a document of
which too little is left is rejected, as is one that fails the basic rules on
length and repetition.  Exact copies of a document count once, so that a
duplicated page doesn't make its own lines boilerplate.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.session import stored

_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs(.., text)`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words instead of the text.

    ``n_repeat_words`` counts the words in 3-word windows that the text has
    twice or more: windows are sorted by their hash, equal neighbours give their
    places, and each place adds the words not covered before.
    """
    kept = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    bare = text
    for space in " \t\n\x0b\x0c\r":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    words = docs.select(
        *kept, F.array_remove(F.split(text, _SPACES), "").alias("words"), F.length(bare).alias("word_chars"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    kept += ["word_chars", "n_symbols", "n_dup_lines"]
    second, third = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), F.slice("words", 3, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with("words", second, lambda a, b: F.xxhash64(a, b))
    windows = F.transform(F.slice(F.zip_with(pairs, third, lambda h, c: F.xxhash64(h, c)), 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    in_order = words.select(*kept, F.size("words").alias("n_words"), F.sort_array(windows).alias("windows"))
    twice = F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.array_sort(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")))["n"]
    return in_order.select(*(F.col(c).cast("long") if c in kept[-3:] else F.col(c) for c in kept), F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_repeat_words"))


def _line_key(line: Column) -> Column:
    """Hash of a line in lower case with its digits as 0 and single spaces."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), _SPACES, " ")))


def judge_documents(
    docs: DataFrame, host: Column, least_docs: int = 20, share: float = 0.05, most_docs: int = 10_000, least_left: float = 0.5, least_words: int = 50, most_repeated: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: (id, key, text statistics, base_failed, removed_lines, kept).

    A line goes if ``least_docs`` distinct documents of its host hold it and
    these are more than ``share`` of the host's documents or more than
    ``most_docs``.  ``removed_lines`` numbers
    those lines from 0, and ``kept`` is false if less than ``least_left`` of the
    text's characters is left or a basic rule fails.  A null text has no words;
    documents without a host are one host; ``key`` is a hash of id and text.
    Repeated rows are judged alike, as if each were alone.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.col(text_col).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))
    lines = docs.where("text IS NOT NULL").select("key", "host", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(_WORD))
    lines = stored(lines.select("key", "host", "copy", "line_no", _line_key(F.col("line")).alias("line"), F.length("line").alias("chars")), "lines")
    sizes = lines.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("docs"))
    holders = lines.select("host", "line", "copy").distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs)
    frequent = stored(holders.join(sizes, "host").where((F.col("n") > F.col("docs") * share) | (F.col("n") > most_docs)).select("host", "line"), "frequent-lines")
    gone = lines.join(frequent, ["host", "line"]).groupBy("key", "host").agg(F.array_sort(F.collect_set(F.struct("line_no", "chars"))).alias("lines"))
    gone = gone.select("key", "host", F.col("lines.line_no").alias("removed_lines"), F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"]).alias("gone"))

    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    counted = text_statistics(docs.withColumn("chars", F.length("text"))).withColumn("base_failed", base_failed)
    depleted = F.coalesce(F.col("gone") > F.col("chars") * (1 - least_left), F.lit(False))
    return counted.join(gone, ["key", "host"], "left").select(
        F.col("id").alias(id_col), "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"), (~F.col("base_failed") & ~depleted).alias("kept"))
