"""Benchmark passages in training texts, found with a positional inverted index.

Every benchmark item is cut into phrases of consecutive words.  Spark counts
how often the benchmark's terms occur in the training texts, stores the
positions of each phrase's rarest terms, shifts every position by the term's
place in the phrase, and keeps the starts on which these lists agree within a few
positions.  Only there is the text itself read, for exact phrases and for proximity matches:
the same words within a few positions.

All steps are DataFrame operations.  Positions travel as narrow rows, and terms
and phrases are ordinary tables that Spark broadcasts only if they are small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.session import stored

#: Terms of a phrase whose positions are intersected.
RAREST = 2
#: Neighbouring starts that are compared together.
SPAN = 64


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def terms(text: Column) -> Column:
    """Runs of 0-9, a-z and non-ASCII characters, A-Z lower-cased; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_phrases(items: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """(item, phrase_id, phrase) for every n consecutive words of an item; a shorter item is one phrase."""
    cut = items.select(F.col(id_col).cast("string").alias("item"), terms(F.col(text_col)).alias("terms")).where("item IS NOT NULL AND size(terms) > 0")
    at = cut.withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.size("terms") - n + 1, F.lit(1)))))
    phrase = at.select("item", F.slice("terms", F.col("at"), n).alias("phrase"))
    return phrase.select("item", F.xxhash64("phrase").alias("phrase_id"), "phrase").distinct()


def phrase_matches(docs: DataFrame, phrases: DataFrame, slack: int = 3) -> DataFrame:
    """(key, phrase_id, start, length, exact) of phrases in ``docs(key, text)``; start counts words from 0.

    A match that isn't exact has all words of the phrase within ``slack`` words
    of its place, counted from the rarest one; its start is negative if the text
    begins within the phrase.
    """
    phrases = stored(phrases.select("phrase_id", "phrase").distinct(), "phrases")
    places = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("place", "term"))
    positions = docs.select("key", F.posexplode(terms(F.col("text"))).alias("position", "term"))
    vocabulary = stored(places.select("term").distinct(), "benchmark-terms")
    counts = stored(positions.select("term").join(vocabulary, "term", "left_semi").groupBy("term").count(), "term-counts")
    # A phrase with a term that no text has can't occur.
    ranked = places.join(counts, "term").groupBy("phrase_id").agg(F.first("phrase").alias("phrase"), F.array_sort(F.collect_list(F.struct("count", "place", "term"))).alias("found"))
    ranked = ranked.where(F.size("found") == F.size("phrase"))
    anchors = stored(ranked.select("phrase_id", F.least(F.size("phrase"), F.lit(RAREST)).alias("lists"), F.posexplode(F.slice("found", 1, RAREST)).alias("list", "t")).select("phrase_id", "lists", "list", "t.term", "t.place"), "rarest-terms")

    postings = stored(positions.join(anchors.select("term").distinct(), "term", "left_semi").select("term", "key", "position"), "postings")
    starts = postings.join(anchors, "term").select("key", "phrase_id", "lists", "list", (F.col("position") - F.col("place")).alias("start")).where(F.col("start") >= -slack)
    # The rarest term's starts lie in one span each; the other term's also reach into the spans within the slack.
    reach = F.when(F.col("list") == 0, 0).otherwise(slack)
    span = lambda start: F.floor(start / SPAN)
    spans = starts.withColumn("span", F.explode(F.sequence(span(F.col("start") - reach), span(F.col("start") + reach))))
    of_list = lambda i: F.collect_set(F.when(F.col("list") == i, F.col("start")))
    both = spans.groupBy("key", "phrase_id", "span").agg(of_list(0).alias("rarest"), of_list(1).alias("other"), F.first("lists").alias("lists"))
    agree = F.filter("rarest", lambda s: (F.col("lists") == 1) | F.exists("other", lambda o: F.abs(s - o) <= slack))
    agreed = both.where("size(rarest) > 0 AND (lists = 1 OR size(other) > 0)").select("key", "phrase_id", F.explode(agree).alias("start"))
    places_of = agreed.join(phrases, "phrase_id").groupBy("key").agg(F.collect_list(F.struct("phrase_id", "start", "phrase")).alias("found"))

    texts = docs.join(places_of, "key").select("key", terms(F.col("text")).alias("terms"), "found")
    near = texts.select("key", "terms", F.explode("found").alias("f")).select("key", "terms", "f.*")
    length = F.size("phrase")
    around = F.slice("terms", F.greatest(F.col("start") + 1 - slack, F.lit(1)), length + 2 * slack)
    return near.select(
        "key", "phrase_id", "start", length.alias("length"), ((F.col("start") >= 0) & (F.slice("terms", F.greatest(F.col("start") + 1, F.lit(1)), length) == F.col("phrase"))).alias("exact"),
        (F.size(F.array_except("phrase", around)) == 0).alias("near")).where("exact OR near").drop("near").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 10, slack: int = 3, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: (id, key, n_words, n_hit, items, near_items, spans).

    ``n_hit`` counts the words inside exact occurrences of any n consecutive
    words of a benchmark item, ``items`` lists those items' ids as sorted
    strings, ``near_items`` those with proximity matches only, and ``spans``
    has start and length of each exact match; ``key`` is a hash of id and text.  Null texts have no words, items
    without words or an id match nothing, and repeated rows or ids are rows like others.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    phrases = stored(benchmark_phrases(items, n, item_col, "text"), "benchmark-phrases")
    found = stored(phrase_matches(docs.select("key", "text"), phrases, slack), "matches")
    of_items = found.join(phrases.select("phrase_id", "item"), "phrase_id").groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"), F.array_sort(F.collect_set("item")).alias("all_items"))
    spans = found.where("exact").groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    # Spans come in order, so each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"), F.greatest(a["end"], s["start"] + s["length"]).alias("end")))["n"]
    hits = of_items.join(spans, "key", "left").select("key", "items", F.array_except("all_items", "items").alias("near_items"), "spans", covered.alias("n_hit"))
    none = F.array().cast("array<string>")
    words = docs.select("id", "key", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
    return words.join(hits, "key", "left").select(
        F.col("id").alias(id_col), "key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"), F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
