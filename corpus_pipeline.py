"""Preparation of a training corpus in stages, each of which works on what the one before has kept.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, personal data becomes pseudonyms,
and what is left is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import decontamination, ngram_join, packing, pseudonyms, queries, toxicity
from centrum.session import stored


def _row_key() -> Column:
    """The operators' key of a row: ids may repeat, so decisions hold for an id with its text."""
    return F.xxhash64("doc_id", "text")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, data_dir, docs))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document, by id, of each group of near duplicates; texts without words have no duplicates."""
    groups = stored(ngram_join.similar_groups(docs, 5, 0.75), "near-duplicates")
    later = stored(groups.where("key <> first_key").select("key").distinct(), "later-copies")
    repeated = stored(groups.where("n_ngrams > 0 AND key = first_key").groupBy("key").count().where("count > 1").select("key"), "repeated-rows")
    kept = docs.withColumn("key", _row_key()).join(later, "key", "left_anti")
    once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return kept.join(repeated, "key", "left_anti").unionByName(once).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), 10)
    found = stored(found.where("n_hit > 0").select("key").distinct(), "contaminated")
    return docs.withColumn("key", _row_key()).join(found, "key", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    new = pseudonyms.replace_personal_data(docs, queries.pseudonym_key(spark))
    return new.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, starting from the documents of ``data_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
