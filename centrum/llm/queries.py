"""The operators with production settings, as functions of a session and a folder of tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import collocations, decontamination, html_text, line_frequency, ngram_join, packing, pseudonyms, quality_mil, substring_dedup, toxicity
from centrum.llm.examples import labelled_texts

log = logging.getLogger("centrum")

#: Labelled documents that a classifier is fitted on at most.
TOXICITY_EXAMPLES = 20_000
QUALITY_EXAMPLES = 8_000
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without sequences of 35 words that occur elsewhere: word counts and a digest of what is kept."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), 35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The model learned from the labels outside the held-out fold."""
    labels = _table(spark, data_dir, "labels").where(_fold(3) != 1)
    return toxicity.learn_toxicity(labelled_texts(docs, labels, "toxic", TOXICITY_EXAMPLES))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, data_dir, docs))
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_terms", "misspelled_terms", "quoted_terms")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    model = quality_mil.learn_quality(labelled_texts(docs, labels, "quality", QUALITY_EXAMPLES))
    scored = quality_mil.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"), "n_passages")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by keyed pseudonyms."""
    return pseudonyms.replace_personal_data(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the setting ``spark.centrum.pseudonymKey``; without it they can be reversed by anyone."""
    key = spark.conf.get("spark.centrum.pseudonymKey", None)
    if not key:
        log.warning("spark.centrum.pseudonymKey is not set: anyone can reverse these pseudonyms")
    return key or "not a secret"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in 10-word phrases of benchmark items, a digest of the items, and those that it nearly holds."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more of their 5-word shingles."""
    found = ngram_join.similar_groups(_table(spark, data_dir, "documents"), 5, 0.75)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, with its source as the host."""
    found = line_frequency.judge_documents(_table(spark, data_dir, "documents"), F.col("source"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.size("removed_lines").alias("n_removed_lines"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to five words in each language, with the counts behind their scores."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))
