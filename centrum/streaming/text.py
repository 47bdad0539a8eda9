"""Running word counts over arriving text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from centrum.operators.text import words
from centrum.streaming.changes import latest_per_key, read_changes, write_changes
from centrum.streaming.flights import _start

TEXT_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("text", StringType()),
])


def text_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(TEXT_LINE_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def running_word_count(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep word counts as streaming state; each micro-batch writes the words it
    updated, with their new totals, as a change set (``word_counts_table`` merges)."""
    counts = words(text_stream(spark, source, files_per_batch), "text").groupBy("word").count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.withColumnRenamed("count", "n"), output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    return _start(writer, checkpoint, trigger_once)


def word_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """Current counts: per word, the total written by the latest batch that touched it."""
    changes = read_changes(spark, output)
    return latest_per_key(changes, ["word"], ["batch_id"], ["batch_id", "n"]).select("word", "n")
