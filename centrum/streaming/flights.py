"""Streaming jobs over flight deliveries.

All read a folder of arriving flight files with the explicit flight schema
(no inference) and process it in micro-batches; ``trigger_once=True`` runs
until everything present has been processed (``availableNow``), otherwise
the query keeps running and its handle is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centrum.functions.numbers import WHITESPACE, parse_finite
from centrum.operators import nearest
from centrum.operators.kmeans import Run, expand_points
from centrum.operators.scaling import ScalerStats, scale_minmax
from centrum.operators.validation import feature_errors
from centrum.schema import FEATURES, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from centrum.session import read_if_exists
from centrum.streaming.changes import latest_per_key, read_changes, write_changes

TYPED_COLUMNS = ["record_id", "loaded_at", "UniqueCarrier", "Origin", "Dest", *FEATURES]


def flight_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Arriving flight deliveries as a stream, read with the flight schema."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --------------------------------------------------------------------------
# Ingest: typed feature table with upserts and deletes, plus quarantine
# --------------------------------------------------------------------------

def _typed_changes(batch: DataFrame) -> DataFrame:
    """Per record of the batch, its latest delivery: typed features and ``valid``."""
    latest = latest_per_key(batch, ["record_id"], ["loaded_at"], [c for c in FLIGHT_COLUMNS if c != "record_id"])
    numbers = F.transform(F.array(*FEATURES), parse_finite)
    # A generator, so that every cell is parsed once for both its value and ``valid``.
    typed = F.inline(F.transform(F.array(numbers), lambda v: F.struct(
        *[v[i].alias(c) for i, c in enumerate(FEATURES)], F.forall(v, lambda x: x.isNotNull()).alias("valid"))))
    carrier = F.upper(F.btrim("UniqueCarrier", F.lit(WHITESPACE))).alias("UniqueCarrier")
    return latest.select("record_id", "loaded_at", carrier, "Origin", "Dest", typed)


def _quarantine_rows(batch: DataFrame) -> DataFrame:
    checked = feature_errors(batch.select("record_id", "loaded_at", "source_file", *FEATURES))
    return checked.where("n_bad > 0").select("record_id", "loaded_at", "source_file", "bad_column", "bad_value")


def ingest(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None,
           trigger_once: bool = True) -> StreamingQuery:
    """Load arriving deliveries into the typed feature table at ``output/features``.

    Every micro-batch writes, per record, its latest delivery (typed, with a
    validity flag) as a change set, and appends its invalid deliveries to
    ``output/quarantine``.  ``features_table`` merges the change sets: per
    record the latest delivery wins, and a record whose latest delivery is
    invalid is absent even if an earlier version was valid.
    """
    stream = flight_stream(spark, source, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_changes(_typed_changes(batch), f"{output}/features", batch_id)
            write_changes(_quarantine_rows(batch).dropDuplicates(["record_id", "loaded_at"]),
                          f"{output}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger_once)


def features_table(spark: SparkSession, output: str) -> DataFrame:
    """The current typed feature table: one row per record whose latest delivery is valid."""
    changes = read_changes(spark, f"{output}/features")
    cols = [c for c in TYPED_COLUMNS if c != "record_id"] + ["valid"]
    merged = latest_per_key(changes, ["record_id"], ["loaded_at"], cols)
    return merged.where("valid").select(*TYPED_COLUMNS)


def quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """Every distinct invalid delivery seen so far, superseded ones included."""
    return read_changes(spark, f"{output}/quarantine").select(
        "record_id", "loaded_at", "source_file", "bad_column", "bad_value").dropDuplicates(["record_id", "loaded_at"])


# --------------------------------------------------------------------------
# Deduplication and quarantine as append-only streams
# --------------------------------------------------------------------------

def dedupe_deliveries(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None, lateness: str | None = None,
                      trigger_once: bool = True) -> StreamingQuery:
    """Pass each delivery on once: repeated (record_id, loaded_at) rows are dropped.

    The stream remembers every delivery's key, so deliveries may arrive in any
    order.  With ``lateness`` it forgets a key once it has moved that far past
    its load time, and drops deliveries that arrive later still.
    Appends to a parquet table at ``output`` (exactly once with the checkpoint).
    """
    deduped = _distinct_deliveries(flight_stream(spark, source, files_per_batch), lateness)
    writer = deduped.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger_once)


def _distinct_deliveries(stream: DataFrame, lateness: str | None) -> DataFrame:
    """Drop repeated (record_id, loaded_at) deliveries, with state bounded by ``lateness`` if given.

    Watermarks need a zoned timestamp, so the load time is also carried as
    one (``_event``) for the watermark and the state key, then dropped.
    """
    if lateness is None:
        return stream.dropDuplicates(["record_id", "loaded_at"])
    with_event = stream.withColumn("_event", F.col("loaded_at").cast("timestamp"))
    deduped = with_event.withWatermark("_event", lateness).dropDuplicates(["record_id", "loaded_at", "_event"])
    return deduped.drop("_event")


def quarantine_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None, lateness: str | None = None,
                      trigger_once: bool = True) -> StreamingQuery:
    """Divert every distinct delivery with an invalid feature to a quarantine table,
    with the first invalid column and its raw value.  Only their keys are remembered
    (``lateness`` as in ``dedupe_deliveries``)."""
    bad = _distinct_deliveries(_quarantine_rows(flight_stream(spark, source, files_per_batch)), lateness)
    writer = bad.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger_once)


# --------------------------------------------------------------------------
# Cluster assignment against a fixed model
# --------------------------------------------------------------------------

def assign_stream(spark: SparkSession, source: str, output: str, checkpoint: str, model: Run, stats: ScalerStats,
                  files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep one current cluster assignment per record for arriving deliveries.

    The model (centres) and the scaling statistics are loaded once, before
    the stream starts.  Per batch, each record's latest delivery is scaled
    and assigned; the change set holds (record_id, loaded_at, valid, cluster,
    distance), and ``assignments_table`` keeps the latest per record, valid only.
    """
    stream = flight_stream(spark, source, files_per_batch)
    d = len(FEATURES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = _typed_changes(batch)
        points = typed.select("record_id", "loaded_at", "valid",
                              F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in FEATURES]).alias("features"))
        scaled = scale_minmax(points, stats)
        px = expand_points(scaled, d, keep=("record_id", "loaded_at", "valid"))
        assigned = nearest.assign_points(px, [model], d, keep=("record_id", "loaded_at", "valid"))
        out = assigned.select("record_id", "loaded_at", "valid", "cluster", F.sqrt("d2").alias("distance"))
        write_changes(out, f"{output}/assignments", batch_id)

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger_once)


def assignments_table(spark: SparkSession, output: str) -> DataFrame:
    changes = read_changes(spark, f"{output}/assignments")
    merged = latest_per_key(changes, ["record_id"], ["loaded_at"], ["loaded_at", "valid", "cluster", "distance"])
    return merged.where("valid").select("record_id", "cluster", "distance")


# --------------------------------------------------------------------------
# Daily delay averages
# --------------------------------------------------------------------------

def daily_delay_by_origin(spark: SparkSession, source: str, output: str, checkpoint: str,
                          allowance_days: int = 7, files_per_batch: int | None = None, year: int = 2026,
                          trigger_once: bool = True) -> StreamingQuery:
    """Keep arrival delays by origin and flight day up to date as deliveries arrive.

    A day closes once a flight more than ``allowance_days`` younger has been
    seen in an earlier micro-batch.  Deliveries for closed days are kept apart
    as late, corrections included.  ``daily_delays_table`` gives the averages.
    """
    stream = flight_stream(spark, source, files_per_batch)
    day = parse_finite("DayofYear")
    day = F.when((day == F.floor(day)) & (day >= 1) & (day <= 366), day.cast("int"))
    flight_day = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), day - 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("record_id", "loaded_at", "Origin", flight_day.alias("flight_day"),
                              parse_finite("ArrDelay").alias("arr_delay")).persist()
        try:
            seen = read_if_exists(spark, f"{output}/newest/changes")
            newest = None if seen is None else seen.where(F.col("batch_id") < batch_id).agg(F.max("flight_day")).first()[0]
            late = F.coalesce(F.date_add("flight_day", allowance_days) < F.lit(newest).cast("date"), F.lit(False))
            write_changes(events.withColumn("late", late).dropDuplicates(["record_id", "loaded_at"]), f"{output}/delays", batch_id)
            write_changes(events.agg(F.max("flight_day").alias("flight_day")), f"{output}/newest", batch_id)
        finally:
            events.unpersist()

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger_once)


def daily_delays_table(spark: SparkSession, output: str) -> DataFrame:
    """Per origin and flight day, open days included: n flights with a known delay, their
    average delay, and n_late, the deliveries that came after the day had closed.

    The latest delivery of a record that came in time counts.
    """
    changes = read_changes(spark, f"{output}/delays")
    current = latest_per_key(changes.where("not late"), ["record_id"], ["loaded_at"], ["Origin", "flight_day", "arr_delay"])
    late = changes.where("late").select("record_id", "loaded_at", "Origin", "flight_day").distinct()
    rows = current.where("flight_day is not null and arr_delay is not null").select("Origin", "flight_day", "arr_delay", F.lit(0).alias("late"))
    rows = rows.union(late.select("Origin", "flight_day", F.lit(None).cast("double"), F.lit(1)))
    return rows.groupBy("Origin", F.date_format("flight_day", "yyyy-MM-dd").alias("flight_day")).agg(
        F.count("arr_delay").alias("n"), F.avg("arr_delay").alias("avg_arr_delay"), F.sum("late").alias("n_late"))
