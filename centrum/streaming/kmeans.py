"""Online k-means: centres move towards each micro-batch's points.

Each batch is assigned to the current centres; per cluster the batch's
count m and mean x move the centre to ``(c * w + x * m) / (w + m)``, where
``w`` is the cluster's weight so far, multiplied by ``decay`` before each
update (1.0 weighs all history equally).  Centres and weights are saved
after every batch under ``state``; a restart resumes from the last save,
and the stream checkpoint guarantees each batch is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centrum.operators import nearest
from centrum.operators.kmeans import Run, expand_points
from centrum.operators.scaling import ScalerStats, scale_minmax
from centrum.schema import FEATURES
from centrum.session import read_if_exists
from centrum.streaming.flights import _start, _typed_changes, flight_stream

STATE_SCHEMA = "batch_id long, cluster int, center array<double>, weight double"


def _load_state(spark: SparkSession, state: str):
    saved = read_if_exists(spark, state)
    if saved is None:
        return None
    last = saved.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    latest = saved.where(F.col("batch_id") == last).dropDuplicates(["cluster"])
    rows = sorted(latest.collect(), key=lambda r: r["cluster"])
    return int(last), [list(r["center"]) for r in rows], [float(r["weight"]) for r in rows]


def online_kmeans(spark: SparkSession, source: str, state: str, checkpoint: str, seeds: Run, stats: ScalerStats,
                  decay: float = 1.0, files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    stream = flight_stream(spark, source, files_per_batch)
    d = len(FEATURES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded = _load_state(spark, state)
        if loaded is not None and loaded[0] >= batch_id:
            return
        centers, weights = (loaded[1], loaded[2]) if loaded else ([list(c) for c in seeds.centers], [0.0] * seeds.m)
        typed = _typed_changes(batch).where("valid")
        points = typed.select(F.array(*[F.col(c) for c in FEATURES]).alias("features"))
        px = expand_points(scale_minmax(points, stats), d)
        run = Run(0, seeds.k, tuple(tuple(c) for c in centers))
        totals = nearest.cluster_partials(px, [run], d).collect()
        for row in totals:
            j, m = row["cluster"], int(row["n"])
            w = weights[j] * decay
            centers[j] = [(centers[j][i] * w + row[f"_s{i}"]) / (w + m) for i in range(d)]
            weights[j] = w + m
        rows = [(int(batch_id), j, [float(v) for v in c], float(weights[j])) for j, c in enumerate(centers)]
        spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{state}/batch={batch_id}")

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger_once)


def online_centres(spark: SparkSession, state: str) -> DataFrame:
    """The latest centres: cluster, center, weight (points absorbed, after decay)."""
    loaded = _load_state(spark, state)
    if loaded is None:
        raise FileNotFoundError(f"no saved state under {state}")
    _, centers, weights = loaded
    rows = [(j, c, w) for j, (c, w) in enumerate(zip(centers, weights))]
    return spark.createDataFrame(rows, "cluster int, center array<double>, weight double")
