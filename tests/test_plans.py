"""Physical-plan checks: what is shuffled, what is read."""

from centrum.operators import kmeans as km
from centrum.operators import nearest
from centrum.plans import inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def above_cache(df) -> str:
    """The plan above the scan of cached points (the cache's own build is not part of the pass)."""
    text = plan_text(df)
    return text[:text.index("InMemoryTableScan")]


def _points(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(200)]
    return spark.createDataFrame(rows, "record_id long, features array<double>")


def test_assignment_does_not_shuffle_points(spark):
    px = km.prepare_points(_points(spark), 2, keep=("record_id",), partitions=3)
    px.count()
    run = km.Run(0, 2, ((0.0, 0.0), (5.0, 4.0)))
    plan = above_cache(km.assignment(px, [run], 2, keep=("record_id",)))
    assert "Exchange" not in plan
    px.unpersist()


def test_fit_pass_shuffles_only_partial_sums(spark):
    px = km.prepare_points(_points(spark), 2, partitions=3)
    px.count()
    run = km.Run(0, 2, ((0.0, 0.0), (5.0, 4.0)))
    combined = above_cache(nearest.cluster_partials(px, [run], 2))
    assert combined.count("Exchange") == 1 and "MapInArrow" in combined
    assert "Exchange" not in above_cache(nearest.cluster_partials(px, [run], 2, combine=False))
    px.unpersist()


def test_point_pipeline_reads_only_needed_columns(spark, sf001):
    plan = plan_text(inputs.flight_points(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0] if "ReadSchema" in plan else plan
    for unused in ("TailNum", "FlightNum", "Cancelled", "Diverted", "source_file"):
        assert unused not in read
