"""Queries over the raw flight deliveries: versions, validation, points, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import parse_finite
from centrum.operators import scaling, validation
from centrum.operators.vectors import flatten_long
from centrum.operators.versions import current_versions
from centrum.plans import inputs
from centrum.plans import sqltext as _q
from centrum.schema import FEATURES, FLIGHT_COLUMNS


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the 13 raw feature columns, by name, every row kept."""
    return validation.select_features(inputs.flights(spark, data_dir))


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 features as doubles (null when invalid) and a ``valid`` flag, every row kept."""
    return validation.cast_features(inputs.flights(spark, data_dir))


def current_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per record_id: the latest delivery, all columns unchanged."""
    return current_versions(inputs.flights(spark, data_dir)).select(*FLIGHT_COLUMNS)


def feature_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: valid, null, blank and other-text cells over current records."""
    cur = inputs.current_flights(spark, data_dir, FEATURES)
    return validation.validity_report(cur)


def flight_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with an invalid feature: the first bad column, its raw value, the number of bad ones."""
    cur = inputs.current_flights(spark, data_dir, ["source_file", *FEATURES])
    return validation.quarantine(cur)


def flight_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current records as ``record_id, features`` (13 doubles)."""
    return inputs.flight_points(spark, data_dir)


def flight_points_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight points min-max scaled per feature into [0, 1]."""
    return inputs.scaled_flight_points(spark, data_dir).points


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct records and valid points, in one row.

    One per-record aggregate carries the number of deliveries and the current
    version; a second, global aggregate adds them up.  One scan, one shuffle.
    """
    raw = inputs.flights(spark, data_dir)
    latest = F.max(F.struct("loaded_at", *FEATURES)).alias("_v")
    per_record = raw.groupBy("record_id").agg(F.count(F.lit(1)).alias("_copies"), latest)
    valid = None
    for c in FEATURES:
        cond = parse_finite(F.col(f"_v.{c}")).isNotNull()
        valid = cond if valid is None else valid & cond
    return per_record.agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(valid, 1).otherwise(0)).cast("long").alias("n_points"),
    )


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled points in long form: record_id, pos, feature name and value."""
    pts = inputs.scaled_flight_points(spark, data_dir).points
    return flatten_long(pts, FEATURES)


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: n, mean, sample std, min and max over the flight points."""
    pts = inputs.flight_points(spark, data_dir)
    return scaling.stats_table(scaling.fit_scaler(pts, FEATURES), spark)


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight points standardised to zero mean and unit sample standard deviation."""
    pts = inputs.flight_points(spark, data_dir)
    return scaling.scale_zscore(pts, scaling.fit_scaler(pts, FEATURES))


def scale_unit_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight points divided by each feature's sample standard deviation."""
    pts = inputs.flight_points(spark, data_dir)
    return scaling.scale_unit_std(pts, scaling.fit_scaler(pts, FEATURES))


def approx_feature_quantiles(spark: SparkSession, data_dir: str, probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each raw feature over the flight points.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task;
    with ``accuracy`` 10,000 the rank error is at most N / 10,000.  One pass,
    one small row back, then unpivoted to one row per feature and p.
    """
    pts = inputs.flight_points(spark, data_dir)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = pts.agg(*[F.percentile_approx(F.col("features")[i], probs, accuracy).alias(f"q{i}") for i in range(len(FEATURES))])
    rows = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"q{i}").alias("values")) for i, name in enumerate(FEATURES)
    ])
    per_feature = wide.select(F.inline(rows))
    return per_feature.select(
        "feature",
        F.posexplode("values").alias("_i", "value"),
    ).select("feature", probs[F.col("_i")].alias("p"), "value")


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = 7, year: int = 2026) -> DataFrame:
    """Per flight day: distinct deliveries, how many arrived ``late_days`` or more after the day, the largest lag."""
    raw = inputs.flights(spark, data_dir).select("record_id", "loaded_at", "DayofYear")
    deliveries = raw.dropDuplicates(["record_id", "loaded_at"])
    day = parse_finite("DayofYear")
    ok = day.isNotNull() & (day == F.floor(day)) & (day >= 1) & (day <= 366)
    flight_day = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), (F.when(ok, day).cast("int") - 1))
    # Whole days from the flight day's midnight to the load time, rounded
    # down, equal the difference of calendar dates.
    lag = F.datediff(F.to_date("loaded_at"), F.col("_day"))
    with_day = deliveries.where(ok).select("loaded_at", flight_day.alias("_day"))
    return with_day.select("_day", lag.cast("int").alias("_lag")).groupBy("_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_lag") >= late_days, 1).otherwise(0)).cast("long").alias("n_late"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    ).select(F.date_format("_day", "yyyy-MM-dd").alias("flight_day"), "n", "n_late", "max_lag_days")


def scale_with_saved_stats(spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01 00:00:00",
                           stats_path: str | None = None) -> DataFrame:
    """Min-max statistics fitted on points loaded before ``cutoff``, saved as a
    table, loaded back and applied unchanged to the points loaded later."""
    from centrum.session import work_path

    pts = inputs.flight_points(spark, data_dir, keep=("record_id", "loaded_at"))
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    old = pts.where(F.col("loaded_at") < cut)
    new = pts.where(F.col("loaded_at") >= cut).select("record_id", "features")
    path = stats_path or work_path(spark, "scaler-stats")
    scaling.fit_scaler(old, FEATURES).save(spark, path)
    saved = scaling.ScalerStats.load(spark, path)
    return scaling.scale_minmax(new, saved)


def flight_features_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw deliveries loaded into the typed feature table (current, valid records only);
    invalid current rows go to the quarantine table beside it."""
    from centrum.plans.jobs import flight_features_load as load
    from centrum.session import work_path

    result = load(spark, inputs.flights(spark, data_dir), output or work_path(spark, "flight-features"))
    return spark.read.parquet(result.features_path)


def feature_scaling_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The 13 features of valid current records min-max scaled beside record_id;
    the statistics and the scaled table are written."""
    from centrum.plans.jobs import feature_scaling_job as job
    from centrum.session import work_path

    _, scaled_path = job(spark, inputs.flights(spark, data_dir), output or work_path(spark, "feature-scaling"))
    return spark.read.parquet(scaled_path)


def current_flight_versions_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The deliveries upserted into a current-version table keyed by record_id, read back."""
    from centrum.plans.jobs import merge_current_versions
    from centrum.session import work_path

    target = merge_current_versions(spark, inputs.flights(spark, data_dir), table or work_path(spark, "current-flights"))
    return spark.read.parquet(target).select(*FLIGHT_COLUMNS)


def flight_quarantine_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The quarantined current records written to their own table, read back."""
    from centrum.session import work_path

    path = table or work_path(spark, "flight-quarantine")
    flight_quarantine(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names)
# --------------------------------------------------------------------------

_FEATURE_LIST = ", ".join(FEATURES)

SELECT_FEATURES_SQL = f"SELECT record_id, {_FEATURE_LIST} FROM flight_records"

CAST_FEATURES_SQL = (
    f"SELECT record_id, {', '.join(f'{_q.num(c)} AS {c}' for c in FEATURES)}, ({_q.all_valid()}) AS valid "
    "FROM flight_records")

CURRENT_FLIGHT_VERSIONS_SQL = f"WITH {_q.CURRENT} SELECT {', '.join(FLIGHT_COLUMNS)} FROM current"

FLIGHT_POINTS_SQL = f"WITH {_q.CURRENT}, {_q.POINTS} SELECT record_id, features FROM points"

FLIGHT_POINTS_SCALED_SQL = f"WITH {_q.CURRENT}, {_q.POINTS}, {_q.SCALED} SELECT record_id, features FROM scaled"

ROW_COUNT_SQL = f"""WITH {_q.CURRENT}, {_q.POINTS}
SELECT (SELECT count(*) FROM flight_records) AS n_rows,
       (SELECT count(DISTINCT record_id) FROM flight_records) AS n_records,
       (SELECT count(*) FROM points) AS n_points"""

FEATURE_VALIDITY_REPORT_SQL = f"""WITH {_q.CURRENT}
{" UNION ALL ".join(f'''SELECT '{c}' AS feature,
  count(*) FILTER (WHERE {_q.num(c)} IS NOT NULL) AS n_valid,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {_q.WS}) = '') AS n_blank,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {_q.WS}) <> '' AND {_q.num(c)} IS NULL) AS n_text,
  count(*) FILTER (WHERE {_q.all_valid()}) AS n_rows_all_valid
FROM current''' for c in FEATURES)}"""

FLIGHT_QUARANTINE_SQL = f"""WITH {_q.CURRENT}
SELECT record_id, loaded_at, source_file,
  CASE {" ".join(f"WHEN {_q.num(c)} IS NULL THEN '{c}'" for c in FEATURES)} END AS bad_column,
  CASE {" ".join(f"WHEN {_q.num(c)} IS NULL THEN {c}" for c in FEATURES)} END AS bad_value,
  ({" + ".join(f"CASE WHEN {_q.num(c)} IS NULL THEN 1 ELSE 0 END" for c in FEATURES)})::INTEGER AS n_bad
FROM current WHERE NOT ({_q.all_valid()})"""

FLATTEN_FEATURES_SQL = f"""WITH {_q.CURRENT}, {_q.POINTS}, {_q.SCALED}
SELECT record_id, (i - 1)::INTEGER AS pos, (['{"', '".join(FEATURES)}'])[i] AS feature, features[i] AS value
FROM scaled, range(1, {len(FEATURES) + 1}) t(i)"""

SCALER_STATS_SQL = f"""WITH {_q.CURRENT}, {_q.POINTS}
{" UNION ALL ".join(f'''SELECT '{c}' AS feature, count(*) AS n, avg(features[{i + 1}]) AS mean,
  stddev_samp(features[{i + 1}]) AS std, min(features[{i + 1}]) AS min, max(features[{i + 1}]) AS max FROM points'''
                    for i, c in enumerate(FEATURES))}"""

_ZSTATS = ", ".join(
    f"avg(features[{i + 1}]) AS m{i}, stddev_samp(features[{i + 1}]) AS s{i}" for i in range(len(FEATURES)))

SCALE_ZSCORE_SQL = f"""WITH {_q.CURRENT}, {_q.POINTS}, z AS (SELECT {_ZSTATS} FROM points)
SELECT record_id, [{", ".join(f"CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 0.0 ELSE (features[{i + 1}] - m{i}) / s{i} END"
                               for i in range(len(FEATURES)))}] AS features FROM points, z"""

SCALE_UNIT_STD_SQL = f"""WITH {_q.CURRENT}, {_q.POINTS}, z AS (SELECT {_ZSTATS} FROM points)
SELECT record_id, [{", ".join(f"CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 0.0 ELSE features[{i + 1}] / s{i} END"
                               for i in range(len(FEATURES)))}] AS features FROM points, z"""

SCALE_WITH_SAVED_STATS_SQL = f"""WITH {_q.CURRENT}, pts AS (
  SELECT record_id, loaded_at, [{", ".join(_q.num(c) for c in FEATURES)}] AS features
  FROM current WHERE {_q.all_valid()}
), old AS (SELECT * FROM pts WHERE loaded_at < TIMESTAMP '2026-07-01 00:00:00'),
st AS (SELECT {", ".join(f"min(features[{i + 1}]) AS lo{i}, max(features[{i + 1}]) AS hi{i}" for i in range(len(FEATURES)))} FROM old)
SELECT record_id, [{", ".join(f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE (features[{i + 1}] - lo{i}) / (hi{i} - lo{i}) END"
                               for i in range(len(FEATURES)))}] AS features
FROM pts, st WHERE loaded_at >= TIMESTAMP '2026-07-01 00:00:00'"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (
  SELECT DISTINCT record_id, loaded_at, {_q.num('DayofYear')} AS doy FROM flight_records
), days AS (
  SELECT loaded_at, DATE '2026-01-01' + (doy::INTEGER - 1) AS day FROM d
  WHERE doy IS NOT NULL AND doy = floor(doy) AND doy BETWEEN 1 AND 366
)
SELECT strftime(day, '%Y-%m-%d') AS flight_day, count(*) AS n,
       count(*) FILTER (WHERE date_diff('day', day, CAST(loaded_at AS DATE)) >= 7) AS n_late,
       max(date_diff('day', day, CAST(loaded_at AS DATE)))::INTEGER AS max_lag_days
FROM days GROUP BY day"""

FLIGHT_FEATURES_LOAD_SQL = f"""WITH {_q.CURRENT}
SELECT record_id, loaded_at, upper(trim(UniqueCarrier, {_q.WS})) AS UniqueCarrier, Origin, Dest,
  {", ".join(f"{_q.num(c)} AS {c}" for c in FEATURES)}
FROM current WHERE {_q.all_valid()}"""

FEATURE_SCALING_JOB_SQL = f"""WITH {_q.CURRENT}, {_q.POINTS}, {_q.SCALED}
SELECT record_id, {", ".join(f"features[{i + 1}] AS {c}_Scaled" for i, c in enumerate(FEATURES))} FROM scaled"""
