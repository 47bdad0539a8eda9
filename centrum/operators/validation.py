"""Validation and typing of the 13 raw flight features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.numbers import cell_status, parse_finite
from centrum.schema import FEATURES


def select_features(flights: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Keep ``keep`` and the named feature columns, in that order, chosen by name."""
    return flights.select(*keep, *features)


def cast_features(flights: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Each feature as a double (null when invalid) and ``valid``: all features valid."""
    typed = [parse_finite(c).alias(c) for c in features]
    out = flights.select(*keep, *typed)
    return out.withColumn("valid", F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features)))


def feature_errors(flights: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``bad_column``, ``bad_value`` (raw) and ``n_bad`` for the first invalid feature.

    Rows with every feature valid get ``n_bad`` = 0 and null ``bad_column``.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in features])
    bad = F.filter(cells, lambda cell: parse_finite(cell["value"]).isNull())
    # A generator, so that a filter on its columns doesn't parse the cells once more.
    return flights.select("*", F.inline(F.transform(F.array(bad), lambda found: F.struct(
        F.get(found, F.lit(0))["name"].alias("bad_column"),
        F.get(found, F.lit(0))["value"].alias("bad_value"),
        F.size(found).alias("n_bad"),
    ))))


def quarantine(flights: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("record_id", "loaded_at", "source_file")) -> DataFrame:
    """Rows with at least one invalid feature, with the first bad column and its raw value."""
    return (
        feature_errors(flights.select(*keep, *features), features)
        .where(F.col("n_bad") > 0)
        .select(*keep, "bad_column", "bad_value", "n_bad")
    )


def validity_report(flights: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: counts of valid, null, blank and other-text cells, and rows with all valid.

    One pass: every count is a conditional sum in a single aggregate, then the
    one-row result is unpivoted into one row per feature.
    """
    status = {c: cell_status(c) for c in features}
    aggs = []
    for i, c in enumerate(features):
        for kind in ("valid", "null", "blank", "text"):
            aggs.append(F.sum(F.when(status[c] == kind, 1).otherwise(0)).cast("long").alias(f"{kind}_{i}"))
    typed = flights.select(*features, *[parse_finite(c).alias(f"_p{i}") for i, c in enumerate(features)])
    all_valid = F.expr(" AND ".join(f"_p{i} IS NOT NULL" for i in range(len(features))))
    aggs.append(F.sum(F.when(all_valid, 1).otherwise(0)).cast("long").alias("all_valid"))
    wide = typed.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"valid_{i}").alias("n_valid"),
            F.col(f"null_{i}").alias("n_null"),
            F.col(f"blank_{i}").alias("n_blank"),
            F.col(f"text_{i}").alias("n_text"),
        )
        for i, c in enumerate(features)
    ])
    return wide.select(F.inline(rows), F.col("all_valid").alias("n_rows_all_valid"))


def valid_points(flights: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Rows whose features are all valid: ``keep`` columns plus ``features`` as ``array<double>``.

    Invalid rows are dropped by a generator (``explode`` of an empty array)
    rather than a filter: a filter on the parsed values would be pushed below
    the projection that parses them and parse every cell twice.
    """
    typed = flights.select(*keep, *[parse_finite(c).alias(c) for c in features])
    valid = None
    for c in features:
        cond = F.col(c).isNotNull()
        valid = cond if valid is None else valid & cond
    vector = F.array(*[F.col(c) for c in features])
    keep_or_drop = F.when(valid, F.array(vector)).otherwise(F.array().cast("array<array<double>>"))
    return typed.select(*keep, F.explode(keep_or_drop).alias("features"))
