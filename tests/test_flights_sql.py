"""Flight preparation queries against their reference SQL, on the regular and the odd tables."""

import pytest

from centrum.plans import flights
from tests.oracle import assert_same

CASES = [
    (flights.select_features, flights.SELECT_FEATURES_SQL),
    (flights.cast_features, flights.CAST_FEATURES_SQL),
    (flights.current_flight_versions, flights.CURRENT_FLIGHT_VERSIONS_SQL),
    (flights.current_flight_versions_table, flights.CURRENT_FLIGHT_VERSIONS_SQL),
    (flights.flight_points, flights.FLIGHT_POINTS_SQL),
    (flights.flight_points_scaled, flights.FLIGHT_POINTS_SCALED_SQL),
    (flights.row_count, flights.ROW_COUNT_SQL),
    (flights.feature_validity_report, flights.FEATURE_VALIDITY_REPORT_SQL),
    (flights.flight_quarantine, flights.FLIGHT_QUARANTINE_SQL),
    (flights.flight_quarantine_table, flights.FLIGHT_QUARANTINE_SQL),
    (flights.flatten_features, flights.FLATTEN_FEATURES_SQL),
    (flights.scaler_stats, flights.SCALER_STATS_SQL),
    (flights.scale_zscore, flights.SCALE_ZSCORE_SQL),
    (flights.scale_unit_std, flights.SCALE_UNIT_STD_SQL),
    (flights.scale_with_saved_stats, flights.SCALE_WITH_SAVED_STATS_SQL),
    (flights.late_arrival_report, flights.LATE_ARRIVAL_REPORT_SQL),
    (flights.flight_features_load, flights.FLIGHT_FEATURES_LOAD_SQL),
    (flights.feature_scaling_job, flights.FEATURE_SCALING_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
