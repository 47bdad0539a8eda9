"""Streaming jobs against their batch counterparts, across batch sizes and restarts."""

import datetime as dt

import pytest

from centrum.operators.versions import current_versions
from centrum.plans.jobs import typed_flights
from centrum.schema import FEATURES, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from centrum.streaming import flights as sf
from centrum.streaming import text as st
from centrum.operators.text import word_count
from centrum.streaming.text import TEXT_LINE_SCHEMA


def flight_row(rid, minute, arr_delay="5", bad=None):
    t = dt.datetime(2026, 3, 1, 0, 0) + dt.timedelta(minutes=minute)
    vals = {c: "10" for c in FEATURES}
    vals["DayofYear"] = "60"
    vals["ArrDelay"] = arr_delay
    if bad:
        vals[bad] = "NA"
    return (rid, t, "f.csv", " nv01", "1", "T", "AAA", "BBB", *[vals[c] for c in FEATURES], "0", "0")


# Made-up deliveries: copies, a correction, a record whose newest version is
# invalid, and a correction arriving before the version it replaces.
ROWS = [
    flight_row(1, 0), flight_row(1, 0), flight_row(2, 1), flight_row(3, 2),
    flight_row(1, 30, arr_delay="9"), flight_row(3, 40, bad="TaxiIn"), flight_row(4, 50, bad="DepTime"),
    flight_row(5, 90, arr_delay="1"), flight_row(5, 60, arr_delay="2"), flight_row(6, 70),
]


def land(spark, path, rows, schema, n_files):
    size = (len(rows) + n_files - 1) // n_files
    for i in range(n_files):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{path}/slice={i:03d}")
    return f"{path}/slice=*"


def batch_features(spark):
    df = spark.createDataFrame(ROWS, FLIGHT_SCHEMA)
    return sorted(tuple(r) for r in typed_flights(current_versions(df)).collect())


@pytest.mark.parametrize("files,per_batch", [(1, None), (5, 1), (5, 2)])
def test_ingest_equals_batch_load(spark, tmp_path, files, per_batch):
    source = land(spark, str(tmp_path / "in"), ROWS, FLIGHT_SCHEMA, files)
    out = str(tmp_path / "out")
    sf.ingest(spark, source, out, str(tmp_path / "cp"), files_per_batch=per_batch)
    got = sorted(tuple(r) for r in sf.features_table(spark, out).collect())
    assert got == batch_features(spark)
    assert {r.record_id for r in sf.features_table(spark, out).collect()} == {1, 2, 5, 6}


def test_ingest_restart_neither_loses_nor_repeats(spark, tmp_path):
    path = str(tmp_path / "in")
    source = land(spark, path, ROWS[:5], FLIGHT_SCHEMA, 2)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    sf.ingest(spark, source, out, cp, files_per_batch=1)
    for i, chunk in enumerate([ROWS[5:8], ROWS[8:]]):
        spark.createDataFrame(chunk, FLIGHT_SCHEMA).coalesce(1).write.parquet(f"{path}/slice={10 + i:03d}")
    sf.ingest(spark, source, out, cp, files_per_batch=1)
    sf.ingest(spark, source, out, cp, files_per_batch=1)
    got = sorted(tuple(r) for r in sf.features_table(spark, out).collect())
    assert got == batch_features(spark)
    quarantined = sf.quarantine_table(spark, out).collect()
    assert sorted((r.record_id, r.bad_column) for r in quarantined) == [(3, "TaxiIn"), (4, "DepTime")]


def test_dedupe_equals_distinct_rows(spark, tmp_path):
    source = land(spark, str(tmp_path / "in"), ROWS, FLIGHT_SCHEMA, 4)
    out = str(tmp_path / "out")
    sf.dedupe_deliveries(spark, source, out, str(tmp_path / "cp"), files_per_batch=1)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*FLIGHT_COLUMNS).collect())
    want = sorted(set(tuple(r) for r in spark.createDataFrame(ROWS, FLIGHT_SCHEMA).collect()))
    assert got == want


def test_deliveries_loaded_days_earlier_are_kept(spark, tmp_path):
    days = 24 * 60
    rows = [flight_row(1, 20 * days), flight_row(2, 21 * days, bad="TaxiIn"), flight_row(3, 0), flight_row(4, 1, bad="TaxiIn"), flight_row(3, 0)]
    source = land(spark, str(tmp_path / "in"), rows, FLIGHT_SCHEMA, 5)
    sf.dedupe_deliveries(spark, source, str(tmp_path / "once"), str(tmp_path / "cp1"), files_per_batch=1)
    assert sorted(r.record_id for r in spark.read.parquet(str(tmp_path / "once")).collect()) == [1, 2, 3, 4]
    sf.quarantine_stream(spark, source, str(tmp_path / "bad"), str(tmp_path / "cp2"), files_per_batch=1)
    assert sorted(r.record_id for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [2, 4]


def test_daily_delays_with_correction_late_delivery_and_open_day(spark, tmp_path):
    def delivery(rid, minute, day, delay):
        row = list(flight_row(rid, minute, arr_delay=delay))
        row[FLIGHT_COLUMNS.index("DayofYear")] = day
        return tuple(row)

    # Made-up deliveries, one file each: 1 is corrected in time, 2 is delivered
    # twice, 4 opens a day far ahead, 5 and a correction of 1 come after day 60 closed.
    rows = [delivery(1, 0, "60", "10"), delivery(1, 5, "60", "20"), delivery(2, 6, "60", "40"), delivery(2, 6, "60", "40"),
            delivery(3, 7, "60", "NA"), delivery(4, 8, "80", "7"), delivery(5, 9, "60", "99"), delivery(1, 10, "60", "99")]
    source = land(spark, str(tmp_path / "in"), rows, FLIGHT_SCHEMA, len(rows))
    out = str(tmp_path / "out")
    sf.daily_delay_by_origin(spark, source, out, str(tmp_path / "cp"), files_per_batch=1)
    got = sorted(tuple(r) for r in sf.daily_delays_table(spark, out).collect())
    assert got == [("AAA", "2026-03-01", 2, 30.0, 2), ("AAA", "2026-03-21", 1, 7.0, 0)]


def test_running_word_count(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1)
    # Made-up note lines, a repeated line and a line of spaces among them.
    texts = ["a b", "a  c", "", "   ", "b\tb a", "a b"]
    rows = [(i, "n.txt", i + 1, t0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]
    source = land(spark, str(tmp_path / "in"), rows, TEXT_LINE_SCHEMA, 3)
    out = str(tmp_path / "out")
    st.running_word_count(spark, source, out, str(tmp_path / "cp"), files_per_batch=1)
    got = sorted(tuple(r) for r in st.word_counts_table(spark, out).collect())
    want = sorted(tuple(r) for r in word_count(spark.createDataFrame(rows, TEXT_LINE_SCHEMA)).collect())
    assert got == want
