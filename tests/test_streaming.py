"""Streaming jobs stopped and restarted between deliveries end with the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterlex.plans import stream_queries, stream_sql, trip_sql, word_sql
from meterlex.sources.lexical import load_dictionary
from meterlex.streaming import trips as st
from meterlex.streaming import words as sw
from tests.compare import assert_same_bag


def _deliver_in_two_waves(spark, table_path, landing, run):
    """Write half of a table's rows as files, run the job to the end, then the other
    half, and run it again on the same checkpoint (a stop and a restart)."""
    rows = spark.read.parquet(table_path)
    half = F.abs(F.xxhash64(*rows.columns)) % 2 == 0
    rows.where(half).repartition(3).write.mode("append").parquet(landing)
    run()
    rows.where(~half).repartition(3).write.mode("append").parquet(landing)
    run()


@pytest.fixture()
def dirs(scratch_dir):
    return {k: os.path.join(scratch_dir, k) for k in ("landing", "out", "cp")}


def _trip_job(spark, sf001, dirs, job):
    _deliver_in_two_waves(
        spark,
        os.path.join(sf001, "taxi_trips.parquet"),
        dirs["landing"],
        lambda: job(spark, dirs["landing"], dirs["out"], dirs["cp"], max_files_per_trigger=2),
    )


def test_clean_trips_exactly_once(spark, sf001, dirs):
    _trip_job(spark, sf001, dirs, st.stream_clean_trips)
    assert_same_bag(spark.read.parquet(dirs["out"]), sf001, trip_sql.CLEAN_TRIPS)


def test_vendor_month_earnings(spark, sf001, dirs):
    _trip_job(spark, sf001, dirs, st.stream_vendor_month_earnings)
    out = st.read_vendor_month_earnings(spark, dirs["out"])
    assert_same_bag(out, sf001, trip_sql.EARNINGS_PER_MILE_MONTHLY)


def test_canceled_counts(spark, sf001, dirs):
    _trip_job(spark, sf001, dirs, st.stream_canceled_counts)
    assert_same_bag(st.read_canceled_counts(spark, dirs["out"]), sf001, stream_sql.STREAMING_CANCELED_COUNTS)


def test_hourly_zone_demand(spark, sf001, dirs):
    _trip_job(spark, sf001, dirs, st.stream_hourly_zone_demand)
    out = st.read_hourly_zone_demand(spark, dirs["out"])
    assert_same_bag(out, sf001, stream_sql.STREAMING_HOURLY_ZONE_DEMAND)


def test_quarantine(spark, sf001, dirs):
    _trip_job(spark, sf001, dirs, st.stream_trip_quarantine)
    assert_same_bag(st.read_trip_quarantine(spark, dirs["out"]), sf001, trip_sql.VALIDATE_TRIPS_QUARANTINE)


def test_dedupe_emits_each_record_once(spark, sf001, dirs):
    _trip_job(spark, sf001, dirs, st.stream_dedupe_trips)
    assert_same_bag(spark.read.parquet(dirs["out"]), sf001, stream_sql.STREAMING_DEDUPE_TRIPS)


def test_word_counts(spark, sf001, dirs):
    d = load_dictionary(spark, sf001)
    _deliver_in_two_waves(
        spark,
        os.path.join(sf001, "corpus_lines.parquet"),
        dirs["landing"],
        lambda: sw.stream_word_counts(
            spark, dirs["landing"], d, dirs["out"], dirs["cp"], max_files_per_trigger=2
        ),
    )
    assert_same_bag(sw.read_word_counts(spark, dirs["out"]), sf001, word_sql.WORD_COUNTS)


def test_month_by_month_upsert_in_any_order_with_redelivery(spark, sf001, scratch_dir):
    from meterlex.operators.cleaning import clean_trips
    from meterlex.plans.maintenance import read_vendor_month_summary, upsert_vendor_month_summary
    from meterlex.sources.trips import load_trips

    out = os.path.join(scratch_dir, "summary")
    clean = clean_trips(load_trips(spark, sf001))
    for month in [7, 2, 12, 1, 5, 9, 3, 11, 4, 2, 8, 6, 10, 7]:
        upsert_vendor_month_summary(clean.where(F.col("month") == month), out)
    assert_same_bag(read_vendor_month_summary(spark, out), sf001, stream_sql.VENDOR_MONTH_SUMMARY_UPSERT)


def test_incremental_load_takes_each_file_once(spark, scratch_dir):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

    from meterlex.plans.maintenance import load_new_month_files, loaded_files_report

    # Made-up monthly files that name their columns as delivered files do.
    def month_file(month, rows):
        ts = dt.datetime(2023, month, 3, 8, 0)
        return pa.table(
            {
                "VendorID": pa.array([1] * rows, pa.int64()),
                "tpep_pickup_datetime": pa.array([ts] * rows, pa.timestamp("us")),
                "trip_distance": pa.array([1.0] * rows),
                "total_amount": pa.array([10.0] * rows),
            }
        )

    file_schema = StructType(
        [
            StructField("VendorID", LongType()),
            StructField("tpep_pickup_datetime", TimestampNTZType()),
            StructField("trip_distance", DoubleType()),
            StructField("total_amount", DoubleType()),
        ]
    )
    landing, table, cp = (os.path.join(scratch_dir, k) for k in ("landing", "trips", "cp"))
    os.makedirs(landing)
    pq.write_table(month_file(1, 3), os.path.join(landing, "taxi_2023-01.parquet"))
    pq.write_table(month_file(2, 2), os.path.join(landing, "taxi_2023-02.parquet"))
    load_new_month_files(spark, landing, table, cp, file_schema)
    # January arrives again under the same name, March is new; the job restarts.
    pq.write_table(month_file(1, 3), os.path.join(landing, "taxi_2023-01.parquet"))
    pq.write_table(month_file(3, 4), os.path.join(landing, "taxi_2023-03.parquet"))
    load_new_month_files(spark, landing, table, cp, file_schema, max_files_per_trigger=1)
    got = {(r["month"], r["source_file"]): (r["rows"], r["amount"]) for r in loaded_files_report(spark, table).collect()}
    assert got == {
        (1, "taxi_2023-01.parquet"): (3, 30.0),
        (2, "taxi_2023-02.parquet"): (2, 20.0),
        (3, "taxi_2023-03.parquet"): (4, 40.0),
    }
    assert spark.read.parquet(table).where("vendor_id = 1").count() == 9


def test_late_trips_withdraw_alerts_for_silent_vendors(spark, sf0001, scratch_dir):
    import datetime as dt

    from meterlex.sources.trips import RAW_TRIP_SCHEMA
    from meterlex.streaming.silence import read_alert_changes, read_vendor_silence, stream_vendor_silence

    # Made-up pickups of two vendors: (vendor, day of March, hour), one row twice, one of another year.
    deliveries = [
        [(1, 1, 0), (1, 1, 0), (1, 5, 0), (2, 1, 0), (2, 2, 0), (None, 9, 0)],
        [(1, 3, 0), (2, 4, 12), (1, 5, 2)],
        [(1, 2, 0), (1, 4, 0)],
    ]
    moment = lambda day, hour: dt.datetime(2023, 3, day, hour)
    landing, out, checkpoint = (f"{scratch_dir}/{k}" for k in ("landing", "out", "checkpoint"))
    expected_alerts = [{(1, 1), (2, 2)}, {(1, 1), (1, 3), (2, 2)}, {(2, 2)}]
    for rows, alerts in zip(deliveries, expected_alerts):
        trips = [{"vendor_id": v, "pickup_ts": moment(d, h)} for v, d, h in rows] + [{"vendor_id": 1, "pickup_ts": dt.datetime(2041, 1, 1)}]
        spark.createDataFrame(trips, RAW_TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        # Each delivery is a run of its own, which goes on from the saved state.
        stream_vendor_silence(spark, landing, out, checkpoint, 2023)
        assert {(r.vendor_id, r.last_ts.day) for r in read_vendor_silence(spark, out).collect()} == alerts
    rows = {r.vendor_id: r for r in read_vendor_silence(spark, out).collect()}
    assert (rows[2].alert_ts, rows[2].next_ts) == (moment(3, 0), moment(4, 12))
    changes = [(r.batch_id, r.change, r.vendor_id, r.last_ts.day) for r in read_alert_changes(spark, out).collect()]
    batches = sorted({c[0] for c in changes})
    assert (batches[0], "raised", 1, 1) in changes and (batches[-1], "withdrawn", 1, 1) in changes


def test_vendor_silences_of_all_trips(spark, sf001):
    assert_same_bag(stream_queries.streaming_vendor_silence(spark, sf001), sf001, stream_sql.STREAMING_VENDOR_SILENCE)
