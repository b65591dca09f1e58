"""Hand-made trips with known answers: every repair and report on eleven rows.

The rows are made up for the test; times fall on one arbitrary day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlex.operators import cleaning
from meterlex.operators import trip_summary as ts
from meterlex.sources.trips import REPORT_COLUMNS

DAY = dt.date(2023, 1, 15)

# id, vendor, month, pickup, dropoff, distance, pu, do, payment, amount
ROWS = [
    (1, 1, 1, "10:00", "10:20", 4.0, 10, 20, 1, 20.00),
    (2, 1, 1, "11:00", "11:00", 3.0, 10, 30, 2, 5.00),
    (3, 1, 2, "09:30", "09:00", 2.0, 11, 12, 0, -14.00),
    (4, 1, 2, "12:00", "12:00", 0.0, 15, 15, 3, 8.00),
    (5, 1, 2, "13:00", "13:00", 0.0, 16, 17, 1, 2.50),
    (6, 1, 3, "08:00", "08:10", 1.0, 10, 11, 1, 7.00),
    (7, 2, 1, "10:00", "10:30", 10.0, 20, 21, 1, 25.00),
    (8, 2, 2, "10:00", "10:30", 5.0, 20, 22, 3, -9.00),
    (9, 2, 2, "14:00", "14:00", 0.0, 20, 20, 2, 3.00),
    (10, 3, 1, "15:00", "15:05", 0.0, 30, 30, 2, 6.00),
    (11, None, 1, "10:00", None, 1.0, 40, 41, None, 9.00),
]


def _ts(hhmm):
    if hhmm is None:
        return None
    h, m = map(int, hhmm.split(":"))
    return dt.datetime.combine(DAY, dt.time(h, m))


@pytest.fixture(scope="module")
def raw(spark):
    data = [
        (i, v, m, _ts(p), _ts(d), dist, pu, do, pay, amt, f"taxi_2023-{m:02d}.parquet")
        for i, v, m, p, d, dist, pu, do, pay, amt in ROWS
    ]
    schema = (
        "id int, vendor_id bigint, month int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
        "trip_distance double, pu_location_id bigint, do_location_id bigint, payment_type bigint, "
        "total_amount double, source_file string"
    )
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def clean(raw):
    # The repairs of clean_trips in order, keeping the id column for the checks.
    return (
        raw.transform(cleaning.recode_payment_type)
        .transform(cleaning.zero_no_charge_amount)
        .transform(cleaning.abs_negative_amount)
        .transform(cleaning.swap_reversed_times)
        .transform(cleaning.normalize_zero_duration)
    )


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_cleaning_changes_exactly_five_rows(raw, clean):
    before, after = by_id(raw), by_id(clean)
    cols = [c for c in REPORT_COLUMNS if c != "month"]
    changed = {i for i in before if any(before[i][c] != after[i][c] for c in cols)}
    assert changed == {2, 3, 4, 5, 8}
    assert after[2]["trip_distance"] == 0.0 and after[2]["do_location_id"] == 10
    assert after[3]["pickup_ts"] == _ts("09:00") and after[3]["dropoff_ts"] == _ts("09:30")
    assert after[3]["payment_type"] == 2 and after[3]["total_amount"] == 14.0
    assert after[4]["total_amount"] == 0.0 and after[8]["total_amount"] == 0.0
    assert after[5]["do_location_id"] == 16
    assert after[11]["dropoff_ts"] is None and after[11]["payment_type"] is None


def test_clean_trips_keeps_rows_and_columns(raw):
    out = cleaning.clean_trips(raw)
    assert out.columns == REPORT_COLUMNS
    assert out.count() == len(ROWS)


def test_surcharge(clean):
    out = by_id(cleaning.card_surcharge(clean, 0.02))
    assert [out[i]["total_amount"] for i in (1, 5, 6, 7)] == [20.40, 2.55, 7.14, 25.50]
    assert out[2]["total_amount"] == 5.0 and out[11]["total_amount"] == 9.0


def test_canceled(clean):
    assert sorted(r["id"] for r in ts.canceled_trips(clean).collect()) == [2, 4, 5, 9]


def test_reports(clean):
    summary = ts.vendor_month_summary(clean)
    earnings = ts.earnings_per_mile_monthly(summary)
    got = {(r["vendor_id"], r["month"]): r["gain_per_mile"] for r in earnings.collect()}
    assert got == pytest.approx({(1, 1): 5, (1, 2): 7, (1, 3): 7, (2, 1): 2.5, (2, 2): 0, (None, 1): 9})
    assert ts.overall_avg_earnings(earnings).first()["overall_avg"] == pytest.approx(5.083333, abs=1e-6)
    avgs = {r["vendor_id"]: r["vendor_avg"] for r in ts.vendor_avg_earnings(earnings).collect()}
    assert avgs == pytest.approx({1: 6.333333, 2: 1.25, None: 9}, abs=1e-6)
    above = ts.above_average_vendors(earnings)
    assert sorted(above.collect(), key=lambda r: r["vendor_id"] or 0)[0]["vendor_id"] is None
    assert {r["vendor_id"] for r in above.collect()} == {1, None}
    canceled = ts.canceled_trips_monthly(summary, above)
    assert {(r["vendor_id"], r["month"]): r["canceled_trips"] for r in canceled.collect()} == {
        (1, 1): 1,
        (1, 2): 2,
    }
    avg = ts.avg_monthly_cancellations(canceled).collect()
    assert [(r["vendor_id"], r["avg_monthly_canceled"]) for r in avg] == [(1, 1.5)]
    rate = {
        (r["vendor_id"], r["month"]): r["rate"]
        for r in ts.cancellation_rate_monthly(summary, above).collect()
    }
    assert rate == pytest.approx({(1, 1): 0.5, (1, 2): 0.666667, (1, 3): 0.0}, abs=1e-6)


def test_rankings_in_order(clean):
    summary = ts.vendor_month_summary(clean)
    year = ts.rank_vendors(ts.vendor_totals(summary)).orderBy("position").collect()
    assert [r["vendor_id"] for r in year] == [None, 1, 2, 3]
    assert [r["gain_per_mile"] for r in year[:3]] == pytest.approx([9, 6.928571, 1.866667], abs=1e-6)
    assert year[3]["gain_per_mile"] is None
    month = ts.rank_vendors_monthly(ts.vendor_monthly_totals(summary)).orderBy("position").collect()
    assert [(r["vendor_id"], r["month"]) for r in month] == [
        (None, 1), (1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (1, 3)
    ]
    values = [r["gain_per_mile"] for r in month]
    assert values[3] is None
    assert [v for i, v in enumerate(values) if i != 3] == pytest.approx([9, 6.25, 2.5, 8.25, 0.6, 7], abs=1e-6)
    top = ts.top_vendors_by_distance(ts.vendor_totals(summary), k=2).orderBy("position").collect()
    assert [r["vendor_id"] for r in top] == [1, 2]


def test_raw_rows_without_cleaning(raw):
    trips = raw.select(*REPORT_COLUMNS)
    assert sorted(r["trip_distance"] for r in ts.canceled_trips(trips).collect()) == [0.0, 0.0]
    ids = sorted(r["id"] for r in raw.where(F.coalesce(ts.is_canceled(), F.lit(False))).collect())
    assert ids == [4, 9]
    summary = ts.vendor_month_summary(trips)
    earnings = ts.earnings_per_mile_monthly(summary)
    assert ts.overall_avg_earnings(earnings).first()["overall_avg"] == pytest.approx(2.211905, abs=1e-6)
    above = ts.above_average_vendors(earnings)
    assert [r["vendor_id"] for r in above.collect()] == [None]
    assert ts.canceled_trips_monthly(summary, above).count() == 0
