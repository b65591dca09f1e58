"""Waits, travel times, stored durations and the table for filters against direct calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlex.operators.deliveries import delivery_differences
from meterlex.plans import trip_queries as tq
from meterlex.plans import trip_sql
from meterlex.sources.filtered_table import read_with_file, write_for_filters
from tests.compare import assert_same_bag


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_next_fare_waits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(tq.next_fare_wait(spark, data_dir), data_dir, trip_sql.NEXT_FARE_WAIT)


def test_travel_times_are_shortest_paths(spark, sf001):
    trips = tq._clean(spark, sf001).where("pickup_ts < dropoff_ts and pu_location_id != do_location_id").toPandas()
    trips = trips[~trips["pu_location_id"].isin([264, 265]) & ~trips["do_location_id"].isin([264, 265])]
    trips["minutes"] = (trips["dropoff_ts"] - trips["pickup_ts"]).dt.total_seconds() / 60
    trips["a"], trips["b"] = trips[["pu_location_id", "do_location_id"]].min(axis=1), trips[["pu_location_id", "do_location_id"]].max(axis=1)
    direct = np.full((266, 266), np.inf)
    for (a, b), minutes in trips.groupby(["a", "b"])["minutes"].mean().items():
        direct[a, b] = direct[b, a] = minutes
    best = direct.copy()
    for via in range(266):
        best = np.minimum(best, best[:, via, None] + best[None, via, :])
    rows = tq.zone_travel_times(spark, sf001).toPandas()
    assert len(rows) == sum(np.isfinite(best[a, b]) for a in range(266) for b in range(a + 1, 266))
    assert np.allclose(rows["travel_min"], best[rows["zone_a"], rows["zone_b"]])
    assert np.allclose(rows["direct_min"].fillna(np.inf), direct[rows["zone_a"], rows["zone_b"]])


def test_stored_durations_are_near_the_exact_ones(spark, sf001):
    trips = tq._clean(spark, sf001).where("dropoff_ts is not null").toPandas()
    minutes, day = (trips["dropoff_ts"] - trips["pickup_ts"]).dt.total_seconds() / 60, trips["pickup_ts"].dt.date
    rows = tq.trip_durations_by_date_range(spark, sf001).collect()
    assert len(rows) == 78
    for row in rows:
        inside = np.sort(minutes[(day >= row.first_day) & (day <= row.last_day)])
        assert row.n == len(inside)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.searchsorted(inside, value, "left") + 1, np.searchsorted(inside, value, "right")
            assert low <= high and max(low - q * row.n, q * row.n - high) <= 0.01 * row.n + 1


def _opened(table, column: str) -> float:
    """The most files a value of ``column`` opens beyond its share of the rows, as a share of all."""
    ranges = table.groupby("file")[column].agg(["min", "max"])
    shares = table[column].value_counts(normalize=True)
    return max(((ranges["min"] <= v) & (ranges["max"] >= v)).mean() - s for v, s in shares.items())


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_filters_open_few_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored = tq.trip_table_for_filters(spark, data_dir)
    plain = tq._clean(spark, data_dir)
    assert stored.drop("file").exceptAll(plain).isEmpty() and plain.exceptAll(stored.drop("file")).isEmpty()
    table = stored.withColumn("day", F.datediff(F.to_date("pickup_ts"), F.lit("1970-01-01"))).toPandas()
    sizes = table["file"].value_counts()
    assert len(sizes) >= 64 and sizes.max() <= 2 * math.ceil(sizes.mean())
    assert _opened(table, "pu_location_id") <= 0.4 and _opened(table, "day") <= 0.4


def test_filter_table_of_one_zone_and_of_nothing(spark, scratch_dir):
    # Made-up trips of one zone on one day, and no trips.
    one = spark.range(640).select(F.lit(7).cast("long").alias("pu_location_id"), F.lit("2023-03-01").cast("timestamp_ntz").alias("pickup_ts"), "id")
    for i, trips in enumerate((one, one.limit(0))):
        write_for_filters(trips, f"{scratch_dir}/{i}")
        sizes = [r["count"] for r in read_with_file(spark, f"{scratch_dir}/{i}").groupBy("file").count().collect()]
        assert sum(sizes) == trips.count() and (not sizes or len(sizes) > 50)


def test_delivery_differences(spark):
    cell = "a long, b double"
    old = spark.createDataFrame([(1, 0.5), (1, 0.5), (None, None), (2, 1.0), (3, None)], cell)
    new = spark.createDataFrame([(1, 0.5), (None, None), (3, 4.0), (None, 2.0)], cell).select("b", "a")
    found = {tuple(r) for r in delivery_differences(old, new).collect()}
    assert found == {(1, 0.5, 2, 1), (2, 1.0, 1, 0), (3, None, 1, 0), (3, 4.0, 0, 1), (None, 2.0, 0, 1)}
    assert {(a, b, y, x) for a, b, x, y in found} == {tuple(r) for r in delivery_differences(new.select("a", "b"), old).collect()}
    assert delivery_differences(old, old).isEmpty()
