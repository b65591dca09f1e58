"""Exact sums, comparisons of means and the order of equal ratios, on made-up amounts."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlex.functions.money import exact_sum
from meterlex.operators import trip_summary as ts
from meterlex.plans import trip_queries as tq


@pytest.mark.parametrize("amounts", [[2e12, 5.0], [1e30, 1.0], [0.1] * 10, [-0.05, 0.1, None], [None], [0.07, 1e11, 12.34, -3e9]])
def test_sums_lose_no_amount(spark, amounts):
    given = [a for a in amounts if a is not None]
    expected = float(sum(map(Decimal, map(repr, given)))) if given else None
    table = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert table.agg(exact_sum(F.col("a"))).head()[0] == expected


def test_sums_do_not_depend_on_the_order(spark):
    cents = np.random.default_rng(1).integers(-10_000, 900_000, 5000)
    table = spark.createDataFrame([(float(c) / 100,) for c in cents], "a double")
    sums = {t.agg(exact_sum(F.col("a"))).head()[0] for t in (table, table.orderBy("a"), table.repartition(7))}
    assert sums == {int(cents.sum()) / 100}


def test_vendors_just_above_the_mean_are_kept_and_ties_are_not(spark):
    cell = "vendor_id long, month int, gain_per_mile double"
    above = lambda rows: {r["vendor_id"] for r in ts.above_average_vendors(spark.createDataFrame(rows, cell)).collect()}
    assert above([(1, 1, 5.0), (2, 1, 5.0000002)]) == {2}
    assert above([(1, 1, 1 / 6), (1, 2, 1 / 6), (1, 3, 2 / 3), (2, 1, 1 / 3), (3, 1, 1 / 3)]) == set()
    assert above([(None, 1, 3.0), (2, 1, 1.0), (3, 1, None)]) == {None}


def test_equal_ratios_go_by_vendor(spark):
    # 0.1 / 0.3 and 0.7 / 2.1 are equal, but not as doubles; 4 has a slightly larger ratio.
    totals = [(3, 0.1, 0.3), (2, 0.7, 2.1), (1, 1.1, 3.3), (4, 333333333.34, 1000000000.01), (5, 1.0, 0.0), (6, -1.0, 3.0), (None, 0.2, 0.6)]
    table = spark.createDataFrame(totals, "vendor_id long, gains double, distance double").withColumn("gain_per_mile", F.try_divide("gains", "distance"))
    exact = lambda r: -Fraction(repr(r[1])) / Fraction(repr(r[2])) if r[2] else Fraction(10**9)
    expected = [r[0] for r in sorted(totals, key=lambda r: (exact(r), r[0] is not None, r[0] or 0))]
    assert [r["vendor_id"] for r in ts.rank_vendors(table).orderBy("position").collect()] == expected


def test_printed_positions_run_without_gaps(spark, sf0001):
    rows = tq.trip_reports_printed_order(spark, sf0001).toPandas()
    for report, places in rows.groupby("report")["position"]:
        ordered = report in ("earnings", "rank_year", "rank_month")
        assert sorted(places) == list(range(1, len(places) + 1)) if ordered else places.isna().all()
    year = rows[rows["report"] == "rank_year"].sort_values("position")["value"].dropna()
    assert year.is_monotonic_decreasing
