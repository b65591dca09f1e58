"""One-pass approximate statistics of trips: quantiles and distinct counts.

Both use mergeable sketches (quantile summaries, HyperLogLog++) that Spark builds per
task and merges after the shuffle, so a hot vendor or zone adds sketch merges, not a
large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.functions.calendar import duration_minutes
from meterlex.operators.trip_summary import is_moving

# Quantile sketch accuracy: rank error about 1 / ACCURACY of the group size.
ACCURACY = 10_000


def approx_trip_duration_quantiles(clean: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per vendor: timed trips and approximate duration quantiles in minutes."""
    dur = duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))
    timed = clean.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    agg = timed.withColumn("_dur", dur).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_dur", list(qs), ACCURACY).alias("_q"),
    )
    names = ["p" + str(int(round(q * 100))) for q in qs]
    return agg.select("vendor_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_fare_quantiles_by_zone(clean: DataFrame, qs=(0.5, 0.95)) -> DataFrame:
    """Per pickup zone: moving trips with an amount, and approximate amount quantiles."""
    rows = clean.where(is_moving() & F.col("total_amount").isNotNull())
    agg = rows.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", list(qs), ACCURACY).alias("_q"),
    )
    names = ["p" + str(int(round(q * 100))) for q in qs]
    return agg.select("pu_location_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_routes_per_vendor(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per vendor: its trips and an estimate of its distinct (pickup, drop-off) zone pairs."""
    return raw.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd)
        .cast("double")
        .alias("distinct_routes"),
    )


# Size of the stored sketches: a rank is off by about a third of a percent of the trips.
SKETCH_SIZE = 1000


def daily_durations(clean: DataFrame) -> DataFrame:
    """(day, n, durations): the trips of every pickup date and a sketch of their minutes."""
    timed = clean.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    minutes = duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))
    return timed.groupBy(F.to_date("pickup_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(minutes, F.lit(SKETCH_SIZE)).alias("durations")
    )


def durations_of_ranges(daily: DataFrame, ranges: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """(first_day, last_day, n, p50, p90, p99) of every range of days in ``ranges`` with a trip.

    Reads only the :func:`daily_durations` table, whose sketches are merged for each range.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(daily, "day").groupBy("first_day", "last_day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("durations", F.lit(SKETCH_SIZE)).alias("durations")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("durations", F.lit(float(q))).alias(f"p{round(q * 100)}")
    return merged.select("first_day", "last_day", "n", *map(quantile, qs))
