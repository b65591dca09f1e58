"""Vendor earnings, cancellation and ranking reports over (cleaned or raw) trips.

All vendor reports derive from one small aggregate, :func:`vendor_month_summary`, with
one row per (vendor_id, month). Building it is a single scan of the trips with
map-side partial aggregation, so however many trips there are, only vendor x month
cells cross the network. The reports themselves then run on that small table, and a
caller who persists it reads the trips once per scenario instead of once per report.

A NULL vendor_id is a group of its own everywhere. ``month`` may be an INT file month
or a STRING month label; string labels order as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.functions.money import by_exact_ratio, exact_sum, ratio


def is_moving() -> Column:
    """Trip covered some distance (NULL distance is not moving)."""
    return F.col("trip_distance") > 0


def is_canceled() -> Column:
    """No time elapsed, no distance and the same zones; a NULL in any test is not canceled."""
    return (
        (F.col("pickup_ts") == F.col("dropoff_ts"))
        & (F.col("trip_distance") == 0)
        & (F.col("pu_location_id") == F.col("do_location_id"))
    )


def moving_trips(trips: DataFrame) -> DataFrame:
    """Trips with trip_distance > 0; no plausibility cap on long distances."""
    return trips.where(is_moving())


def canceled_trips(trips: DataFrame) -> DataFrame:
    """Trips that count as canceled. All three tests are applied, even where cleaning
    already implies the last two."""
    return trips.where(F.coalesce(is_canceled(), F.lit(False)))


def vendor_month_summary(trips: DataFrame, amounts: dict[str, Column] | None = None) -> DataFrame:
    """One row per (vendor_id, month) present in ``trips``.

    Columns: trips, gains, distance (all rows); moving_trips, moving_gains,
    moving_distance (rows with trip_distance > 0); canceled_trips. Sums skip NULLs
    and are NULL when no value is present; counts are 0 when none.

    ``amounts`` adds, for each named alternative amount expression, the columns
    ``gains_<name>`` and ``moving_gains_<name>``, so several pricings of the same
    trips are summarised in the same single pass.
    """
    moving = F.coalesce(is_moving(), F.lit(False))
    canceled = F.coalesce(is_canceled(), F.lit(False))
    amount, dist = F.col("total_amount"), F.col("trip_distance")
    extra = []
    for name, expr in (amounts or {}).items():
        extra += [
            exact_sum(expr).alias(f"gains_{name}"),
            exact_sum(F.when(moving, expr)).alias(f"moving_gains_{name}"),
        ]
    return trips.groupBy("vendor_id", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(amount).alias("gains"),
        exact_sum(dist).alias("distance"),
        F.count_if(moving).alias("moving_trips"),
        exact_sum(F.when(moving, amount)).alias("moving_gains"),
        exact_sum(F.when(moving, dist)).alias("moving_distance"),
        F.count_if(canceled).alias("canceled_trips"),
        *extra,
    )


def summary_for(summary: DataFrame, pricing: str) -> DataFrame:
    """The summary as it would be for the alternative amounts named ``pricing``."""
    return summary.drop("gains", "moving_gains").withColumnsRenamed(
        {f"gains_{pricing}": "gains", f"moving_gains_{pricing}": "moving_gains"}
    )


# --- earnings per mile -------------------------------------------------------------


def earnings_per_mile_monthly(summary: DataFrame) -> DataFrame:
    """Per vendor and month: money over miles of moving trips (a ratio of sums).

    Cells without a moving trip are absent.
    """
    return summary.where(F.col("moving_trips") > 0).select(
        "vendor_id",
        "month",
        F.col("moving_gains").alias("gains"),
        F.col("moving_distance").alias("distance"),
        ratio(F.col("moving_gains"), F.col("moving_distance")).alias("gain_per_mile"),
    )


def earnings_report(earnings: DataFrame) -> DataFrame:
    """The monthly earnings report as printed: ordered by vendor (NULL first), then month."""
    w = Window.orderBy(F.col("vendor_id").asc_nulls_first(), F.col("month").asc_nulls_first())
    return earnings.select(
        F.row_number().over(w).alias("position"), "vendor_id", "month", "gain_per_mile"
    )


def overall_avg_earnings(earnings: DataFrame) -> DataFrame:
    """One row: the plain mean of all vendor-month ratios (each cell weighs 1)."""
    return earnings.agg(F.avg("gain_per_mile").alias("overall_avg"))


def vendor_avg_earnings(earnings: DataFrame) -> DataFrame:
    """Per vendor, the plain mean of its monthly ratios (each month weighs 1)."""
    return earnings.groupBy("vendor_id").agg(F.avg("gain_per_mile").alias("vendor_avg"))


def vendor_vs_overall(earnings: DataFrame) -> DataFrame:
    """Each vendor's mean ratio beside the overall mean of vendor-month ratios.

    The overall mean is a scalar subquery of the same plan rather than a value
    fetched to the driver, so the report stays lazy and re-plannable.
    """
    spark = earnings.sparkSession
    return spark.sql(
        "SELECT v.vendor_id, v.vendor_avg, "
        "(SELECT avg(gain_per_mile) FROM {cells}) AS overall_avg "
        "FROM {vendors} v",
        cells=earnings,
        vendors=vendor_avg_earnings(earnings),
    )


# Means that differ by less, relative to their size, are equal: that much is rounding.
_SAME_MEAN = 1e-12


def above_average_vendors(earnings: DataFrame) -> DataFrame:
    """Vendors whose mean ratio is strictly above the overall mean (unrounded values)."""
    lead = F.col("vendor_avg") - F.col("overall_avg")
    return vendor_vs_overall(earnings).where(lead > _SAME_MEAN * F.abs("overall_avg"))


def trips_of_vendors(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips whose vendor_id is one of ``vendors``; a NULL vendor never matches.

    A semi-join: each trip is kept at most once, whatever the right side holds.
    The vendor side has one row per vendor, so adaptive execution broadcasts it and the
    trips are filtered without a shuffle.
    """
    return trips.join(vendors.select("vendor_id"), "vendor_id", "left_semi")


# --- cancellations -----------------------------------------------------------------


def canceled_trips_monthly(summary: DataFrame, vendors: DataFrame) -> DataFrame:
    """Canceled-trip counts per (vendor, month) for ``vendors``; months without any are absent."""
    return (
        summary.join(vendors.select("vendor_id"), "vendor_id", "left_semi")
        .where(F.col("canceled_trips") > 0)
        .select("vendor_id", "month", "canceled_trips")
    )


def avg_monthly_cancellations(canceled_monthly: DataFrame) -> DataFrame:
    """Per vendor, the mean monthly canceled count over the months that had any."""
    return canceled_monthly.groupBy("vendor_id").agg(
        F.avg("canceled_trips").alias("avg_monthly_canceled")
    )


def cancellation_rate_monthly(summary: DataFrame, vendors: DataFrame) -> DataFrame:
    """Canceled share of trips per (vendor, month) for ``vendors``; 0.0 without cancellations."""
    return summary.join(vendors.select("vendor_id"), "vendor_id", "left_semi").select(
        "vendor_id",
        "month",
        "trips",
        "canceled_trips",
        (F.col("canceled_trips") / F.col("trips")).alias("rate"),
    )


# --- totals and rankings -------------------------------------------------------------


def vendor_monthly_totals(summary: DataFrame) -> DataFrame:
    """Per vendor and month: money, miles and their ratio over all trips, moving or not."""
    return summary.select(
        "vendor_id",
        "month",
        "gains",
        "distance",
        ratio(F.col("gains"), F.col("distance")).alias("gain_per_mile"),
    )


def vendor_totals(summary: DataFrame) -> DataFrame:
    """Per vendor over all months: money, miles and their ratio over all trips."""
    return (
        summary.groupBy("vendor_id")
        .agg(exact_sum(F.col("gains")).alias("gains"), exact_sum(F.col("distance")).alias("distance"))
        .withColumn("gain_per_mile", ratio(F.col("gains"), F.col("distance")))
    )


def _by_ratio() -> list[Column]:
    return [*by_exact_ratio(F.col("gains"), F.col("distance")), F.col("vendor_id").asc_nulls_first()]


def _by_distance() -> list[Column]:
    return [F.col("distance").desc_nulls_last(), F.col("vendor_id").asc_nulls_first()]


def rank_vendors(totals: DataFrame) -> DataFrame:
    """Every vendor, by yearly ratio highest first (NULL last), ties by vendor."""
    w = Window.orderBy(*_by_ratio())
    return totals.select(F.row_number().over(w).alias("position"), "vendor_id", "gain_per_mile")


def rank_vendors_monthly(monthly_totals: DataFrame) -> DataFrame:
    """Every vendor-month, by month, then ratio highest first, ties by vendor."""
    w = Window.orderBy(F.col("month").asc_nulls_first(), *_by_ratio())
    return monthly_totals.select(
        F.row_number().over(w).alias("position"), "vendor_id", "month", "gain_per_mile"
    )


def top_vendors_by_distance(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k vendors with the most miles, listed by ratio (position 1..k)."""
    kept = totals.withColumn("_d", F.row_number().over(Window.orderBy(*_by_distance()))).where(
        F.col("_d") <= k
    )
    return kept.select(
        F.row_number().over(Window.orderBy(*_by_ratio())).alias("position"),
        "vendor_id",
        "gains",
        "distance",
        "gain_per_mile",
    )


def top_vendors_by_distance_monthly(monthly_totals: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k vendors with the most miles, listed by ratio within the month."""
    by_month = Window.partitionBy("month")
    kept = monthly_totals.withColumn(
        "_d", F.row_number().over(by_month.orderBy(*_by_distance()))
    ).where(F.col("_d") <= k)
    return kept.select(
        "month",
        F.row_number().over(by_month.orderBy(*_by_ratio())).alias("position"),
        "vendor_id",
        "gains",
        "distance",
        "gain_per_mile",
    )


# --- surcharge impact ----------------------------------------------------------------------


def surcharge_impact(clean: DataFrame, rate: float = 0.02, card_code: int = 1) -> DataFrame:
    """Per vendor: money before and after repricing card trips, card trip count, and
    whether the vendor is above average on each side.

    Both amounts come from one scan: the repriced amount is a column beside the
    original, aggregated into one vendor x month table that feeds both
    above-average tests. The NULL vendor is matched null-safely, so it is flagged
    when its own group is above average.
    """
    from meterlex.functions.money import surcharged

    amount = F.col("total_amount")
    after = F.when(F.col("payment_type") == card_code, surcharged(amount, rate)).otherwise(amount)
    moving = F.coalesce(is_moving(), F.lit(False))
    # Materialised once: both above-average tests and the per-vendor sums read it.
    cells = cut_lineage(
        clean.withColumn("_after", after)
        .groupBy("vendor_id", "month")
        .agg(
            exact_sum(amount).alias("gains"),
            exact_sum(F.col("_after")).alias("surcharged_gains"),
            F.count_if(F.coalesce(F.col("payment_type") == card_code, F.lit(False))).alias(
                "card_trips"
            ),
            F.count_if(moving).alias("moving_trips"),
            exact_sum(F.when(moving, amount)).alias("_mg_before"),
            exact_sum(F.when(moving, F.col("_after"))).alias("_mg_after"),
            exact_sum(F.when(moving, F.col("trip_distance"))).alias("_md"),
        )
    )

    def above(gain_col: str, flag: str) -> DataFrame:
        earnings = cells.where(F.col("moving_trips") > 0).select(
            "vendor_id", "month", ratio(F.col(gain_col), F.col("_md")).alias("gain_per_mile")
        )
        return above_average_vendors(earnings).select(
            F.col("vendor_id").alias(f"_{flag}_vendor"), F.lit(True).alias(flag)
        )

    per_vendor = cells.groupBy("vendor_id").agg(
        F.sum("gains").alias("gains"),
        F.sum("surcharged_gains").alias("surcharged_gains"),
        F.sum("card_trips").alias("card_trips"),
    )
    result = per_vendor
    for gain_col, flag in (("_mg_before", "above_before"), ("_mg_after", "above_after")):
        flags = above(gain_col, flag)
        result = result.join(
            flags, result["vendor_id"].eqNullSafe(flags[f"_{flag}_vendor"]), "left"
        ).drop(f"_{flag}_vendor")
    return result.select(
        "vendor_id",
        "gains",
        "surcharged_gains",
        F.col("card_trips").cast("bigint").alias("card_trips"),
        F.coalesce(F.col("above_before"), F.lit(False)).alias("above_before"),
        F.coalesce(F.col("above_after"), F.lit(False)).alias("above_after"),
    )
