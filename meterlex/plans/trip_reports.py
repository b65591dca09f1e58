"""The five vendor reports as one job: earnings, cancellations and two rankings.

The job aggregates the trips once into the vendor x month summary, writes that small
table, and derives every report from the written copy. The trips are therefore
scanned once per scenario, and a lost executor never forces a rescan of them for a
later report. Each report is then written as its own table and the stacked result is
read back from those tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.operators import trip_summary as ts

# Names of the five reports, in the order the job produces them.
REPORT_NAMES = ("earnings", "canceled", "avg_canceled", "rank_year", "rank_month")

RAW_MONTH_FILES = ("taxi_2023-02.parquet", "taxi_2023-09.parquet")


def five_reports(summary: DataFrame) -> dict[str, DataFrame]:
    """The five reports from a vendor x month summary, keyed by report name.

    The above-average vendor set used by the cancellation reports is computed from
    the same summary, so repriced trips recompute it.
    """
    earnings = ts.earnings_per_mile_monthly(summary)
    above = ts.above_average_vendors(earnings)
    canceled = ts.canceled_trips_monthly(summary, above)
    return {
        "earnings": ts.earnings_report(earnings),
        "canceled": canceled,
        "avg_canceled": ts.avg_monthly_cancellations(canceled),
        "rank_year": ts.rank_vendors(ts.vendor_totals(summary)),
        "rank_month": ts.rank_vendors_monthly(ts.vendor_monthly_totals(summary)),
    }


def stack_reports(reports: dict[str, DataFrame], month_type: str) -> DataFrame:
    """Stack reports as (report, position, vendor_id, month, value).

    month is NULL at vendor grain. position is the row's place in its report as printed, NULL
    in reports without a set order.
    """
    value_of = {
        "earnings": "gain_per_mile",
        "canceled": "canceled_trips",
        "avg_canceled": "avg_monthly_canceled",
        "rank_year": "gain_per_mile",
        "rank_month": "gain_per_mile",
    }
    parts = []
    for name in REPORT_NAMES:
        df = reports[name]
        month, position = (F.col(c) if c in df.columns else F.lit(None) for c in ("month", "position"))
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                position.cast("int").alias("position"),
                F.col("vendor_id").cast("bigint").alias("vendor_id"),
                month.cast(month_type).alias("month"),
                F.col(value_of[name]).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_trip_reports(trips: DataFrame, out_dir: str, positions: bool = False) -> DataFrame:
    """Aggregate ``trips`` once, write the summary and the five reports under
    ``out_dir``, and return the stacked reports read back from the written tables,
    with the rows' printed ``positions`` if asked for."""
    spark = trips.sparkSession
    month_type = dict(trips.dtypes)["month"]
    ts.vendor_month_summary(trips).write.mode("overwrite").parquet(f"{out_dir}/summary")
    summary = spark.read.parquet(f"{out_dir}/summary")
    for name, df in five_reports(summary).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in REPORT_NAMES}
    stacked = stack_reports(written, month_type)
    return stacked if positions else stacked.drop("position")


def run_trip_reports_with_surcharge(
    trips: DataFrame, out_dir: str, rate: float = 0.02, card_code: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The five reports on ``trips`` and on the same trips after repricing card trips,
    from one scan: both amounts are summed side by side into one vendor x month
    summary, written once. Returns (reports, surcharged reports), stacked.

    Running the two jobs separately reads the trips twice; on large tables this
    halves the scan work. Each report set is written under ``out_dir/base`` and
    ``out_dir/surcharge``.
    """
    from meterlex.functions.money import surcharged

    spark = trips.sparkSession
    month_type = dict(trips.dtypes)["month"]
    amount = F.col("total_amount")
    repriced = F.when(F.col("payment_type") == card_code, surcharged(amount, rate)).otherwise(amount)
    ts.vendor_month_summary(trips, {"surcharge": repriced}).write.mode("overwrite").parquet(
        f"{out_dir}/summary"
    )
    summary = spark.read.parquet(f"{out_dir}/summary")
    results = []
    for scenario, view in (
        ("base", summary.drop("gains_surcharge", "moving_gains_surcharge")),
        ("surcharge", ts.summary_for(summary, "surcharge")),
    ):
        for name, df in five_reports(view).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{scenario}/{name}")
        written = {n: spark.read.parquet(f"{out_dir}/{scenario}/{n}") for n in REPORT_NAMES}
        results.append(stack_reports(written, month_type).drop("position"))
    return results[0], results[1]


def label_raw_months(trips: DataFrame, files=RAW_MONTH_FILES) -> DataFrame:
    """Keep only the rows of the given monthly files, labelled by month name
    ('february', ...) as a STRING; nothing is repaired.

    The file filter is on ``source_file`` and reaches the Parquet scan.
    """
    from meterlex.functions.calendar import month_name

    return trips.where(F.col("source_file").isin(list(files))).withColumn(
        "month", month_name(F.col("month"))
    )
