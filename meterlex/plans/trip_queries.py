"""Trip jobs as functions of (spark, data_dir): each reads the tables of ``data_dir``
and returns its result as a DataFrame.

Jobs whose purpose includes persisting a table write it under a fresh folder of the
session's shared work folder and return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage, new_output_dir
from meterlex.operators import approx, cleaning, dispatch, fleet, rebalancing
from meterlex.operators import trip_profiles as tp
from meterlex.operators import trip_summary as ts
from meterlex.plans.trip_reports import (
    label_raw_months,
    run_trip_reports,
    run_trip_reports_with_surcharge,
)
from meterlex.sources.filtered_table import read_with_file, write_for_filters
from meterlex.sources.trips import (
    LABELLED_TRIP_SCHEMA,
    REPORT_COLUMNS,
    load_trips,
    load_zones,
    read_labelled_files,
    read_trip_table,
    write_trip_table,
)

SURCHARGE_RATE = 0.02


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(load_trips(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor x month summary, materialised once in the shared checkpoint folder.

    Reports use it several times (ratios, the overall mean as a scalar subquery, the
    above-average set); each use would otherwise prune it differently and rescan the
    trips. Materialising it makes every vendor report one scan of the trips.
    """
    return cut_lineage(ts.vendor_month_summary(_clean(spark, data_dir)))


def _earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.earnings_per_mile_monthly(_summary(spark, data_dir))


def _above(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.above_average_vendors(_earnings(spark, data_dir))


# --- cleaning ------------------------------------------------------------------------


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every trip (no row dropped) and write the cleaned table partitioned by
    month; returns the written table."""
    out = new_output_dir(spark, "clean_trips")
    write_trip_table(_clean(spark, data_dir), out)
    return read_trip_table(spark, out, _clean_schema())


def _clean_schema():
    from pyspark.sql.types import StructType

    fields = {f.name: f for f in LABELLED_TRIP_SCHEMA.fields}
    return StructType([fields[c] for c in REPORT_COLUMNS])


def moving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.moving_trips(_clean(spark, data_dir))


def canceled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.canceled_trips(_clean(spark, data_dir))


def card_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.card_surcharge(_clean(spark, data_dir), SURCHARGE_RATE)


# --- earnings and above-average vendors ------------------------------------------------------


def earnings_per_mile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _earnings(spark, data_dir)


def earnings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.earnings_report(_earnings(spark, data_dir))


def overall_avg_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.overall_avg_earnings(_earnings(spark, data_dir))


def vendor_avg_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.vendor_avg_earnings(_earnings(spark, data_dir))


def vendor_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.vendor_vs_overall(_earnings(spark, data_dir))


def above_average_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _above(spark, data_dir)


def trips_of_above_average_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.trips_of_vendors(_clean(spark, data_dir), _above(spark, data_dir))


# --- cancellations ------------------------------------------------------------------------


def canceled_trips_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = _summary(spark, data_dir)
    above = ts.above_average_vendors(ts.earnings_per_mile_monthly(summary))
    return ts.canceled_trips_monthly(summary, above)


def avg_monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.avg_monthly_cancellations(canceled_trips_monthly(spark, data_dir))


def cancellation_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = _summary(spark, data_dir)
    above = ts.above_average_vendors(ts.earnings_per_mile_monthly(summary))
    return ts.cancellation_rate_monthly(summary, above)


# --- totals and rankings ------------------------------------------------------------------------


def vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.vendor_totals(_summary(spark, data_dir))


def vendor_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.vendor_monthly_totals(_summary(spark, data_dir))


def rank_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.rank_vendors(vendor_totals(spark, data_dir))


def rank_vendors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.rank_vendors_monthly(vendor_monthly_totals(spark, data_dir))


def top_vendors_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.top_vendors_by_distance(vendor_totals(spark, data_dir), k=10)


def top_vendors_by_distance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.top_vendors_by_distance_monthly(vendor_monthly_totals(spark, data_dir), k=10)


# --- whole report jobs ---------------------------------------------------------------------------


def trip_reports_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all months, then write and return the five stacked vendor reports."""
    return run_trip_reports(_clean(spark, data_dir), new_output_dir(spark, "reports_cleaned"))


def trip_reports_from_labelled_files(
    spark: SparkSession, files: list[tuple[str, int | str]], rate: float = SURCHARGE_RATE
) -> DataFrame:
    """The yearly job from monthly files, each given with the label of its month.

    Returns the stacked reports on cleaned trips (scenario 'base') and on repriced ones
    ('surcharge'), with the above-average vendors worked out anew.
    """
    clean = cleaning.clean_trips(read_labelled_files(spark, files))
    out = new_output_dir(spark, "reports_from_files")
    base, surcharge = run_trip_reports_with_surcharge(clean, out, rate)
    return base.select(F.lit("base").alias("scenario"), "*").unionByName(
        surcharge.select(F.lit("surcharge").alias("scenario"), "*")
    )


def trip_reports_printed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cleaned reports with each row's place as printed; null where none is set."""
    return run_trip_reports(_clean(spark, data_dir), new_output_dir(spark, "reports_printed"), positions=True)


def trip_reports_cleaned_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, reprice card trips, then the five reports on the repriced amounts."""
    repriced = cleaning.card_surcharge(_clean(spark, data_dir), SURCHARGE_RATE)
    return run_trip_reports(repriced, new_output_dir(spark, "reports_surcharge"))


def _raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_raw_months(load_trips(spark, data_dir).select(*REPORT_COLUMNS))


def trip_reports_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports on the uncleaned February and September files, months by name."""
    return run_trip_reports(_raw_months(spark, data_dir), new_output_dir(spark, "reports_raw"))


def trip_reports_raw_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw two-month reports after repricing card trips on uncleaned amounts."""
    repriced = cleaning.card_surcharge(_raw_months(spark, data_dir), SURCHARGE_RATE)
    return run_trip_reports(repriced, new_output_dir(spark, "reports_raw_surcharge"))


def surcharge_impact_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: yearly money before and after the card surcharge, card trips, and
    whether the vendor is above average before and after."""
    return ts.surcharge_impact(_clean(spark, data_dir), SURCHARGE_RATE)


# --- profiles and breakdowns --------------------------------------------------------------------


def trip_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.trip_defect_profile(load_trips(spark, data_dir))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse exact copies and write the deduplicated trip table; returns it."""
    out = new_output_dir(spark, "dedupe_trips")
    tp.dedupe_trips(load_trips(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fleet_peak_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis each vendor has on the road at its busiest moment of every day."""
    return fleet.fleet_peak_daily(cleaning.clean_trips(tp.copies_together(load_trips(spark, data_dir)).distinct()))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the trips that start in each zone on each day of December 2023."""
    return fleet.zone_demand_forecast(_clean(spark, data_dir), load_zones(spark, data_dir))


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.late_trips_by_file(load_trips(spark, data_dir))


def vendor_activity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.vendor_activity_months(load_trips(spark, data_dir))


def earnings_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.earnings_by_pickup_month(_clean(spark, data_dir))


def zone_earnings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.zone_earnings_monthly(_clean(spark, data_dir), load_zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.borough_flow_matrix(_clean(spark, data_dir), load_zones(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.hourly_demand_profile(_clean(spark, data_dir))


def daily_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.daily_trip_series(_clean(spark, data_dir))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.payment_mix_monthly(_clean(spark, data_dir))


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.trip_duration_stats(_clean(spark, data_dir))


def route_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.route_popularity_top(_clean(spark, data_dir), k=10)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_trips(spark, data_dir, row_key="row_key")
    return tp.stratified_trip_sample(cleaning.clean_trips(trips), "row_key", fraction=0.01, seed=7)


def vendor_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.vendor_month_rollup(_clean(spark, data_dir))


def vendor_cumulative_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.vendor_cumulative_earnings(vendor_monthly_totals(spark, data_dir))


def earnings_pivot_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.earnings_pivot_by_month(_earnings(spark, data_dir))


def vendor_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.vendor_rank_changes(_earnings(spark, data_dir))


def validate_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid raw trips to the trip table and failing ones, with reasons, to a
    quarantine table; returns every row with its reasons and validity."""
    from meterlex.plans.maintenance import route_valid_and_quarantine

    return route_valid_and_quarantine(
        load_trips(spark, data_dir), new_output_dir(spark, "validated_trips")
    )


# --- approximate statistics, zone network and models ----------------------------------------------


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.approx import approx_trip_duration_quantiles as run

    return run(_clean(spark, data_dir))


def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.approx import approx_fare_quantiles_by_zone as run

    return run(_clean(spark, data_dir))


def approx_distinct_routes_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.approx import approx_distinct_routes_per_vendor as run

    return run(load_trips(spark, data_dir))


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.zone_graph import zone_pagerank as run

    return run(_clean(spark, data_dir))


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.zone_graph import zone_components as run

    return run(_clean(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.learning import zone_demand_clusters as run

    return run(_clean(spark, data_dir), load_zones(spark, data_dir))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.learning import fare_regression as run

    return run(_clean(spark, data_dir))


def trip_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlex.operators.learning import trip_duration_regression as run

    return run(_clean(spark, data_dir), load_zones(spark, data_dir))


def vendor_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor x month summary of cleaned trips that every vendor report derives from."""
    return _summary(spark, data_dir)


# --- single repair steps -------------------------------------------------------------------------


def _raw_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_trips(spark, data_dir).select(*REPORT_COLUMNS)


def scan_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table under the declared schema, labelled with its file month."""
    return load_trips(spark, data_dir)


def recode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recode_payment_type(_raw_report_columns(spark, data_dir))


def zero_no_charge_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.zero_no_charge_amount(_raw_report_columns(spark, data_dir))


def abs_negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.abs_negative_amount(_raw_report_columns(spark, data_dir))


def swap_reversed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.swap_reversed_times(_raw_report_columns(spark, data_dir))


def normalize_zero_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_zero_duration(_raw_report_columns(spark, data_dir))


def amount_consistency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.amount_consistency_by_file(load_trips(spark, data_dir))


def airport_trips_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.airport_trips_monthly(_clean(spark, data_dir), load_zones(spark, data_dir))


# --- dispatch and stored summaries ---------------------------------------------------------------


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """By zone and hour: how soon the next fare starts where a taxi has dropped its passengers."""
    return dispatch.next_fare_wait(_clean(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected travel time between any two zones, also where no trip went directly."""
    return dispatch.zone_travel_times(_clean(spark, data_dir))


def empty_taxi_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to send empty taxis in each hour of the day, with the least driving time."""
    trips = _clean(spark, data_dir)
    return rebalancing.empty_taxi_moves(trips, dispatch.zone_travel_times(trips))


def month_ranges(spark: SparkSession, year: int) -> DataFrame:
    """(first_day, last_day) of every run of whole months within ``year``."""
    months = spark.range(1, 13).select(F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1)).alias("first_day"))
    lasts = F.transform(F.sequence("first_day", F.lit(f"{year}-12-01").cast("date"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    return months.select("first_day", F.explode(lasts).alias("last_day"))


def trip_durations_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long trips last in every run of months of 2023, from a stored summary by day."""
    daily = cut_lineage(approx.daily_durations(_clean(spark, data_dir)), "daily_durations")
    return approx.durations_of_ranges(daily, month_ranges(spark, 2023))


def trip_table_for_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips so that filters by zone or day open few files; returns the table."""
    out = new_output_dir(spark, "trips_for_filters")
    write_for_filters(_clean(spark, data_dir), out)
    return read_with_file(spark, out)
