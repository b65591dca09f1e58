"""Each trip job against its expected-result SQL, on the sf0.01 tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from meterlex.plans import trip_queries as q
from meterlex.plans import trip_sql as sql
from tests.compare import assert_same_bag

CASES = {
    "clean_trips": sql.CLEAN_TRIPS,
    "moving_trips": sql.MOVING_TRIPS,
    "canceled_trips": sql.CANCELED_TRIPS,
    "card_surcharge": sql.CARD_SURCHARGE,
    "earnings_per_mile_monthly": sql.EARNINGS_PER_MILE_MONTHLY,
    "earnings_report": sql.EARNINGS_REPORT,
    "overall_avg_earnings": sql.OVERALL_AVG_EARNINGS,
    "vendor_avg_earnings": sql.VENDOR_AVG_EARNINGS,
    "vendor_vs_overall": sql.VENDOR_VS_OVERALL,
    "above_average_vendors": sql.ABOVE_AVERAGE_VENDORS,
    "trips_of_above_average_vendors": sql.TRIPS_OF_ABOVE_AVERAGE_VENDORS,
    "canceled_trips_monthly": sql.CANCELED_TRIPS_MONTHLY,
    "avg_monthly_cancellations": sql.AVG_MONTHLY_CANCELLATIONS,
    "cancellation_rate_monthly": sql.CANCELLATION_RATE_MONTHLY,
    "vendor_totals": sql.VENDOR_TOTALS,
    "vendor_monthly_totals": sql.VENDOR_MONTHLY_TOTALS,
    "rank_vendors": sql.RANK_VENDORS,
    "rank_vendors_monthly": sql.RANK_VENDORS_MONTHLY,
    "top_vendors_by_distance": sql.TOP_VENDORS_BY_DISTANCE,
    "top_vendors_by_distance_monthly": sql.TOP_VENDORS_BY_DISTANCE_MONTHLY,
    "trip_reports_cleaned": sql.TRIP_REPORTS_CLEANED,
    "trip_reports_cleaned_surcharge": sql.TRIP_REPORTS_CLEANED_SURCHARGE,
    "trip_reports_raw_months": sql.TRIP_REPORTS_RAW_MONTHS,
    "trip_reports_raw_surcharge": sql.TRIP_REPORTS_RAW_SURCHARGE,
    "surcharge_impact_by_vendor": sql.SURCHARGE_IMPACT_BY_VENDOR,
    "trip_defect_profile": sql.TRIP_DEFECT_PROFILE,
    "dedupe_trips": sql.DEDUPE_TRIPS,
    "late_trips_by_file": sql.LATE_TRIPS_BY_FILE,
    "earnings_by_pickup_month": sql.EARNINGS_BY_PICKUP_MONTH,
    "zone_earnings_monthly": sql.ZONE_EARNINGS_MONTHLY,
    "borough_flow_matrix": sql.BOROUGH_FLOW_MATRIX,
    "hourly_demand_profile": sql.HOURLY_DEMAND_PROFILE,
    "daily_trip_series": sql.DAILY_TRIP_SERIES,
    "payment_mix_monthly": sql.PAYMENT_MIX_MONTHLY,
    "vendor_rank_changes": sql.VENDOR_RANK_CHANGES,
    "validate_trips_quarantine": sql.VALIDATE_TRIPS_QUARANTINE,
    "vendor_cumulative_earnings": sql.VENDOR_CUMULATIVE_EARNINGS,
    "vendor_month_rollup": sql.VENDOR_MONTH_ROLLUP,
    "earnings_pivot_by_month": sql.EARNINGS_PIVOT_BY_MONTH,
    "trip_duration_stats": sql.TRIP_DURATION_STATS,
    "route_popularity_top": sql.ROUTE_POPULARITY_TOP,
    "vendor_activity_months": sql.VENDOR_ACTIVITY_MONTHS,
    "amount_consistency_by_file": sql.AMOUNT_CONSISTENCY_BY_FILE,
    "airport_trips_monthly": sql.AIRPORT_TRIPS_MONTHLY,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert_same_bag(df, sf001, CASES[name])


@pytest.mark.parametrize(
    "name",
    [
        "clean_trips",
        "earnings_per_mile_monthly",
        "above_average_vendors",
        "canceled_trips_monthly",
        "rank_vendors",
        "trip_reports_cleaned",
        "trip_reports_raw_surcharge",
        "surcharge_impact_by_vendor",
        "trip_defect_profile",
        "dedupe_trips",
        "validate_trips_quarantine",
        "payment_mix_monthly",
        "zone_earnings_monthly",
        "amount_consistency_by_file",
        "airport_trips_monthly",
    ],
)
def test_odd_rows_match_expected_sql(spark, odd_dir, name):
    df = getattr(q, name)(spark, odd_dir)
    assert_same_bag(df, odd_dir, CASES[name])


def test_both_pricings_from_one_scan_match_the_separate_jobs(spark, sf001, scratch_dir):
    from meterlex.plans.trip_reports import run_trip_reports_with_surcharge

    base, repriced = run_trip_reports_with_surcharge(q._clean(spark, sf001), scratch_dir)
    assert_same_bag(base, sf001, CASES["trip_reports_cleaned"])
    assert_same_bag(repriced, sf001, CASES["trip_reports_cleaned_surcharge"])
