"""Repairs of inconsistent trip records and the card surcharge.

Every repair keeps the row count: a trip is fixed, never dropped. Each step sees the
results of the steps before it. A comparison with NULL is false, so a NULL value is
never "repaired" into something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.functions.money import surcharged
from meterlex.sources.trips import REPORT_COLUMNS

CARD = 1
CASH = 2
NO_CHARGE = 3
FLEX_FARE = 0


def recode_payment_type(trips: DataFrame, code: int = FLEX_FARE, as_code: int = CASH) -> DataFrame:
    """Payment type ``code`` (flex fare) is treated as ``as_code`` (cash)."""
    p = F.col("payment_type")
    return trips.withColumn("payment_type", F.when(p == code, F.lit(as_code)).otherwise(p))


def zero_no_charge_amount(trips: DataFrame, code: int = NO_CHARGE) -> DataFrame:
    """A no-charge trip collected nothing: its total becomes 0.0."""
    a = F.col("total_amount")
    return trips.withColumn(
        "total_amount", F.when(F.col("payment_type") == code, F.lit(0.0)).otherwise(a)
    )


def abs_negative_amount(trips: DataFrame) -> DataFrame:
    """Negative totals (refunds, disputes) become their absolute value."""
    a = F.col("total_amount")
    return trips.withColumn("total_amount", F.when(a < 0, -a).otherwise(a))


def swap_reversed_times(trips: DataFrame) -> DataFrame:
    """Where pickup follows drop-off, the two timestamps swap.

    Both new values are computed from the original pair in one projection. NULL
    timestamps are left alone (``least``/``greatest`` would skip the NULL and invent
    a zero-length trip).
    """
    p, d = F.col("pickup_ts"), F.col("dropoff_ts")
    reversed_ = p > d
    return trips.withColumns(
        {
            "pickup_ts": F.when(reversed_, d).otherwise(p),
            "dropoff_ts": F.when(reversed_, p).otherwise(d),
        }
    )


def normalize_zero_duration(trips: DataFrame) -> DataFrame:
    """A trip with no elapsed time went nowhere: distance 0.0, drop-off zone = pickup zone."""
    same = F.col("pickup_ts") == F.col("dropoff_ts")
    return trips.withColumns(
        {
            "trip_distance": F.when(same, F.lit(0.0)).otherwise(F.col("trip_distance")),
            "do_location_id": F.when(same, F.col("pu_location_id")).otherwise(
                F.col("do_location_id")
            ),
        }
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """All repairs in order, projected to the report columns; no row is dropped.

    Catalyst collapses the chain into one projection inside the scan's codegen stage,
    so cleaning adds no pass over the data.
    """
    return (
        trips.transform(recode_payment_type)
        .transform(zero_no_charge_amount)
        .transform(abs_negative_amount)
        .transform(swap_reversed_times)
        .transform(normalize_zero_duration)
        .select(*REPORT_COLUMNS)
    )


def card_surcharge(trips: DataFrame, rate: float = 0.02, card_code: int = CARD) -> DataFrame:
    """Reprice card trips: amount * (1 + rate), rounded to cents per trip.

    Rounding happens per row, before any sum, in exact decimal arithmetic. Other
    payment types, NULL payment types and NULL amounts are unchanged.
    """
    a = F.col("total_amount")
    return trips.withColumn(
        "total_amount",
        F.when(F.col("payment_type") == card_code, surcharged(a, rate)).otherwise(a),
    )
