"""Further trip reports: data-quality profiles, time and zone breakdowns, rollups.

Every report here is a grouped aggregate or a window over a grouped aggregate, so
the trips are scanned once and partially aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlex.functions.calendar import (
    duration_minutes,
    file_month,
    file_year,
    iso_weekday,
    months_since_zero,
)
from meterlex.functions.money import ratio
from meterlex.operators.trip_summary import is_canceled, is_moving
from meterlex.sources.trips import RAW_TRIP_SCHEMA


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _file_calendar_month() -> Column:
    """year*12 + month of the row's monthly file label."""
    return file_year(F.col("source_file")) * 12 + file_month(F.col("source_file"))


# --- data quality -----------------------------------------------------------------------


def trip_defect_profile(raw: DataFrame) -> DataFrame:
    """Per monthly file, how many raw rows carry each defect that cleaning repairs or
    the reports depend on. A NULL in a compared column means the test is false."""
    p, d = F.col("pickup_ts"), F.col("dropoff_ts")
    dist, pay, amt = F.col("trip_distance"), F.col("payment_type"), F.col("total_amount")
    pickup_month = months_since_zero(p)
    return raw.groupBy("source_file", file_month(F.col("source_file")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_flag(pay == 0)).alias("payment_zero"),
        F.count_if(_flag(pay == 3)).alias("no_charge"),
        F.count_if(_flag(amt < 0)).alias("negative_amount"),
        F.count_if(_flag(p > d)).alias("reversed_times"),
        F.count_if(_flag(p == d)).alias("zero_duration"),
        F.count_if(_flag((dist == 0) & (p != d))).alias("zero_distance_moving"),
        F.count_if(_flag(is_canceled())).alias("canceled_raw"),
        F.count_if(_flag(pickup_month != _file_calendar_month())).alias("late_label"),
        F.count_if(F.col("vendor_id").isNull()).alias("null_vendor"),
    )


# Columns that hardly any two trips share, unless one is a copy of the other.
TRIP_KEY = ["pickup_ts", "dropoff_ts", "vendor_id", "pu_location_id", "do_location_id", "source_file"]


def copies_together(raw: DataFrame) -> DataFrame:
    """The same trips, dealt to tasks so that exact copies meet.

    Few trips are copies, so looking for them where the files are read would hold nearly
    all rows of a large file in memory and save no shuffle.
    """
    return raw.repartition(*TRIP_KEY)


def dedupe_trips(raw: DataFrame) -> DataFrame:
    """One row per group of exact copies (NULL equals NULL), with ``copies`` = group size."""
    cols = [f.name for f in RAW_TRIP_SCHEMA.fields]
    return copies_together(raw).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def late_trips_by_file(raw: DataFrame) -> DataFrame:
    """Per monthly file: rows whose pickup lies before or after the file's calendar
    month, rows in another year, and the share outside the month."""
    pm = months_since_zero(F.col("pickup_ts"))
    fm = _file_calendar_month()
    return (
        raw.groupBy("source_file", file_month(F.col("source_file")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_flag(pm < fm)).alias("before"),
            F.count_if(_flag(pm > fm)).alias("after"),
            F.count_if(_flag(F.year("pickup_ts") != file_year(F.col("source_file")))).alias(
                "far"
            ),
        )
        .withColumn("share_outside", (F.col("before") + F.col("after")) / F.col("rows"))
    )


VALIDITY_RULES = (
    "null_vendor",
    "null_dropoff",
    "null_distance",
    "null_amount",
    "null_payment",
    "negative_distance",
    "unknown_payment",
    "outside_file_month",
)


def validate_trips(raw: DataFrame, payment_codes=range(0, 7)) -> DataFrame:
    """Each raw trip with the names of the validity rules it fails, in rule order,
    and ``valid`` = no rule failed. Rules a repair fixes are not failures."""
    pay = F.col("payment_type")
    tests = {
        "null_vendor": F.col("vendor_id").isNull(),
        "null_dropoff": F.col("dropoff_ts").isNull(),
        "null_distance": F.col("trip_distance").isNull(),
        "null_amount": F.col("total_amount").isNull(),
        "null_payment": pay.isNull(),
        "negative_distance": _flag(F.col("trip_distance") < 0),
        "unknown_payment": _flag(~pay.isin(list(payment_codes))),
        "outside_file_month": ~_flag(
            months_since_zero(F.col("pickup_ts")) == _file_calendar_month()
        ),
    }
    failed = F.filter(
        F.array(*[F.when(tests[name], F.lit(name)) for name in VALIDITY_RULES]),
        lambda x: x.isNotNull(),
    )
    return raw.withColumn("reasons", failed).withColumn("valid", F.size("reasons") == 0)


# Charge parts that make up a trip's total amount.
CHARGE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def amount_consistency_by_file(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per monthly file: raw trips whose total differs from the sum of its charge parts.

    A NULL part counts as 0 in the sum (flex-fare rows leave some parts empty);
    rows with a NULL total are counted apart. ``mismatched`` counts totals off by
    more than ``tolerance`` dollars, ``net_difference`` sums total minus parts over
    them.
    """
    parts = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_PARTS)
    diff = F.col("total_amount") - parts
    off = _flag(F.abs(diff) > tolerance)
    return raw.groupBy("source_file", file_month(F.col("source_file")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total"),
        F.count_if(off).alias("mismatched"),
        F.sum(F.when(off, diff)).alias("net_difference"),
    )


def airport_trips_monthly(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file month: trips that start or end in an airport zone, with their money and
    miles, split by whether the pickup, the drop-off or both are at an airport."""
    airport = zones.groupBy("location_id").agg(
        F.max(F.coalesce(F.col("service_zone") == "Airport", F.lit(False))).alias("_air")
    )
    pu = airport.select(F.col("location_id").alias("pu_location_id"), F.col("_air").alias("_pu_air"))
    do = airport.select(F.col("location_id").alias("do_location_id"), F.col("_air").alias("_do_air"))
    tagged = clean.join(pu, "pu_location_id", "left").join(do, "do_location_id", "left")
    from_air, to_air = _flag(F.col("_pu_air")), _flag(F.col("_do_air"))
    kind = (
        F.when(from_air & to_air, "both").when(from_air, "from_airport").otherwise("to_airport")
    )
    return (
        tagged.where(from_air | to_air)
        .groupBy("month", kind.alias("direction"))
        .agg(F.count(F.lit(1)).alias("trips"), *_money_and_miles())
        .withColumn("gain_per_mile", ratio(F.col("gains"), F.col("distance")))
    )


def vendor_activity_months(raw: DataFrame) -> DataFrame:
    """Per vendor: the sorted file months with at least one row, first and last,
    the number of missing months between them, and its row count."""
    return (
        raw.groupBy("vendor_id")
        .agg(
            F.array_sort(F.collect_set("month")).alias("months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("trips"),
        )
        .withColumn(
            "gaps",
            (F.col("last_month") - F.col("first_month") + 1 - F.size("months")).cast("int"),
        )
        .select("vendor_id", "months", "first_month", "last_month", "gaps", "trips")
    )


# --- time, money and zone breakdowns ----------------------------------------------------------


def _money_and_miles() -> list[Column]:
    return [
        F.sum("total_amount").alias("gains"),
        F.sum("trip_distance").alias("distance"),
    ]


def earnings_by_pickup_month(clean: DataFrame) -> DataFrame:
    """Earnings per mile of moving trips by the calendar month of pickup, not the file."""
    return (
        clean.where(is_moving())
        .groupBy(
            "vendor_id",
            F.year("pickup_ts").alias("pickup_year"),
            F.month("pickup_ts").alias("pickup_month"),
        )
        .agg(*_money_and_miles())
        .withColumn("gain_per_mile", ratio(F.col("gains"), F.col("distance")))
    )


def _borough_of(zones: DataFrame, key: str, name: str) -> DataFrame:
    """Zone id -> borough, one row per zone id even if the lookup lists an id twice."""
    return zones.groupBy(F.col("location_id").alias(key)).agg(F.min("borough").alias(name))


def zone_earnings_monthly(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Earnings per mile of moving trips by pickup borough and file month.

    The zone table is a small lookup; a zone missing from it
    gives a NULL borough rather than losing the trip.
    """
    boroughs = _borough_of(zones, "pu_location_id", "borough")
    return (
        clean.where(is_moving()).join(boroughs, "pu_location_id", "left")
        .groupBy("borough", "month")
        .agg(F.count(F.lit(1)).alias("trips"), *_money_and_miles())
        .withColumn("gain_per_mile", ratio(F.col("gains"), F.col("distance")))
    )


def borough_flow_matrix(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, money and miles between pickup and drop-off boroughs over all months."""
    origin = clean.join(_borough_of(zones, "pu_location_id", "from_borough"),
                        "pu_location_id", "left")
    return (
        origin.join(_borough_of(zones, "do_location_id", "to_borough"),
                   "do_location_id", "left")
        .groupBy("from_borough", "to_borough")
        .agg(F.count(F.lit(1)).alias("trips"), *_money_and_miles())
    )


def hourly_demand_profile(clean: DataFrame) -> DataFrame:
    """Trips, mean distance and mean amount by ISO weekday and hour of pickup."""
    return (
        clean.where(F.col("pickup_ts").isNotNull())
        .groupBy(
            iso_weekday(F.col("pickup_ts")).alias("weekday"),
            F.hour("pickup_ts").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_amount"),
        )
    )


def daily_trip_series(clean: DataFrame) -> DataFrame:
    """Trips and money per pickup date with a trailing seven-day trip total.

    The window is a RANGE over the date as a day number, so missing dates add zero.
    It runs on the per-day aggregate (one row per date), not on the trips.
    """
    daily = (
        clean.where(F.col("pickup_ts").isNotNull())
        .groupBy(F.to_date("pickup_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("gains"))
        .withColumn("_day_no", F.unix_date("day"))
    )
    w = Window.orderBy("_day_no").rangeBetween(-6, 0)
    return daily.select("day", "trips", "gains", F.sum("trips").over(w).alias("trips_7d"))


def payment_mix_monthly(clean: DataFrame) -> DataFrame:
    """Per vendor and month: trips by payment type and the card share."""
    pay = F.col("payment_type")
    return (
        clean.groupBy("vendor_id", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(_flag(pay == 1)).alias("card"),
            F.count_if(_flag(pay == 2)).alias("cash"),
            F.count_if(_flag(pay == 3)).alias("no_charge"),
            F.count_if(_flag(pay == 4)).alias("dispute"),
            F.count_if(~_flag(pay.isin(1, 2, 3, 4))).alias("other"),
        )
        .withColumn("card_share", F.col("card") / F.col("trips"))
    )


def trip_duration_stats(clean: DataFrame) -> DataFrame:
    """Per vendor and month: duration statistics of timed trips and the mean speed of
    moving ones (total miles over total hours)."""
    dur = duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))
    timed = clean.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    speedy = _flag(is_moving() & (F.col("_dur") > 0))
    return (
        timed.withColumn("_dur", dur)
        .groupBy("vendor_id", "month")
        .agg(
            F.count(F.lit(1)).alias("timed_trips"),
            F.avg("_dur").alias("avg_duration_min"),
            F.max("_dur").alias("max_duration_min"),
            F.count_if(F.col("_dur") == 0).alias("zero_duration"),
            F.sum(F.when(speedy, F.col("trip_distance"))).alias("_miles"),
            F.sum(F.when(speedy, F.col("_dur"))).alias("_minutes"),
        )
        .withColumn("avg_speed_mph", ratio(F.col("_miles"), F.col("_minutes") / 60.0))
        .drop("_miles", "_minutes")
    )


def route_popularity_top(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per file month, the k most travelled (pickup, drop-off) zone pairs of non-canceled
    trips, ties by zone ids. Only per-month top rows survive each task's partial limit."""
    pairs = (
        clean.where(~_flag(is_canceled()))
        .groupBy("month", "pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("gains"))
    )
    w = Window.partitionBy("month").orderBy(
        F.col("trips").desc(),
        F.col("pu_location_id").asc_nulls_first(),
        F.col("do_location_id").asc_nulls_first(),
    )
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", "rank", "pu_location_id", "do_location_id", "trips", "gains")
    )


def stratified_trip_sample(
    clean: DataFrame, row_key: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Each row kept independently with probability ``fraction``, the same for every vendor.

    A row is chosen by a hash of ``seed`` and its number in the column ``row_key``, which is
    dropped. So the same input and seed give the same rows, however the scan is split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(row_key)), F.lit(1_000_000_000))
    return clean.where(draw < round(fraction * 1_000_000_000)).drop(row_key)


# --- rollups and running figures -----------------------------------------------------


def vendor_month_rollup(clean: DataFrame) -> DataFrame:
    """Earnings per mile of moving trips at vendor-month, vendor and overall level,
    from one rollup aggregate; ``level`` tells a NULL vendor from a subtotal."""
    g = F.grouping_id()
    level = (
        F.when(g == 0, "vendor_month").when(g == 1, "vendor").otherwise("all")
    )
    return (
        clean.where(is_moving())
        .rollup("vendor_id", "month")
        .agg(F.count(F.lit(1)).alias("trips"), *_money_and_miles(), level.alias("level"))
        .select(
            "level",
            "vendor_id",
            "month",
            "trips",
            "gains",
            "distance",
            ratio(F.col("gains"), F.col("distance")).alias("gain_per_mile"),
        )
    )


def vendor_cumulative_earnings(monthly_totals: DataFrame) -> DataFrame:
    """Running year-to-date money, miles and ratio per vendor, month by month.

    The window is partitioned by vendor over the small vendor x month table."""
    w = (
        Window.partitionBy("vendor_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly_totals.select(
        "vendor_id",
        "month",
        "gains",
        F.sum("gains").over(w).alias("cum_gains"),
        F.sum("distance").over(w).alias("cum_distance"),
    ).withColumn("cum_gain_per_mile", ratio(F.col("cum_gains"), F.col("cum_distance")))


def earnings_pivot_by_month(earnings: DataFrame) -> DataFrame:
    """One row per vendor with its monthly ratios in columns m01..m12.

    The month values are listed, so the pivot needs no extra pass to find them and
    all twelve columns exist even when a month has no data.
    """
    months = list(range(1, 13))
    wide = earnings.groupBy("vendor_id").pivot("month", months).agg(F.first("gain_per_mile"))
    return wide.select(
        "vendor_id", *[F.col(str(m)).alias(f"m{m:02d}") for m in months]
    )


def vendor_rank_changes(earnings: DataFrame) -> DataFrame:
    """Each vendor's rank by ratio within each month and its change from the month before."""
    ranked = earnings.where(F.col("vendor_id").isNotNull()).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("month").orderBy(
                F.col("gain_per_mile").desc_nulls_last(), F.col("vendor_id")
            )
        ),
    )
    prev = ranked.select(
        "vendor_id", (F.col("month") + 1).alias("month"), F.col("rank").alias("prev_rank")
    )
    return (
        ranked.join(prev, ["vendor_id", "month"], "left")
        .withColumn("change", F.col("prev_rank") - F.col("rank"))
        .select("vendor_id", "month", "gain_per_mile", "rank", "prev_rank", "change")
    )
