"""How many taxis are needed: trips under way at the same time, and daily demand ahead."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage


def fleet_peak_daily(trips: DataFrame) -> DataFrame:
    """(vendor_id, day, trips, peak, peak_ts): most trips under way at a pickup of that day.

    A trip is under way from its pickup until just before its drop-off. Pickups and
    drop-offs are first summed per vendor and moment; each day is then ordered by itself,
    starting from the trips still under way from earlier days, so that a vendor with many
    trips is shared by as many tasks as there are days.
    """
    rides = trips.where("pickup_ts < dropoff_ts")
    changes = rides.select(
        "vendor_id",
        F.inline(
            F.array(
                F.struct(F.col("pickup_ts").alias("ts"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
                F.struct(F.col("dropoff_ts").alias("ts"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
            )
        ),
    )
    moments = changes.groupBy("vendor_id", "ts").agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
    moments = cut_lineage(moments.withColumn("day", F.to_date("ts")), "moments")
    earlier = Window.partitionBy("vendor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("vendor_id", "day").agg(F.sum("change").alias("change")).select(
        F.col("vendor_id").alias("_vendor"), F.col("day").alias("_day"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"),
    )
    so_far = Window.partitionBy("vendor_id", "day").orderBy("ts")
    busy = moments.withColumn("running", F.sum("change").over(so_far)).where("starts > 0")
    busy = busy.join(carried, F.col("vendor_id").eqNullSafe(F.col("_vendor")) & (F.col("day") == F.col("_day")))
    top = F.min(F.struct((-F.col("running") - F.col("carried")).alias("less"), "ts")).alias("top")
    return busy.groupBy("vendor_id", "day").agg(F.sum("starts").alias("trips"), top).select(
        "vendor_id", "day", "trips", (-F.col("top.less")).alias("peak"), F.col("top.ts").alias("peak_ts")
    )


def zone_demand_forecast(
    trips: DataFrame,
    zones: DataFrame,
    since: dt.date = dt.date(2023, 1, 1),
    start: dt.date = dt.date(2023, 12, 1),
    end: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """(location_id, day, trips, predicted) of every zone and day from ``start`` to ``end``.

    The forecast is the zone's mean trips a day from ``since`` until ``start``, times how
    busy that weekday is over all zones. Only trips before ``start`` enter it.
    """
    past = [since + dt.timedelta(days=i) for i in range((start - since).days)]
    day_counts = Counter(d.isoweekday() % 7 + 1 for d in past)
    days_of = F.create_map(*map(F.lit, chain.from_iterable(day_counts.items())))

    starts = trips.groupBy(F.col("pu_location_id").alias("location_id"), F.to_date("pickup_ts").alias("day"))
    starts = cut_lineage(starts.agg(F.count(F.lit(1)).alias("trips")), "zone_days")
    history = starts.where((F.col("day") >= F.lit(since)) & (F.col("day") < F.lit(start)))
    zone_means = history.groupBy("location_id").agg((F.sum("trips") / len(past)).alias("mean"))
    overall = history.agg((F.sum("trips") / len(past)).alias("overall"))
    weekdays = history.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("trips").alias("n"))
    # One row of totals and at most seven of weekdays.
    weekdays = weekdays.join(F.broadcast(overall)).select(
        "weekday", (F.col("n") / days_of[F.col("weekday")] / F.col("overall")).alias("busy")
    )
    ahead = zones.select("location_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return (
        ahead.withColumn("weekday", F.dayofweek("day"))
        .join(starts, ["location_id", "day"], "left")
        .join(zone_means, "location_id", "left")
        .join(weekdays, "weekday", "left")
        .select(
            "location_id", "day", F.coalesce("trips", F.lit(0)).alias("trips"),
            F.coalesce(F.col("mean") * F.coalesce("busy", F.lit(0.0)), F.lit(0.0)).alias("predicted"),
        )
    )
