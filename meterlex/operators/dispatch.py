"""Where taxis are wanted next: waits between fares and travel times between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.functions.calendar import duration_minutes

# Zones that stand for unknown places and for those outside the service area.
NO_PLACE = (264, 265)


def next_fare_wait(trips: DataFrame, max_minutes: int = 60) -> DataFrame:
    """(location_id, hour, dropoffs, fares, avg_wait_min): how soon a next fare starts nearby.

    The wait after a trip lasts until the first pickup in its drop-off zone at that moment or
    later, by any vendor. ``fares`` counts the waits of ``max_minutes`` at most, over which the
    mean is taken. Trips of no duration are left out.

    Trips are summed per zone and moment first. Each zone's time is then cut into stretches as
    long as the longest wait, and a pickup also counts in the stretch before its own. So a task
    sees at most two rows a second for each stretch, however busy the zone is.
    """
    rides = trips.where("pickup_ts < dropoff_ts")
    moments = rides.select(
        F.inline(
            F.array(
                F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_ts").alias("ts"), F.lit(1).alias("dropoffs")),
                F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_ts").alias("ts"), F.lit(0).alias("dropoffs")),
            )
        )
    )
    moments = moments.groupBy("location_id", "ts").agg(
        F.sum("dropoffs").alias("dropoffs"), F.count_if(F.col("dropoffs") == 0).alias("pickups")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    stretch = F.floor(F.timestamp_diff("SECOND", epoch, F.col("ts")) / (60 * max_minutes))
    own, before = F.struct(stretch.alias("stretch"), "dropoffs"), F.struct((stretch - 1).alias("stretch"), F.lit(0).cast("long").alias("dropoffs"))
    placed = moments.select(
        "location_id", "ts", F.when(F.col("pickups") > 0, F.col("ts")).alias("pickup"),
        F.inline(F.when(F.col("pickups") > 0, F.array(own, before)).otherwise(F.array(own))),
    )
    # From the latest moment back, the earliest pickup so far is the next one.
    back = Window.partitionBy("location_id", "stretch").orderBy(F.desc("ts"))
    waits = placed.withColumn("wait", duration_minutes(F.col("ts"), F.min("pickup").over(back))).where("dropoffs > 0")
    near = F.col("wait") <= max_minutes
    return waits.groupBy("location_id", F.hour("ts").alias("hour")).agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.coalesce(F.sum(F.when(near, F.col("dropoffs"))), F.lit(0)).alias("fares"),
        F.try_divide(F.sum(F.when(near, F.col("dropoffs") * F.col("wait"))), F.sum(F.when(near, F.col("dropoffs")))).alias("avg_wait_min"),
    )


def zone_travel_times(trips: DataFrame, no_place: tuple[int, ...] = NO_PLACE) -> DataFrame:
    """(zone_a, zone_b, direct_min, travel_min) of all zones that trips connect, zone_a < zone_b.

    direct_min is the mean duration of the trips between two zones, both directions together,
    NULL if there are none. travel_min is the shortest sum of such means over any chain of zones.
    Each turn joins the shortest chains found so far end to end, which doubles the number of
    trips a chain may have, until nothing gets shorter. The tables have a row for each pair of
    zones at most, whatever the number of trips.
    """
    rides = trips.where("pickup_ts < dropoff_ts").where(
        (F.col("pu_location_id") != F.col("do_location_id"))
        & ~F.col("pu_location_id").isin(*no_place) & ~F.col("do_location_id").isin(*no_place)
    )
    ends = F.least("pu_location_id", "do_location_id"), F.greatest("pu_location_id", "do_location_id")
    direct = cut_lineage(
        rides.groupBy(ends[0].alias("zone_a"), ends[1].alias("zone_b")).agg(
            F.avg(duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))).alias("direct_min")
        ),
        "direct_times",
    )
    turned = direct.select(F.col("zone_b").alias("zone_a"), F.col("zone_a").alias("zone_b"), "direct_min")
    times = direct.union(turned).withColumnRenamed("direct_min", "travel_min")
    while True:
        onward = times.select(F.col("zone_a").alias("via"), F.col("zone_b").alias("to"), F.col("travel_min").alias("rest"))
        chained = times.withColumnRenamed("zone_b", "via").join(onward, "via").where(F.col("zone_a") != F.col("to"))
        chained = chained.select("zone_a", F.col("to").alias("zone_b"), (F.col("travel_min") + F.col("rest")).alias("travel_min"), F.lit(None).cast("double").alias("before"))
        both = times.select("*", F.col("travel_min").alias("before")).union(chained)
        best = both.groupBy("zone_a", "zone_b").agg(F.min("travel_min").alias("travel_min"), F.min("before").alias("before"))
        best = cut_lineage(best, "travel_times")
        times = best.drop("before")
        # Sums of the same trips in another order differ in their last bits.
        shorter = F.col("before").isNull() | (F.col("travel_min") < F.col("before") * (1 - 1e-12))
        if best.where(shorter).isEmpty():
            break
    pairs = times.where("zone_a < zone_b").join(direct, ["zone_a", "zone_b"], "left")
    return pairs.select("zone_a", "zone_b", "direct_min", "travel_min")
