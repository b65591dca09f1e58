"""A trip table laid out for queries of one pickup zone or one day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# At least so many ranges of zones, each cut into as many ranges of days.
MIN_SIDE = 8


def _part(start: str, total: str, parts: int):
    """The part, of equally large ones, that holds the row number ``start`` of ``total``."""
    return F.least(F.floor(F.col(start) * parts / F.col(total)), F.lit(parts - 1)).cast("int")


def write_for_filters(trips: DataFrame, table_dir: str, rows_per_file: int = 20_000_000) -> None:
    """Write ``trips`` so that filters on pu_location_id or the pickup date skip most files.

    Ordered by zone, the trips are cut into equally large slabs, and each slab, ordered by day,
    into equally large files: a query for one zone opens the files of a slab or two, one for a day
    a file or two of every slab. Where the cuts lie follows from counts per zone and day. A
    busy zone or day runs through several slabs or files, and its trips are spread over them.
    """
    keyed = trips.withColumns({"_zone": F.coalesce("pu_location_id", F.lit(-1)), "_day": F.coalesce(F.to_date("pickup_ts"), F.lit("0001-01-01").cast("date"))})
    cells = keyed.groupBy("_zone", "_day").agg(F.count(F.lit(1)).alias("n"))
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    side = max(MIN_SIDE, math.ceil(math.sqrt(total / rows_per_file)))

    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.select("*", F.coalesce(F.sum("n").over(before("_zone", "_day")), F.lit(0)).alias("start"), F.lit(total).alias("total"))
    # The rows of each cell by slab, from the row numbers where slabs begin.
    edge = lambda slab: F.ceil(slab * F.col("total") / side)
    slabs = placed.withColumn("slab", F.explode(F.sequence(_part("start", "total", side), F.least(F.floor((F.col("start") + F.col("n") - 1) * side / F.col("total")), F.lit(side - 1)).cast("int"))))
    slabs = slabs.withColumn("low", F.greatest(edge(F.col("slab")), "start") - F.col("start"))
    slabs = slabs.withColumn("high", F.least(edge(F.col("slab") + 1), F.col("start") + F.col("n")) - F.col("start"))
    inside = Window.partitionBy("slab")
    slabs = slabs.where("high > low").select(
        "_zone", "_day", "slab", "low", "high", "n",
        F.coalesce(F.sum(F.col("high") - F.col("low")).over(inside.orderBy("_day", "_zone").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("slab_start"),
        F.sum(F.col("high") - F.col("low")).over(inside).alias("slab_rows"),
    )
    rows = keyed.withColumn("_draw", F.rand(1)).join(slabs, ["_zone", "_day"])
    rows = rows.withColumn("_at", F.floor(F.col("_draw") * F.col("n"))).where("_at >= low and _at < high")
    rows = rows.withColumn("_in_slab", F.col("slab_start") + F.col("_at") - F.col("low"))
    file = F.col("slab") * side + _part("_in_slab", "slab_rows", side)
    rows.repartitionById(side * side, file.cast("int")).select(*trips.columns).write.mode("overwrite").parquet(table_dir)


def read_with_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table with ``file``, the name of the data file that holds each row."""
    stored = spark.read.parquet(table_dir)
    return stored.select(*stored.columns, F.col("_metadata.file_name").alias("file"))
