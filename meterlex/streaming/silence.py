"""Alerts for vendors that stop sending trips.

The stream keeps each vendor's first and last pickup of every hour in Spark's state, which
is all that silences of a day depend on. Each batch publishes the hours it changed and then
the alerts it raised or withdrew, found by comparing the silences before and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlex.streaming.trips import current_rows, run_query, trip_stream


def active_hours(trips: DataFrame, year: int) -> DataFrame:
    """First and last pickup of every vendor and hour; wrong clocks outside ``year`` don't count."""
    sent = trips.where(F.col("vendor_id").isNotNull() & (F.year("pickup_ts") == year))
    # Times keep their wall clock: an hour is told by its date and number.
    return sent.groupBy("vendor_id", F.to_date("pickup_ts").alias("day"), F.hour("pickup_ts").alias("hour")).agg(
        F.min("pickup_ts").alias("first_ts"), F.max("pickup_ts").alias("last_ts")
    )


def silences(hours: DataFrame, limit_hours: int = 24) -> DataFrame:
    """(vendor_id, last_ts, alert_ts, next_ts): gaps of more than ``limit_hours`` after a pickup.

    The gap since a vendor's latest pickup counts, with next_ts NULL, once another vendor's
    pickup is more than ``limit_hours`` later.
    """
    following = Window.partitionBy("vendor_id").orderBy("first_ts")
    latest = hours.agg(F.max("last_ts").alias("latest"))
    alert = F.col("last_ts") + F.expr(f"INTERVAL '{int(limit_hours)}' HOUR")
    gaps = hours.select("vendor_id", "last_ts", alert.alias("alert_ts"), F.lead("first_ts").over(following).alias("next_ts"))
    # ``latest`` is one row.
    return gaps.join(F.broadcast(latest)).where(F.coalesce("next_ts", "latest") > F.col("alert_ts")).drop("latest")


def stream_vendor_silence(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, year: int, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    """Watch arriving trips and keep the alerts for silent vendors under ``out_dir`` current.

    ``out_dir/alerts`` gets the alerts that each batch raised or withdrew. A late trip ends,
    splits or removes a silence. Replayed batches write the same again.
    """
    hours_dir = f"{out_dir}/hours"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{hours_dir}/batch_id={batch_id}")
        now = silences(_hours(session, hours_dir, batch_id))
        raised = now.withColumn("change", F.lit("raised"))
        if batch_id:
            before = silences(_hours(session, hours_dir, batch_id - 1))
            raised = now.exceptAll(before).withColumn("change", F.lit("raised")).union(
                before.exceptAll(now).withColumn("change", F.lit("withdrawn"))
            )
        raised.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")

    updates = active_hours(trip_stream(spark, source, max_files_per_trigger, file_pattern), year)
    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_query(writer, available_now)


def _hours(spark: SparkSession, hours_dir: str, batch_id: int | None = None) -> DataFrame:
    return current_rows(spark, hours_dir, ["vendor_id", "day", "hour"], batch_id)


def read_vendor_silence(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences as of the last batch."""
    return silences(_hours(spark, f"{out_dir}/hours"))


def read_alert_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts in the order in which batches raised and withdrew them (batch_id, change)."""
    return spark.read.parquet(f"{out_dir}/alerts")
