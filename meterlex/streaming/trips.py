"""Trip records as a stream: cleaning, running reports, validation and deduplication.

Every job reads files under a declared schema with Structured Streaming and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off.
Outputs are exactly-once in one of two ways:

* append-only results go to Spark's file sink, which commits each micro-batch in
  its own log;
* running aggregates run in update mode and ``foreachBatch`` writes each batch's
  changed rows under ``batch_id=N``, overwriting that folder if the batch is
  replayed after a failure. The current table is the newest row per key
  (:func:`current_rows`).

Aggregation state is kept per key with no watermark, because late rows must still
count in their own month or hour however late they arrive. For large key spaces set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so state
lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlex.functions.money import ratio
from meterlex.operators.cleaning import clean_trips
from meterlex.operators.trip_profiles import validate_trips
from meterlex.operators.trip_summary import is_canceled, is_moving
from meterlex.config import MAX_FILE_AGE
from meterlex.plans.maintenance import write_checked_trips
from meterlex.sources.trips import RAW_TRIP_SCHEMA, with_file_month


def trip_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Raw trips arriving as Parquet files in the folder ``source`` (optionally only
    files matching ``file_pattern``), read with the declared trip schema and labelled
    with the file month."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return with_file_month(reader.parquet(source))


def run_query(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- changed-row publishing for running aggregates ------------------------------------------


def publish_changes(updates: DataFrame, out_dir: str, checkpoint: str, available_now=True):
    """Run an update-mode aggregate, writing each batch's changed rows to
    ``out_dir/batch_id=N`` (overwritten if the batch is replayed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, available_now)


def current_rows(
    spark: SparkSession, out_dir: str, keys: list[str], batch_id: int | None = None
) -> DataFrame:
    """The newest published row of every key: the running aggregate as of the last batch,
    or as of batch ``batch_id``.

    NULL key values form their own keys."""
    changes = spark.read.parquet(out_dir)
    if batch_id is not None:
        changes = changes.where(F.col("batch_id") <= batch_id)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        changes.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select(*keys, *values)
    )


# --- jobs --------------------------------------------------------------------------------------


def stream_clean_trips(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Clean trips as they arrive and append them, partitioned by month, to the
    cleaned trip table; exactly once across restarts (file sink + checkpoint)."""
    cleaned = clean_trips(trip_stream(spark, source, max_files_per_trigger, file_pattern))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("month")
    )
    return run_query(writer, available_now)


def vendor_month_earnings_updates(raw: DataFrame) -> DataFrame:
    """Running per (vendor, file month) money and miles of moving cleaned trips."""
    moving = clean_trips(raw).where(is_moving())
    return moving.groupBy("vendor_id", "month").agg(
        F.sum("total_amount").alias("gains"), F.sum("trip_distance").alias("distance")
    )


def stream_vendor_month_earnings(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    """Keep the monthly earnings-per-mile report current while trips stream in."""
    updates = vendor_month_earnings_updates(trip_stream(spark, source, max_files_per_trigger, file_pattern))
    return publish_changes(updates, out_dir, checkpoint, available_now)


def read_vendor_month_earnings(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, ["vendor_id", "month"]).withColumn(
        "gain_per_mile", ratio(F.col("gains"), F.col("distance"))
    )


def canceled_count_updates(raw: DataFrame) -> DataFrame:
    """Running count of canceled cleaned trips per (vendor, file month), all vendors."""
    canceled = clean_trips(raw).where(F.coalesce(is_canceled(), F.lit(False)))
    return canceled.groupBy("vendor_id", "month").agg(F.count(F.lit(1)).alias("canceled_trips"))


def stream_canceled_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    updates = canceled_count_updates(trip_stream(spark, source, max_files_per_trigger, file_pattern))
    return publish_changes(updates, out_dir, checkpoint, available_now)


def read_canceled_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, ["vendor_id", "month"])


def hourly_zone_demand_updates(raw: DataFrame) -> DataFrame:
    """Running trips and money per pickup zone in one-hour event-time windows.

    No watermark: a row years late still lands in its own window."""
    return raw.groupBy(
        F.window("pickup_ts", "1 hour").start.alias("window_start"), "pu_location_id"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"))


def stream_hourly_zone_demand(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    updates = hourly_zone_demand_updates(trip_stream(spark, source, max_files_per_trigger, file_pattern))
    return publish_changes(updates, out_dir, checkpoint, available_now)


def read_hourly_zone_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, ["window_start", "pu_location_id"])


def stream_trip_quarantine(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    """Validate trips as they arrive; each batch writes valid rows under
    ``table=trips`` and failing rows with reasons under ``table=quarantine``, inside
    ``batch_id=N`` (overwritten if the batch is replayed)."""
    checked = validate_trips(trip_stream(spark, source, max_files_per_trigger, file_pattern))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_checked_trips(batch, f"{out_dir}/batch_id={batch_id}")

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_query(writer, available_now)


def read_trip_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(
        "pickup_ts", "vendor_id", "source_file", "reasons", "valid"
    )


def stream_dedupe_trips(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, available_now=True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    """Emit each distinct trip record once, however late its copies arrive.

    Streaming deduplication on every column keeps the records seen so far in state
    (NULL equals NULL), so a later copy is dropped across batches and restarts."""
    cols = [f.name for f in RAW_TRIP_SCHEMA.fields]
    first_copies = trip_stream(spark, source, max_files_per_trigger, file_pattern).select(*cols).dropDuplicates(cols)
    writer = (
        first_copies.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, available_now)
