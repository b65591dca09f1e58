"""Table maintenance jobs: validation routing, monthly ingest, upserts and incremental loads.

Every job here is safe to rerun. Writes replace whole partitions (dynamic partition
overwrite) or go through Structured Streaming's file log, so a retried or restarted
run neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlex.config import MAX_FILE_AGE
from meterlex.functions.calendar import file_month, file_name_of, file_year
from meterlex.operators.trip_profiles import validate_trips
from meterlex.operators.trip_summary import vendor_month_summary
from meterlex.sources.tables import conform
from meterlex.sources.trips import (
    FILE_COLUMN_NAMES,
    LABELLED_TRIP_SCHEMA,
    RAW_TRIP_SCHEMA,
    read_monthly_files,
    read_trip_table,
    write_trip_table,
)

VALID_TABLE = "trips"
QUARANTINE_TABLE = "quarantine"


def write_checked_trips(checked: DataFrame, out_dir: str) -> None:
    """Write validated trips to exactly one of ``out_dir/table=trips`` and
    ``out_dir/table=quarantine``.

    Each table is written on its own, row by row as the trips are read. One write into both
    would first sort all rows of a task by their table.
    """
    valid = F.col("valid")
    for table, rows in ((VALID_TABLE, checked.where(valid)), (QUARANTINE_TABLE, checked.where(~valid))):
        rows.write.mode("overwrite").parquet(f"{out_dir}/table={table}")


def route_valid_and_quarantine(raw: DataFrame, out_dir: str) -> DataFrame:
    """Check every raw trip and write it to exactly one of two tables:
    ``out_dir/table=trips`` (valid rows) or ``out_dir/table=quarantine`` (rows with
    their failed rules). Returns every row with ``reasons`` and ``valid``, read back
    from the two written tables.
    """
    write_checked_trips(validate_trips(raw), out_dir)
    spark = raw.sparkSession
    return spark.read.parquet(out_dir).select(
        "pickup_ts", "vendor_id", "source_file", "reasons", "valid"
    )


def ingest_monthly_files(spark: SparkSession, paths: list[str], table_dir: str) -> DataFrame:
    """Read the monthly trip files (each cast to the declared schema on its own, labelled
    with its file's month), write them as one table partitioned by month, and return it.

    Rerunning with a month's file replaces that month's partition, never doubles it.
    """
    write_trip_table(read_monthly_files(spark, paths), table_dir)
    return read_trip_table(spark, table_dir, LABELLED_TRIP_SCHEMA)


def upsert_vendor_month_summary(clean_batch: DataFrame, table_dir: str) -> None:
    """Merge the vendor x month summary of a delivered batch of whole months into the
    summary table at ``table_dir``.

    The table is partitioned by month and each delivered month's partition is
    replaced, so re-delivering a month replaces its cells, and deliveries in any
    order give the same table. Equal months of different years lie apart.
    """
    dated = clean_batch.withColumn("year", file_year(F.col("source_file")))
    years = [row["year"] for row in dated.select("year").distinct().orderBy("year").collect()]
    for year in years:
        (
            vendor_month_summary(dated.where(F.col("year").eqNullSafe(year)))
            .withColumn("year", F.lit(year).cast("int"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(table_dir)
        )


SUMMARY_COLUMNS = [
    "vendor_id",
    "month",
    "trips",
    "gains",
    "distance",
    "moving_trips",
    "moving_gains",
    "moving_distance",
    "canceled_trips",
]


def read_vendor_month_summary(
    spark: SparkSession, table_dir: str, year: int | None = None
) -> DataFrame:
    """The summary table, or only ``year`` of a table that holds several."""
    table = spark.read.parquet(table_dir)
    table = table if year is None else table.where(F.col("year") == year)
    return table.select(*SUMMARY_COLUMNS)


def load_new_month_files(
    spark: SparkSession,
    incoming_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every monthly file that has arrived under ``incoming_dir`` and was not
    loaded before to the month-partitioned trip table at ``table_dir``.

    This is a Structured Streaming query run to completion (``availableNow``): the
    file source records which files it has taken in the checkpoint, and the file
    sink commits each batch once, so a rerun skips loaded files and a run stopped
    mid-load resumes without duplicates. A file delivered again under the same name
    is not loaded again.

    ``file_schema`` is the schema of the delivered files as they name their columns
    (for example ``VendorID``); those names are mapped to the declared ones and the
    values cast to the declared types. It defaults to the declared trip columns.
    ``max_files_per_trigger`` bounds each micro-batch when a large backlog arrives.
    """
    reader = (
        spark.readStream.schema(file_schema or _file_schema())
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(incoming_dir)
    renamed = arriving.select(
        *[F.col(c).alias(FILE_COLUMN_NAMES.get(c.lower(), c)) for c in arriving.columns],
        file_name_of(F.col("_metadata.file_path")).alias("source_file"),
    )
    stream = conform(renamed, RAW_TRIP_SCHEMA).withColumn(
        "month", file_month(F.col("source_file"))
    )
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("month")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _file_schema() -> StructType:
    return StructType([f for f in RAW_TRIP_SCHEMA.fields if f.name != "source_file"])


def loaded_files_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per loaded monthly file: its month, rows in the table and their total amount."""
    return (
        spark.read.parquet(table_dir)
        .groupBy("month", "source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("amount"))
    )
