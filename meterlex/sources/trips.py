"""Trip sources: the declared trip schema, monthly files and the partitioned trip table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterlex.functions.calendar import file_month, file_name_of
from meterlex.sources.tables import conform, read_table, table_path

# Columns of a raw trip record, in file order, with their declared types.
RAW_TRIP_SCHEMA = StructType(
    [
        StructField("vendor_id", LongType()),
        StructField("pickup_ts", TimestampNTZType()),
        StructField("dropoff_ts", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("rate_code_id", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pu_location_id", LongType()),
        StructField("do_location_id", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
        StructField("source_file", StringType()),
    ]
)

# Raw columns plus the month label taken from the file name.
LABELLED_TRIP_SCHEMA = StructType(RAW_TRIP_SCHEMA.fields + [StructField("month", IntegerType())])

# The columns the trip reports work on.
REPORT_COLUMNS = [
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "total_amount",
    "source_file",
    "month",
]

# Column names used in delivered monthly files, mapped to the declared names
# (matched case-insensitively).
FILE_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

ZONE_SCHEMA = StructType(
    [
        StructField("location_id", LongType()),
        StructField("borough", StringType()),
        StructField("zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)


def with_file_month(trips: DataFrame) -> DataFrame:
    """Add ``month`` (INT), the MM of the row's ``source_file`` label.

    The label of the file a row arrived in decides its month, never its pickup time,
    so late rows stay in their file's month.
    """
    return trips.withColumn("month", file_month(F.col("source_file")))


def tag_month(trips: DataFrame, label) -> DataFrame:
    """Label every row of one monthly file with a constant month ``label`` (a number
    1-12 or a month name), as when files are labelled by hand rather than by name."""
    return trips.withColumn("month", F.lit(label))


def load_trips(spark: SparkSession, data_dir: str, row_key: str | None = None) -> DataFrame:
    """The trip table of ``data_dir`` under the declared schema, labelled with ``month``.

    ``row_key`` adds a column of that name that tells the rows of the table apart, equal
    ones too: a hash of the file a row is stored in and its place there.
    """
    if row_key is None:
        return with_file_month(read_table(spark, data_dir, "taxi_trips", RAW_TRIP_SCHEMA))
    stored = spark.read.parquet(table_path(data_dir, "taxi_trips"))
    key = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(row_key)
    schema = StructType([*RAW_TRIP_SCHEMA.fields, StructField(row_key, LongType())])
    return with_file_month(conform(stored.select("*", key), schema))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup table (location_id, borough, zone, service_zone)."""
    return read_table(spark, data_dir, "taxi_zones", ZONE_SCHEMA)


def read_monthly_file(spark: SparkSession, path: str) -> DataFrame:
    """One monthly trip file, cast to the declared schema and labelled by its name.

    Each file is read on its own and cast before any union, so a column stored as a
    narrower type (or in another case or order) in one month cannot break the read.
    File column names such as ``VendorID`` are mapped to the declared names, and
    ``source_file`` comes from the file name when the file does not carry it.
    """
    df = spark.read.parquet(path)
    df = df.select(
        *[F.col(c).alias(FILE_COLUMN_NAMES.get(c.lower(), c)) for c in df.columns]
    )
    has_label = any(c.lower() == "source_file" for c in df.columns)
    typed = conform(df, RAW_TRIP_SCHEMA)
    if not has_label:
        typed = typed.withColumn("source_file", file_name_of(F.lit(path)))
    return with_file_month(typed)


def read_monthly_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union by column name of the monthly files in ``paths``, duplicates kept."""
    if not paths:
        raise ValueError("no monthly trip files given")
    return reduce(DataFrame.unionByName, [read_monthly_file(spark, p) for p in paths])


def read_labelled_files(spark: SparkSession, files: list[tuple[str, int | str]]) -> DataFrame:
    """Union by column name of monthly files given as (path, month label)."""
    if not files:
        raise ValueError("no monthly trip files given")
    return reduce(
        DataFrame.unionByName, [tag_month(read_monthly_file(spark, p), label) for p, label in files]
    )


def write_trip_table(trips: DataFrame, table_dir: str) -> None:
    """Write ``trips`` partitioned by month and monthly file, replacing the files it contains.

    Dynamic partition overwrite makes a rerun of a file replace that file's partition
    instead of adding to it; other files, also those of the same month of another year, are
    left alone. Rows are gathered by partition first, so that each is written as a few large
    files; adaptive execution splits the large ones.
    """
    (
        trips.hint("rebalance", "month", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "source_file")
        .parquet(table_dir)
    )


def read_trip_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned trip table back under ``schema``."""
    return conform(spark.read.parquet(table_dir), schema)
