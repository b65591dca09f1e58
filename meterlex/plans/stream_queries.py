"""Streaming and incremental jobs as functions of (spark, data_dir).

Each function streams the table files of ``data_dir`` through its Structured
Streaming job until every available file is processed (``availableNow``), with its
output and checkpoint in a fresh folder under the shared work folder, and returns
the resulting table. Pointing the same job at a landing folder instead, with a
long-lived checkpoint, processes files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlex.config import new_output_dir
from meterlex.operators.cleaning import clean_trips
from meterlex.plans.maintenance import (
    read_vendor_month_summary,
    upsert_vendor_month_summary,
)
from meterlex.sources.lexical import load_dictionary
from meterlex.sources.trips import load_trips
from meterlex.streaming import silence
from meterlex.streaming import trips as st
from meterlex.streaming import words as sw

# A pattern that only the table itself matches, be it one file or a folder of files: a
# stream reads the files below such a path, but rejects the plain path of a single file.
TRIP_FILES = "taxi_trips.parque[t]"
LINE_FILES = "corpus_lines.parque[t]"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_clean")
    st.stream_clean_trips(spark, f"{data_dir}/{TRIP_FILES}", out, cp)
    return spark.read.parquet(out).select(
        "vendor_id", "pickup_ts", "dropoff_ts", "trip_distance", "pu_location_id",
        "do_location_id", "payment_type", "total_amount", "source_file", "month",
    )


def streaming_vendor_month_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_earnings")
    st.stream_vendor_month_earnings(spark, f"{data_dir}/{TRIP_FILES}", out, cp)
    return st.read_vendor_month_earnings(spark, out)


def streaming_canceled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_canceled")
    st.stream_canceled_counts(spark, f"{data_dir}/{TRIP_FILES}", out, cp)
    return st.read_canceled_counts(spark, out)


def streaming_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_hourly")
    st.stream_hourly_zone_demand(spark, f"{data_dir}/{TRIP_FILES}", out, cp)
    return st.read_hourly_zone_demand(spark, out)


def streaming_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_quarantine")
    st.stream_trip_quarantine(spark, f"{data_dir}/{TRIP_FILES}", out, cp)
    return st.read_trip_quarantine(spark, out)


def streaming_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_dedupe")
    st.stream_dedupe_trips(spark, f"{data_dir}/{TRIP_FILES}", out, cp)
    return spark.read.parquet(out)


def streaming_vendor_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of more than a day in 2023 in which a vendor sent no trip."""
    out, cp = _dirs(spark, "stream_silence")
    silence.stream_vendor_silence(spark, f"{data_dir}/{TRIP_FILES}", out, cp, 2023)
    return silence.read_vendor_silence(spark, out)


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _dirs(spark, "stream_words")
    dictionary = load_dictionary(spark, data_dir)
    sw.stream_word_counts(spark, f"{data_dir}/{LINE_FILES}", dictionary, out, cp)
    return sw.read_word_counts(spark, out)


def vendor_month_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned trips into the vendor x month summary table, then deliver the
    first month again; the re-delivered month replaces its cells.

    One merge may carry any number of whole months: each month's partition of the
    table is replaced, so merging the year at once (one scan) gives the same table
    as merging month by month, in any order.
    """
    out = new_output_dir(spark, "vendor_month_summary")
    clean = clean_trips(load_trips(spark, data_dir))
    upsert_vendor_month_summary(clean, out)
    upsert_vendor_month_summary(clean.where(F.col("month") == 1), out)
    return read_vendor_month_summary(spark, out)
