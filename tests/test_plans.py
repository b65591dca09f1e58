"""Physical plan checks: pushdown, pruning, no Python evaluation, broadcast lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from meterlex.operators import trip_profiles as tp
from meterlex.plans import trip_queries as tq
from meterlex.plans import word_queries as wq
from meterlex.plans.maintenance import route_valid_and_quarantine
from meterlex.plans.trip_reports import label_raw_months
from meterlex.operators import trip_summary as ts
from meterlex.sources.trips import REPORT_COLUMNS, load_trips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_month_filter_reaches_the_scan(spark, sf001):
    raw = label_raw_months(load_trips(spark, sf001).select(*REPORT_COLUMNS))
    plan = plan_of(ts.vendor_month_summary(raw))
    assert "PushedFilters: [In(source_file" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(ts.vendor_month_summary(tq._clean(spark, sf001)))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for unused in ("fare_amount", "tip_amount", "passenger_count", "store_and_fwd_flag"):
        assert unused not in schema


@pytest.mark.parametrize(
    "name", ["trip_reports_cleaned", "earnings_report", "dedupe_trips", "payment_mix_monthly"]
)
def test_trip_plans_have_no_python(spark, sf001, name):
    plan = plan_of(getattr(tq, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["word_counts", "tag_tokens", "word_bigrams", "tf_idf_by_file"])
def test_word_plans_broadcast_the_dictionary_and_have_no_python(spark, sf001, name):
    plan = plan_of(getattr(wq, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "name",
    ["canceled_trips_monthly", "avg_monthly_cancellations", "cancellation_rate_monthly",
     "above_average_vendors", "rank_vendors", "top_vendors_by_distance_monthly",
     "surcharge_impact_by_vendor"],
)
def test_vendor_reports_do_not_rescan_trips(spark, sf001, name):
    # The trips are aggregated once into a materialised summary before the query
    # is planned, so its plan reads only that small table.
    plan = plan_of(getattr(tq, name)(spark, sf001))
    assert "taxi_trips" not in plan


def test_hot_vendor_is_combined_before_the_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    # Made-up trips: vendor 1 holds a third of all rows.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("bigint").alias("vendor_id"),
        F.lit(dt.datetime(2023, 3, 1, 8)).cast("timestamp_ntz").alias("pickup_ts"),
        F.lit(dt.datetime(2023, 3, 1, 8, 20)).cast("timestamp_ntz").alias("dropoff_ts"),
        F.lit(2.0).alias("trip_distance"),
        F.lit(5).cast("bigint").alias("pu_location_id"),
        F.lit(6).cast("bigint").alias("do_location_id"),
        F.lit(1).cast("bigint").alias("payment_type"),
        F.lit(10.0).alias("total_amount"),
        F.lit("taxi_2023-03.parquet").alias("source_file"),
        F.lit(3).alias("month"),
    ).repartition(12)
    summary = ts.vendor_month_summary(rows)
    plan = plan_of(summary)
    exchange = plan.index("Exchange hashpartitioning(vendor_id")
    # The partial aggregate sits below the only shuffle: each task sends one row per
    # vendor and month, however many trips the hot vendor has.
    assert "partial_count" in plan[exchange:]
    assert plan.count("Exchange hashpartitioning") == 1
    hot = summary.where("vendor_id = 1").first()
    assert hot["trips"] == 10_000 and hot["gains"] == 100_000.0 and hot["moving_distance"] == 20_000.0


@pytest.mark.parametrize(
    "module, name",
    [("word", "top_words_per_file"), ("word", "top_words_by_category"),
     ("trip", "route_popularity_top"), ("trip", "top_vendors_by_distance_monthly")],
)
def test_top_k_per_group_is_cut_before_the_shuffle(spark, sf001, module, name):
    # Each task keeps only its k best rows per group before rows move, so a group
    # holding a third of all rows never ships whole to one task.
    fn = getattr(wq if module == "word" else tq, name)
    plan = plan_of(fn(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_hot_word_is_combined_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from meterlex.operators import lexicon as lx
    from meterlex.operators import tokens as tk
    from meterlex.operators import words as wd
    from meterlex.sources.lexical import Dictionary

    # Made-up lines: the word 'alpha' is a third of all tokens.
    lines = spark.range(3_000).select(
        F.lit("f.txt").alias("file_name"),
        F.col("id").alias("line_no"),
        F.concat(F.lit("alpha "), F.concat(F.lit("w"), (F.col("id") % 97).cast("string")), F.lit(" beta")).alias("line"),
    ).repartition(6)
    d = Dictionary(
        stop_words=spark.createDataFrame([("the",)], "word string"),
        lexicon=spark.createDataFrame([("beta", "n", 1, "n", None)], "lemma string, pos string, sense_no int, sense_pos string, gloss string"),
        exceptions=spark.createDataFrame([], "form string, pos string, lemma string, ord int"),
        rules=spark.createDataFrame([("n", "s", "", 1)], "pos string, suffix string, replacement string, ord int"),
    )
    counts = wd.word_counts(wd.tag_tokens(tk.kept_tokens(lines, d.stop_words), lx.annotations(d)))
    plan = plan_of(counts)
    exchange = plan.index("Exchange hashpartitioning(word")
    assert "partial_count" in plan[exchange:]
    got = {r["word"]: r["n"] for r in counts.collect()}
    assert got["alpha"] == 3_000 and got["beta"] == 3_000 and sum(got.values()) == 9_000


def test_copies_are_counted_after_the_shuffle(spark, sf001):
    plan = plan_of(tp.dedupe_trips(load_trips(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_checked_trips_are_written_without_sorting(spark, sf001, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *names: written.append(names) or self)
    rows = route_valid_and_quarantine(load_trips(spark, sf001), f"{scratch_dir}/checked")
    tables = {r["table"]: r["valid"] for r in spark.read.parquet(f"{scratch_dir}/checked").select("table", "valid").distinct().collect()}
    assert not written and tables == {"trips": True, "quarantine": False}
    assert rows.count() == load_trips(spark, sf001).count()
