"""Property tests on generated trips: cleaning laws and surcharge scope."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlex.operators import cleaning
from meterlex.sources.trips import REPORT_COLUMNS

SCHEMA = (
    "vendor_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double, "
    "pu_location_id bigint, do_location_id bigint, payment_type bigint, total_amount double, "
    "source_file string, month int"
)
BASE = dt.datetime(2023, 3, 1)

times = st.one_of(st.none(), st.integers(0, 600).map(lambda m: BASE + dt.timedelta(minutes=m)))
cents = st.one_of(st.none(), st.integers(-100_000, 100_000).map(lambda c: c / 100))
trip = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    times,
    times,
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 3.25, 40.0])),
    st.integers(1, 5),
    st.integers(1, 5),
    st.one_of(st.none(), st.integers(0, 6)),
    cents,
).map(lambda t: t + ("taxi_2023-03.parquet", 3))


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip, min_size=0, max_size=30))
def test_cleaning_laws(spark, rows):
    raw = _df(spark, rows)
    once = cleaning.clean_trips(raw)
    twice = cleaning.clean_trips(once)
    got = once.collect()
    assert len(got) == len(rows)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    for r in got:
        assert r["total_amount"] is None or r["total_amount"] >= 0
        if r["pickup_ts"] is not None and r["dropoff_ts"] is not None:
            assert r["pickup_ts"] <= r["dropoff_ts"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip, min_size=1, max_size=30))
def test_surcharge_touches_only_card_amounts(spark, rows):
    df = cleaning.clean_trips(_df(spark, rows)).withColumn("_id", F.monotonically_increasing_id())
    before = {r["_id"]: r for r in df.collect()}
    after = {r["_id"]: r for r in cleaning.card_surcharge(df, 0.02).collect()}
    for i, b in before.items():
        a = after[i]
        for c in REPORT_COLUMNS:
            if c != "total_amount":
                assert a[c] == b[c]
        if b["payment_type"] != 1 or b["total_amount"] is None:
            assert a["total_amount"] == b["total_amount"]
        else:
            assert abs(a["total_amount"] - round(b["total_amount"] * 1.02, 2)) <= 0.0100001


def test_count_laws_and_partitioning_invariance(spark, sf0001):
    from meterlex.operators import lexicon as lx
    from meterlex.operators import tokens as tk
    from meterlex.operators import words as wd
    from meterlex.sources.lexical import load_dictionary
    from meterlex.sources.text import load_lines

    d = load_dictionary(spark, sf0001)
    notes = lx.annotations(d).cache()
    lines = load_lines(spark, sf0001)
    kept = tk.kept_tokens(lines, d.stop_words)
    tagged = wd.tag_tokens(kept, notes)
    counts = wd.word_counts(tagged)
    assert counts.agg(F.sum("n")).first()[0] == tagged.count()
    vocab = tk.vocabulary_counts(kept)
    assert vocab.agg(F.sum("n")).first()[0] == kept.count()
    by_category = wd.word_counts_by_category(tagged).groupBy("word").agg(F.sum("n").alias("n"))
    assert by_category.exceptAll(counts).count() == 0 and counts.exceptAll(by_category).count() == 0
    for parts in (1, 3, 17):
        again = wd.word_counts(wd.tag_tokens(tk.kept_tokens(lines.repartition(parts), d.stop_words), notes))
        assert again.exceptAll(counts).count() == 0 and counts.exceptAll(again).count() == 0


def test_trip_summary_partitioning_invariance(spark, sf0001):
    from meterlex.operators import trip_summary as ts
    from meterlex.sources.trips import load_trips

    clean = cleaning.clean_trips(load_trips(spark, sf0001))
    base = ts.vendor_month_summary(clean).drop("gains", "distance", "moving_gains", "moving_distance")
    for parts in (1, 5, 23):
        again = ts.vendor_month_summary(clean.repartition(parts)).drop(
            "gains", "distance", "moving_gains", "moving_distance"
        )
        assert again.exceptAll(base).count() == 0 and base.exceptAll(again).count() == 0


def test_tokens_join_back_to_the_text(spark, sf0001):
    from meterlex.operators import tokens as tk
    from meterlex.sources.text import load_lines

    text = tk.normalize_text(load_lines(spark, sf0001))
    tokens = tk.tokenize(text)
    rebuilt = tokens.groupBy("file_name", "line_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("token_no", "token"))), lambda s: s["token"]),
            " ",
        ).alias("text")
    )
    assert rebuilt.count() == text.count()
    assert rebuilt.exceptAll(text).count() == 0 and text.exceptAll(rebuilt).count() == 0
    # Normalising twice equals normalising once.
    twice = tk.normalize_text(text.withColumnRenamed("text", "line"))
    assert twice.exceptAll(text).count() == 0
