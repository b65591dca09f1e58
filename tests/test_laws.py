"""Queries without a fixed output, checked against their stated laws and bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlex.functions.calendar import duration_minutes
from meterlex.operators import approx, learning, zone_graph
from meterlex.plans import trip_queries as tq
from meterlex.plans import word_queries as wq
from meterlex.plans import trip_sql, word_sql
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return tq._clean(spark, sf001).cache()


def _rank_ok(values: list[float], reported: float, q: float) -> bool:
    """Some 1-based rank r of ``reported`` in sorted ``values`` has |r - q n| <= 0.01 n + 1."""
    n = len(values)
    lo = np.searchsorted(values, reported, side="left") + 1
    hi = np.searchsorted(values, reported, side="right")
    if hi < lo:
        return False
    target, slack = q * n, 0.01 * n + 1
    return not (hi < target - slack or lo > target + slack)


def test_duration_quantiles_within_rank_error(clean):
    got = approx.approx_trip_duration_quantiles(clean).collect()
    dur = duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))
    rows = (
        clean.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
        .select("vendor_id", dur.alias("d"))
        .toPandas()
    )
    for r in got:
        vals = np.sort(rows[rows.vendor_id.isna() if r["vendor_id"] is None else rows.vendor_id == r["vendor_id"]].d.values)
        assert r["n"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[name], q), (r["vendor_id"], name)


def test_fare_quantiles_within_rank_error(clean):
    got = approx.approx_fare_quantiles_by_zone(clean).collect()
    rows = clean.where("trip_distance > 0 AND total_amount IS NOT NULL").select(
        "pu_location_id", "total_amount"
    ).toPandas()
    for r in got:
        vals = np.sort(rows[rows.pu_location_id == r["pu_location_id"]].total_amount.values)
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p95"], 0.95)


def test_distinct_routes_within_five_percent(spark, sf001):
    got = {r["vendor_id"]: r for r in tq.approx_distinct_routes_per_vendor(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, trip_sql.APPROX_DISTINCT_ROUTES_EXACT)
    assert len(got) == len(exact)
    for vendor, trips, routes in exact:
        assert got[vendor]["trips"] == trips
        assert abs(got[vendor]["distinct_routes"] - routes) <= 0.05 * routes


def test_distinct_tokens_within_five_percent(spark, sf001):
    got = {r["file_name"]: r for r in wq.approx_distinct_tokens_per_file(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, word_sql.DISTINCT_TOKENS_PER_FILE_EXACT)
    assert len(got) == len(exact)
    for name, tokens, distinct in exact:
        assert got[name]["tokens"] == tokens
        assert abs(got[name]["distinct_tokens"] - distinct) <= 0.05 * distinct


def test_heavy_hitters_bounds(spark, sf001):
    got = {r["word"]: r["n_est"] for r in wq.approx_top_words(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, word_sql.WORD_COUNTS)
    total = sum(n for _, n in exact)
    counts = dict(exact)
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= 0.004 * total
        assert abs(est - counts[word]) <= 0.0005 * total


def test_sample_is_a_sub_bag_within_bounds(spark, sf001, clean):
    sample = tq.stratified_trip_sample(spark, sf001)
    again = tq.stratified_trip_sample(spark, sf001)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert sample.exceptAll(clean).count() == 0
    per_vendor = {r["vendor_id"]: r["count"] for r in clean.groupBy("vendor_id").count().collect()}
    kept = {r["vendor_id"]: r["count"] for r in sample.groupBy("vendor_id").count().collect()}
    for vendor, n in per_vendor.items():
        k = kept.get(vendor, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, vendor


def test_pagerank_matches_dense_solution(clean):
    edges = zone_graph.flow_edges(clean).toPandas()
    got = {r["node"]: r["rank"] for r in zone_graph.pagerank(zone_graph.flow_edges(clean)).collect()}
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in edges.itertuples(index=False):
        w[idx[s], idx[d]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    a = np.eye(n) - 0.85 * p.T - 0.85 * np.outer(np.ones(n), out == 0) / n
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - exact[idx[v]]) <= 1e-6 * exact[idx[v]]


def test_fare_model_quality_law(clean):
    scored = learning.fare_regression(clean).toPandas()
    assert len(scored) > 0
    err = np.median(np.abs(scored.predicted - scored.total_amount))
    m = np.median(scored.total_amount)
    spread = np.median(np.abs(scored.total_amount - m))
    assert err <= 0.5 * spread


def test_duration_model_beats_the_mean(spark, sf001, clean):
    scored = learning.trip_duration_regression(clean, tq.load_zones(spark, sf001)).toPandas()
    err = np.median(np.abs(scored.predicted_duration_min - scored.duration_min))
    base = np.median(np.abs(scored.duration_min - scored.duration_min.mean()))
    assert err < base


def test_zone_clusters_cover_each_zone_once(spark, sf001, clean):
    out = learning.zone_demand_clusters(clean, tq.load_zones(spark, sf001), k=6).toPandas()
    assert out.location_id.is_unique
    assert set(out.cluster) <= set(range(6))
    assert out.trips.sum() == clean.where("pickup_ts IS NOT NULL").count()


def test_category_guesser_beats_majority_on_held_out_lemmas(spark, sf001):
    from meterlex.sources.lexical import lexicon_first_senses, load_dictionary

    d = load_dictionary(spark, sf001)
    rows = learning.category_training_rows(lexicon_first_senses(d.lexicon))
    held = F.xxhash64("word") % 5 == 0
    model = learning.train_category_guesser(rows.where(~held))
    test = learning.guess_categories(model, rows.where(held)).toPandas()
    accuracy = (test.guessed_category == test.category).mean()
    majority = test.category.value_counts(normalize=True).max()
    assert accuracy > majority
