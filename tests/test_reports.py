"""Suggestions, plain-text lines, fleet peaks and forecasts against direct calculations."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from meterlex.operators.fleet import fleet_peak_daily
from meterlex.operators.text_reports import speakers, word_suggestions
from meterlex.operators.words import rank_words
from meterlex.plans import trip_queries as tq
from meterlex.sources.text import read_plain_lines


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_suggestions_are_all_words_one_edit_away(spark):
    # Made-up words over few letters, so that many are close; one letter is outside the BMP.
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abé𝒳", k=draw.randint(1, 5))) for _ in range(150)})
    tokens, lemmas = words[::2] + ["a" * 500], words[1::2] + ["A", "A"]
    unknown = spark.createDataFrame([(t, 2) for t in tokens], "token string, n long")
    found = word_suggestions(unknown, spark.createDataFrame([(w,) for w in lemmas], "lemma string")).collect()
    expected = sorted((t, w, 2) for t in tokens for w in set(lemmas) if one_edit(t, w))
    assert sorted(map(tuple, found)) == expected


def test_plain_lines_of_any_line_end(spark, tmp_path):
    # Made-up files with a byte order mark, mixed line ends and invalid bytes.
    files = [b"\xef\xbb\xbfone\r\ntwo\rthree\n\nfour", b"caf\xc3\xa9 \xe2\x82 x\xff\xfe\n", b"", b"\xf0\x80\x80 end\r"]
    expected = []
    for i, content in enumerate(files):
        (tmp_path / f"a b{i}.txt").write_bytes(content)
        text = content.decode("utf-8-sig", errors="replace")
        lines = re.split("\r\n|\r|\n", text)
        expected += lines[:-1] if lines[-1] == "" else lines
    assert sorted(r["line"] for r in read_plain_lines(spark, str(tmp_path)).collect()) == sorted(expected)


def test_all_words_are_ranked_without_gaps(spark):
    counts = spark.range(5000).select(F.hex("id").alias("word"), (F.lit(5000) / (F.col("id") + 1)).cast("long").alias("n"))
    ranked = [tuple(r) for r in rank_words(counts).orderBy("position").collect()]
    ordered = sorted(((r["word"], r["n"]) for r in counts.collect()), key=lambda r: (-r[1], r[0]))
    assert ranked == [(i, *r) for i, r in enumerate(ordered, 1)]


def test_speakers_carry_over_blocks(spark):
    lines = ["lost", "ANN.", "a", "b", "c", "d", "BO.", "e", "A.", "f"]
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")
    got = [r["speaker"] for r in speakers(table, block_lines=2).orderBy("line_no").collect()]
    assert got == [None] + ["ANN"] * 5 + ["BO"] * 4


def test_fleet_peaks_equal_a_direct_count(spark):
    draw = random.Random(7)
    first = dt.datetime(2023, 5, 1)
    rides = []
    for _ in range(400):
        start = first + dt.timedelta(minutes=5 * draw.randrange(1200))
        rides.append((draw.choice([1, 2, None]), start, start + dt.timedelta(minutes=5 * draw.choice([0, 1, 5, 30, 700]))))
    got = fleet_peak_daily(spark.createDataFrame(rides, "vendor_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"))
    expected = set()
    valid = [r for r in rides if r[1] < r[2]]
    for vendor, day in {(v, s.date()) for v, s, _ in valid}:
        starts = [s for v, s, _ in valid if v == vendor and s.date() == day]
        busy = {t: sum(v == vendor and s <= t < e for v, s, e in valid) for t in starts}
        at = min(busy, key=lambda t: (-busy[t], t))
        expected.add((vendor, day, len(starts), busy[at], at))
    assert set(map(tuple, got.collect())) == expected


def test_forecast_is_about_as_good_as_the_mean(spark, sf001):
    rows = tq.zone_demand_forecast(spark, sf001).toPandas()
    trips = tq.clean_trips(spark, sf001).where("pickup_ts >= '2023-01-01' and pickup_ts < '2023-12-01'")
    means = {r["pu_location_id"]: r["count"] / 334 for r in trips.groupBy("pu_location_id").count().collect()}
    plain = ((rows["location_id"].map(means).fillna(0) - rows["trips"]) ** 2).sum()
    assert (rows["predicted"] >= 0).all() and not rows.duplicated(["location_id", "day"]).any()
    assert ((rows["predicted"] - rows["trips"]) ** 2).sum() <= 1.25 * plain
