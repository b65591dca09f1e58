"""Round trips through the file readers: text files with line numbers, monthly trip files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from meterlex.plans.maintenance import ingest_monthly_files
from meterlex.sources.text import read_text_files

# Made-up lines with the awkward cases a text reader must keep unchanged.
ODD_LINES = [
    "First line",
    "",
    "   ",
    "\tTabbed\tline  ",
    "ΟΔΟΣ İstanbul “quoted” don’t",
    "same line",
    "same line",
    "trailing spaces   ",
]


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_text_files_keep_every_line(spark, scratch_dir):
    base = os.path.join(scratch_dir, "texts")
    long_lines = [f"line {i} " + "word " * (i % 50) for i in range(5000)]
    _write(os.path.join(base, "a", "one.txt"), ODD_LINES)
    _write(os.path.join(base, "two.txt"), long_lines)
    # Force many small splits per file so numbering must cross split boundaries.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_files(spark, base).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict[str, dict[int, str]] = {}
    for r in got:
        assert r["line_no"] not in by_file.setdefault(r["file_name"], {})
        by_file[r["file_name"]][r["line_no"]] = r["line"]
    assert set(by_file) == {"a/one.txt", "two.txt"}
    assert [by_file["a/one.txt"][i] for i in range(1, len(ODD_LINES) + 1)] == ODD_LINES
    assert [by_file["two.txt"][i] for i in range(1, len(long_lines) + 1)] == long_lines


def test_crlf_files_read_like_lf_files(spark, scratch_dir):
    base = os.path.join(scratch_dir, "crlf")
    os.makedirs(base)
    with open(os.path.join(base, "dos.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("one\r\ntwo \r\n\r\nmid\rdle\r\n")
    got = {r["line_no"]: r["line"] for r in read_text_files(spark, base).collect()}
    assert got == {1: "one", 2: "two ", 3: "", 4: "mid\rdle"}


def test_monthly_files_with_drifting_types_union_by_name(spark, scratch_dir):
    # Two made-up monthly files: different column order, case and integer widths.
    jan = pa.table(
        {
            "VendorID": pa.array([1, 2], pa.int32()),
            "trip_distance": pa.array([1.5, 0.0]),
            "total_amount": pa.array([10.0, -3.0]),
            "payment_type": pa.array([1, 0], pa.int32()),
        }
    )
    feb = pa.table(
        {
            "total_amount": pa.array([7.25]),
            "payment_type": pa.array([2], pa.int64()),
            "trip_distance": pa.array([3], pa.int64()),
            "vendor_id": pa.array([3], pa.int64()),
        }
    )
    paths = [os.path.join(scratch_dir, "taxi_2023-01.parquet"), os.path.join(scratch_dir, "taxi_2023-02.parquet")]
    pq.write_table(jan, paths[0])
    pq.write_table(feb, paths[1])
    table = os.path.join(scratch_dir, "trips")
    out = ingest_monthly_files(spark, paths, table)
    rows = sorted(out.select("vendor_id", "trip_distance", "total_amount", "payment_type", "source_file", "month").collect())
    assert [tuple(r) for r in rows] == [
        (1, 1.5, 10.0, 1, "taxi_2023-01.parquet", 1),
        (2, 0.0, -3.0, 0, "taxi_2023-01.parquet", 1),
        (3, 3.0, 7.25, 2, "taxi_2023-02.parquet", 2),
    ]
    assert dict(out.dtypes)["vendor_id"] == "bigint" and dict(out.dtypes)["trip_distance"] == "double"
    # Rerunning one month replaces it.
    again = ingest_monthly_files(spark, paths[1:], table)
    assert again.count() == 3


def test_stop_list_from_text_file(spark, scratch_dir):
    from meterlex.operators.tokens import remove_stopwords
    from meterlex.sources.lexical import read_word_list

    path = os.path.join(scratch_dir, "stop.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("the\r\nand\n\ndon't\nThe \n")
    words = read_word_list(spark, path)
    assert sorted(r["word"] for r in words.collect()) == ["The ", "and", "don't", "the"]
    tokens = spark.createDataFrame(
        [("f", 1, i + 1, t) for i, t in enumerate(["the", "The", "and", "dont", ""])],
        "file_name string, line_no bigint, token_no int, token string",
    )
    kept = sorted(r["token"] for r in remove_stopwords(tokens, words).collect())
    assert kept == ["", "The", "dont"]


def test_last_line_without_newline_and_empty_file(spark, scratch_dir):
    base = os.path.join(scratch_dir, "edge")
    os.makedirs(base)
    with open(os.path.join(base, "tail.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("first\nlast without newline")
    open(os.path.join(base, "empty.txt"), "w").close()
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_text_files(spark, base).collect())
    assert got == [("tail.txt", 1, "first"), ("tail.txt", 2, "last without newline")]


def test_reports_of_labelled_files_equal_those_of_the_table(spark, sf0001, scratch_dir):
    """Files under other names, in another order and with other column names, labelled by hand."""
    from meterlex.plans import trip_queries as tq
    from meterlex.sources.trips import FILE_COLUMN_NAMES, load_trips

    names = {new: old for old, new in FILE_COLUMN_NAMES.items()}
    trips = load_trips(spark, sf0001).cache()
    files = []
    for month in (7, 12, 1, 2, 3, 11, 4, 10, 5, 6, 8, 9):
        path = f"{scratch_dir}/delivery_{(month * 5) % 13}"
        one = trips.where(trips["month"] == month).drop("month", "source_file")
        one.select(*reversed(one.columns)).withColumnsRenamed(names).write.parquet(path)
        files.append((path, month))
    found = tq.trip_reports_from_labelled_files(spark, files).cache()
    rows = lambda df: {(r.report, r.vendor_id, r.month): None if r.value is None else round(r.value, 9) for r in df.collect()}
    assert rows(found.where("scenario = 'base'").drop("scenario")) == rows(tq.trip_reports_cleaned(spark, sf0001))
    assert rows(found.where("scenario = 'surcharge'").drop("scenario")) == rows(tq.trip_reports_cleaned_surcharge(spark, sf0001))
