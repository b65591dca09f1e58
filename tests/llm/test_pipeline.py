"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import decontamination, near_dedup, source_mixing
from meterlex.config import cut_lineage, temporary_tables
from meterlex.llm.hash_filter import drop_rows
from meterlex.llm.near_duplicates import band_shape
from meterlex.llm.source_mixing import mix_sources
from meterlex.llm.words import map_blocks

COLUMNS = "doc_id long, text string, source string"


def _text(name: str, *edited: int) -> str:
    return " ".join("edited" if k in edited else f"{name}{k}" for k in range(100))


def test_near_copies_from_80_percent_on_leave_one(spark):
    # Two edited words change ten of 96 runs: 86 of 106 are shared, or 81 %. Three leave 73 %.
    rows = [(1, _text("a"), "s"), (2, _text("a", 30, 60), "s"), (3, _text("b"), "s"), (4, _text("b", 20, 50, 80), "s")]
    kept = near_dedup(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


# Documents that have no id or share one.
ODD_IDS = [(None, _text("a"), "s"), (None, _text("b"), "s"), (7, _text("c"), "s"), (7, _text("d"), "s")]


def test_near_dedup_keeps_texts_whatever_their_ids(spark):
    copies = [(None, _text("c"), "s"), (9, _text("a"), "s"), (7, _text("d"), "s")]
    kept = near_dedup(spark, spark.createDataFrame(ODD_IDS + copies, COLUMNS), "")
    left = [(9, _text("a"), "s"), *ODD_IDS[1:]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(left, key=str)


def test_decontamination_goes_by_the_text(spark, scratch_dir):
    benchmark = [("x", " ".join(_text("b").split()[:20])), ("y", " ".join(_text("d").split()[:20]))]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = decontamination(spark, spark.createDataFrame(ODD_IDS, COLUMNS), scratch_dir)
    assert sorted(r.text for r in clean.collect()) == [_text("a"), _text("c")]


def test_mixing_keeps_texts_whatever_their_ids(spark):
    mixed = source_mixing(spark, spark.createDataFrame(ODD_IDS, COLUMNS), "")
    numbered = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(ODD_IDS)], COLUMNS)
    copies = sum(r.copies for r in mix_sources(numbered).collect())
    assert copies >= len(ODD_IDS)
    found = [r.text for r in mixed.collect()]
    assert len(found) == copies and set(found) == {row[1] for row in ODD_IDS}


@pytest.mark.parametrize("percent", [5, 50, 80, 85, 99, 100])
def test_bands_miss_few_pairs(percent):
    bands, width = band_shape(percent)
    assert (1 - (percent / 100) ** width) ** bands <= 1 / 20_000


def test_pages_of_large_rows_stay_small(spark):
    texts = spark.range(0, 60, 1, 1).selectExpr("repeat(sha2(string(id), 256), 8000) AS text")  # 512 KB each.
    (path,) = cut_lineage(texts, "large").inputFiles()
    parquet, hadoop = spark._jvm.org.apache.parquet.hadoop, spark._jvm.org.apache.hadoop
    file = parquet.util.HadoopInputFile.fromPath(hadoop.fs.Path(path), hadoop.conf.Configuration())
    reader = parquet.ParquetFileReader.open(file)
    column = reader.getFooter().getBlocks().get(0).getColumns().get(0)
    pages = reader.readOffsetIndex(column).getPageCount()
    reader.close()
    assert pages >= 15


def test_python_gets_a_few_megabytes_at_a_time(spark):
    texts = spark.range(0, 60, 1, 1).selectExpr("id", "repeat(sha2(string(id), 256), 8000) AS text")  # 512 KB each.

    def held(block):
        # A block is a part of the batch that the worker holds, and shares its buffer.
        size = block.column("text").buffers()[2].size
        return pa.RecordBatch.from_pydict({"id": block.column("id"), "held": [size] * block.num_rows})

    rows = map_blocks(texts, held, "id long, held long").collect()
    assert sorted(r.id for r in rows) == list(range(60))
    assert max(r.held for r in rows) < 10_000_000


@pytest.fixture()
def tables(monkeypatch, tmp_path_factory):
    """The names of the tables that the test has left in the shared work folder, which is its own."""
    folder = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr("meterlex.config.shared_dir", lambda spark: str(folder))
    return lambda: sorted(path.name.rpartition("-")[0] for path in folder.glob("meterlex/*"))


def test_stages_leave_no_tables_of_steps_that_ended(spark, scratch_dir, tables):
    benchmark = [("x", " ".join(_text("b").split()[:20]))]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(ODD_IDS, COLUMNS)
    assert near_dedup(spark, docs, scratch_dir).count() == 4
    assert decontamination(spark, docs, scratch_dir).count() == 3
    assert tables() == ["dropped", "dropped", "rows"]


def test_tables_that_are_kept_go_with_the_enclosing_block(spark, tables):
    one = spark.range(1)
    with temporary_tables(spark):
        with temporary_tables(spark):
            cut_lineage(one, "inner")
            kept = cut_lineage(one, "inner_kept", keep=True)
        last = cut_lineage(one, "last", keep=True)
        assert tables() == ["inner_kept", "last"]
        assert kept.count() == 1
    assert tables() == ["last"] and last.count() == 1


def test_clean_documents_stay_in_their_partitions(spark, scratch_dir):
    words = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(30)), lambda k: F.concat_ws("x", "id", k)), " ")
    texts = spark.range(0, 2000, 1, 8).select("id", words.alias("text"), F.spark_partition_id().alias("was"))
    passages = texts.where("id % 100 = 0").select(F.col("id").cast("string").alias("item_id"), "text")
    passages.write.parquet(f"{scratch_dir}/benchmark.parquet")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the list of what is dropped were long
    try:
        rows = decontamination(spark, texts, scratch_dir).select("id", "was", F.spark_partition_id().alias("now")).collect()
    finally:
        spark.conf.set(threshold, usual)
    assert sorted(r.id for r in rows) == [k for k in range(2000) if k % 100]
    assert sum(r.was == r.now for r in rows) > 0.99 * len(rows)


def test_dropping_rows_goes_by_the_whole_key(spark, monkeypatch):
    monkeypatch.setattr("meterlex.llm.hash_filter.DROP_BITS", 64)  # so that most rows look as if they were dropped
    keys = [None, *(str(k) for k in range(500)), "7", "8"]
    rows = spark.createDataFrame([(k,) for k in keys], "key string")
    dropped = rows.where("key % 7 = 0")
    left = [r.key for r in drop_rows(rows, dropped, "key").collect()]
    assert sorted(left, key=str) == sorted((k for k in keys if k is None or int(k) % 7), key=str)
