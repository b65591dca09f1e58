"""The corpus pipeline: from raw documents to packed training tokens.

Each stage takes the documents that the one before has kept. All but the last return the
columns of the documents; the last writes the token files and lists what they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlex.config import cut_lineage, new_output_dir, temporary_tables
from meterlex.llm.contamination import build_index, find_passages, words_hit
from meterlex.llm.hash_filter import drop_rows
from meterlex.llm.line_cleaning import clean_lines
from meterlex.llm.near_duplicates import near_duplicate_groups
from meterlex.llm.queries import END_ID, tokenizer_json
from meterlex.llm.source_mixing import mix_sources
from meterlex.llm.token_files import read_token_files, write_token_files


# Documents are near copies if their runs of five words overlap by so many percent.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are not prose, and documents that are rejected."""
    kept = clean_lines(docs).where("kept").select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _content_key(*columns: str) -> Column:
    """The same for rows that are equal in ``columns``, null or not, and for no others."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Only texts are compared. Different texts all stay if they share an id or have none; a
    document without an id is left out only for a near copy. Blank texts are copies of nothing.
    """
    # Written, so that every row keeps its number.
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    with temporary_tables(spark):
        groups = near_duplicate_groups(rows, "_row", percent=NEAR_PERCENT).select(F.col("doc_id").alias("_row"), "component_id")
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "hash", "_row")
        ids = rows.select("_row", "doc_id", F.xxhash64("text").alias("hash"))
        groups = cut_lineage(groups.join(ids, "_row").select("_row", "component_id", order.alias("order")), "groups")
        kept = groups.groupBy("component_id").agg(F.min_by("_row", "order").alias("_row"))
        dropped = cut_lineage(groups.select("_row").join(kept, "_row", "left_anti"), "dropped", keep=True)
    return drop_rows(rows, dropped, "_row").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, whether or not they have an id."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = docs.withColumn("_key", _content_key("text"))
    with temporary_tables(spark):
        found = find_passages(build_index(keyed, "_key"), benchmark).where(words_hit(F.col("matches")) > 0)
        dropped = cut_lineage(found.select(F.col("doc_id").alias("_key")), "dropped", keep=True)
    return drop_rows(keyed, dropped, "_key").select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words.

    Documents may lack an id or share one. Rows equal in id, source and text are repeated alike.
    """
    keyed = docs.withColumn("_key", _content_key("doc_id", "source", "text"))
    copies = mix_sources(keyed, "_key").where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.col("doc_id").alias("_key"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return keyed.join(copies, "_key").select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the packed token ids; one row for each document in them."""
    path = new_output_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_json(), END_ID)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each result being written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = cut_lineage(stage(spark, docs, sf_dir), "pipeline", keep=True)
    return docs
