"""Text sources: plain-text files into a line table, and the stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterlex.sources.tables import read_table

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Plain-text files are read with this one-column schema.
TEXT_FILE_SCHEMA = StructType([StructField("value", StringType())])


def load_lines(spark: SparkSession, data_dir: str, min_partitions: int | None = None) -> DataFrame:
    """The stored line table (file_name, line_no, line) of ``data_dir``.

    A table stored as one large row group reads as one partition; when the scan has
    fewer partitions than the cluster has cores, lines are spread round-robin so the
    token work that follows uses every core. A scan that is already split keeps its
    partitions and pays no shuffle.
    """
    lines = read_table(spark, data_dir, "corpus_lines", LINE_SCHEMA)
    target = min_partitions or spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        lines = lines.repartition(target)
    return lines


def read_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every plain-text file under ``base_dir`` as (file_name, line_no, line).

    ``file_name`` is the path relative to ``base_dir``; ``line_no`` is 1-based within
    the file; ``line`` is the text without its terminator (``\\n`` or ``\\r\\n``),
    otherwise unchanged.

    Files are split across tasks like any text source. Line numbers are computed
    without pulling a file into one task: each split numbers its own lines, a small
    table of per-split counts (ordered by the split's byte offset in its file) gives
    each split its starting number, and a join adds the two.
    """
    base = base_dir.rstrip("/")
    raw = (
        spark.read.schema(TEXT_FILE_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(base)
        .select(
            # A CRLF file reads like an LF file: the terminator's carriage return goes.
            F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"),
            # The path is a URI; a literal plus sign must survive the decoding.
            F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    # One row per split of a file: a cluster-sized table, not a data-sized one.
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_path", "_block", "_first_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # Metadata paths are qualified URIs ('file:/base/...'); keep what follows the base.
    relative = F.regexp_replace(F.col("_path"), r"^.*?\Q" + _unqualified(base) + r"\E/", "")
    return raw.join(offsets, ["_path", "_block"]).select(
        relative.alias("file_name"),
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
        "line",
    )


def read_plain_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line) of every plain-text file under ``base_dir``, without numbers or file names.

    A line ends at LF, CR LF or CR. A byte order mark at the start of a file is no text,
    and bytes that are not UTF-8 read as U+FFFD. Nothing is shuffled.
    """
    files = spark.read.schema(TEXT_FILE_SCHEMA).option("recursiveFileLookup", "true").text(base_dir)
    return files.select(F.make_valid_utf8("value").alias("line"))


def _unqualified(base: str) -> str:
    """``base`` without a scheme such as 'file:' or 'hdfs://host'."""
    if "://" in base:
        rest = base.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if base.startswith("file:"):
        return base[len("file:"):]
    return base


def write_line_table(lines: DataFrame, out_dir: str) -> None:
    lines.write.mode("overwrite").parquet(out_dir)


def ingest_text_files(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Read every text file under ``base_dir`` into the line table (file_name, line_no,
    line), write it to ``out_dir`` and return the written table."""
    write_line_table(read_text_files(spark, base_dir), out_dir)
    return spark.read.parquet(out_dir).select("file_name", "line_no", "line")
