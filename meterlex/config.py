"""Session-level helpers: the shared work folder and tables written between steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Streams take files of any age. By default Spark forgets, and then skips, files that are a
# week older than the newest one, while monthly deliveries lie a month apart.
MAX_FILE_AGE = "36500d"
# A Parquet page is at least 100 rows by default, however large they are. With this option its
# size is looked at from the first row on, which bounds what tasks hold of long texts and arrays.
SMALL_PAGES = {"parquet.page.size.row.check.min": 1}
# Rows go to Python in batches, by default of up to 64 MB. A task holds its batch twice, in Spark
# and in the Python worker, and neither gives all of that memory back.
BATCH_OPTION, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20
# The tables written so far in each open block of ``temporary_tables``, the innermost last.
_temporary: ContextVar[tuple[list[str], ...]] = ContextVar("temporary", default=())


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Job outputs and lineage cuts go there; a machine-local temporary folder would be
    lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/meterlex/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``cut_lineage`` writes in this block when the block ends.

    What is still needed then has to be written with ``keep``; it goes with the enclosing
    block, if there is one.
    """
    written: list[str] = []
    token = _temporary.set((*_temporary.get(), written))
    try:
        yield
    finally:
        _temporary.reset(token)
        for table in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, name: str = "stage", keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used where a result is reused or iterated on: the plan restarts from the written
    table, so a lost executor recomputes from there rather than from the sources, and
    iterative plans stay short. Writing a table is one pass; an eager RDD checkpoint
    would compute its input twice (once to count, once to save). The table stays, unless it
    is written in a block of ``temporary_tables`` and without ``keep``.
    """
    path = new_output_dir(df.sparkSession, name)
    blocks = _temporary.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    df.write.options(**SMALL_PAGES).parquet(path)
    return df.sparkSession.read.parquet(path)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow``, with batches of about ``BATCH_BYTES`` at most.

    Spark reads the limit when the result is computed, so it stays set for the session. A limit
    that the session already has is left as it is.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_OPTION, None) is None:
        conf.set(BATCH_OPTION, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)
