"""Reading the named Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read table ``name`` of ``data_dir``, projecting and casting to ``schema`` if given.

    Projection and casts are plain Catalyst expressions, so unused columns are
    pruned from the scan and filters still reach the Parquet reader.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name, cast to their
    declared types; a column the input lacks becomes NULL of its type."""
    from pyspark.sql import functions as F

    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)
