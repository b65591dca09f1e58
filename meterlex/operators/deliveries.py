"""What a new delivery of a table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every record that comes in another number of copies than before, with both numbers.

    Records are equal if all columns of ``before`` are, NULL equal to NULL; ``after`` has the same
    columns in any order. Added and removed records have 0 copies on one side. Both deliveries
    go through one aggregation that counts copies before the shuffle, with no join.
    """
    columns = before.columns
    sides = before.select(*columns, F.lit(1).alias("_old")).unionByName(after.select(*columns, F.lit(0).alias("_old")))
    old = F.sum("_old")
    copies = sides.groupBy(*columns).agg(old.alias("copies_before"), (F.count(F.lit(1)) - old).alias("copies_after"))
    return copies.where("copies_before != copies_after")
