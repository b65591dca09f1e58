"""Which plays resemble each other in style, judged by their commonest words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.operators.tokens import drop_empty_tokens, normalize_text, tokenize

# Files that one task compares with as many others at a time.
BLOCK_FILES = 1000


def _marker_shares(counts: DataFrame, sizes: DataFrame, n_files: int, markers: int) -> DataFrame:
    """(file_name, token, share): the share of each marker in each file that has it, measured
    in standard deviations over all files. Markers with the same share in all files are left out.
    """
    top = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(markers)
    shares = counts.join(F.broadcast(top.select("token")), "token").join(sizes, "file_name")
    shares = shares.select("file_name", "token", (F.col("n") / F.col("words")).alias("share"))
    # Files without the word have a share of 0 and are added to the moments by their number.
    spread = shares.groupBy("token").agg(
        F.count("*").alias("k"), F.avg("share").alias("mean"), F.var_pop("share").alias("var"),
        (F.max("share") > F.min("share")).alias("differ"),
    )
    absent = n_files - F.col("k")
    variance = F.col("k") / n_files * (F.col("var") + F.col("mean") ** 2 * absent / n_files)
    spread = spread.where(F.col("differ") | (absent > 0)).select("token", F.sqrt(variance).alias("sd"))
    return shares.join(F.broadcast(spread), "token").select("file_name", "token", (F.col("share") / F.col("sd")).alias("share"))


def _nearest_of_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """For each file of two blocks, the nearest file of the other one (of the same, if they are one)."""
    group = group.sort_values("file_name", ignore_index=True)
    own, names = group["own"].to_numpy(), group["file_name"].to_numpy()
    points = np.array(group["shares"].tolist(), float).reshape(len(group), -1)
    sides = [np.flatnonzero(own == block) for block in (group["a"].iloc[0], group["b"].iloc[0])]
    rows = []
    for here, there in (sides, sides[::-1]) if group["a"].iloc[0] != group["b"].iloc[0] else (sides,):
        others = points[there]
        for i in here if len(there) else ():
            distance = np.abs(others - points[i]).sum(axis=1) / max(points.shape[1], 1)
            distance[there == i] = np.inf
            best = int(distance.argmin())
            if distance[best] < np.inf:
                rows.append((names[i], names[there[best]], distance[best]))
    return pd.DataFrame(rows, columns=["file_name", "nearest_file", "distance"])


def closest_by_style(lines: DataFrame, markers: int = 150, block_files: int = BLOCK_FILES) -> DataFrame:
    """(file_name, words, nearest_file, distance): for every file the one closest in style.

    The ``markers`` commonest words of all files are compared by their share of each file's
    words, in standard deviations over all files; the distance is the mean difference. Ties go
    to the first name. Files without words are left out; a single file has no nearest one.

    Texts are counted once. What is compared afterwards is a row of ``markers`` numbers a file.
    Files are dealt into blocks and each two blocks meet in one task, which keeps the nearest
    file only, so memory is bounded and no pairs are written, however many files there are.
    """
    tokens = drop_empty_tokens(tokenize(normalize_text(lines)))
    counts = cut_lineage(tokens.groupBy("file_name", "token").agg(F.count("*").alias("n")), "file_tokens")
    sizes = cut_lineage(counts.groupBy("file_name").agg(F.sum("n").alias("words")), "file_sizes")
    n_files = sizes.count()
    shares = cut_lineage(_marker_shares(counts, sizes, n_files, markers), "marker_shares")
    used = sorted(r.token for r in shares.select("token").distinct().collect())

    by_word = F.map_from_entries(F.collect_list(F.struct("token", "share")))
    styles = sizes.join(shares.groupBy("file_name").agg(by_word.alias("by_word")), "file_name", "left")
    words = F.lit(used) if used else F.array().cast("array<string>")
    # A file without any marker has no map, and shares of 0.
    styles = styles.select(
        "file_name", F.transform(words, lambda w: F.coalesce(F.try_element_at("by_word", w), F.lit(0.0))).alias("shares")
    )
    blocks = -(-n_files // block_files) or 1
    own = F.pmod(F.xxhash64("file_name"), F.lit(blocks))
    meeting = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")),
        lambda other: F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b")),
    )
    nearest = (
        styles.withColumn("own", own)
        .select("file_name", "shares", "own", F.inline(meeting))
        .groupBy("a", "b")
        .applyInPandas(_nearest_of_blocks, "file_name string, nearest_file string, distance double")
        .groupBy("file_name")
        .agg(F.min(F.struct("distance", "nearest_file")).alias("best"))
    )
    return sizes.join(nearest, "file_name", "left").select("file_name", "words", "best.nearest_file", "best.distance")
