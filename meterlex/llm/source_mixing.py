"""Mix the sources of a corpus to target weights by entropy balancing.

Every source gets a number of words to contribute. Its documents then get copying rates
that meet this number while staying as close to one copy each as they can, in relative
entropy. The solution tilts the rates exponentially in the documents' length, and the tilts
solve a convex dual problem, found by Newton's method over counts of equal documents. Last,
the rates are rounded into whole copies.

All steps are DataFrame operations on (source, size, number of documents).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2
WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6
MAX_STEPS = 60
# Documents of one source and size that are ranked together.
RANKED_TOGETHER = 20_000


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, cap: int = CAP
) -> DataFrame:
    """Add place, and target words, to the sources (source, source_size).

    The sources, by code point and null last, take the weights in turn and divide ``share``
    times all words by weight. None gets more than ``cap`` times what it has; what is too
    much for some is divided among the others in the same way.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    most = (cap * F.col("source_size")).cast("double")
    by_room = Window.orderBy("room", "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(before), F.lit(0.0)
    )
    return (
        sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumns({"weight": weight, "most": most})
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("full", F.col("level") > F.col("room"))
        .withColumn(
            "shared", F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.struct("room", "place"))).over(everything)
        )
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("shared") * F.col("weight"))))
        .select("source", "source_size", "place", "target")
    )


def _rate(tilt: Column, size: Column, scale: Column, cap: int) -> Column:
    """The copying rate for a tilt: exponential, bent so that it stays below ``cap``."""
    return cap / (1 + F.exp(-tilt * size / scale))


def balanced_rates(cells: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """Add the rate to cells (place, size, n) so that each source's words meet its target.

    Documents are held to the target's share of their words within each doubling of length,
    so that a source does not lose its long or its short documents. Each such class has one
    tilt; all are improved at once, and a Newton step that leaves the interval known to hold
    the solution is replaced by its middle.
    """
    share = F.try_divide("target", "source_size")  # a source may have no words
    cells = cells.where("size > 0").withColumn("class", F.floor(F.log2("size")).cast("int"))
    fraction = F.col("share") / cap
    tilts = (
        cells.groupBy("place", "class")
        .agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("docs"))
        .join(targets.select("place", share.alias("share")), "place")
        .withColumns(
            {
                "scale": F.col("words") / F.col("docs"),
                "wanted": F.col("share") * F.col("words"),
                "fixed": F.when(fraction <= 0, 0.0).when(fraction > 1 - 1e-9, F.lit(float(cap))),
                "low": F.lit(-60.0), "high": F.lit(60.0), "off": F.lit(1.0),
            }
        )
        .withColumn("tilt", F.coalesce(F.when(F.col("fixed").isNull(), F.log(fraction / (1 - fraction))), F.lit(0.0)))
    )
    tilts = cut_lineage(tilts, "tilts")
    keys = [c for c in tilts.columns if c not in ("tilt", "low", "high", "off")]
    for _ in range(MAX_STEPS):
        rate = _rate(F.col("tilt"), F.col("size"), F.col("scale"), cap)
        given = F.col("n") * F.col("size") * rate
        slope = given * (1 - rate / cap) * F.col("size") / F.col("scale")
        # Exact decimal sums do not depend on the order of the rows.
        total = lambda x: F.sum(F.round(x, 6).cast("decimal(38,6)")).cast("double")
        sums = cells.join(tilts, ["place", "class"]).groupBy(*keys, "tilt", "low", "high")
        sums = sums.agg((total(given) - F.col("wanted")).alias("over"), total(slope).alias("slope"))
        sums = sums.withColumns(
            {
                "high": F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")),
                "low": F.when(F.col("over") <= 0, F.col("tilt")).otherwise(F.col("low")),
                "step": F.col("tilt") - F.try_divide("over", "slope"),
            }
        )
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        off = F.when(F.col("fixed").isNotNull(), 0.0).otherwise(F.abs("over") / F.col("wanted"))
        done = off <= TOLERANCE
        tilts = cut_lineage(
            sums.select(
                *keys, "low", "high", off.alias("off"),
                F.when(done, F.col("tilt"))
                .when(inside, F.col("step"))
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
            ),
            "tilts",
        )
        if (tilts.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            rate = F.coalesce("fixed", _rate(F.col("tilt"), F.col("size"), F.col("scale"), cap))
            return cells.join(tilts, ["place", "class"]).select("place", "size", "n", rate.alias("rate"))
    raise RuntimeError(f"the copying rates did not settle in {MAX_STEPS} steps")


def _whole_copies(cells: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Add to each cell the copies of all its documents together.

    Rounding leaves a source some words off its target. Going from the largest size to the
    smallest, copies are added or taken away wherever they fit into what is still missing.
    The list gathered for this has one entry for each distinct size of a source.
    """
    cells = cells.withColumn("copies", F.round(F.col("n") * F.col("rate")).cast("long"))
    by_source = cells.groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("size", "n", "copies")), asc=False).alias("sizes"),
        F.sum(F.col("size") * F.col("copies")).alias("given"),
    )
    no_change = F.array().cast("array<struct<size:bigint,change:bigint>>")
    start = F.struct((F.col("target") - F.col("given")).alias("rest"), no_change.alias("changes"))

    def fit(state: Column, cell: Column) -> Column:
        fits = F.floor(F.abs(state["rest"]) / cell["size"])
        change = F.when(
            state["rest"] > 0, F.least(cap * cell["n"] - cell["copies"], fits)
        ).otherwise(-F.least(cell["copies"], fits)).cast("long")
        added = F.array(F.struct(cell["size"].alias("size"), change.alias("change")))
        return F.struct(
            (state["rest"] - change * cell["size"]).alias("rest"),
            F.when(change != 0, F.concat(state["changes"], added)).otherwise(state["changes"]).alias("changes"),
        )

    changes = by_source.join(targets.select("place", "target"), "place").select(
        "place", F.inline(F.aggregate("sizes", start, fit, lambda s: s["changes"]))
    )
    return cells.join(changes, ["place", "size"], "left").select(
        "place", "size", "n", "rate", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
    weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, cap: int = CAP,
) -> DataFrame:
    """How often each document enters a mix that gives every source its target of words.

    Returns one row per input row: doc_id, source, size (its words), source_size, target
    (the words its source should give), rate, and copies (a whole number up to ``cap``).
    Which of several equally long documents of a source get one copy more is decided by a
    hash of their id. A null text has no words and no copies; null is a source of its own.
    """
    sized = cut_lineage(
        docs.select(
            F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    counted = cut_lineage(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    sources = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = cut_lineage(source_targets(sources, weights, share, cap), "targets")
    same_source = counted["source"].eqNullSafe(targets["source"])
    cells = counted.join(targets, same_source).select("place", "size", "n")
    copies = cut_lineage(_whole_copies(balanced_rates(cells, targets, cap), targets, cap), "copies")

    ranked = sized.join(targets, sized["source"].eqNullSafe(targets["source"]), "left").drop(targets["source"])
    ranked = ranked.join(copies, ["place", "size"], "left").withColumn("key", F.xxhash64("doc_id"))
    ranked = ranked.withColumn(
        "part", F.pmod("key", F.greatest(F.lit(1), F.ceil(F.col("n") / RANKED_TOGETHER)))
    )
    # The documents of a cell that get one copy more are spread evenly over its parts.
    parts = ranked.where("copies % n > 0").groupBy("place", "size", "part", "n", "copies").agg(F.count("*").alias("docs"))
    upto = Window.partitionBy("place", "size").orderBy("part")
    extra = lambda docs_before: F.floor(
        (F.col("copies") % F.col("n")).cast("decimal(19,0)") * docs_before.cast("decimal(19,0)") / F.col("n")
    ).cast("long")
    parts = parts.withColumn("upto", F.sum("docs").over(upto)).select(
        "place", "size", "part", (extra(F.col("upto")) - extra(F.col("upto") - F.col("docs"))).alias("more")
    )
    place = F.row_number().over(Window.partitionBy("place", "size", "part").orderBy("key", "doc_id"))
    ranked = ranked.join(parts, ["place", "size", "part"], "left").withColumn("nth", place)
    count = F.floor(F.col("copies") / F.col("n")) + (F.col("nth") <= F.coalesce("more", F.lit(0))).cast("int")
    return ranked.select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("rate", F.lit(0.0)).alias("rate"), F.coalesce(count, F.lit(0)).cast("int").alias("copies"),
    )
