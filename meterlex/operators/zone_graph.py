"""The zone network of trips: PageRank and connected components, as iterated joins.

Edges are aggregated from the trips first (one row per zone pair), so the iterations
run over the zone graph, whose size is set by the number of zones and not by the
number of trips. Each iteration is a join and a grouped sum; every few iterations the
state is checkpointed to the shared folder, which keeps plans short and lets a lost
executor recompute a few steps instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.operators.trip_summary import is_canceled


def flow_edges(clean: DataFrame) -> DataFrame:
    """(src, dst, w): trips from zone src to another zone dst, canceled trips excluded."""
    return (
        clean.where(
            ~F.coalesce(is_canceled(), F.lit(False))
            & (F.col("pu_location_id") != F.col("do_location_id"))
        )
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-7,
    max_iter: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """(node, rank): PageRank of a weighted directed graph, ranks summing to 1.

    Solves r = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{dangling u} r(u)/N).
    The teleport and dangling terms are the same for every node, so r is
    proportional to the solution x of x = d * P'x + 1/N, and r = x / sum(x). The
    iteration for x needs no graph-wide sum per step, and its error shrinks by a
    factor d per step; it stops once the largest relative change is below ``tol``,
    which bounds the relative error by about tol * d / (1 - d). The number of steps
    depends on the graph and d, not on how many trips built the edges.

    Each step is one shuffle: the edge table (partitioned once by source) is joined
    with the rank vector and contributions are summed per target together with a
    zero row per node.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    probs = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    )
    nodes = cut_lineage(
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    base = 1.0 / n
    zeros = nodes.select("node", F.lit(0.0).alias("_c"))

    def step(x: DataFrame) -> DataFrame:
        contrib = probs.join(x, probs["src"] == x["node"]).select(
            F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("_c")
        )
        return (
            contrib.unionByName(zeros)
            .groupBy("node")
            .agg((F.lit(base) + F.lit(damping) * F.sum("_c")).alias("x"))
        )

    x = cut_lineage(nodes.withColumn("x", F.lit(base)))
    done = 0
    while done < max_iter:
        nxt = x
        for _ in range(min(check_every, max_iter - done)):
            nxt = step(nxt)
        done += check_every
        nxt = cut_lineage(nxt)
        change = (
            nxt.alias("a")
            .join(x.alias("b"), "node")
            .agg(F.max(F.abs(F.col("a.x") - F.col("b.x")) / F.col("a.x")).alias("d"))
            .first()["d"]
        )
        x = nxt
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"the ranks did not settle in {max_iter} steps")
    return spark.sql("SELECT node, x / (SELECT sum(x) FROM {x}) AS rank FROM {x}", x=x)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id, component_size): components of an undirected graph, each
    labelled by its smallest node id.

    Min-label propagation: every node repeatedly takes the smallest label among
    itself and its neighbours until no label changes; the number of rounds is the
    graph's diameter. Labels are checkpointed each round.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.where(F.col("a") != F.col("b")).distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        offers = both.join(labels, both["b"] == labels["node"]).select(
            F.col("a").alias("node"), F.col("label")
        )
        nxt = cut_lineage(
            labels.union(offers).groupBy("node").agg(F.min("label").alias("label"))
        )
        changed = (
            nxt.alias("n").join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .count()
        )
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), "component_size"
    )


def zone_pagerank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """(location_id, rank): PageRank of zones in the trip flow network."""
    return pagerank(flow_edges(clean), damping).select(
        F.col("node").alias("location_id"), "rank"
    )


def zone_components(clean: DataFrame) -> DataFrame:
    """(location_id, component_id, component_size): zones grouped by trip links."""
    pairs = clean.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("_n"))
    nodes = pairs.select(F.col("pu_location_id").alias("node")).union(
        pairs.select(F.col("do_location_id").alias("node"))
    ).where(F.col("node").isNotNull())
    links = pairs.select(F.col("pu_location_id").alias("a"), F.col("do_location_id").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    return connected_components(nodes, links).select(
        F.col("node").alias("location_id"), "component_id", "component_size"
    )
