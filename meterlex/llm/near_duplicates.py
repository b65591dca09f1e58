"""Near-duplicate documents by SuperMinHash sketches, banding and exact confirmation.

A document is the set of its runs of five words. Its sketch is a SuperMinHash: every member
of the set ranks the sketch's slots by a random permutation of its own, and a slot keeps the
lowest rank any member gave it. Ranks of one member are tied together by its permutation,
which gives less variance than independent hashes, and the work stops as soon as every slot
has been taken. Documents that agree on one band of slots are compared on their full sets.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.llm.components import connected_components
from meterlex.llm.words import TextBlock, map_blocks, mix

SHINGLE_WORDS = 5
# A sketch has so many slots at most, and a pair that is just similar enough shares no band of
# them once in 20,000 times at most.
SLOTS, MISSED = 126, 1 / 20_000
# Documents of a bucket that are compared with its others at first; more in later turns.
FIRST_LEADERS = 4
# A bucket of more documents is divided by their rare shingles.
CROWD = 16

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def super_minhash(members: np.ndarray, owner: np.ndarray, n_sets: int, slots: int) -> np.ndarray:
    """Sketches (n_sets x slots) of sets given as 64-bit ``members`` and their ``owner``.

    At step j each member draws the j-th slot of its permutation with the rank j + r, r in
    [0, 1). Later steps can only fill slots that are still free, so a set drops out once it
    has none. Sets without members keep the highest value in every slot.
    """
    sketch = np.full(n_sets * slots, _EMPTY, np.uint64)
    order: np.ndarray | None = None
    for step in range(slots):
        if not len(members):
            break
        draw = mix(members + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + ((draw >> np.uint64(32)) % np.uint64(slots - step)).astype(np.int64)
        slot = pick
        if order is not None:
            rows = np.arange(len(members))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(sketch, owner * slots + slot, (np.uint64(step) << np.uint64(32)) | (draw & _LOW))
        free = (sketch.reshape(n_sets, slots) == _EMPTY).any(axis=1)[owner]
        members, owner = members[free], owner[free]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(members), 1))
            order[np.arange(len(members)), pick[free]] = 0
        else:
            order = order[free]
    return sketch.reshape(n_sets, slots)


def _shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document of a block, sorted, and each set's size."""
    block = TextBlock(batch.column("text"), fold_case=True)
    shingles, at = block.window_hashes(SHINGLE_WORDS)
    bounds = np.searchsorted(at, block.first)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate(sets) if sets else shingles, np.array([len(s) for s in sets], np.int64)


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, of how many slots each, find pairs that overlap by ``percent``.

    The widest bands that fit are taken, as they bring the fewest other pairs together.
    """
    share = min(percent, 99) / 100
    shapes = [(math.ceil(math.log(MISSED) / math.log1p(-(share**width))), width) for width in range(1, SLOTS + 1)]
    return next((s for s in reversed(shapes) if s[0] * s[1] <= SLOTS), shapes[0])


def _prints(batch: pa.RecordBatch, n_bands: int, width: int) -> pa.RecordBatch:
    members, sizes = _shingle_sets(batch)
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    sketch = super_minhash(members, owner, n, n_bands * width)
    bands = np.zeros((n, n_bands), np.uint64)
    for k in range(width):
        bands = mix(bands + sketch[:, k::width] + np.arange(n_bands, dtype=np.uint64))
    sums = np.zeros((2, n), np.uint64)
    np.add.at(sums[0], owner, mix(members))
    np.add.at(sums[1], owner, mix(members ^ _LOW))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(sizes),
            pa.array(sums[0].view(np.int64)),
            pa.array(sums[1].view(np.int64)),
            pa.ListArray.from_arrays(
                np.arange(0, n * n_bands + 1, n_bands, dtype=np.int32), bands.ravel().view(np.int64)
            ),
        ],
        ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
    )


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The full sets. Half of each hash is enough to compare two sets of known sizes."""
    members, sizes = _shingle_sets(batch)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, members.astype(np.uint32).view(np.int32))],
        ["doc_id", "shingles"],
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v, nu, nv) whose full sets, of nu and nv members, are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("su")), "u")
    both = both.join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("sv")), "v")
    both = both.withColumn("common", F.size(F.array_intersect("su", "sv")))
    return both.where(100 * F.col("common") >= percent * (F.col("nu") + F.col("nv") - F.col("common")))


def _divided(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, doc_id, n, left): ``members`` with crowded buckets replaced by smaller ones.

    Texts made from one pattern share most shingles and fill a bucket, though few may be similar
    enough. Similar sets must share one of their rare shingles, as only so many may differ, so each
    of these makes a bucket. If all sets are ordered from rare to common and two first meet in a
    shingle, they have no more in common than what is ``left`` from there on in either.
    """
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > CROWD).select("bucket")
    crowded = cut_lineage(crowded, "crowded")
    docs = members.join(crowded, "bucket", "left_semi").select("doc_id", "n").distinct()
    shingles = docs.join(sets, "doc_id").select("doc_id", "n", F.explode(F.array_distinct("shingles")).alias("shingle"))
    texts = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    ordered = shingles.join(texts, "shingle").groupBy("doc_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shingles")
    )
    may_differ = F.floor((100 - percent) * F.col("n") / 100).cast("int")
    rare = (
        ordered.select("doc_id", "n", F.posexplode(F.slice("shingles", 1, may_differ + 1)).alias("at", "rare"))
        .where("rare.texts > 1")
        .select(F.xxhash64("rare.shingle").alias("bucket"), "doc_id", "n", (F.col("n") - F.col("at")).alias("left"))
    )
    least = rare.groupBy("bucket").agg(F.min("n").alias("least"))
    rare = rare.join(least, "bucket").where((100 + percent) * F.col("left") >= percent * (F.col("n") + F.col("least")))
    others = members.join(crowded, "bucket", "left_anti")
    return others.select("bucket", "doc_id", "n", F.col("n").alias("left")).unionByName(rare.drop("least"))


def _leaders(state: DataFrame, wanted: int) -> DataFrame:
    """The next documents of each bucket to compare with its members in other groups.

    Most come from the bucket's largest group, so only what is still outside is compared
    with them. Once no more than ``wanted`` documents are outside, these lead themselves.
    """
    groups = state.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.count_if(~F.col("led")).alias("open")
    )
    open_groups = groups.where("open > 0").groupBy("bucket").agg(
        F.max_by("root", F.struct("size", F.xxhash64("root"))).alias("largest"),
        F.count("*").alias("groups"),
        (F.sum("open") - F.max_by("open", F.struct("size", F.xxhash64("root")))).alias("outside"),
    )
    last = F.col("outside") <= wanted
    inside = F.col("root") == F.col("largest")
    rank = Window.partitionBy("bucket").orderBy(F.desc("inside"), F.xxhash64("doc_id"), "doc_id")
    return (
        state.where("not led")
        .join(open_groups.where("groups > 1"), "bucket")
        .where(~(last & inside))
        .withColumn("inside", inside)
        .withColumn("place", F.row_number().over(rank))
        .where(F.col("place") <= wanted)
        .select("bucket", F.col("doc_id").alias("u"), F.col("n").alias("nu"), F.col("root").alias("ru"), F.col("left").alias("lu"))
    )


def _new_pairs(state: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Leaders with the members of their buckets in other groups, each pair once, u < v.

    A member that led earlier has met the whole bucket by then and is left out. Sets whose
    sizes, or what is left of them, rule out ``percent`` are not paired.
    """
    lists = leaders.groupBy("bucket").agg(F.collect_list(F.struct("u", "nu", "ru", "lu")).alias("leaders"))
    fits = lambda x: (
        (x["ru"] != F.col("root"))
        & (~F.col("leads") | (x["u"] < F.col("doc_id")))
        & (100 * F.least("n", x["nu"]) >= percent * F.greatest("n", x["nu"]))
        & ((100 + percent) * F.least("left", x["lu"]) >= percent * (F.col("n") + x["nu"]))
    )
    leader = lambda x: F.struct(x["u"].alias("u"), x["nu"].alias("nu"), x["ru"].alias("ru"))
    met = (
        state.where("not led")
        .join(lists, "bucket")
        .select("doc_id", "n", "root", F.transform(F.filter("leaders", fits), leader).alias("leaders"))
        .where(F.size("leaders") > 0)
        .groupBy("doc_id", "n", "root")
        .agg(F.array_distinct(F.flatten(F.collect_set("leaders"))).alias("leaders"))
        .select(
            F.struct(F.col("doc_id").alias("u"), F.col("n").alias("nu"), F.col("root").alias("ru")).alias("member"),
            F.explode("leaders").alias("leader"),
        )
    )
    ends = met.select(F.least("member", "leader").alias("a"), F.greatest("member", "leader").alias("b"))
    return ends.select(
        "a.*", F.col("b.u").alias("v"), F.col("b.nu").alias("nv"), F.col("b.ru").alias("rv")
    ).distinct()


def _grouped(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, root) of the documents of the buckets (bucket, doc_id, n, left).

    In every turn each bucket names some leaders, which are compared with the bucket's
    members in other groups. Copies of one text soon form one group and leave the
    comparison, so the pairs grow with a bucket's size and not with its square. It ends when
    no bucket holds two documents of different groups that have not been compared.
    """
    state = members.select("*", F.col("doc_id").alias("root"), F.lit(False).alias("led"))
    wanted, compared = FIRST_LEADERS, None
    while True:
        leaders = cut_lineage(_leaders(state, wanted), "leaders")
        if leaders.isEmpty():
            return state.select("doc_id", "root").distinct()
        led = leaders.select("bucket", F.col("u").alias("doc_id"), F.lit(True).alias("leads"))
        state = state.join(led, ["bucket", "doc_id"], "left").withColumn("leads", F.col("leads").isNotNull())
        pairs = _new_pairs(state, leaders, percent)
        if compared is not None:
            pairs = pairs.join(compared, ["u", "v"], "left_anti")
        pairs = cut_lineage(pairs, "pairs")
        done = pairs.select("u", "v")
        compared = done if compared is None else compared.union(done)
        links = _similar(pairs, sets, percent).select(F.col("ru").alias("u"), F.col("rv").alias("v"))
        merged = connected_components(links).toDF("root", "new_root")
        state = state.join(merged, "root", "left").select(
            "bucket", "doc_id", "n", "left",
            F.coalesce("new_root", "root").alias("root"),
            (F.col("led") | F.col("leads")).alias("led"),
        )
        state = cut_lineage(state, "buckets")
        wanted *= 4


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85
) -> DataFrame:
    """Group documents whose sets of five-word runs overlap by ``percent`` or more.

    Words are separated by ASCII white space and compared without regard to ASCII case. A
    text of fewer than five words is one run; a null or blank text has none and is linked
    with nothing. Exact copies share their set and are compared once. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest id of the group) and kept
    (true for that document). Rows without an id can join a group only as exact copies.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    n_bands, width = band_shape(percent)
    prints = cut_lineage(
        map_blocks(
            texts, partial(_prints, n_bands=n_bands, width=width),
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
            "set_a long, set_b long, bands array<long>",
        ),
        "prints",
    )
    same = ["n_shingles", "set_a", "set_b"]
    firsts = (
        prints.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    )
    firsts = cut_lineage(firsts, "distinct")
    spread = firsts.where("first_id is not null").select(
        F.explode("bands").alias("bucket"), F.col("first_id").alias("doc_id"), F.col("n_shingles").alias("n")
    )
    shared = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(spread.join(shared.select("bucket"), "bucket").distinct(), "buckets")
    # Written, so that Spark knows how few they are before it decides how to join the texts.
    wanted = cut_lineage(members.select("doc_id").distinct(), "compared")
    sets = map_blocks(
        texts.join(wanted, "doc_id", "left_semi"), _sets,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles array<int>",
    )
    sets = cut_lineage(sets.dropDuplicates(["doc_id"]), "sets")
    roots = _grouped(cut_lineage(_divided(members, sets, percent), "buckets"), sets, percent)
    firsts = firsts.join(roots.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    firsts = firsts.withColumn("first_id", F.coalesce("root", "first_id"))
    out = prints.drop("bands").join(firsts.select(*same, "first_id"), same, "left")
    component = F.coalesce("first_id", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )
