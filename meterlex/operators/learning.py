"""Models learned from trips and from the dictionary, with Spark MLlib.

Training and scoring are distributed MLlib jobs over DataFrames: feature columns are
built from built-in expressions and MLlib transformers, and no rows are collected.
Linear models use the normal-equation solver, which makes one pass to aggregate a
small Gram matrix whatever the number of rows.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlex.functions.calendar import duration_minutes, iso_weekday
from meterlex.operators.lexicon import CATEGORY_POS_ORDER, DEFAULT_CATEGORY, CATEGORY_OF_SENSE


# Places for vendors and zones in the models; ids beyond share a place.
VENDOR_SLOTS, ZONE_SLOTS = 128, 300


def _held_out() -> Column:
    """Trips whose pickup day of month is a multiple of 5 are held out for scoring."""
    return F.dayofmonth("pickup_ts") % 5 == 0


def _slot(column: str, slots: int) -> Column:
    """One of a fixed number of places for a value, however large the ids grow."""
    return F.pmod(F.coalesce(F.col(column), F.lit(0)), F.lit(slots)).cast("int")


def _encode(df: DataFrame, cols: list[str]) -> DataFrame:
    """One-hot encode small non-negative integer columns into ``<col>_vec``."""
    enc = OneHotEncoder(
        inputCols=cols, outputCols=[c + "_vec" for c in cols], handleInvalid="keep", dropLast=False
    )
    return enc.fit(df).transform(df)


# --- fares -----------------------------------------------------------------------------------


def fare_rows(clean: DataFrame) -> DataFrame:
    """Cleaned trips usable for the fare model, with duration, hour and weekday."""
    dur = duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))
    return (
        clean.where(
            (F.col("trip_distance") > 0)
            & (F.col("trip_distance") <= 100)
            & F.col("pickup_ts").isNotNull()
            & F.col("dropoff_ts").isNotNull()
            & F.col("total_amount").isNotNull()
            & (F.col("total_amount") <= 1000)
        )
        .withColumn("duration_min", dur)
        .where(F.col("duration_min") > 0)
        .withColumns(
            {
                "hour": F.hour("pickup_ts"),
                "weekday": iso_weekday(F.col("pickup_ts")),
                "pay": F.coalesce(F.col("payment_type"), F.lit(0)).cast("int"),
                "is_card": (F.coalesce(F.col("payment_type"), F.lit(0)) == 1).cast("double"),
            }
        )
    )


def fare_regression(clean: DataFrame) -> DataFrame:
    """Learn the charged amount from distance, duration, time and payment on trips not
    held out, and score the held-out trips (pickup day of month a multiple of 5).

    A linear model with distance and duration terms, their card interactions (card
    trips carry tips) and one-hot hour, weekday, payment type, vendor and zones.
    """
    rows = fare_rows(clean).withColumns(
        {
            "dist_card": F.col("trip_distance") * F.col("is_card"),
            "dur_card": F.col("duration_min") * F.col("is_card"),
            "dist_dur": F.col("trip_distance") * F.col("duration_min"),
            "vendor_i": _slot("vendor_id", VENDOR_SLOTS),
            "pu_i": _slot("pu_location_id", ZONE_SLOTS),
            "do_i": _slot("do_location_id", ZONE_SLOTS),
            "pay_i": F.when(F.col("pay").between(0, 6), F.col("pay")).otherwise(F.lit(7)),
        }
    )
    rows = _encode(rows, ["hour", "weekday", "pay_i", "vendor_i", "pu_i", "do_i"])
    assembler = VectorAssembler(
        inputCols=[
            "trip_distance",
            "duration_min",
            "dist_card",
            "dur_card",
            "dist_dur",
            "hour_vec",
            "weekday_vec",
            "pay_i_vec",
            "vendor_i_vec",
            "pu_i_vec",
            "do_i_vec",
        ],
        outputCol="features",
    )
    data = assembler.transform(rows)
    model = LinearRegression(
        featuresCol="features", labelCol="total_amount", solver="normal", regParam=1e-4
    ).fit(data.where(~_held_out()))
    return (
        model.transform(data.where(_held_out()))
        .select("pickup_ts", "vendor_id", "pu_location_id", "total_amount",
                F.col("prediction").alias("predicted"))
    )


# --- durations ----------------------------------------------------------------------------------


def trip_duration_regression(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Learn trip duration (minutes) from distance, pickup and drop-off borough, hour and
    vendor on trips not held out; score the held-out trips.

    Every trip with a distance and a known, positive duration is used. Boroughs come from
    the zone lookup, so the model learns per-area speeds without one parameter per zone.
    """
    boroughs = zones.groupBy("location_id").agg(F.min("borough").alias("borough"))
    names = boroughs.select("borough").distinct().where(F.col("borough").isNotNull())
    index = names.select(
        "borough", (F.row_number().over(Window.orderBy("borough")) - 1).alias("b_idx")
    )
    zone_idx = boroughs.join(index, "borough", "left").select(
        "location_id", F.coalesce("b_idx", F.lit(-1)).alias("b_idx")
    )
    pu = zone_idx.select(F.col("location_id").alias("pu_location_id"), F.col("b_idx").alias("pu_b"))
    do = zone_idx.select(F.col("location_id").alias("do_location_id"), F.col("b_idx").alias("do_b"))
    minutes = duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts"))
    rows = (
        clean.where(F.col("trip_distance") > 0)
        .withColumn("duration_min", minutes)
        .where(F.col("duration_min") > 0)
        .withColumn("hour", F.hour("pickup_ts"))
        .transform(lambda df: df.join(pu, "pu_location_id", "left"))
        .transform(lambda df: df.join(do, "do_location_id", "left"))
        .withColumns(
            {
                "pu_b": F.coalesce(F.col("pu_b"), F.lit(-1)) + 1,
                "do_b": F.coalesce(F.col("do_b"), F.lit(-1)) + 1,
                "vendor_i": _slot("vendor_id", VENDOR_SLOTS),
                "log_dist": F.log1p("trip_distance"),
            }
        )
    )
    rows = _encode(rows, ["hour", "pu_b", "do_b", "vendor_i"])
    data = VectorAssembler(
        inputCols=["trip_distance", "log_dist", "hour_vec", "pu_b_vec", "do_b_vec", "vendor_i_vec"],
        outputCol="features",
    ).transform(rows)
    model = LinearRegression(
        featuresCol="features", labelCol="duration_min", solver="normal", regParam=1e-3
    ).fit(data.where(~_held_out()))
    return model.transform(data.where(_held_out())).select(
        "pickup_ts",
        "vendor_id",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "duration_min",
        F.col("prediction").alias("predicted_duration_min"),
    )


# --- zone demand shapes --------------------------------------------------------------------------


def zone_demand_clusters(
    clean: DataFrame, zones: DataFrame, k: int = 6, seed: int = 11, min_trips: int = 1
) -> DataFrame:
    """Cluster pickup zones by the shape of their weekly demand.

    Each zone becomes a 168-dimensional vector: its share of trips in each
    (ISO weekday, hour) slot, so zones with similar rhythms cluster together
    whatever their volume. The vector is built from the zone x slot aggregate,
    whose per-zone lists hold at most 168 entries; k-means runs distributed over
    the zone vectors.
    """
    slot = (iso_weekday(F.col("pickup_ts")) - 1) * 24 + F.hour("pickup_ts")
    counts = (
        clean.where(F.col("pickup_ts").isNotNull() & F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most 168 (slot, count) entries per zone: a bounded list per group.
    per_zone = counts.groupBy("pu_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_m"),
        F.sum("n").alias("trips"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(167)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)) / F.col("trips"),
    )
    data = per_zone.where(F.col("trips") >= min_trips).select(
        "pu_location_id", "trips", array_to_vector(shares).alias("features")
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    labelled = model.transform(data).select("pu_location_id", "trips", "cluster")
    names = zones.groupBy(F.col("location_id").alias("pu_location_id")).agg(
        F.min("borough").alias("borough"), F.min("zone").alias("zone")
    )
    return labelled.join(names, "pu_location_id", "left").select(
        F.col("pu_location_id").alias("location_id"), "borough", "zone", "trips", "cluster"
    )


# --- word categories from spelling ---------------------------------------------------------------


def spelling_features(word: Column, longest_ending: int = 2) -> Column:
    """Array of spelling cues of a word: its endings of 1 to ``longest_ending`` letters.

    Short endings carry the signal (such as '-ly' for adverbs); longer endings and
    other letters mostly identify single words and make the model overfit.
    """
    return F.array(
        *[F.concat(F.lit(f"e{i}:"), F.substring(word, -i, i)) for i in range(1, longest_ending + 1)]
    )


def category_training_rows(first_senses: DataFrame) -> DataFrame:
    """(word, category) for single lower-case dictionary lemmas: the category of the
    first part of speech in n, v, a, r order under which the lemma is listed."""
    rank = F.array_position(F.array(*[F.lit(p) for p in CATEGORY_POS_ORDER]), F.col("pos"))
    cat_map = F.create_map(*[x for kv in CATEGORY_OF_SENSE.items() for x in map(F.lit, kv)])
    best = (
        first_senses.where(F.col("lemma").rlike("^[a-z]+$"))
        .groupBy(F.col("lemma").alias("word"))
        .agg(F.min(F.struct(rank.alias("r"), F.col("first_sense_pos").alias("fs"))).alias("_b"))
    )
    return best.select(
        "word",
        F.coalesce(F.element_at(cat_map, F.col("_b.fs")), F.lit(DEFAULT_CATEGORY)).alias(
            "category"
        ),
    )


CATEGORY_LABELS = ("noun", "verb", "adjective", "adverb")


def _with_features(words: DataFrame) -> DataFrame:
    feats = words.withColumn("cues", spelling_features(F.col("word")))
    return HashingTF(inputCol="cues", outputCol="features", numFeatures=1 << 14).transform(feats)


def train_category_guesser(training: DataFrame):
    """Fit a multinomial naive Bayes model from spelling cues to word category.

    Training is one aggregation pass over the dictionary (feature counts per
    category), where an iterative solver would run one job per iteration.
    """
    label_of = F.array_position(F.array(*[F.lit(c) for c in CATEGORY_LABELS]), F.col("category")) - 1
    data = _with_features(training).withColumn("label", label_of.cast("double"))
    return NaiveBayes(smoothing=1.0, modelType="multinomial").fit(data)


def guess_categories(model, words: DataFrame) -> DataFrame:
    """Add ``guessed_category`` and ``confidence`` to rows with a ``word`` column."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_with_features(words))
    labels = F.array(*[F.lit(c) for c in CATEGORY_LABELS])
    return scored.select(
        *words.columns,
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("guessed_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
