"""Moves of empty taxis that bring as many to every zone as start there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.operators.dispatch import NO_PLACE

# A plan may take so much longer than the least possible driving time.
SLACK = 0.01


def _log_sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _balanced(plan: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """``plan`` with exact sums: what is too much is scaled down, what is then left is dealt out."""
    # Traces of unlikely moves only lengthen the plan.
    plan = np.where(plan > 1e-4 * np.minimum(supply[:, None], demand), plan, 0)
    plan *= np.minimum(1, supply / np.maximum(plan.sum(axis=1), 1e-300))[:, None]
    plan *= np.minimum(1, demand / np.maximum(plan.sum(axis=0), 1e-300))
    send, receive = supply - plan.sum(axis=1), demand - plan.sum(axis=0)
    i = j = 0
    while i < len(send) and j < len(receive):
        moved = max(min(send[i], receive[j]), 0)
        plan[i, j] += moved
        send[i] -= moved
        receive[j] -= moved
        i, j = (i + 1, j) if send[i] <= receive[j] else (i, j + 1)
    return plan


def cheapest_moves(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray, slack: float = SLACK) -> np.ndarray:
    """How much goes from each supply to each demand, at 1 + ``slack`` times the least cost at most.

    Both sums must be equal and costs positive. Sinkhorn iterations adjust a price for every
    place until the plan that follows from the prices meets all sums. The plan is blurred by a
    temperature, which is halved until the prices prove that no plan is cheaper by more than
    ``slack``: no plan costs less than what the places would pay at prices that no move exceeds.
    """
    total = supply.sum()
    a, b = np.log(supply / total), np.log(demand / total)
    out, heat, bound = np.zeros(len(supply)), cost.max() / 4, 0.0
    while True:
        for _ in range(50):
            into = heat * (b - _log_sum_exp((out[:, None] - cost) / heat, 0))
            out = heat * (a - _log_sum_exp((into - cost) / heat, 1))
        blurred = total * np.exp((out[:, None] + into - cost) / heat)
        if np.abs(blurred.sum(axis=0) - demand).sum() > slack / 10 * total:
            continue
        plan = _balanced(blurred, supply, demand)
        paid = (cost - out[:, None]).min(axis=0)
        bound = max(bound, supply @ (cost - paid).min(axis=1) + demand @ paid)
        if (plan * cost).sum() <= (1 + slack) * bound:
            return plan
        heat /= 2


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    cost = group.pivot(index="from_location_id", columns="to_location_id", values="travel_min")
    supply = group.groupby("from_location_id")["surplus"].first().reindex(cost.index)
    demand = group.groupby("to_location_id")["shortage"].first().reindex(cost.columns)
    plan = cheapest_moves(supply.to_numpy(float), demand.to_numpy(float), cost.to_numpy(float))
    i, j = np.nonzero(plan)
    return pd.DataFrame({
        "hour": group["hour"].iloc[0], "from_location_id": cost.index[i], "to_location_id": cost.columns[j],
        "moves": plan[i, j], "travel_min": cost.to_numpy()[i, j],
    })


def empty_taxi_moves(trips: DataFrame, travel_times: DataFrame, no_place: tuple[int, ...] = NO_PLACE) -> DataFrame:
    """(hour, from_location_id, to_location_id, moves, travel_min): where to send empty taxis.

    In each hour of the day, zones where more trips end than start send the rest to zones where
    more start than end, with nearly the least driving time by ``travel_times`` (zone_a, zone_b,
    travel_min). Trips without a duration and those of ``no_place`` don't count.

    Trips are only counted. The plans are made from one row for each hour and pair of zones at
    most, an hour by itself. Zones that no chain of trips joins exchange no taxis; as no trip
    leaves such a part of the map, its surplus and shortage are equal, and it is planned by itself.
    """
    rides = trips.where("pickup_ts < dropoff_ts").where(
        ~F.col("pu_location_id").isin(*no_place) & ~F.col("do_location_id").isin(*no_place)
    )
    flows = rides.groupBy(F.hour("pickup_ts").alias("hour"), "pu_location_id", "do_location_id").agg(F.count("*").alias("n"))
    ends = F.inline(F.array(
        F.struct(F.col("do_location_id").alias("zone"), F.col("n").alias("change")),
        F.struct(F.col("pu_location_id").alias("zone"), (-F.col("n")).alias("change")),
    ))
    balance = flows.select("hour", ends).groupBy("hour", "zone").agg(F.sum("change").alias("balance"))

    turned = travel_times.select(F.col("zone_b").alias("zone_a"), F.col("zone_a").alias("zone_b"), "travel_min")
    times = travel_times.select("zone_a", "zone_b", "travel_min").union(turned).toDF("from_location_id", "to_location_id", "travel_min")
    parts = times.groupBy("from_location_id").agg(F.least("from_location_id", F.min("to_location_id")).alias("part"))
    senders = balance.where("balance > 0").select("hour", F.col("zone").alias("from_location_id"), F.col("balance").alias("surplus"))
    receivers = balance.where("balance < 0").select("hour", F.col("zone").alias("to_location_id"), (-F.col("balance")).alias("shortage"))
    pairs = senders.join(parts, "from_location_id").join(times, "from_location_id").join(receivers, ["hour", "to_location_id"])
    return pairs.groupBy("hour", "part").applyInPandas(
        _plan, "hour int, from_location_id long, to_location_id long, moves double, travel_min double"
    )
