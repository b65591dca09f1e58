"""Moves of empty taxis: exact sums, and driving time near the least possible."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from meterlex.operators.dispatch import zone_travel_times
from meterlex.operators.rebalancing import cheapest_moves, empty_taxi_moves
from meterlex.plans import trip_queries as tq


def test_cost_is_near_the_least():
    rng = np.random.default_rng(3)
    for _ in range(40):
        n = int(rng.integers(1, 7))
        # Whole taxis, one a row and column, then some rows and columns joined to one zone.
        cost = rng.integers(1, 60, (n, n)).astype(float)
        cost[:, -1] = cost[:, 0]
        least = min(sum(cost[i, p[i]] for i in range(n)) for p in permutations(range(n)))
        zones = np.arange(n - 1) if n > 1 else np.arange(1)
        demand = np.ones(len(zones))
        demand[0] += n - len(zones)
        plan = cheapest_moves(np.ones(n), demand, cost[:, zones])
        assert (plan >= 0).all()
        assert np.allclose(plan.sum(axis=0), demand) and np.allclose(plan.sum(axis=1), 1)
        assert least - 1e-6 <= (plan * cost[:, zones]).sum() <= 1.01 * least + 1e-6


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_all_zones_are_balanced(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    balance = Counter()
    for r in tq._clean(spark, data_dir).where("pickup_ts < dropoff_ts").select("pickup_ts", "pu_location_id", "do_location_id").collect():
        if not {r.pu_location_id, r.do_location_id} & {264, 265}:
            balance[r.pickup_ts.hour, r.do_location_id] += 1
            balance[r.pickup_ts.hour, r.pu_location_id] -= 1
    moved = Counter()
    rows = tq.empty_taxi_moves(spark, data_dir).collect()
    for r in rows:
        assert r.moves > 0 and balance[r.hour, r.from_location_id] > 0 > balance[r.hour, r.to_location_id]
        moved[r.hour, r.from_location_id] += r.moves
        moved[r.hour, r.to_location_id] -= r.moves
    assert len(rows) == len({(r.hour, r.from_location_id, r.to_location_id) for r in rows})
    assert all(moved[key] == pytest.approx(n, rel=1e-6) for key, n in balance.items())


def test_parts_of_the_map_without_connection(spark):
    # Made-up trips: two pairs of zones that nothing joins, and a zone with round trips only.
    rides = [(1, 2)] * 3 + [(2, 1)] + [(3, 4)] * 2 + [(5, 5)] * 4 + [(264, 1)]
    trips = spark.createDataFrame(rides, "pu_location_id long, do_location_id long").selectExpr(
        "*", "TIMESTAMP_NTZ '2023-05-01 07:00:00' AS pickup_ts", "TIMESTAMP_NTZ '2023-05-01 07:12:00' AS dropoff_ts"
    )
    found = {tuple(r) for r in empty_taxi_moves(trips, zone_travel_times(trips)).collect()}
    assert found == {(7, 2, 1, 2.0, 12.0), (7, 4, 3, 2.0, 12.0)}
    assert empty_taxi_moves(trips.limit(0), zone_travel_times(trips)).isEmpty()
