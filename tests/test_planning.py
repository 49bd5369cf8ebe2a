"""Docks to add, bikes to move and stations to review, on small networks made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from dockline.operators import planning
from dockline.sources import read_trip_exports

DIM = "station_id string, station_name string, lat double, lng double, appearance_count bigint, capacity bigint"
FLOW = "station_id string, trip_date date, net_flow bigint"


def km(a, b):
    lat1, lng1, lat2, lng2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(half))


def test_shortfall_of_a_full_a_drained_and_a_roomy_station(spark):
    dim = spark.createDataFrame(
        [("a", "A", 0.0, 0.0, 1, 5), ("b", "B", 0.0, 0.0, 1, 5), ("c", "C", 0.0, 0.0, 1, 9), ("d", "D", 0.0, 0.0, 1, None)], DIM
    )
    first, second = date(2026, 5, 1), date(2026, 5, 2)
    flow = spark.createDataFrame([("a", first, 8), ("a", second, 5), ("b", first, -6), ("b", second, -7), ("c", first, 1), ("d", first, 50)], FLOW)
    swing = spark.createDataFrame([("a", first, 11), ("b", first, 7), ("b", second, 4), ("c", first, 2), ("d", first, 50)], "station_id string, event_date date, day_swing bigint")
    rows = sorted(tuple(r)[2:] + (r["station_id"],) for r in planning.dock_shortfall(dim, flow, swing).collect())
    assert rows == [(5, 0, 2, 2, 0, 2, "b"), (5, 3, 0, 6, 0, 1, "a"), (9, 0, 0, 0, 7, 0, "c")]


def test_moves_equal_repeated_choice_of_the_nearest_pair(spark):
    pick = random.Random(3)
    # Stations share positions, so that many distances tie exactly.
    spots = [(40 + pick.random() / 10, -74 + pick.random() / 10) for _ in range(8)]
    place = {f"s{i:02}": pick.choice(spots) for i in range(30)}
    days = [date(2026, 5, d) for d in (1, 2, 3)]
    flow = {(day, s): pick.randrange(-6, 7) for day in days for s in place}
    flow |= {(date(2026, 5, 4), "s00"): 3, (date(2026, 5, 4), "lost"): -3}
    expected = {}
    for day in days:
        left = {s: flow[day, s] for s in place}
        while True:
            pairs = [(km(place[a], place[b]), a, b) for a in place if left[a] > 0 for b in place if left[b] < 0]
            if not pairs:
                break
            _, a, b = min((round(d, 9), a, b) for d, a, b in pairs)
            bikes = min(left[a], -left[b])
            left[a], left[b] = left[a] - bikes, left[b] + bikes
            expected[day, a, b] = bikes
    dim = spark.createDataFrame([(s, s, *at, 1, 1) for s, at in place.items()] + [("lost", "lost", None, None, 1, 1)], DIM)
    plan = planning.rebalancing_plan(spark.createDataFrame([(s, day, n) for (day, s), n in flow.items()], FLOW), dim).collect()
    per_day = lambda moves: {day: sum(n for (d, _, _), n in moves.items() if d == day) for day in days}
    got = {(r["trip_date"], r["from_station_id"], r["to_station_id"]): r["bikes"] for r in plan}
    assert per_day(got) == per_day(expected)
    assert got == expected
    assert all(r["distance_km"] == pytest.approx(km(place[r["from_station_id"]], place[r["to_station_id"]])) for r in plan)


def test_close_pairs_are_found_at_any_latitude_and_across_the_date_line(spark):
    points = {"a": (0.0, 179.9999), "b": (0.0, -179.9999), "c": (80.0, 10.0), "d": (80.0, 10.005), "e": (80.0, 10.02), "f": (None, 10.0)}
    dim = spark.createDataFrame([(s, "x", *at, 1, 1) for s, at in points.items()], DIM)
    flows = spark.createDataFrame([(s, n) for n, s in enumerate(points)], "station_id string, net_flow bigint")
    stations = spark.createDataFrame([("a",), ("a",), ("b",), ("d",), (None,)], "station_id string")
    rows = {(r["station_a"], r["station_b"]): r for r in planning.merge_candidates(dim, flows, stations).collect()}
    assert sorted(rows) == [("a", "b"), ("c", "d")]
    assert rows["a", "b"]["distance_m"] == pytest.approx(1000 * km((0, 0), (0, 0.0002)))
    assert [rows["a", "b"][c] for c in ("listed_ids", "merged_net_flow")] == [2, 1]
    assert [rows["c", "d"][c] for c in ("listed_ids", "merged_net_flow")] == [1, 5]


def test_gaps_before_between_and_after(spark):
    day = lambda n: date(2026, 5, n)
    facts = spark.createDataFrame([(day(1),), (day(9),)], "trip_date date")
    flow = spark.createDataFrame([("a", day(3), 0), ("a", day(4), 0), ("a", day(7), 0)] + [("b", day(n), 1) for n in range(1, 10)], FLOW)
    rows = sorted(map(tuple, planning.observation_gaps(facts, flow).collect()))
    assert rows == [
        ("a", day(1), day(2), 2, "before_first"),
        ("a", day(5), day(6), 2, "between"),
        ("a", day(8), day(9), 2, "after_last"),
    ]


def test_exports_with_other_column_orders_and_quoted_fields(spark, scratch):
    names = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual".split(",")
    for number, order in enumerate((names, names[::-1])):
        fields = dict.fromkeys(names, "") | {"ride_id": f"r{number}", "start_station_name": '" The ""Hub"",\nEast "', "end_station_name": '""'}
        with open(f"{scratch}/{number}.csv", "w") as f:
            f.write(",".join(order) + "\n" + ",".join(fields[name] for name in order) + "\n")
    rows = {r["ride_id"]: r for r in read_trip_exports(spark, scratch).collect()}
    assert sorted(rows) == ["r0", "r1"]
    for row in rows.values():
        assert (row["start_station_name"], row["end_station_name"], row["end_station_id"]) == (' The "Hub",\nEast ', "", None)
