"""Movement, strain and riders on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from dockline.operators import movement, planning, riders
from dockline.operators.asof import with_latest

FACTS = "start_station_id string, end_station_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz"


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2026-05-{text}")


def test_latest_state_strict_or_not(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 5), ("b", 2), (None, 9)], "k string, t int")
    states = spark.createDataFrame([("a", 2, "x"), ("a", 2, "y"), ("a", 3, "z"), ("a", None, "never"), (None, 1, "n")], "k string, since int, what string")
    found = {strict: {(r.k, r.t): r.latest and r.latest.what for r in with_latest(rows, "t", states, "since", ["k"], strict).collect()} for strict in (False, True)}
    assert found[False] == {("a", 1): None, ("a", 2): "y", ("a", 5): "z", ("b", 2): None, (None, 9): "n"}
    assert found[True] == found[False] | {("a", 2): None}


def test_strain_follows_the_capacity_of_the_day(spark):
    days = [date(2026, 5, d) for d in (1, 2, 3, 4, 5, 6)]
    flow = spark.createDataFrame([("s", d, 10) for d in days] + [("unlisted", days[0], -3)], "station_id string, trip_date date, net_flow bigint")
    history = [
        ("s", at("02 12:00"), at("04 00:00"), 5),  # not yet there on the first day
        ("s", at("04 00:00"), at("04 18:00"), 10),  # begins just as the third day ends, and is gone before the fourth does
        ("s", at("05 23:59"), None, None),  # listed again, of unknown size
    ]
    history = spark.createDataFrame(history, "station_id string, valid_from timestamp, valid_to timestamp, capacity bigint")
    dim = spark.createDataFrame([("s", 20)], "station_id string, capacity bigint")
    rows = {(r.station_id, r.trip_date.day): tuple(r)[3:] for r in planning.daily_strain(flow, history, dim).collect()}
    nothing = (None, 20, None, None)
    assert rows == {("s", 1): nothing, ("s", 2): (5, 20, 2.0, True), ("s", 3): (5, 20, 2.0, True), ("s", 4): nothing, ("s", 5): nothing, ("s", 6): nothing, ("unlisted", 1): (None,) * 4}


def test_trips_under_way_over_midnight_and_on_the_minute(spark):
    trips = [
        (None, None, "electric_bike", at("01 23:58:30.5"), at("02 00:01:00")),
        (None, None, "classic_bike", at("01 23:59:00"), at("02 00:00:00")),
        (None, None, "classic_bike", at("02 00:00:00.000001"), at("02 00:01:00.000001")),
    ]
    rows = sorted(map(tuple, movement.trips_under_way(spark.createDataFrame(trips, FACTS)).collect()))
    assert rows == [(at("01 23:59"), 2, 1), (at("02 00:00"), 1, 1), (at("02 00:01"), 1, 0)]


def test_surges_at_the_gap_and_over_midnight(spark):
    step = timedelta(minutes=2)
    times = [at("01 23:50") + n * step for n in range(10)] + [at("03 10:00")] * 10
    broken = [at("02 08:00") + n * step for n in range(9)] + [at("02 08:16:00.000001") + step]
    trips = [("a", None, "classic_bike", t, t) for t in times] + [("b", None, "classic_bike", t, t) for t in broken]
    trips += [(None, "a", "classic_bike", at("01 12:00"), t) for t in (at("01 23:49:59"), at("01 23:50"), at("02 00:05"), at("02 00:08"), at("02 00:08:01"))]
    rows = sorted(map(tuple, movement.departure_surges(spark.createDataFrame(trips, FACTS)).collect()))
    assert rows == [("a", at("01 23:50"), at("02 00:08"), 10, 3), ("a", at("03 10:00"), at("03 10:00"), 10, 0)]


def test_a_lasting_shift_but_no_single_peak(spark):
    first = date(2026, 3, 1)
    moved = [(n % 3) - 1 if n < 30 else 5 + n % 3 for n in range(60)]
    peak = [1000 if n == 30 else n % 3 for n in range(60)]
    rows = [(s, first + timedelta(n), x) for s, xs in (("moved", moved), ("peak", peak), ("one day", [4])) for n, x in enumerate(xs) if x]
    (row,) = movement.flow_shifts(spark.createDataFrame(rows, "station_id string, trip_date date, net_flow bigint")).collect()
    # The series begins with its first day that has a row.
    assert tuple(row)[:4] == ("moved", first + timedelta(30), 0.0, 6.0) and row.p_value < 1e-6


def test_outage_in_busy_hours_only(spark):
    hours = [at("01 00:00") + timedelta(hours=h) for h in range(28 * 24)]
    # Sixteen trips each noon, but for one; a quiet station has one trip a week.
    trips = [("busy", None, "classic_bike", h, h) for h in hours if h.hour == 12 and h.day != 15 for _ in range(16)]
    trips += [("quiet", None, "classic_bike", h, h) for h in hours if h.hour == 3 and h.weekday() == 2]
    rows = movement.likely_outages(spark.createDataFrame(trips, FACTS)).collect()
    assert [tuple(r)[:4] for r in rows if r.station_id == "busy"] == [("busy", "no_departures", at("14 13:00"), 47)]
    assert len(rows) == 1 and rows[0].missed_trips == pytest.approx(16 * 3 / 4)


def test_rider_differences_against_a_plain_bootstrap(spark):
    pick = np.random.default_rng(5)
    rows = []
    for day in range(40):
        level = pick.normal(15, 4)
        for _ in range(30):
            kind = "casual" if pick.random() < 0.4 else "member"
            rows.append((date(2026, 3, 1) + timedelta(day), kind, "electric_bike" if pick.random() < 0.3 else "classic_bike", float(level + 5 * (kind == "casual") + pick.normal(0, 3)), None, bool(pick.random() < 0.1)))
    facts = spark.createDataFrame(rows, "trip_date date, user_type string, rideable_type string, trip_duration_minutes double, trip_distance_km double, is_round_trip boolean")
    found = {r.measure: r for r in riders.rider_type_differences(facts).collect()}
    assert sorted(found) == ["distance_km", "duration_minutes", "electric_share", "round_trip_share"]
    assert tuple(found["distance_km"])[1:] == (None,) * 5
    sums = np.zeros((40, 2, 2))
    for day, kind, _, minutes, *_ in rows:
        sums[(day - date(2026, 3, 1)).days, int(kind == "casual")] += (1, minutes)
    n, total = sums.sum(0).T
    r = found["duration_minutes"]
    assert (r.member_value, r.casual_value) == pytest.approx(tuple(total / n)) and r.difference == pytest.approx(r.casual_value - r.member_value)
    drawn = sums[pick.integers(0, 40, (20_000, 40))].sum(1)
    low, high = np.percentile(drawn[:, 1, 1] / drawn[:, 1, 0] - drawn[:, 0, 1] / drawn[:, 0, 0], (2.5, 97.5))
    assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)
    assert found == {r.measure: r for r in riders.rider_type_differences(facts.repartition(7)).collect()}
