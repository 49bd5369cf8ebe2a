"""Intraday swing tie rules and point-in-polygon edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from dockline.operators import flows, spatial
from tests import builders as b

SCHEMA = "start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz"


def swing_of(spark, events):
    """Day swing of station S from (time, delta) events; other ends are dockless."""
    rows = []
    for ts, delta in events:
        t = datetime.fromisoformat(f"2026-05-01 {ts}")
        rows.append(("S", None, t, t) if delta < 0 else (None, "S", t, t))
    got = flows.station_daily_swing(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1
    return got[0]["day_swing"]


@pytest.mark.parametrize(
    "events,expected",
    [
        ([("08:00:00", -1)], 0),
        ([("08:00:00", -1), ("08:10:00", -1), ("08:20:00", -1)], 2),
        ([("08:00:00", 1), ("09:00:00", 1), ("09:00:00", -1), ("09:00:00", -1)], 2),
        ([("08:00:00", -1), ("09:00:00", 1), ("09:00:00", -1)], 1),
        ([("08:00:59", -1), ("08:01:00", 1), ("08:01:30", 1), ("08:03:00", -1), ("08:03:00", -1)], 2),
    ],
)
def test_swing(spark, events, expected):
    assert swing_of(spark, events) == expected


def test_swing_matches_single_window_on_many_slots(spark):
    """Slotted prefix sums equal one running sum over the whole day."""
    import random

    rng = random.Random(7)
    events = [(f"{rng.randrange(6, 22):02d}:{rng.randrange(60):02d}:{rng.randrange(3) * 20:02d}", rng.choice([-1, 1]))
              for _ in range(400)]
    ordered = sorted(events, key=lambda e: (e[0], e[1]))
    balance, seen = 0, []
    for _, d in ordered:
        balance += d
        seen.append(balance)
    assert swing_of(spark, events) == max(seen) - min(seen)


SQUARE_WITH_HOLE = {
    "type": "Polygon",
    "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]],
}
ISLANDS = {
    "type": "MultiPolygon",
    "coordinates": [
        [[[10, 0], [11, 0], [11, 1], [10, 1], [10, 0]]],
        [[[12, 0], [13, 0], [13, 1], [12, 1], [12, 0]]],
    ],
}
ELL = {"type": "Polygon", "coordinates": [[[20, 0], [24, 0], [24, 1], [21, 1], [21, 4], [20, 4], [20, 0]]]}


@pytest.mark.parametrize(
    "lng,lat,zone",
    [
        (3, 3, "Ring"),
        (0.5, 1, "Ring"),
        (1.5, 1.5, None),
        (4, 2, None),
        (10.5, 0.5, "Islands"),
        (12.5, 0.5, "Islands"),
        (11.5, 0.5, None),
        (20.5, 3, "Ell"),
        (23, 3, None),
        (2, 0, None),
    ],
)
def test_point_in_zone(spark, lng, lat, zone):
    bounds = spatial.zone_boundaries(b.zones(spark, [("Ring", SQUARE_WITH_HOLE), ("Islands", ISLANDS), ("Ell", ELL)]))
    points = spark.createDataFrame([("p", float(lat), float(lng))], "station_id string, lat double, lng double")
    got = spatial.locate_points(points, bounds).collect()
    assert [r["borough"] for r in got] == [zone]


def test_zone_parsing_keeps_polygons_and_rings(spark):
    rows = {r["borough"]: r["county_geom"] for r in spatial.zone_boundaries(
        b.zones(spark, [("Ring", SQUARE_WITH_HOLE), ("Islands", ISLANDS)])).collect()}
    assert len(rows["Ring"]) == 1 and len(rows["Ring"][0]) == 2
    assert len(rows["Islands"]) == 2
    assert rows["Islands"][1][0][0] == [12.0, 0.0]
