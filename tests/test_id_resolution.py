"""Station id resolution: each documented case of same-named ids.

Ids in one case share a name. *Near* is +0.0002 degrees of latitude (22 m),
*far* is +0.002 degrees (222 m). Each endpoint appearance is one dockless
trip starting at the id, so appearance counts are exact.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockline.operators import checks, stations
from dockline.schemas import TYPED_TRIP_COLUMNS

BASE = 40.70
NEAR = 0.0002
FAR = 0.002

# (id, name, lat offset, appearances); every lng is -74.00.
POINTS = [
    ("11.10", "Case1", 0, 1),
    ("12.10", "Case2", 0, 1),
    ("13.10", "Case3", 0, 1), ("13.1", "Case3", NEAR, 5),
    ("14.10", "Case4", 0, 1), ("14.1", "Case4", FAR, 1),
    ("15.10", "Case5", 0, 3), ("15.1", "Case5", NEAR, 1),
    ("16.10", "Case6", 0, 1), ("16.1", "Case6", FAR, 1),
    ("17.10", "Case7", 0, 1), ("17.10_", "Case7", NEAR, 1),
    ("18.10", "Tie", 0, 2), ("18.1", "Tie", NEAR, 2),
    ("19.10", "Within", 0, 1), ("19.1", "Within", 0.00089, 1),
    ("20.10", "Beyond", 0, 1), ("20.1", "Beyond", 0.0009, 1),
    ("21.10", "TwoListed", 0, 1), ("21.20", "TwoListed", NEAR, 1), ("21.1", "TwoListed", NEAR, 1),
    ("22.10", "ZeroDocks", 0, 1), ("22.1", "ZeroDocks", NEAR, 1),
    ("23.10", "NoCoords", 0, 1), ("23.1", "NoCoords", None, 1),
    ("24.10", None, 0, 1), ("24.1", None, NEAR, 1),
    ("25.10", "NameA", 0, 1), ("25.10", "NameB", 0, 1),
]

LISTED = {
    "11.10": 5, "13.10": 5, "14.10": 5, "17.10": 5, "17.10_": 5, "19.10": 5, "20.10": 5,
    "21.10": 5, "21.20": 5, "22.10": 0, "23.10": 5, "24.10": 5, "25.10": 5,
}


@pytest.fixture(scope="module")
def mapping(spark):
    rows = []
    n = 0
    for sid, name, offset, count in POINTS:
        lat = None if offset is None else BASE + offset
        lng = None if offset is None else -74.0
        for _ in range(count):
            n += 1
            rows.append((f"ride{n}", "classic_bike", None, None, name, sid, None, None, lat, lng, None, None,
                         "member", 10.0, "drop.csv", None))
    schema = ("ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
              "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
              "start_lat double, start_lng double, end_lat double, end_lng double, user_type string, "
              "trip_duration_minutes double, source_file string, landed_at timestamp")
    typed = spark.createDataFrame(rows, schema).select(*TYPED_TRIP_COLUMNS)
    table = spark.createDataFrame(
        [(sid, "x", None if cap == 0 else cap, BASE, -74.0) for sid, cap in LISTED.items()],
        "station_id string, station_name string, capacity bigint, lat double, lng double",
    )
    return stations.station_id_mapping(typed, table).cache()


def canonical(mapping, sid, name):
    rows = mapping.filter((F.col("station_id") == sid) & (F.col("station_name") == name)).collect()
    assert len(rows) == 1, (sid, name, rows)
    return rows[0]["candidate_canonical_id"], rows[0]["canonical_station_id"]


@pytest.mark.parametrize(
    "sid,name,candidate,resolved",
    [
        ("11.10", "Case1", "11.10", "11.10"),
        ("12.10", "Case2", "12.10", "12.10"),
        ("13.10", "Case3", "13.10", "13.10"),
        ("13.1", "Case3", "13.10", "13.10"),
        ("14.10", "Case4", "14.10", "14.10"),
        ("14.1", "Case4", "14.10", "14.1"),
        ("15.10", "Case5", "15.10", "15.10"),
        ("15.1", "Case5", "15.10", "15.10"),
        ("16.10", "Case6", "16.1", "16.10"),
        ("16.1", "Case6", "16.1", "16.1"),
        ("17.10", "Case7", "17.10", "17.10"),
        ("17.10_", "Case7", "17.10_", "17.10_"),
        ("18.10", "Tie", "18.1", "18.1"),
        ("18.1", "Tie", "18.1", "18.1"),
        ("19.1", "Within", "19.10", "19.10"),
        ("20.1", "Beyond", "20.10", "20.1"),
        ("21.1", "TwoListed", "21.1", "21.1"),
        ("21.20", "TwoListed", "21.20", "21.20"),
        ("22.1", "ZeroDocks", "22.10", "22.10"),
        ("23.1", "NoCoords", "23.10", "23.1"),
    ],
)
def test_resolution_case(mapping, sid, name, candidate, resolved):
    assert canonical(mapping, sid, name) == (candidate, resolved)


def test_nameless_ids_are_absent(mapping):
    assert mapping.filter(F.col("station_id").isin("24.10", "24.1")).count() == 0


def test_one_id_with_two_names_fails_the_unique_check(mapping):
    assert mapping.filter(F.col("station_id") == "25.10").count() == 2
    repeated = checks.check_unique(mapping, "station_id", "station_id_mapping").collect()
    assert [(r["value"], r["occurrences"]) for r in repeated] == [("25.10", 2)]
