"""Trip ingest: current versions, validation order and typing.

The malformed field values below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from pyspark.sql import functions as F

from dockline.operators import ingest
from tests import builders as b

A = ("1.10", "A", 40.7, -74.0)
EARLY = datetime(2026, 5, 2, 0, 0)
LATE = datetime(2026, 5, 20, 0, 0)


def typed_and_quarantine(spark, rows):
    raw = b.raw_trips(spark, rows)
    return (
        {r["ride_id"]: r for r in ingest.typed_trips(raw).collect()},
        {r["ride_id"]: r["reason"] for r in ingest.invalid_trip_rows(raw).collect()},
    )


def test_latest_landing_wins_and_ties_go_to_greatest_file(spark):
    rows = [
        b.trip("x", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, landed_at=EARLY, source_file="f1"),
        b.trip("x", "2026-05-01 08:00:00", "2026-05-01 08:30:00", A, A, landed_at=LATE, source_file="f2"),
        b.trip("x", "2026-05-01 08:00:00", "2026-05-01 08:30:00", A, A, landed_at=LATE, source_file="f2"),
        b.trip("y", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, landed_at=LATE, source_file="f1"),
        b.trip("y", "2026-05-01 08:00:00", "2026-05-01 08:20:00", A, A, landed_at=LATE, source_file="f3"),
    ]
    typed, bad = typed_and_quarantine(spark, rows)
    assert not bad
    assert typed["x"]["trip_duration_minutes"] == 30.0 and typed["x"]["source_file"] == "f2"
    assert typed["y"]["trip_duration_minutes"] == 20.0


@pytest.mark.parametrize(
    "overrides,reason",
    [
        ({"rider": "Member"}, "member_casual"),
        ({"rider": None}, "member_casual"),
        ({"rider": None, "bike": "docked_bike"}, "member_casual"),
        ({"bike": "docked_bike"}, "rideable_type"),
        ({"started_at": "2026-05-01T08:00:00"}, "timestamp"),
        ({"started_at": " 2026-05-01 08:00:00"}, "timestamp"),
        ({"ended_at": "2026-02-30 08:00:00"}, "timestamp"),
        ({"start": ("1.10", "A", "40.7N", "-74.0")}, "coordinate"),
        ({"end": ("1.10", "A", "4e1", "-74.0")}, "coordinate"),
    ],
)
def test_first_failing_rule_is_the_reason(spark, overrides, reason):
    args = {"started_at": "2026-05-01 08:00:00", "ended_at": "2026-05-01 08:10:00", "start": A, "end": A}
    args.update(overrides)
    row = b.trip(
        "bad",
        args["started_at"],
        args["ended_at"],
        args["start"],
        args["end"],
        bike=args.get("bike", "classic_bike"),
        rider=args.get("rider", "member"),
    )
    typed, bad = typed_and_quarantine(spark, [row])
    assert typed == {} and bad == {"bad": reason}


def test_typing_keeps_text_and_truncates_seconds(spark):
    name = "Crème  Brook Ln "
    rows = [
        b.trip("t", "2026-05-03 07:00:00.900", "2026-05-03 07:01:00.100", ("5329.10", name, "40.1", "-83.0"), None),
        b.trip("n", "2026-05-03 08:00:00.500", "2026-05-03 07:59:59", A, A),
    ]
    typed, _ = typed_and_quarantine(spark, rows)
    assert typed["t"]["start_station_id"] == "5329.10" and typed["t"]["start_station_name"] == name
    assert typed["t"]["trip_duration_minutes"] == pytest.approx(59 / 60)
    assert typed["t"]["start_lat"] == 40.1 and typed["t"]["end_lat"] is None
    assert typed["n"]["trip_duration_minutes"] == pytest.approx(-1 / 60)


def test_invalid_current_version_hides_an_earlier_valid_one(spark):
    rows = [
        b.trip("z", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, landed_at=EARLY),
        b.trip("z", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, rider="unknown", landed_at=LATE),
    ]
    typed, bad = typed_and_quarantine(spark, rows)
    assert typed == {} and bad == {"z": "member_casual"}


def test_rides_with_many_rows_keep_their_latest_version(spark, monkeypatch):
    monkeypatch.setattr(ingest, "MANY_ROWS", 2)
    copies = [b.trip("often", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, landed_at=EARLY)] * 5
    rows = copies + [
        b.trip("often", "2026-05-01 08:00:00", "2026-05-01 08:20:00", A, A, landed_at=LATE),
        b.trip("once", "2026-05-01 08:00:00", "2026-05-01 08:30:00", A, A, landed_at=EARLY),
    ]
    typed = [(r["ride_id"], r["trip_duration_minutes"]) for r in ingest.typed_trips(b.raw_trips(spark, rows)).collect()]
    assert sorted(typed) == [("often", 20.0), ("once", 30.0)]


def test_rides_with_a_single_row_stay_where_they_were_read(spark):
    rides = [b.trip(f"r{i}", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A) for i in range(40)]
    rows = ingest.checked_trips(b.raw_trips(spark, rides + rides[:1])).repartition(5).withColumn("read_in", F.spark_partition_id())
    current = ingest.current_versions(rows).select("ride_id", (F.col("read_in") != F.spark_partition_id()).alias("moved")).collect()
    assert len(current) == 40
    assert {r["ride_id"] for r in current if r["moved"]} <= {"r0"}


def test_all_rides_move_when_too_many_have_several_rows(spark, monkeypatch):
    monkeypatch.setattr(ingest, "MANY_RIDES", 1)
    rides = [b.trip(f"r{i}", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A) for i in range(5)]
    assert sorted(r["ride_id"] for r in ingest.typed_trips(b.raw_trips(spark, rides + rides[:3])).collect()) == [f"r{i}" for i in range(5)]
