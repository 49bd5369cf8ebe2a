"""The whole build on a hand-made network of three stations and eleven rides.

Every longitude is -74.00. The feed lists 100.10 Alpha (10 docks), 200.01
Beta (0 docks, so inactive), 300.05 Gamma (4 docks) and 900.00 Unused.
Trips also use 100.1, an orphan spelling of Alpha, and JC001 of the
neighbouring network. 1 May 2026 is a Friday.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from dockline.operators import analyses, checks
from dockline.plans.pipeline import StationPipeline
from tests import builders as b

ALPHA = ("100.10", "Alpha", 40.70, -74.00)
ALPHA_ORPHAN = ("100.1", "Alpha", 40.70, -74.00)
BETA = ("200.01", "Beta", 40.71, -74.00)
GAMMA = ("300.05", "Gamma", 40.72, -74.00)
ACROSS = ("JC001", "Across", 40.74, -74.00)
DOCKLESS = (None, None, 40.705, -74.00)

RIDES = [
    b.trip("r01", "2026-05-01 08:00:00", "2026-05-01 08:10:00", ALPHA, BETA, "classic_bike", "member"),
    b.trip("r02", "2026-05-01 08:05:00", "2026-05-01 08:25:00", ALPHA_ORPHAN, GAMMA, "electric_bike", "casual"),
    b.trip("r03", "2026-05-01 08:06:00", "2026-05-01 08:36:00", ALPHA, GAMMA, "classic_bike", "member"),
    b.trip("r04", "2026-05-01 09:00:00", "2026-05-01 09:01:00", GAMMA, ALPHA, "classic_bike", "member"),
    b.trip("r05", "2026-05-01 23:50:00", "2026-05-02 00:20:00", BETA, ALPHA, "classic_bike", "casual"),
    b.trip("r06", "2026-05-02 10:00:00", "2026-05-02 10:15:00", ALPHA, DOCKLESS, "electric_bike", "member"),
    b.trip("r07", "2026-05-02 11:00:00", "2026-05-02 11:30:00", GAMMA, ACROSS, "electric_bike", "member"),
    b.trip("r08", "2026-05-02 12:00:00", "2026-05-02 13:59:59", GAMMA, GAMMA, "classic_bike", "casual"),
    b.trip("r09", "2026-05-02 14:00:00", "2026-05-02 16:00:00", ALPHA, GAMMA, "classic_bike", "member"),
    b.trip("r10", "2026-05-03 07:00:00.900", "2026-05-03 07:01:00.100", ALPHA, ALPHA, "classic_bike", "member"),
    b.trip("r11", "2026-05-03 08:00:00", "2026-05-03 07:55:00", BETA, ALPHA, "classic_bike", "member"),
]

FEED = [
    (
        1,
        datetime(2026, 4, 30, 6, 0, 0),
        [
            {"short_name": "100.10", "name": "Alpha", "capacity": 10, "lat": 40.70, "lon": -74.00},
            {"short_name": "200.01", "name": "Beta", "capacity": 0, "lat": 40.71, "lon": -74.00},
            {"short_name": "300.05", "name": "Gamma", "capacity": 4, "lat": 40.72, "lon": -74.00},
            {"short_name": "900.00", "name": "Unused", "capacity": 20, "lat": 40.73, "lon": -74.00},
        ],
    )
]

ZONES = [("Downtown", {"type": "Polygon", "coordinates": [[[-74.1, 40.6], [-73.9, 40.6], [-73.9, 40.8], [-74.1, 40.8], [-74.1, 40.6]]]})]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    b.write_inputs(b.raw_trips(spark, RIDES), b.feed(spark, FEED), b.zones(spark, ZONES), f"{folder}/in")
    return StationPipeline(spark, f"{folder}/in", f"{folder}/tables")


def by_station(df):
    return {r["station_id"]: r.asDict() for r in df.collect()}


def test_daily_trips_count_uncleaned_trips(built):
    rows = [tuple(r) for r in built.daily_trips.collect()]
    assert rows == [(date(2026, 5, 1), 5), (date(2026, 5, 2), 4), (date(2026, 5, 3), 2)]


def test_facts_keep_valid_durations_and_resolve_ids(built):
    facts = {r["ride_id"]: r for r in built.facts.collect()}
    assert sorted(facts) == [f"r0{i}" for i in range(1, 9)]
    assert facts["r02"]["start_station_id"] == "100.10"
    assert facts["r08"]["is_round_trip"] is True
    assert facts["r06"]["is_round_trip"] is None
    assert facts["r07"]["is_round_trip"] is None
    assert facts["r07"]["end_station_id"] is None
    assert facts["r06"]["trip_distance_km"] == pytest.approx(0.556288, abs=1e-6)
    assert facts["r07"]["trip_distance_km"] is None
    assert facts["r04"]["trip_duration_minutes"] == 1.0
    assert facts["r01"]["day_of_week"] == "Friday"
    assert facts["r06"]["is_weekend"] is True


def test_routes(built):
    got = {
        (r["start_station_name"], r["end_station_name"]): (r["trip_count"], r["avg_duration_minutes"], r["avg_distance_km"])
        for r in built.routes.collect()
    }
    assert got == {
        ("Alpha", "Gamma"): (2, 25.0, 2.23),
        ("Alpha", "Beta"): (1, 10.0, 1.11),
        ("Beta", "Alpha"): (1, 30.0, 1.11),
        ("Gamma", "Alpha"): (1, 1.0, 2.23),
        ("Gamma", "Gamma"): (1, 119.98, 0.0),
    }


def test_daily_net_flow_books_on_start_date(built):
    got = {(r["station_id"], r["trip_date"].day): r["net_flow"] for r in built.daily_flow.collect()}
    assert got == {("100.10", 1): -1, ("100.10", 2): -1, ("200.01", 1): 0, ("300.05", 1): 1, ("300.05", 2): -1}


def test_swing_books_on_event_date(built):
    got = {(r["station_id"], r["event_date"].day): r["day_swing"] for r in built.swing.collect()}
    assert got == {("100.10", 1): 2, ("100.10", 2): 1, ("200.01", 1): 1, ("300.05", 1): 1, ("300.05", 2): 1}


EXPECTED_DEMAND = {
    "100.10": dict(
        capacity=10, departures=4, departures_member=3, departures_casual=1, arrivals=2, arrivals_member=1,
        arrivals_casual=1, total_station_activity=6, net_flow=-2, activity_per_dock=0.6, net_flow_per_dock=-0.2,
        n_days=2, avg_daily_station_activity=3.0, avg_daily_net_flow=-1.0, avg_daily_activity_per_dock=0.3,
        avg_daily_net_flow_per_dock=-0.1, avg_daily_net_flow_pct=-10.0, days_to_fill_or_drain=10.0,
        peak_daily_accumulation=-1, peak_daily_drain=-1, peak_daily_accumulation_per_dock=-0.1,
        peak_daily_drain_per_dock=-0.1, max_daily_swing=2, avg_daily_swing=1.5, avg_daily_swing_to_capacity_pct=15.0,
    ),
    "200.01": dict(
        capacity=None, departures=1, departures_member=0, departures_casual=1, arrivals=1, arrivals_member=1,
        arrivals_casual=0, total_station_activity=2, net_flow=0, activity_per_dock=None, net_flow_per_dock=None,
        n_days=2, avg_daily_station_activity=1.0, avg_daily_net_flow=0.0, avg_daily_activity_per_dock=None,
        avg_daily_net_flow_per_dock=None, avg_daily_net_flow_pct=None, days_to_fill_or_drain=None,
        peak_daily_accumulation=0, peak_daily_drain=0, peak_daily_accumulation_per_dock=None,
        peak_daily_drain_per_dock=None, max_daily_swing=1, avg_daily_swing=1.0, avg_daily_swing_to_capacity_pct=None,
    ),
    "300.05": dict(
        capacity=4, departures=3, departures_member=2, departures_casual=1, arrivals=3, arrivals_member=1,
        arrivals_casual=2, total_station_activity=6, net_flow=0, activity_per_dock=1.5, net_flow_per_dock=0.0,
        n_days=2, avg_daily_station_activity=3.0, avg_daily_net_flow=0.0, avg_daily_activity_per_dock=0.75,
        avg_daily_net_flow_per_dock=0.0, avg_daily_net_flow_pct=0.0, days_to_fill_or_drain=None,
        peak_daily_accumulation=1, peak_daily_drain=-1, peak_daily_accumulation_per_dock=0.25,
        peak_daily_drain_per_dock=-0.25, max_daily_swing=1, avg_daily_swing=1.0, avg_daily_swing_to_capacity_pct=25.0,
    ),
}


def test_station_demand(built):
    demand = by_station(built.station_demand)
    assert sorted(demand) == sorted(EXPECTED_DEMAND)
    for sid, expected in EXPECTED_DEMAND.items():
        got = {k: demand[sid][k] for k in expected}
        assert got == pytest.approx(expected), sid
    assert demand["100.10"]["borough"] == "Downtown"
    assert demand["100.10"]["station_name"] == "Alpha"


def test_dimension_counts_every_resolved_endpoint(built):
    dim = by_station(built.dim)
    assert {k: v["appearance_count"] for k, v in dim.items()} == {"100.10": 6, "200.01": 2, "300.05": 6}
    assert "900.00" not in dim


def test_conservation_flags_electric_bikes(built):
    rows = [r.asDict() for r in checks.check_conservation_by_bike_type(built.facts).collect()]
    assert rows == [{"rideable_type": "electric_bike", "departures": 3, "arrivals": 1, "gap": pytest.approx(2 / 3)}]


def test_watch_lists(built):
    demand = built.station_demand
    chronic = {r["station_id"]: r["direction"] for r in analyses.chronic_imbalance(demand).collect()}
    assert chronic == {"100.10": "drain"}
    assert analyses.peak_day_watchlist(demand).count() == 0
