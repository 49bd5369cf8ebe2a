"""Analyses of the hand-made network of ``test_golden_build``, with values worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from dockline.operators import analyses, flows, ingest
from tests.test_golden_build import built

A, B, C = "100.10", "200.01", "300.05"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def same(df, expected, *columns):
    got, want = rows(df, *columns), sorted(expected, key=str)
    assert len(got) == len(want), got
    for g, w in zip(got, want):
        assert list(g) == [pytest.approx(x, abs=1e-6) if isinstance(x, float) else x for x in w]


def test_rankings(built):
    demand = built.station_demand
    same(
        analyses.top_stations(demand, 2),
        [("departures", 1, A, 4), ("departures", 2, C, 3), ("arrivals", 1, C, 3), ("arrivals", 2, A, 2),
         ("total_station_activity", 1, A, 6), ("total_station_activity", 2, C, 6)],
        "metric", "rank", "station_id", "value",
    )
    same(
        analyses.top_routes(built.routes, 3), [(1, A, C, 2), (2, A, B, 1), (3, B, A, 1)],
        "rank", "start_station_id", "end_station_id", "trip_count",
    )
    same(
        analyses.imbalance_leaders(demand), [("filler", 1, C), ("filler", 2, A), ("drainer", 1, A), ("drainer", 2, C)],
        "side", "rank", "station_id",
    )
    same(
        analyses.casual_heavy_stations(demand), [(1, B, 1, 0.5), (2, C, 3, 0.5), (3, A, 2, 1 / 3)],
        "rank", "station_id", "casual_activity", "casual_share",
    )
    same(
        analyses.capacity_strain(demand, analyses.peak_day_watchlist(demand)), [(1, C, 0.75, False), (2, A, 0.3, False)],
        "rank", "station_id", "avg_daily_activity_per_dock", "on_peak_day_watchlist",
    )


def test_imbalance_spread_and_peak_days(built):
    same(analyses.imbalance_distribution(built.station_demand), [(2, -5.0, -5.0, 50**0.5, -9.5, -0.5)])
    first = date(2026, 5, 1)
    same(
        analyses.peak_day_outliers(built.daily_flow, built.dim),
        [(A, 10, first, -1, -1, 1.0), (B, None, first, 0, None, None), (C, 4, first, 1, -1, -1.0)],
    )


def test_demand_by_hour_zone_and_month(built):
    hours = [("Friday", 8, 3), ("Friday", 9, 1), ("Friday", 23, 1), ("Saturday", 10, 1), ("Saturday", 11, 1), ("Saturday", 12, 1)]
    same(analyses.station_hourly_demand(built.facts), [(s, *h) for s, h in zip((A, C, B, A, C, C), hours)])
    same(analyses.zone_hourly_demand(built.facts, built.station_zone), [("Downtown", *h) for h in hours])
    same(analyses.zone_demand(built.station_demand), [("Downtown", 3, 8, 6, -2)])
    same(analyses.zone_flow_matrix(built.facts, built.station_zone), [("Downtown", "Downtown", 6, (91 + 7199 / 60) / 6), ("Downtown", None, 2, 22.5)])
    may = date(2026, 5, 1)
    same(flows.monthly_station_flow(built.facts), [(A, may, 4, 2, -2), (B, may, 1, 1, 0), (C, may, 3, 3, 0)])
    same(
        built.demand_by_time,
        [("Friday", 8, "member", 2, 20.0), ("Friday", 8, "casual", 1, 20.0), ("Friday", 9, "member", 1, 1.0), ("Friday", 23, "casual", 1, 30.0),
         ("Saturday", 10, "member", 1, 15.0), ("Saturday", 11, "member", 1, 30.0), ("Saturday", 12, "casual", 1, 119.98)],
        "day_of_week", "trip_hour", "user_type", "trip_count", "avg_duration_minutes",
    )


def test_rider_and_bike_types(built):
    same(
        analyses.rider_type_summary(built.facts),
        [("member", 5, 0.625, 17.2, 15.0, 2, 3, 2 / 3), ("casual", 3, 0.375, (50 + 7199 / 60) / 3, 30.0, 1, 2, 0.5)],
    )
    same(
        analyses.bike_type_mix(built.facts),
        [("member", "classic_bike", 3, 0.6), ("member", "electric_bike", 2, 0.4), ("casual", "classic_bike", 2, 2 / 3), ("casual", "electric_bike", 1, 1 / 3)],
    )


def test_profiles_of_typed_trips(built):
    same(
        ingest.duration_profile(built.typed),
        [("null", 0, 0.0), ("negative", 1, 1 / 11), ("under_1_min", 1, 1 / 11), ("valid", 8, 8 / 11), ("2h_or_longer", 1, 1 / 11)],
    )
    same(ingest.endpoint_profile(built.typed), [(11, 0, 1, 1, 0, 1, 1, 1 / 11)])


def test_id_resolution_and_reconciliation(built):
    same(analyses.id_resolution_summary(built.mapping, built.station_table), [(5, 1, 4, 0.6, 0.75)])
    same(analyses.id_resolution_impact(built.typed, built.mapping, built.station_demand), [("100.1", A, -1, -2), (A, A, -1, -2)])
    same(
        analyses.network_reconciliation(built.raw_trips, built.typed, built.quarantine, built.facts, built.station_demand),
        [(11, 11, 0, 8, 8, 6, -2)],
    )
    same(analyses.route_pair_asymmetry(built.routes), [(A, B, 1, 1, 0), (A, C, 2, 1, 1)])


def test_strain_needs_both_a_chronic_imbalance_and_a_day_beyond_capacity(spark):
    demand = spark.createDataFrame(
        [("a", "A", 5, 6, -1, 12.0), ("b", "B", 5, 5, -5, 20.0), ("c", "C", 5, 0, -7, -10.0), ("d", "D", None, 9, -9, None), ("e", "E", 5, 8, 0, 9.9)],
        "station_id string, station_name string, capacity bigint, peak_daily_accumulation bigint, peak_daily_drain bigint, avg_daily_net_flow_pct double",
    )
    chronic, watched = analyses.chronic_imbalance(demand), analyses.peak_day_watchlist(demand)
    same(watched, [("a", 6), ("c", 7), ("e", 8)], "station_id", "peak_abs")
    same(analyses.persistent_strain(chronic, watched), [("a", "fill"), ("c", "drain")], "station_id", "direction")
