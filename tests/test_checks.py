"""Each data check fires on a table damaged in one row and is silent otherwise."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from dockline.operators import checks
from dockline.plans.pipeline import StationPipeline
from tests.test_golden_build import FEED, RIDES, ZONES
from tests import builders as b


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("checks"))
    b.write_inputs(b.raw_trips(spark, RIDES), b.feed(spark, FEED), b.zones(spark, ZONES), f"{folder}/in")
    return StationPipeline(spark, f"{folder}/in", f"{folder}/tables")


def one_row(df):
    return df.limit(1)


def test_unique_fires_on_repeated_ride(built):
    assert checks.check_unique(built.facts, "ride_id", "trip_facts").count() == 0
    damaged = built.facts.unionByName(one_row(built.facts))
    assert checks.check_unique(damaged, "ride_id", "trip_facts").count() == 1


def test_not_null_fires_on_null_rider(built):
    cols = ["ride_id", "user_type", "trip_duration_minutes"]
    assert checks.check_not_null(built.facts, cols, "trip_facts").count() == 0
    damaged = built.facts.withColumn(
        "user_type", F.when(F.col("ride_id") == "r01", None).otherwise(F.col("user_type"))
    )
    rows = checks.check_not_null(damaged, cols, "trip_facts").collect()
    assert [(r["column_name"], r["null_rows"]) for r in rows] == [("user_type", 1)]


def test_accepted_values_fires_on_unknown_bike(built):
    assert checks.check_accepted_values(built.typed, built.facts).count() == 0
    damaged = built.typed.withColumn(
        "rideable_type", F.when(F.col("ride_id") == "r01", "scooter").otherwise(F.col("rideable_type"))
    )
    rows = checks.check_accepted_values(damaged, built.facts).collect()
    assert [(r["column_name"], r["value"], r["rows"]) for r in rows] == [("rideable_type", "scooter", 1)]


def test_relationships_fire_on_missing_station(built):
    assert checks.check_station_relationships(built.facts, built.dim).count() == 0
    damaged_dim = built.dim.filter(F.col("station_id") != "200.01")
    rows = checks.check_station_relationships(built.facts, damaged_dim).collect()
    assert {(r["ride_id"], r["column_name"]) for r in rows} == {("r01", "end_station_id"), ("r05", "start_station_id")}


def test_capacity_nulls_fire_on_ratio_without_capacity(built):
    demand = built.station_demand
    assert checks.check_capacity_nulls(demand).count() == 0
    damaged = demand.withColumn(
        "activity_per_dock", F.when(F.col("station_id") == "200.01", 1.0).otherwise(F.col("activity_per_dock"))
    )
    assert [r["station_id"] for r in checks.check_capacity_nulls(damaged).collect()] == ["200.01"]


def test_duration_bounds_fire_on_two_hours(built):
    assert checks.check_duration_bounds(built.facts).count() == 0
    damaged = built.facts.withColumn(
        "trip_duration_minutes",
        F.when(F.col("ride_id") == "r01", 120.0).otherwise(F.col("trip_duration_minutes")),
    )
    assert [r["ride_id"] for r in checks.check_duration_bounds(damaged).collect()] == ["r01"]


def test_net_flow_identity_fires_on_off_by_one(built):
    demand = built.station_demand
    assert checks.check_net_flow_identity(demand).count() == 0
    damaged = demand.withColumn(
        "net_flow", F.when(F.col("station_id") == "100.10", F.col("net_flow") + 1).otherwise(F.col("net_flow"))
    )
    assert [r["station_id"] for r in checks.check_net_flow_identity(damaged).collect()] == ["100.10"]


def test_out_of_network_fires_on_neighbour_id(built):
    assert checks.check_out_of_network_ids(built.facts).count() == 0
    damaged = built.facts.withColumn(
        "end_station_id", F.when(F.col("ride_id") == "r01", "HB001").otherwise(F.col("end_station_id"))
    )
    assert [r["ride_id"] for r in checks.check_out_of_network_ids(damaged).collect()] == ["r01"]


def test_grain_fires_on_repeated_station_day(built):
    assert checks.check_daily_flow_grain(built.daily_flow).count() == 0
    damaged = built.daily_flow.unionByName(built.daily_flow.filter(F.col("station_id") == "300.05").limit(1))
    rows = checks.check_daily_flow_grain(damaged).collect()
    assert len(rows) == 1 and rows[0]["rows"] == 2


def test_grain_groups_null_keys(spark):
    df = spark.createDataFrame([(None, date(2026, 5, 1)), (None, date(2026, 5, 1))], "station_id string, trip_date date")
    assert checks.check_grain(df, ["station_id", "trip_date"]).collect()[0]["rows"] == 2


def test_report_lists_every_check_even_when_passing(built, spark):
    report = checks.check_report(
        {
            "check_duration_bounds": checks.check_duration_bounds(built.facts),
            "check_conservation_by_bike_type": checks.check_conservation_by_bike_type(built.facts),
        }
    )
    rows = {r["check_name"]: (r["failures"], r["passed"]) for r in report.collect()}
    assert rows == {"check_duration_bounds": (0, True), "check_conservation_by_bike_type": (1, False)}
