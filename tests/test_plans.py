"""Physical-plan properties that matter at scale, and partition invariance."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import timedelta

import pytest

from dockline.operators import flows, ingest, marts, movement, spatial, stations, trips
from dockline.plans import queries
from dockline.plans.pipeline import pipeline


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def built(spark, data_dir):
    return pipeline(spark, f"{data_dir}/sf0.01")


def plan_tree(df) -> str:
    """The operator tree of the formatted plan, without the node details."""
    return plan_text(df).split("\n\n")[0]


def test_trip_lookups_broadcast_without_shuffling_trips(built):
    plan = plan_text(trips.enriched_trips(built.typed, built.mapping))
    assert plan_tree(trips.enriched_trips(built.typed, built.mapping)).count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning" not in plan


def test_trip_scan_prunes_columns_and_pushes_the_duration_filter(built):
    plan = plan_text(trips.enriched_trips(built.typed, built.mapping))
    assert "GreaterThanOrEqual(trip_duration_minutes,1.0)" in plan
    assert "LessThan(trip_duration_minutes,120.0)" in plan


@pytest.mark.parametrize(
    "job",
    [
        "build_station_demand",
        "build_routes",
        "station_daily_swing",
        "station_zone",
        "trip_landing_quality",
        "zone_flow_matrix",
        "id_resolution_impact",
    ],
)
def test_core_jobs_run_without_python_workers(spark, data_dir, job):
    plan = plan_text(getattr(queries, job)(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_station_activity_combines_trips_by_hash_before_the_shuffle(built):
    tree = plan_tree(stations.station_activity(built.enriched))
    below_first_exchange = tree.rsplit("Exchange", 1)[1]
    assert "HashAggregate" in below_first_exchange and "SortAggregate" not in below_first_exchange


def final_plan(df) -> str:
    """The operator tree as it ran, after the plan was adapted to the data."""
    df.collect()
    return plan_tree(df).split("Initial Plan")[0]


def test_trips_are_sorted_for_their_version_only_after_they_have_moved(built):
    tree = final_plan(ingest.typed_trips(built.raw_trips))
    assert "SortAggregate" in tree
    assert "Sort" not in tree.rsplit("Exchange", 1)[1]


def test_enriched_trips_are_written_as_they_are_read(built):
    files = built.enriched.inputFiles()
    assert files and not any("trip_month=" in file for file in files)


def test_swing_moves_each_event_once(built):
    # Once by minute, and then the minutes' summaries by day.
    assert plan_tree(flows.station_daily_swing(built.enriched)).count("Exchange") == 2


def test_swing_events_move_as_station_minute_microsecond_and_step(built):
    widths = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan_text(flows.station_daily_swing(built.enriched)))
    assert widths[0] == "4"


def test_surges_move_each_trip_once(built):
    assert "ReusedExchange" in final_plan(movement.departure_surges(built.facts, timedelta(hours=6), 2))


def test_results_do_not_depend_on_partitioning(spark, built):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    one = built.enriched.repartition(1)
    many = built.enriched.repartition(13, "ride_id")
    assert rows(flows.station_daily_swing(one)) == rows(flows.station_daily_swing(many))
    assert rows(stations.station_activity(one).drop("lat", "lng")) == rows(
        stations.station_activity(many).drop("lat", "lng")
    )
    assert rows(spatial.station_points(one).select("station_id")) == rows(
        spatial.station_points(many).select("station_id")
    )
    assert rows(marts.demand_by_time(one)) == rows(marts.demand_by_time(many))
