"""One entry point per job, each taking a session and an input folder.

An input folder holds ``trip_records.parquet``, ``station_feed.parquet`` and
``service_zones.parquet``. Every function returns a lazy DataFrame over the
session's :class:`~dockline.plans.pipeline.StationPipeline` for that folder,
so shared layers are built once per session however many jobs read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import (
    analyses,
    approx,
    checks,
    feed_history,
    flows,
    graph,
    ingest,
    landing,
    movement,
    planning,
    restated,
    riders,
)
from dockline.plans.pipeline import StationPipeline, current_trips_path, forget_pipelines, pipeline
from dockline.sources.readers import read_trip_exports
from dockline.sources.sinks import register_views
from dockline.streaming import trips as streaming
from dockline.streaming.store import TripStore

# Start month recomputed by the month rebuild job.
REBUILD_MONTH = "2026-04"

# -- ingest and reference data ----------------------------------------------


def ingest_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips: each ride's current valid version (written by start month)."""
    return pipeline(spark, root).typed


def ingest_trip_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips from the trip export CSV files under ``folder``; the quarantine is written beside them."""
    return StationPipeline(spark, folder, trips=read_trip_exports(spark, folder)).typed


def invalid_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: rides whose current version fails validation, with the reason."""
    return pipeline(spark, root).quarantine


def refresh_station_info(spark: SparkSession, root: str) -> DataFrame:
    """The station table flattened from the latest feed document (replaced whole)."""
    return pipeline(spark, root).station_table


def load_service_zones(spark: SparkSession, root: str) -> DataFrame:
    """Service zones as named polygon sets (written once, reused by station_zone)."""
    return pipeline(spark, root).zones


# -- id resolution and trips --------------------------------------------------


def station_id_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Canonical station id of every (id, name) seen in trips."""
    return pipeline(spark, root).mapping


def enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips with resolved ids plus raw names and coordinates."""
    return pipeline(spark, root).enriched


def build_trip_facts(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact table, written partitioned by trip month."""
    return pipeline(spark, root).trip_facts_table


# -- station layers -----------------------------------------------------------


def build_station_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per resolved station with name, position, appearances, capacity."""
    return pipeline(spark, root).dim


def station_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures per resolved station, in total and by rider type."""
    return pipeline(spark, root).departures


def station_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per resolved station, in total and by rider type."""
    return pipeline(spark, root).arrivals


def station_daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per station and start date: departures, arrivals and net flow."""
    return pipeline(spark, root).daily_flow


def station_daily_swing(spark: SparkSession, root: str) -> DataFrame:
    """Per station and event date: range of the running dock balance."""
    return pipeline(spark, root).swing


def station_swing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per station: largest and mean daily swing and days with events."""
    return pipeline(spark, root).swing_stats


def station_zone(spark: SparkSession, root: str) -> DataFrame:
    """The service zone of each station's representative point."""
    return pipeline(spark, root).station_zone


def station_demand_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per station: volumes by rider type, activity, net flow and daily means."""
    return pipeline(spark, root).demand_flows


def station_demand_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per station: demand and imbalance relative to capacity, peaks, swing."""
    return pipeline(spark, root).demand_ratios


# -- marts ----------------------------------------------------------------------


def build_station_demand(spark: SparkSession, root: str) -> DataFrame:
    """The per-station demand mart; its two row checks are written beside it."""
    p = pipeline(spark, root)
    demand = p.station_demand
    p.materialize(checks.check_capacity_nulls(demand), "station_demand_capacity_nulls")
    p.materialize(checks.check_net_flow_identity(demand), "station_demand_net_flow_identity")
    return demand


def build_demand_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips by weekday, hour, weekend flag and rider type."""
    return pipeline(spark, root).demand_by_time


def build_routes(spark: SparkSession, root: str) -> DataFrame:
    """Directed routes between resolved stations, busiest first."""
    return pipeline(spark, root).routes


def build_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips per start date before cleaning, in date order."""
    return pipeline(spark, root).daily_trips


# -- checks ---------------------------------------------------------------------


def _unique_key_tables(p: StationPipeline):
    return [
        ("typed_trips", "ride_id", p.typed),
        ("zones", "borough", p.zones),
        ("station_id_mapping", "station_id", p.mapping),
        ("trip_facts", "ride_id", p.facts),
        ("station_dim", "station_id", p.dim),
        ("station_zone", "station_id", p.station_zone),
        ("station_swing_stats", "station_id", p.swing_stats),
        ("station_demand", "station_id", p.station_demand),
        ("daily_trips", "trip_date", p.daily_trips),
        ("station_table", "station_id", p.station_table),
    ]


def _not_null_tables(p: StationPipeline):
    return [
        ("typed_trips", ["ride_id", "user_type", "rideable_type", "started_at", "ended_at"], p.typed),
        ("zones", ["borough", "county_geom"], p.zones),
        ("station_id_mapping", ["station_id", "station_name", "canonical_station_id"], p.mapping),
        ("trip_facts", ["ride_id", "user_type", "trip_duration_minutes"], p.facts),
        ("station_dim", ["station_id", "station_name"], p.dim),
        ("station_daily_net_flow", ["station_id", "trip_date", "net_flow"], p.daily_flow),
        ("station_daily_swing", ["station_id", "event_date", "day_swing"], p.swing),
        (
            "station_swing_stats",
            ["station_id", "max_daily_swing", "avg_daily_swing", "days_observed"],
            p.swing_stats,
        ),
        ("station_zone", ["station_id", "borough"], p.station_zone),
        (
            "station_demand",
            [
                "station_id",
                "departures",
                "arrivals",
                "total_station_activity",
                "net_flow",
                "n_days",
                "avg_daily_station_activity",
                "avg_daily_net_flow",
            ],
            p.station_demand,
        ),
        ("demand_by_time", ["trip_count", "user_type"], p.demand_by_time),
        ("routes", ["trip_count", "start_station_id", "end_station_id"], p.routes),
        ("daily_trips", ["trip_date", "trip_count"], p.daily_trips),
    ]


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in columns declared unique across the built tables."""
    return checks.check_unique_keys(_unique_key_tables(pipeline(spark, root)))


def check_not_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column declared not null across the built tables."""
    return checks.check_not_null_columns(_not_null_tables(pipeline(spark, root)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Rider and bike type values outside their accepted lists."""
    p = pipeline(spark, root)
    return checks.check_accepted_values(p.typed, p.facts)


def check_station_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact station ids without a station dimension row."""
    p = pipeline(spark, root)
    return checks.check_station_relationships(p.facts, p.dim)


def check_capacity_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows whose capacity ratios disagree with capacity being NULL."""
    return checks.check_capacity_nulls(pipeline(spark, root).station_demand)


def check_conservation_by_bike_type(spark: SparkSession, root: str) -> DataFrame:
    """Bike types whose network departures and arrivals differ beyond tolerance."""
    return checks.check_conservation_by_bike_type(pipeline(spark, root).facts)


def check_duration_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Facts with a duration outside one minute up to two hours."""
    return checks.check_duration_bounds(pipeline(spark, root).facts)


def check_net_flow_identity(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows whose net flow is not arrivals minus departures."""
    return checks.check_net_flow_identity(pipeline(spark, root).station_demand)


def check_out_of_network_ids(spark: SparkSession, root: str) -> DataFrame:
    """Facts still carrying a neighbouring-network station id."""
    return checks.check_out_of_network_ids(pipeline(spark, root).facts)


def check_daily_flow_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated station-day keys in the daily net flow table."""
    return checks.check_daily_flow_grain(pipeline(spark, root).daily_flow)


CHECKS = (
    ("check_unique_keys", check_unique_keys),
    ("check_not_null_columns", check_not_null_columns),
    ("check_accepted_values", check_accepted_values),
    ("check_station_relationships", check_station_relationships),
    ("check_capacity_nulls", check_capacity_nulls),
    ("check_conservation_by_bike_type", check_conservation_by_bike_type),
    ("check_duration_bounds", check_duration_bounds),
    ("check_net_flow_identity", check_net_flow_identity),
    ("check_out_of_network_ids", check_out_of_network_ids),
    ("check_daily_flow_grain", check_daily_flow_grain),
)


def validate_station_marts(spark: SparkSession, root: str) -> DataFrame:
    """Violating row count of every data check; the report is written as a table."""
    p = pipeline(spark, root)
    report = checks.check_report({name: fn(spark, root) for name, fn in CHECKS})
    return p.materialize(report, "check_report")


def build_all_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build every layer from raw input, run all checks and report mart sizes."""
    forget_pipelines()
    p = pipeline(spark, root)
    marts = {
        "trip_facts": p.trip_facts_table,
        "station_dim": p.dim,
        "station_demand": p.station_demand,
        "demand_by_time": p.demand_by_time,
        "routes": p.routes,
        "daily_trips": p.daily_trips,
    }
    layers = {
        "typed_trips": p.typed,
        "trip_quarantine": p.quarantine,
        "station_table": p.station_table,
        "zones": p.zones,
        "station_id_mapping": p.mapping,
        "enriched_trips": p.enriched,
        "station_daily_net_flow": p.daily_flow,
        "station_daily_swing": p.swing,
        "station_swing_stats": p.swing_stats,
        "station_zone": p.station_zone,
    }
    register_views({**layers, **marts})
    validate_station_marts(spark, root)
    sizes = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart_name"), "row_count")
        for name, df in marts.items()
    ]
    out = sizes[0]
    for more in sizes[1:]:
        out = out.unionByName(more)
    return out


# -- analyses -------------------------------------------------------------------


def top_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest stations by departures, arrivals and total activity."""
    return analyses.top_stations(pipeline(spark, root).station_demand)


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest directed routes."""
    return analyses.top_routes(pipeline(spark, root).routes)


def imbalance_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The ten fastest-filling and ten fastest-draining stations."""
    return analyses.imbalance_leaders(pipeline(spark, root).station_demand)


def imbalance_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of daily net flow as a share of capacity across stations."""
    return analyses.imbalance_distribution(pipeline(spark, root).station_demand)


def chronic_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Stations filling or draining at least 10 % of capacity per day."""
    return analyses.chronic_imbalance(pipeline(spark, root).station_demand)


def peak_day_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Stations where one day's net gain or loss exceeded capacity."""
    return analyses.peak_day_watchlist(pipeline(spark, root).station_demand)


def peak_day_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Each station's peak accumulation day against its runner-up day."""
    p = pipeline(spark, root)
    return analyses.peak_day_outliers(p.daily_flow, p.dim)


def persistent_strain(spark: SparkSession, root: str) -> DataFrame:
    """Stations both chronically imbalanced and on the peak-day watch list."""
    demand = pipeline(spark, root).station_demand
    return analyses.persistent_strain(analyses.chronic_imbalance(demand), analyses.peak_day_watchlist(demand))


def capacity_strain(spark: SparkSession, root: str) -> DataFrame:
    """The ten stations with the most daily activity per dock."""
    demand = pipeline(spark, root).station_demand
    return analyses.capacity_strain(demand, analyses.peak_day_watchlist(demand))


def station_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures per station by weekday and hour."""
    return analyses.station_hourly_demand(pipeline(spark, root).facts)


def zone_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures per service zone by weekday and hour."""
    p = pipeline(spark, root)
    return analyses.zone_hourly_demand(p.facts, p.station_zone)


def zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net flow per service zone."""
    return analyses.zone_demand(pipeline(spark, root).station_demand)


def rider_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Member and casual riders compared: volume, share, duration, weekend use."""
    return analyses.rider_type_summary(pipeline(spark, root).facts)


def casual_heavy_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten stations with the largest casual share of activity."""
    return analyses.casual_heavy_stations(pipeline(spark, root).station_demand)


def bike_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Electric and classic bike shares per rider type."""
    return analyses.bike_type_mix(pipeline(spark, root).facts)


def duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips per duration class, including the ones cleaning drops."""
    return ingest.duration_profile(pipeline(spark, root).typed)


def endpoint_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips lacking a station id or touching the neighbouring network."""
    return ingest.endpoint_profile(pipeline(spark, root).typed)


def id_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw, remapped and canonical id counts and feed match rates."""
    p = pipeline(spark, root)
    return analyses.id_resolution_summary(p.mapping, p.station_table)


def id_resolution_impact(spark: SparkSession, root: str) -> DataFrame:
    """Net flow of each merged raw id beside that of its merged station."""
    p = pipeline(spark, root)
    return analyses.id_resolution_impact(p.typed, p.mapping, p.station_demand)


def network_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts from raw input to valid trips, and network-wide flows."""
    p = pipeline(spark, root)
    return analyses.network_reconciliation(p.raw_trips, p.typed, p.quarantine, p.facts, p.station_demand)


def monthly_station_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: departures, arrivals and net flow."""
    return flows.monthly_station_flow(pipeline(spark, root).facts)


def restated_station_months(spark: SparkSession, root: str) -> DataFrame:
    """Each station's monthly figures as first published and as they are now."""
    p = pipeline(spark, root)
    versions = p.materialize(restated.published_versions(p.raw_trips), "published_versions")
    published = restated.published_station_flow(versions, p.station_table)
    return restated.restated_station_months(published, flows.monthly_station_flow(p.facts))


def station_hourly_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour of day: departures, arrivals and net flow."""
    p = pipeline(spark, root)
    return flows.station_hourly_net_flow(p.facts, p.n_days)


def route_pair_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """Trips each way between two stations and the one-way surplus."""
    return analyses.route_pair_asymmetry(pipeline(spark, root).routes)


def zone_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean duration between origin and destination zones."""
    p = pipeline(spark, root)
    return analyses.zone_flow_matrix(p.facts, p.station_zone)


def area_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """Trip starts per 0.01-degree map cell, dockless starts included."""
    return analyses.area_trip_volume(pipeline(spark, root).enriched)


# -- station planning ------------------------------------------------------------


def station_dock_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Docks missing on each station's worst days, and docks that no day needed."""
    p = pipeline(spark, root)
    return planning.dock_shortfall(p.dim, p.daily_flow, p.swing)


def station_rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each day's truck moves from stations that filled to the nearest that drained."""
    p = pipeline(spark, root)
    return planning.rebalancing_plan(p.daily_flow, p.dim)


def station_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stations seen in trips beside those the feed lists."""
    p = pipeline(spark, root)
    return planning.feed_reconciliation(p.dim, p.station_table)


def station_merge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of close stations that id resolution kept apart."""
    p = pipeline(spark, root)
    return planning.merge_candidates(p.dim, p.demand_flows, p.station_table)


def station_observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of dates without any trip at a station."""
    p = pipeline(spark, root)
    return planning.observation_gaps(p.facts, p.daily_flow)


def station_daily_strain(spark: SparkSession, root: str) -> DataFrame:
    """Each station-day's net flow against the docks in force on that day."""
    p = pipeline(spark, root)
    return planning.daily_strain(p.daily_flow, p.capacity_history, p.dim)


# -- movement over time ------------------------------------------------------------


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Bikes being ridden at each minute across the whole network."""
    return movement.trips_under_way(pipeline(spark, root).facts)


def station_departure_surges(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of departures at a station, with the arrivals that offset them."""
    return movement.departure_surges(pipeline(spark, root).facts)


def station_flow_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose daily net flow moved to a lasting new level."""
    return movement.flow_shifts(pipeline(spark, root).daily_flow)


def likely_station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which a station was probably empty or full."""
    return movement.likely_outages(pipeline(spark, root).facts)


def build_demand_cube(spark: SparkSession, root: str) -> DataFrame:
    """Demand by place and time with every subtotal, written as a table and replaced whole."""
    return pipeline(spark, root).demand_cube


def rider_type_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far casual riders differ from members, with 95 % ranges."""
    return riders.rider_type_differences(pipeline(spark, root).facts)


# -- landing, history and incremental jobs -----------------------------------------


def trip_landing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per drop file: rows, first landing, repeats, outdated and late rows."""
    return landing.trip_landing_quality(pipeline(spark, root).raw_trips)


def rebuild_trip_month(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the April 2026 part of the typed trips table, replacing only it."""
    return pipeline(spark, root).rebuild_trip_month(REBUILD_MONTH)


def station_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each station's name and capacity over all feed documents."""
    return pipeline(spark, root).capacity_history


def feed_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stations added, removed or changed in capacity between feed documents."""
    return feed_history.feed_snapshot_changes(pipeline(spark, root).feed)


def upsert_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed rows into the incremental typed trips table, run by run.

    Each run takes what landed up to the next month boundary after the
    latest merged landing, as a scheduler running the job monthly would,
    until every landed row has been merged. The table belongs to the input
    folder: later sessions go on where the last one stopped.
    """
    p = pipeline(spark, root)
    table = current_trips_path(spark, root)
    months = (
        p.raw_trips.select(F.date_format(F.add_months(F.trunc("landed_at", "month"), 1), "yyyy-MM-dd 00:00:00").alias("until"))
        .distinct()
        .orderBy("until")
    )
    mark = TripStore(spark, table).high_water_mark()
    if mark is not None:
        months = months.where(F.col("until") > F.lit(mark.isoformat(" ")))
    for row in months.toLocalIterator():
        streaming.upsert_trip_records(spark, p.raw_trips, table, row["until"])
    return TripStore(spark, table).typed()


# -- summaries with bounded error ---------------------------------------------------


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per rider and bike type."""
    return approx.approx_duration_quantiles(pipeline(spark, root).facts)


def approx_daily_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct directed routes ridden each day."""
    return approx.approx_daily_distinct_routes(pipeline(spark, root).facts)


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least a thousandth of all station-to-station trips."""
    return approx.heavy_hitter_routes(pipeline(spark, root).facts)


# -- network structure ----------------------------------------------------------------


def bike_drift_steady_state(spark: SparkSession, root: str) -> DataFrame:
    """Long-run share of bikes per station under the observed route mix."""
    return graph.bike_drift_steady_state(pipeline(spark, root).routes)


def station_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected networks of stations linked by ridden routes."""
    return graph.station_network_components(pipeline(spark, root).routes)
