"""The station demand mart and the time, route and daily summaries.

Station demand joins station-sized tables only (dimension, activity, zone,
daily peaks, swing statistics); the trips were reduced to one row per
station before any of these joins. The period length ``n_days`` enters as a
scalar subquery, evaluated once and never collected into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FLOW_COLUMNS = (
    "departures",
    "departures_member",
    "departures_casual",
    "arrivals",
    "arrivals_member",
    "arrivals_casual",
)

DEMAND_COLUMNS = (
    "station_id",
    "station_name",
    "lat",
    "lng",
    "capacity",
    "borough",
    "departures",
    "departures_member",
    "departures_casual",
    "arrivals",
    "arrivals_member",
    "arrivals_casual",
    "total_station_activity",
    "net_flow",
    "activity_per_dock",
    "net_flow_per_dock",
    "n_days",
    "avg_daily_station_activity",
    "avg_daily_net_flow",
    "avg_daily_activity_per_dock",
    "avg_daily_net_flow_per_dock",
    "avg_daily_net_flow_pct",
    "days_to_fill_or_drain",
    "peak_daily_accumulation",
    "peak_daily_drain",
    "peak_daily_accumulation_per_dock",
    "peak_daily_drain_per_dock",
    "max_daily_swing",
    "avg_daily_swing",
    "avg_daily_swing_to_capacity_pct",
)

RATIO_COLUMNS = (
    "station_id",
    "activity_per_dock",
    "net_flow_per_dock",
    "avg_daily_activity_per_dock",
    "avg_daily_net_flow_per_dock",
    "avg_daily_net_flow_pct",
    "days_to_fill_or_drain",
    "peak_daily_accumulation",
    "peak_daily_drain",
    "peak_daily_accumulation_per_dock",
    "peak_daily_drain_per_dock",
    "max_daily_swing",
    "avg_daily_swing",
    "avg_daily_swing_to_capacity_pct",
)

FLOWS_OUTPUT = (
    "station_id",
    *FLOW_COLUMNS,
    "total_station_activity",
    "net_flow",
    "n_days",
    "avg_daily_station_activity",
    "avg_daily_net_flow",
)


def mean_minutes(duration: str = "trip_duration_minutes") -> Column:
    """Exact mean of durations that are whole seconds over 60.

    Summing whole seconds as integers and dividing once gives the correctly
    rounded mean, so rounding it to 2 places does not depend on the order in
    which partial sums were combined.
    """
    seconds = F.round(F.col(duration) * F.lit(60.0)).cast("bigint")
    return F.sum(seconds) / (F.lit(60.0) * F.count(F.col(duration)))


def n_days(facts: DataFrame) -> Column:
    """Scalar column: the number of distinct trip dates among valid trips."""
    return facts.agg(F.count_distinct("trip_date").alias("n_days")).scalar()


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``round(numerator / denominator, places)``; NULL when either is NULL or 0 divides."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def station_demand_flows(dim: DataFrame, activity: DataFrame, days: Column) -> DataFrame:
    """Per dimension station: volumes by rider type, activity, net flow, daily means."""
    flows = activity.select("station_id", *FLOW_COLUMNS)
    joined = dim.select("station_id").join(flows, "station_id", "left")
    filled = joined.select(
        "station_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FLOW_COLUMNS]
    )
    total = F.col("departures") + F.col("arrivals")
    net = F.col("arrivals") - F.col("departures")
    return filled.withColumns(
        {"total_station_activity": total, "net_flow": net, "n_days": days.cast("bigint")}
    ).withColumns(
        {
            "avg_daily_station_activity": ratio(F.col("total_station_activity"), F.col("n_days"), 1),
            "avg_daily_net_flow": ratio(F.col("net_flow"), F.col("n_days"), 1),
        }
    ).select(*FLOWS_OUTPUT)


def station_demand_ratios(
    dim: DataFrame, flows: DataFrame, peaks: DataFrame, swing_stats: DataFrame
) -> DataFrame:
    """Per dimension station: demand and imbalance relative to dock capacity."""
    base = (
        dim.select("station_id", "capacity")
        .join(flows.select("station_id", "total_station_activity", "net_flow", "n_days", "avg_daily_net_flow"), "station_id", "left")
        .join(peaks, "station_id", "left")
        .join(swing_stats.select("station_id", "max_daily_swing", "avg_daily_swing"), "station_id", "left")
    )
    c = F.col("capacity")
    a_flow = F.col("avg_daily_net_flow")
    per_dock_day = ratio(F.col("net_flow"), c * F.col("n_days"), 2)
    out = base.withColumns(
        {
            "activity_per_dock": ratio(F.col("total_station_activity"), c, 1),
            "net_flow_per_dock": ratio(F.col("net_flow"), c, 1),
            "avg_daily_activity_per_dock": ratio(F.col("total_station_activity"), c * F.col("n_days"), 2),
            "avg_daily_net_flow_per_dock": per_dock_day,
        }
    ).withColumns(
        {
            "avg_daily_net_flow_pct": F.round(F.lit(100.0) * F.col("avg_daily_net_flow_per_dock"), 1),
            "days_to_fill_or_drain": ratio(c, F.abs(a_flow), 1),
            "peak_daily_accumulation_per_dock": ratio(F.col("peak_daily_accumulation"), c, 2),
            "peak_daily_drain_per_dock": ratio(F.col("peak_daily_drain"), c, 2),
            "avg_daily_swing_to_capacity_pct": F.round(
                F.try_divide(F.lit(100.0) * F.col("avg_daily_swing"), c.cast("double")), 1
            ),
        }
    )
    return out.select(*RATIO_COLUMNS)


def station_demand(
    dim: DataFrame, zone: DataFrame, flows: DataFrame, ratios: DataFrame
) -> DataFrame:
    """The flagship per-station demand mart, one row per dimension station."""
    return (
        dim.select("station_id", "station_name", "lat", "lng", "capacity")
        .join(zone, "station_id", "left")
        .join(flows, "station_id", "left")
        .join(ratios, "station_id", "left")
        .select(*DEMAND_COLUMNS)
    )


def demand_by_time(facts: DataFrame) -> DataFrame:
    """Valid trips per (weekday, hour, weekend flag, rider type)."""
    return facts.groupBy("day_of_week", "trip_hour", "is_weekend", "user_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(mean_minutes(), 2).alias("avg_duration_minutes"),
        F.round(F.avg("trip_distance_km"), 2).alias("avg_distance_km"),
    )


def routes(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Directed routes between resolved stations, busiest first.

    Trips are reduced to one row per route before the two station lookups.
    """
    counted = (
        facts.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.round(mean_minutes(), 2).alias("avg_duration_minutes"),
            F.round(F.avg("trip_distance_km"), 2).alias("avg_distance_km"),
        )
    )
    names = dim.select("station_id", "station_name", "lat", "lng")
    out = counted
    for side in ("start", "end"):
        out = out.join(
            names.select(
                F.col("station_id").alias(f"{side}_station_id"),
                F.col("station_name").alias(f"{side}_station_name"),
                F.col("lat").alias(f"{side}_lat"),
                F.col("lng").alias(f"{side}_lng"),
            ),
            f"{side}_station_id",
            "left",
        )
    return out.select(
        "start_station_id",
        "start_station_name",
        "start_lat",
        "start_lng",
        "end_station_id",
        "end_station_name",
        "end_lat",
        "end_lng",
        "trip_count",
        "avg_duration_minutes",
        "avg_distance_km",
    ).orderBy(F.desc("trip_count"), "start_station_id", "end_station_id")


def demand_cube(facts: DataFrame, station_zone: DataFrame) -> DataFrame:
    """Trips and median duration by network, zone and station, each by weekday and hour, with all subtotals.

    A trip belongs to its start station; trips without one count for the network only. Medians
    do not add up, so every level needs all durations. They are whole seconds below two
    hours: trips are first counted by station, time and duration, and only these counts are grouped again.
    """
    keys = ("station_id", "day_of_week", "trip_hour", "trip_duration_minutes")
    counts = facts.withColumnRenamed("start_station_id", "station_id").groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
    placed = counts.join(station_zone.select("station_id", "borough"), "station_id", "left")
    none, station, borough = F.lit(None).cast("string"), F.col("station_id"), F.col("borough")

    def level(name: str, borough: Column, station: Column) -> Column:
        return F.struct(F.lit(name).alias("place_level"), borough.alias("borough"), station.alias("station_id"))

    network = level("network", none, none)
    places = F.when(station.isNull(), F.array(network)).otherwise(F.array(network, level("zone", borough, none), level("station", borough, station)))
    rows = placed.select(F.inline(places), "day_of_week", "trip_hour", "trip_duration_minutes", "trips")
    place, times = ["place_level", "borough", "station_id"], [[], ["day_of_week"], ["trip_hour"], ["day_of_week", "trip_hour"]]
    return rows.groupingSets([place + time for time in times], *place, "day_of_week", "trip_hour").agg(
        F.sum("trips").alias("departures"), F.percentile("trip_duration_minutes", 0.5, F.col("trips")).alias("median_duration_minutes")
    )
