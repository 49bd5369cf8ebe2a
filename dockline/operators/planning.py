"""Station planning: docks to add, bikes to move, and stations whose record needs a look.

Inputs are the station-sized summaries of the build, so the trips themselves
are only read where their first and last date is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import MERGE_RADIUS_M, haversine
from dockline.operators.asof import with_latest
from dockline.operators.stations import MERGE_DISTANCE_M

MOVES_DDL = "trip_date date, from_station_id string, to_station_id string, bikes bigint, distance_km double"


def dock_shortfall(dim: DataFrame, daily_flow: DataFrame, swing: DataFrame) -> DataFrame:
    """Per station of known capacity: docks missing on its worst days, and docks that no day needed.

    The worst days are those of the largest gain, the largest loss and the
    widest swing within a day. A difference that would be negative is 0.
    """
    known = dim.filter(F.col("capacity").isNotNull()).select("station_id", "station_name", "capacity")
    days = (
        daily_flow.join(known, "station_id")
        .groupBy("station_id")
        .agg(
            F.max("net_flow").alias("gain"),
            F.max(-F.col("net_flow")).alias("loss"),
            F.count_if(F.abs("net_flow") > F.col("capacity")).alias("days_over_capacity"),
        )
    )
    widest = swing.groupBy("station_id").agg(F.max("day_swing").alias("widest"))

    def above(a, b):
        return F.greatest(a - b, F.lit(0)).cast("bigint")

    docks, widest_swing = F.col("capacity"), F.coalesce("widest", F.lit(0))
    return known.join(days, "station_id", "left").join(widest, "station_id", "left").select(
        "station_id",
        "station_name",
        "capacity",
        above(F.col("gain"), docks).alias("extra_docks"),
        above(F.col("loss"), docks).alias("extra_docks_drain"),
        above(widest_swing, docks).alias("extra_docks_swing"),
        above(docks, widest_swing).alias("spare_docks"),
        F.coalesce("days_over_capacity", F.lit(0)).alias("days_over_capacity"),
    )


def _nearest_moves(day: pd.DataFrame) -> pd.DataFrame:
    """One date's moves: the nearest pair of a giving and a needing station first, ties by their ids."""
    day = day.sort_values("station_id")
    giving, needing = day[day["net_flow"] > 0], day[day["net_flow"] < 0]
    lat1, lng1 = (np.radians(giving[c].to_numpy())[:, None] for c in ("lat", "lng"))
    lat2, lng2 = (np.radians(needing[c].to_numpy())[None, :] for c in ("lat", "lng"))
    half = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    km = 2 * MERGE_RADIUS_M / 1000 * np.arcsin(np.sqrt(np.minimum(half, 1)))
    spare, lack = giving["net_flow"].to_numpy(copy=True), -needing["net_flow"].to_numpy()
    names = giving["station_id"].to_numpy(), needing["station_id"].to_numpy()
    order, moves = np.argsort(km, axis=None, kind="stable"), []
    for part in np.array_split(order, len(order) // 4096 + 1):
        if not spare.any() or not lack.any():
            break
        source, target = np.divmod(part, len(lack))
        usable = (spare[source] > 0) & (lack[target] > 0)
        for a, b in zip(source[usable], target[usable]):
            bikes = min(spare[a], lack[b])
            if bikes:
                spare[a] -= bikes
                lack[b] -= bikes
                moves.append((day["trip_date"].iloc[0], names[0][a], names[1][b], bikes, km[a, b]))
    return pd.DataFrame(moves, columns=["trip_date", "from_station_id", "to_station_id", "bikes", "distance_km"])


def rebalancing_plan(daily_flow: DataFrame, dim: DataFrame) -> DataFrame:
    """Per date: bikes to carry from stations that filled to the nearest ones that drained.

    Dates are planned side by side. A date holds one row for each station, so
    its distance table is bounded by the network's size, however many trips there are.
    """
    located = dim.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("station_id", "lat", "lng")
    uneven = daily_flow.filter("net_flow <> 0").join(located, "station_id")
    uneven = uneven.select("trip_date", "station_id", "net_flow", "lat", "lng")
    return uneven.groupBy("trip_date").applyInPandas(_nearest_moves, MOVES_DDL)


def feed_reconciliation(
    dim: DataFrame, stations: DataFrame, max_distance_m: float = MERGE_DISTANCE_M
) -> DataFrame:
    """Stations seen in trips beside those that the feed lists, one row for each id of either.

    ``same_place`` tells whether any listing lies within ``max_distance_m`` of
    the position seen in trips; it is NULL when no distance is known.
    """
    seen = dim.select("station_id", "station_name", "appearance_count", F.col("lat").alias("seen_lat"), F.col("lng").alias("seen_lng"))
    distance = haversine(F.col("seen_lat"), F.col("seen_lng"), F.col("lat"), F.col("lng"), MERGE_RADIUS_M)
    listed = (
        stations.filter(F.col("station_id").isNotNull())
        .join(seen.select("station_id", "seen_lat", "seen_lng"), "station_id", "left")
        .groupBy("station_id")
        .agg(
            F.max("station_name").alias("feed_name"),
            F.max("capacity").alias("capacity"),
            F.bool_or(distance <= max_distance_m).alias("same_place"),
        )
    )
    return (
        seen.withColumn("in_trips", F.lit(True))
        .join(listed.withColumn("in_feed", F.lit(True)), "station_id", "full")
        .select(
            "station_id",
            F.coalesce("in_trips", F.lit(False)).alias("in_trips"),
            F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
            F.coalesce("appearance_count", F.lit(0)).alias("appearance_count"),
            F.col("station_name").alias("trip_name"),
            "feed_name",
            "capacity",
            "same_place",
        )
    )


def merge_candidates(
    dim: DataFrame, demand_flows: DataFrame, stations: DataFrame, max_distance_m: float = MERGE_DISTANCE_M
) -> DataFrame:
    """Pairs of stations at most ``max_distance_m`` apart, with the net flow that each and both have.

    Stations meet in cubes a little wider than the limit, laid over the sphere
    in space: two points within the limit are in the same or in touching cubes
    at any latitude.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    listed = stations.select("station_id").distinct().withColumn("listed", F.lit(1).cast("bigint"))
    placed = (
        dim.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .join(demand_flows.select("station_id", "net_flow"), "station_id")
        .join(listed, "station_id", "left")
        .select(
            F.struct("station_id", "station_name", "lat", "lng", "net_flow", F.coalesce("listed", F.lit(0)).alias("listed")).alias("s"),
            *[F.floor(at * (MERGE_RADIUS_M / (max_distance_m * 1.001))).alias(axis) for axis, at in axes.items()],
        )
    )
    around = placed.withColumnRenamed("s", "a")
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    pairs = around.join(placed.withColumnRenamed("s", "b"), list(axes)).filter("a.station_id < b.station_id")
    distance = haversine(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"), MERGE_RADIUS_M)
    return pairs.withColumn("distance_m", distance).filter(F.col("distance_m") <= max_distance_m).select(
        F.col("a.station_id").alias("station_a"),
        F.col("b.station_id").alias("station_b"),
        "distance_m",
        (F.col("a.station_name") == F.col("b.station_name")).alias("same_name"),
        (F.col("a.listed") + F.col("b.listed")).alias("listed_ids"),
        F.col("a.net_flow").alias("net_flow_a"),
        F.col("b.net_flow").alias("net_flow_b"),
        (F.col("a.net_flow") + F.col("b.net_flow")).alias("merged_net_flow"),
    )


def observation_gaps(facts: DataFrame, daily_flow: DataFrame) -> DataFrame:
    """Runs of dates without any trip at a station, between the first and last date of all valid trips."""
    opening, closing = (facts.agg(end("trip_date")).scalar() for end in (F.min, F.max))
    days = Window.partitionBy("station_id").orderBy("trip_date")
    day, after = F.col("trip_date"), F.lead("trip_date").over(days)
    dated = daily_flow.select("station_id", "trip_date", after.alias("next"), F.lag("trip_date").over(days).alias("previous"))

    def gap(start, end, kind):
        return F.struct(start.alias("gap_start"), end.alias("gap_end"), kind.alias("kind"))

    following = gap(
        F.date_add(day, 1),
        F.coalesce(F.date_sub("next", 1), closing),
        F.when(F.col("next").isNull(), "after_last").otherwise("between"),
    )
    leading = gap(F.when(F.col("previous").isNull(), opening), F.date_sub(day, 1), F.lit("before_first"))
    gaps = dated.select("station_id", F.explode(F.array(leading, following)).alias("gap")).select("station_id", "gap.*")
    return gaps.filter("gap_start <= gap_end").select(
        "station_id", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("days"), "kind"
    )


def daily_strain(daily_flow: DataFrame, history: DataFrame, dim: DataFrame) -> DataFrame:
    """Per station and day: net flow against the docks that the station had when the day ended.

    ``history`` has each station's versions with ``valid_from``, ``valid_to`` and ``capacity``. A day on
    which the station was not listed, or before the first document, has no capacity in force.
    """
    ends = daily_flow.select("station_id", "trip_date", "net_flow", F.date_add("trip_date", 1).cast("timestamp_ntz").alias("day_end"))
    versions = history.select("station_id", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")], "capacity")
    # A version that ends before the day does left a gap behind it, or none followed.
    versions = versions.select("station_id", "valid_from", F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp_ntz")).alias("valid_to"), "capacity")
    dated = with_latest(ends, "day_end", versions, "valid_from", ["station_id"], strict=True)
    docks, known = F.when(F.col("latest.valid_to") >= F.col("day_end"), F.col("latest.capacity")), F.col("capacity_in_force")
    return (
        dated.withColumn("capacity_in_force", docks)
        .join(dim.select("station_id", F.col("capacity").alias("latest_capacity")), "station_id", "left")
        .select(
            "station_id",
            "trip_date",
            "net_flow",
            "capacity_in_force",
            "latest_capacity",
            (F.col("net_flow") / known).alias("net_flow_per_dock"),
            (F.abs("net_flow") > known).alias("over_capacity"),
        )
    )
