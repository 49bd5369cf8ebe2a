"""Station table, station id resolution and the station dimension.

Everything here works on station-sized data once the trips have been
aggregated: the feed holds one document per fetch, and the id mapping is
built from one row per (id, name) after a map-side-combined aggregate over
all trip endpoints, so a hub station that starts a tenth of all trips still
costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import MERGE_RADIUS_M, haversine, station_endpoints
from dockline.schemas import FEED_DOCUMENT_DDL

# Largest distance in metres at which two same-named ids are merged.
MERGE_DISTANCE_M = 100.0


def latest_feed_document(feed: DataFrame) -> DataFrame:
    """The feed row with the greatest fetched_at, ties to the greatest snapshot_id."""
    latest = feed.agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("k")).select("k.*")
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    return feed.join(F.broadcast(latest), ["fetched_at", "snapshot_id"], "left_semi")


def feed_elements(docs: DataFrame) -> DataFrame:
    """One row per station element of each document, repeats kept.

    Keeps the document's ``snapshot_id`` and ``fetched_at``. A missing key in
    an element gives NULL; capacity 0 (an inactive station) also gives NULL.
    """
    parsed = F.from_json(F.col("body"), FEED_DOCUMENT_DDL)
    return docs.select(
        "snapshot_id", "fetched_at", F.explode(parsed["data"]["stations"]).alias("s")
    ).select(
        "snapshot_id",
        "fetched_at",
        F.col("s.short_name").alias("station_id"),
        F.col("s.name").alias("station_name"),
        F.nullif(F.col("s.capacity"), F.lit(0)).alias("capacity"),
        F.col("s.lat").alias("lat"),
        F.col("s.lon").alias("lng"),
    )


def station_table(feed: DataFrame) -> DataFrame:
    """Flatten the latest feed document into one row per listed station."""
    return feed_elements(latest_feed_document(feed)).select(
        "station_id", "station_name", "capacity", "lat", "lng"
    )


def station_capacity(stations: DataFrame) -> DataFrame:
    """One row per listed id: its largest non-null capacity (NULL if none)."""
    return (
        stations.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max("capacity").alias("capacity"))
    )


def endpoint_points(typed: DataFrame) -> DataFrame:
    """Per (id, name) seen at any trip end: mean position and endpoint count."""
    ends = station_endpoints(typed, "station_name", "lat", "lng").filter(
        F.col("station_id").isNotNull() & F.col("station_name").isNotNull()
    )
    return ends.groupBy("station_id", "station_name").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count(F.lit(1)).alias("n")
    )


def station_id_mapping(
    typed: DataFrame, stations: DataFrame, max_distance_m: float = MERGE_DISTANCE_M
) -> DataFrame:
    """Map each (id, name) seen in trips to a canonical station id.

    Ids sharing an exact name are candidates for one station. The candidate
    is the id itself when the name has one id or at least two ids listed in
    the station table; the one listed id when exactly one is listed;
    otherwise the busiest id, ties to the smallest id. An id merges into its
    candidate only when their mean positions lie within ``max_distance_m``;
    an unknown distance keeps the id. There is no transitive merging.
    """
    return canonical_ids(endpoint_points(typed), stations, max_distance_m=max_distance_m)


def canonical_ids(points: DataFrame, stations: DataFrame, *within: str, max_distance_m: float = MERGE_DISTANCE_M) -> DataFrame:
    """The mapping of :func:`station_id_mapping` from ``endpoint_points``, for each value of the columns ``within`` on its own."""
    listed = (
        station_capacity(stations).select("station_id", F.lit(True).alias("listed"))
    )
    points = points.join(listed, "station_id", "left").withColumn(
        "listed", F.coalesce(F.col("listed"), F.lit(False))
    )
    by_name = Window.partitionBy(*within, "station_name")
    me = F.struct(F.col("station_id").alias("id"), "lat", "lng")
    listed_pick = F.max(F.when(F.col("listed"), me)).over(by_name)
    # Smallest (-appearances, id): the busiest id, ties to the smallest id.
    busiest = F.min(F.struct((-F.col("n")).alias("rank"), me.alias("pick"))).over(by_name)["pick"]
    n_ids = F.count(F.lit(1)).over(by_name)
    n_listed = F.count_if(F.col("listed")).over(by_name)
    cand = F.when((n_ids == 1) | (n_listed >= 2), me).when(n_listed == 1, listed_pick).otherwise(busiest)
    with_cand = points.withColumn("cand", cand)
    distance = haversine(
        F.col("lat"), F.col("lng"), F.col("cand.lat"), F.col("cand.lng"), MERGE_RADIUS_M
    )
    canonical = F.when(distance <= F.lit(max_distance_m), F.col("cand.id")).otherwise(F.col("station_id"))
    return with_cand.select(
        *within,
        "station_id",
        "station_name",
        F.col("cand.id").alias("candidate_canonical_id"),
        canonical.alias("canonical_station_id"),
    )


def station_activity(enriched: DataFrame) -> DataFrame:
    """Per resolved station: name, position, appearances and flow counts.

    One pass over stacked endpoints yields both the dimension's fields and
    the departure/arrival counts, so the station demand build shuffles the
    trips once for all of them. The first aggregate groups by (station,
    name) with sums and counts only, which Spark runs as a hash aggregate
    combined map-side; the greatest name and the means are then taken over
    the few name rows of each station. Member and casual counts use
    ``count_if``: ride_id is unique and non-null among valid trips, so this
    equals the distinct ride count without a distinct aggregate.
    """
    ends = station_endpoints(enriched, "station_name", "lat", "lng", "user_type").filter(
        F.col("station_id").isNotNull()
    )
    dep = F.col("side") == "start"
    arr = F.col("side") == "end"
    member = F.col("user_type") == "member"
    casual = F.col("user_type") == "casual"
    counts = {
        "departures": dep,
        "departures_member": dep & member,
        "departures_casual": dep & casual,
        "arrivals": arr,
        "arrivals_member": arr & member,
        "arrivals_casual": arr & casual,
    }
    per_name = ends.groupBy("station_id", "station_name").agg(
        F.sum("lat").alias("lat_sum"),
        F.count("lat").alias("lat_n"),
        F.sum("lng").alias("lng_sum"),
        F.count("lng").alias("lng_n"),
        F.count(F.lit(1)).alias("appearance_count"),
        *[F.count_if(cond).alias(name) for name, cond in counts.items()],
    )
    return per_name.groupBy("station_id").agg(
        F.max("station_name").alias("station_name"),
        F.try_divide(F.sum("lat_sum"), F.sum("lat_n")).alias("lat"),
        F.try_divide(F.sum("lng_sum"), F.sum("lng_n")).alias("lng"),
        F.sum("appearance_count").alias("appearance_count"),
        *[F.sum(name).alias(name) for name in counts],
    )


def station_dim(activity: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per resolved station seen in valid trips, with its capacity."""
    capacity = station_capacity(stations)
    return activity.join(capacity, "station_id", "left").select(
        "station_id", "station_name", "lat", "lng", "appearance_count", "capacity"
    )


def station_departures(activity: DataFrame) -> DataFrame:
    """Departures per resolved start station, in total and by rider type."""
    return activity.filter(F.col("departures") > 0).select(
        "station_id", "departures", "departures_member", "departures_casual"
    )


def station_arrivals(activity: DataFrame) -> DataFrame:
    """Arrivals per resolved end station, in total and by rider type."""
    return activity.filter(F.col("arrivals") > 0).select(
        "station_id", "arrivals", "arrivals_member", "arrivals_casual"
    )
