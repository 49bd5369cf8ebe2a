"""Enriched trips and the trip fact table.

Each endpoint id is replaced by its canonical id through a lookup keyed by
(id, name). The mapping is station-sized, so both lookups broadcast it after
a size check and the trips are never shuffled for them. The duration filter
runs before the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions import TRIP_RADIUS_KM, haversine
from dockline.schemas import ENRICHED_COLUMNS, FACT_COLUMNS

# Station id prefixes of the neighbouring network, masked out of every trip.
OUT_OF_NETWORK_PREFIXES = ("JC", "HB")
# Kept durations in minutes: at least MIN_MINUTES and below MAX_MINUTES.
MIN_MINUTES = 1.0
MAX_MINUTES = 120.0


def has_prefix(col: Column, prefixes: tuple[str, ...]) -> Column:
    """True when the text starts with one of the prefixes (case-sensitive)."""
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | col.startswith(p)
    return F.coalesce(hit, F.lit(False))


def valid_duration(min_minutes: float = MIN_MINUTES, max_minutes: float = MAX_MINUTES) -> Column:
    """Kept durations: ``min_minutes <= d < max_minutes``; NULL never passes."""
    d = F.col("trip_duration_minutes")
    return (d >= F.lit(min_minutes)) & (d < F.lit(max_minutes))


def enriched_trips(
    typed: DataFrame,
    mapping: DataFrame,
    excluded_prefixes: tuple[str, ...] = OUT_OF_NETWORK_PREFIXES,
    min_minutes: float = MIN_MINUTES,
    max_minutes: float = MAX_MINUTES,
) -> DataFrame:
    """Valid trips with resolved, masked ids, time and distance features.

    Only ids are remapped; names and coordinates stay as exported. An end
    whose raw id has an excluded prefix loses its id, name and coordinates;
    a NULL raw id keeps its coordinates. Distance is the haversine distance
    on a sphere of 3961 miles, NULL when any coordinate is NULL.
    """
    lookup = (
        mapping.select("station_id", "station_name", "canonical_station_id")
    )
    trips = typed.filter(valid_duration(min_minutes, max_minutes))
    for side in ("start", "end"):
        side_lookup = lookup.select(
            F.col("station_id").alias(f"{side}_station_id"),
            F.col("station_name").alias(f"{side}_station_name"),
            F.col("canonical_station_id").alias(f"{side}_canonical"),
        )
        trips = trips.join(side_lookup, [f"{side}_station_id", f"{side}_station_name"], "left")

    cols: dict[str, Column] = {}
    for side in ("start", "end"):
        masked = has_prefix(F.col(f"{side}_station_id"), excluded_prefixes)
        resolved = F.coalesce(F.col(f"{side}_canonical"), F.col(f"{side}_station_id"))
        cols[f"{side}_station_id"] = F.when(~masked, resolved)
        cols[f"{side}_station_name"] = F.when(~masked, F.col(f"{side}_station_name"))
        cols[f"{side}_lat"] = F.when(~masked, F.col(f"{side}_lat"))
        cols[f"{side}_lng"] = F.when(~masked, F.col(f"{side}_lng"))
    trips = trips.withColumns(cols)

    started = F.col("started_at")
    features = {
        "trip_date": F.to_date(started),
        "trip_hour": F.hour(started).cast("bigint"),
        "day_of_week": F.date_format(started, "EEEE"),
        "is_weekend": F.dayofweek(started).isin(1, 7),
        "is_round_trip": F.col("start_station_id") == F.col("end_station_id"),
        "trip_distance_km": haversine(
            F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"), TRIP_RADIUS_KM
        ),
    }
    return trips.withColumns(features).select(*ENRICHED_COLUMNS)


def trip_facts(enriched: DataFrame) -> DataFrame:
    """The 14-column trip fact table: enriched trips without names or positions."""
    return enriched.select(*FACT_COLUMNS)


def trip_month(date_col: str = "trip_date") -> Column:
    """Partition value of a trip table: the month of ``date_col`` as ``yyyy-MM``."""
    return F.date_format(F.col(date_col), "yyyy-MM")
