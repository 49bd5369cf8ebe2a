"""Bounded-memory summaries of valid trips: quantiles, distinct routes, heavy routes.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary
whose rank error is at most n / accuracy) and distinct counts use
``approx_count_distinct`` (HyperLogLog++); both combine partial states
map-side, so a group's state stays small however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-route estimate.
DISTINCT_RSD = 0.01
# Share of all station-to-station trips that makes a route a heavy hitter.
HEAVY_SHARE = 0.001


def approx_duration_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of trip duration per rider and bike type."""
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    per_group = facts.groupBy("user_type", "rideable_type").agg(
        F.count(F.lit(1)).alias("n_trips"), q.alias("q")
    )
    return per_group.select(
        "user_type",
        "rideable_type",
        "n_trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def _station_to_station(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())


def approx_daily_distinct_routes(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Trips and estimated distinct directed routes per trip date."""
    route = F.xxhash64("start_station_id", "end_station_id")
    return (
        _station_to_station(facts)
        .groupBy("trip_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(route, rsd).alias("distinct_routes"),
        )
    )


def heavy_hitter_routes(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Routes carrying at least ``share`` of all station-to-station trips.

    Routes are counted with a grouped aggregate that combines map-side, so
    each task ships one partial count per route it saw; the number of routes
    is bounded by the station pairs, not by the trips. The counts are exact,
    which meets any error bound, and the threshold is a scalar subquery.
    """
    trips = _station_to_station(facts)
    total = trips.agg(F.count(F.lit(1))).scalar()
    counted = trips.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("est_trip_count")
    )
    return counted.filter(F.col("est_trip_count") >= F.lit(share) * total)
