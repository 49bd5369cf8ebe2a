"""Analyses over the built tables: rankings, imbalance, zones, riders.

Rankings use ``orderBy(...).limit(n)``, which keeps a top-n per partition and
merges them, so no task ever holds all rows; the rank is numbered over the
n rows that survive. Whole-population statistics use exact aggregates with
map-side combining. Every analysis reads station-sized marts or reduces the
trips with a grouped aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import stack_endpoints
from dockline.operators.trips import valid_duration

# Default size of every top-n report.
TOP_N = 10
# Default threshold, in percent of capacity per day, for chronic imbalance.
CHRONIC_PCT = 10.0


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_stations(demand: DataFrame, n: int = TOP_N) -> DataFrame:
    """The busiest stations by departures, arrivals and total activity."""
    frames = []
    for metric in ("departures", "arrivals", "total_station_activity"):
        ranked = top_n(
            demand.select("station_id", "station_name", F.col(metric).alias("value")),
            [F.desc("value"), F.asc("station_id")],
            n,
        )
        frames.append(ranked.select(F.lit(metric).alias("metric"), "rank", "station_id", "station_name", "value"))
    return reduce(DataFrame.unionByName, frames)


def top_routes(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The busiest directed routes, ties by start then end id."""
    ranked = top_n(
        routes,
        [F.desc("trip_count"), F.asc("start_station_id"), F.asc("end_station_id")],
        n,
    )
    return ranked.select(
        "rank",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        "trip_count",
        "avg_duration_minutes",
    )


def imbalance_leaders(demand: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top fillers and top drainers by average daily net flow per dock."""
    rated = demand.filter(F.col("avg_daily_net_flow_pct").isNotNull()).select(
        "station_id", "station_name", "capacity", "avg_daily_net_flow", "avg_daily_net_flow_pct"
    )
    pct = F.col("avg_daily_net_flow_pct")
    fillers = top_n(rated, [pct.desc(), F.asc("station_id")], n).withColumn("side", F.lit("filler"))
    drainers = top_n(rated, [pct.asc(), F.asc("station_id")], n).withColumn("side", F.lit("drainer"))
    return fillers.unionByName(drainers).select(
        "side", "rank", "station_id", "station_name", "capacity", "avg_daily_net_flow", "avg_daily_net_flow_pct"
    )


def imbalance_distribution(demand: DataFrame) -> DataFrame:
    """Count, mean, median, sample s.d., p5 and p95 of the daily net flow %."""
    v = F.col("avg_daily_net_flow_pct")
    rated = demand.filter(v.isNotNull())
    return rated.agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg(v).alias("mean_pct"),
        F.percentile(v, 0.5).alias("median_pct"),
        F.stddev_samp(v).alias("stddev_pct"),
        F.percentile(v, 0.05).alias("p5_pct"),
        F.percentile(v, 0.95).alias("p95_pct"),
    )


def chronic_imbalance(demand: DataFrame, pct: float = CHRONIC_PCT) -> DataFrame:
    """Stations filling or draining at least ``pct`` % of capacity per day."""
    v = F.col("avg_daily_net_flow_pct")
    return demand.filter(F.abs(v) >= F.lit(pct)).select(
        "station_id",
        "station_name",
        "capacity",
        "avg_daily_net_flow_pct",
        F.when(v > 0, "fill").when(v < 0, "drain").alias("direction"),
    )


def peak_day_watchlist(demand: DataFrame) -> DataFrame:
    """Stations where one day's net gain or loss exceeded the dock count."""
    peak_abs = F.greatest(F.col("peak_daily_accumulation"), -F.col("peak_daily_drain"))
    known = (
        F.col("capacity").isNotNull()
        & F.col("peak_daily_accumulation").isNotNull()
        & F.col("peak_daily_drain").isNotNull()
    )
    return (
        demand.filter(known)
        .withColumn("peak_abs", peak_abs)
        .filter(F.col("peak_abs") > F.col("capacity"))
        .select("station_id", "station_name", "capacity", "peak_daily_accumulation", "peak_daily_drain", "peak_abs")
    )


def peak_day_outliers(daily_flow: DataFrame, dim: DataFrame) -> DataFrame:
    """Each station's highest-accumulation day against its runner-up day.

    The window holds one station's active days, a group bounded by the
    length of the period rather than by the trip volume.
    """
    by_station = Window.partitionBy("station_id").orderBy(F.desc("net_flow"), F.asc("trip_date"))
    ranked = daily_flow.withColumn("pos", F.row_number().over(by_station)).filter(F.col("pos") <= 2)
    top2 = ranked.groupBy("station_id").agg(
        F.max(F.when(F.col("pos") == 1, F.col("trip_date"))).alias("peak_date"),
        F.max(F.when(F.col("pos") == 1, F.col("net_flow"))).alias("peak_net_flow"),
        F.max(F.when(F.col("pos") == 2, F.col("net_flow"))).alias("runner_up_net_flow"),
    )
    capacity = dim.select("station_id", "capacity")
    return top2.join(capacity, "station_id", "left").select(
        "station_id",
        "capacity",
        "peak_date",
        "peak_net_flow",
        "runner_up_net_flow",
        F.try_divide(
            F.col("peak_net_flow").cast("double"), F.nullif(F.col("runner_up_net_flow"), F.lit(0)).cast("double")
        ).alias("peak_to_runner_up"),
    )


def persistent_strain(chronic: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stations both chronically imbalanced and on the peak-day watch list."""
    return chronic.join(
        watchlist.select("station_id", "peak_daily_accumulation", "peak_daily_drain"), "station_id", "inner"
    ).select(
        "station_id",
        "station_name",
        "capacity",
        "avg_daily_net_flow_pct",
        "direction",
        "peak_daily_accumulation",
        "peak_daily_drain",
    )


def capacity_strain(demand: DataFrame, watchlist: DataFrame, n: int = TOP_N) -> DataFrame:
    """Stations with the most daily activity per dock, with the peak-day flag."""
    rated = demand.filter(F.col("avg_daily_activity_per_dock").isNotNull())
    ranked = top_n(rated, [F.desc("avg_daily_activity_per_dock"), F.asc("station_id")], n)
    flagged = watchlist.select("station_id", F.lit(True).alias("on_peak_day_watchlist"))
    return ranked.join(flagged, "station_id", "left").select(
        "rank",
        "station_id",
        "station_name",
        "capacity",
        "total_station_activity",
        "avg_daily_station_activity",
        "avg_daily_activity_per_dock",
        F.coalesce(F.col("on_peak_day_watchlist"), F.lit(False)).alias("on_peak_day_watchlist"),
    )


def station_hourly_demand(facts: DataFrame) -> DataFrame:
    """Departures per (station, weekday, hour of the start time)."""
    return (
        facts.filter(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), "day_of_week", "trip_hour")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def zone_lookup(station_zone: DataFrame, prefix: str = "") -> DataFrame:
    """A broadcastable station-to-zone lookup with optionally renamed columns."""
    return (
        station_zone.select(
            F.col("station_id").alias(f"{prefix}station_id"), F.col("borough").alias(f"{prefix}borough")
        )
    )


def zone_hourly_demand(facts: DataFrame, station_zone: DataFrame) -> DataFrame:
    """Departures per (zone of the start station, weekday, hour)."""
    started = facts.filter(F.col("start_station_id").isNotNull())
    zoned = started.join(zone_lookup(station_zone, "start_"), "start_station_id", "left")
    return zoned.groupBy(F.col("start_borough").alias("borough"), "day_of_week", "trip_hour").agg(
        F.count(F.lit(1)).alias("departures")
    )


def zone_demand(demand: DataFrame) -> DataFrame:
    """Stations, departures, arrivals and net flow per zone (NULL its own group)."""
    return demand.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("net_flow").alias("net_flow"),
    )


def rider_type_summary(facts: DataFrame) -> DataFrame:
    """Volume, share, duration and weekend use per rider type.

    The median is Spark's exact ``percentile``; durations are whole seconds
    below two hours, so its per-group buffer holds at most 7,200 values.
    """
    d = F.col("trip_duration_minutes")
    per_type = facts.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(d).alias("avg_duration_minutes"),
        F.percentile(d, 0.5).alias("median_duration_minutes"),
        F.count_if(F.col("is_weekend")).alias("weekend_trips"),
        F.count_if(~F.col("is_weekend")).alias("weekday_trips"),
    )
    total = facts.agg(F.count(F.lit(1))).scalar()
    return per_type.select(
        "user_type",
        "trip_count",
        (F.col("trip_count") / total).cast("double").alias("share"),
        "avg_duration_minutes",
        "median_duration_minutes",
        "weekend_trips",
        "weekday_trips",
        F.try_divide(F.col("weekend_trips").cast("double"), F.nullif(F.col("weekday_trips"), F.lit(0))).alias(
            "weekend_to_weekday_ratio"
        ),
    )


def casual_heavy_stations(demand: DataFrame, n: int = TOP_N) -> DataFrame:
    """Stations where casual riders make the largest share of activity."""
    active = demand.filter(F.col("total_station_activity") > 0).select(
        "station_id",
        "station_name",
        "total_station_activity",
        (F.col("departures_casual") + F.col("arrivals_casual")).alias("casual_activity"),
    )
    shared = active.withColumn(
        "casual_share", (F.col("casual_activity") / F.col("total_station_activity")).cast("double")
    )
    ranked = top_n(shared, [F.desc("casual_share"), F.asc("station_id")], n)
    return ranked.select("rank", "station_id", "station_name", "total_station_activity", "casual_activity", "casual_share")


def bike_type_mix(facts: DataFrame) -> DataFrame:
    """Trips and share of each bike type within each rider type."""
    counted = facts.groupBy("user_type", "rideable_type").agg(F.count(F.lit(1)).alias("trip_count"))
    within = Window.partitionBy("user_type")
    return counted.withColumn(
        "share", (F.col("trip_count") / F.sum("trip_count").over(within)).cast("double")
    )


def id_resolution_summary(mapping: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw, remapped and canonical id counts and feed match rates."""
    listed = (
        stations.filter(F.col("station_id").isNotNull()).select("station_id").distinct()
        .withColumn("listed", F.lit(True))
    )

    def rate(ids: DataFrame) -> DataFrame:
        flagged = ids.distinct().join(listed, "station_id", "left")
        return flagged.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("listed").isNotNull()).alias("matched")
        )

    raw = rate(mapping.select("station_id"))
    canonical = rate(mapping.select(F.col("canonical_station_id").alias("station_id")))
    remapped = mapping.filter(F.col("canonical_station_id") != F.col("station_id")).agg(
        F.count_distinct("station_id")
    )
    canonical_n = canonical.select("n").scalar()
    canonical_matched = canonical.select("matched").scalar()
    return raw.select(
        F.col("n").alias("raw_ids"),
        remapped.scalar().alias("remapped_ids"),
        canonical_n.alias("canonical_ids"),
        F.try_divide(F.col("matched").cast("double"), F.col("n")).alias("match_rate_before"),
        F.try_divide(canonical_matched.cast("double"), canonical_n).alias("match_rate_after"),
    )


def id_resolution_impact(typed: DataFrame, mapping: DataFrame, demand: DataFrame) -> DataFrame:
    """Each merged raw id's own net flow beside its merged station's net flow.

    Raw net flows are computed per raw id over valid trips with one grouped
    aggregate over stacked endpoints, then restricted to the merged ids.
    """
    merged = mapping.filter(F.col("canonical_station_id") != F.col("station_id")).select(
        "station_id", "canonical_station_id"
    )
    targets = merged.select(F.col("canonical_station_id").alias("station_id"), "canonical_station_id")
    pairs = merged.unionByName(targets).distinct()
    ends = stack_endpoints(
        typed.filter(valid_duration()),
        {"station_id": (F.col("start_station_id"), F.col("end_station_id"))},
    ).filter(F.col("station_id").isNotNull())
    raw_flow = ends.groupBy("station_id").agg(
        (F.count_if(F.col("side") == "end") - F.count_if(F.col("side") == "start")).alias("raw_net_flow")
    )
    merged_flow = demand.select(
        F.col("station_id").alias("canonical_station_id"), F.col("net_flow").alias("merged_net_flow")
    )
    out = pairs.join(raw_flow, "station_id", "left").join(merged_flow, "canonical_station_id", "left")
    return out.select(
        "station_id",
        "canonical_station_id",
        F.coalesce(F.col("raw_net_flow"), F.lit(0)).cast("bigint").alias("raw_net_flow"),
        "merged_net_flow",
    )


def network_reconciliation(
    raw: DataFrame, typed: DataFrame, quarantine: DataFrame, facts: DataFrame, demand: DataFrame
) -> DataFrame:
    """One row reconciling raw rows, typed and valid trips and network flows."""
    totals = demand.agg(
        F.sum("departures").alias("total_departures"),
        F.sum("arrivals").alias("total_arrivals"),
        F.sum("net_flow").alias("net_flow_sum"),
    )
    def count(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    return totals.select(
        count(raw).alias("raw_rows"),
        count(typed).alias("typed_trips"),
        count(quarantine).alias("quarantined"),
        count(facts).alias("valid_trips"),
        F.col("total_departures").cast("bigint").alias("total_departures"),
        F.col("total_arrivals").cast("bigint").alias("total_arrivals"),
        F.col("net_flow_sum").cast("bigint").alias("net_flow_sum"),
    )


def route_pair_asymmetry(routes: DataFrame) -> DataFrame:
    """Trips each way between two stations and the one-way surplus."""
    a = F.least("start_station_id", "end_station_id")
    b = F.greatest("start_station_id", "end_station_id")
    paired = routes.filter(F.col("start_station_id") != F.col("end_station_id")).select(
        a.alias("station_a"), b.alias("station_b"), "start_station_id", "trip_count"
    )
    out = paired.groupBy("station_a", "station_b").agg(
        F.sum(F.when(F.col("start_station_id") == F.col("station_a"), F.col("trip_count")).otherwise(0)).alias("a_to_b"),
        F.sum(F.when(F.col("start_station_id") == F.col("station_b"), F.col("trip_count")).otherwise(0)).alias("b_to_a"),
    )
    return out.withColumn("net_a_to_b", F.col("a_to_b") - F.col("b_to_a"))


def zone_flow_matrix(facts: DataFrame, station_zone: DataFrame) -> DataFrame:
    """Trips and mean duration from each origin zone to each destination zone."""
    zoned = facts.join(zone_lookup(station_zone, "start_"), "start_station_id", "left").join(
        zone_lookup(station_zone, "end_"), "end_station_id", "left"
    )
    return zoned.groupBy("start_borough", "end_borough").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("trip_duration_minutes").alias("avg_duration_minutes")
    )


def area_trip_volume(enriched: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trip starts per map cell of 1/cells_per_degree degrees, dockless included."""
    located = enriched.filter(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())

    def cell(c: str) -> Column:
        return F.floor(F.col(c) * F.lit(float(cells_per_degree))).cast("bigint")

    return located.groupBy(cell("start_lat").alias("lat_cell"), cell("start_lng").alias("lng_cell")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("start_station_id").isNull()).alias("dockless_trips"),
    )
