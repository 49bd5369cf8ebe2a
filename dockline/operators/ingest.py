"""Trip ingest: pick each ride's current version, validate it and type it.

A ride may be exported more than once: a drop file can land twice (exact
repeats) and a ride can be exported again later with a revised end time.
The current version is the row with the latest ``landed_at``, ties going to
the greatest ``source_file``. Most rides have a single row, which is their
current version and stays where it was read. The others are found by a hash of
their id, so that eight bytes a row move instead of whole rows. Their current
version is one grouped ``max`` over a struct whose leading fields are those two
keys. That aggregate sorts its rows, so they first move to the task of their
ride; rides with very many rows are combined where they are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import (
    BIKE_TYPES,
    RIDER_TYPES,
    category_is_valid,
    coordinate_is_valid,
    parse_local_timestamp,
    timestamp_is_valid,
)
from dockline.schemas import TYPED_TRIP_COLUMNS
from dockline.sources.sinks import cut_lineage

COORDINATE_FIELDS = ("start_lat", "start_lng", "end_lat", "end_lng")

# Validation rules in the order they are reported; the first failing rule
# names the quarantine reason.
REASONS = ("member_casual", "rideable_type", "timestamp", "coordinate")

# Rides with more rows than this are combined before they are moved.
MANY_ROWS = 10_000
# Up to so many rides with several rows are sent to every task, some 50 MB. Beyond, all rows move.
MANY_RIDES = 1_000_000

CHECKED_TRIP_DDL = (
    "ride_id string, landed_at timestamp_ntz, source_file string, reason string, rideable_type string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, user_type string"
)

# Duration classes of typed trips, in report order.
DURATION_BUCKETS = ("null", "negative", "under_1_min", "valid", "2h_or_longer")


def current_versions(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per ride_id (or per ``keys``): its latest landed row (ties to the greatest file)."""
    keys = keys or ("ride_id",)
    rest = [c for c in rows.columns if c not in (*keys, "landed_at", "source_file")]
    latest = F.max(F.struct("landed_at", "source_file", *rest)).alias("v")
    rows = rows.withColumn("ride", F.xxhash64(*keys))
    repeated = cut_lineage(rows.groupBy("ride").count().where(F.col("count") > 1))
    rides, most = repeated.agg(F.count("*"), F.max("count")).first()
    single = None
    if rides <= MANY_RIDES:
        single = rows.join(F.broadcast(repeated), "ride", "left_anti").select(*keys, "landed_at", "source_file", *rest)
        rows = rows.join(F.broadcast(repeated), "ride", "left_semi")
    combined = None
    if (most or 0) > MANY_ROWS:
        # At most one ride in MANY_ROWS rows, so the list is small enough to broadcast.
        often = F.broadcast(repeated.where(F.col("count") > MANY_ROWS))
        combined = rows.join(often, "ride", "left_semi")
        rows = rows.join(often, "ride", "left_anti")
    newest = [part.groupBy(*keys).agg(latest).select(*keys, "v.*") for part in (rows.repartition(keys[0]), combined) if part is not None]
    return reduce(DataFrame.unionByName, newest if single is None else [single, *newest])


def rejection_reason() -> F.Column:
    """The first failing validation rule of a raw row, NULL when it is valid."""
    coords_ok = F.lit(True)
    for name in COORDINATE_FIELDS:
        coords_ok = coords_ok & coordinate_is_valid(F.col(name))
    return (
        F.when(~category_is_valid(F.col("member_casual"), RIDER_TYPES), F.lit(REASONS[0]))
        .when(~category_is_valid(F.col("rideable_type"), BIKE_TYPES), F.lit(REASONS[1]))
        .when(
            ~(timestamp_is_valid(F.col("started_at")) & timestamp_is_valid(F.col("ended_at"))),
            F.lit(REASONS[2]),
        )
        .when(~coords_ok, F.lit(REASONS[3]))
    )


def checked_trips(raw: DataFrame) -> DataFrame:
    """Every landed row with its ``reason`` (NULL for valid rows) and typed fields.

    Times become wall-clock ``timestamp_ntz`` values and coordinates doubles, NULL where
    they do not parse; ``member_casual`` is renamed ``user_type``. Typed rows are about half as wide as
    the exported text, so that is done before versions are compared.
    """
    return raw.select(
        "ride_id",
        "landed_at",
        "source_file",
        rejection_reason().alias("reason"),
        "rideable_type",
        *[parse_local_timestamp(F.col(c)).alias(c) for c in ("started_at", "ended_at")],
        *[f"{side}_station_{field}" for side in ("start", "end") for field in ("name", "id")],
        *[F.col(c).try_cast("double").alias(c) for c in COORDINATE_FIELDS],
        F.col("member_casual").alias("user_type"),
    )


def with_duration(checked: DataFrame) -> DataFrame:
    """Checked rows with ``trip_duration_minutes``: whole seconds from start to end, truncated toward zero, over 60 (may be negative)."""
    # The difference of two wall-clock times, whatever the session's time zone.
    seconds = (F.col("ended_at") - F.col("started_at")).cast("interval second").cast("bigint")
    return checked.withColumns({"trip_duration_minutes": (seconds / F.lit(60.0)).cast("double"), "landed_at": F.col("landed_at").cast("timestamp")})


def type_trips(checked: DataFrame) -> DataFrame:
    """Typed trips from valid current versions."""
    return with_duration(checked.filter(F.col("reason").isNull())).select(*TYPED_TRIP_COLUMNS)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rides whose current version is invalid, with the first failing rule."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "ride_id", "reason", "source_file", F.col("landed_at").cast("timestamp").alias("landed_at")
    )


def typed_trips(raw: DataFrame) -> DataFrame:
    """Typed trips straight from raw rows (current version, valid, typed)."""
    return type_trips(current_versions(checked_trips(raw)))


def invalid_trip_rows(raw: DataFrame) -> DataFrame:
    """Quarantine of the trip ingest straight from raw rows."""
    return quarantine_rows(current_versions(checked_trips(raw)))


def rides_touching_month(raw: DataFrame, month: str) -> DataFrame:
    """All landed rows of the rides with at least one row starting in ``month``.

    A ride's current version is one of its rows, and a valid start time is
    text beginning ``yyyy-MM``, so these rows decide every ride whose current
    version starts in the month.
    """
    touching = raw.filter(F.substring("started_at", 1, 7) == F.lit(month)).select("ride_id")
    return raw.join(touching.distinct(), "ride_id", "left_semi")


def start_month() -> F.Column:
    """Partition value of a typed trip: its start month as ``yyyy-MM``."""
    return F.date_format(F.col("started_at"), "yyyy-MM")


def daily_trips(typed: DataFrame) -> DataFrame:
    """Typed trips per start date, before any cleaning, in date order."""
    return (
        typed.groupBy(F.to_date("started_at").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("trip_date")
    )


def duration_profile(typed: DataFrame) -> DataFrame:
    """Typed trips per duration class, all five classes always present."""
    d = F.col("trip_duration_minutes")
    bucket = (
        F.when(d.isNull(), "null")
        .when(d < 0, "negative")
        .when(d < 1, "under_1_min")
        .when(d < 120, "valid")
        .otherwise("2h_or_longer")
    )
    counts = typed.agg(
        *[F.count_if(bucket == F.lit(b)).alias(b) for b in DURATION_BUCKETS],
        F.count(F.lit(1)).alias("n"),
    )
    stacked = ", ".join(f"'{b}', `{b}`" for b in DURATION_BUCKETS)
    return counts.select(
        F.expr(f"stack({len(DURATION_BUCKETS)}, {stacked})").alias("bucket", "trip_count"), "n"
    ).select(
        "bucket",
        F.col("trip_count").cast("bigint").alias("trip_count"),
        F.try_divide(F.col("trip_count").cast("double"), F.col("n")).alias("share"),
    )


def endpoint_profile(typed: DataFrame, excluded_prefixes: tuple[str, ...] = ("JC", "HB")) -> DataFrame:
    """One row counting trips with missing or out-of-network endpoints."""
    def outside(c: str) -> F.Column:
        hit = F.lit(False)
        for p in excluded_prefixes:
            hit = hit | F.col(c).startswith(p)
        return F.coalesce(hit, F.lit(False))

    counts = typed.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("start_station_id").isNull()).alias("missing_start"),
        F.count_if(F.col("end_station_id").isNull()).alias("missing_end"),
        F.count_if(F.col("start_station_id").isNull() | F.col("end_station_id").isNull()).alias("missing_either"),
        F.count_if(outside("start_station_id")).alias("out_of_network_start"),
        F.count_if(outside("end_station_id")).alias("out_of_network_end"),
    )
    ids = (
        typed.select(F.explode(F.array("start_station_id", "end_station_id")).alias("sid"))
        .filter(outside("sid"))
        .agg(F.count_distinct("sid").alias("out_of_network_ids"))
    )
    return counts.select(
        "n_trips",
        "missing_start",
        "missing_end",
        "missing_either",
        "out_of_network_start",
        "out_of_network_end",
        ids.scalar().alias("out_of_network_ids"),
        F.try_divide(F.col("missing_either").cast("double"), F.col("n_trips")).alias("missing_share"),
    )
