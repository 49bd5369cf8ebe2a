"""Fixed schemas of the raw inputs and the column order of the built tables.

Sources are always read with these schemas; nothing is inferred, so a
station id such as ``5329.10`` stays text and never turns into a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The thirteen text fields of a trip export line, in export order.
TRIP_EXPORT_FIELDS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

TRIP_EXPORT_SCHEMA = StructType([StructField(name, StringType()) for name in TRIP_EXPORT_FIELDS])

# Landed trip rows: the export fields plus the drop file and its landing time.
TRIP_RECORDS_SCHEMA = StructType(
    list(TRIP_EXPORT_SCHEMA.fields)
    + [StructField("source_file", StringType()), StructField("landed_at", TimestampNTZType())]
)

STATION_FEED_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

SERVICE_ZONES_SCHEMA = StructType(
    [StructField("zone_name", StringType()), StructField("geometry", StringType())]
)

# The fields of one station element of a station-information document that
# the jobs use; other fields of the element are ignored.
FEED_DOCUMENT_DDL = (
    "struct<data: struct<stations: array<struct<short_name: string, name: string, "
    "lat: double, lon: double, capacity: bigint>>>>"
)

TYPED_TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "user_type",
    "trip_duration_minutes",
    "source_file",
    "landed_at",
)

TYPED_TRIP_DDL = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, "
    "user_type string, trip_duration_minutes double, source_file string, landed_at timestamp"
)

FACT_COLUMNS = (
    "ride_id",
    "start_station_id",
    "end_station_id",
    "user_type",
    "rideable_type",
    "started_at",
    "ended_at",
    "trip_date",
    "trip_hour",
    "day_of_week",
    "is_weekend",
    "is_round_trip",
    "trip_duration_minutes",
    "trip_distance_km",
)

ENRICHED_COLUMNS = FACT_COLUMNS + (
    "start_station_name",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
)
