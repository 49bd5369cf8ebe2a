"""Readers of the raw inputs and writers of the built tables."""

from dockline.sources.readers import (
    read_feed_documents,
    read_service_zones,
    read_station_feed,
    read_trip_exports,
    read_trip_records,
)
from dockline.sources.sinks import (
    cut_lineage,
    read_table,
    register_views,
    replace_table,
    write_marts,
)

__all__ = [
    "cut_lineage",
    "read_feed_documents",
    "read_service_zones",
    "read_station_feed",
    "read_table",
    "read_trip_exports",
    "read_trip_records",
    "register_views",
    "replace_table",
    "write_marts",
]
