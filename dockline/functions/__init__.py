"""Column-level helpers shared by the operators: distances, parsing, endpoints."""

from dockline.functions.endpoints import stack_endpoints, station_endpoints
from dockline.functions.geo import MERGE_RADIUS_M, TRIP_RADIUS_KM, haversine
from dockline.functions.validation import (
    BIKE_TYPES,
    RIDER_TYPES,
    category_is_valid,
    coordinate_is_valid,
    parse_local_timestamp,
    timestamp_is_valid,
)

__all__ = [
    "BIKE_TYPES",
    "MERGE_RADIUS_M",
    "RIDER_TYPES",
    "TRIP_RADIUS_KM",
    "category_is_valid",
    "coordinate_is_valid",
    "haversine",
    "parse_local_timestamp",
    "stack_endpoints",
    "station_endpoints",
    "timestamp_is_valid",
]
