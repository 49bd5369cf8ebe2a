"""Small input tables built row by row for unit tests.

Every station, ride and document here is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockline.schemas import SERVICE_ZONES_SCHEMA, STATION_FEED_SCHEMA, TRIP_RECORDS_SCHEMA

LANDED = datetime(2026, 6, 1, 0, 0, 0)


def trip(
    ride_id,
    started_at,
    ended_at,
    start=None,
    end=None,
    bike="classic_bike",
    rider="member",
    source_file="drop-1.csv",
    landed_at=LANDED,
):
    """One raw trip row; ``start``/``end`` are (id, name, lat, lng) or None."""
    s = start or (None, None, None, None)
    e = end or (None, None, None, None)

    def text(v):
        return None if v is None else str(v)

    return (
        ride_id,
        bike,
        started_at,
        ended_at,
        s[1],
        s[0],
        e[1],
        e[0],
        text(s[2]),
        text(s[3]),
        text(e[2]),
        text(e[3]),
        rider,
        source_file,
        landed_at,
    )


def raw_trips(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_RECORDS_SCHEMA)


def feed_document(stations) -> str:
    """A station-information document body listing the given stations."""
    elements = []
    for st in stations:
        el = {"station_id": f"internal-{st.get('short_name')}", "region_id": "1", "has_kiosk": True}
        el.update(st)
        elements.append(el)
    return json.dumps({"data": {"stations": elements}, "last_updated": 1, "ttl": 5, "version": "2.3"})


def feed(spark: SparkSession, docs) -> DataFrame:
    """Feed rows from (snapshot_id, fetched_at, stations) triples."""
    return spark.createDataFrame(
        [(sid, fetched, feed_document(stations)) for sid, fetched, stations in docs], STATION_FEED_SCHEMA
    )


def zones(spark: SparkSession, shapes) -> DataFrame:
    """Zone rows from (name, geometry dict) pairs."""
    return spark.createDataFrame([(name, json.dumps(geom)) for name, geom in shapes], SERVICE_ZONES_SCHEMA)


def write_inputs(trips_df: DataFrame, feed_df: DataFrame, zones_df: DataFrame, folder: str) -> str:
    """Write the three raw tables as an input folder and return it."""
    trips_df.write.parquet(f"{folder}/trip_records.parquet")
    feed_df.write.parquet(f"{folder}/station_feed.parquet")
    zones_df.write.parquet(f"{folder}/service_zones.parquet")
    return folder
