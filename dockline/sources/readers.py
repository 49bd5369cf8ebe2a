"""Readers for the three raw inputs: trip exports, the station feed and zones.

Every reader applies a fixed schema. Parquet landings are the default; CSV
exports and raw JSON feed documents are read as they arrive from the
operator, with the drop file and its landing time taken from file metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from dockline.schemas import (
    SERVICE_ZONES_SCHEMA,
    STATION_FEED_SCHEMA,
    TRIP_EXPORT_SCHEMA,
    TRIP_RECORDS_SCHEMA,
)


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed trip rows stored as Parquet (export fields, source_file, landed_at)."""
    return spark.read.schema(TRIP_RECORDS_SCHEMA).parquet(path)


def _exports(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    # An empty field is NULL and a quoted empty one is empty text, so NULL needs a mark that no text holds.
    options = {"header": True, "enforceSchema": False, "escape": '"', "multiLine": multi_line, "nullValue": "\x01", "mode": "FAILFAST"}
    return spark.read.options(**options)


def read_trip_exports(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Trip export CSV files with a header, every field kept as text.

    Columns bind by header name, in an order of each file's own; empty fields
    become NULL, quoted empty ones empty text, and every row is kept. Files may
    name the drop file and landing time in columns ``source_file`` and
    ``landed_at``; otherwise these are the file's name and its modification
    time, read as a wall-clock time. Quoted fields may hold line breaks; a file
    that has any is read by one task, others are split. Headers and line breaks
    are looked for first, over all files together.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(paths)
    lines = lines.withColumn("value", F.regexp_replace("value", "\r$", "")).where("trim(value) <> ''")
    # Metadata gives the path as a URL, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = lines.select("value", path.alias("path"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("number")).alias("place"))
    # A field that goes on in the next line leaves an odd number of quotes in its first one.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | F.col("value").contains("\r")
    files = lines.groupBy("path").agg(F.max(broken).alias("broken"))
    # Files that share their header line share their columns.
    first = lines.where(F.col("value").contains(TRIP_EXPORT_SCHEMA.fieldNames()[0])).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    alike = files.join(first, "path", "left").groupBy("header", "broken").agg(F.collect_list("path").alias("paths"))
    orders: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for same in alike.toLocalIterator():
        header = tuple(_exports(spark).csv(same["paths"][0]).columns)
        orders.setdefault((header, same["broken"]), []).extend(same["paths"])
    landed = {"source_file": "_metadata.file_name", "landed_at": "_metadata.file_modification_time"}
    rows = spark.createDataFrame([], TRIP_RECORDS_SCHEMA)
    for (header, broken), same in orders.items():
        if header:
            origin = {name: F.col(name if name in header else given) for name, given in landed.items()}
            rows = rows.unionByName(
                _exports(spark, multi_line=broken).csv(same).select(
                    *TRIP_EXPORT_SCHEMA.fieldNames(),
                    origin["source_file"].alias("source_file"),
                    origin["landed_at"].cast("timestamp_ntz").alias("landed_at"),
                )
            )
    return rows


def read_station_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed station-information documents stored as Parquet rows."""
    return spark.read.schema(STATION_FEED_SCHEMA).parquet(path)


def read_feed_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw station-information JSON files, one document per file.

    Returns the landed-feed layout: ``snapshot_id`` is a hash of the file
    path, ``fetched_at`` the file's modification time and ``body`` the text.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    docs = spark.read.option("wholetext", True).text(paths)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_service_zones(spark: SparkSession, path: str) -> DataFrame:
    """Service-zone boundaries: zone_name and a GeoJSON geometry string."""
    return spark.read.schema(SERVICE_ZONES_SCHEMA).parquet(path)
