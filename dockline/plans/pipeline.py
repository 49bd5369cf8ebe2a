"""The station-network build as plain composition of operators.

A :class:`StationPipeline` reads the three raw tables of one input folder
and builds every layer lazily, on first use. Layers that several jobs read
(typed trips, the station table, the id mapping, enriched trips and the
station-sized summaries) are written once as Parquet tables and read back,
which cuts the lineage and lets later jobs scan only the columns they need.
Tables live under a folder of the shared checkpoint location named by the
session's ``spark.checkpoint.dir``, so they survive the loss of executors.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import feed_history, flows, ingest, marts, spatial, stations, trips
from dockline.schemas import FACT_COLUMNS, TYPED_TRIP_COLUMNS
from dockline.sources import readers
from dockline.sources.sinks import read_table, replace_table

# Raw input tables expected in an input folder.
TRIP_RECORDS = "trip_records.parquet"
STATION_FEED = "station_feed.parquet"
SERVICE_ZONES = "service_zones.parquet"


def shared_storage(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and tables.

    This is ``spark.checkpoint.dir``. When the session names none, a folder
    under the session's warehouse location (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used and set as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/dockline-checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def _input_key(root: str) -> str:
    if "://" not in root and not root.startswith("file:"):
        root = os.path.abspath(root)
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]


def default_tables_root(spark: SparkSession, root: str) -> str:
    """A new folder for the tables built from input folder ``root``.

    Every build has a folder of its own, so that results of earlier builds stay readable.
    """
    return f"{shared_storage(spark)}/dockline-tables/{_input_key(root)}/{uuid4().hex}"


def current_trips_path(spark: SparkSession, root: str) -> str:
    """The folder of the trips table that upserts of input folder ``root`` keep current, in all sessions."""
    return f"{shared_storage(spark)}/dockline-tables/{_input_key(root)}/current_trips"


def input_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a file of the three input tables is added, replaced or removed."""
    tables = f"{root.rstrip('/')}/{{{TRIP_RECORDS},{STATION_FEED},{SERVICE_ZONES}}}"
    # Only names, sizes and times are asked for, so no file is opened.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return tuple(files.agg(F.count("*"), F.sum(state)).first())


class StationPipeline:
    """All layers of the build over one input folder, built on first use.

    ``trips`` gives the landed trip rows when they are not in the folder's own table.
    """

    def __init__(self, spark: SparkSession, root: str, tables_root: str | None = None, trips: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables_root = tables_root or default_tables_root(spark, root)
        if trips is not None:
            self.raw_trips = trips

    # -- helpers -----------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.tables_root}/{name}"

    def materialize(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as table ``name`` of this build, replacing it, and read it back."""
        replace_table(df, self.table_path(name), partition_by)
        return read_table(self.spark, self.table_path(name))

    # -- raw inputs --------------------------------------------------------

    @cached_property
    def raw_trips(self) -> DataFrame:
        return readers.read_trip_records(self.spark, f"{self.root}/{TRIP_RECORDS}")

    @cached_property
    def feed(self) -> DataFrame:
        return readers.read_station_feed(self.spark, f"{self.root}/{STATION_FEED}")

    @cached_property
    def raw_zones(self) -> DataFrame:
        return readers.read_service_zones(self.spark, f"{self.root}/{SERVICE_ZONES}")

    # -- ingest ------------------------------------------------------------

    @cached_property
    def versions(self) -> DataFrame:
        """Every ride's current version, written once: by whether it was rejected, and by start month."""
        # The duration is stored, so that filters on it reach the scan.
        checked = ingest.with_duration(ingest.current_versions(ingest.checked_trips(self.raw_trips)))
        rejected = F.col("reason").isNotNull().cast("int")
        return self.materialize(
            checked.withColumns({"rejected": rejected, "start_month": ingest.start_month()}), "trip_versions", ("rejected", "start_month")
        )

    @cached_property
    def typed(self) -> DataFrame:
        return self.versions.where("rejected = 0").select(*TYPED_TRIP_COLUMNS)

    def rebuild_trip_month(self, month: str) -> DataFrame:
        """Recompute one start month (``yyyy-MM``) of the typed trips table.

        Current versions are chosen over all landed rows of every ride that has
        any row starting in the month, so a revision that moved a ride's start
        into or out of the month is honoured while other rides are not read
        past the scan; only that month's partition is replaced.
        """
        others = self.typed.filter(ingest.start_month() != month)
        typed = ingest.typed_trips(ingest.rides_touching_month(self.raw_trips, month))
        month_rows = typed.withColumn("start_month", ingest.start_month()).filter(
            F.col("start_month") == month
        )
        # The month gets a new folder; the other months keep their files, and earlier results stay readable.
        rebuilt = self.materialize(month_rows.select(*TYPED_TRIP_COLUMNS), f"typed_trips_{month}_{uuid4().hex}")
        self.__dict__["typed"] = others.unionByName(rebuilt)
        return rebuilt

    @cached_property
    def quarantine(self) -> DataFrame:
        return ingest.quarantine_rows(self.versions.where("rejected = 1"))

    # -- stations and zones ------------------------------------------------

    @cached_property
    def station_table(self) -> DataFrame:
        return self.materialize(stations.station_table(self.feed), "station_table")

    @cached_property
    def zones(self) -> DataFrame:
        return self.materialize(spatial.zone_boundaries(self.raw_zones), "zones")

    @cached_property
    def mapping(self) -> DataFrame:
        mapping = self.materialize(
            stations.station_id_mapping(self.typed, self.station_table), "station_id_mapping"
        )
        repeated = mapping.groupBy("station_id", "station_name").count().filter("count > 1")
        if not repeated.isEmpty():
            raise ValueError("station id mapping repeats an (id, name) pair")
        return mapping

    # -- trips -------------------------------------------------------------

    @cached_property
    def enriched(self) -> DataFrame:
        # Not partitioned: a partitioned write would sort all the rows that a task reads.
        return self.materialize(trips.enriched_trips(self.typed, self.mapping), "enriched_trips")

    @cached_property
    def facts(self) -> DataFrame:
        return self.enriched.select(*FACT_COLUMNS)

    @cached_property
    def n_days(self) -> Column:
        return marts.n_days(self.facts)

    # -- station summaries -------------------------------------------------

    @cached_property
    def activity(self) -> DataFrame:
        return self.materialize(stations.station_activity(self.enriched), "station_activity")

    @cached_property
    def dim(self) -> DataFrame:
        return self.materialize(stations.station_dim(self.activity, self.station_table), "station_dim")

    @cached_property
    def departures(self) -> DataFrame:
        return stations.station_departures(self.activity)

    @cached_property
    def arrivals(self) -> DataFrame:
        return stations.station_arrivals(self.activity)

    @cached_property
    def daily_flow(self) -> DataFrame:
        return self.materialize(flows.station_daily_net_flow(self.facts), "station_daily_net_flow")

    @cached_property
    def swing(self) -> DataFrame:
        return self.materialize(flows.station_daily_swing(self.enriched), "station_daily_swing")

    @cached_property
    def swing_stats(self) -> DataFrame:
        return flows.station_swing_stats(self.swing)

    @cached_property
    def station_zone(self) -> DataFrame:
        return self.materialize(spatial.station_zone(self.enriched, self.zones), "station_zone")

    @cached_property
    def demand_flows(self) -> DataFrame:
        return marts.station_demand_flows(self.dim, self.activity, self.n_days)

    @cached_property
    def demand_ratios(self) -> DataFrame:
        return marts.station_demand_ratios(
            self.dim, self.demand_flows, flows.daily_peaks(self.daily_flow), self.swing_stats
        )

    # -- marts -------------------------------------------------------------

    @cached_property
    def station_demand(self) -> DataFrame:
        demand = marts.station_demand(self.dim, self.station_zone, self.demand_flows, self.demand_ratios)
        return self.materialize(demand, "station_demand")

    @cached_property
    def trip_facts_table(self) -> DataFrame:
        facts = self.facts
        out = self.materialize(
            facts.withColumn("trip_month", trips.trip_month()), "trip_facts", ("trip_month",)
        )
        return out.select(*FACT_COLUMNS)

    @cached_property
    def demand_by_time(self) -> DataFrame:
        return self.materialize(marts.demand_by_time(self.facts), "demand_by_time")

    @cached_property
    def demand_cube(self) -> DataFrame:
        return self.materialize(marts.demand_cube(self.facts, self.station_zone), "demand_cube")

    @cached_property
    def routes(self) -> DataFrame:
        out = self.materialize(marts.routes(self.facts, self.dim), "routes")
        return out.orderBy(F.desc("trip_count"), "start_station_id", "end_station_id")

    @cached_property
    def capacity_history(self) -> DataFrame:
        """Every station's versions over all feed documents, late ones included."""
        return self.materialize(feed_history.station_capacity_history(self.feed), "station_capacity_history")

    @cached_property
    def daily_trips(self) -> DataFrame:
        out = self.materialize(ingest.daily_trips(self.typed), "daily_trips")
        return out.orderBy("trip_date")


_PIPELINES: dict[tuple[str, str], tuple[StationPipeline, tuple]] = {}


def pipeline(spark: SparkSession, root: str) -> StationPipeline:
    """The session's pipeline over the files that input folder ``root`` holds now.

    Layers are built once in a session for as long as the input stays the same.
    """
    key = (spark.sparkContext.applicationId, _input_key(root))
    found, state = _PIPELINES.get(key), input_state(spark, root)
    if found is None or found[0].spark is not spark or found[1] != state:
        found = StationPipeline(spark, root), state
        _PIPELINES[key] = found
    return found[0]


def forget_pipelines() -> None:
    """Drop every remembered pipeline, so the next call rebuilds from raw input."""
    _PIPELINES.clear()
