"""Structured Streaming ingest of landed trip rows, and incremental upserts.

``readStream`` watches a landing folder of Parquet drop files. Each micro-batch goes
through ``foreachBatch`` into a :class:`TripStore`, which keeps one current version per
ride however late a row lands (there is no watermark: a revision weeks later still
replaces its ride). The stream's checkpoint records which files each batch consumed, and
every write is keyed by the batch id, so a restart neither loses nor repeats rows.

Derived results (daily trip counts, station flows and swings) are tables of their own. After
each batch they are computed anew for the days that it changed, from the stored trips.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline.operators import flows, ingest, trips
from dockline.schemas import TRIP_RECORDS_SCHEMA
from dockline.streaming.store import DayPages, TripStore

# Drop files read per micro-batch.
FILES_PER_BATCH = 20

DAILY_COUNTS_DDL = "trip_date date, trip_count bigint"
STATION_FLOW_DDL = "station_id string, trip_date date, departures bigint, arrivals bigint, net_flow bigint"
STATION_SWING_DDL = "station_id string, event_date date, day_swing bigint"


def read_landing_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed trip rows as a stream over every Parquet file under ``landing``."""
    return (
        spark.readStream.schema(TRIP_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def start_trip_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    on_days: Callable[[TripStore, set[str], int], None] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting ``landing`` into the trip store under ``out``.

    ``on_days(store, days, batch_id)`` is called once the store has applied a batch,
    with the start days whose trips changed. With ``available_now`` the query drains
    the files present and stops.
    """
    store = TripStore(spark, f"{out}/store")

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = store.apply(batch, batch_id)
        if on_days is not None:
            on_days(store, days, batch_id)

    writer = (
        read_landing_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_trip_records(spark: SparkSession, out: str) -> DataFrame:
    """Typed trips held by the stream's store under ``out``."""
    return TripStore(spark, f"{out}/store").typed()


def stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rides whose current version in the stream's store is invalid."""
    return TripStore(spark, f"{out}/store").quarantine()


# -- results derived by day ------------------------------------------------------


def _near(days: set[str], *offsets: int) -> set[str]:
    """All days that lie one of ``offsets`` days after one of ``days``."""
    return {(date.fromisoformat(day) + timedelta(offset)).isoformat() for day in days for offset in offsets}


def daily_trip_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current typed-trip count per start date."""
    return DayPages(spark, f"{out}/daily_trips", DAILY_COUNTS_DDL).read().orderBy("trip_date")


def station_daily_flow(spark: SparkSession, out: str) -> DataFrame:
    """Current departures, arrivals and net flow per station and start date."""
    return DayPages(spark, f"{out}/station_daily_flow", STATION_FLOW_DDL).read()


def station_daily_swing(spark: SparkSession, out: str) -> DataFrame:
    """Current range of the running dock balance per station and day."""
    return DayPages(spark, f"{out}/station_daily_swing", STATION_SWING_DDL).read()


def start_daily_count_stream(spark: SparkSession, landing: str, out: str, **kw) -> StreamingQuery:
    """Stream that keeps daily typed-trip counts current under ``out``."""
    table = DayPages(spark, f"{out}/daily_trips", DAILY_COUNTS_DDL)

    def count(store: TripStore, days: set[str], batch: int) -> None:
        counts = ingest.daily_trips(store.trips.read(batch, days))
        table.replace(counts.withColumn("day", F.col("trip_date").cast("string")), days, batch)

    return start_trip_stream(spark, landing, out, count, **kw)


def start_station_flow_stream(spark: SparkSession, landing: str, out: str, mapping: DataFrame, **kw) -> StreamingQuery:
    """Stream that keeps station daily flows current; ``mapping`` is static."""
    table = DayPages(spark, f"{out}/station_daily_flow", STATION_FLOW_DDL)

    def book(store: TripStore, days: set[str], batch: int) -> None:
        flow = flows.station_daily_net_flow(trips.enriched_trips(store.trips.read(batch, days), mapping))
        table.replace(flow.withColumn("day", F.col("trip_date").cast("string")), days, batch)

    return start_trip_stream(spark, landing, out, book, **kw)


def start_station_swing_stream(spark: SparkSession, landing: str, out: str, mapping: DataFrame, **kw) -> StreamingQuery:
    """Stream that keeps station daily swings current; ``mapping`` is static.

    Valid trips last less than two hours, so a trip has events on its start day and the next one.
    """
    table = DayPages(spark, f"{out}/station_daily_swing", STATION_SWING_DDL)

    def balance(store: TripStore, days: set[str], batch: int) -> None:
        changed = _near(days, 0, 1)
        swing = flows.station_daily_swing(trips.enriched_trips(store.trips.read(batch, _near(changed, -1, 0)), mapping))
        swing = swing.withColumn("day", F.col("event_date").cast("string")).where(F.col("day").isin(changed))
        table.replace(swing, changed, batch)

    return start_trip_stream(spark, landing, out, balance, **kw)


# -- incremental batch runs ------------------------------------------------------


def upsert_trip_records(spark: SparkSession, raw: DataFrame, table: str, until: str | None = None) -> DataFrame:
    """Merge rows landed after the table's latest landing into the table.

    Takes the rows of ``raw`` that landed later than all merged ones (and at most at
    ``until``, a ``yyyy-MM-dd HH:mm:ss`` wall-clock time, when given). A rerun with
    nothing new changes nothing, and a run after a stop goes on where the last complete
    one ended. Returns the current typed trips.
    """
    store = TripStore(spark, table)
    mark, rows = store.high_water_mark(), raw
    if mark is not None:
        # A literal reaches the Parquet scan (row-group skipping, partition pruning).
        rows = rows.filter(F.col("landed_at") > F.lit(mark.isoformat(" ")).cast("timestamp_ntz"))
    if until is not None:
        rows = rows.filter(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz"))
    if not rows.isEmpty():
        store.apply(rows, store.trips.last_epoch() + 1)
    return store.typed()
