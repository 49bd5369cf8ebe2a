"""Tables kept current batch by batch: typed trips by ride id, and results derived from them.

A table is stored in pages by day. A batch writes new pages and then a catalogue that
names every day's current pages. Pages are never changed once written: readers
and earlier results are undisturbed, and a batch that is repeated after a failure starts
from the same pages and ends with the same rows. Pages no longer named stay on disk until
the storage's own retention rule removes them.

Derived results have one page for each day, written anew when the day changes. Trips only
gain pages: a batch writes the versions that it brings, and lists those that they replace,
which readers leave out. So a late row costs one row, not its whole day.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import ingest
from dockline.sources.sinks import cut_lineage, replace_table

CATALOGUE_DDL = "pages map<string,array<string>>"
# A trip page holds ride versions, or in REPLACED the page (batch and day) of each version that a later one replaced.
TRIP_PAGE_DDL = f"{ingest.CHECKED_TRIP_DDL}, old_batch string, old_day string"
REJECTED, REPLACED = "rejected", "replaced"
# A day with so many pages is written anew as one.
MANY_PAGES = 50


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Pages:
    """The catalogue of a table under ``root``: which folders hold each day (``yyyy-MM-dd``), batch by batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def last_epoch(self) -> int:
        """Number of the last complete batch, -1 before any."""
        catalogue = read_written(self.spark, f"{self.root}/catalogue", f"{CATALOGUE_DDL}, epoch int")
        last = catalogue.agg(F.max("epoch")).first()[0]
        return -1 if last is None else last

    def catalogue(self, epoch: int) -> dict[str, list[str]]:
        """The folders of each day's pages, as of batch ``epoch``."""
        if epoch < 0:
            return {}
        return self.spark.read.schema(CATALOGUE_DDL).parquet(f"{self.root}/catalogue/epoch={epoch}").first()[0]

    def _complete(self, pages: dict[str, list[str]], epoch: int) -> None:
        catalogue = self.spark.createDataFrame([(pages,)], CATALOGUE_DDL).coalesce(1)
        replace_table(catalogue, f"{self.root}/catalogue/epoch={epoch}")

    def _rows(self, pages: dict[str, list[str]], days: set[str] | None = None) -> DataFrame:
        """What the pages of ``days`` hold, with the ``batch`` and ``day`` of each row's page."""
        paths = [f"{self.root}/pages/{page}" for day, named in sorted(pages.items()) if days is None or day in days for page in named]
        schema = f"{self.schema}, batch string, day string"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/pages").parquet(*paths)

    def _write(self, rows: DataFrame, epoch: int) -> str:
        """Write ``rows``, which have a ``day`` column, to a new folder and return its name."""
        folder = f"batch={epoch}-{uuid4().hex}"  # new for each attempt
        replace_table(rows, f"{self.root}/pages/{folder}", ("day",))
        return folder

    def _written(self, folder: str, *columns: str) -> list:
        """The distinct values of ``columns`` in a folder: days, however many rows there are."""
        schema = f"{self.schema}, day string"
        return self.spark.read.schema(schema).parquet(f"{self.root}/pages/{folder}").select(*columns).distinct().collect()


class DayPages(Pages):
    """A table with one page for each day."""

    def read(self, epoch: int | None = None) -> DataFrame:
        """The rows as of batch ``epoch`` (the last one by default)."""
        return self._rows(self.catalogue(self.last_epoch() if epoch is None else epoch)).drop("batch", "day")

    def replace(self, rows: DataFrame, days: set[str], epoch: int) -> None:
        """Make ``rows``, which have a ``day`` column, the whole content of ``days`` from batch ``epoch`` on."""
        # Rebalancing gives small days one file each and splits large ones over tasks.
        folder = self._write(rows.hint("rebalance", "day"), epoch)
        pages = {day: named for day, named in self.catalogue(epoch - 1).items() if day not in days}
        pages |= {row["day"]: [f"{folder}/day={row['day']}"] for row in self._written(folder, "day")}
        self._complete(pages, epoch)


class TripPages(Pages):
    """Ride versions by start day, those that failed validation under ``REJECTED``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, TRIP_PAGE_DDL)

    def pages(self, epoch: int) -> dict[str, list[str]]:
        """The folders of the days that have typed trips, as of batch ``epoch``."""
        return {day: named for day, named in self.catalogue(epoch).items() if day not in (REJECTED, REPLACED)}

    def _current(self, pages: dict[str, list[str]], days: set[str]) -> DataFrame:
        rows = self._rows(pages, days)
        if REPLACED not in pages:
            return rows
        # Few rides are revised, so Spark sends this list to the trips rather than moving them.
        replaced = self._rows(pages, {REPLACED}).select("ride_id", F.col("old_batch").alias("batch"))
        return rows.join(replaced, ["ride_id", "batch"], "left_anti")

    def versions(self, epoch: int) -> DataFrame:
        """All stored versions as of batch ``epoch``, replaced ones included."""
        pages = self.catalogue(epoch)
        return self._rows(pages, pages.keys() - {REPLACED})

    def read(self, epoch: int | None = None, days: set[str] | None = None) -> DataFrame:
        """Typed trips as of batch ``epoch`` (the last one by default), of all days or only of ``days``."""
        pages = self.catalogue(self.last_epoch() if epoch is None else epoch)
        days = pages.keys() - {REJECTED, REPLACED} if days is None else days
        return ingest.type_trips(self._current(pages, days))

    def rejected(self) -> DataFrame:
        """Current versions that failed validation."""
        return self._current(self.catalogue(self.last_epoch()), {REJECTED})

    def replace(self, moved: DataFrame, epoch: int) -> set[str]:
        """Store the versions ``moved`` as batch ``epoch``, in place of their ``old`` ones; return the start days that changed."""
        replaced = moved.where("old IS NOT NULL").select(
            "ride_id", F.lit(REPLACED).alias("day"), F.col("old.batch").alias("old_batch"), F.col("old.day").alias("old_day")
        )
        folder = self._write(moved.drop("old").unionByName(replaced, allowMissingColumns=True), epoch)
        written = self._written(folder, "day", "old_day")
        filled, left = {row["day"] for row in written}, {row["old_day"] for row in written} - {None}
        pages = self.catalogue(epoch - 1)
        for day in filled:
            pages[day] = [*pages.get(day, []), f"{folder}/day={day}"]
        # Days whose last trip has moved away are no longer named.
        kept = {row["day"] for row in self._current(pages, left - filled).select("day").distinct().collect()}
        pages = {day: named for day, named in pages.items() if day not in left - filled - kept}
        self._complete(pages | self._merged(pages, epoch), epoch)
        return (filled | left) - {REJECTED, REPLACED}

    def _merged(self, pages: dict[str, list[str]], epoch: int) -> dict[str, list[str]]:
        """One new page for each day that has ``MANY_PAGES`` or more."""
        crowded = {day for day, named in pages.items() if len(named) >= MANY_PAGES}
        if not crowded:
            return {}
        rows = self._current(pages, crowded - {REPLACED}).unionByName(self._rows(pages, crowded & {REPLACED}))
        folder = self._write(rows.drop("batch").hint("rebalance", "day"), epoch)
        return {day: [f"{folder}/day={day}"] for day in crowded}


class TripStore:
    """Typed trips and quarantine under ``root``, with one current version for each ride."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.trips = TripPages(spark, f"{self.root}/typed_trips")

    def apply(self, batch: DataFrame, epoch: int) -> set[str]:
        """Merge landed rows as batch ``epoch``, the one after the last; return the start days that changed.

        A row replaces its ride's stored version only if it landed later, ties going to the
        greater file name. A ride whose current version is invalid leaves the typed trips.
        """
        day = F.when(F.col("reason").isNull(), F.date_format("started_at", "yyyy-MM-dd")).otherwise(REJECTED)
        fresh = ingest.current_versions(ingest.checked_trips(batch)).withColumn("day", day)
        # Rides of the batch that are stored already are found by a hash of their id. As a rule they are few.
        stored, ride = self.trips.versions(epoch - 1), F.xxhash64("ride_id").alias("ride")
        again = cut_lineage(stored.select(ride).join(batch.select(ride), "ride", "left_semi").distinct())
        small = F.broadcast if again.count() <= ingest.MANY_RIDES else lambda rows: rows
        old = F.max(F.struct("landed_at", "source_file", "day", "batch")).alias("old")
        known = stored.withColumn("ride", ride).join(small(again), "ride", "left_semi").groupBy("ride_id").agg(old)
        newer = F.struct("landed_at", "source_file") > F.struct("old.landed_at", "old.source_file")
        moved = fresh.join(small(known), "ride_id", "left").where(F.col("old").isNull() | newer)
        return self.trips.replace(moved, epoch)

    def typed(self) -> DataFrame:
        """Typed trips: the current version of every ride, when it is valid."""
        return self.trips.read()

    def quarantine(self) -> DataFrame:
        """Rides whose current version is invalid, with the first failing rule."""
        return ingest.quarantine_rows(self.trips.rejected())

    def high_water_mark(self) -> datetime | None:
        """The latest landing among all rows merged so far."""
        return self.trips.versions(self.trips.last_epoch()).agg(F.max("landed_at")).first()[0]
