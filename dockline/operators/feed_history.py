"""Station history across every landed station-information document.

Documents are numbered in fetch order. The numbering window runs over the
document list itself (one row per weekly fetch), never over stations. Per
station, versions are runs of consecutive documents with the same name and
capacity; a window per station spans only that station's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.operators.stations import feed_elements


def ordered_documents(feed: DataFrame) -> DataFrame:
    """Each document's position in (fetched_at, snapshot_id) order, from 1."""
    docs = feed.select("snapshot_id", "fetched_at")
    return docs.withColumn("doc_seq", F.row_number().over(Window.orderBy("fetched_at", "snapshot_id")))


def station_states(feed: DataFrame) -> DataFrame:
    """Per (document, listed id): the id's name and capacity in that document.

    Capacity is the largest non-null capacity listed for the id there (0
    reads as NULL); the name is the greatest name listed for it.
    """
    per_doc = (
        feed_elements(feed)
        .filter(F.col("station_id").isNotNull())
        .groupBy("snapshot_id", "station_id")
        .agg(F.max("station_name").alias("station_name"), F.max("capacity").alias("capacity"))
    )
    return per_doc.join(ordered_documents(feed), "snapshot_id")


def station_capacity_history(feed: DataFrame) -> DataFrame:
    """Versions of each station's (name, capacity) with validity intervals.

    A version is a maximal run of consecutive documents listing the id with
    equal name and capacity (NULL equal to NULL). ``valid_to`` is the fetch
    time of the first later document where the id changed or is absent, NULL
    while the run reaches the last document.
    """
    docs = ordered_documents(feed)
    states = station_states(feed)
    by_station = Window.partitionBy("station_id").orderBy("doc_seq")
    prev_seq = F.lag("doc_seq").over(by_station)
    starts = (
        prev_seq.isNull()
        | (prev_seq != F.col("doc_seq") - 1)
        | ~F.lag("station_name").over(by_station).eqNullSafe(F.col("station_name"))
        | ~F.lag("capacity").over(by_station).eqNullSafe(F.col("capacity"))
    )
    running = by_station.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = states.withColumn("starts", starts.cast("int")).withColumn(
        "run", F.sum("starts").over(running)
    )
    versions = runs.groupBy("station_id", "run").agg(
        F.min("doc_seq").alias("first_seq"),
        F.max("doc_seq").alias("last_seq"),
        F.max("station_name").alias("station_name"),
        F.max("capacity").alias("capacity"),
    )
    opened = docs.select(F.col("doc_seq").alias("first_seq"), F.col("fetched_at").alias("valid_from"))
    closed = docs.select((F.col("doc_seq") - 1).alias("last_seq"), F.col("fetched_at").alias("valid_to"))
    out = versions.join(opened, "first_seq").join(closed, "last_seq", "left")
    return out.select(
        "station_id",
        F.col("valid_from").cast("timestamp").alias("valid_from"),
        F.col("valid_to").cast("timestamp").alias("valid_to"),
        "station_name",
        "capacity",
        F.col("valid_to").isNull().alias("is_current"),
    )


def feed_snapshot_changes(feed: DataFrame) -> DataFrame:
    """Stations added, removed or changed in capacity between consecutive documents."""
    docs = ordered_documents(feed)
    states = station_states(feed)
    now = states.select("doc_seq", "station_id", F.col("capacity").alias("new_capacity"), F.lit(True).alias("listed_now"))
    before = states.select(
        (F.col("doc_seq") + 1).alias("doc_seq"),
        "station_id",
        F.col("capacity").alias("old_capacity"),
        F.lit(True).alias("listed_before"),
    )
    paired = now.join(before, ["doc_seq", "station_id"], "full")
    later = docs.filter(F.col("doc_seq") > 1).select("doc_seq", "snapshot_id")
    paired = paired.join(later, "doc_seq")
    listed_now = F.coalesce(F.col("listed_now"), F.lit(False))
    listed_before = F.coalesce(F.col("listed_before"), F.lit(False))
    change = (
        F.when(listed_now & ~listed_before, "added")
        .when(listed_before & ~listed_now, "removed")
        .when(~F.col("old_capacity").eqNullSafe(F.col("new_capacity")), "capacity_changed")
    )
    return (
        paired.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("snapshot_id", "station_id", "change", "old_capacity", "new_capacity")
    )
