"""Quality of each landed drop file: repeats, outdated versions, late rows.

A drop file has one version of a ride, so rows with equal ride and file are copies (a file
that landed twice, repeated lines). A grouped count collapses them first, which Spark combines
map-side, so even a copy group holding a large share of all rows costs one
row per task before the shuffle. A window per ride then compares each of its
versions with the current one. Counts are weighted by the number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import parse_local_timestamp

# A row is late when it lands more than this many hours after its trip.
LATE_AFTER_HOURS = 24


def trip_landing_quality(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per source_file: rows, first landing, repeats, outdated and late rows."""
    started = parse_local_timestamp(F.col("started_at"))
    ended = parse_local_timestamp(F.col("ended_at"))
    trip_end = F.when(started.isNotNull() & ended.isNotNull(), F.greatest(started, ended))
    late = F.coalesce(F.col("landed_at") > trip_end + F.make_interval(hours=F.lit(late_after_hours)), F.lit(False))
    versions = raw.select("ride_id", "source_file", "landed_at", late.alias("late")).groupBy("ride_id", "source_file").agg(
        F.count(F.lit(1)).alias("copies"), F.max("landed_at").alias("landed_at"), F.max("late").alias("late")
    )
    version, copies = F.struct("landed_at", "source_file"), F.col("copies")
    flagged = versions.select(
        "source_file",
        "landed_at",
        copies,
        (copies - 1).alias("repeats"),
        F.when(version != F.max(version).over(Window.partitionBy("ride_id")), copies).otherwise(0).alias("outdated"),
        F.when(F.col("late"), copies).otherwise(0).alias("late"),
    )
    return flagged.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.min("landed_at").cast("timestamp").alias("first_landed_at"),
        F.sum("repeats").alias("repeat_rows"),
        F.sum("outdated").alias("outdated_rows"),
        F.sum("late").alias("late_rows"),
    )
