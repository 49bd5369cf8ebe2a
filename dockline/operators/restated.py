"""Monthly station figures as first published, beside what they are now.

A month is published once, from the rows landed by the end of the first day after it.
Later rows add trips, revise them or show that two ids are one station. What was known
at each publication is worked out in one pass over all landed rows: every version of a
ride is current from one publication to another. Versions are summed up by station and
these two months first, so only the sums are repeated for each publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import stack_endpoints
from dockline.operators.ingest import checked_trips, current_versions, with_duration
from dockline.operators.stations import canonical_ids
from dockline.operators.trips import OUT_OF_NETWORK_PREFIXES, has_prefix, valid_duration


def published_versions(raw: DataFrame) -> DataFrame:
    """Valid ride versions with ``known_from`` and ``known_until``: the first month published with them, and without them again.

    Rows without a landing time were never published. Exact repeats of a row change nothing.
    """
    # A month's publication takes rows landed before the second day of the next month.
    landed = F.col("landed_at").cast("timestamp_ntz") - F.expr("interval 1 day")
    rows = checked_trips(raw.where(F.col("landed_at").isNotNull())).withColumn("known_from", F.trunc(landed, "month"))
    later = F.lead("known_from").over(Window.partitionBy("ride_id").orderBy("known_from"))
    versions = current_versions(rows, "ride_id", "known_from").withColumn("known_until", later)
    ends = [f"{side}_{field}" for side in ("start", "end") for field in ("station_id", "station_name", "lat", "lng")]
    return with_duration(versions.where("reason IS NULL")).select(
        F.trunc("started_at", "month").alias("month"), "trip_duration_minutes", *ends, "known_from", "known_until"
    )


def published_points(versions: DataFrame, last: DataFrame) -> DataFrame:
    """``endpoint_points`` as known at each publication (``state``), up to the month in the one row of ``last``."""
    pairs = lambda name: (F.col(f"start_{name}"), F.col(f"end_{name}"))
    both = lambda column: (column, column)
    ends = stack_endpoints(
        versions,
        {name: pairs(name) for name in ("station_id", "station_name", "lat", "lng")}
        | {name: both(F.col(name)) for name in ("known_from", "known_until")},
    ).where("station_id IS NOT NULL AND station_name IS NOT NULL")
    moved = ends.groupBy("station_id", "station_name", "known_from", "known_until").agg(
        F.count("*").alias("n"),
        *[F.count(c).alias(f"n_{c}") for c in ("lat", "lng")],
        *[F.sum(c).alias(f"sum_{c}") for c in ("lat", "lng")],
    )
    # A version counts in every publication from the first that knew it to the last before it was replaced.
    until = F.coalesce(F.add_months("known_until", -1), last.scalar())
    states = moved.withColumn("state", F.explode(F.sequence(F.col("known_from"), until, F.expr("interval 1 month"))))
    means = [(F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).alias(c) for c in ("lat", "lng")]
    return states.groupBy("state", "station_id", "station_name").agg(*means, F.sum("n").alias("n"))


def published_station_flow(versions: DataFrame, stations: DataFrame) -> DataFrame:
    """Per month and station: departures and arrivals as first published."""
    last = versions.agg(F.max("known_from"))
    mapping = canonical_ids(published_points(versions, last), stations, "state")
    known = (F.col("known_from") <= F.col("month")) & (F.col("known_until").isNull() | (F.col("known_until") > F.col("month")))
    fields = {name: (F.col(f"start_{name}"), F.col(f"end_{name}")) for name in ("station_id", "station_name")}
    ends = stack_endpoints(versions.where(known & valid_duration()), fields | {"month": (F.col("month"), F.col("month"))})
    ends = ends.where(F.col("station_id").isNotNull() & ~has_prefix(F.col("station_id"), OUT_OF_NETWORK_PREFIXES))
    # Trips are counted before ids are resolved, so only station-sized rows are joined.
    counts = ends.groupBy("month", "station_id", "station_name").agg(
        F.count_if(F.col("side") == "start").alias("departures"), F.count_if(F.col("side") == "end").alias("arrivals")
    )
    counts = counts.withColumn("state", F.least("month", last.scalar()))
    resolved = F.coalesce("canonical_station_id", "station_id").alias("station_id")
    return (
        counts.join(mapping, ["state", "station_id", "station_name"], "left")
        .groupBy("month", resolved)
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )


def restated_station_months(published: DataFrame, current: DataFrame) -> DataFrame:
    """Both states side by side, for each month and station with activity in either; 0 where one has none."""
    named = lambda frame, state: frame.select("month", "station_id", *[F.col(c).alias(f"{state}_{c}") for c in ("departures", "arrivals")])
    both = named(published, "published").join(named(current, "current"), ["month", "station_id"], "full")
    figures = [f"{state}_{c}" for c in ("departures", "arrivals") for state in ("published", "current")]
    return both.select("month", "station_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in figures])
