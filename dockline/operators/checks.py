"""Data checks over the built tables.

Each check is a Spark job that returns the violating rows: an empty result
means the check passes. :func:`check_report` counts the rows of every check
in one union, one row per check, and shows a failing check rather than
raising.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions import BIKE_TYPES, RIDER_TYPES
from dockline.operators.trips import OUT_OF_NETWORK_PREFIXES, has_prefix

# Largest allowed |departures - arrivals| / departures per bike type.
CONSERVATION_TOLERANCES = {"classic_bike": 0.001, "electric_bike": 0.01}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once."""
    counted = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "occurrences",
    )


def check_unique_keys(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Repeated values across (table_name, column_name, table) triples."""
    return _union([check_unique(df, col, name) for name, col, df in tables])


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """NULL counts of the given columns, one row per column with a NULL.

    All columns of a table are counted in a single pass.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    rows = counts.select(F.expr(f"stack({len(columns)}, {stacked})").alias("column_name", "null_rows"))
    return rows.filter(F.col("null_rows") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
    )


def check_not_null_columns(tables: Sequence[tuple[str, Sequence[str], DataFrame]]) -> DataFrame:
    """NULL counts over (table_name, columns, table) triples."""
    return _union([check_not_null(df, cols, name) for name, cols, df in tables])


def check_accepted(df: DataFrame, column: str, accepted: Sequence[str], table_name: str) -> DataFrame:
    """Non-null values outside ``accepted`` (exact comparison), with row counts."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
    )


def check_accepted_values(typed: DataFrame, facts: DataFrame) -> DataFrame:
    """Rider and bike types outside their accepted lists."""
    return _union(
        [
            check_accepted(typed, "user_type", RIDER_TYPES, "typed_trips"),
            check_accepted(typed, "rideable_type", BIKE_TYPES, "typed_trips"),
            check_accepted(facts, "user_type", RIDER_TYPES, "trip_facts"),
        ]
    )


def check_station_relationships(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact station ids with no station dimension row; NULL ids never fail."""
    ends = facts.select(
        "ride_id",
        F.inline(
            F.array(
                F.struct(F.lit("start_station_id").alias("column_name"), F.col("start_station_id").alias("station_id")),
                F.struct(F.lit("end_station_id").alias("column_name"), F.col("end_station_id").alias("station_id")),
            )
        ),
    ).filter(F.col("station_id").isNotNull())
    known = dim.select("station_id")
    return ends.join(known, "station_id", "left_anti").select("ride_id", "column_name", "station_id")


def check_capacity_nulls(demand: DataFrame) -> DataFrame:
    """Demand rows whose capacity ratios disagree with capacity being NULL."""
    cap_null = F.col("capacity").isNull()
    either_set = F.col("activity_per_dock").isNotNull() | F.col("net_flow_per_dock").isNotNull()
    either_null = F.col("activity_per_dock").isNull() | F.col("net_flow_per_dock").isNull()
    return demand.filter((cap_null & either_set) | (~cap_null & either_null)).select(
        "station_id", "capacity", "activity_per_dock", "net_flow_per_dock"
    )


def check_conservation_by_bike_type(
    facts: DataFrame, tolerances: Mapping[str, float] = CONSERVATION_TOLERANCES
) -> DataFrame:
    """Bike types whose network departures and arrivals differ beyond tolerance.

    Only types with both departures and arrivals are tested; a type without a
    listed tolerance always passes.
    """
    per_type = facts.groupBy("rideable_type").agg(
        F.count("start_station_id").alias("departures"), F.count("end_station_id").alias("arrivals")
    )
    tol: Column = F.lit(None).cast("double")
    for bike, limit in tolerances.items():
        tol = F.when(F.col("rideable_type") == bike, F.lit(limit)).otherwise(tol)
    gap = F.abs(F.col("departures") - F.col("arrivals")) / F.col("departures")
    return (
        per_type.filter((F.col("departures") > 0) & (F.col("arrivals") > 0))
        .withColumn("gap", gap.cast("double"))
        .filter(tol.isNotNull() & (F.col("gap") > tol))
        .select("rideable_type", "departures", "arrivals", "gap")
    )


def check_duration_bounds(facts: DataFrame, min_minutes: float = 1.0, max_minutes: float = 120.0) -> DataFrame:
    """Facts with a duration outside ``[min_minutes, max_minutes)``."""
    d = F.col("trip_duration_minutes")
    return facts.filter((d < min_minutes) | (d >= max_minutes)).select("ride_id", "trip_duration_minutes")


def check_net_flow_identity(demand: DataFrame) -> DataFrame:
    """Demand rows whose net flow is not arrivals minus departures."""
    same = F.col("net_flow").eqNullSafe(F.col("arrivals") - F.col("departures"))
    return demand.filter(~same).select("station_id", "departures", "arrivals", "net_flow")


def check_out_of_network_ids(facts: DataFrame, prefixes: tuple[str, ...] = OUT_OF_NETWORK_PREFIXES) -> DataFrame:
    """Facts that still carry a neighbouring-network station id."""
    hit = has_prefix(F.col("start_station_id"), prefixes) | has_prefix(F.col("end_station_id"), prefixes)
    return facts.filter(hit).select("ride_id", "start_station_id", "end_station_id")


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once; NULL keys group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(*keys, "rows")
    )


def check_daily_flow_grain(daily_flow: DataFrame) -> DataFrame:
    """Repeated (station_id, trip_date) keys of the daily net flow table."""
    return check_grain(daily_flow, ["station_id", "trip_date"])


def check_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: its name, violating row count and pass flag."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), "failures"
        )
        for name, df in checks.items()
    ]
    return _union(rows).withColumn("passed", F.col("failures") == 0)
