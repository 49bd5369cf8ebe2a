"""Station flows over time: daily, monthly and hourly net flow, and swing.

Net flows are grouped counts over stacked endpoints, combined map-side.

The intraday swing is the range of a station's running dock balance over a
day. A running sum needs ordered events, and a plain window partitioned by
(station, day) would put every event of a hub's day into one task, a group
that grows with the data. The balance is instead composed from summaries
(net change, lowest and highest balance reached, counted from zero at the
start) that combine associatively in time order:

0. per (station, instant), a grouped count: d departures then a arrivals
   (ties order -1 before +1);
1. per (station, day, minute), a window orders the minute's distinct
   instants and adds the net change of the earlier ones;
2. per (station, day), a window over at most 1,440 minutes adds the net
   change of the earlier minutes as each minute's opening balance.

The day's swing is max(opening + high) - min(opening + low); the result is
exact. Events move once, to the task of their station-minute, for levels 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import stack_endpoints


def _booked_endpoints(facts: DataFrame, period) -> DataFrame:
    """Endpoints with a resolved id, both booked on a period of the start."""
    ends = stack_endpoints(
        facts,
        {
            "station_id": (F.col("start_station_id"), F.col("end_station_id")),
            "period": (period, period),
        },
    )
    return ends.filter(F.col("station_id").isNotNull())


def _net_flow(ends: DataFrame, key: str) -> DataFrame:
    flows = ends.groupBy("station_id", "period").agg(
        F.count_if(F.col("side") == "start").alias("departures"),
        F.count_if(F.col("side") == "end").alias("arrivals"),
    )
    return flows.select(
        "station_id",
        F.col("period").alias(key),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
    )


def station_daily_net_flow(facts: DataFrame) -> DataFrame:
    """Per active (station, trip_date): departures, arrivals and net flow.

    Both sides book on the trip's start date, even past midnight.
    """
    return _net_flow(_booked_endpoints(facts, F.col("trip_date")), "trip_date")


def monthly_station_flow(facts: DataFrame) -> DataFrame:
    """Per active (station, month): flows booked on the start date's month."""
    month = F.trunc(F.col("trip_date"), "month")
    return _net_flow(_booked_endpoints(facts, month), "month")


def station_hourly_net_flow(facts: DataFrame, n_days) -> DataFrame:
    """Per (station, hour): departures by start hour, arrivals by end hour.

    ``n_days`` is a column (or number) holding the count of distinct trip
    dates; the per-day average is left unrounded.
    """
    ends = stack_endpoints(
        facts,
        {
            "station_id": (F.col("start_station_id"), F.col("end_station_id")),
            "period": (F.hour("started_at").cast("bigint"), F.hour("ended_at").cast("bigint")),
        },
    ).filter(F.col("station_id").isNotNull())
    flows = _net_flow(ends, "hour")
    return flows.withColumn(
        "avg_daily_net_flow", F.try_divide(F.col("net_flow").cast("double"), n_days)
    )


def balance_events(enriched: DataFrame) -> DataFrame:
    """Dock balance events: -1 at each resolved start, +1 at each resolved end."""
    return stack_endpoints(
        enriched,
        {
            "station_id": (F.col("start_station_id"), F.col("end_station_id")),
            "ts": (F.col("started_at"), F.col("ended_at")),
            "delta": (F.lit(-1), F.lit(1)),
        },
    ).filter(F.col("station_id").isNotNull())


def station_daily_swing(enriched: DataFrame) -> DataFrame:
    """Per (station, event_date): max minus min of the running balance.

    The running balance starts after the first event (the opening zero is not
    a value), so one event gives 0 and three departures give 2. Events at
    equal times order -1 before +1.
    """
    # Events move as few small numbers: the minute since 1970 and the microsecond in it.
    day = F.unix_date(F.to_date("ts")).cast("bigint")
    events = balance_events(enriched).select(
        "station_id",
        (day * 1440 + F.hour("ts") * 60 + F.minute("ts")).alias("minute"),
        (F.expr("extract(SECOND FROM ts)") * 1_000_000).cast("int").alias("micros"),
        F.col("delta").cast("tinyint").alias("delta"),
    )
    # Level 0: all events of one station at one instant.
    # d departures then a arrivals run -1 .. -d, then -d+1 .. -d+a.
    instants = events.repartition("station_id", "minute").groupBy("station_id", "minute", "micros").agg(
        F.count_if(F.col("delta") < 0).alias("d"), F.count_if(F.col("delta") > 0).alias("a")
    )
    d, a = F.col("d"), F.col("a")
    instants = instants.select(
        "station_id",
        "minute",
        "micros",
        (a - d).alias("net"),
        F.when(d > 0, -d).otherwise(F.lit(1)).alias("low"),
        F.when((d > 0) & (a > 0), F.greatest(F.lit(-1), a - d)).when(d > 0, F.lit(-1)).otherwise(a).alias("high"),
    )
    # Level 1: instants of one minute in time order.
    in_slot = (
        Window.partitionBy("station_id", "minute")
        .orderBy("micros")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slots = (
        instants.withColumn("before", F.coalesce(F.sum("net").over(in_slot), F.lit(0)))
        .groupBy("station_id", "minute")
        .agg(
            F.sum("net").alias("net"),
            F.min(F.col("before") + F.col("low")).alias("low"),
            F.max(F.col("before") + F.col("high")).alias("high"),
        )
    )
    slots = slots.withColumn("event_date", F.date_from_unix_date(F.floor(F.col("minute") / 1440).cast("int")))
    # Level 2: minutes of one day in time order.
    before_slot = (
        Window.partitionBy("station_id", "event_date")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = slots.withColumn("opening", F.coalesce(F.sum("net").over(before_slot), F.lit(0)))
    return opened.groupBy("station_id", "event_date").agg(
        (F.max(F.col("opening") + F.col("high")) - F.min(F.col("opening") + F.col("low")))
        .cast("bigint")
        .alias("day_swing")
    )


def station_swing_stats(swing: DataFrame) -> DataFrame:
    """Per station: largest and mean daily swing, and days with events.

    The swing table has one row per (station, event_date), so counting rows
    counts distinct event dates.
    """
    return swing.groupBy("station_id").agg(
        F.max("day_swing").alias("max_daily_swing"),
        F.avg("day_swing").alias("avg_daily_swing"),
        F.count("event_date").alias("days_observed"),
    )


def daily_peaks(daily_flow: DataFrame) -> DataFrame:
    """Per station: the largest and smallest daily net flow."""
    return daily_flow.groupBy("station_id").agg(
        F.max("net_flow").alias("peak_daily_accumulation"),
        F.min("net_flow").alias("peak_daily_drain"),
    )
