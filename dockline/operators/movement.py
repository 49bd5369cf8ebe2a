"""How bikes move over time: trips under way, surges of departures, lasting shifts and likely outages.

Times are wall-clock times without a zone. They are turned into whole minutes, hours or microseconds
since a fixed day where only their order and distance matter.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import stack_endpoints
from dockline.operators.asof import with_latest

DAY_MINUTES = 24 * 60
# A surge goes on while departures follow each other within the gap, and counts from so many on.
SURGE_GAP = timedelta(minutes=2)
SURGE_DEPARTURES = 10
# A shift is reported when chance would bring one as large at most this often.
SHIFT_P_VALUE = 0.001
# Trips that a spell without any must have missed to count as an outage.
MISSED_TRIPS = 10


def _micros(time: Column) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's time zone."""
    seconds = (time - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return (seconds.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def _at_minute(minute: Column) -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(mins=minute.cast("int"))


# -- trips under way ---------------------------------------------------------------


def trips_under_way(facts: DataFrame) -> DataFrame:
    """Per full minute with any: how many trips are under way, and how many of them on electric bikes.

    A trip counts from its start up to, not including, its end. There is no key to split the
    running count by, so it is split by time: a trip is cut at each midnight it passes, and
    each day's counts then start from zero. Within a day, changes are first summed by minute.
    """
    minute = 60 * 1_000_000
    begin, end = (F.ceil(_micros(F.col(c)) / minute) for c in ("started_at", "ended_at"))
    trips = facts.select(begin.alias("begin"), end.alias("end"), (F.col("rideable_type") == "electric_bike").cast("int").alias("electric"))
    days = F.sequence(F.floor(F.col("begin") / DAY_MINUTES), F.floor((F.col("end") - 1) / DAY_MINUTES))
    parts = trips.where("begin < end").select("*", F.explode(days).alias("day"))
    opened = F.struct(F.greatest("begin", F.col("day") * DAY_MINUTES).alias("minute"), F.lit(1).alias("step"))
    closed = F.struct(F.least("end", (F.col("day") + 1) * DAY_MINUTES).alias("minute"), F.lit(-1).alias("step"))
    changes = parts.select("day", "electric", F.inline(F.array(opened, closed)))
    changes = changes.groupBy("day", "minute").agg(F.sum("step").alias("trips"), F.sum(F.col("step") * F.col("electric")).alias("electric"))
    by_time = Window.partitionBy("day").orderBy("minute")
    counts = changes.select(
        "minute",
        F.lead("minute").over(by_time).alias("next"),
        F.sum("trips").over(by_time).alias("trips"),
        F.sum("electric").over(by_time).alias("electric"),
    )
    # A count holds until the next change.
    held = counts.where("trips > 0").select(F.explode(F.sequence("minute", F.col("next") - 1)).alias("minute"), "trips", "electric")
    return held.select(_at_minute(F.col("minute")).alias("minute"), F.col("trips").alias("trips_under_way"), F.col("electric").alias("electric_under_way"))


# -- surges ------------------------------------------------------------------------


def _joined_runs(runs: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Join runs (first, last, n) of the same keys that follow each other within ``gap``."""
    by_time = Window.partitionBy(*keys).orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(by_time) > F.lit(gap), F.lit(True))
    numbered = runs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(by_time))
    return numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("run")


def departure_surges(facts: DataFrame, gap: timedelta = SURGE_GAP, min_departures: int = SURGE_DEPARTURES) -> DataFrame:
    """Per station: maximal runs of departures that each follow the one before within ``gap``.

    Runs are found within each day first and then joined over midnight, so that the tasks
    of a busy station see one day at a time. ``arrivals`` counts the bikes that came back
    from the surge's first to its last departure.
    """
    ends = stack_endpoints(facts, {"station_id": (F.col("start_station_id"), F.col("end_station_id")), "at": (F.col("started_at"), F.col("ended_at"))})
    # Trips move once, by station and day; departures and arrivals are then both taken from there.
    ends = ends.where("station_id IS NOT NULL AND at IS NOT NULL").withColumn("day", F.to_date("at")).repartition("station_id", "day")
    instants = ends.groupBy("station_id", "day", "at").agg(F.count_if(F.col("side") == "start").alias("departures"), F.count_if(F.col("side") == "end").alias("arrivals"))
    single = instants.where("departures > 0").select("station_id", "day", F.col("at").alias("first"), F.col("at").alias("last"), F.col("departures").alias("n"))
    runs = _joined_runs(_joined_runs(single, ["station_id", "day"], gap), ["station_id"], gap)
    surges = runs.where(F.col("n") >= min_departures).select("station_id", F.col("first").alias("surge_start"), F.col("last").alias("surge_end"), F.col("n").alias("departures"))
    # An arrival belongs to the surge that was the last to begin on its day, if that still lasts.
    days = F.sequence(F.to_date("surge_start"), F.to_date("surge_end"))
    daily = surges.select("station_id", "surge_start", "surge_end", F.explode(days).alias("day"))
    daily = daily.withColumn("since", F.greatest("surge_start", F.col("day").cast("timestamp_ntz")))
    back = with_latest(instants.where("arrivals > 0").select("station_id", "day", "at", "arrivals"), "at", daily, "since", ["station_id", "day"])
    back = back.where(F.col("at") <= F.col("latest.surge_end")).groupBy("station_id", F.col("latest.surge_start").alias("surge_start")).agg(F.sum("arrivals").alias("arrivals"))
    return surges.join(back, ["station_id", "surge_start"], "left").select("station_id", "surge_start", "surge_end", "departures", F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


# -- lasting shifts ------------------------------------------------------------------


def flow_shifts(daily_flow: DataFrame, max_p_value: float = SHIFT_P_VALUE) -> DataFrame:
    """Stations whose daily net flow moved to a lasting new level, with the date and both levels.

    This is Pettitt's change-point test. Only the order of a station's days by net flow
    counts, so one extreme day cannot pass for a shift. Dates without trips between a station's
    first and last one count as 0. A station has one row for each date, so windows stay small.
    """
    span = daily_flow.groupBy("station_id").agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    dates = span.select("station_id", F.explode(F.sequence("first", "last")).alias("trip_date"))
    series = dates.join(daily_flow.select("station_id", "trip_date", "net_flow"), ["station_id", "trip_date"], "left").fillna(0, ["net_flow"])
    station = Window.partitionBy("station_id")
    by_date, by_value = station.orderBy("trip_date"), station.orderBy("net_flow")
    # Twice the mean rank of equal values, so that sums stay whole.
    rank = 2 * F.rank().over(by_value) + F.count("*").over(Window.partitionBy("station_id", "net_flow")) - 1
    ranked = series.withColumn("rank", rank).select("*", F.row_number().over(by_date).alias("t"), F.count("*").over(station).alias("n"))
    # Pairs of a day up to t and a later one: those that rise less those that fall.
    balance = F.col("t") * (F.col("n") + 1) - F.sum("rank").over(by_date)
    split = F.max(F.when(F.col("t") < F.col("n"), F.struct(F.abs("balance").alias("size"), (-F.col("t")).alias("back"))))
    found = ranked.withColumn("balance", balance).withColumn("split", split.over(station)).where("split IS NOT NULL")
    n = F.col("n").cast("double")
    p_value = 2 * F.exp(-6 * F.pow(F.col("split.size").cast("double"), 2) / (n * n * n + n * n))
    before = F.col("t") <= -F.col("split.back")
    return (
        found.withColumn("p_value", p_value)
        .where(F.col("p_value") <= max_p_value)
        .groupBy("station_id")
        .agg(
            F.min(F.when(~before, F.col("trip_date"))).alias("shift_date"),
            F.median(F.when(before, F.col("net_flow"))).alias("median_before"),
            F.median(F.when(~before, F.col("net_flow"))).alias("median_after"),
            F.first("p_value").alias("p_value"),
        )
    )


# -- likely outages --------------------------------------------------------------------


def likely_outages(facts: DataFrame, min_missed: float = MISSED_TRIPS) -> DataFrame:
    """Spells without departures, or without arrivals, in hours that usually bring many.

    The usual number of a station's weekday and hour is its mean over all dates with trips
    in the network's span. Events are counted by hour first; the spells between a station's
    busy hours are then weighed by a running sum over one usual week, so that a
    spell costs the same however long it lasts.
    """
    hour_micros = 3600 * 1_000_000
    ends = stack_endpoints(
        facts,
        {
            "station_id": (F.col("start_station_id"), F.col("end_station_id")),
            "kind": (F.lit("no_departures"), F.lit("no_arrivals")),
            "hour": (F.floor(_micros(F.col("started_at")) / hour_micros), F.floor(_micros(F.col("ended_at")) / hour_micros)),
        },
    )
    hours = ends.where("station_id IS NOT NULL").groupBy("station_id", "kind", "hour").agg(F.count("*").alias("n")).withColumn("slot", F.pmod("hour", F.lit(168)))
    window = hours.agg(F.struct(F.floor(F.min("hour") / 24).alias("first"), F.floor(F.max("hour") / 24).alias("last"))).scalar()
    usual = hours.groupBy("station_id", "kind", "slot").agg(F.sum("n").alias("n"))
    # Dates of the window that fall on the slot's weekday.
    weekday = F.floor(F.col("slot") / 24)
    dates = F.floor((window["last"] - weekday) / 7) - F.floor((window["first"] - 1 - weekday) / 7)
    week = usual.groupBy("station_id", "kind").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.col("n") / dates))).alias("usual"))
    rates = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda slot: F.coalesce(F.element_at("usual", slot.cast("bigint")), F.lit(0.0)))
    # Trips from the week's beginning up to each of its hours, and in the whole week.
    sums = F.aggregate(rates, F.array(F.lit(0.0)), lambda seen, rate: F.concat(seen, F.array(F.element_at(seen, -1) + rate)))
    week = week.select("station_id", "kind", sums.alias("upto"))
    by_hour = Window.partitionBy("station_id", "kind").orderBy("hour")
    spells = hours.select("station_id", "kind", (F.lag("hour").over(by_hour) + 1).alias("begin"), F.col("hour").alias("end")).where("begin < end")
    hours_of = F.col("end") - F.col("begin")
    weeks = F.floor(F.col("end") / 168) - F.floor(F.col("begin") / 168)
    upto = lambda hour: F.get("upto", F.pmod(hour, F.lit(168)).cast("int"))
    missed = weeks * F.element_at("upto", -1) + upto("end") - upto("begin")
    return (
        spells.join(week, ["station_id", "kind"])
        .select("station_id", "kind", _at_minute(F.col("begin") * 60).alias("spell_start"), hours_of.alias("hours"), missed.alias("missed_trips"))
        .where(F.col("missed_trips") >= min_missed)
    )
