"""How far casual riders differ from members, with confidence ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import RIDER_TYPES

# Redrawn periods. With 2,000, chance moves a range's end by about 2 % of its width.
REDRAWS = 2000
CONFIDENCE = 0.95

# Each measure is a mean over the trips where its value is known.
MEASURES = {
    "duration_minutes": "trip_duration_minutes",
    "distance_km": "trip_distance_km",
    "electric_share": "rideable_type = 'electric_bike'",
    "round_trip_share": "is_round_trip",
}


def rider_type_differences(facts: DataFrame, redraws: int = REDRAWS, confidence: float = CONFIDENCE) -> DataFrame:
    """Per measure: the means of members and casual riders, their difference and its range.

    Trips of one day share weather and events, so whole dates are redrawn: as many as there
    are, with replacement, ``redraws`` times. Trips are summed up by date once; the redrawn
    periods only add up these sums. Draws follow from a hash, so a rerun gives the same rows.
    """
    # Decimals add up to the same sums in any order.
    values = [F.struct(F.lit(name).alias("measure"), F.expr(value).cast("double").cast("decimal(18,12)").alias("value")) for name, value in MEASURES.items()]
    sums = [
        agg(F.when(F.col("user_type") == kind, F.col("value"))).alias(f"{kind}_{what}")
        for kind in RIDER_TYPES
        for what, agg in (("n", F.count), ("sum", F.sum))
    ]
    daily = facts.select("trip_date", "user_type", F.inline(F.array(*values))).groupBy("trip_date", "measure").agg(*sums).checkpoint()

    def means(rows: DataFrame, *keys: str) -> DataFrame:
        total = rows.groupBy("measure", *keys).agg(*(F.try_divide(F.sum(f"{kind}_sum").cast("double"), F.sum(f"{kind}_n")).alias(f"{kind}_value") for kind in RIDER_TYPES))
        return total.withColumn("difference", F.col("casual_value") - F.col("member_value"))

    # One row for each date, so the window is small.
    dates = daily.select("trip_date").distinct().withColumn("at", F.row_number().over(Window.orderBy("trip_date")) - 1)
    n = dates.count()
    draws = dates.select(F.col("at").alias("turn"), F.explode(F.sequence(F.lit(1), F.lit(redraws))).alias("redraw"))
    draws = draws.withColumn("at", F.pmod(F.xxhash64("redraw", "turn"), F.lit(max(n, 1))))
    times = draws.groupBy("redraw", "at").agg(F.count("*").alias("times"))
    drawn = times.join(dates, "at").join(daily, "trip_date")
    parts = [f"{kind}_{what}" for kind in RIDER_TYPES for what in ("n", "sum")]
    weighed = drawn.select("measure", "redraw", *((F.col(part) * F.col("times")).alias(part) for part in parts))
    tail = (1 - confidence) / 2
    ranges = means(weighed, "redraw").groupBy("measure").agg(F.percentile("difference", tail).alias("low"), F.percentile("difference", 1 - tail).alias("high"))
    known = F.col("difference").isNotNull()
    return means(daily).join(ranges, "measure").select(
        "measure", "member_value", "casual_value", "difference", F.when(known, F.col("low")).alias("low"), F.when(known, F.col("high")).alias("high")
    )
