"""Published monthly figures against a build of its own from the rows landed by each deadline."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockline.operators import flows
from dockline.plans import queries
from dockline.plans.pipeline import StationPipeline
from tests.builders import feed, raw_trips, trip, write_inputs, zones


def rebuilt(spark, folder: str) -> dict:
    """(published departures, current departures, published arrivals, current arrivals) of each month and station."""
    full = StationPipeline(spark, folder)
    current = {(r.month, r.station_id): (r.departures, r.arrivals) for r in flows.monthly_station_flow(full.facts).collect()}
    published = {}
    landed = full.raw_trips.select(F.substring("started_at", 1, 7).alias("m")).distinct().collect()
    for month in sorted({r.m for r in landed if r.m and r.m[:2] == "20"}):
        year, number = map(int, month.split("-"))
        deadline = datetime(year + number // 12, number % 12 + 1, 2)
        known = full.raw_trips.where(F.col("landed_at").cast("timestamp_ntz") < F.lit(deadline).cast("timestamp_ntz"))
        then = StationPipeline(spark, folder, trips=known)
        for r in flows.monthly_station_flow(then.facts).where(F.col("month") == F.lit(f"{month}-01").cast("date")).collect():
            published[r.month, r.station_id] = (r.departures, r.arrivals)
    return {k: tuple(x for pair in zip(published.get(k, (0, 0)), current.get(k, (0, 0))) for x in pair) for k in published.keys() | current.keys()}


def figures(spark, folder: str) -> dict:
    rows = queries.restated_station_months(spark, folder).collect()
    found = {(r.month, r.station_id): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_late_revised_and_merged_trips(spark, scratch):
    a, b = ("1.1", "Elm St", 40.7, -74.0), ("2.2", "Oak St", 40.8, -74.0)
    again = ("1.10", "Elm St", 40.7, -74.0)  # another id of the first station
    early, late = datetime(2026, 4, 1, 23, 59), datetime(2026, 4, 2)
    ride = lambda name, day, start, end, landed, minutes=10: trip(name, f"2026-{day} 08:00:00", f"2026-{day} 08:{minutes:02}:00", start, end, landed_at=landed)
    rows = [
        ride("in time", "03-05", a, b, early),
        ride("in time", "03-05", a, b, early),
        ride("too late", "03-05", a, b, late),
        ride("revised", "03-06", b, a, early),
        ride("revised", "03-06", b, b, late),
        ride("withdrawn", "03-07", b, a, early),
        ride("withdrawn", "03-07", b, a, late, 0),
        ride("other id", "03-08", again, b, early),
        *[ride(f"april {k}", "04-09", again, b, datetime(2026, 4, 10)) for k in range(9)],
        ride("never landed", "04-09", a, b, None),
    ]
    listed = feed(spark, [(1, datetime(2026, 4, 1), [{"short_name": "2.2", "name": "Oak St", "capacity": 9}])])
    write_inputs(raw_trips(spark, rows), listed, zones(spark, []), scratch)
    found = figures(spark, scratch)
    assert found == rebuilt(spark, scratch)
    march = {station: row for (month, station), row in found.items() if month.month == 3}
    # The first station went by its first id until April's trips made the other one the busier.
    assert march == {"1.1": (2, 0, 2, 0), "1.10": (0, 3, 0, 0), "2.2": (2, 1, 2, 4)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_a_build_for_each_month(spark, data_dir, name):
    assert figures(spark, f"{data_dir}/{name}") == rebuilt(spark, f"{data_dir}/{name}")
