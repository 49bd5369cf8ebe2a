"""Jobs see files that land later, and earlier results stay readable. All trips are made up for the test."""

import shutil

from dockline.plans import queries
from dockline.schemas import TRIP_EXPORT_FIELDS, TRIP_RECORDS_SCHEMA
from dockline.sources.readers import read_trip_exports
from pyspark.sql import functions as F

TRIP = dict(rideable_type="classic_bike", started_at="2026-04-02 08:00:00", ended_at="2026-04-02 08:10:00", start_station_name="A", start_station_id="1.10", end_station_name="B", end_station_id="2.20", start_lat="40.70", start_lng="-73.90", end_lat="40.71", end_lng="-73.91", member_casual="member")


def land(spark, folder, name, *trips):
    rows = spark.createDataFrame([{**TRIP, **t, "source_file": name} for t in trips]).withColumn("landed_at", F.lit(f"2026-06-{name}").cast("timestamp"))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_RECORDS_SCHEMA]).write.mode("append").parquet(f"{folder}/trip_records.parquet")


def inputs(spark, data_dir, folder):
    for table in ("station_feed", "service_zones"):
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", f"{folder}/{table}.parquet")


def test_new_landings_and_rebuilt_month(spark, data_dir, scratch):
    inputs(spark, data_dir, scratch)
    land(spark, scratch, "01", {"ride_id": "R1"}, {"ride_id": "R2", "started_at": "2026-05-02 08:00:00", "ended_at": "2026-05-02 08:10:00"})
    before = queries.ingest_trip_records(spark, scratch)
    assert before.count() == 2
    land(spark, scratch, "02", {"ride_id": "R3"}, {"ride_id": "R4", "start_lat": "40.7\n"})
    assert {r.ride_id for r in queries.ingest_trip_records(spark, scratch).collect()} == {"R1", "R2", "R3"}
    assert [r.reason for r in queries.invalid_trip_rows(spark, scratch).collect()] == ["coordinate"]
    # Both April rides are revised into May, which leaves April empty.
    moved = {"started_at": "2026-05-01 00:00:01", "ended_at": "2026-05-01 00:09:00"}
    land(spark, scratch, "03", {"ride_id": "R1", **moved}, {"ride_id": "R3", **moved})
    assert queries.rebuild_trip_month(spark, scratch).count() == 0
    assert before.count() == 2


def test_durations_and_swing_do_not_depend_on_the_time_zone(spark, data_dir, scratch):
    inputs(spark, data_dir, scratch)
    night = {"started_at": "2026-03-08 01:50:00", "ended_at": "2026-03-08 02:30:00"}
    land(spark, scratch, "01", {"ride_id": "R1", **night}, {"ride_id": "R2", "started_at": "2026-03-08 02:10:00", "ended_at": "2026-03-08 03:05:00"})
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            queries.forget_pipelines()
            minutes = {r.ride_id: r.trip_duration_minutes for r in queries.ingest_trip_records(spark, scratch).collect()}
            assert minutes == {"R1": 40.0, "R2": 55.0}
            assert {r.station_id: r.day_swing for r in queries.station_daily_swing(spark, scratch).collect()} == {"1.10": 1, "2.20": 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_headers_and_quotes(spark, scratch):
    fields = list(reversed(TRIP_EXPORT_FIELDS))
    values = {**TRIP, "ride_id": "R1", "start_station_name": '"The ""Hub"", East"'}
    with open(f"{scratch}/trips.csv", "w") as out:
        out.write(",".join(fields) + "\n" + ",".join(values[f] for f in fields) + "\n")
    row = read_trip_exports(spark, f"{scratch}/trips.csv").first()
    assert (row.ride_id, row.start_station_name, row.end_station_id) == ("R1", 'The "Hub", East', "2.20")
