"""Readers of raw exports and documents, and the mart writer.

The CSV lines and JSON documents below are made up for the test.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from dockline.operators import stations
from dockline.sources import read_feed_documents, read_trip_exports, write_marts

HEADER = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
    "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
)


def test_csv_exports_keep_text_and_empty_fields_become_null(spark, scratch):
    path = os.path.join(scratch, "tripdrop-20260501-08.csv")
    with open(path, "w") as f:
        f.write(HEADER + "\n")
        f.write("A1,classic_bike,2026-05-01 08:00:00,2026-05-01 08:10:00,Alpha,5329.10,,,40.7,-74.0,,,member\n")
        f.write("A2,electric_bike,2026-05-01 09:00:00,2026-05-01 09:05:00,Beta,007.50,Gamma,HB001,40.7,-74.0,40.8,-74.1,\n")
    rows = {r["ride_id"]: r for r in read_trip_exports(spark, path).collect()}
    assert rows["A1"]["start_station_id"] == "5329.10"
    assert rows["A1"]["end_station_id"] is None and rows["A1"]["end_lat"] is None
    assert rows["A2"]["start_station_id"] == "007.50"
    assert rows["A2"]["member_casual"] is None
    assert rows["A1"]["source_file"] == "tripdrop-20260501-08.csv"
    assert rows["A1"]["landed_at"] is not None


def test_each_csv_file_has_its_own_column_order(spark, scratch):
    names = HEADER.split(",")
    for number, name in enumerate(("plain.csv", "a b+c%20é.csv", "third.csv")):
        order = names[number:] + names[:number]
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n" * number + ",".join(order) + "\n" + ",".join(f"{n}-{number}" for n in order) + "\n")
    open(os.path.join(scratch, "empty.csv"), "w").close()
    rows = {r["source_file"]: r for r in read_trip_exports(spark, scratch).collect()}
    assert len(rows) == 3
    assert sorted(tuple(r[n] for n in names) for r in rows.values()) == [tuple(f"{n}-{k}" for n in names) for k in range(3)]


def test_csv_files_are_split_unless_a_field_holds_a_line_break(spark, scratch):
    row = "{},classic_bike,2026-05-01 08:00:00,2026-05-01 08:10:00,{},5329.10,,,40.7,-74.0,,,member"
    names = {"plain": '"Al ""A"", Pier"', "broken": '"Al\nPier"', "windows": "Al"}
    for kind, name in names.items():
        os.mkdir(os.path.join(scratch, kind))
        with open(os.path.join(scratch, kind, "trips.csv"), "w", newline="\r\n" if kind == "windows" else "\n") as f:
            f.write("\n".join([HEADER, *[row.format(n, name) for n in range(2000)]]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        tasks = {}
        for kind in names:
            rows = read_trip_exports(spark, os.path.join(scratch, kind))
            assert rows.select("ride_id").distinct().count() == rows.count() == 2000
            assert {tuple(r) for r in rows.select("start_station_name", "member_casual").distinct().collect()} == {
                ({"plain": 'Al "A", Pier', "broken": "Al\nPier", "windows": "Al"}[kind], "member")
            }
            tasks[kind] = rows.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks["broken"] == 1 and tasks["plain"] > 5 and tasks["windows"] > 5


def test_raw_feed_documents_flatten_like_landed_rows(spark, scratch):
    doc = {"data": {"stations": [
        {"station_id": "x1", "short_name": "1.10", "name": "One", "lat": 40.7, "lon": -74.0, "capacity": 12},
        {"station_id": "x2", "name": "No short name", "lat": 40.71, "lon": -74.0, "capacity": 0},
    ]}, "last_updated": 1, "ttl": 5, "version": "2.3"}
    with open(os.path.join(scratch, "station_information.json"), "w") as f:
        json.dump(doc, f)
    feed = read_feed_documents(spark, scratch)
    rows = stations.station_table(feed).collect()
    assert sorted((r["station_id"] or "", r["capacity"]) for r in rows) == [("", None), ("1.10", 12)]


def test_mart_round_trip_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "station_id string, trip_count bigint")
    first = write_marts({"tiny_mart": df}, scratch)["tiny_mart"]
    assert sorted(map(tuple, first.collect())) == [("a", 1), ("b", 2)]
    again = write_marts({"tiny_mart": df}, scratch)["tiny_mart"]
    assert sorted(map(tuple, again.collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, spark.table("tiny_mart").collect())) == [("a", 1), ("b", 2)]
