"""Trips kept current by ride id: late rows, replays, stops, and the results derived from them.

Every ride below is made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from dockline.operators import flows, ingest, trips
from dockline.sources.sinks import cut_lineage
from dockline.streaming import store as stores
from dockline.streaming import trips as streaming
from dockline.streaming.store import TripStore
from tests import builders as b

A = ("1.10", "A", 40.7, -74.0)
T0 = datetime(2026, 5, 2)


def rows():
    out = []
    for i in range(30):
        minutes = 5 + i
        rider = "unknown" if i == 25 else "member"
        end = f"2026-05-01 {8 + minutes // 60:02d}:{minutes % 60:02d}:00"
        out.append(b.trip(f"r{i % 12:02d}", "2026-05-01 08:00:00", end, A, A, rider=rider, source_file=f"f{i}", landed_at=T0 + timedelta(hours=i)))
    return out


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_store_equals_batch_ingest_whatever_the_order_and_replays(spark, scratch):
    every = rows()
    store = TripStore(spark, f"{scratch}/store")
    batches = [every[20:30], every[0:7], every[7:14], every[14:20]]
    for epoch, batch in enumerate(batches):
        store.apply(b.raw_trips(spark, batch), epoch)
    before = store.typed()
    store.apply(b.raw_trips(spark, batches[3]), 3)
    store.apply(b.raw_trips(spark, every), 4)
    assert as_set(store.typed()) == as_set(ingest.typed_trips(b.raw_trips(spark, every)))
    assert as_set(store.quarantine()) == as_set(ingest.invalid_trip_rows(b.raw_trips(spark, every)))
    assert before.count() == 11  # an earlier result stays readable


def test_a_batch_writes_only_the_days_it_changes(spark, scratch):
    store = TripStore(spark, f"{scratch}/store")
    first = b.trip("x", "2026-05-01 23:50:00", "2026-05-02 00:10:00", A, A, landed_at=T0)
    other = b.trip("y", "2026-04-20 08:00:00", "2026-04-20 08:10:00", A, A, landed_at=T0)
    revised = b.trip("x", "2026-05-02 00:05:00", "2026-05-02 00:20:00", A, A, landed_at=T0 + timedelta(days=9))
    assert store.apply(b.raw_trips(spark, [first, other]), 0) == {"2026-05-01", "2026-04-20"}
    assert store.apply(b.raw_trips(spark, [revised]), 1) == {"2026-05-01", "2026-05-02"}
    pages = store.trips.pages(1)
    assert pages.keys() == {"2026-04-20", "2026-05-02"}
    assert pages["2026-04-20"] == store.trips.pages(0)["2026-04-20"]
    assert store.apply(b.raw_trips(spark, [first]), 2) == set()
    assert {(r["ride_id"], r["started_at"].day) for r in store.typed().collect()} == {("x", 2), ("y", 20)}


def test_upsert_goes_on_after_a_stop_between_two_writes(spark, scratch):
    table, every = f"{scratch}/table", rows()
    streaming.upsert_trip_records(spark, b.raw_trips(spark, every[:10]), table)
    assert TripStore(spark, table).high_water_mark() == T0 + timedelta(hours=9)
    # A run that stopped before its catalogue was written has listed versions, but does not count.
    half = TripStore(spark, table)
    half.trips.replace = lambda *_: None
    half.apply(b.raw_trips(spark, every[10:20]), 1)
    assert TripStore(spark, table).high_water_mark() == T0 + timedelta(hours=9)
    got = streaming.upsert_trip_records(spark, b.raw_trips(spark, every), table)
    assert as_set(got) == as_set(ingest.typed_trips(b.raw_trips(spark, every)))
    streaming.upsert_trip_records(spark, b.raw_trips(spark, every), table)
    assert TripStore(spark, table).trips.last_epoch() == 1


def test_streams_honour_revisions_that_move_trips_between_days(spark, scratch):
    landing, mapping = f"{scratch}/landing", spark.createDataFrame(
        [("1.10", "A", "1.10")], "station_id string, station_name string, canonical_station_id string"
    )
    late = b.trip("n", "2026-05-01 23:50:00", "2026-05-02 00:30:00", A, A, landed_at=T0)
    same_day = b.trip("n", "2026-05-01 23:50:00", "2026-05-01 23:55:00", A, A, landed_at=T0 + timedelta(days=20), source_file="g")
    second = b.trip("m", "2026-05-02 09:00:00", "2026-05-02 09:10:00", A, A, landed_at=T0)
    too_long = b.trip("m", "2026-05-02 09:00:00", "2026-05-02 19:10:00", A, A, landed_at=T0 + timedelta(days=1), source_file="g")
    for part in ([late, second], [same_day, too_long]):
        b.raw_trips(spark, part).write.mode("append").parquet(landing)
        for start, name in ((streaming.start_station_flow_stream, "flow"), (streaming.start_station_swing_stream, "swing")):
            start(spark, landing, f"{scratch}/{name}", mapping).awaitTermination()
        streaming.start_daily_count_stream(spark, landing, f"{scratch}/count").awaitTermination()
    enriched = trips.enriched_trips(ingest.typed_trips(b.raw_trips(spark, [late, same_day, second, too_long])), mapping)
    assert as_set(streaming.station_daily_swing(spark, f"{scratch}/swing")) == {("1.10", date(2026, 5, 1), 1)}
    assert as_set(streaming.station_daily_swing(spark, f"{scratch}/swing")) == as_set(flows.station_daily_swing(enriched))
    assert as_set(streaming.station_daily_flow(spark, f"{scratch}/flow")) == {("1.10", date(2026, 5, 1), 1, 1, 0)}
    assert as_set(streaming.daily_trip_counts(spark, f"{scratch}/count")) == {(date(2026, 5, 1), 1), (date(2026, 5, 2), 1)}


def test_a_batch_is_moved_to_its_rides_and_set_aside_once(spark, scratch, monkeypatch):
    aside = []
    monkeypatch.setattr(stores, "cut_lineage", lambda rows: aside.append(rows) or cut_lineage(rows))
    current = TripStore(spark, scratch)
    for epoch, end in enumerate(("08:10:00", "08:20:00")):
        landed = datetime(2026, 5, 2 + epoch)
        current.apply(b.raw_trips(spark, [b.trip("x", "2026-05-01 08:00:00", f"2026-05-01 {end}", landed_at=landed)]), epoch)
        assert len(aside) == epoch + 1
    assert [r["trip_duration_minutes"] for r in current.typed().collect()] == [20.0]


def test_a_late_row_is_written_without_the_rest_of_its_day(spark, scratch):
    current = TripStore(spark, scratch)
    day = [b.trip(f"r{i}", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, landed_at=T0) for i in range(9)]
    current.apply(b.raw_trips(spark, day), 0)
    current.apply(b.raw_trips(spark, [b.trip("late", "2026-05-01 08:00:00", "2026-05-01 08:10:00", A, A, landed_at=T0 + timedelta(days=9))]), 1)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/typed_trips/pages").count() == 10
    assert current.typed().count() == 10


def test_new_rides_of_a_batch_are_written_where_they_were_read(spark, scratch):
    current = TripStore(spark, scratch)
    for epoch, first in enumerate((0, 39)):  # the second batch brings r39 again
        day = f"2026-05-0{epoch + 1}"
        rides = [b.trip(f"r{first + i}", f"{day} 08:00:00", f"{day} 08:10:00", A, A, landed_at=T0 + timedelta(days=epoch)) for i in range(40)]
        read_in = F.spark_partition_id().cast("string")
        current.apply(b.raw_trips(spark, rides).repartition(5).withColumn("source_file", read_in), epoch)
    # A task numbers the files that it writes.
    written_in = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    pages = current.trips.versions(1).select("ride_id", (F.col("source_file").cast("int") != written_in).alias("moved")).collect()
    assert len(pages) == 80
    assert not [r["ride_id"] for r in pages if r["moved"]]


def test_days_with_many_pages_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "MANY_PAGES", 2)
    monkeypatch.setattr(ingest, "MANY_RIDES", 0)  # and every ride counts as one too many to broadcast
    current, every = TripStore(spark, scratch), rows()
    for epoch in range(3):
        current.apply(b.raw_trips(spark, every[epoch * 10 : epoch * 10 + 10]), epoch)
    assert {len(pages) for pages in current.trips.catalogue(2).values()} == {1}
    assert as_set(current.typed()) == as_set(ingest.typed_trips(b.raw_trips(spark, every)))
    assert as_set(current.quarantine()) == as_set(ingest.invalid_trip_rows(b.raw_trips(spark, every)))
