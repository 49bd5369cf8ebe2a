"""Sharding: differencing by hand and against the best division, and whole corpora in balanced shards."""

import random
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from dockline.llm import sharding


def spread(sizes, homes, shards):
    sums = [0] * shards
    for size, home in zip(sizes, homes):
        sums[home] += size
    return max(sums) - min(sums)


def test_differencing_by_hand():
    # 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3 and 3 - 1 = 2, although 8 + 7 = 6 + 5 + 4.
    homes = sharding.differenced([8, 7, 6, 5, 4], 2)
    assert spread([8, 7, 6, 5, 4], homes, 2) == 2
    assert sharding.differenced([], 3) == [] and sharding.differenced([5, 0, 5], 1) == [0, 0, 0]
    assert sorted(sharding.differenced([9, 9, 9], 3)) == [0, 1, 2]


def test_differencing_is_near_the_best():
    rnd = random.Random(7)
    for _ in range(30):
        sizes = [rnd.randrange(1, 100) for _ in range(9)]
        best = min(spread(sizes, homes, 3) for homes in product(range(3), repeat=9))
        assert best <= spread(sizes, sharding.differenced(sizes, 3), 3) <= best + 25
    sizes = [rnd.randrange(1, 10_000) for _ in range(5000)]
    assert spread(sizes, sharding.differenced(sizes, 8), 8) <= 10


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, c0 string, bin int")
    return docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


def test_shards_are_balanced_and_numbered(spark):
    rnd = random.Random(11)
    rows = [(i, f"text {i} " + "word " * rnd.randrange(400), "old", "kept", 3) for i in range(3000)]
    rows += [(5000 + i, "a text with many copies", None, None, None) for i in range(400)] + [(9000, "x" * 60_000, "", "", 0)]
    rows += [(7, None, None, "n", 1), (None, None, None, "n", 1), (None, "", None, "n", 1)] + [(8, "a repeated row", None, "n", 1)] * 3
    docs = documents(spark, rows)
    got = sharding.into_shards(docs, shards=5).collect()
    assert Counter((r.doc_id, r.text, r.c0, r.bin) for r in got) == Counter((r[0], r[1], r[3], r[4]) for r in rows)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert sorted(sizes) == list(range(5)) and max(sizes.values()) - min(sizes.values()) <= 20
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    again = sharding.into_shards(docs.repartition(7), shards=5).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_small_groups_are_bundled(spark, monkeypatch):
    monkeypatch.setattr(sharding, "UNITS_PER_SHARD", 16)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(10).alias("size"), F.col("id").cast("string").alias("text"))
    sums = [r[1] for r in sharding.into_shards(docs, shards=4).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sums) == 4 and sum(sums) == 200_000 and max(sums) - min(sums) <= 1000


def test_a_group_beyond_a_shards_share_stays_whole(spark):
    docs = documents(spark, [(i, "hot" if i % 3 else f"own {i}", None, None, None) for i in range(900)])
    shards = defaultdict(set)
    for r in sharding.into_shards(docs, shards=4).collect():
        shards[r.shard].add(r.text)
    assert sorted("hot" in texts for texts in shards.values()) == [False] * 3 + [True]
    assert {"hot"} in shards.values()


def test_written_shards_and_empty_table(spark, scratch):
    docs = documents(spark, [(i, f"text {i}", None, None, None) for i in range(100)])
    placed = sharding.into_shards(docs, shards=3)
    sharding.write_shards(placed, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards").select(placed.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, placed.collect()))
    assert sharding.into_shards(docs.limit(0)).collect() == []
