"""Deal documents over shards of nearly equal size, with equal texts kept together.

A group of equal texts is never divided. Groups are balanced by differencing: each begins as
a partial partition of its own, and again and again the two with the largest spread between
their fullest and emptiest part are combined, the fullest parts of one with the emptiest of
the other. Only a bounded number of units takes part: every group with a notable share of
the corpus is one, and the many small groups are bundled by their hash.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockline.plans.pipeline import shared_storage

SHARDS = 8
# Bundles of small groups for each shard. A group as large as a mean bundle is a unit of its own, so there are at most twice as many units.
UNITS_PER_SHARD = 1024


def differenced(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, by the differencing method of Karmarkar and Karp."""
    if not sizes:
        return []
    empty = (0,) * (shards - 1)
    # Partial partitions: the spread (negative, since a heap gives the least first), a number, and the sizes of the parts, largest first.
    heap = [(-size, number, (size, *empty)) for number, size in enumerate(sizes)]
    heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, one, large), (_, other, small) = heappop(heap), heappop(heap)
        together = [a + b for a, b in zip(large, reversed(small))]
        order = sorted(range(shards), key=together.__getitem__, reverse=True)
        parts = tuple(together[part] for part in order)
        heappush(heap, (parts[-1] - parts[0], len(sizes) + len(merged), parts))
        merged.append((one, other, order))
    # From the last partition back to the single sizes: which shard each part ends up in.
    homes = {len(sizes) + len(merged) - 1: list(range(shards))}
    for number in range(len(merged) - 1, -1, -1):
        one, other, order = merged[number]
        home = homes.pop(len(sizes) + number)
        homes[one], homes[other] = [0] * shards, [0] * shards
        for shard, part in zip(home, order):
            homes[one][part] = homes[other][shards - 1 - part] = shard
    return [homes[number][0] for number in range(len(sizes))]


def unit_shards(units: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (whole, unit, shard): the shard of each row (whole, unit, size) of ``units``. One task balances all, so their number must be bounded."""

    def balance(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("whole", "ascending"), ("unit", "ascending")])
        return table.select(["whole", "unit"]).append_column("shard", pa.array(differenced(table["size"].to_pylist(), shards), pa.int32()))

    return units.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(balance, "whole boolean, unit long, shard int")


def into_shards(docs: DataFrame, key: str = "doc_id", size: str = "size", group: str = "text", shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (from 0) and ``slot`` (the row's number in its shard, without gaps from 0).

    Rows with equal values of ``group`` share a shard, nulls too, so a group of more than a
    shard's share makes its shard larger than the others. The shards' sums of ``size`` are
    nearly equal otherwise. A null ``size`` counts as 0. The same rows always get the same
    shards and, but for rows equal in ``key`` and ``group``, the same slots. Columns of ``docs`` that are named
    ``shard`` or ``slot`` are replaced.
    """
    names = [name for name in docs.columns if name not in ("shard", "slot")]
    place = {name: f"c{number}" for number, name in enumerate(names)}
    rows = docs.select(*(F.col(f"`{name}`").alias(place[name]) for name in names), F.xxhash64(group).alias("print"))
    groups = rows.groupBy("print").agg(F.coalesce(F.sum(place[size]), F.lit(0)).cast("long").alias("size"), F.count("*").alias("n")).checkpoint()
    total, n = groups.agg(F.sum("size"), F.sum("n")).first()

    bundles = UNITS_PER_SHARD * shards
    whole, bundle = F.col("size") * bundles >= max(total or 0, 1), F.pmod("print", F.lit(bundles))
    units = groups.groupBy(whole.alias("whole"), F.when(whole, F.col("print")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    homes = unit_shards(units, shards).checkpoint()
    # Both have at most as many rows as there are bundles.
    own = F.broadcast(homes.where("whole").select(F.col("unit").alias("print"), F.col("shard").alias("own")))
    shared = F.broadcast(homes.where("not whole").select(F.col("unit").alias("bundle"), F.col("shard").alias("shared")))
    rows = rows.withColumn("bundle", bundle).join(own, "print", "left").join(shared, "bundle", "left")

    # Slots are counted within bins, and the bins of a shard one after another, so that no task numbers a whole shard.
    bins = max(1, ceil(sqrt(n or 0)))
    rows = rows.withColumn("shard", F.coalesce("own", "shared")).withColumn("bin", F.pmod(F.xxhash64(place[key], "print"), F.lit(bins)))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("shard", "bin").agg(F.count("*").alias("held")).select("shard", "bin", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    number = F.row_number().over(Window.partitionBy("shard", "bin").orderBy(place[key], "print"))
    slot = F.col("base") + F.col("number") - 1
    return rows.withColumn("number", number).join(bases, ["shard", "bin"]).select(*(F.col(place[name]).alias(name) for name in names), "shard", slot.alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of ``into_shards`` as Parquet, one folder ``shard=N`` for each shard, its files and their rows in the order of the slots."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, its size (UTF-8 bytes and one more) and checksum. Missing texts count as empty ones."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text"))
    placed = into_shards(docs.checkpoint())
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
