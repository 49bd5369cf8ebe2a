"""Corpus-wide lookups of fingerprints between blocks of documents.

Documents are dealt into blocks of bounded size. A block asks about its distinct
fingerprints, packed into one row for each fingerprint bucket; each bucket is
sorted on its own and answers how widely each fingerprint is spread and which
block holds it first. A fingerprint that occurs millions of times reaches its
bucket once for each block, so that no common text makes a hot bucket, and both
sides hold a bounded amount of memory: bigger corpora have more blocks and buckets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.packed import Texts, runs

BLOCK_BYTES = 2 << 20
# Fingerprints that one bucket sorts together.
BUCKET_ITEMS = 2 << 20

ASKS = "block int, bucket int, step int, prints binary, times binary"
ANSWERS = "block int, step int, bucket int, totals binary, first binary"


def total_bytes(docs: DataFrame, text: str) -> int:
    """Bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0


def dealt(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Rows (block, key, text), dealt by key into blocks of about ``BLOCK_BYTES``."""
    blocks = max(1, -(-size // BLOCK_BYTES))
    return docs.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int").alias("block"), F.col(key).alias("key"), F.col(text).alias("text")
    )


def block_texts(table: pa.Table) -> tuple[pa.Table, Texts]:
    """A block's rows in a fixed order, and their texts as one array."""
    table = table.take(pc.sort_indices(table, [("key", "ascending"), ("text", "ascending")]))
    parts = [t for _, t in runs(table["text"])]
    offsets = np.r_[0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *(t.sizes for t in parts)]))].astype(np.int64)
    return table, Texts(np.concatenate([np.zeros(0, np.uint8), *(t.data for t in parts)]), offsets)


def asks(block: int, step: int, prints: np.ndarray, times: np.ndarray, buckets: int, width: int) -> pa.Table:
    """Rows that ask about sorted distinct ``prints``, seen ``times`` each in this block.

    ``width`` is 4 or 8 bytes a fingerprint. With 4, one in some thousands of unshared
    fingerprints looks shared; use that only to narrow down what 8 bytes decide.
    """
    bucket = ((prints >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    packed = prints.astype("<u4") if width == 4 else prints
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "block": pa.array(np.full(len(full), block, np.int32)),
            "bucket": pa.array(full.astype(np.int32)),
            "step": pa.array(np.full(len(full), step, np.int32)),
            "prints": pa.array([packed[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
            "times": pa.array([times[cuts[b] : cuts[b + 1]].astype("<u4").tobytes() for b in full], pa.binary()),
        }
    )


def answered(asked: DataFrame, width: int) -> DataFrame:
    """For each ask, how often its fingerprints occur in the corpus, and whether this block is their first holder."""

    def sort_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        held = [np.frombuffer(x.as_buffer(), f"<u{width}") for x in table["prints"]]
        times = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["times"]])
        prints, ends = np.concatenate(held), np.cumsum([len(x) for x in held])
        order = np.argsort(prints, kind="stable")
        ranked = prints[order]
        heads = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        total = np.minimum(np.add.reduceat(times[order], heads, dtype=np.int64), 0xFFFFFFFF).astype("<u4")
        totals, first = np.empty(len(prints), "<u4"), np.zeros(len(prints), bool)
        totals[order] = np.repeat(total, np.diff(np.r_[heads, len(prints)]))
        first[order[heads]] = True
        starts = ends - [len(x) for x in held]
        return pa.table(
            {
                "block": table["block"],
                "step": table["step"],
                "bucket": table["bucket"],
                "totals": pa.array([totals[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                "first": pa.array([np.packbits(first[a:b]).tobytes() for a, b in zip(starts, ends)], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(sort_bucket, ANSWERS)


def heard(answers: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and first-holder flags for all of a block's distinct fingerprints of one step, in their order."""
    rows = answers.filter(pc.equal(answers["step"], step)).sort_by("bucket")
    totals = [np.frombuffer(x.as_buffer(), "<u4") for x in rows["totals"]]
    first = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(t)) for x, t in zip(rows["first"], totals)]
    return np.concatenate([np.zeros(0, "<u4"), *totals]), np.concatenate([np.zeros(0, np.uint8), *first]).astype(bool)


def with_answers(dealt_docs: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each block's documents together with the answers that it got."""
    return dealt_docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)
