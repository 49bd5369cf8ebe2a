"""Remove text that repeats anywhere in the corpus, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere
else. Finding such strings needs the corpus' suffixes in groups that agree on
their first ``length`` bytes. They are built blockwise over a difference cover:
positions of each text whose remainder modulo 133 is in ``COVER`` form a sample of
nine per cent, and for any two positions some common step of less than 133 leads
to sampled positions from both.

1. Samples are ranked by their next bytes, one bucket at a time. Suffixes without
   a tied sample within 133 bytes occur once and are never sorted.
2. Long ties are settled by that rank alone. Where all samples of a rank agree in
   their whole surroundings, the suffixes around them repeat and nothing is left to
   sort; where only some agree, their first holder speaks for them from then on.
3. The few suffixes that remain are sorted, again one bucket at a time.

Suffixes are compared by 64-bit fingerprints of their first bytes, since only ties
matter and not the order between unequal suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import blocks
from dockline.llm.packed import Texts, binaries, nested, scramble

# Each remainder modulo PERIOD is the difference of two entries.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

RESULT = "key {key}, n_bytes long, kept binary, starts array<long>, ends array<long>"


def _samples(texts: Texts, length: int, seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions with ``seen`` bytes after them in texts of at least ``length``, and their texts' starts and ends."""
    sizes = np.where(texts.sizes >= length, texts.sizes, 0)
    pattern = (np.arange(sizes.max(initial=0) // PERIOD + 1)[:, None] * PERIOD + np.array(COVER)).ravel()
    counts = np.searchsorted(pattern, np.maximum(sizes - seen + 1, 0))
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(texts.offsets[:-1], counts)
    return pattern[at] + starts, starts, np.repeat(texts.offsets[1:], counts)


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True within any of the spans ``[start, end)``."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def _distinct(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(prints, return_index=True, return_inverse=True, return_counts=True) if len(prints) else (prints, *[np.zeros(0, np.int64)] * 3)


class _Search:
    """What one block knows after each step; later steps replay the earlier ones from their answers."""

    def __init__(self, texts: Texts, length: int):
        self.texts, self.length = texts, length
        self.seen = length - PERIOD + 1
        self.at, self.lo, self.hi = _samples(texts, length, self.seen)

    def ranked(self) -> np.ndarray:
        return self.texts.prints(self.at, self.at + self.seen)

    def tied(self, answers: pa.Table) -> np.ndarray:
        """Fingerprints of the surroundings of samples that are tied with others."""
        inverse = _distinct(self.ranked())[2]
        self.peers = blocks.heard(answers, 1)[0][inverse]
        keep = self.peers > 1
        self.at, self.lo, self.hi, self.peers = self.at[keep], self.lo[keep], self.hi[keep], self.peers[keep]
        left = np.maximum(self.lo, self.at - PERIOD + 1)
        whole = self.texts.prints(left, np.minimum(self.hi, self.at + self.length))
        return scramble(whole + (self.at - left).astype(np.uint64))

    def unsettled(self, answers: pa.Table) -> np.ndarray:
        """Starts whose suffixes have to be sorted; ``self.repeated`` has those that surely repeat."""
        _, index, inverse, _ = _distinct(self.tied(answers))
        totals, first = blocks.heard(answers, 2)
        same, disputed = totals[inverse] > 1, totals[inverse] != self.peers
        speaks = np.zeros(len(inverse), bool)
        speaks[index] = first
        starts = np.maximum(self.lo, self.at - PERIOD + 1)
        ends = np.maximum(np.minimum(self.at + 1, self.hi - self.length + 1), starts)
        size = len(self.texts.data)
        self.repeated = _marked(size, starts[same], ends[same])
        spoken_for = same & ~speaks
        return np.flatnonzero(_marked(size, starts[disputed], ends[disputed]) & ~_marked(size, starts[spoken_for], ends[spoken_for]))

    def removed(self, answers: pa.Table) -> np.ndarray:
        """True for each byte that some repeated string covers."""
        starts = self.unsettled(answers)
        inverse = _distinct(self.texts.prints(starts, starts + self.length))[2]
        self.repeated[starts[blocks.heard(answers, 3)[0][inverse] > 1]] = True
        starts = np.flatnonzero(self.repeated)
        return _marked(len(self.texts.data), starts, starts + self.length)


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each document without the bytes that a string of ``length`` bytes covers that also starts elsewhere.

    Returns one row for each row of ``docs``: ``key``, ``n_bytes``, ``kept`` (the
    remaining UTF-8 bytes), ``removed`` (array of maximal removed byte spans
    ``start``, ``end``, end exclusive). Texts are compared as they come in, also
    within one document; no string spans two documents. Null texts count as empty,
    and texts shorter than ``length`` stay whole. Of equal texts none is spared:
    every copy loses what it shares. Rows with equal or null keys are judged as
    separate documents. Other columns of ``docs`` are ignored.
    """
    if length < PERIOD + 16:
        raise ValueError(f"length must be at least {PERIOD + 16} bytes")
    size = blocks.total_bytes(docs, text)
    dealt = blocks.dealt(docs, key, text, size)
    buckets = max(1, -(-size * len(COVER) // PERIOD // blocks.BUCKET_ITEMS))

    def ask(table: pa.Table, step: int, prints: np.ndarray, width: int) -> pa.Table:
        distinct, _, _, counts = _distinct(prints)
        return blocks.asks(table["block"][0].as_py() if table.num_rows else 0, step, distinct, counts, buckets, width)

    def rank_samples(table: pa.Table) -> pa.Table:
        return ask(table, 1, _Search(blocks.block_texts(table)[1], length).ranked(), 4)

    def settle_ties(table: pa.Table, answers: pa.Table) -> pa.Table:
        return ask(table, 2, _Search(blocks.block_texts(table)[1], length).tied(answers), 8)

    def sort_rest(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = blocks.block_texts(table)[1]
        starts = _Search(texts, length).unsettled(answers)
        return ask(table, 3, texts.prints(starts, starts + length), 8)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts = blocks.block_texts(table)
        gone = _Search(texts, length).removed(answers)
        kept_until = np.r_[0, np.cumsum(~gone)]
        edge = np.zeros(len(gone) + 1, bool)
        edge[texts.offsets] = True
        starts = np.flatnonzero(gone & (~np.r_[False, gone[:-1]] | edge[:-1]))
        ends = np.flatnonzero(gone & (~np.r_[gone[1:], False] | edge[1:])) + 1
        first = np.searchsorted(starts, texts.offsets)
        base = np.repeat(texts.offsets[:-1], np.diff(first))
        return pa.table(
            {
                "key": table["key"],
                "n_bytes": pa.array(texts.sizes),
                "kept": binaries(texts.data[~gone], np.diff(kept_until[texts.offsets])),
                "starts": nested((starts - base), np.diff(first)),
                "ends": nested((ends - base), np.diff(first)),
            }
        )

    ranks = blocks.answered(dealt.groupBy("block").applyInArrow(rank_samples, blocks.ASKS), 4)
    ties = ranks.unionByName(blocks.answered(blocks.with_answers(dealt, ranks, settle_ties, blocks.ASKS), 8))
    known = ties.unionByName(blocks.answered(blocks.with_answers(dealt, ties, sort_rest, blocks.ASKS), 8))
    kind = docs.schema[key].dataType.simpleString()
    spans = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct(s.starts.alias("start"), s.ends.alias("end")))
    found = blocks.with_answers(dealt, known, remove, RESULT.format(key=kind))
    return found.select(F.col("key").alias(key), "n_bytes", "kept", spans.alias("removed"))


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of each document: sizes, removed runs and a digest of the rest."""
    result = remove_repeated_text(spark.read.parquet(f"{root}/documents.parquet"))
    return result.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
