"""Find copies of benchmark items in training documents, also edited ones.

Runs of ``SEED_WORDS`` words that are rare in the corpus lead from passages to the
items that hold the same run. Smith-Waterman alignment of the passage's words with the
item's then scores each pair, so that changed, missing and added words cost little.

The benchmark is a set of queries against all documents: it is sent to the tasks in
parts of bounded size, each part in a pass of its own.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.packed import Texts, runs, word_runs

SEED_WORDS = 5
# Aligned score by the item's words, with +1 for an equal word and -1 for any other. A quarter of the words changed
# gives 0.5 on average; a quoted third of an item, or other text that shares a run with it, stays below 0.4.
MIN_SCORE = 0.4
# In a short item one shared run is a large part. Its score has to be that of so many more words, or this high.
MORE_WORDS = 2
SHORT_SCORE = 0.6
# Words of items that are aligned side by side at most; a longer item is aligned alone.
ALIGNED_WORDS = 1 << 14
# Bytes of items that one pass sends to each task, about.
PART_BYTES = 8 << 20


class _Items:
    """The words of some benchmark items and the runs that lead to them."""

    def __init__(self, names: pa.Array, texts: pa.Array):
        parts, base = [], []
        for at, run in runs(texts):
            run = run.lower()
            starts, ends, first = run.words()
            words = run.prints(starts, ends)
            parts.extend(words[a:b] for a, b in zip(first, first[1:]))
        self.names, self.words = names, parts
        self.sizes = np.array([len(w) for w in parts], np.int64)
        first = np.r_[0, np.cumsum(self.sizes)]
        seeds, at = word_runs(np.concatenate([np.zeros(0, np.uint64), *parts]), first, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = (np.searchsorted(first, at, "right") - 1)[order]
        self.offset = (at - first[self.item[np.argsort(order)]])[order] if len(at) else at
        self.short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((self.sizes > 0) & (self.sizes < SEED_WORDS)):
            self.short.setdefault(parts[i].tobytes(), []).append(i)

    def met(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word fingerprints, each text's first word, and the runs of the texts that items share with their positions."""
        texts = texts.lower()
        starts, ends, first = texts.words()
        words = texts.prints(starts, ends)
        found, at = word_runs(words, first, SEED_WORDS)
        # A table of the seeds' last bits spares most runs the search.
        table = np.zeros(1 << 20, bool)
        table[self.seeds & np.uint64(0xFFFFF)] = True
        likely = np.flatnonzero(table[found & np.uint64(0xFFFFF)])
        likely = likely[np.isin(found[likely], self.seeds)]
        return words, first, found[likely], at[likely]

    def equal(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
        """Texts that consist of an item too short for a run, with the item."""
        held = np.diff(first)
        brief = np.flatnonzero((held > 0) & (held < SEED_WORDS)) if self.short else []
        return [(d, i) for d in brief for i in self.short.get(words[first[d] : first[d + 1]].tobytes(), ())]

    def only(self, rare: np.ndarray) -> _Items:
        self.seeds, self.item, self.offset = self.seeds[rare], self.item[rare], self.offset[rare]
        return self


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with the passage at the same place, all pairs side by side."""
    if not items:
        return np.zeros(0)
    n, m = max(map(len, items)), max(map(len, passages))
    left, right = np.zeros((len(items), n), np.uint64), np.ones((len(items), m), np.uint64)
    for k, (a, b) in enumerate(zip(items, passages)):
        left[k, : len(a)], right[k, : len(b)] = a | np.uint64(2), b | np.uint64(2)
    rise = np.arange(m + 1)
    row, best = np.zeros((len(items), m + 1), np.int32), np.zeros(len(items), np.int32)
    for i in range(n):
        step = np.maximum(row - 1, 0)
        step[:, 1:] = np.maximum(step[:, 1:], row[:, :-1] + np.where(left[:, i : i + 1] == right, 1, -1))
        row = np.maximum.accumulate(step + rise, axis=1) - rise
        best = np.maximum(best, row.max(1))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of a document and an item that it holds a copy of: ``key``, ``item``, ``score``.

    Words are split at ASCII white space with A-Z in lower case. The score is the best
    local alignment's, divided by the item's number of words; pairs below ``min_score``
    are left out, as are those of items under 18 words that hardly share more than one run. Items with
    fewer than ``SEED_WORDS`` words match documents that hold the same words and no others. Null and empty texts
    never match. Documents or items that share a key with others give a row for each.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text).cast("long"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, key), (benchmark, item))]
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    every = docs.count() if parts else 0

    def search(part: int) -> DataFrame:
        chosen = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        chosen = chosen.orderBy("item", "text").toArrow()
        items = _Items(chosen["item"].combine_chunks(), chosen["text"].combine_chunks())

        def tally(batches):
            total = np.zeros(len(items.seeds), np.int64)
            for batch in batches:
                for _, run in runs(batch["text"]):
                    seeds, counts = np.unique(items.met(run)[2], return_counts=True)
                    total[np.searchsorted(items.seeds, seeds)] += counts
            full = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["seed", "seen"])

        seen = np.zeros(len(items.seeds), np.int64)
        counted = texts.select("text").mapInArrow(tally, "seed long, seen long").groupBy("seed").agg(F.sum("seen").alias("seen")).toArrow()
        seen[counted["seed"].to_numpy()] = counted["seen"].to_numpy()
        seen = seen[np.searchsorted(items.seeds, items.seeds)]
        # A run that is much commoner than the item's other runs is a phrase of the language, not a trace of the item.
        order = np.lexsort((seen, items.item))
        held = np.bincount(items.item, minlength=len(items.sizes))
        middle = (np.cumsum(held) - held + held // 2)[items.item]
        rare = items.only((seen <= 10 * seen[order[middle]]) | (seen * 1000 <= every))

        def match(batches):
            for batch in batches:
                for base, run in runs(batch["text"]):
                    words, first, found, at = rare.met(run)
                    lo, hi = np.searchsorted(rare.seeds, found, "left"), np.searchsorted(rare.seeds, found, "right")
                    seed = np.arange((hi - lo).sum()) + np.repeat(lo - np.cumsum(hi - lo) + hi - lo, hi - lo)
                    at = np.repeat(at, hi - lo)
                    doc, which = np.searchsorted(first, at, "right") - 1, rare.item[seed]
                    # Runs that point to about the same beginning of an item ask for one alignment.
                    begin = (at - rare.offset[seed]) // np.maximum(rare.sizes[which] // 2, 1)
                    doc, which, begin = np.unique(np.stack([doc, which, begin]), axis=1) if len(at) else (doc, which, begin)
                    begin = begin * np.maximum(rare.sizes[which] // 2, 1)
                    # Items of about equal length are aligned side by side, as all are padded to the longest.
                    order = np.argsort(rare.sizes[which], kind="stable")
                    doc, which, begin = doc[order], which[order], begin[order]
                    sizes, scores, k = rare.sizes[which], [], 0
                    while k < len(doc):
                        z = min(np.searchsorted(sizes, 2 * sizes[k], "right"), k + max(1, ALIGNED_WORDS // (2 * sizes[k])))
                        near = zip(first[doc[k:z]], first[doc[k:z] + 1], begin[k:z], sizes[k:z])
                        passages = [words[max(a, b - n // 4 - 1) : min(end, b + 2 * n + 1)] for a, end, b, n in near]
                        scores.append(align([rare.words[w] for w in which[k:z]], passages))
                        k = z
                    score = np.concatenate([np.zeros(0), *scores]) / sizes
                    pairs, inverse = np.unique(np.stack([doc, which]), axis=1, return_inverse=True)
                    best = np.zeros(pairs.shape[1])
                    np.maximum.at(best, inverse, score)
                    good = best >= np.maximum(min_score, np.minimum((SEED_WORDS + MORE_WORDS) / rare.sizes[pairs[1].astype(np.int64)], SHORT_SCORE))
                    equal = np.array(rare.equal(words, first), np.int64).reshape(-1, 2)
                    doc, which = np.concatenate([pairs[:, good].astype(np.int64), equal.T], axis=1)
                    score = np.r_[best[good], np.ones(len(equal))]
                    yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(doc + base)), rare.names.take(pa.array(which)), pa.array(score)], ["key", "item", "score"])

        return texts.mapInArrow(match, f"key {kinds[0]}, item {kinds[1]}, score double")

    none = docs.sparkSession.createDataFrame([], f"key {kinds[0]}, item {kinds[1]}, score double")
    return reduce(DataFrame.union, map(search, range(parts)), none).toDF(key, item if item != key else "item", "score")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item, unchanged."""
    return docs.join(contaminated(docs, benchmark, key, text).select(key).distinct(), key, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and how well they agree."""
    return contaminated(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark")))
