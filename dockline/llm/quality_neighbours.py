"""Score the quality of texts by the votes of similar judged texts.

A text becomes a vector in a latent semantic space: counts of its terms, weighted by
their rarity and projected on the leading singular vectors of the judged sample. The
judged vectors are sent to every task, each text is compared with all of them by exact
cosine products, and its nearest ones vote, weighted by similarity.

Terms are runs of three character classes and the share of words in repetitions, so
that they describe how a text is written in any language rather than what it is about.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.packed import Texts, runs

# Judged documents that the space is fitted on and that vote, at most; they also bound what is broadcast.
SAMPLE = 4096
DIMENSIONS = 48
NEIGHBOURS = 15
# Texts whose products with the judged vectors are held at a time.
BLOCK = 1024
LIKELY = 0.3

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f", "\r\n", ".", ",;:", "!?", "'\"()", "-_/", "#*$%&", "|<>=~^{}[]\\+@`"]
_CLASS = np.zeros(256, np.int64)
for _number, _letters in enumerate(_GROUPS):
    _CLASS[list(_letters.encode())] = _number + 1
_CLASS[0xC0:] = 1
_CLASSES = len(_GROUPS) + 1
TERMS = _CLASSES**3 + 3


def term_shares(texts: Texts) -> np.ndarray:
    """A row for each text: how often each term occurs in a thousand, damped by a logarithm."""
    kinds = _CLASS[texts.data]
    # Later bytes of a character belong to its first one.
    heads = np.flatnonzero((texts.data & 0xC0) != 0x80)
    kinds, doc = kinds[heads], np.repeat(np.arange(len(texts)), texts.sizes)[heads]
    inside = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.zeros(0, np.int64)
    terms = (kinds[inside] * _CLASSES + kinds[inside + 1]) * _CLASSES + kinds[inside + 2]
    counts = np.bincount(doc[inside] * TERMS + terms, minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(float)
    counts *= 1000 / np.maximum(counts.sum(1, keepdims=True), 1)

    starts, ends, first = texts.words()
    words, of_word = texts.prints(starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))
    n = np.maximum(np.diff(first), 1)
    for column, gap in ((-3, 1), (-2, 2), (-1, 16)):
        same = np.flatnonzero((words[gap:] == words[:-gap]) & (of_word[gap:] == of_word[:-gap])) if len(words) > gap else np.zeros(0, np.int64)
        counts[:, column] = 1000 * np.bincount(of_word[same], minlength=len(texts)) / n
    return np.log1p(counts)


@dataclass(frozen=True)
class Judges:
    """Judged vectors of unit length with their labels, and how to project a text among them."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, shares: np.ndarray) -> np.ndarray:
        vectors = (shares * self.rarity) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def vote(self, shares: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest judged vectors; 0.5 if there are none."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        scores, nearest = [np.zeros(0)], min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(shares), BLOCK):
            likeness = self.place(shares[at : at + BLOCK]) @ self.vectors.T
            near = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
            # Close neighbours count for much more than far ones.
            weights = np.exp(20 * (np.take_along_axis(likeness, near, 1) - 1))
            scores.append((weights * self.labels[near]).sum(1) / weights.sum(1))
        return np.clip(np.concatenate(scores), 0, 1)


def fit_judges(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Judges:
    """Fit on at most ``sample`` judged documents, half of them of each label where there are enough, picked by a hash of their key."""
    judged = None
    for value in (0, 1):
        part = labels.where(F.col(label) == value).select(F.col(key), F.lit(value).alias("judged")).distinct()
        part = part.orderBy(F.xxhash64(key), key).limit(sample // 2)
        judged = part if judged is None else judged.union(part)

    def shares(batches):
        for batch in batches:
            for base, texts in runs(batch["text"]):
                rows = term_shares(texts).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch["judged"].slice(base, len(texts)), pa.array([x.tobytes() for x in rows], pa.binary())], ["judged", "shares"])

    rows = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(judged), key).select("judged", "text")
    found = rows.mapInArrow(shares, "judged int, shares binary").toArrow()
    marks = found["judged"].to_numpy().astype(float)
    matrix = np.array([np.frombuffer(x.as_buffer(), np.float32) for x in found["shares"]], float).reshape(len(marks), TERMS)
    order = np.lexsort((*matrix[:, -3:].T, matrix.sum(1), marks))
    matrix, marks = matrix[order], marks[order]
    rarity = np.log((len(marks) + 1) / ((matrix > 0).sum(0) + 1)) + 1
    weighted = matrix * rarity
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    judges = Judges(rarity, axes[:, : -DIMENSIONS - 1 : -1], np.zeros((0, DIMENSIONS)), marks)
    return Judges(rarity, judges.axes, judges.place(matrix), marks)


def neighbour_score(text: Column | str, judges: Judges) -> Column:
    """How likely a judge would give the text label 1, from 0 to 1. Null texts are scored as empty ones."""
    shared = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(judges.vote(term_shares(texts)) for _, texts in runs(column))]))

    return score(shared)


def quality_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by four fifths of the judged ones; ``held_out`` marks the fifth that had no vote."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judges = fit_judges(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), neighbour_score("text", judges).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))
