"""Tell documents from boilerplate by labelling their sequence of lines.

A linear-chain conditional random field marks each line as content or boilerplate from
a few of its traits and its neighbours' marks. It is fitted on pages made of passages
from judged documents, good and bad ones in turn. Viterbi decoding gives
the likeliest marks, and the share of words in content lines decides on the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.packed import Texts, nested, runs, scramble, word_runs

# Judged documents of each label that the model is fitted on at most.
SAMPLE_PER_LABEL = 1500
# Lines of a passage, passages taken from a document, and passages that make a page, at most.
PASSAGE_LINES = 4
PASSAGES_PER_DOCUMENT = 4
PAGE_PASSAGES = 8
CONTENT_SHARE = 0.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

N_TRAITS = 11

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?#*$%&|<>=~^_{}[]\\"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC0)


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(flags, dtype=np.int64)]


def _repeated(prints: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each fingerprint occurs again in its text, and whether it occurred before."""
    if not len(prints):
        return np.zeros(0, bool), np.zeros(0, bool)
    _, first, inverse, counts = np.unique(scramble(prints ^ scramble(doc.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(prints))


def describe(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text, and of its lines with a word: their texts' indexes, their words and their traits."""
    data, size = texts.data, len(texts.data)
    starts, ends, first = texts.words()
    words = texts.prints(starts, ends)
    of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    count = lambda flags, weights=None: np.bincount(of_word[flags] if flags is not None else of_word, weights, len(texts)).astype(np.int64)

    found, at = word_runs(words, first, WINDOW_WORDS)
    again, _ = _repeated(found, of_word[at])
    covers = np.bincount(at[again], minlength=len(words) + 1) - np.bincount(np.minimum(at[again] + WINDOW_WORDS, len(words)), minlength=len(words) + 1)
    repeats = np.cumsum(covers)[: len(words)] > 0

    # Lines end at a line feed or at the end of their text.
    breaks = np.zeros(size + 1, bool)
    breaks[1:] = data == 10
    breaks[texts.offsets] = True
    begins = np.flatnonzero(breaks)
    stops = np.r_[begins[1:], size]
    stops = stops - (data[np.maximum(stops - 1, 0)] == 10) if size else stops
    held = np.searchsorted(starts, np.r_[begins, size])
    full = np.flatnonzero(np.diff(held) > 0)
    n = np.diff(held)[full].astype(float)
    doc = of_word[held[full]]
    line_again, line_before = _repeated(texts.prints(begins[full], np.maximum(stops[full], begins[full])), doc)

    chars, symbols = _sums((data & 0xC0) != 0x80), _sums(_SYMBOL[data])
    stats = {
        "n_words": np.diff(first),
        "word_chars": count(None, chars[ends] - chars[starts]),
        "n_symbols": np.diff(symbols[texts.offsets]),
        "n_dup_lines": np.bincount(doc[line_before], minlength=len(texts)),
        "n_repeat_words": count(repeats),
    }

    def share(total: np.ndarray, of: np.ndarray) -> np.ndarray:
        return (total[stops[full]] - total[begins[full]]) / np.maximum(of, 1)

    letters = share(_sums(_LETTER[data]), np.ones(len(full)))
    marks, uppers = share(_sums(_MARK[data]), n), share(_sums(_UPPER[data]), letters)
    same = _sums(np.r_[False, words[1:] == words[:-1]][: len(words)])
    looped = _sums(repeats)
    stutter = (same[held[full + 1]] - same[held[full]]) / n
    loops = (looped[held[full + 1]] - looped[held[full]]) / n
    traits = np.stack([np.ones(len(n)), n < 4, n < 10, marks > 0.1, marks > 0.4, uppers > 0.3, uppers > 0.7, stutter > 0.1, stutter > 0.5, loops > 0.3, line_again], 1)
    return stats, doc, n, traits.astype(float)


@dataclass(frozen=True)
class LineModel:
    """Weights for content: of a line's traits, and for changing or keeping the mark from line to line."""

    weights: np.ndarray
    steps: np.ndarray

    def content(self, doc: np.ndarray, traits: np.ndarray) -> np.ndarray:
        """Viterbi marks of all lines, True for content; all texts are decoded side by side, line by line."""
        gain = np.stack([np.zeros(len(doc)), traits @ self.weights], 1)
        best, back = gain.copy(), np.zeros((len(doc), 2), np.int8)
        rank, order = _side_by_side(doc)
        for now in order[1:]:
            ways = best[now - 1][:, :, None] + self.steps
            back[now] = ways.argmax(1)
            best[now] += ways.max(1)
        marks = best.argmax(1)
        for now in order[:0:-1]:
            marks[now - 1] = back[now, marks[now]]
        return marks == 1


def _side_by_side(doc: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each line's number in its text, and the lines with number 0, 1, ..."""
    heads = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]][: len(doc)])
    rank = np.arange(len(doc)) - np.repeat(heads, np.diff(np.r_[heads, len(doc)]))
    order = np.argsort(rank, kind="stable")
    return rank, np.split(order, np.cumsum(np.bincount(rank))[:-1]) if len(doc) else []


def fit_lines(doc: np.ndarray, traits: np.ndarray, content: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximize the likelihood of the given marks by gradient ascent with a small penalty on large weights."""
    weights, steps = np.zeros(traits.shape[1]), np.zeros((2, 2))
    if len(doc):
        rank, order = _side_by_side(doc)
        marks, later = content.astype(int), np.flatnonzero(rank > 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (marks[later - 1], marks[later]), 1)
        speed = [np.zeros_like(weights), np.zeros_like(steps)]
        for _ in range(rounds):
            gain = np.stack([np.zeros(len(doc)), traits @ weights], 1)
            ahead, behind = gain.copy(), np.zeros_like(gain)
            for now in order[1:]:
                ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + steps, 1)
            for now in order[:0:-1]:
                behind[now - 1] = np.logaddexp.reduce(steps + (gain[now] + behind[now])[:, None, :], 2)
            total = np.logaddexp.reduce(ahead + behind, 1)
            likely = np.exp(ahead[:, 1] + behind[:, 1] - total)
            pairs = np.exp(ahead[later - 1][:, :, None] + steps + (gain[later] + behind[later])[:, None, :] - total[later][:, None, None])
            slopes = (traits.T @ (marks - likely) / len(doc) - 1e-4 * weights, (seen - pairs.sum(0)) / len(doc) - 1e-4 * steps)
            for value, slope, pace in zip((weights, steps), slopes, speed):
                pace *= 0.9
                pace += slope
                value += pace
    return LineModel(weights, steps)


def fit_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> LineModel:
    """Fit on passages of judged documents, joined into pages where content and boilerplate take turns.

    Whole documents are judged, but pages mix both. So the judged texts are cut into passages of
    a few lines, and passages of good and bad documents follow each other at random: the marks
    change within a page, and each line has to be told by its own traits and its neighbours. The sample
    holds up to ``PASSAGES_PER_DOCUMENT`` passages of at most ``per_label`` documents with label 1 and
    as many with 0, picked by a hash of their key. Without any judged document, every line counts as content.
    """
    sample = None
    for value in (0, 1):
        part = labels.where(F.col(label) == value).select(F.col(key), F.lit(value).alias("judged")).distinct()
        part = part.orderBy(F.xxhash64(key), key).limit(per_label)
        sample = part if sample is None else sample.union(part)

    def passages(batches):
        for batch in batches:
            for base, texts in runs(batch["text"]):
                _, doc, _, found = describe(texts)
                heads = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]][: len(doc)])
                lines = np.diff(np.r_[heads, len(doc)])
                # Up to so many passages, spread evenly over the whole text.
                count = -(-lines // PASSAGE_LINES)
                taken = np.minimum(count, PASSAGES_PER_DOCUMENT)
                nth = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
                starts = np.repeat(heads, taken) + PASSAGE_LINES * (nth * np.repeat(count, taken) // np.repeat(taken, taken))
                sizes = np.minimum(PASSAGE_LINES, np.repeat(heads + lines, taken) - starts)
                at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                owner = pa.array(doc[starts] + base)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(owner), batch["judged"].take(owner), pa.array(nth), nested(found[at].ravel(), sizes * N_TRAITS)], ["key", "judged", "nth", "traits"]
                )

    rows = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(sample), key).select(F.col(key).alias("key"), "judged", "text")
    found = rows.mapInArrow(passages, f"key {docs.schema[key].dataType.simpleString()}, judged int, nth long, traits array<double>").toArrow()
    found = found.sort_by([(name, "ascending") for name in ("key", "judged", "nth")])
    if not found.num_rows:
        return LineModel(np.ones(N_TRAITS), np.zeros((2, 2)))
    matrix = found["traits"].combine_chunks().flatten().to_numpy().reshape(-1, N_TRAITS)
    judged, pages = found["judged"].to_numpy(), np.random.default_rng(0).permutation(found.num_rows)
    lines = np.diff(found["traits"].combine_chunks().offsets.to_numpy()) // N_TRAITS
    first = np.r_[0, np.cumsum(lines)]
    at = np.concatenate([np.arange(first[p], first[p + 1]) for p in pages])
    page = np.repeat(np.arange(len(pages)) // PAGE_PASSAGES, lines[pages])
    return fit_lines(page, matrix[at], np.repeat(judged[pages], lines[pages]) == 1)


def line_quality(text: Column | str, model: LineModel) -> Column:
    """A text's counts, its ``content_share`` (of words, by the marks of their lines), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` per cent of them in repeated windows. ``kept`` needs a share of
    at least ``CONTENT_SHARE`` besides. Null, empty and blank texts have no words and fail.
    """
    fields = [*((name, "long") for name in STATS), ("content_share", "double"), ("base_failed", "boolean"), ("kept", "boolean")]

    @F.arrow_udf(f"struct<{', '.join(f'{name} {kind}' for name, kind in fields)}>")
    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for _, texts in runs(column):
            stats, doc, words, traits = describe(texts)
            content = np.bincount(doc, words * model.content(doc, traits), len(texts)) / np.maximum(stats["n_words"], 1)
            failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])
            parts.append([*(stats[name] for name in STATS), content, failed, ~failed & (content >= CONTENT_SHARE)])
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0, t) for t in [np.int64] * 5 + [float, bool, bool]]
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], [name for name, _ in fields])

    return judge(F.col(text) if isinstance(text, str) else text)


def keep_content(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is mostly content, unchanged."""
    return docs.where(line_quality(text, fit_from_labels(docs, labels, key, text)).getField("kept"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", line_quality("text", model).alias("found")).select("doc_id", "found.*")
