"""See how the filters of a corpus interact: what each would remove, in every order.

Whether a text is a copy is found with compressed radix tries. The texts of each task go into
a trie whose terminals hold the least document key; all other documents there are copies
and leave at once, without their text. What is left is dealt by ranges of text prefixes, which
grow longer where many texts begin alike, and goes into one trie for each range. With that
a document is a mask of the filters that it fails. Masks are counted for each part of the
corpus, and all orders of the filters are worked out from the counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.plans.pipeline import shared_storage

WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text that one trie takes in.
TRIE_BYTES = 16 << 20
# Texts are ordered by their first characters, then by digests of longer and longer prefixes.
HEAD_CHARS = 16
PREFIX_CHARS = (128, 1024, 8192)


class _Node:
    __slots__ = ("label", "below", "least", "mask", "parts")

    def __init__(self, label: bytes):
        self.label, self.below, self.least, self.mask, self.parts = label, {}, None, 0, None


class Trie:
    """Texts as bytes, with common beginnings stored once. A terminal has ``parts``: how many rows of each part have its least key."""

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def terminal(self, text: bytes) -> _Node:
        """The node at which ``text`` ends, made if there is none yet."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = _Node(text[at:])
                self.size += len(text) - at
                return child
            if not text.startswith(child.label, at):
                child = node.below[text[at]] = self._split(child, text, at)
            node, at = child, at + len(child.label)
        return node

    def _split(self, node: _Node, text: bytes, at: int) -> _Node:
        """Put a node above ``node`` that holds what its label shares with ``text`` from ``at`` on."""
        label, low, high = node.label, 1, min(len(node.label), len(text) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if text.startswith(label[low:middle], at + low):
                low = middle
            else:
                high = middle - 1
        above = _Node(label[:low])
        node.label = label[low:]
        above.below[label[low]] = node
        return above

    def terminals(self) -> Iterator[tuple[bytes, _Node]]:
        """All texts in the trie with their terminals."""
        paths = [(b"", self.root)]
        while paths:
            above, node = paths.pop()
            text = above + node.label
            if node.parts:
                yield text, node
            paths.extend((text, child) for child in node.below.values())


def _sifted(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Rows (key, part, mask, n, copy, text): ``n`` documents that are copies or not.

    ``copy`` is null and the text kept where other tasks may hold a lesser key for it; with
    ``last`` there are none. Memory is bounded by the distinct texts of a trie.
    """
    schema = None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema.names)

    def rest(trie: Trie) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for text, node in trie.terminals():
            found += [(node.least, part, node.mask, n, False if last else None, None if last else text) for part, n in node.parts.items()]
            size += len(text)
            if size > TRIE_BYTES // 4 or len(found) > 10_000:
                yield rows(found)
                found, size = [], 0
        yield rows(found)

    trie = Trie()
    for batch in batches:
        schema, found = batch.schema, []
        texts = batch["text"]
        for row, (key, part, mask, n) in enumerate(zip(*(batch[name].to_pylist() for name in ("key", "part", "mask", "n")))):
            node = trie.terminal(texts[row].as_py())
            if node.parts is not None and key > node.least:
                found.append((key, part, mask, n, True, None))
                continue
            if node.parts is None or key < node.least:
                found += [(node.least, other, node.mask, count, True, None) for other, count in (node.parts or {}).items()]
                node.least, node.mask, node.parts = key, mask, {}
            node.parts[part] = node.parts.get(part, 0) + n
            if not last and trie.size > TRIE_BYTES:
                yield from rest(trie)
                trie = Trie()
        yield rows(found)
    if schema is not None:
        yield from rest(trie)


def flag_copies(rows: DataFrame) -> DataFrame:
    """Rows (key, part, mask, n, copy): documents counted, apart by whether a lesser key has the same text.

    ``rows`` has the columns ``key``, ``part``, ``mask`` (the same for equal texts) and ``text``. A null
    text counts as an empty one. Rows with a null key are no copies and make none.
    """
    rows = rows.select("key", "part", F.col("mask").cast("int").alias("mask"), F.lit(1).cast("long").alias("n"), F.lit(None).cast("boolean").alias("copy"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    near = rows.where("key IS NOT NULL").mapInArrow(lambda batches: _sifted(batches, False), schema).checkpoint()
    left = near.where("copy IS NULL")
    size = left.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    prefixes = [F.substring("text", F.lit(1), F.lit(HEAD_CHARS)), *(F.xxhash64(F.substring("text", F.lit(1), F.lit(n))) for n in PREFIX_CHARS), F.xxhash64("text")]
    dealt = left.repartitionByRange(max(1, -(-size // TRIE_BYTES)), *prefixes)
    far = dealt.mapInArrow(lambda batches: _sifted(batches, True), schema)
    unnamed = rows.where("key IS NULL").withColumn("copy", F.lit(False))
    return near.where("copy").drop("text").union(far.drop("text")).union(unnamed.drop("text"))


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """What each filter removes in every order of the filters, for each part.

    ``masks`` has rows (part, mask, n, good, toxic): ``n`` documents that fail the filters whose
    bits are set in ``mask`` (the first letter of ``filters`` is the lowest bit). Returns a row for each
    part, order and step, as described at ``audit_filters``. Null parts count as empty ones.
    """
    bit = {letter: 1 << place for place, letter in enumerate(filters)}
    steps = [
        {"filter_order": "".join(order), "step": at + 1, "own": bit[letter], "before": sum(bit[x] for x in order[:at])}
        for order in permutations(filters)
        for at, letter in enumerate(order)
    ]
    counted = masks.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")
    )
    # A part has one row at most for each mask, so its list is short.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    rows = parts.select("part", "masks", F.explode(every).alias("s")).select("part", "masks", "s.*")
    own, before = F.col("own"), F.col("before")

    def total(which, what=lambda m: m.n) -> Column:
        return F.aggregate(F.filter("masks", which), F.lit(0).cast("long"), lambda seen, m: seen + what(m))

    fails, early = lambda m: m.mask.bitwiseAND(own) != 0, lambda m: m.mask.bitwiseAND(before) != 0
    removed = lambda m: fails(m) & ~early(m)
    # Of all orders, a document is removed by each of the filters that it fails in an equal number.
    turns = lambda m: m.n * F.lit(factorial(len(filters))) / F.bit_count(m.mask)
    return rows.select(
        "part",
        "filter_order",
        "step",
        total(lambda m: m.mask.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: fails(m) & early(m)).alias("redundant"),
        total(lambda m: m.mask == own).alias("unique_fails"),
        total(removed, lambda m: m.good).alias("good_lost"),
        total(removed, lambda m: m.toxic).alias("toxic_lost"),
        total(fails, lambda m: turns(m).cast("long")).alias("shapley"),
    )


def text_filters(text: Column) -> dict[str, Column]:
    """Tests that a text fails: A too few words, B too few different words, C too many capitals, D special characters."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(docs: DataFrame, labels: DataFrame, tests: dict[str, Column], copies: str = "E", key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """How filters interact on ``docs``, for each value of ``part`` (null: empty) and each order of the filters.

    ``tests`` tells for each letter when a text fails; null counts as passed. The filter ``copies`` besides
    fails documents whose text a document with a lesser key has too, in any part. Rows with
    equal keys and texts do not count as copies of each other, rows without a key never. ``labels``
    has ``quality`` and ``toxic`` for some keys; with several rows for a key, any 1 counts.

    Returns ``part``, ``filter_order``, ``step`` (from 1; its filter is that letter), and in documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, removed earlier), ``unique_fails`` (fail
    only it), ``good_lost`` and ``toxic_lost`` (removed, of quality and toxic), ``shapley`` (removed by the
    filter, summed over all orders). Rows with zeros are included; an empty table has no rows.
    """
    mask = F.lit(0)
    for place, test in enumerate(tests.values()):
        mask = mask + F.when(test, 1 << place).otherwise(0)
    flagged = flag_copies(docs.select(F.col(key).alias("key"), F.col(part).cast("string").alias("part"), mask.alias("mask"), F.col(text).alias("text")))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    judged = flagged.join(marks, "key", "left").withColumn("mask", F.col("mask") + F.when(F.col("copy"), 1 << len(tests)).otherwise(0))
    return audit(judged, "".join(tests) + copies)


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Interaction of five filters on all documents: length, variety, capitals, special characters and copies."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels, text_filters(F.coalesce("text", F.lit(""))))
