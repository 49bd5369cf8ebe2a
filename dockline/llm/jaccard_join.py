"""Near-duplicate groups by the Jaccard similarity of word n-grams.

The document by n-gram matrix is multiplied with its transpose, in blocks. Bounds
from the documents' sizes come first: two sets with a similarity of ``s`` per cent
share at least ``s`` per cent of the larger one. So a document of which fewer n-grams
occur anywhere else has no partner, and of the others, with n-grams ordered from rare
to frequent, partners meet in their first few. Documents that meet there form
families; the product is accumulated within each family, a bounded number of
documents at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import blocks
from dockline.llm.packed import Texts, binaries, scramble, word_runs
from dockline.operators.components import connected_components
from dockline.plans.pipeline import shared_storage

# Documents that one task multiplies with each other at most, and n-grams in their sets (a longer set makes a part of its own).
CELL_DOCS = 4096
CELL_ITEMS = 4 << 20


def _shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's distinct word n-grams, sorted within the text, and the texts' indexes."""
    texts = texts.lower()
    starts, ends, first = texts.words()
    prints, held = texts.prints(starts, ends), np.diff(first)
    found, doc = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for length in range(1, words + 1):
        if length == words or (held == length).any():
            runs, at = word_runs(prints, first, length)
            owner = np.searchsorted(first, at, "right") - 1
            whole = (held[owner] == length) | (length == words)
            found.append(runs[whole])
            doc.append(owner[whole])
    found, doc = np.concatenate(found), np.concatenate(doc)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    keep = np.r_[True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])][: len(found)]
    return found[keep], doc[keep]


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """The least number of shared n-grams that a set of this size needs with any partner."""
    return -(-size * percent // 100)


def _linked(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets; ``sets`` list their n-grams from rare to frequent.

    With two ``parts``, only links between them are looked for. Pairs that are
    connected already are not multiplied again.
    """
    sizes = np.array([len(s) for s in sets])
    items, dense = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    heads = sizes - _needed(sizes, percent) + 1
    head_at = np.concatenate([np.arange(s, s + h) for s, h in zip(starts, heads)])
    head_doc = np.repeat(np.arange(len(sets)), heads)
    order = np.argsort(dense[head_at], kind="stable")
    posting_docs = head_doc[order]
    posting_ends = np.searchsorted(dense[head_at][order], np.arange(len(items) + 1))
    group, held, links = np.arange(len(sets)), np.zeros(len(items), bool), []
    two = len(np.unique(parts)) > 1
    for doc in range(len(sets)):
        own = dense[starts[doc] : starts[doc + 1]]
        near = np.concatenate([posting_docs[posting_ends[i] : posting_ends[i + 1]] for i in own[: heads[doc]]])
        near = np.unique(near[(near > doc) & (group[near] != group[doc])])
        near = near[np.minimum(sizes[near], sizes[doc]) * 100 >= percent * np.maximum(sizes[near], sizes[doc])]
        if two:
            near = near[parts[near] != parts[doc]]
        if not len(near):
            continue
        held[own] = True
        ends = np.cumsum(sizes[near])
        at = np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])
        shared = np.add.reduceat(held[dense[at]], ends - sizes[near], dtype=np.int64)
        held[own] = False
        for other in near[(100 + percent) * shared >= percent * (sizes[near] + sizes[doc])]:
            if group[other] != group[doc]:
                group[group == group[other]] = group[doc]
                links.append((doc, int(other)))
    return links


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Texts are split at ASCII white space with A-Z in lower case; a document's set holds
    its distinct runs of ``words`` words, or its whole word sequence if it has fewer.
    Two documents are linked when they share at least ``percent`` per cent of the union
    of their sets, and links connect groups. Returns one row for each row of ``docs``:
    ``key``, ``n_shingles`` (size of the set) and ``component_id`` (the group's
    smallest key, the own one without links). Null, empty and blank texts have no set
    and no links. A key that several rows share gets the smallest of their
    groups; a null key has none. Other columns are ignored.
    """
    size = blocks.total_bytes(docs, text)
    dealt = blocks.dealt(docs, key, text, size)
    buckets = max(1, size // 7 // blocks.BUCKET_ITEMS)
    kind = docs.schema[key].dataType.simpleString()

    def count(table: pa.Table) -> pa.Table:
        found, _ = _shingles(blocks.block_texts(table)[1], words)
        return blocks.asks(table["block"][0].as_py(), 1, *np.unique(found, return_counts=True), buckets, 4)

    def select(table: pa.Table, answers: pa.Table) -> pa.Table:
        """All sizes, and the sets of documents that can have partners, rare n-grams first."""
        table, texts = blocks.block_texts(table)
        found, doc = _shingles(texts, words)
        everywhere = blocks.heard(answers, 1)[0][np.unique(found, return_inverse=True)[1]] if len(found) else np.zeros(0, "<u4")
        sizes = np.bincount(doc, minlength=len(texts))
        shared = np.bincount(doc[everywhere > 1], minlength=len(texts))
        partners = (shared >= _needed(sizes, percent)) & (sizes > 0)
        order = np.lexsort((found, everywhere, doc))
        found, doc = found[order], doc[order]
        cuts = np.r_[0, np.cumsum(sizes)]
        marks = [np.diff(np.r_[np.uint64(0), np.cumsum(scramble(found ^ np.uint64(salt)))][cuts]) for salt in (1, 2)]
        return pa.table(
            {
                "key": table["key"],
                "size": pa.array(sizes.astype(np.int64)),
                "mark1": pa.array(marks[0].view(np.int64)),
                "mark2": pa.array(marks[1].view(np.int64)),
                "items": binaries(found[partners[doc]], np.where(partners, sizes, 0)),
            }
        )

    asked = dealt.groupBy("block").applyInArrow(count, blocks.ASKS)
    schema = f"key {kind}, size long, mark1 long, mark2 long, items binary"
    sets = blocks.with_answers(dealt, blocks.answered(asked, 4), select, schema).checkpoint()

    # Equal sets are one row of the matrix, named by their smallest key.
    likely = sets.where("octet_length(items) > 0 AND key IS NOT NULL")
    classes = likely.groupBy("size", "mark1", "mark2").agg(F.min("key").alias("name"), F.first("items").alias("items")).checkpoint()
    rows = classes.select("name", "size", "items")
    members = likely.join(classes.select("size", "mark1", "mark2", "name"), ["size", "mark1", "mark2"]).select("key", "name")

    def heads(batches):
        """The first n-grams of each set, once for each of the two size classes in which partners meet."""
        for batch in batches:
            size = batch["size"].to_numpy()
            # A little coarser than the bound, so that rounding keeps partners in neighbouring classes.
            level = (np.log(size) / -np.log(min(percent, 99) / 100.1)).astype(np.int64)
            first = size - _needed(size, percent) + 1
            items = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_buffer(), np.int64)[:n] for x, n in zip(batch["items"], first))])
            row = np.repeat(np.arange(len(size)), first)
            names = batch["name"].take(pa.array(row))
            for step in (0, 1):
                yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(level[row] + step), names], ["item", "level", "name"])

    met = rows.mapInArrow(heads, f"item long, level long, name {kind}")
    hubs = met.groupBy("item", "level").agg(F.min("name").alias("hub"), F.max("name").alias("last")).where("hub < last")
    meetings = met.join(hubs, ["item", "level"]).where("name <> hub").select("name", "hub").distinct()
    families = connected_components(meetings, "name", "hub").withColumnRenamed("node", "name")

    # A family that is too large for one cell is cut into parts, and each pair of parts is a cell.
    counted = families.join(rows.select("name", "size"), "name").groupBy("component").agg(F.count("*").alias("docs"), F.sum("size").alias("grams")).checkpoint()
    total = counted.agg(F.sum("docs"), F.sum("grams")).first()
    parts = F.ceil(F.greatest(F.col("docs") / (CELL_DOCS // 2), F.col("grams") / (CELL_ITEMS // 2))).cast("int")
    cells = max(1, (total[0] or 0) // (CELL_DOCS // 8), (total[1] or 0) // (CELL_ITEMS // 8))
    small = F.pmod(F.xxhash64("component"), F.lit(cells)).cast("string")
    placed = (
        rows.join(families.join(counted, "component"), "name")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.when(F.col("parts") == 1, small).otherwise(F.concat_ws(" ", "component", F.least("part", "other"), F.greatest("part", "other"))))
        .select("cell", "name", "part", "items")
    )

    def multiply(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["items"]]
        links = _linked(found, table["part"].to_numpy(), percent)
        a, b = (pa.array([x[i] for x in links], pa.int64()) for i in (0, 1))
        return pa.table({"a": table["name"].take(a), "b": table["name"].take(b)})

    links = placed.groupBy("cell").applyInArrow(multiply, f"a {kind}, b {kind}")
    groups = members.join(connected_components(links, "a", "b").withColumnRenamed("node", "name"), "name", "left")
    groups = groups.groupBy("key").agg(F.min(F.coalesce("component", "name")).alias("component"))
    return sets.join(groups, "key", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller key, unchanged.

    Rows that share a key stay or go together.
    """
    groups = near_duplicate_groups(docs, key, text, words, percent)
    copies = groups.where(F.col("component_id") < F.col(key)).select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
