"""Find credentials in texts through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams that
every match must contain. An inverted index of each batch of texts answers it by
intersecting postings, and only the texts that remain are searched. A rule without
mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.packed import Texts, nested, runs


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length of one of its groups for a match to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
    # Formats that services publish for their own tokens.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
BASE_KINDS = ("assign", "access", "hex")

# Alternatives kept apart while a query is derived; beyond that, texts before and after are queried separately.
_BRANCHES = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; each match contains all of at least one set. An empty set admits every text."""

    def follow(nodes, states):
        for kind, value in nodes:
            if kind is op.LITERAL:
                letters = [chr(value).lower()]
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
                letters = sorted({chr(v).lower() for _, v in value})
            elif kind is op.SUBPATTERN:
                states = follow(value[3], states)
                continue
            elif kind is op.BRANCH:
                states = set().union(*(follow(branch, states) for branch in value[1]))
                continue
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                states = states | follow(value[2], states)
                continue
            elif kind is op.MAX_REPEAT and value[0] > 0:
                states = {(grams, "") for grams, _ in follow(value[2], states)}
                continue
            else:
                states = {(grams, "") for grams, _ in states}
                continue
            if len(states) * len(letters) > _BRANCHES:
                states = {(grams, "") for grams, _ in states}
                continue
            grown = {(grams, tail + x) for grams, tail in states for x in letters}
            states = {(grams | {tail[-3:]} if len(tail) > 2 else grams, tail[-2:]) for grams, tail in grown}
        return states

    found = {grams for grams, _ in follow(_parser.parse(pattern), {(frozenset(), "")})}
    return sorted((g for g in found if not any(other < g for other in found)), key=sorted)


class _Index:
    """Postings of the trigrams that some rule asks for, over the texts of one run."""

    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32

    def __init__(self, grams: frozenset[str]):
        self.grams = sorted(g for g in grams if g.isascii())
        self.slot = np.zeros(1 << 24, np.uint16)
        self.slot[[int.from_bytes(g.encode(), "big") for g in self.grams]] = np.arange(1, len(self.grams) + 1)

    def add(self, texts: Texts) -> dict[str, np.ndarray]:
        data = self.lower[texts.data]
        slots = self.slot[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(slots)
        docs = np.searchsorted(texts.offsets, at, "right") - 1
        return {g: np.unique(docs[slots[at] == i + 1]) for i, g in enumerate(self.grams)}


def secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """All matches in a text as an array of (kind, start, end), by start and then by the rules' order.

    A rule's matches are its pattern's leftmost non-overlapping ones whose named group is
    long enough; shorter ones are dropped without another try. Positions count code points, the
    end is exclusive. Null and empty texts give an empty array.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    patterns = [re.compile(rule.pattern, re.A | (re.I if rule.any_case else 0)) for rule in rules]
    needed = frozenset().union(*(grams for query in queries for grams in query))

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(column: pa.Array) -> pa.Array:
        found, index = [], _Index(needed)
        for base, texts in runs(column):
            postings = index.add(texts)
            everything = np.arange(len(texts))
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                parts = [reduce(np.intersect1d, (postings[g] for g in grams if g in postings), everything) for grams in query]
                for doc in np.unique(np.concatenate(parts)).tolist():
                    text = column[base + doc].as_py() or ""
                    for m in pattern.finditer(text):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found.append((base + doc, m.start(), order, m.end()))
        found.sort()
        counts = np.bincount(np.array([x[0] for x in found], np.int64), minlength=len(column))
        columns = [pa.array([rules[x[2]].kind for x in found], pa.string()), *(pa.array([x[i] for x in found], pa.int32()) for i in (1, 3))]
        return nested(pa.StructArray.from_arrays(columns, ["kind", "start", "end"]), counts)

    return scan(F.col(text) if isinstance(text, str) else text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, where they stand, and a digest of the basic kinds' spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", secrets("text").alias("found"))
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    counts = [F.size(F.filter("found", lambda s: s.kind == k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
