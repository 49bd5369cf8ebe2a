"""Rearrange texts so that a model learns to fill in a missing middle.

Two random cuts divide a text into prefix, middle and suffix, and the middle moves to the
end. Cuts fall between units: runs of letters, and single other characters. The units of a
text form an indexable skip list. Each node of an express lane spans several of the lane
below and carries how many units and code points that is. A search goes down the lanes,
adding up these widths, and so turns a cut's rank among the units into a position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dockline.llm.packed import Texts, runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, how many stay plain, and how many of the others begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# Nodes of a lane that one node of the lane above spans.
STRIDE = 8

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def unit_widths(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each unit of all texts, and the index of each text's first unit."""
    letter, first_byte = _LETTER[texts.data], (texts.data & 0xC0) != 0x80
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    after_letter = np.r_[False, letter[:-1]] & ~edge[:-1]
    starts = np.flatnonzero(first_byte & ~(letter & after_letter))
    widths = np.add.reduceat(first_byte, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    return widths, np.searchsorted(starts, texts.offsets)


class SkipLists:
    """One indexable skip list for each text, searched side by side.

    A lane holds for each node its width in units and in code points; the nodes of one text
    are neighbours, and ``first`` tells where each text begins.
    """

    def __init__(self, points: np.ndarray, first: np.ndarray):
        units = np.ones(len(points), np.int64)
        self.lanes = [(units, points, first)]
        while (counts := np.diff(first)).max(initial=0) > STRIDE:
            above = np.r_[0, np.cumsum(-(-counts // STRIDE))]
            rank = np.arange(above[-1]) - np.repeat(above[:-1], np.diff(above))
            heads = np.repeat(first[:-1], np.diff(above)) + rank * STRIDE
            units, points, first = np.add.reduceat(units, heads), np.add.reduceat(points, heads), above
            self.lanes.append((units, points, first))

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        """How many code points of each text stand before the unit with the given rank."""
        node, left, passed = (np.zeros(len(ranks), np.int64) for _ in range(3))
        left += ranks
        for units, points, first in reversed(self.lanes):
            node *= STRIDE
            for _ in range(STRIDE):
                # A text's last node of a lane may be followed by another text's.
                inside = np.flatnonzero(first[:-1] + node < first[1:])
                at = (first[:-1] + node)[inside]
                fits = units[at] <= left[inside]
                moved, at = inside[fits], at[fits]
                left[moved] -= units[at]
                passed[moved] += points[at]
                node[moved] += 1
        return passed


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")]))
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    parts, draws = [np.zeros((3, 0), np.int64)], np.stack([one.to_numpy(False), other.to_numpy(False)])
    for base, texts in runs(text):
        points, first = unit_widths(texts)
        n, lists = np.diff(first), SkipLists(points, first)
        ranks = np.sort(draws[:, base : base + len(texts)] % (n + 1), 0)
        begin, end = lists.positions(ranks[0]), lists.positions(ranks[1])
        parts.append(np.stack([n, begin, end - begin]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, 1)], ["n", "prefix_chars", "middle_chars"])


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four random numbers under 2^32 for each key, always the same for one seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Each row's ``key``, ``n`` (units of its text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the
    text as it is, with null in place of the lengths. Empty and null texts are plain and empty,
    and so that the parts can be told apart, texts that hold one of the marks stay plain too.
    Cuts and form depend on the key and ``seed`` alone; rows with equal keys are cut at equal draws. A
    null key counts as an empty one. Other columns are left out.
    """
    one, other, keep, order = draws(F.col("key"), seed)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (keep % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    rows = rows.select("key", "text", form.alias("form"), _cuts("text", one, other).alias("cut"))
    begin, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), begin), F.substring("text", begin + 1, length)
    suffix = F.substring("text", begin + length + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    lengths = [F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name) for name in ("prefix_chars", "middle_chars")]
    return rows.select(F.col("key").alias(key), "cut.n", "form", *lengths, output.alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first = F.when(form == "psm", 1).otherwise(2)
    return F.when(form == "plain", output).otherwise(F.concat(F.get(parts, first), F.get(parts, F.lit(3)), F.get(parts, 3 - first)))


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text, and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
