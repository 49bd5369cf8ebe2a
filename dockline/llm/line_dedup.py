"""Remove lines that many sites share.

How many sites carry a line is estimated by one HyperLogLog sketch for each line, merged
by aggregation. Only lines whose estimate is near the threshold are counted exactly. A
document that consists mostly of such lines is either boilerplate or a copy of another
document. Copies, which are looked for among such documents, stay whole for
document-level deduplication to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.jaccard_join import near_duplicate_groups
from dockline.plans.pipeline import shared_storage

MIN_SITES = 6
# Share of a document's characters above which its widespread lines stay if it is a copy.
MAX_COPY_SHARE = 0.5
# The same share above which a document may be the other one of such a copy, which has a little less of them.
MIN_OTHER_SHARE = 0.25
# Copies share so many per cent of their runs of so many words.
COPY_PERCENT = 80
COPY_WORDS = 5
# 2**10 registers give a standard error of about 3 %; estimates within three of these are counted exactly.
SKETCH_BITS = 10
NEAR = 0.1
# Tasks over which the carriers of one line are dealt when lines are looked up.
SHARES = 64


def _carriers(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose hash is one of ``wanted``, which are few and distinct."""
    wanted = wanted.select("hash", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share"))
    dealt = lines.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)))
    return dealt.join(wanted, ["hash", "share"]).drop("share")


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes of lines that at least ``min_sites`` distinct sites carry, from rows (hash, site). Null sites do not count."""
    spread = lines.groupBy("hash").agg(F.count("site").alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch")).where(F.col("n") >= min_sites)
    spread = spread.select("hash", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR) - 1).checkpoint()
    sure = F.col("sites") > min_sites * (1 + NEAR) + 1
    near = _carriers(lines, spread.where(~sure)).distinct().groupBy("hash").agg(F.count("site").alias("sites"))
    return spread.where(sure).select("hash").union(near.where(F.col("sites") >= min_sites).select("hash"))


def _copied_texts(texts: DataFrame, likely: DataFrame) -> DataFrame:
    """The digests of texts that two documents hold, or that are much like another text.

    ``texts`` has rows (key, digest, text), ``likely`` a row (owner, digest) for each document to compare.
    Of equal texts, only that of the smallest owner is read on.
    """
    held = likely.groupBy("digest").agg(F.count("*").alias("docs"), F.min("owner").alias("owner")).checkpoint()
    first = held.select(F.col("digest").alias("wanted"), "owner")
    bodies = texts.join(first, (F.col("digest") == F.col("wanted")) & F.col("key").eqNullSafe(F.col("owner")), "left_semi")
    bodies = bodies.select("digest", "text").dropDuplicates(["digest"]).checkpoint()
    groups = near_duplicate_groups(bodies, "digest", "text", COPY_WORDS, COPY_PERCENT)
    near = groups.where("component_id <> digest").select(F.explode(F.array("digest", "component_id")).alias("digest"))
    return held.where("docs > 1").select("digest").union(near).distinct()


def remove_widespread_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites carry; all other columns stay.

    Lines are compared without white space at their ends; blank lines stay. A document of
    which such lines make up more than ``MAX_COPY_SHARE`` of the characters keeps them if
    it is a copy of a document with another key, or nearly one.
    Null and empty texts stay as they are. Rows with equal keys are judged by their own texts.
    """
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))
    each = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.length(text).alias("length"), F.col(site).cast("string").alias("site"), F.posexplode(trimmed).alias("at", "line"))
    lines = each.where("line <> ''").select("key", "digest", "length", "site", "at", F.xxhash64("line").alias("hash"), F.length("line").alias("size")).checkpoint()
    common = widespread_lines(lines.select("hash", "site"), min_sites)
    held = _carriers(lines, common).groupBy(F.col("key").alias("owner"), "digest", "length")
    # Repeated rows hold the same places, which count once.
    held = held.agg(F.collect_set(F.struct("at", "size")).alias("common"))
    share = F.aggregate("common.size", F.lit(0), lambda a, b: a + b) / F.col("length")
    held = held.select("owner", "digest", F.col("common.at").alias("common_lines"), share.alias("share")).checkpoint()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    copied = _copied_texts(texts, held.where(F.col("share") > MIN_OTHER_SHARE).select("owner", "digest"))
    copied = copied.select(F.col("digest").alias("copied"))
    cut = held.join(copied, (F.col("digest") == F.col("copied")) & (F.col("share") > MAX_COPY_SHARE), "left_anti").withColumnRenamed("digest", "owner_digest")
    texts = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    same = F.col("key").eqNullSafe(F.col("owner")) & (F.col("digest") == F.col("owner_digest"))
    body = F.col("row").getField(text)
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda line, at: ~F.array_contains("common_lines", at)), "\n")
    changed = F.when(F.col("common_lines").isNotNull(), kept).otherwise(body)
    return texts.join(cut, same, "left").select(F.col("row").withField(text, changed).alias("row")).select("row.*")


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that six or more sources carry."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    return remove_widespread_lines(spark.read.parquet(f"{root}/documents.parquet"))
