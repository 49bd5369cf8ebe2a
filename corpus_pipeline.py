"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, root) and works on all that the one before it kept;
``root`` is the folder with the tables ``documents``, ``labels`` and ``benchmark``. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import decontaminate, jaccard_join, line_dedup, quality_rules, source_mix
from dockline.plans.pipeline import shared_storage


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return quality_rules.keep_content(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many sources carry."""
    return line_dedup.remove_widespread_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights, in blocks dealt over shards."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's result is written as Parquet to a new folder in the session's checkpoint
    folder (``spark.checkpoint.dir``), which all executors have to share, and stays there.
    """
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), f"{shared_storage(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
