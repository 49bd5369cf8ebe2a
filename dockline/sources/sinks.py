"""Table writers.

Tables are Parquet folders. A write replaces the folder, so a rerun never appends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``path``, replacing whatever the folder held."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_marts(marts: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace each mart as ``<root>/<name>`` and register it as a SQL view.

    Returns the marts read back from storage; rerunning on unchanged input
    writes identical tables.
    """
    written = {}
    for name, df in marts.items():
        replace_table(df, f"{root}/{name}")
        written[name] = read_table(df.sparkSession, f"{root}/{name}")
    register_views(written)
    return written


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each table to SQL users as a temporary view of the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`replace_table`."""
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    An eager checkpoint runs the plan for its action and again to write the
    checkpoint files; caching it first lets the write read the cached rows.
    The cache is dropped once the files are written.
    """
    cached = df.persist()
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()
