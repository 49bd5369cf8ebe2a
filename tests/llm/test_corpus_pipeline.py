"""The stages one after another: junk, copies and leaks go, clean documents stay."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], root).checkpoint())
        assert kept[-1].columns == docs.columns
    sizes = [frame.count() for frame in kept]
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0.5 * sizes[0]
    good = labels.where("quality = 1").join(docs.where(F.regexp_count("text", F.lit(r"\S+")) >= 20), "doc_id")
    assert good.join(kept[1], "doc_id", "left_anti").count() <= 0.01 * good.count()
    assert labels.where("quality = 0").join(kept[1], "doc_id").count() <= 2


def test_run(spark, data_dir):
    mixed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert mixed.where("text = ''").count() == 0 < mixed.count()
