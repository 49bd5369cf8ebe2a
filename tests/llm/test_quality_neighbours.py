"""Neighbour votes: accuracy on held-out documents, and odd inputs."""

import numpy as np
from pyspark.sql import functions as F

from dockline.llm import quality_neighbours as qn


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = qn.quality_score_report(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = {r.quality: r.right for r in rows.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.9, right


def test_vote_is_an_exact_weighted_share():
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    judges = qn.Judges(np.ones(5), np.eye(5), unit(rng.normal(size=(40, 5))), rng.integers(0, 2, 40).astype(float))
    texts = rng.normal(size=(7, 5))
    for row, got in zip(unit(texts), judges.vote(texts)):
        near = sorted(((row @ v, y) for v, y in zip(judges.vectors, judges.labels)), reverse=True)[: qn.NEIGHBOURS]
        weights = [np.exp(20 * (s - 1)) for s, _ in near]
        assert np.isclose(got, sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights))


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (4, "ab cd " * 30000), (4, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    some = spark.createDataFrame([(3, 0), (4, 1), (4, 1), (9, None)], "doc_id long, quality int")
    for labels in (none, some):
        scores = [r[0] for r in docs.select(qn.neighbour_score("text", qn.fit_judges(docs, labels))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
