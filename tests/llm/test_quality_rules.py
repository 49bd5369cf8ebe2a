"""Line labelling: counts against plain Python, decoding against all paths, and verdicts on held-out documents."""

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dockline.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\n", "one", "é ü\nsame line\nsame line \nsame line\n \n\nsame line", "# a|b <c> $5 100%\r\nx\x0by", "a b c d e f g h i " * 4, "w " * 60, "a b c d e f g h\n" * 2 + "tail"]


def counts(text):
    words = WORD.findall(text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(inside)]


def test_counts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = qr.LineModel(np.ones(11), np.zeros((2, 2)))
    for r in docs.select("doc_id", qr.line_quality("text", model).alias("q")).collect():
        n, *_, repeated = want = counts(TEXTS[r.doc_id])
        assert [r.q[name] for name in qr.STATS] == want, r.doc_id
        assert r.q.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert r.q.kept == (not r.q.base_failed)


def test_long_lines_made_to_collide_differ(spark):
    """The Thue-Morse word and its complement are equal to many polynomial hashes."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    text = "\n".join(["a few words before", word, word.translate(str.maketrans("ab", "ba")), word])
    found = spark.createDataFrame([(text,)], "t string").select(qr.line_quality("t", qr.LineModel(np.ones(11), np.zeros((2, 2)))).alias("q")).first().q
    assert found.n_dup_lines == 1


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    doc = np.repeat([0, 1, 3, 4], [1, 6, 4, 1])
    traits, model = rng.normal(size=(len(doc), 11)), qr.LineModel(rng.normal(size=11), rng.normal(size=(2, 2)))
    got, gain = model.content(doc, traits), traits @ model.weights
    for d in np.unique(doc):
        at = np.flatnonzero(doc == d)
        score = lambda path: sum(gain[i] * m for i, m in zip(at, path)) + sum(model.steps[a, b] for a, b in zip(path, path[1:]))
        assert tuple(got[at]) == max(itertools.product((0, 1), repeat=len(at)), key=score)


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = qr.fit_from_labels(docs, labels.where(~held_out))
    judged = docs.join(labels.where(held_out), "doc_id").select("quality", qr.line_quality("text", model).alias("found"))
    # Judges do not mind short texts, the word minimum does.
    right = judged.where("found.n_words >= 20").groupBy("quality").agg(F.avg((F.col("found.kept") == (F.col("quality") == 1)).cast("int")).alias("right"))
    right = {r.quality: r.right for r in right.collect()}
    assert right[1] > 0.99 and right[0] > 0.97, right


def test_lines_of_a_mixed_page(spark, data_dir):
    """The marks of a page with menu, article and footer, set by hand. The page is made up for the test."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = qr.fit_from_labels(docs, labels)
    article = [
        "The river rose again in the night, and the people of the village carried what they could to the old mill on the hill.",
        "By morning the water stood at the church door, and only the roofs of the lower houses were dry.",
        "Nobody was hurt, but it will take weeks until the school can open, the mayor said on Tuesday.",
    ]
    menu, footer = ["HOME | NEWS | SPORT | LOGIN", "*** SALE *** SALE *** 50% OFF!!!"], ["SHARE!! TWEET!! PRINT!!", "TERMS | PRIVACY | CONTACT | © 2026"]
    page = [*menu, *article, *footer]
    _, texts = next(qr.runs(pa.array(["\n".join(page), article[0], "\n".join(menu)])))
    _, doc, _, traits = qr.describe(texts)
    marks = model.content(doc, traits)
    assert marks.tolist() == [False] * 2 + [True] * 3 + [False] * 2 + [True] + [False] * 2
    share = spark.createDataFrame([("\n".join(page),)], "t string").select(qr.line_quality("t", model).getField("content_share")).first()[0]
    assert 0.5 < share < 1


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "all good words " * 3 + " ".join(map(str, range(30)))), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.doc_id for r in qr.keep_content(docs, labels).collect()] == [1]
    assert qr.keep_content(docs.limit(0), labels).collect() == []
