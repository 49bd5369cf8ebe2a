"""Source mix: permutations, targets by hand, and whole blocks back from the mixed pieces."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dockline.llm import source_mix as sm


def test_permuted_is_a_permutation(spark):
    for size in (1, 2, 3, 10, 257):
        column = sm.permuted(F.col("id"), F.lit(size), F.lit("s"), F.lit(4))
        got = [r[0] for r in spark.range(size).select(column).collect()]
        assert sorted(got) == list(range(size))
    assert got != list(range(257))


def documents(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(20 + 37 * i % 400)), "abc"[i % 3]) for i in range(60)]
    rows += [(100 + i, "tiny text\x0b", None) for i in range(5)] + [(200, None, "a"), (201, " \n", "b"), (202, "", "only empty"), (100, "tiny text\x0b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("name", F.lit("x"))


def test_shares(spark):
    docs = documents(spark)
    rows = sm.mix_shares(docs, block_words=16).collect()
    assert len(rows) == docs.count() and sorted(map(tuple, rows)) == sorted(map(tuple, sm.mix_shares(docs.repartition(3), block_words=16).collect()))
    assert all(r.taken <= 3 * r.size for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.target, r.source_size] += r.size
        taken[r.target, r.source_size] += r.taken
    total = sum(r.size for r in rows)
    assert abs(sum(t for t, _ in taken) - total) < 1e-6
    for (target, size), words in taken.items():
        assert sizes[target, size] == size and target <= 3 * size and abs(words - target) <= 16
    # Weights go a: 5, b: 2, c: 1, "only empty": 5, null: 2. The last two stop at 0 and 36 words, the others share the rest.
    by_size = dict((s, t) for t, s in taken)
    assert by_size[12] == 36 and by_size[0] == 0


def test_mix_gives_the_shares(spark):
    docs = documents(spark)
    shares = Counter()
    for r in sm.mix_shares(docs, block_words=16).collect():
        shares[r.doc_id] += r.taken
    pieces = sm.mix_sources(docs, block_words=16).collect()
    got, blocks = Counter(), defaultdict(int)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for p in pieces:
        got[p.doc_id] += len(p.text.split())
        blocks[p.source, p.slot] += len(p.text.split())
        assert p.text in " ".join((texts[p.doc_id] or "").split())
    assert +got == +shares and max(blocks.values()) == 16


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert sm.mix_shares(docs).collect() == [] == sm.mix_sources(docs).collect()
