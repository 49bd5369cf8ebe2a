"""Benchmark copies: planted and edited passages, and alignment against the textbook recurrence."""

import random

import numpy as np

from dockline.llm import decontaminate as dc


def smith_waterman(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = max(0, rows[i][j] + (1 if x == y else -1), rows[i][j + 1] - 1, rows[i + 1][j] - 1)
    return max(map(max, rows))


def test_alignment_matches_recurrence():
    rng = np.random.default_rng(2)
    pairs = [[rng.integers(0, 4, n).astype(np.uint64) * np.uint64(16) for n in rng.integers(1, 12, 2)] for _ in range(60)]
    assert list(dc.align([a for a, _ in pairs], [b for _, b in pairs])) == [smith_waterman(a, b) for a, b in pairs]


def test_finds_edited_copies_only(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]
    items = [text(rng.randint(14, 60)) for _ in range(12)]
    docs, want = [(0, None), (1, ""), (2, "One  two"), (3, "one two three"), (4, "one")], {(2, 92)}
    for i, item in enumerate(items):
        edited = list(item)
        for at in range(6, len(item), 9):
            edited[at] = "changed"
        del edited[3]
        for body in (item, edited, [w.upper() for w in item]):
            docs.append((len(docs), " ".join(text(rng.randint(0, 300)) + body + text(9))))
            want.add((len(docs) - 1, i))
        docs.append((len(docs), " ".join(text(80) + item[: len(item) // 3] + text(80))))
    bench = [*((i, " ".join(item)) for i, item in enumerate(items)), (90, None), (91, ""), (92, "one two"), (0, " ".join(items[0]))]
    docs = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(bench, "item_id long, text string")
    for part in (dc.PART_BYTES, 900):
        monkeypatch.setattr(dc, "PART_BYTES", part)
        found = dc.contaminated(docs, bench).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    kept = {r.doc_id for r in dc.without_benchmark(docs, bench).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {d for d, _ in want}


def test_finds_most_copies_with_a_quarter_of_the_words_changed(spark):
    rng = random.Random(5)
    text = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]
    items = [text(rng.randint(15, 60)) for _ in range(100)] + [text(10) for _ in range(20)]
    docs, least = [], {15: 0.95, 20: 0.9, 25: 0.75}
    for i, item in enumerate(items[:100]):
        for percent in least:
            edited = [text(1)[0] if rng.random() * 100 < percent else word for word in item]
            docs.append((percent, i, " ".join(text(40) + edited + text(40))))
    # Other texts that share a run of words with an item.
    docs += [(0, i, " ".join(text(40) + item[4:9] + text(40))) for i, item in enumerate(items)]
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = dc.contaminated(spark.createDataFrame([(k, t) for k, (_, _, t) in enumerate(docs)], "doc_id long, text string"), bench).collect()
    assert all(docs[r.doc_id][1] == r.item_id for r in found)
    share = {percent: sum(docs[r.doc_id][0] == percent for r in found) / 100 for percent in (0, *least)}
    assert share[0] == 0 and all(share[percent] >= want for percent, want in least.items()), share


def test_long_items_among_short_ones(spark):
    rng = random.Random(8)
    text = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]
    items = [text(n) for n in (6, 20, 3000, 45, 700, 9, 20)]
    edited = [[text(1)[0] if k % 11 == 7 else word for k, word in enumerate(item)] for item in items]
    docs = [(i, " ".join(text(500) + item + text(2000))) for i, item in enumerate(edited)]
    docs += [(10, " ".join(text(100) + sum(items, []) + text(100))), (11, " ".join(text(20000)))]
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = dc.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(7)} | {(10, i) for i in range(7)}


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert dc.contaminated(docs, bench.limit(0)).collect() == [] == dc.contaminated(docs.limit(0), bench).collect()
    assert [tuple(r) for r in dc.contaminated(docs, bench).collect()] == [(1, 1, 1.0)]
