"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from dockline.llm import jaccard_join as jj


def brute_force(docs, percent=90, words=3):
    """(n_shingles, component) of each id, by comparing every pair of texts."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text in docs:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[key] = {tuple(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {key: (len(s), group[key]) for key, s in sets.items()}


@pytest.mark.parametrize(("cell_docs", "cell_items"), [(16, 1 << 22), (4096, 1500)])
def test_matches_brute_force(spark, monkeypatch, cell_docs, cell_items):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7)))
    text = lambda n: [word() for _ in range(n)]
    base, passage = text(150), text(60)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "two one", "one two three", "One\ttwo\nthree", "one two three four", "É b c", "é b c"]
    for _ in range(60):  # copies of copies, some of them further than the bound from their source
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
        if rng.random() < 0.3:
            base = copy
    texts += [" ".join(text(30) + passage + text(5)) for _ in range(15)] + [" ".join(passage)] * 3 + [" ".join(passage[:-k]) for k in range(1, 9)]
    # Two words that many polynomial hashes take for equal.
    thue = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts += [" ".join([*base[:30], thue]), " ".join([*base[:30], thue.translate(str.maketrans("ab", "ba"))])]
    docs = [(i + 3, t) for i, t in enumerate(texts)]
    monkeypatch.setattr(jj.blocks, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(jj, "CELL_DOCS", cell_docs)
    monkeypatch.setattr(jj, "CELL_ITEMS", cell_items)
    rows = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, size int, name string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.near_duplicate_groups(rows).collect()}
    assert got == brute_force(docs)


def test_empty_table_and_repeated_rows(spark):
    assert jj.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (1, "a b c d"), (None, "a b c d"), (5, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jj.near_duplicate_groups(rows).collect())
    assert got == [(0, 2, None), (1, 2, 1), (2, 2, 1), (2, 2, 1), (5, 0, 5)]
