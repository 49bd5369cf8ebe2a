"""Filter audit: tries against dictionaries, and every figure against removing documents one by one."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from dockline.llm import filter_audit as fa


def test_trie_holds_all_texts():
    rnd = random.Random(2)
    texts = {bytes(rnd.choices(b"ab\xc3\n", k=rnd.randrange(12))) for _ in range(2000)} | {b"", b"x" * 100_000, b"x" * 70_000 + b"y"}
    trie = fa.Trie()
    for text in texts:
        node = trie.terminal(text)
        assert node.parts is None
        node.parts = {text: 1}
    assert all(trie.terminal(text).parts == {text: 1} for text in texts)
    assert {text for text, node in trie.terminals() if node.parts == {text: 1}} == texts
    assert trie.size < sum(map(len, texts))


def brute_force(docs, labels):
    texts = [(key, text or "", part or "") for key, text, part in docs]
    least = {}
    for key, text, _ in texts:
        if key is not None:
            least[text] = min(key, least.get(text, key))
    fails = []
    for key, text, part in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": key is not None and key > least[text],
        }
        mine = [x for x in labels if x[0] == key and key is not None]
        fails.append((part, {f for f in failed if failed[f]}, any(q == 1 for _, q, _ in mine), any(t == 1 for _, _, t in mine)))
    rows, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {part for part, *_ in fails}:
            left = [x for x in fails if x[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                only = sum(x[0] == part and x[1] == {f} for x in fails)
                rows[part, order, step] = [len(left), len(removed), sum(f in x[1] for x in gone), only, sum(x[2] for x in removed), sum(x[3] for x in removed)]
                gone += removed
                shapley[part, f] += len(removed)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


@pytest.mark.parametrize("small", [False, True])
def test_every_order_against_brute_force(spark, monkeypatch, small):
    if small:  # many tries, filled and emptied again and again
        monkeypatch.setattr(fa, "TRIE_BYTES", 2000)
    rnd = random.Random(4)
    pool = ["", None, "short", "Short", "WORD " * 250, "one # " * 30, "word " * 300, "é " * 10, "a|b"]
    pool += [" ".join(f"{rnd.choice('abcX')}{rnd.randrange(400)}" for _ in range(rnd.choice((150, 260)))) for _ in range(12)]
    pool += ["shared beginning " * 20 + x for x in ("", "a", "b", "ab\n")]
    docs = [(i, rnd.choice(pool), rnd.choice(["s1", "s2", "", None])) for i in range(300)]
    docs += [(7, docs[7][1], docs[7][2])] * 3 + [(None, "short", "s1"), (None, "short", None), (-5, "short", "only one")]
    labels = [(i, rnd.choice((0, 1, None)), rnd.choice((0, 1, None))) for i in range(0, 300, 3)] + [(3, 1, 0), (3, 1, 0), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, source string, mask int, key string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = fa.audit_filters(table, marks, fa.text_filters(fa.F.coalesce("text", fa.F.lit("")))).collect()
    assert len(got) == 4 * 600
    assert set(map(tuple, got)) == brute_force(docs, labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fa.audit_filters(docs, marks, fa.text_filters(docs["text"])).collect() == []
