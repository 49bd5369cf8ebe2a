"""Substring removal against a search over all pairs of positions."""

import hashlib
import random
from collections import Counter

from dockline.llm import substring_dedup as sd


def brute_force(texts, length):
    """Kept bytes and removed spans of each text, by counting every string of the given length."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = [i for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g), len(spans)))
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, long = text(45), text(400)
    texts = [None, "", "short", passage, text(30) + passage + text(10), text(7) + passage, text(7) + passage[:199], text(3) + passage[:200]]
    texts += [long, long, long[:900] + "X" + long[901:], long[37:], text(20) + long[100:700] + text(9) + long[300:800]]
    texts += ["ab" * 300, "a" * 700, text(5) + "a" * 200, text(60) * 3] + [text(120) for _ in range(10)]
    texts += [long[:k] + word() + long[k + 3 :] for k in range(50, 1500, 90)]
    monkeypatch.setattr(sd.blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(sd.blocks, "BUCKET_ITEMS", 500)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, kept string, block string")
    got = {r.doc_id: r for r in sd.remove_repeated_text(docs).collect()}
    assert len(got) == len(texts)
    for i, (size, kept, spans) in enumerate(brute_force(texts, 200)):
        assert (got[i].n_bytes, bytes(got[i].kept), len(got[i].removed)) == (size, kept, spans), i
        assert size - sum(s.end - s.start for s in got[i].removed) == len(kept)


def test_empty_table_and_repeated_keys(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sd.remove_repeated_text(docs).collect() == []
    same = "one text of its own " * 11
    docs = spark.createDataFrame([(1, same[:215]), (1, same[:215]), (None, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in sd.remove_repeated_text(docs).collect()) == [0, 0, 0]


def test_report_digest(spark, tmp_path):
    spark.createDataFrame([(7, "né\n")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = sd.repeated_text_report(spark, str(tmp_path)).first()
    assert tuple(row) == (7, 4, 0, 0, hashlib.sha256("né\n".encode()).hexdigest())
