"""Fill-in-middle: cuts against a regular expression, and every text back from its output."""

import hashlib
import random
import re

import numpy as np
import pytest

from dockline.llm import fill_in_middle as fim

TEXTS = [
    None, "", " ", "word", "two words", "ünï çödé 🚲 text", "🚲" * 9, "a\nb\r\n\tc\x0b", "holds <P> a mark", "<S>", "<M", "x<", ">P<S", "<<<>>>",
    "long " * 20_000, "abc" * 50_000, "9" * 30_000,
]


def expected(key, text, seed=1):
    """The same rearrangement, with the units spelled out."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return key, n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    spm = h[3] % 100 < 20
    return key, n, "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    made = ["".join(rnd.choices("ab Zé🚲.\n<PSM>", k=rnd.randrange(80))) for _ in range(400)]
    rows = list(enumerate(TEXTS + made)) + [(3, "word"), (3, "word"), (3, "another text"), (None, "no key here")]
    return rows


def test_output_and_round_trip(spark, rows):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, form string, n int")
    found = fim.fill_in_middle(docs)
    got = found.select("*", fim.restored("output", "form").alias("back")).collect()
    order = lambda r: (str(r[0]), r[-1])
    want = sorted((expected(k, t) for k, t in rows), key=order)
    assert sorted((tuple(r)[:6] for r in got), key=order) == want
    assert sorted((str(r.doc_id), r.back) for r in got) == sorted((str(k), t or "") for k, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_every_rank_of_a_skip_list():
    rnd = np.random.default_rng(3)
    counts = np.array([0, 1, 7, 8, 9, 64, 65, 700, 0])
    widths, first = rnd.integers(1, 50, counts.sum()), np.r_[0, np.cumsum(counts)]
    lists = fim.SkipLists(widths, first)
    for share in np.linspace(0, 1, 40):
        ranks = np.round(counts * share).astype(int)
        assert lists.positions(ranks).tolist() == [widths[a : a + r].sum() for a, r in zip(first, ranks)]
    assert len(lists.lanes) == 4


def test_another_seed_cuts_elsewhere(spark):
    docs = spark.createDataFrame([(i, "some words to cut, again and again") for i in range(50)], "doc_id long, text string")
    one, two = ([r.output for r in fim.fill_in_middle(docs, seed=s).orderBy("doc_id").collect()] for s in (1, 2))
    assert one != two


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).collect() == []
