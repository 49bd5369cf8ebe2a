"""Line removal against exact counts of sites."""

import random

from dockline.llm import line_dedup as ld


def test_matches_exact_counts(spark):
    rng = random.Random(9)
    shared = [f"shared line {k} carried by some sites" for k in range(30)]
    docs = []
    for i in range(400):
        body = [f"own line {i} {k} with words of its own and quite a lot of them" for k in range(9)]
        for _ in range(3):
            body.insert(rng.randrange(9), rng.choice(["", " "]) + shared[min(int(rng.expovariate(0.12)), 29)])
        docs.append((i, "\n".join(body), f"site{rng.randrange(14)}", "x"))
    docs += [(900 + i, "\n".join(shared[:3]), f"site{i}", "x") for i in range(3)] + [(990, None, "a", None), (991, "", None, "x"), (992, "\n \n", "b", "x"), (0, docs[0][1], None, "x")]
    sites = {}
    for _, text, site, _ in docs:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    common = {line for line, where in sites.items() if line and len(where - {None}) >= 6}
    assert 3 < len(common) < 30

    def expected(text):
        lines = (text or "").split("\n")
        gone = [line for line in lines if line.strip() in common]
        if text is None or sum(len(line.strip()) for line in gone) > 0.5 * len(text):
            return text
        return "\n".join(line for line in lines if line.strip() not in common)

    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, hash string")
    got = ld.remove_widespread_lines(frame)
    assert got.columns == frame.columns
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in spark.createDataFrame([(k, expected(t), s, h) for k, t, s, h in docs], frame.schema).collect())


def test_repeated_rows_lose_their_boilerplate(spark):
    shared = "accept all cookies now"
    docs = [(i, f"{shared}\n{i} is a text of its own that is over twice as long as that", f"site{i}") for i in range(8)]
    docs += 2 * docs[:1] + 3 * [(None, docs[1][1], "site1")]
    got = ld.remove_widespread_lines(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in got) == sorted(t.split("\n")[1] for _, t, _ in docs)


def test_only_copies_keep_widespread_lines(spark):
    menu = [f"menu entry {k} of a template that many sites use" for k in range(6)]
    article = [f"sentence {k} of an article about {k * k} things that was sent to all papers" for k in range(12)]
    # Pages that are mostly template, with different remainders, and one that is nothing else.
    docs = [(i, "\n".join([*menu[: i % 6], *menu[i % 6 + 1 :], " ".join(f"w{i}x{k}" for k in range(15))]), f"site{i}") for i in range(8)] + [(8, "\n".join(menu[1:3]), "site8")]
    docs += [(20 + i, "\n".join([*article, f"printed in town {i}"][: 12 + i % 2]), f"paper{i}") for i in range(8)]
    docs += 2 * [docs[8]]
    got = ld.remove_widespread_lines(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    want = [(i, t if i >= 20 else "" if i == 8 else t.split("\n")[-1]) for i, t, _ in docs]
    assert sorted((r.doc_id, r.text) for r in got) == sorted(want)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, source string")
    assert ld.remove_widespread_lines(frame).collect() == []
