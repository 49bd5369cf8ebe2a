"""Personal data against plain regular expressions. All identifiers here are made up for the test."""

import re

from dockline.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None,
    "",
    "é a.b@c.de_x@y.org, me@localhost a@b.c@d.e",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 or 0010.0.0.255 10.20.30.40.",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 7",
    "call +1 (555) 010-9999 or +12 34 or +49 (0) 30 1234 5678 90123456",
    "𝔘 +1 555 010 9999\n4111111111111111@mail.example.com",
    "1" * 20000 + " x" + "a" * 20000 + " @ 4111111111111111",
]


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(x) <= 255 for x in hit.split("."))
    if kind == "card":
        worth = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(w - 9 * (w > 9) for w in worth) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_known_forms(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, known int")
    every = {r.doc_id: [tuple(s) for s in r.spans] for r in pd.find_personal_data(docs).collect()}
    got = {i: [s for s in spans if s[0] != "context"] for i, spans in every.items()}
    # Too many digits make no card, but the same string is a known one elsewhere.
    assert every[4][-1] == ("context", 51, 67)
    for i, text in enumerate(TEXTS):
        if i == 7:
            assert [s[0] for s in got[i]] == ["card"]
            continue
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert got[i] == want, i


def test_context_finds_new_identifiers(spark):
    rows = [(i, f"some words, reach me at user{i}@mail.example.com today or version 2.{i} now") for i in range(40)]
    rows += [(50, "you can reach me at user50(at)mail today"), (50, "you can reach me at user50(at)mail today"), (51, "version 9.9 now")]
    got = {}
    for r in pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append([tuple(s) for s in r.spans])
    assert got[50] == [[("context", 20, 34)]] * 2 and got[51] == [[]] and len(got[3][0]) == 1


def test_one_fixed_word_is_enough(spark):
    rows = [(i, f"x{i % 7} tel: +1 555 010 {1000 + i} word{'abcdefgh'[i % 8] * (i // 8 + 1)} end") for i in range(40)]
    rows += [(50, "x tel: 555-0100 anything end"), (51, "x tel: 555-0177 else end")]
    # Half of what follows this word is no identifier.
    rows += [(100 + i, f"y from +1 555 020 {1000 + i} {'ijklmnop'[i % 8] * (i // 8 + 1)} end") for i in range(24)]
    rows += [(200 + i, f"y from 19{i + 10} {'qrstuvwx'[i % 8] * (i // 8 + 1)} end") for i in range(16)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[50] == [("context", 7, 15)] == got[51]
    assert not any(got[200 + i] for i in range(16))


def test_empty_table(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_text_full_of_numbers(spark):
    """Many matches lie in different parts of the arrays that hold them."""
    text = " ".join(f"é item {i} at 10.{i % 300}.3.{i % 250} tel: +1 555 {1000000 + i} no{i}@x.org" for i in range(3000))
    spans = pd.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
    assert [tuple(s) for s in spans if s.kind != "context"] == want
    known = [(a, b) for _, a, b in want]
    assert not any(s.start < b and a < s.end for s in spans if s.kind == "context" for a, b in known)
