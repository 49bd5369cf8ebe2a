"""Url parts and rules case by case, and shrinkage of host reputations."""

from pyspark.sql import functions as F

from dockline.llm import url_filter as uf

URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "no scheme.com/en/": ("", "", None),
    "http://Example.COM/en/1?x=/fr/#top": ("example.com", "/en/1", "example.com/en/"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
    "https://a.www.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "http://a.com": ("a.com", "", None),
    "http://a.com?u=http://b.net/es/": ("a.com", "", None),
    "ftp://É.x.net/es/1#a?b": ("É.x.net", "/es/1", "net/es/"),
    "http://x.net/en/": ("x.net", "/en/", None),
    "://net/fr/": ("net", "/fr/", "net/fr/"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "host string, bad boolean")
    verdicts = dict(uf.RULES)
    for row in uf.judge_urls(pages, none).collect():
        url = list(URLS)[row.page_id]
        assert (row.host, row.path, row.rule) == URLS[url], url
        assert row.verdict == verdicts.get(row.rule, "allow")
    assert uf.judge_urls(pages.limit(0), none).collect() == []


def test_reputation_shrinks_to_the_domain(spark):
    rows = [("bad.spam.org", i % 10 > 0) for i in range(200)] + [("new.spam.org", True)] + [("new.good.org", True)]
    rows += [(f"h{k}.good.org", i == 0) for k in range(5) for i in range(40)] + [(None, True), ("x.org", None)]
    judged = spark.createDataFrame(rows, "host string, bad boolean")
    got = {r.host: r for r in uf.host_reputation(judged).collect()}
    assert abs(got["bad.spam.org"].share - 0.9) < 0.05 and got["h1.good.org"].share < 0.1
    assert got["new.good.org"].share < got["new.spam.org"].share and got["new.spam.org"].doubt > got["bad.spam.org"].doubt
    pages = spark.createDataFrame([(1, "http://bad.spam.org/"), (2, "http://new.good.org/"), (3, "http://other.org/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in uf.judge_urls(pages, judged).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_new_hosts_are_judged_by_their_domain(spark):
    rows = [(f"h{k}.spam.org", i > 0) for k in range(12) for i in range(30)] + [(f"h{k}.good.org", i == 0) for k in range(12) for i in range(30)]
    rows += [(f"h{k}.d{d}.bad", i > 0) for k in range(3) for d in range(12) for i in range(20)]
    judged = spark.createDataFrame(rows, "host string, bad boolean")
    urls = {"new.spam.org": "block", "new.good.org": "allow", "new.org": "allow", "new.bad": "block", "new.else": "allow", "": "allow"}
    pages = spark.createDataFrame([(i, f"http://{u}/") for i, u in enumerate(urls)], "page_id long, url string")
    assert {r.host: r.verdict for r in uf.judge_urls(pages, judged).collect()} == urls
    got = {r.host: r for r in uf.host_reputation(judged, others=spark.createDataFrame([(u,) for u in urls], "host string")).collect()}
    assert "" not in got and got["new.spam.org"].share > 0.9 and got["h1.spam.org"].doubt < got["new.spam.org"].doubt < got["new.org"].doubt


def test_owners_under_a_shared_suffix_are_apart(spark):
    rows = [(f"h{k}.{name}.co.uk", (i > 0) == (name < "n")) for name in ("bad", "ill", "new", "old") for k in range(8) for i in range(30)]
    judged = spark.createDataFrame(rows, "host string, bad boolean")
    pages = spark.createDataFrame([(1, "http://x.bad.co.uk/"), (2, "http://x.new.co.uk/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in uf.judge_urls(pages, judged).collect()} == {1: "block", 2: "allow"}
    pooled = uf.judge_urls(pages, judged, suffixes=()).collect()
    assert {r.verdict for r in pooled} == {"allow"}


def test_pages_decided_by_rules_judge_the_rest_of_their_host(spark, scratch):
    urls = [f"http://bad.net/{('es', 'fr')[i % 2]}/{i}" for i in range(40)] + ["http://bad.net/en/1", "http://new.bad.net/de/"]
    urls += [f"http://mixed.org.net/{('es', 'en', 'en')[i % 3]}/{i}" for i in range(60)] + ["http://fine.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    # Labels of the pages without a rule; the page in question has none.
    labels = spark.createDataFrame([(i, 1, 0) for i in range(42, 102)] + [(42, None, None)], "doc_id long, quality int, toxic int")
    pages.write.parquet(f"{scratch}/pages.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    found = [r for r in uf.url_report(spark, scratch).collect() if r.rule is None]
    assert {r.verdict for r in found if r.host.endswith("bad.net")} == {"block"}
    assert {r.verdict for r in found if not r.host.endswith("bad.net")} == {"allow"} and len(found) == 43


def test_estimates_follow_the_plain_formulas(spark):
    """One suffix and one domain, so that the host level can be worked out by hand."""
    counts = {"a.x.org": (40, 30), "b.x.org": (10, 1), "c.x.org": (2, 2)}
    judged = spark.createDataFrame([(h, i < k) for h, (n, k) in counts.items() for i in range(n)], "host string, bad boolean")
    n, k = 52, 33

    def shrunk(groups, mean_of):
        seen = sum(n * (k / n - mean_of) ** 2 / (mean_of * (1 - mean_of)) - 1 for n, k in groups)
        alike = min(max(seen / sum(n - 1 for n, _ in groups), 0.001), 0.9)
        strength = 1 / alike - 1
        return [((k + strength * mean_of) / (n + strength), n + strength) for n, k in groups]

    (suffix, _), = shrunk([(n, k)], (k + 1) / (n + 2))
    (domain, _), = shrunk([(n, k)], suffix)
    want = dict(zip(counts, shrunk(list(counts.values()), domain)))
    for r in uf.host_reputation(judged).collect():
        mean, weight = want[r.host]
        assert abs(r.share - mean) < 1e-9 and abs(r.doubt - (mean * (1 - mean) / (weight + 1)) ** 0.5) < 1e-9
