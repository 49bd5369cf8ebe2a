"""Filter web pages by fixed rules and by the reputation of their hosts.

A host's share of bad pages is estimated from judged pages. Hosts with few of them lean
on their registered domain, domains on their suffix, and suffixes on all pages: each
level is the beta prior of the next, and its strength is estimated from how much
the groups of that level differ. A host without judged pages gets what the nearest
level with some predicts for a new host, which is less certain. A page is blocked when even the lower bound of its host's
bad share is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.plans.pipeline import shared_storage

# Host and path beginnings with their verdict; the longest that fits decides.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Suffixes of more than one label under which owners register domains.
SUFFIXES = (
    *("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "org.nz", "co.za"),
    *("ac.jp", "co.jp", "ne.jp", "or.jp", "co.kr", "co.in", "com.cn", "com.hk", "com.sg", "com.tw"),
    *("com.ar", "com.br", "org.br", "com.mx", "com.tr", "com.ua", "co.il", "co.id", "com.my", "com.pl"),
)
MAX_BAD_SHARE = 0.5
# Standard deviations between a host's estimate and its bound.
CAUTION = 1.64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the given one or a parent domain of it and whose path begins the given one, else null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _ending(host: Column, more: int, suffixes: Sequence[str]) -> Column:
    """A host's suffix with so many more labels before it: the longest of ``suffixes`` that fits, else the last label."""
    found = F.substring_index(host, ".", -1 - more)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        fits = F.substring_index(host, ".", -labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        found = F.when(fits, F.substring_index(host, ".", -labels - more)).otherwise(found)
    return found


def host_reputation(judged: DataFrame, host: str = "host", bad: str = "bad", others: DataFrame | None = None, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Rows (host, share, doubt) for each host: the mean of its expected share of bad pages and the standard deviation.

    ``judged`` has a row for each judged page with its host and whether it is bad. Rows
    with a null in either do not count. ``others`` has rows (host) of further hosts to rate;
    null and empty ones are left out. The suffix is the longest of ``suffixes`` that
    ends a host, else its last label, and the registered domain has one label more.
    """
    pages = judged.where(F.col(host).isNotNull() & F.col(bad).isNotNull())
    wider = {name: _ending(F.col("host"), more, suffixes) for name, more in (("domain", 1), ("suffix", 0))}
    level = pages.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col(bad).cast("double")).alias("k"))
    level = level.withColumns(wider).checkpoint()
    n, k = level.agg(F.sum("n"), F.sum("k")).first()
    # One more good and bad page each, so that no share is 0 or 1.
    total = (n or 0) + 2
    overall = ((k or 0) + 1) / total
    above = level.select("suffix").distinct().select(F.lit("").alias("top"), "suffix").select("top").distinct().withColumn("mean", F.lit(overall))
    parent, rated, strengths = "top", {}, []
    for name in ("suffix", "domain", "host"):
        groups = level.withColumn("top", F.lit("")).groupBy(name, parent).agg(F.sum("n").alias("n"), F.sum("k").alias("k")).join(above, parent).checkpoint()
        spread = F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("mean"), 2) / (F.col("mean") * (1 - F.col("mean")))
        seen, pairs = groups.agg(F.sum(spread - 1), F.sum(F.col("n") - 1)).first()
        # How alike the pages of one group are; the prior counts as so many pages as make groups differ that much.
        alike = min(max((seen or 0) / pairs if pairs else 0.1, 0.001), 0.9)
        strength = 1 / alike - 1
        mean = (F.col("k") + strength * F.col("mean")) / (F.col("n") + strength)
        above = rated[name] = groups.select(F.col(name), mean.alias("mean"), (F.col("n") + strength).alias("weight"))
        strengths.append(strength)
        parent = name
    known = above.select("host", F.col("mean").alias("share"), F.sqrt(_variance(F.col("mean"), F.col("weight"))).alias("doubt"))
    if others is None:
        return known

    def predicted(mean: Column, weight: Column, below: Sequence[float]) -> Column:
        """Share and doubt of a new host, from the nearest judged level and the priors' strengths below it."""
        variance = _variance(mean, weight)
        for strength in below:
            variance = (mean * (1 - mean) + strength * variance) / (strength + 1)
        return F.struct(mean.alias("share"), F.sqrt(variance).alias("doubt"))

    new = others.where("host <> ''").select("host").distinct().join(level.select("host"), "host", "left_anti").withColumns(wider)
    by_domain, by_suffix = (rated[x].select(x, predicted(F.col("mean"), F.col("weight"), strengths[at:]).alias(f"by_{x}")) for x, at in (("domain", 2), ("suffix", 1)))
    new = new.join(by_domain, "domain", "left").join(by_suffix, "suffix", "left")
    best = F.coalesce("by_domain", "by_suffix", predicted(F.lit(overall), F.lit(total), strengths))
    return known.union(new.select("host", best.alias("best")).select("host", "best.share", "best.doubt"))


def _variance(mean: Column, weight: Column) -> Column:
    """Variance of a share with a beta distribution that counts as ``weight`` pages."""
    return mean * (1 - mean) / (weight + 1)


def judge_urls(pages: DataFrame, judged: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str]] = RULES, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Each page's ``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``judged`` has rows (host, bad). Without a rule that fits, a page is blocked if its host's
    expected share of bad pages is over ``MAX_BAD_SHARE`` by ``CAUTION`` standard deviations, and
    allowed otherwise. Hosts without judged pages are rated by their domain, else their suffix,
    else all pages.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rated = host_reputation(judged, others=parts.select("host"), suffixes=suffixes)
    blocked = rated.where(F.col("share") - CAUTION * F.col("doubt") > MAX_BAD_SHARE).select("host", F.lit("block").alias("reputation"))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, said) for rule, said in rules), "reputation", F.lit("allow"))
    return parts.join(blocked, "host", "left").select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"))


def known_outcomes(pages: DataFrame, labels: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Rows (host, bad): what is known of the pages of each host.

    A page that a rule decides is as bad as the rule says. Others are judged by their label, where
    they have one: bad if of low quality or toxic. ``labels`` has the page's number as ``doc_id``.
    """
    parts = pages.select("page_id", url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = F.coalesce(*(F.when(matching_rule(F.col("host"), F.col("path"), rules) == rule, F.lit(said == "block")) for rule, said in rules))
    labelled = labels.select(F.col("doc_id").alias("page_id"), ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("label"))
    known = parts.join(labelled, "page_id", "left").select("host", F.coalesce(ruled, "label").alias("bad"))
    return known.where("bad IS NOT NULL AND host <> ''")


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all pages, by rules and by what rules and labels say about the other pages of the host."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    pages, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("pages", "labels"))
    return judge_urls(pages, known_outcomes(pages, labels))
