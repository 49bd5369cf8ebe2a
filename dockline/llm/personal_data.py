"""Find personal data in texts: by its form, and by the words around it.

Email addresses, IP addresses, card and phone numbers are known by their form. They
seed a search for other identifiers: the word before an identifier, the word after it, and
both together each make a lexical pattern, patterns and the strings that they surround form a graph, and both
sides are scored in turn. A pattern is as good as the strings it surrounds, a string as
its best pattern. Strings with digits around which only good patterns stand are added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.plans.pipeline import shared_storage

# A match begins where a run of its first characters does, or where the last match ended; so long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CLUES = {"email": "@", "ip": ".", "phone": "+"}
_OTHER = r"(?:(?<![^\x20\x09-\x0D])|\G)[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
_SPAN = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
# Values of a long array that are worked on together.
CHUNK = 256
# Characters of context that are read on either side, rounds of scoring, and what a pattern needs.
CONTEXT = 40
ROUNDS = 3
MIN_CONFIDENCE = 0.9
MIN_INSTANCES = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chunks(values: Column) -> Column:
    """An array in parts of ``CHUNK`` values, at least one."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(CHUNK)), lambda at: F.slice(values, at + 1, F.lit(CHUNK)))


def _running(values: Column) -> Column:
    """Sums of an array up to each of its values. Growing an array copies it, so parts grow on their own."""

    def grown(part: Column, begin: Column, size: Callable[[Column], Column]) -> Column:
        return F.aggregate(part, F.array(begin), lambda seen, value: F.concat(seen, F.array(F.element_at(seen, -1) + size(value))))

    def joined(chunks: Column) -> Column:
        begins = grown(chunks, F.lit(0), lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b))
        sums = lambda begins: F.transform(chunks, lambda part, i: F.slice(grown(part, F.get(begins, i), lambda value: value), F.lit(2), F.lit(CHUNK)))
        return _let(begins, lambda begins: F.flatten(sums(begins)))

    return _let(values, lambda values: _let(_chunks(values), joined))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, hit, before, after); positions count code points, the end is exclusive.

    ``before`` and ``after`` are the nearest ``CONTEXT`` characters, up to the match before the last or after the next.
    """
    # Splitting gives the text between the matches, and so their positions.
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))

    def located(parts: Column) -> Column:
        hits, gaps = parts.hits, parts.gaps

        def near(*pieces: Column) -> Column:
            return F.concat(*(F.coalesce(piece, F.lit("")) for piece in pieces))

        def span(ends: Column, hit: Column, i: Column) -> Column:
            before = near(F.when(i > 0, F.get(gaps, i - 1)), F.when(i > 0, F.get(hits, i - 1)), F.get(gaps, i))
            after = near(F.get(gaps, i + 1), F.get(hits, i + 1), F.get(gaps, i + 2))
            return F.struct(
                (F.get(ends, i) - F.length(hit)).alias("start"),
                F.get(ends, i).alias("end"),
                hit.alias("hit"),
                F.substring(before, F.lit(-CONTEXT), F.lit(CONTEXT)).alias("before"),
                F.substring(after, F.lit(1), F.lit(CONTEXT)).alias("after"),
            )

        steps = F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.length(hit))
        return _let(_running(steps), lambda ends: F.transform(hits, lambda hit, i: span(ends, hit, i)))

    return _let(parts, located)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    ordered = F.split(F.reverse(digits), "(?<=.)(?=.)")
    worth = F.transform(ordered, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|\z)){4}\z")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def known_forms(text: Column) -> Column:
    """Spans (kind, start, end, hit, before, after) of personal data known by its form, by kind and start. Matches that fail a kind's test are dropped."""
    none = F.array().cast(_SPAN)
    found = []
    for kind, pattern in PATTERNS.items():
        clue = F.contains(text, F.lit(_CLUES[kind])) if kind in _CLUES else text.rlike("[0-9]")
        if kind == "ip":
            clue = text.rlike(r"[0-9]\.[0-9]")
        spans = F.filter(F.when(clue, matches(text, pattern)).otherwise(none), lambda s: _valid(kind, s.hit))
        found.append(F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), *(s[name].alias(name) for name in ("start", "end", "hit", "before", "after")))))
    return F.concat(*found)


def _around(span: Column) -> Column:
    """The word before and the word after a span, digits as 0."""
    words = F.regexp_extract(span.before, r"([^\x20\x09-\x0D]*)[\x20\x09-\x0D]*\z", 1), F.regexp_extract(span.after, r"\A[\x20\x09-\x0D]*([^\x20\x09-\x0D]*)", 1)
    return F.struct(*(F.lower(F.regexp_replace(word, "[0-9]+", "0")).alias(name) for word, name in zip(words, ("before", "after"))))


def _apart(loose: Column, known: Column) -> Column:
    """The ``loose`` spans that overlap no ``known`` one. Parts of them are compared with the known spans near by only."""
    overlap = lambda a, b: (a.start < b.end) & (b.start < a.end)

    def alone(part: Column) -> Column:
        whole = F.struct(F.get(part, F.lit(0)).start.alias("start"), F.element_at(part, -1).end.alias("end"))
        near = _let(whole, lambda whole: F.filter(known, lambda k: overlap(k, whole)))
        return _let(near, lambda near: F.filter(part, lambda s: ~F.exists(near, lambda k: overlap(k, s))))

    return _let(loose, lambda loose: F.flatten(F.transform(F.filter(_chunks(loose), lambda part: F.size(part) > 0), alone)))


def _patterns(around: Column) -> Column:
    """The patterns that a pair of words makes: both, and each that is not empty alone, marked by a line break."""
    alone = F.filter(F.array(F.concat(around.before, F.lit("\n")), F.concat(F.lit("\n"), around.after)), lambda p: p != "\n")
    return F.concat(F.array(F.concat_ws(" _ ", around.before, around.after)), alone)


def scored_identifiers(instances: DataFrame) -> DataFrame:
    """Rows (hit): strings that confident patterns surround.

    ``instances`` has a row (hit, pattern, seed) for each pattern at each place of a possible identifier.
    A single word stands before all kinds of strings, so it counts only once it is confident;
    otherwise it would confirm itself through the strings that it has raised.
    """
    edges = instances.groupBy("pattern", "hit").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    edges = edges.withColumn("score", F.col("seed")).checkpoint()
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg(F.sum("score").alias("good"), F.count("*").alias("n"))
        share = F.col("good") / F.col("n")
        counts = (F.col("n") >= MIN_INSTANCES) & (~F.contains("pattern", F.lit("\n")) | (share >= MIN_CONFIDENCE))
        confidence = F.when(counts, share).otherwise(0.0)
        rated = edges.drop("score").join(patterns.select("pattern", confidence.alias("confidence")), "pattern")
        best = rated.groupBy("hit").agg(F.greatest(F.max("seed"), F.max("confidence")).alias("score"))
        edges = rated.select("pattern", "hit", "seed").join(best, "hit").checkpoint()
    return edges.where((F.col("seed") == 0) & (F.col("score") >= MIN_CONFIDENCE)).select("hit").distinct()


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key`` and its ``spans``: an array of (kind, start, end).

    Spans known by their form come first, by kind and start; those found by their context follow
    with the kind ``context``. Positions count code points, the end is exclusive. Null and
    empty texts have no spans. Rows with equal keys are judged by their own texts.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select("key", F.xxhash64("text").alias("digest"), body.alias("text"), known_forms(body).alias("known"))
    loose = F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), _OTHER)).otherwise(F.array().cast(_SPAN))
    apart = _apart(loose, F.col("known"))
    place = lambda s, seed: F.struct(s.start.alias("start"), s.end.alias("end"), s.hit.alias("hit"), _around(s).alias("around"), F.lit(seed).alias("seed"))
    instances = F.concat(F.transform("known", lambda s: place(s, True)), F.transform(apart, lambda s: place(s, False)))
    bare = F.transform("known", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    # From here on the texts themselves are not needed.
    rows = rows.select("key", "digest", bare.alias("known"), instances.alias("instances")).checkpoint()

    places = rows.where(F.size("instances") > 0).select("key", "digest", F.explode("instances").alias("i")).select("key", "digest", "i.*")
    added = places.where(~F.col("seed")).join(scored_identifiers(places.select("hit", "seed", F.explode(_patterns(F.col("around"))).alias("pattern"))), "hit").distinct()
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    added = added.groupBy(F.col("key").alias("owner"), F.col("digest").alias("owner_digest")).agg(F.transform(spans, lambda s: F.struct(F.lit("context").alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("added"))
    same = F.col("key").eqNullSafe(F.col("owner")) & (F.col("digest") == F.col("owner_digest"))
    found = rows.join(added, same, "left").select(F.col("key").alias(key), "known", "added")
    return found.select(key, F.when(F.col("added").isNull(), F.col("known")).otherwise(F.concat("known", "added")).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, where it stands, and a digest of the spans known by form."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter("spans", lambda s: s.kind.isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
