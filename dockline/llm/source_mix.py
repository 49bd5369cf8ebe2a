"""Mix sources to target weights in blocks of fixed length.

The words of each source, document after document, are cut into blocks. A source's
share of the mix is a number of slots. Each slot falls into a random output shard, so
that a source's counts over the shards are multinomial while its total stays exact.
Slot numbers lead to blocks through a pseudorandom permutation of the source's block
indexes, one for each time the source is gone through, and a join by index fetches
the blocks.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockline.plans.pipeline import shared_storage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_WORDS = 1 << 20
MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)
# Rounds of the permutation, and slots that one row spreads into.
_ROUNDS = 16
_CHUNK = 4096


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, chosen by ``seed``.

    Each round pairs every index with one other and swaps both or neither, as a hash of
    the pair tells.
    """

    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.xxhash64(step, *seed) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), step, *seed) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def cycling_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the distinct sources, by code point with null last, the weights in turn. The window sees one row for each source."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))


def _name(source: str) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def measured(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """Each row's size in words and its place among the words of its source, without the text."""
    sizes = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("digest"),
        F.col(source).alias("source"),
        _name(source).alias("name"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    # Running sums within bins and over bins, so that no task sees a whole source.
    bins = max(1, ceil(sqrt(sizes.count())))
    sizes = sizes.withColumn("bin", F.pmod(F.xxhash64("key", "digest"), F.lit(bins)))
    before = Window.partitionBy("name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.groupBy("name", "bin").agg(F.sum("size").alias("held")).withColumn("base", F.coalesce(F.sum("held").over(before), F.lit(0)))
    inner = Window.partitionBy("name", "bin").orderBy("key", "digest").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(bases.select("name", "bin", "base"), ["name", "bin"])
    return placed.select("key", "digest", "source", "name", "size", (F.col("base") + F.col("inner")).alias("begin")).checkpoint()


def source_targets(places: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Rows (source, name, source_size, target): words that each source gives to the mix.

    The sources share the size of all texts by weight. A target stops at ``max_repeats``
    times its source's size; what is left over goes to the others by weight. ``weights``
    has a row (source, weight) for each source, and by default gives 5, 2 and 1 in turn.
    """
    totals = places.groupBy("source", "name").agg(F.sum("size").alias("source_size"))
    weights = cycling_weights(totals.select("source")) if weights is None else weights
    totals = totals.join(weights.select(_name("source").alias("name"), "weight"), "name").checkpoint()
    most = F.col("source_size") * max_repeats
    words, rate, before = totals.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while rate != before:
        full = most <= F.col("weight") * rate
        fixed, open_weight = totals.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        rate, before = (words - fixed) / open_weight if open_weight else rate, rate
    return totals.select("source", "name", "source_size", F.least(most.cast("double"), F.col("weight") * rate).alias("target"))


def drawn_blocks(targets: DataFrame, total_words: int, seed: int = 0, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Rows (name, block, shard, slot, words): a block that the mix takes, and how many of its first words."""
    blocks = F.ceil(F.col("source_size") / block_words)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    sized = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("whole", whole).withColumn("rest", rest)
    sized = sized.withColumn("slots", F.col("blocks") * F.col("whole") + F.ceil(F.col("rest") / block_words)).where("slots > 0")
    tasks = ceil(total_words / block_words / (8 * _CHUNK)) or 1
    chunks = sized.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _CHUNK))))
    # A fixed number of tasks, since these few rows grow into a large table.
    chunks = chunks.repartition(tasks, "name", "chunk")
    first = F.col("chunk") * _CHUNK
    slots = chunks.withColumn("slot", F.explode(F.sequence(first, F.least(first + _CHUNK, F.col("slots")) - 1)))
    last = (F.col("slot") == F.col("slots") - 1) & (F.col("rest") > 0)
    tour, index = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    shards = max(1, round(total_words / shard_words))
    return slots.select(
        "name",
        permuted(index, F.col("blocks"), F.col("name"), tour, F.lit(seed)).alias("block"),
        F.pmod(F.xxhash64("name", "slot", F.lit(seed)), F.lit(shards)).alias("shard"),
        "slot",
        F.when(last, F.col("rest") - F.floor((F.col("rest") - 1) / block_words) * block_words).otherwise(block_words).alias("words"),
    )


def _pieces(places: DataFrame, block_words: int) -> DataFrame:
    """Each document cut at its source's block borders: ``block``, and the piece's place in it."""
    numbers = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))
    cut = places.where("size > 0").select("*", F.explode(numbers).alias("block"))
    start = F.greatest(F.col("begin"), F.col("block") * block_words)
    end = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.withColumn("at", start - F.col("block") * block_words).withColumn("length", end - start)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: DataFrame | None = None, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: pieces of documents in blocks of ``block_words`` words, dealt over shards.

    Returns ``shard``, ``source``, ``slot`` (the block's number within its source's share),
    ``at`` (the piece's first word in the block), ``key`` and ``text`` (its words, joined by blanks). Sources may be
    null. Texts without words are never drawn. The same rows and seed always give the same mix.
    """
    places = measured(docs, key, text, source)
    targets = source_targets(places, weights)
    total = places.agg(F.sum("size")).first()[0] or 0
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    # Equal rows have equal texts, so that any one of them will do.
    texts = texts.dropDuplicates(["key", "digest"])
    placed = places.where("size > 0").join(texts, places["key"].eqNullSafe(texts["key"]) & (places["digest"] == texts["digest"]))
    placed = placed.select(places["key"], "source", "name", "size", "begin", "text")
    cuts = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))
    start = lambda b: F.greatest(F.col("begin"), b * block_words)
    length = lambda b: F.least(F.col("begin") + F.col("size"), (b + 1) * block_words) - start(b)
    # The outer transform holds the text's words while its pieces are cut.
    pieces = F.transform(
        F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))),
        lambda words: F.transform(cuts, lambda b: F.struct(b.alias("block"), (start(b) - b * block_words).alias("at"), F.slice(words, (start(b) - F.col("begin") + 1).cast("int"), length(b).cast("int")).alias("words"))),
    )
    cut = placed.select("key", "source", "name", F.explode(F.flatten(pieces)).alias("piece")).select("key", "source", "name", "piece.block", "piece.at", F.col("piece.words").alias("held"))
    drawn = drawn_blocks(targets, total, seed, block_words)
    taken = F.slice("held", F.lit(1), F.greatest(F.col("words") - F.col("at"), F.lit(0)).cast("int"))
    return cut.join(drawn.hint("merge"), ["name", "block"]).where(F.col("words") > F.col("at")).select("shard", "source", "slot", "at", F.col("key").alias(key), F.array_join(taken, " ").alias("text"))


def mix_shares(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: DataFrame | None = None, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the same mix takes of each document, in words: ``key``, ``size``, ``source_size``, ``target``, ``taken``."""
    places = measured(docs, key, text, source)
    targets = source_targets(places, weights)
    total = places.agg(F.sum("size")).first()[0] or 0
    pieces = _pieces(places.select("name", "begin", "size"), block_words).select("name", "begin", "block", "at", "length")
    drawn = drawn_blocks(targets, total, seed, block_words).select("name", "block", "words")
    words = F.least("length", F.greatest(F.col("words") - F.col("at"), F.lit(0)))
    taken = pieces.join(drawn.hint("merge"), ["name", "block"]).groupBy("name", "begin").agg(F.sum(words).alias("taken"))
    # Only one document with words begins at each place of a source.
    found = places.join(targets.select("name", "source_size", "target"), "name").join(taken, ["name", "begin"], "left")
    drawn_words = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return found.select(F.col("key").alias(key), "size", "source_size", "target", drawn_words.cast("long").alias("taken"))


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    shared_storage(spark)  # sets a checkpoint folder if the session has none
    return mix_shares(spark.read.parquet(f"{root}/documents.parquet"))
