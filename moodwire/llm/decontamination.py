"""Find documents that contain passages of a benchmark, also with some words replaced.

Spaced seeds pick candidates: each is a window of words hashed with fixed positions left out, so
that a replaced word at such a position changes nothing. Where a document and a benchmark item
share a seed, the words around it are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from moodwire.llm.tables import only, row_key, saved

SEEDS = ("11011011", "10111101", "11100111")
"""Masks over eight consecutive words: 1 is hashed, 0 may differ."""
SPAN = len(SEEDS[0])
REACH = 9
"""Words compared on each side of a seed."""
MIN_EQUAL = 0.8
"""Least share of an overlap's words that are equal."""
MIN_WORDS = 13
"""Least length of an overlap in words; for shorter items, the whole item."""
BROADCAST_SEEDS = 1_000_000
"""Most benchmark seeds sent to every executor (16 bytes each); more are joined by shuffling."""


def word_hashes(text: Column) -> Column:
    """A hash of each word of the text: its runs of letters and digits, lower-cased."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seed_hashes(words: Column, at: Column) -> Column:
    """The hashes of `words` from `at` under each mask."""
    return F.array(*(F.xxhash64(F.lit(n), *(F.get(words, at + i) for i, keep in enumerate(mask) if keep == "1")) for n, mask in enumerate(SEEDS)))


def positions(words: Column) -> Column:
    """The places in `words` where a seed can start."""
    return F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN))


def windows(rows: DataFrame) -> DataFrame:
    """The distinct surroundings of the places `at` in `rows` (key, words, at): key, near (the seed's words
    and up to nine on either side), near_at (the seed's place in them) and `least`, the least length of
    an overlap. A word that is repeated over and over has the same surroundings everywhere."""
    low = F.greatest(F.col("at") - REACH, F.lit(0))
    return rows.select("key", F.slice("words", low + 1, F.col("at") + SPAN + REACH - low).alias("near"), (F.col("at") - low).alias("near_at"),
                       F.least(F.lit(MIN_WORDS), F.size("words")).alias("least")).distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage: doc_id, text_hash, item_id and
    `equal`, the largest share of equal words in an overlap.

    An overlap is a seed's eight words with up to nine on either side. It has at least 13 words, or all
    of a shorter item, and at least 80 % of them must be equal. Case and punctuation don't count. Null and short texts on either side
    match nothing. Equal documents give equal pairs once.
    """
    items = benchmark.select(F.struct(benchmark["item_id"]).alias("key"), word_hashes(benchmark["text"]).alias("words")).distinct()
    wanted = saved(windows(items.withColumn("at", F.explode(positions(F.col("words"))))).select(
        F.col("key").alias("item"), F.col("near").alias("item_near"), F.col("near_at").alias("item_at"), "least",
        F.explode(seed_hashes(F.col("near"), F.col("near_at"))).alias("seed")))
    few = wanted.count() <= BROADCAST_SEEDS

    def small(seeds: DataFrame) -> DataFrame:
        return F.broadcast(seeds) if few else seeds

    keyed = docs.select(row_key(docs).alias("key"), docs["text"])
    placed = keyed.select("key", word_hashes(F.col("text")).alias("words")).select("key", "words", F.explode(positions(F.col("words"))).alias("at"))
    hits = saved(placed.select("key", "at", F.explode(seed_hashes(F.col("words"), F.col("at"))).alias("seed")).join(
        small(wanted.select("seed").distinct()), "seed", "left_semi").select("key", "at").distinct())
    words = keyed.join(hits.select("key").distinct(), "key", "left_semi").distinct().select("key", word_hashes(F.col("text")).alias("words"))
    near = windows(hits.join(words, "key")).drop("least").withColumn("seed", F.explode(seed_hashes(F.col("near"), F.col("near_at"))))
    same = F.transform("item_near", lambda word, i: F.coalesce(word == F.get("near", i - F.col("item_at") + F.col("near_at")), F.lit(False)))
    # Saved, so that each distinct comparison is measured once.
    around = saved(near.join(small(wanted), "seed").select("key", "item", same.alias("same"), F.col("item_at").alias("before"), "least").distinct())

    def share(start: Column, end: Column) -> Column:
        length = end - start
        return F.when(length >= F.col("least"), F.size(F.filter(F.slice("same", start + 1, length), lambda x: x)) / length)

    shares = F.transform(F.sequence(F.lit(0), F.col("before")), lambda start: F.array_max(
        F.transform(F.sequence(F.col("before") + SPAN, F.size("same")), lambda end: share(start, end))))
    return around.withColumn("equal", F.array_max(shares)).where(F.col("equal") >= MIN_EQUAL).groupBy("key", "item").agg(
        F.max("equal").alias("equal")).select("key.doc_id", "key.text_hash", "item.item_id", "equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that share a passage with any item of `benchmark`."""
    return only(docs, benchmark_overlaps(docs, benchmark), "left_anti")
