"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has a bit set where more than half of the text's shingle hashes have it. Two
documents are linked when their fingerprints differ in few bits, and linked documents form
groups.

Linked pairs are found without comparing all fingerprints. If two fingerprints differ in at
most d bits, then in one of their 32-bit halves they differ in at most d // 2. The lower 31
bits of a half are covered by the code words of the perfect Hamming code: every value lies
within one bit of exactly one of them, its home anchor. So the other fingerprint lies within
1 + d // 2 bits of that anchor. Each fingerprint is therefore sent to every anchor within that
distance in either half, and fingerprints are compared only with those whose home they meet.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from moodwire.llm.components import components
from moodwire.llm.tables import row_key, saved, word_blocks

HASH_SEED = 42
HALF_BITS = 31
"""Bits of each 32-bit half that the anchors cover: the length of the code."""
COVERING_RADIUS = 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text: words are runs without ASCII white space, A-Z
    lower-cased; a text of fewer words than a shingle is one shingle; without words it is 0."""
    counts, shingles, words = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        words += block
        parts = [words[i:] for i in range(shingle_words)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(x), HASH_SEED) for x in zip(*parts)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            counts += bits.sum(axis=0, dtype=np.int64)
            shingles += len(hashes)
            words = words[len(words) - shingle_words + 1:]
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(np.packbits(2 * counts > shingles).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """`fingerprint` of a column, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return compute(text)


def _syndrome(bits: Column) -> Column:
    """Which bit (1 to 31) of a 31-bit value to flip for a code word; 0 for a code word."""
    masks = [sum(1 << (i - 1) for i in range(1, HALF_BITS + 1) if i >> j & 1) for j in range(5)]
    parity = [F.shiftleft(F.bit_count(bits.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(1)), j) for j, m in enumerate(masks)]
    return reduce(lambda x, y: x.bitwiseOR(y), parity)


def _flips(distance: int) -> list[tuple[int, int, int]]:
    """(syndrome, bits to flip, number of bits) for all ways to reach a code word within `distance`."""
    return [(reduce(lambda x, y: x ^ y, at, 0), sum(1 << (i - 1) for i in at), n)
            for n in range(distance + 1) for at in combinations(range(1, HALF_BITS + 1), n)]


def linked_fingerprints(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints in `values` (column fp) that differ in at
    most `max_bits` bits. A pair can appear twice."""
    reach = COVERING_RADIUS + max_bits // 2
    flips = values.sparkSession.createDataFrame(_flips(reach), "syndrome int, flip long, n_bits int")
    halves = values.select("fp", F.posexplode(F.array(*(
        F.shiftrightunsigned("fp", 32 * k).bitwiseAND(F.lit((1 << HALF_BITS) - 1)) for k in (0, 1))))
        .alias("half", "bits"))
    # The table of flips is fixed: 497 rows for three bits.
    placed = halves.withColumn("syndrome", _syndrome(F.col("bits"))).join(F.broadcast(flips), "syndrome")
    anchored = placed.select(
        F.shiftleft(F.col("half").cast("long"), HALF_BITS).bitwiseOR(F.col("bits").bitwiseXOR(F.col("flip"))).alias("anchor"),
        "fp", "n_bits")
    home = anchored.where(F.col("n_bits") <= COVERING_RADIUS).select("anchor", F.col("fp").alias("a"))
    near = anchored.select("anchor", F.col("fp").alias("b"))
    return home.join(near, "anchor").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash, fp, group (the smallest fingerprint
    of its group) and component_id (the smallest doc_id in it).

    A group is all that can be reached over links.

    Null and empty texts share the fingerprint 0 and are linked like any other. A null doc_id
    counts only where no other id is in the group. Copies share one fingerprint, which is
    compared once. Other columns are ignored; an empty table gives no rows.
    """
    marked = saved(docs.select(row_key(docs).alias("key"), fingerprints(docs["text"], shingle_words).alias("fp")).select("key.*", "fp"))
    values = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = components(linked_fingerprints(values, max_bits)).select(F.col("node").alias("fp"), "component")
    placed = values.join(groups, "fp", "left").withColumn("group", F.coalesce("component", "fp"))
    ids = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(ids, "group").select("fp", "group", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` with one document of each group: that with the smallest doc_id. Of rows equal in
    doc_id and text, one stays. All columns are kept as they are."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    stays = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("key")).select("key")
    packed = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"))
    return packed.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
