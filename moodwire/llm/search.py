"""Rank all documents for many queries at once.

Queries share words, and often the same sets of words. These sets are mined first: words that stand
side by side in several queries, in order of how common they are, become one node, then such nodes in
turn, until every query is a single node. For a block of documents, the score that each word adds is worked out
once, and the nodes are summed from the bottom up. So what queries have in common is summed once for
all of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from moodwire.llm.tables import row_key, saved, word_blocks

LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
"""For each byte, what it counts as: separators are spaces, A to Z lower case."""
TERM_SHARE, LENGTH_SHARE = 20, 50
"""How much the length of a document counts: 50 of 100 parts of the mean length, times 2."""
BATCH_TERMS = 200_000
"""Words of the queries that are answered together. Further queries read the documents again."""
BLOCK_BYTES = 32 << 20
"""Memory for the sums of a block of documents."""
POOL = 200_000
"""Results that a task keeps beyond the best ones of each query before it sorts them out."""
VECTOR = "doc_id long, text_hash long, n long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, text_hash long, score long"


def term_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size: runs of ASCII letters and digits and of
    all other characters beyond ASCII, with A to Z lower-cased."""
    return word_blocks((text or "").encode("utf-8", "surrogatepass").translate(LETTERS))


@dataclass
class SharedSums:
    """How to sum the values of terms for every query: node n + i of n terms is left[i] + right[i]."""
    terms: int
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    queries: list[int] = field(default_factory=list)

    def layers(self) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], int]:
        """The sums in groups that need only earlier groups: results, left and right parts. Also the
        number of nodes."""
        depth = [0] * self.terms
        for left, right in zip(self.left, self.right):
            depth.append(1 + max(depth[left], depth[right]))
        depths, left, right = np.array(depth, np.int64)[self.terms:], np.array(self.left, np.int64), np.array(self.right, np.int64)
        groups = [np.flatnonzero(depths == d) for d in range(1, max(depth, default=0) + 1)]
        return [(self.terms + at, left[at], right[at]) for at in groups], len(depth)


def share_sums(queries: list[list[int]], terms: int) -> SharedSums:
    """Mine the sets of terms that `queries` (distinct terms each) have in common."""
    often, found = Counter(chain.from_iterable(queries)), SharedSums(terms)
    rows = [sorted(q, key=lambda t: (-often[t], t)) for q in queries]
    least = 2
    while any(len(row) > 1 for row in rows):
        pairs = Counter(chain.from_iterable(zip(row, row[1:]) for row in rows))
        if max(pairs.values()) < least:
            least = 1  # nothing more is shared; sum up what is left of each query
        nodes: dict[tuple[int, int], int] = {}
        for n, row in enumerate(rows):
            merged, at = [], 0
            while at < len(row):
                pair = tuple(row[at:at + 2])
                if len(pair) == 2 and pairs[pair] >= max(least, pairs[tuple(row[at + 1:at + 3])]):
                    if pair not in nodes:
                        nodes[pair] = terms + len(found.left)
                        found.left.append(pair[0])
                        found.right.append(pair[1])
                    merged.append(nodes[pair])
                    at += 2
                else:
                    merged.append(row[at])
                    at += 1
            rows[n] = merged
    found.queries = [row[0] for row in rows]
    return found


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and how often it has each term of `vocabulary` that it has."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                size, seen = 0, []
                for words in term_blocks(text.as_py()):
                    size += len(words)
                    at = np.fromiter(map(known.value.get, words, repeat(-1)), np.int32, len(words))
                    seen.append(at[at >= 0])
                term, n = np.unique(np.concatenate(seen) if seen else np.zeros(0, np.int32), return_counts=True)
                sizes.append(size)
                terms.append(term)
                counts.append(n.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part))) for part in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "text_hash", "n", "terms", "counts"])

    return saved(docs.select(row_key(docs).alias("key"), docs["text"]).select("key.*", "text").mapInArrow(count, VECTOR))


def _best(found: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` results of each item among the columns item, -score, has an id, doc_id, text_hash and score;
    and the items that have so many, with their least score."""
    found = found[:, np.lexsort(found[4::-1])]
    starts = np.flatnonzero(np.diff(found[0], prepend=-1))
    rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    last = found[:, rank == top - 1]
    return found[:, rank < top], last[[0, 5]]


def _search(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """The documents with the highest scores for each query (distinct terms): item, doc_id, text_hash and score."""
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(queries)))}
    vectors = _vectors(docs, vocabulary)
    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    having = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term of the queries
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * having.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    plan = docs.sparkSession.sparkContext.broadcast((share_sums([[vocabulary[t] for t in q] for q in queries], len(vocabulary)), weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, weight = plan.value
        layers, nodes = shared.layers()
        width = max(1, BLOCK_BYTES // 8 // max(nodes, 1))
        floor, pool = np.ones(len(queries), np.int64), []
        for batch in (b.slice(low, width) for b in batches for low in range(0, len(b), width)):
            lengths = batch.column("n").to_numpy()
            lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            terms, doc = lists.flatten().to_numpy(), np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * total["docs"] // max(total["terms"], 1)
            sums = np.zeros((nodes, len(batch)), np.int64)
            sums[terms, doc] = weight[terms] * (1_000_000_000 * counts // (1000 * counts + TERM_SHARE * norm[doc]))
            for result, left, right in layers:
                sums[result] = sums[left] + sums[right]
            scores = sums[shared.queries]
            item, doc = np.nonzero(scores >= floor[:, None])
            ids, known = batch.column("doc_id").fill_null(0).to_numpy()[doc], batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[doc]
            points = scores[item, doc]
            pool.append(np.stack([item, -points, known, ids, batch.column("text_hash").to_numpy()[doc], points]))
            if sum(p.shape[1] for p in pool) > POOL + 2 * top * len(queries):
                best, (full, least) = _best(np.concatenate(pool, 1), top)
                pool, floor[full] = [best], least
        if pool:
            item, _, known, ids, text_hash, points = _best(np.concatenate(pool, 1), top)[0]
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids, mask=known == 0), pa.array(text_hash), pa.array(points)],
                                             ["item", "doc_id", "text_hash", "score"])

    return vectors.mapInArrow(score, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The `top` documents of `docs` (doc_id long, text) for each of `items` (item_id, text): item_id, rank from 1,
    doc_id, text_hash and score.

    A term that an item and a document share adds to the score, by how rare it is among the documents
    and how often the document has it for its length; each term of an item counts once. Equal scores are ranked by
    doc_id, a missing one first, then by a hash of the text. Documents that share no term are never listed. Items equal in both columns
    are one item. Null and empty texts have no terms; an empty table on either side gives no rows.
    """
    distinct = saved(items.select("item_id", "text").distinct())
    parts, batch, size = [], [], 0

    def search() -> DataFrame:
        ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(batch)], f"item int, item_id {dict(items.dtypes)['item_id']}")
        return _search(docs, [terms for _, terms in batch], top).join(F.broadcast(ids), "item")

    for row in distinct.toLocalIterator():
        terms = list(dict.fromkeys(chain.from_iterable(term_blocks(row["text"]))))
        if terms:
            batch.append((row["item_id"], terms))
            size += len(terms)
        if size >= BATCH_TERMS:
            parts.append(search().withColumn("part", F.lit(len(parts))))
            batch, size = [], 0
    if batch or not parts:
        parts.append(search().withColumn("part", F.lit(len(parts))))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("part", "item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"), "text_hash")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "text_hash", "score")
