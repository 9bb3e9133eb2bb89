"""A hash tree over a corpus, with a witness for every document that it belongs to the tree.

Each language's documents, in ascending doc_id, are the leaves of a tree in which every 8 consecutive
nodes are hashed into one. The roots of the languages are joined by one more tree of this kind.

Leaves are appended to aligned blocks of 4096, each in a task of its own. A leaf gets a witness when
it is appended, and each run of siblings that is completed above it extends the witness by these
siblings. The roots of blocks are appended to the blocks of the next level in the same way, so that
no task sees more than one block however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from moodwire.llm.tables import broadcast_small, saved

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT ** BLOCK_LEVELS
WITNESS = "array<struct<before:string,after:string>>"
"""For each level from the leaf upwards, the digests of the siblings before and after the path."""


class Appended:
    """A tree that grows by one node at a time and keeps a witness for each."""

    def __init__(self):
        self.open: list[list[tuple[str, range]]] = [[]]  # per level, the subtrees that wait for siblings
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, range(at, at + 1))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash the open siblings of a level into one node, and extend the witnesses below them."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, leaves) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1:])
            for leaf in leaves:
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self, levels: int) -> str:
        """The root so many levels above the leaves, once all nodes are appended."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def grow(digests: Iterable[str], size: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a block in a row of `size` nodes, and the witness of each node in the block."""
    tree = Appended()
    for digest in digests:
        tree.append(digest)
    levels = next(n for n in range(BLOCK_LEVELS + 1) if n == BLOCK_LEVELS or FAN_OUT ** n >= size)
    return tree.close(levels), tree.witnesses


def leaf_digest(*values: Column) -> Column:
    """The digest of a document: SHA-256 of its fields, each as its length in UTF-8 bytes, a colon and
    the value; a null is a dash."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness. The document belongs to the tree if it is the
    tree's root."""
    return F.aggregate(witness, digest, lambda low, step: F.sha2(F.concat(step["before"], low, step["after"]), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `place`, their place in this order from 0, without gaps."""
    placed = saved(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the sorted rows.
    offsets = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_low")).select(
        "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_low")).alias("_shift"))
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        "place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _roots(nodes: DataFrame) -> DataFrame:
    """The root of every block of `nodes` (tree, place, size, digest), as a node of the next level."""
    def root(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        digest, _ = grow(block.sort_by("place")["digest"].to_pylist(), size)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [digest]})

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).applyInArrow(
        root, "tree long, place long, size long, digest string")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """`nodes`, the roots of their blocks, the roots of these roots' blocks and so on, up to one node for
    each tree."""
    found = [nodes]
    while True:
        found.append(saved(_roots(found[-1])))
        if not found[-1].where("size > 1").limit(1).count():
            return found


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """`nodes` with their witnesses: inside their block, then those of its root, which `above` holds
    (tree, place, witness)."""
    def attach(block: pa.Table, root: pa.Table) -> pa.Table:
        block, further = block.sort_by("place"), [(s["before"], s["after"]) for s in root["witness"][0].as_py()]
        _, found = grow(block["digest"].to_pylist(), block["size"][0].as_py())
        witnesses = [[{"before": before, "after": after} for before, after in inner + further] for inner in found]
        return block.drop_columns(["block"]).append_column("witness", pa.array(witnesses, root.schema.field("witness").type))

    schema = StructType([*nodes.schema, above.schema["witness"]])
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block").cogroup(
        above.select("tree", F.col("place").alias("block"), "witness").groupBy("tree", "block")).applyInArrow(attach, schema)


def _witnessed(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest of `levels` with witnesses, from `top` (tree, place, witness), those of the highest."""
    for nodes in reversed(levels[:-1]):
        top = _extended(nodes, top)
    return top


def with_witnesses(leaves: DataFrame) -> DataFrame:
    """`leaves` (lang, doc_id, leaf and any other columns) with the columns `subroot` (root of the
    language's tree), `root` and `witness`, added or replaced.

    Leaves with the same doc_id are ordered by digest, and those without one come first. A null
    language is a language like any other, the first of them. A tree of one leaf is that leaf. An empty table gives no rows.
    """
    packed = saved(leaves.select(F.struct("*").alias("row"), "lang", "doc_id", F.col("leaf").alias("digest")))
    placed = saved(numbered(packed, "lang", "doc_id", "digest"))
    langs = saved(placed.groupBy("lang").agg(F.min("place").alias("first"), F.count("*").alias("size")))
    trees = broadcast_small(saved(numbered(langs, "first").withColumnRenamed("place", "tree")))
    nodes = placed.join(trees.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "row", "tree", (F.col("place") - F.col("first")).alias("place"), "size", "digest")
    by_lang = _levels(nodes)
    subroots = by_lang[-1].select("tree", F.col("digest").alias("subroot"))
    joined = _levels(by_lang[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(langs.count()).cast("long").alias("size"), "digest"))
    above = _witnessed(joined, joined[-1].select("tree", "place", F.array().cast(WITNESS).alias("witness")))
    found = _witnessed(by_lang, above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "witness"))
    root = next((r["digest"] for r in joined[-1].collect()), None)  # one row, or none
    added = {"subroot": F.col("subroot"), "root": F.lit(root), "witness": F.col("witness")}
    kept = {name: F.col("row")[name] for name in leaves.columns}
    return found.join(broadcast_small(subroots), "tree").select(*(value.alias(name) for name, value in (kept | added).items()))
