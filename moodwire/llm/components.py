"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from moodwire.llm.tables import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours `b` of each node `a` to the smallest of them and `a`.

    With `keep_larger`, only neighbours above `a` move; else `pairs` hold neighbours
    below `a`, and `a` moves with them.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = pairs.join(least, "a")
    if keep_larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `edges` (columns a, b; long): component is the
    smallest node that can be reached.

    Alternates two contractions, each linking neighbours to their smallest member, until every
    node points at its component's smallest. The rounds grow with the logarithm of the longest
    path; each moves only edges, never a whole component to one task. Loops and repeated edges
    do no harm; no edges give no rows.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b"), F.col("b"))).distinct()
        state = tuple(found)
        if not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        large = _star(_both_ways(current), keep_larger=True)
        current = saved(_star(large, keep_larger=False))
