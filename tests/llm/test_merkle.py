from hashlib import sha256

from pyspark.sql import functions as F

from moodwire.llm.merkle import BLOCK, fold, leaf_digest, with_witnesses
from tests.llm.helpers import ODD, documents


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over `nodes`, and each one's siblings on the way up as (before, after)."""
    witnesses, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    witnesses[leaf].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        nodes, below = [joined(*nodes[r.start:r.stop]) for r in runs], [sum((below[i] for i in r), []) for r in runs]
    return nodes[0], witnesses


def check(leaves):
    """Compare with trees built level by level."""
    groups = {}
    for row in sorted(leaves.collect(), key=lambda r: (r["lang"] or "", r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"])):
        groups.setdefault(row["lang"] or "", []).append(row)
    trees = {lang: tree([r["leaf"] for r in rows]) for lang, rows in groups.items()}
    root, tops = tree([subroot for subroot, _ in trees.values()])
    want = sorted((r["leaf"], subroot, root, witness + top) for (subroot, witnesses), top, rows in zip(trees.values(), tops, groups.values())
                  for r, witness in zip(rows, witnesses))
    found = with_witnesses(leaves)
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(w) for w in r["witness"]]) for r in found.collect()) == want
    assert found.where(fold(F.col("leaf"), F.col("witness")) != F.col("root")).count() == 0
    assert found.where(fold(F.sha2("leaf", 256), F.col("witness")) == F.col("root")).count() == 0


def test_trees_of_several_blocks(spark):
    sizes = {"de": BLOCK + 9, "en": 64, "fr": 1, None: 9}
    rows = [(lang, i * 3) for lang, n in sizes.items() for i in range(n)]
    check(spark.createDataFrame(rows, "lang string, doc_id long").withColumn("leaf", F.sha2(F.concat_ws("-", "lang", "doc_id"), 256)))


def test_odd_documents(spark):
    docs = documents(spark, ODD, clashing=True)
    leaves = docs.withColumns({"leaf": leaf_digest(F.col("doc_id"), F.col("text")), "tree": F.lit(1), "witness": F.lit("w"), "place": F.lit(2)})
    check(leaves)
    assert set(with_witnesses(leaves).columns) == {*leaves.columns, "subroot", "root"}
    assert with_witnesses(leaves.limit(0)).count() == 0


def test_fields_of_a_leaf(spark):
    row = spark.range(1).select(leaf_digest(F.lit(12), F.lit(None), F.lit("ü")).alias("leaf")).first()
    assert row["leaf"] == joined("2:12", "-", "2:ü")
