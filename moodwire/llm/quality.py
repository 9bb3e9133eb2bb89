"""Reject documents whose text statistics are outliers among texts of their language and source.

Counts of every whole text become a vector of shares. For each language and source, the centre and
spread of these vectors are estimated by the minimum covariance determinant: from the three
quarters of the documents that lie closest together, so that junk doesn't widen the spread it is
measured by. A document is rejected when its Mahalanobis distance from the centre is too large.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from moodwire.llm.tables import only, row_key, saved

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
"""Largest share of words in repeated three-word windows."""
MIN_GROUP = 200
"""Documents of a smaller group are judged by a wider one: by all of their language, or by all documents
if that is small too."""
BROADCAST_GROUPS = 100_000
"""Most pairs of a language and a source whose estimates are sent to every executor; more are joined by shuffling."""
INNER_SHARE = 0.75
MAX_STEPS = 20
MEDIAN_CHI2 = 3.357
"""Median of the chi-squared distribution with four degrees of freedom, one for each share."""
MAX_DISTANCE2 = 40.0
"""Largest squared distance of a kept document."""

SHARES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "dup_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}
"""The vector's parts, and the standard deviation that each has at least: most texts have no symbols
and no repeated lines at all, and a few of them are no fault."""


def _repeated_words(words: Column) -> Column:
    """How many of the `words` lie in three-word windows that occur at least twice."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = F.transform(F.array(placed), lambda s: F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])), lambda x: x["i"]))[0]
        return F.transform(F.array(found), lambda at: F.size(F.array_union(F.array_union(
            at, F.transform(at, lambda i: i + 1)), F.transform(at, lambda i: i + 2))))[0]

    return F.transform(F.array(windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))[0]


def text_counts(text: Column) -> Column:
    """A struct of counts (long) over the whole text, all 0 for null: n_words (runs without ASCII
    white space), word_chars (characters in them), n_symbols (any of #*$%&|<>), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in three-word windows that
    occur at least twice)."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(x["words"]).cast("long").alias("n_repeat_words")))[0]


def _with_distance2(rows: DataFrame) -> DataFrame:
    """`rows` with `distance2`, the squared Mahalanobis distance of its shares from centre m_i under
    the lower Cholesky factor l_i_j of the covariance."""
    z = []
    for i, name in enumerate(SHARES):
        inner = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"z_{k}"), range(i), F.col(name) - F.col(f"m_{i}"))
        rows = rows.withColumn(f"z_{i}", inner / F.col(f"l_{i}_{i}"))
        z.append(F.col(f"z_{i}"))
    return rows.withColumn("distance2", reduce(lambda a, b: a + b, (x * x for x in z))).drop(*(f"z_{i}" for i in range(len(z))))


def _estimates(rows: DataFrame) -> DataFrame:
    """Per cell: centre m_i, Cholesky factor l_i_j and log determinant of the covariance of `rows`."""
    names = list(SHARES)
    found = rows.groupBy("cell").agg(
        *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)),
        *(F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])))
    for i, (_, least) in enumerate(SHARES.values()):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
            found = found.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least ** 2) if i == j else rest / F.col(f"l_{j}_{j}"))
    size = reduce(lambda a, b: a + b, (F.ln(f"l_{i}_{i}") for i in range(len(names))))
    return found.withColumn("log_det", 2 * size).drop(*(c for c in found.columns if c.startswith("c_")))


def _start(rows: DataFrame) -> DataFrame:
    """First estimates per cell: medians, and a spread as wide as the least deviations."""
    found = rows.groupBy("cell").agg(*(F.percentile_approx(n, 0.5).alias(f"m_{i}") for i, n in enumerate(SHARES)))
    return found.withColumns({f"l_{i}_{j}": F.lit(least if i == j else 0.0)
                              for i, (_, least) in enumerate(SHARES.values()) for j in range(i + 1)} | {"log_det": F.lit(float("inf"))})


def robust_estimates(rows: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The minimum-covariance-determinant estimates of each cell.

    Each step keeps the documents nearest to the current centre and estimates anew from them, which
    never raises the determinant; the steps end when it stands still in every cell. Tables with a row
    for each cell pass through `small` before `rows` are joined with them.
    """
    current = saved(_start(rows))
    for _ in range(MAX_STEPS):
        measured = _with_distance2(rows.join(small(current), "cell")).select("cell", "distance2", *SHARES)
        limits = saved(measured.groupBy("cell").agg(F.percentile_approx("distance2", INNER_SHARE, 10_000).alias("limit")))
        following = saved(_estimates(measured.join(small(limits), "cell").where("distance2 <= limit")))
        moved = following.join(current.select("cell", F.col("log_det").alias("before")), "cell").where("before - log_det > 1e-3").limit(1).count()
        current = following
        if not moved:
            break
    measured = _with_distance2(rows.join(small(current), "cell"))
    spread = measured.groupBy("cell").agg(F.percentile_approx("distance2", 0.5, 10_000).alias("median"))
    return saved(current.join(spread.select("cell", F.greatest(F.col("median") / MEDIAN_CHI2, F.lit(1.0)).alias("scale")), "cell"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang, source): doc_id, text_hash, the counts of
    `text_counts`, base_failed, distance2 and kept.

    `base_failed`: fewer than 50 words, or over half of the words in repeated windows; such
    documents are rejected outright and don't enter the estimates. A null language or source is a
    group like any other. Equal rows get equal verdicts; an empty table gives no rows.
    """
    counted = saved(docs.select(row_key(docs).alias("key"), docs["lang"], docs["source"], text_counts(docs["text"]).alias("counts")).select(
        "key.*", "lang", "source", "counts.*").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))))
    by_source, by_lang = (F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (("lang", "source"), ("lang",)))
    sizes = counted.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    groups = saved(sizes.withColumn("n_lang", F.sum("n").over(Window.partitionBy("lang"))).select(
        F.struct("lang", "source").alias("group"),
        F.when(F.col("n") >= MIN_GROUP, by_source).when(F.col("n_lang") >= MIN_GROUP, by_lang).otherwise("{}").alias("cell")))
    few = groups.count() <= BROADCAST_GROUPS

    def small(cells: DataFrame) -> DataFrame:
        return F.broadcast(cells) if few else cells

    shares = counted.withColumn("group", F.struct("lang", "source")).withColumns(
        {name: F.when(F.col("n_words") > 0, F.expr(value)) for name, (value, _) in SHARES.items()})
    # A document enters the estimates of every cell it lies in that judges any document.
    members = saved(shares.where("not base_failed").select(F.explode(F.array(by_source, by_lang, F.lit("{}"))).alias("cell"), *SHARES).join(
        small(groups.select("cell").distinct()), "cell", "left_semi"))
    estimates = robust_estimates(members, small)
    judged = _with_distance2(shares.join(small(groups), "group", "left").join(small(estimates), "cell", "left")).withColumn(
        "distance2", F.col("distance2") / F.col("scale"))
    return judged.select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.when(~F.col("base_failed"), F.col("distance2")).alias("distance2"),
                         (~F.col("base_failed") & (F.col("distance2") <= MAX_DISTANCE2)).alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """`docs` without those that `quality_verdicts` doesn't keep."""
    return only(docs, quality_verdicts(docs).where("kept"))
