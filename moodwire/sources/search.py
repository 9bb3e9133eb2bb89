"""Word search over the archived post texts, with an index stored beside the archive.

=================  =============================  =========================================
table              layout                         rows
=================  =============================  =========================================
tweet_words        partitioned by day, word part  one per post and word, sorted by word
tweet_words_days   partitioned by day             size of the day, and the files it was made from
=================  =============================  =========================================

The index is kept day by day: a day is indexed again when its archive files have changed,
through new posts, deletions or expiry. A search reads the parts that its words fall into.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.operators.aggregate import resolve_archive
from moodwire.session import ensure_checkpoint_dir
from moodwire.sources import tables

INDEX_TABLE = "tweet_words"
DAYS_TABLE = "tweet_words_days"
_POSTINGS = "word string, id long, uses long, length int, day string, part int"
_DAYS = "posts long, words long, files string, day string"
_PARTS = 16


def _words(text: Column) -> Column:
    """The words of a text: runs of letters or decimal digits, each then lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_PARTS)).cast("int")


def _indexed_days(spark: SparkSession, root: str) -> DataFrame:
    if not tables.stored_days(spark, root, DAYS_TABLE):
        return spark.createDataFrame([], _DAYS)
    return spark.read.schema(_DAYS).parquet(tables.table_path(root, DAYS_TABLE))


def update_search_index(spark: SparkSession, root: str) -> list[str]:
    """Bring the index in line with the archive; returns the days that were indexed anew.

    A deleted post's words stay until this runs. If it is interrupted, run it again.
    """
    now = {day: sha256("\n".join(sorted(files)).encode()).hexdigest() for day, files in tables.archive_files(spark, root).items()}
    before = {r["day"]: r["files"] for r in _indexed_days(spark, root).select("day", "files").toLocalIterator()}  # one row a day
    changed = sorted(day for day in now.keys() | before.keys() if now.get(day, "") != before.get(day))
    if not changed:
        return changed
    days = spark.createDataFrame([(day, now.get(day, "")) for day in changed], "day string, files string")
    texts = resolve_archive(tables.read_archive_rows(spark, root, changed)).select("day", "id", _words(F.col("text")).alias("_words"))
    texts = texts.filter(F.size("_words") > 0).withColumn("length", F.size("_words"))
    postings = texts.select("day", "id", "length", F.explode("_words").alias("word")).groupBy("day", "id", "length", "word").agg(
        F.count("*").alias("uses")).withColumn("part", _part(F.col("word")))
    # A row without a word for every part replaces what a day no longer has.
    blank = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    (postings.unionByName(blank, allowMissingColumns=True).select("word", "id", "uses", "length", "day", "part")
     .hint("rebalance", "day", "part").sortWithinPartitions("day", "part", "word").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "part").parquet(tables.table_path(root, INDEX_TABLE)))
    sizes = texts.groupBy("day").agg(F.count("*").alias("posts"), F.sum(F.col("length").cast("long")).alias("words"))
    (days.join(sizes, "day", "left").select("posts", "words", "files", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(tables.table_path(root, DAYS_TABLE)))
    return changed


def search_archive(spark: SparkSession, root: str, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best archived posts for each search: search, rank, day, id, score, text.

    ``searches`` has a column search; a post matches with any of its words and is scored by BM25
    (k1 1.2, b 0.75). Equal scores go to the later day, then the greater id. Run ``update_search_index`` before.
    """
    ensure_checkpoint_dir(spark)
    size = _indexed_days(spark, root).agg(F.sum("posts").alias("posts"), F.sum("words").alias("words")).first()
    if not size["posts"]:
        return spark.createDataFrame([], "search string, rank int, day string, id long, score double, text string")
    wanted = searches.select("search").distinct().select("search", F.explode(F.array_distinct(_words(F.col("search")))).alias("word"))
    parts = [r["part"] for r in wanted.select(_part(F.col("word")).alias("part")).distinct().collect()]  # at most _PARTS
    index = spark.read.schema(_POSTINGS).parquet(tables.table_path(root, INDEX_TABLE)).filter(F.col("part").isin(parts))
    held = index.join(wanted.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("_n"))
    weight = F.log(1 + (size["posts"] - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    weighted = wanted.join(held, "word").select("search", "word", weight.alias("_weight"))
    length = F.col("length") / (size["words"] / size["posts"])
    scores = index.join(weighted, "word").groupBy("search", "day", "id").agg(
        F.round(F.sum(F.col("_weight") * 2.2 * F.col("uses") / (F.col("uses") + 0.3 + 0.9 * length)), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.desc("day"), F.desc("id"))
    top = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).checkpoint()
    days = [r["day"] for r in top.select("day").distinct().collect()]
    stored = tables.read_archive_rows(spark, root, days).join(top.select("day", "id").distinct(), ["day", "id"], "left_semi")
    return top.join(resolve_archive(stored), ["day", "id"]).select("search", "rank", "day", "id", "score", "text")
