"""Aggregations: the minute series, its resolution to the latest state, rollups
and the current snapshot.

All aggregates here are partial-aggregated before their shuffle (sums,
counts, max of a struct), so a hot keyword or a key written by many batches
shrinks on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.scores import rounded_mean
from moodwire.functions.time import day_key, hour_key
from moodwire.schemas import SCORE

SERIES_KEY = ["keyword", "day", "timestamp"]


def keyword_sentiment(scores: DataFrame) -> DataFrame:
    """Per (keyword, day, timestamp): both means rounded to 3 places and the count.

    ``scores`` has keyword, day, timestamp, id, sentiment, weighted, one row
    per distinct record. Means skip null scores; count counts non-null ids,
    so records with null scores still count.
    """
    return scores.groupBy(*SERIES_KEY).agg(
        rounded_mean(F.col("sentiment")).alias("sentiment"),
        rounded_mean(F.col("weighted")).alias("weighted"),
        F.count("id").cast("int").alias("count"))


def resolve_series(series: DataFrame, keep_batch: bool = False) -> DataFrame:
    """The stored series at its latest state: per (keyword, day, timestamp) the
    row of the largest batch_id. Columns: keyword, day, timestamp, sentiment,
    weighted, count (and batch_id with ``keep_batch``).

    Rows sharing a key and batch are copies, so each value is taken with
    ``max_by(value, batch_id)``; the buffers are fixed-width, so the plan is a
    hash aggregate, partially applied before its shuffle.
    """
    latest = [F.max_by(c, "batch_id").alias(c) for c in ("sentiment", "weighted", "count")]
    batch = [F.max("batch_id").alias("batch_id")] if keep_batch else []
    return series.groupBy(*SERIES_KEY).agg(*latest, *batch)


def _count_weighted(x: str) -> Column:
    # sum(count * x) over rows with x, over sum(count) of all rows: both exact,
    # scaled to integers, then divided once as doubles.
    num = (F.sum(F.col("count") * F.col(x)) * 1000).cast("double")
    den = (F.sum(F.col("count").cast("long")) * 1000).cast("double")
    return F.try_divide(num, den)


def rollup(series: DataFrame, key: str = "hour") -> DataFrame:
    """Count-weighted rollup of resolved minute rows per keyword and UTC hour
    (``datetime``, 'yyyyMMddHH') or day (``day``, 'yyyyMMdd').

    count is the sum of counts; the means weigh the stored 3-place minute
    means by their counts and are not rounded again.
    """
    if key == "hour":
        group = hour_key(F.col("timestamp")).alias("datetime")
    elif key == "day":
        group = F.col("day")
    else:
        raise ValueError(f"unknown rollup key {key!r}")
    out = series.groupBy("keyword", group).agg(
        F.sum(F.col("count").cast("long")).alias("count"),
        _count_weighted("sentiment").alias("sentiment"),
        _count_weighted("weighted").alias("weighted"))
    return out.select("keyword", "datetime" if key == "hour" else "day", "count", "sentiment", "weighted")


def hourly_rollup(series: DataFrame) -> DataFrame:
    """Resolved minute rows rolled up per keyword and UTC hour ('yyyyMMddHH')."""
    return rollup(series, "hour")


def daily_rollup(series: DataFrame) -> DataFrame:
    """Resolved minute rows rolled up per keyword and UTC day ('yyyyMMdd')."""
    return rollup(series, "day")


def current_sentiment(resolved: DataFrame, as_of: int | None = None) -> DataFrame:
    """The snapshot of one minute: keyword, sentiment, weighted, count of the
    resolved rows whose timestamp is ``as_of`` (default: the newest minute).

    The default is a scalar subquery, planned as its own small job.
    """
    newest = F.lit(as_of).cast("long") if as_of is not None else resolved.select(F.max("timestamp")).scalar()
    return resolved.filter(F.col("timestamp") == newest).select("keyword", "sentiment", "weighted", "count")


def latest_batch(series_batches: DataFrame) -> DataFrame:
    """Rows of the largest batch_id, one per keyword: keyword, sentiment, weighted, count.

    A batch normally holds one minute per keyword; should it hold several,
    the keyword's newest minute is taken.
    """
    last = series_batches.select(F.max("batch_id")).scalar()
    rows = series_batches.filter(F.col("batch_id") == last)
    return rows.groupBy("keyword").agg(*[F.max_by(c, "timestamp").alias(c) for c in ("sentiment", "weighted", "count")])


def resolve_archive(archive: DataFrame) -> DataFrame:
    """One row per (day, id): the latest batch time wins, then the greatest
    keyword, then the greatest text. Columns: day, timestamp, id, keyword, text."""
    best = F.max(F.struct(F.col("timestamp"), F.col("keyword"), F.col("text"))).alias("_w")
    return archive.groupBy("day", "id").agg(best).select(
        "day", F.col("_w.timestamp").alias("timestamp"), "id", F.col("_w.keyword").alias("keyword"),
        F.col("_w.text").alias("text"))


def series_rows(agg: DataFrame, *extra: Column) -> DataFrame:
    """Minute aggregates in the stored series' column order and types, plus ``extra``."""
    return agg.select("keyword", "day", F.col("timestamp").cast("long").alias("timestamp"),
                      F.col("sentiment").cast(SCORE).alias("sentiment"),
                      F.col("weighted").cast(SCORE).alias("weighted"),
                      F.col("count").cast("int").alias("count"), *extra)


def series_gaps(resolved: DataFrame, seconds: int = 60) -> DataFrame:
    """Runs of minutes without a stored row between a keyword's first and last:
    keyword, first_missing, last_missing (timestamps), minutes."""
    following = F.lead("timestamp").over(Window.partitionBy("keyword").orderBy("timestamp"))
    pairs = resolved.select("keyword", "timestamp", following.alias("_next"))
    gap = F.col("_next") - F.col("timestamp")
    return pairs.filter(gap > seconds).select(
        "keyword", (F.col("timestamp") + seconds).alias("first_missing"), (F.col("_next") - seconds).alias("last_missing"),
        F.floor(gap / seconds - 1).alias("minutes"))


def account_sentiment(scores: DataFrame) -> DataFrame:
    """Per keyword and day, the sentiment of its accounts, each weighing the same: keyword, day,
    posts, accounts, sentiment, weighted, loudest_share (the share of posts by the most active account).

    ``scores`` has keyword, day, author_id, sentiment and weighted, one row per post. An account without
    scores doesn't count in the means. Posts without an author count as those of one account.
    """
    accounts = scores.groupBy("keyword", "day", "author_id").agg(
        F.count("*").alias("_posts"), F.avg("sentiment").alias("sentiment"), F.avg("weighted").alias("weighted"))
    return accounts.groupBy("keyword", "day").agg(
        F.sum("_posts").alias("posts"), F.count("*").alias("accounts"), F.avg("sentiment").alias("sentiment"),
        F.avg("weighted").alias("weighted"), (F.max("_posts") / F.sum("_posts")).alias("loudest_share"))
