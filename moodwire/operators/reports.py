"""Reports over the stored series: timelines, ordered views, pivots, time keys,
the JSON export of the snapshot and SQL over a named view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.text import NEGATIONS, clean_text, split_sentences, tokenize
from moodwire.functions.time import datetime_key, hour_key
from moodwire.functions.time import time_keys as keys_of


def with_datetime(resolved: DataFrame) -> DataFrame:
    """Resolved minute rows with readable date-times: keyword, datetime, count, sentiment, weighted."""
    return resolved.select("keyword", datetime_key(F.col("timestamp")).alias("datetime"), "count", "sentiment", "weighted")


def timeline(resolved: DataFrame) -> DataFrame:
    """``with_datetime``, newest first."""
    return with_datetime(resolved).orderBy(F.col("datetime").desc())


def order_batch(agg: DataFrame) -> DataFrame:
    """Minute aggregates by keyword ascending (binary order), then day descending."""
    return agg.orderBy(F.col("keyword").asc(), F.col("day").desc())


def order_hourly(hourly: DataFrame) -> DataFrame:
    """The hourly rollup, newest hour first."""
    return hourly.orderBy(F.col("datetime").cast("long").desc())


def pivot_by_keyword(rows: DataFrame, keywords: Sequence[str], key: str = "datetime") -> DataFrame:
    """One row per ``key`` value where a listed keyword has a row; for each listed
    keyword k the columns k_count, k_sentiment, k_weighted hold the summed
    cells, null where k has no row. Other keywords are ignored.

    The keyword list is given, so the pivot needs no extra job to find values.
    """
    listed = rows.filter(F.col("keyword").isin(list(keywords)))
    cells = listed.select(key, "keyword", F.col("count").cast("long").alias("count"),
                          F.col("sentiment").cast("double").alias("sentiment"),
                          F.col("weighted").cast("double").alias("weighted"))
    pivoted = cells.groupBy(key).pivot("keyword", list(keywords)).agg(
        F.sum("count").alias("count"), F.sum("sentiment").alias("sentiment"), F.sum("weighted").alias("weighted"))
    cols = [key] + [f"{k}_{m}" for k in keywords for m in ("count", "sentiment", "weighted")]
    return pivoted.select(*[F.col(f"`{c}`") for c in cols])


def export_current(snapshot: DataFrame) -> DataFrame:
    """The snapshot as one JSON array of {keyword, sentiment, weighted, count},
    ordered by keyword, decimals as numbers; '[]' when empty. Column: json.

    The snapshot holds one row per keyword of one minute, so the array is as
    large as the tracker configuration.
    """
    item = F.struct("keyword", F.col("sentiment").cast("double").alias("sentiment"),
                    F.col("weighted").cast("double").alias("weighted"), F.col("count").cast("int").alias("count"))
    return snapshot.agg(F.to_json(F.sort_array(F.collect_list(item)), {"ignoreNullFields": "false"}).alias("json"))


def write_current_json(snapshot: DataFrame, path: str) -> None:
    """The snapshot as JSON lines, one object per keyword in keyword order, for
    snapshots too large for one array. Files are range-partitioned by keyword,
    so reading them in name order gives the export's order."""
    rows = snapshot.select("keyword", F.col("sentiment").cast("double").alias("sentiment"),
                           F.col("weighted").cast("double").alias("weighted"), F.col("count").cast("int").alias("count"))
    rows.orderBy("keyword").write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def time_keys(series: DataFrame) -> DataFrame:
    """Each distinct batch time with its day, hour and date-time keys."""
    ts = series.select("timestamp").distinct()
    return ts.select("timestamp", keys_of(F.col("timestamp")).alias("k")).select("timestamp", "k.*")


def query_view(spark: SparkSession, rows: DataFrame, sql: str, view: str = "keywords") -> DataFrame:
    """Name ``rows`` as a temporary view and answer ``sql`` over it."""
    rows.createOrReplaceTempView(view)
    return spark.sql(sql)


def sentiment_shifts(minutes: DataFrame, hours: int = 24) -> DataFrame:
    """Each keyword's hours next to the ``hours`` clock hours before them: keyword,
    datetime, count, sentiment, previous_count, previous_sentiment.

    Means weigh the minute means by their counts and are not rounded. Minutes are
    first summed by hour, so the window runs over few rows per keyword.
    """
    hour = F.floor(F.col("timestamp") / 3600)
    summed = minutes.groupBy("keyword", hour.alias("_hour")).agg(
        F.sum(F.col("count").cast("long")).alias("count"), F.sum(F.col("count") * F.col("sentiment")).alias("_total"))
    before = Window.partitionBy("keyword").orderBy("_hour").rangeBetween(-hours, -1)
    mean = lambda total, count: F.try_divide((total * 1000).cast("double"), (count * 1000).cast("double"))
    return summed.select(
        "keyword", hour_key(F.col("_hour") * 3600).alias("datetime"), "count", mean(F.col("_total"), F.col("count")).alias("sentiment"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("previous_count"),
        mean(F.sum("_total").over(before), F.sum("count").over(before)).alias("previous_sentiment"))


def sentiment_drivers(tracked: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The words behind each keyword's daily sentiment: keyword, day, token, uses, effect.

    ``tracked`` has keyword, day and text, one row per kept post and keyword. A
    word's effect is the sum of its polarity over its uses, with the sign flipped
    after a negation.
    """
    sentences = tracked.select("keyword", "day", F.explode(split_sentences(clean_text(F.col("text")))).alias("_sentence"))
    tokens = sentences.select("keyword", "day", tokenize(F.col("_sentence")).alias("_tokens"))
    placed = tokens.select("keyword", "day", "_tokens", F.posexplode("_tokens").alias("_at", "token"))
    flipped = F.coalesce(F.get("_tokens", F.col("_at") - 1).isin(*NEGATIONS), F.lit(False))
    words = placed.select("keyword", "day", "token", F.when(flipped, -1).otherwise(1).alias("_sign"))
    return words.join(lexicon, "token").groupBy("keyword", "day", "token").agg(
        F.count("*").alias("uses"), F.sum((F.col("_sign") * F.col("polarity")).cast("long")).alias("effect"))
