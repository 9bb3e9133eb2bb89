"""Batch jobs: scoring a post feed into the log, aggregating the log into the
stored tables, and restating one day of the series from the log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions import json as J
from moodwire.functions.scores import post_sentiment, post_weighted, rounded_mean
from moodwire.functions.text import clean_text, hashtags_from_text, split_sentences
from moodwire.functions.time import batch_time, datetime_key, day_key
from moodwire.operators.aggregate import current_sentiment, keyword_sentiment, rollup
from moodwire.operators.log import DEFAULT_TOPIC, KEYS, decode, numeric_id, of_topic
from moodwire.operators.scoring import LexiconScorer, encode_messages, score_posts, with_scored_sentences
from moodwire.operators.tracking import filter_originals, track_keywords
from moodwire.session import ensure_checkpoint_dir
from moodwire.sources import tables
from moodwire.schemas import SERIES_COLUMNS
from moodwire.sources.log import read_published, write_messages

_DAY = 86400


def decoded_log(messages: DataFrame, topic: str = DEFAULT_TOPIC, with_text: bool = True) -> DataFrame:
    """One pass over the log for the aggregation job: records of ``topic`` with
    their batch time, decoded fields, and their raw value only if rejected.

    Repeated deliveries are still present; each consumer drops them in its
    own aggregation, so no separate shuffle is spent on it. Without
    ``with_text`` the text is not decoded (the minute series does not need it).
    """
    fields = ["keyword", "sentiment", "weighted"] + (["text"] if with_text else [])
    keyword = J.as_string(J.field("keyword"))
    text = [J.as_string(J.field("text")).alias("text"),
            F.when(keyword.isNull(), F.col("value")).alias("rejected_value")] if with_text else []
    narrow = J.parse_values(of_topic(messages, topic), fields).select(
        *KEYS, "key", "arrival", batch_time(F.col("arrival")).alias("timestamp"), keyword.alias("keyword"),
        J.as_double(J.field("sentiment")).alias("sentiment"), J.as_double(J.field("weighted")).alias("weighted"), *text)
    return narrow.withColumn("day", day_key(F.col("timestamp")))


def minute_series(decoded: DataFrame) -> DataFrame:
    """Minute aggregates of decoded records, each record counted once.

    Copies of a record are identical, so they share their minute: grouping by
    minute and record identity drops them with fixed-width aggregates (a hash
    aggregate, partially applied before the shuffle). The shuffle is keyed by
    record identity too, so one hot minute is spread over many tasks; the
    second aggregation moves only per-minute partial sums. Rejected records are
    left out between the two by a flag, since a filter on the keyword would be
    moved below the decoding and repeat it.
    """
    records = decoded.groupBy("keyword", "day", "timestamp", *KEYS).agg(
        F.max("sentiment").alias("sentiment"), F.max("weighted").alias("weighted"),
        F.max(F.col("key").isNotNull().cast("int")).alias("_keyed"),
        F.max(F.col("keyword").isNotNull().cast("int")).alias("_accepted")).filter("_accepted = 1")
    return keyword_sentiment(records.withColumn("id", F.when(F.col("_keyed") == 1, F.lit(1))))


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Archive rows of decoded records with a numeric id, repeats included."""
    rows = decoded.filter(F.col("keyword").isNotNull()).select(
        "day", datetime_key(F.col("timestamp")).alias("timestamp"), numeric_id(F.col("key")).alias("id"),
        "keyword", "text")
    return rows.filter(F.col("id").isNotNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected records, each once."""
    return decoded.filter(F.col("keyword").isNull()).select(
        "key", F.col("rejected_value").alias("value"), *KEYS, "arrival").dropDuplicates(KEYS)


def aggregate_log(spark: SparkSession, messages: DataFrame, root: str, topic: str = DEFAULT_TOPIC,
                  batch_id: int = 0) -> None:
    """Build the series, snapshot, archive and rejects of ``root`` from the whole log.

    The log is scanned and decoded once; the deduplicated narrow records
    are kept (memory and disk, recomputed from the log if an executor is
    lost) for the three writes. All writes go to ``batch_id`` partitions, so
    running the job again leaves the tables unchanged. Records of posts deleted
    from ``root`` are left out.
    """
    decoded = tables.without_deleted(decoded_log(messages, topic), root, numeric_id(F.col("key"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.upsert_series(minute_series(decoded), root, batch_id)
        tables.upsert_archive(archive_rows(decoded), root, batch_id)
        tables.write_rejects(rejected(decoded), root, batch_id)
    finally:
        decoded.unpersist()
    tables.replace_current(current_sentiment(tables.read_latest_day(spark, root)), root)


def apply_deletions(spark: SparkSession, messages: DataFrame, root: str, ids: DataFrame, topic: str = DEFAULT_TOPIC) -> None:
    """Honour deletion notices (``ids``: id) for posts in the tables that were built from the log.

    The posts' texts are erased from the archive and the rejects, and the minutes that they counted in are
    worked out again from the log's other records. The notices are kept, and later runs over the same log leave these posts out.
    """
    ensure_checkpoint_dir(spark)
    noticed = ids.select(F.col("id").cast("long").alias("_deleted")).dropna().distinct()
    post_id = numeric_id(F.col("key"))
    stamped = of_topic(messages, topic).select("key", batch_time(F.col("arrival")).alias("timestamp"))
    touched = stamped.join(noticed, post_id == F.col("_deleted"), "left_semi").select(
        day_key(F.col("timestamp")).alias("day"), "timestamp").distinct().checkpoint()
    rest = messages.join(F.broadcast(touched), batch_time(F.col("arrival")) == F.col("timestamp"), "left_semi")  # at most one row for each minute
    restated = minute_series(decoded_log(rest.join(noticed, post_id == F.col("_deleted"), "left_anti"), topic, with_text=False))
    tables.delete_posts(spark, root, ids, touched, restated)
    tables.replace_current(current_sentiment(tables.read_latest_day(spark, root)), root)


def hourly_from_log(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Minute aggregates of the log rolled up to UTC hours."""
    return rollup(minute_series(decoded_log(messages, topic, with_text=False)), "hour")


def day_filter(day: str) -> F.Column:
    """Arrivals whose batch time falls in ``day``: a range on arrival that reaches the scan."""
    start = int(dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc).timestamp())
    low = F.timestamp_seconds(F.lit(start - 60))
    high = F.timestamp_seconds(F.lit(start + _DAY - 60))
    return (F.col("arrival") >= low) & (F.col("arrival") < high)


def day_series(messages: DataFrame, day: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Minute aggregates of one UTC day, reading only that day's arrivals."""
    decoded = decoded_log(messages.filter(day_filter(day)), topic, with_text=False)
    return minute_series(decoded.filter(F.col("day") == F.lit(day)))


def backfill_day(spark: SparkSession, messages: DataFrame, root: str, day: str, batch_id: int = 0,
                 topic: str = DEFAULT_TOPIC) -> None:
    """Restate one day of the stored series from the full log; other days stay."""
    tables.restate_day(day_series(messages, day, topic), root, day, batch_id)


def score_feed(posts: DataFrame, trackers: DataFrame, lexicon: DataFrame, target: str,
               fmt: str = "parquet", scorer=None) -> None:
    """Score tracked original English posts and publish one message per post and
    tracker to the tracker's topic."""
    scorer = scorer or LexiconScorer(lexicon)
    scored = score_posts(posts, trackers, scorer, with_topic=True)
    write_messages(encode_messages(scored), target, fmt)


def feed_series(posts: DataFrame, trackers: DataFrame, scorer) -> DataFrame:
    """Minute aggregates straight from posts: score, stamp by arrival, aggregate."""
    stamped = score_posts(posts, trackers, scorer, keep_arrival=True).select(
        "keyword", "id", "sentiment", "weighted", batch_time(F.col("arrival")).alias("timestamp"))
    return keyword_sentiment(stamped.withColumn("day", day_key(F.col("timestamp")))).select(*SERIES_COLUMNS)


def change_trackers(spark: SparkSession, posts: DataFrame, trackers: DataFrame, scorer, root: str) -> None:
    """Make the stored series of ``root`` that of the configuration ``trackers``.

    Minutes of trackers that are no longer listed go, and those that have no minutes yet get their whole history
    from ``posts``. All others keep their stored minutes, so only posts of new trackers are scored. The series
    changes in one step. Stop jobs that write to ``root`` first.
    """
    stored = tables.read_series(spark, root).select(F.col("keyword").alias("tracker")).distinct()
    history = feed_series(posts, trackers.join(stored, "tracker", "left_anti"), scorer)
    tables.change_keywords(spark, root, trackers.select(F.col("tracker").alias("keyword")).distinct(), history)
    tables.replace_current(current_sentiment(tables.read_latest_day(spark, root)), root)


_COPIES = 1 << 16


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, made in pieces so that no array is long."""
    pieces = rows.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / _COPIES))))
    return pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.lit(_COPIES), F.col(times) - F.col("_piece") * _COPIES))))


def repair_log(spark: SparkSession, posts: DataFrame, trackers: DataFrame, scorer, target: str) -> DataFrame:
    """Compare a folder log with the posts it was published from, and publish what is missing.

    Returns, as found before the repair, each post id and keyword whose number of records differs from what the scoring
    job gives: id, keyword, expected, found. Surplus records stay. Only posts with missing records are scored. Stop the scoring job first.
    """
    ensure_checkpoint_dir(spark)
    pair = ["id", "keyword"]

    def addressed(messages: DataFrame) -> DataFrame:
        return messages.withColumn("_r", F.from_json("value", "id long, keyword string")).select("key", "value", "topic", "_r.*")

    log = addressed(read_published(spark, target))
    expected = track_keywords(filter_originals(posts), trackers).groupBy(*pair).agg(F.count("*").alias("expected"))
    found = log.groupBy(*pair).agg(F.count("*").alias("found"))
    report = expected.join(found, pair, "left").withColumn("found", F.coalesce("found", F.lit(0).cast("long"))).filter(
        "expected <> found").checkpoint()
    short = report.filter("found < expected").select(*pair, (F.col("expected") - F.col("found")).alias("_short"))
    if short.isEmpty():
        return report
    scored = score_posts(posts.join(short.select("id").distinct(), "id", "left_semi"), trackers, scorer, with_topic=True)
    due = addressed(encode_messages(scored)).groupBy(*pair, "key", "value", "topic").agg(F.count("*").alias("_due"))
    held = log.join(short, pair, "left_semi").groupBy(*pair, "value").agg(F.count("*").alias("_held"))
    absent = due.join(short, pair).join(held, [*pair, "value"], "left").withColumn(
        "_absent", F.col("_due") - F.coalesce("_held", F.lit(0))).filter("_absent > 0")
    # Rows of one id may differ. Absent ones are taken in order until the number is right.
    before = F.coalesce(F.sum("_absent").over(Window.partitionBy(*pair).orderBy("value", "topic").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    missing = absent.withColumn("_times", F.least("_absent", F.col("_short") - before)).filter("_times > 0")
    # A log written by a stream has a folder for each batch; its own batches count from 0.
    streamed = "batch_id" in spark.read.parquet(target).columns
    write_messages(_repeated(missing, "_times"), f"{target}/batch_id={-(uuid.uuid4().int >> 66)}" if streamed else target)
    return report


def expire_history(spark: SparkSession, root: str, keep_days: int = 7) -> None:
    """Keep minutes and texts of the newest day and the ``keep_days`` days before it only.

    Older minutes are replaced by hours; older texts are erased from the archive and the rejects. Later
    runs over the same log don't bring them back. Stop jobs that write to ``root`` first. If this is interrupted, run it again.
    """
    newest = tables.latest_day(spark, root)
    if newest is None:
        return
    first = (dt.datetime.strptime(newest, "%Y%m%d") - dt.timedelta(days=keep_days)).strftime("%Y%m%d")
    old = rollup(tables.read_series(spark, root).filter(F.col("day") < first), "hour")
    hours = old.select("keyword", F.substring("datetime", 1, 8).alias("day"),
                       F.unix_timestamp("datetime", "yyyyMMddHH").alias("timestamp"), "sentiment", "weighted", "count")
    tables.expire(spark, root, first, hours)


def rescore_log(messages: DataFrame, scorer, target: str, topic: str = DEFAULT_TOPIC, fmt: str = "parquet") -> DataFrame:
    """Score the texts of the log's accepted records anew and publish the records to
    ``target``. Returns the minute series of the new scores next to the published
    ones: keyword, day, timestamp, sentiment, weighted, published_sentiment,
    published_weighted, count."""
    records = decode(messages, ["keyword", "sentiment", "weighted", "text"], ["key", "arrival"], topic)
    split = records.filter(F.col("keyword").isNotNull()).withColumn("_sents", split_sentences(clean_text(F.col("text"))))
    scored = with_scored_sentences(split, scorer).select(
        "topic", "key", "keyword", "text", "arrival", F.col("_scored").alias("sentences"),
        post_sentiment(F.col("_scored")).alias("sentiment"), post_weighted(F.col("_scored")).alias("weighted"),
        F.col("sentiment").alias("published_sentiment"), F.col("weighted").alias("published_weighted"))
    record = F.struct(numeric_id(F.col("key")).alias("id"), "keyword", "text", hashtags_from_text(F.col("text")).alias("tags"),
                      "sentiment", "weighted", "sentences")
    write_messages(scored.select("key", F.to_json(record, {"ignoreNullFields": "false"}).alias("value"), "topic"), target, fmt)
    minutes = scored.withColumn("timestamp", batch_time(F.col("arrival"))).groupBy("keyword", "timestamp").agg(
        *[rounded_mean(F.col(c)).alias(c) for c in ("sentiment", "weighted", "published_sentiment", "published_weighted")],
        F.count("key").cast("int").alias("count"))
    return minutes.select("keyword", day_key(F.col("timestamp")).alias("day"), "timestamp", "sentiment", "weighted",
                          "published_sentiment", "published_weighted", "count")
