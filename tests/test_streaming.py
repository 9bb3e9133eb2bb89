"""Streaming jobs end equal to the batch jobs over the same records, whatever
the micro-batch boundaries and restarts."""

import datetime as dt
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from moodwire.plans import jobs, runs
from moodwire.schemas import MESSAGES
from moodwire.sources import tables
from moodwire.sources.log import read_log, read_published
from moodwire.sources.posts import read_posts
from moodwire.streaming import aggregation as A
from moodwire.streaming.scoring import run_scoring

from .conftest import data_dir


def snapshot(spark, root):
    return {name: sorted(map(tuple, df.collect())) for name, df in (
        ("series", tables.read_series(spark, root)), ("current", tables.read_current(spark, root)),
        ("archive", tables.read_archive(spark, root)), ("rejects", tables.read_rejects(spark, root)))}


def split_files(spark, df, n):
    """``df`` written as ``n`` files in a new folder; returns the file paths in order."""
    folder = tempfile.mkdtemp(prefix="moodwire-split-")
    df.repartition(n).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_equals_batch_across_micro_batches_and_a_restart(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "messages.parquet"))
    files = split_files(spark, log, 5)
    landing = tempfile.mkdtemp(prefix="moodwire-landing-")
    for f in files[:3]:
        shutil.copy(f, landing)
    root, checkpoint = tempfile.mkdtemp(prefix="moodwire-root-"), tempfile.mkdtemp(prefix="moodwire-cp-")
    stream = read_log(spark, landing, streaming=True, max_files_per_trigger=1)
    A.run_aggregation(spark, stream, root, checkpoint, trigger="availableNow").await_termination()
    for f in files[3:]:
        shutil.copy(f, landing)
    stream = read_log(spark, landing, streaming=True, max_files_per_trigger=1)
    A.run_aggregation(spark, stream, root, checkpoint, trigger="availableNow").await_termination()
    batch_root = tempfile.mkdtemp(prefix="moodwire-batch-")
    jobs.aggregate_log(spark, log, batch_root)
    assert snapshot(spark, root) == snapshot(spark, batch_root)
    # a second catch-up with nothing new changes nothing
    stream = read_log(spark, landing, streaming=True, max_files_per_trigger=1)
    before = snapshot(spark, root)
    A.run_aggregation(spark, stream, root, checkpoint, trigger="availableNow").await_termination()
    assert snapshot(spark, root) == before


def test_retried_micro_batch_replaces_its_own_write(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "messages.parquet"))
    root = tempfile.mkdtemp(prefix="moodwire-root-")
    series = jobs.minute_series(jobs.decoded_log(log))
    tables.upsert_series(series, root, 4)
    once = sorted(map(tuple, tables.read_series_batches(spark, root).collect()))
    tables.upsert_series(series, root, 4)
    assert sorted(map(tuple, tables.read_series_batches(spark, root).collect())) == once


def _record(key, offset, keyword, minute, s):
    # Made-up log records for the test.
    value = json.dumps({"keyword": keyword, "sentiment": s, "weighted": s})
    return (str(key), value, "sentiment", 0, offset, minute)


def test_watermark_drops_records_later_than_an_hour(spark):
    utc = dt.timezone.utc
    early = [_record(1, 0, "k", dt.datetime(2025, 3, 5, 10, 0, 5, tzinfo=utc), 1.0),
             _record(2, 1, "k", dt.datetime(2025, 3, 5, 10, 30, 5, tzinfo=utc), 1.0)]
    late = [_record(3, 2, "k", dt.datetime(2025, 3, 5, 8, 0, 5, tzinfo=utc), -1.0),
            _record(4, 3, "k", dt.datetime(2025, 3, 5, 10, 30, 50, tzinfo=utc), 0.0)]
    landing = tempfile.mkdtemp(prefix="moodwire-landing-")
    spark.createDataFrame(early, MESSAGES).coalesce(1).write.mode("append").parquet(landing)
    results = {}
    for name, watermark in (("exact", None), ("bounded", "1 hour")):
        root, checkpoint = tempfile.mkdtemp(prefix="moodwire-root-"), tempfile.mkdtemp(prefix="moodwire-cp-")
        stream = read_log(spark, landing, streaming=True)
        A.run_minute_series(spark, stream, root, checkpoint, watermark=watermark).awaitTermination()
        results[name] = (root, checkpoint)
    spark.createDataFrame(late, MESSAGES).coalesce(1).write.mode("append").parquet(landing)
    minutes = {}
    for name, watermark in (("exact", None), ("bounded", "1 hour")):
        root, checkpoint = results[name]
        stream = read_log(spark, landing, streaming=True)
        A.run_minute_series(spark, stream, root, checkpoint, watermark=watermark).awaitTermination()
        minutes[name] = {(r.timestamp, r["count"]) for r in tables.read_series(spark, root).collect()}
    eight = int(dt.datetime(2025, 3, 5, 8, 1, tzinfo=utc).timestamp())
    half_past = int(dt.datetime(2025, 3, 5, 10, 31, tzinfo=utc).timestamp())
    assert (eight, 1) in minutes["exact"] and (half_past, 2) in minutes["exact"]
    assert all(t != eight for t, _ in minutes["bounded"]) and (half_past, 2) in minutes["bounded"]


def _decoded(df):
    return sorted((r.key, r.topic, json.dumps(json.loads(r.value), sort_keys=True)) for r in df.collect())


def test_scoring_stream_equals_batch_and_survives_restart(spark):
    tables_dir = data_dir("sf0.01")
    posts = spark.read.parquet(os.path.join(tables_dir, "posts.parquet"))
    files = split_files(spark, posts, 4)
    landing = tempfile.mkdtemp(prefix="moodwire-posts-")
    target, checkpoint = tempfile.mkdtemp(prefix="moodwire-log-"), tempfile.mkdtemp(prefix="moodwire-cp-")
    trackers, lexicon = runs.trackers_table(spark, tables_dir), runs.lexicon_table(spark, tables_dir)
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy(f, landing)
        stream = read_posts(spark, landing, streaming=True, max_files_per_trigger=1)
        run_scoring(stream, trackers, lexicon, target, checkpoint).awaitTermination()
    batch = runs.score_feed(spark, tables_dir)
    assert _decoded(read_published(spark, target)) == _decoded(batch)


def test_scoring_stream_with_a_large_configuration(spark):
    from moodwire.operators.scoring import LexiconScorer

    tables_dir = data_dir("odd")
    target, checkpoint = tempfile.mkdtemp(prefix="moodwire-log-"), tempfile.mkdtemp(prefix="moodwire-cp-")
    trackers, lexicon = runs.trackers_table(spark, tables_dir), runs.lexicon_table(spark, tables_dir)
    more = trackers.union(spark.range(2100).select(F.format_string("zzterm%d", "id"), F.lit("sentiment")))
    stream = runs.read_post_files(spark, os.path.join(tables_dir, "posts.parquet"), streaming=True)
    run_scoring(stream, more, lexicon, target, checkpoint, scorer=LexiconScorer(lexicon, inline_limit=0)).awaitTermination()
    assert _decoded(read_published(spark, target)) == _decoded(runs.score_feed(spark, tables_dir))


def test_waiting_covers_files_read_one_per_trigger(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "messages.parquet"))
    landing = os.path.dirname(split_files(spark, log, 5)[0])
    root, checkpoint = tempfile.mkdtemp(prefix="moodwire-root-"), tempfile.mkdtemp(prefix="moodwire-cp-")
    job = A.run_aggregation(spark, read_log(spark, landing, streaming=True, max_files_per_trigger=1), root, checkpoint, trigger="1 second")
    try:
        job.process_all_available()
    finally:
        job.stop()
    whole = runs.keyword_sentiment(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, tables.read_series(spark, root).collect())) == sorted(map(tuple, whole.collect()))


def test_encoded_messages_decode_to_the_scored_rows(spark):
    tables_dir = data_dir("sf0.01")
    scored = runs.score_posts(spark, tables_dir)
    encoded = runs.encode_messages(spark, tables_dir)
    schema = scored.schema
    decoded = encoded.select(F.col("key"), F.from_json("value", schema).alias("r")).select("key", "r.*")
    assert decoded.filter(F.col("key") != F.col("id").cast("string")).count() == 0
    assert sorted(map(tuple, decoded.drop("key").collect())) == sorted(map(tuple, scored.collect()))


def test_interrupted_and_resumed_job_equals_one_batch_run(spark):
    tables_dir = data_dir("sf0.01")
    root, checkpoint = tempfile.mkdtemp(prefix="moodwire-root-"), tempfile.mkdtemp(prefix="moodwire-cp-")
    runs.resume_aggregation(spark, tables_dir, root=root, checkpoint=checkpoint, interruptions=(0.2, 1.0, 3.0))
    batch_root = tempfile.mkdtemp(prefix="moodwire-batch-")
    jobs.aggregate_log(spark, runs.messages_table(spark, tables_dir), batch_root)
    assert snapshot(spark, root) == snapshot(spark, batch_root)


def test_interrupted_scoring_stream_publishes_each_record_once(spark):
    tables_dir = data_dir("sf0.01")
    streamed = runs.score_feed_stream(spark, tables_dir, interruptions=(0.3, 1.5))
    assert _decoded(streamed) == _decoded(runs.score_feed(spark, tables_dir))


def test_published_messages_aggregate_to_the_feed_series(spark):
    """Scored posts published with their post's arrival aggregate, through the
    log path, to the same minute series as the direct feed-to-series job."""
    from moodwire.operators import scoring as S

    tables_dir = data_dir("sf0.01")
    scorer = S.LexiconScorer(runs.lexicon_table(spark, tables_dir))
    scored = S.score_posts(runs.posts_table(spark, tables_dir), runs.trackers_table(spark, tables_dir), scorer,
                           keep_arrival=True, with_topic=True)
    stamped = S.encode_messages(scored).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        "arrival")
    from_log = jobs.minute_series(jobs.decoded_log(stamped))
    sentiment_trackers = runs.trackers_table(spark, tables_dir).filter("topic = 'sentiment'")
    direct = runs.series_from_feed(spark, tables_dir).join(
        sentiment_trackers.select(F.col("tracker").alias("keyword")), "keyword")
    assert sorted(map(tuple, from_log.collect())) == sorted(map(tuple, direct.collect()))


def test_stream_without_dedupe_equals_with_it_on_a_log_without_repeats(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "messages.parquet")).dropDuplicates(
        ["topic", "partition", "offset"])
    landing = tempfile.mkdtemp(prefix="moodwire-landing-")
    log.write.mode("overwrite").parquet(landing)
    series = {}
    for dedupe in (True, False):
        root, checkpoint = tempfile.mkdtemp(prefix="moodwire-root-"), tempfile.mkdtemp(prefix="moodwire-cp-")
        stream = read_log(spark, landing, streaming=True)
        A.run_minute_series(spark, stream, root, checkpoint, dedupe=dedupe).awaitTermination()
        series[dedupe] = sorted(map(tuple, tables.read_series(spark, root).collect()))
    assert series[True] == series[False] and series[True]


def test_stream_partitions_leave_the_session_setting_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    series = runs.stream_keyword_sentiment(spark, data_dir("sf0.001"), interruptions=())
    assert series.count() > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_published_records_decode_to_scored_rows_with_their_topics(spark):
    tables_dir = data_dir("odd")
    scored = runs.score_posts(spark, tables_dir)
    topics = {r.tracker: r.topic for r in runs.trackers_table(spark, tables_dir).collect()}
    want = sorted((str(r.id), topics[r.keyword], json.dumps(r.asDict(recursive=True), sort_keys=True))
                  for r in scored.collect())
    for published in (runs.write_messages(spark, tables_dir), runs.score_feed(spark, tables_dir)):
        got = sorted((r.key, r.topic, json.dumps(json.loads(r.value), sort_keys=True)) for r in published.collect())
        assert got == want


def test_waiting_on_an_empty_log_returns(spark):
    empty = tempfile.mkdtemp(prefix="moodwire-empty-")
    root, checkpoint = tempfile.mkdtemp(prefix="moodwire-root-"), tempfile.mkdtemp(prefix="moodwire-cp-")
    job = A.run_aggregation(spark, read_log(spark, empty, streaming=True), root, checkpoint, trigger="60 seconds")
    try:
        job.process_all_available()
    finally:
        job.stop()
    assert tables.read_series(spark, root).count() == 0
