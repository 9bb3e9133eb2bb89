"""Order of the ordered reports, pivots and the catalog listing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from moodwire.plans import jobs, runs
from moodwire.sources import tables
from moodwire.sources.posts import read_posts

from .conftest import data_dir


def test_timeline_is_newest_first(spark):
    got = [r.datetime for r in runs.timeline(spark, data_dir("sf0.01")).collect()]
    assert got == sorted(got, reverse=True) and len(got) > 1


def test_order_hourly_is_newest_hour_first(spark):
    got = [int(r.datetime) for r in runs.order_hourly(spark, data_dir("sf0.01")).collect()]
    assert got == sorted(got, reverse=True) and len(got) > 1


def test_order_batch_by_keyword_then_day_descending(spark):
    got = [(r.keyword, r.day) for r in runs.order_batch(spark, data_dir("sf0.01")).collect()]
    keys = [(k.encode("utf-8"), d) for k, d in got]
    assert all(a[0] < b[0] or (a[0] == b[0] and a[1] >= b[1]) for a, b in zip(keys, keys[1:]))


def test_series_for_keyword_day_is_newest_minute_first(spark):
    rows = runs.series_for_keyword_day(spark, data_dir("sf0.1"), keyword="harbor", day="20250308").collect()
    got = [r.timestamp for r in rows]
    assert got == sorted(got, reverse=True)
    assert all(r.keyword == "harbor" and r.day == "20250308" for r in rows)


def test_pivot_cells_equal_rollup_rows(spark):
    tables_dir = data_dir("sf0.1")
    hourly = {(r.keyword, r.datetime): r for r in runs.hourly_rollup(spark, tables_dir).collect()}
    pivot = runs.pivot_hourly(spark, tables_dir, keywords=["harbor", "zelbo"]).collect()
    assert pivot
    for row in pivot:
        for k in ("harbor", "zelbo"):
            src = hourly.get((k, row.datetime))
            assert row[f"{k}_count"] == (src["count"] if src else None)
            assert row[f"{k}_sentiment"] == (src.sentiment if src else None)


def test_query_series_view_answers_sql(spark):
    df = runs.query_series_view(spark, data_dir("sf0.01"),
                                sql="select keyword, sum(count) as n from keywords group by keyword")
    total = runs.resolve_series(spark, data_dir("sf0.01")).agg(F.sum("count")).first()[0]
    assert sum(r.n for r in df.collect()) == total


def test_registered_tables_are_listed(spark):
    root = tempfile.mkdtemp(prefix="moodwire-root-")
    jobs.aggregate_log(spark, runs.messages_table(spark, data_dir("sf0.001")), root)
    tables.register_tables(spark, root, "moodwire_listing")
    names = {r.tableName for r in tables.list_tables(spark, "moodwire_listing").collect()}
    assert names == {"keyword_sentiment", "current_keyword_sentiment", "tweet_text", "rejects"}
    jobs.aggregate_log(spark, runs.messages_table(spark, data_dir("sf0.001")), root, batch_id=1)
    for table, read in (("keyword_sentiment", tables.read_series), ("tweet_text", tables.read_archive),
                        ("current_keyword_sentiment", tables.read_current), ("rejects", tables.read_rejects)):
        named, stored = spark.table(f"moodwire_listing.{table}"), read(spark, root)
        assert named.columns == stored.columns
        assert named.exceptAll(stored).count() == 0 and stored.exceptAll(named).count() == 0


def test_names_follow_the_tables_from_the_first_write(spark):
    root, log = tempfile.mkdtemp(prefix="moodwire-root-"), runs.messages_table(spark, data_dir("sf0.001"))
    tables.register_tables(spark, root, "moodwire_follow")
    named = {"keyword_sentiment": tables.read_series, "tweet_text": tables.read_archive, "current_keyword_sentiment": tables.read_current}
    assert all(spark.table(f"moodwire_follow.{table}").count() == 0 for table in named)
    for step in (lambda: jobs.aggregate_log(spark, log, root), lambda: tables.compact_series(spark, root), lambda: tables.compact_archive(spark, root),
                 lambda: jobs.aggregate_log(spark, log, root, batch_id=1), lambda: tables.compact_series(spark, root)):
        step()
        for table, read in named.items():
            assert sorted(map(repr, spark.table(f"moodwire_follow.{table}").collect())) == sorted(map(repr, read(spark, root).collect()))
    assert spark.table("moodwire_follow.keyword_sentiment").count() > 0


def test_foreign_tables_keep_their_data(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS moodwire_foreign")
    spark.range(3).write.mode("overwrite").saveAsTable("moodwire_foreign.tweet_text")
    with pytest.raises(ValueError, match="tweet_text"):
        tables.register_tables(spark, tempfile.mkdtemp(prefix="moodwire-root-"), "moodwire_foreign")
    assert spark.table("moodwire_foreign.tweet_text").count() == 3
    spark.sql("DROP DATABASE moodwire_foreign CASCADE")


def test_post_files_that_do_not_fit_are_refused(spark):
    posts, folder = runs.read_posts(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="moodwire-posts-")
    for wrong in (posts.drop("is_retweet"), posts.withColumn("author_id", F.col("author_id").cast("string"))):
        posts.limit(5).write.mode("overwrite").parquet(folder)
        assert read_posts(spark, folder).count() == 5
        wrong.limit(5).write.mode("append").parquet(folder)
        for streaming in (False, True):
            with pytest.raises(ValueError, match="does not fit"):
                read_posts(spark, folder, streaming=streaming)


def test_posts_stream_reads_the_same_rows(spark):
    batch = runs.read_posts(spark, data_dir("sf0.01"))
    stream = runs.read_posts(spark, data_dir("sf0.01"), streaming=True)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_posts_landed_as_json_read_with_the_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="moodwire-json-")
    posts = runs.read_posts(spark, data_dir("odd"))
    posts.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    back = read_posts(spark, folder, fmt="json")
    assert back.schema == posts.schema
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
    assert os.listdir(folder)


def test_list_tables_query_and_sql_over_a_stored_table(spark):
    listed = runs.list_tables(spark, data_dir("sf0.001"), namespace="moodwire_query")
    assert sorted(r.tableName for r in listed.collect()) == sorted(
        ["keyword_sentiment", "current_keyword_sentiment", "tweet_text", "rejects"])
    again = runs.list_tables(spark, data_dir("sf0.001"), namespace="moodwire_query")
    assert again.count() == 4
    root = tempfile.mkdtemp(prefix="moodwire-root-")
    jobs.aggregate_log(spark, runs.messages_table(spark, data_dir("sf0.01")), root)
    answer = tables.query_table(spark, root, "keyword_sentiment",
                                "select count(*) as n from series where day = '20250308'", view="series")
    want = runs.keyword_sentiment(spark, data_dir("sf0.01")).filter("day = '20250308'").count()
    assert answer.first().n == want


def test_tracker_funnel_agrees_with_the_stage_queries(spark):
    tables_dir = data_dir("odd")
    funnel = {r.keyword: r for r in runs.tracker_funnel(spark, tables_dir).collect()}
    matched = runs.track_keywords(spark, tables_dir).groupBy("keyword").count().collect()
    assert {r.keyword: r["count"] for r in matched} == {k: r.matched for k, r in funnel.items()}
    scored = runs.score_posts(spark, tables_dir)
    kept = {r.keyword: r["count"] for r in scored.groupBy("keyword").count().collect()}
    assert kept == {k: r.kept for k, r in funnel.items() if r.kept}
    means = {r.keyword: r for r in scored.groupBy("keyword").agg(
        F.avg("sentiment").alias("s"), F.count("sentiment").alias("n")).collect()}
    for k, r in means.items():
        assert funnel[k].with_sentences == r.n
        assert (funnel[k].sentiment is None and r.s is None) or abs(funnel[k].sentiment - r.s) < 1e-9


def test_kafka_paths_say_when_the_connector_is_missing(spark):
    from moodwire.sources.log import read_log

    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        pytest.skip("the connector is installed here")
    except Exception:
        pass
    with pytest.raises(RuntimeError, match="Kafka"):
        read_log(spark, "localhost:9092", ["sentiment"], fmt="kafka")


def test_series_gaps_equal_a_brute_force_listing(spark):
    from moodwire.operators.aggregate import series_gaps

    # Made-up minute rows for the test: one keyword across midnight, one with a single minute.
    rows = [("a", 86400 - 180), ("a", 86400 - 60), ("a", 86400 + 120), ("b", 500 * 60)]
    resolved = spark.createDataFrame(rows, "keyword string, timestamp long")
    assert sorted(map(tuple, series_gaps(resolved).collect())) == [
        ("a", 86400 - 120, 86400 - 120, 1), ("a", 86400, 86400 + 60, 2)]


def test_json_lines_export_equals_the_array_export(spark):
    import json

    from moodwire.operators import aggregate as agg
    from moodwire.operators.reports import export_current, write_current_json

    series = runs.series_batches_table(spark, data_dir("sf0.1"))
    snapshot = agg.latest_batch(series)
    folder = os.path.join(tempfile.mkdtemp(prefix="moodwire-export-"), "current")
    write_current_json(snapshot, folder)
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".json")):
        with open(os.path.join(folder, name)) as fh:
            lines += [json.loads(line) for line in fh if line.strip()]
    assert lines == json.loads(export_current(snapshot).first().json)


def test_shifts_compare_an_hour_with_the_day_before_it(spark):
    from moodwire.operators.reports import sentiment_shifts

    # Made-up minute rows for the test: (hour, count, sentiment) of one keyword.
    rows = [("k", h * 3600 + 60, n, s) for h, n, s in [(0, 1, 0.5), (1, 3, None), (24, 2, -1.0), (25, 1, 0.0), (90, 4, 1.0)]]
    minutes = spark.createDataFrame(rows, "keyword string, timestamp long, count int, sentiment double").withColumn(
        "sentiment", F.col("sentiment").cast("decimal(4,3)"))
    got = sorted(tuple(r)[1:] for r in sentiment_shifts(minutes).collect())
    assert got == [("1970010100", 1, 0.5, 0, None), ("1970010101", 3, None, 1, 0.5), ("1970010200", 2, -1.0, 4, 0.125),
                   ("1970010201", 1, 0.0, 5, -0.4), ("1970010418", 4, 1.0, 0, None)]


def test_drivers_count_negated_words_against_their_polarity(spark):
    from moodwire.operators.reports import sentiment_drivers

    # Made-up posts and lexicon for the test.
    posts = spark.createDataFrame([("k", "20240101", "Good. Not good, good!"), ("k", "20240102", "no. BAD #bad"), ("k", "20240102", None)],
                                  "keyword string, day string, text string")
    lexicon = spark.createDataFrame([("good", 1), ("bad", -2), ("fine", 1)], "token string, polarity int")
    assert sorted(map(tuple, sentiment_drivers(posts, lexicon).collect())) == [("k", "20240101", "good", 3, 1), ("k", "20240102", "bad", 2, -4)]


def test_rescoring_keeps_the_published_series(spark):
    scored = runs.rescore_log(spark, data_dir("odd"))
    published = scored.select("keyword", "day", "timestamp", F.col("published_sentiment").alias("sentiment"),
                              F.col("published_weighted").alias("weighted"), "count")
    series = runs.keyword_sentiment(spark, data_dir("odd"))
    assert sorted(map(repr, published.collect())) == sorted(map(repr, series.collect()))


def test_stored_tables_answer_sql_over_each_key_once(spark):
    got = runs.query_stored_tables(spark, data_dir("sf0.001"), namespace="moodwire_sql")
    series = runs.keyword_sentiment(spark, data_dir("sf0.001"))
    archive = runs.upsert_archive(spark, data_dir("sf0.001")).groupBy("keyword", "day").agg(F.count("*").alias("posts"))
    want = series.groupBy("keyword", "day").agg(F.count("*").alias("minutes"), F.sum("count").alias("messages")).join(
        archive, ["keyword", "day"], "left").fillna(0, ["posts"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
