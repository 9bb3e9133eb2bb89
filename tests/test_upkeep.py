"""Upkeep of the stored tables and the log: changed trackers, repairs, expiry and the search index."""

import datetime as dt
import json
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from moodwire.operators.scoring import LexiconScorer, encode_messages, score_posts
from moodwire.plans import jobs, runs
from moodwire.schemas import MESSAGES, POSTS
from moodwire.session import work_dir
from moodwire.sources import tables
from moodwire.sources.log import read_published, write_messages
from moodwire.sources.search import search_archive, update_search_index
from moodwire.streaming.accounts import mentioned_accounts, read_accounts, run_account_tracking
from moodwire.streaming.scoring import run_scoring

from .conftest import data_dir

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(repr, df.collect()))


def feed(spark):
    """Posts made up for the test; 3 stands twice, once with another text."""
    texts = [(1, "alpha is good"), (2, "Beta and alpha"), (3, "beta is bad"), (3, "beta is good"), (4, "gamma"), (5, None), (6, "gamma beta"), (6, "gamma beta")]
    at = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    return spark.createDataFrame([(i, i, at, at + dt.timedelta(hours=i), "en", False, text, None) for i, text in texts], POSTS)


def config(spark, *names):
    return spark.createDataFrame([(n, "sentiment") for n in names], "tracker string, topic string")


def lexicon(spark, good=1):
    return LexiconScorer(spark.createDataFrame([("good", good), ("bad", -1)], "token string, polarity int"))


def test_changed_trackers_give_the_series_of_the_new_configuration(spark):
    root, posts, old, new = work_dir(spark, "t"), feed(spark), config(spark, "alpha", "beta"), config(spark, "beta", "gamma", "Beta")
    before, after = (jobs.feed_series(posts, c, lexicon(spark)) for c in (old, new))
    jobs.change_trackers(spark, posts, old, lexicon(spark), root)  # from an empty store
    assert rows(tables.read_series(spark, root)) == rows(before)
    for _ in range(2):
        jobs.change_trackers(spark, posts, new, lexicon(spark), root)
        assert rows(tables.read_series(spark, root)) == rows(after)
    assert {r["keyword"] for r in tables.read_current(spark, root).collect()} == {"beta", "gamma", "Beta"}
    jobs.change_trackers(spark, posts, old, lexicon(spark, good=2), root)
    kept = tables.read_series(spark, root).filter("keyword = 'beta'")
    assert rows(kept) == rows(before.filter("keyword = 'beta'"))  # the new lexicon is for new trackers only
    jobs.change_trackers(spark, posts, config(spark), lexicon(spark), root)
    assert tables.read_series(spark, root).isEmpty()


def test_repair_publishes_missing_records_once(spark):
    posts, trackers, scorer = feed(spark), config(spark, "alpha", "beta", "gamma"), lexicon(spark)
    whole = encode_messages(score_posts(posts, trackers, scorer, with_topic=True))
    held = whole.filter("key not in ('2', '6') and value not like '%bad%'").unionByName(whole.filter("key = '1'"))
    target = work_dir(spark, "log")
    write_messages(held, target)
    report = {tuple(r) for r in jobs.repair_log(spark, posts, trackers, scorer, target).collect()}
    assert report == {(1, "alpha", 1, 2), (2, "alpha", 1, 0), (2, "beta", 1, 0), (3, "beta", 2, 1), (6, "beta", 2, 0), (6, "gamma", 2, 0)}
    repaired = rows(whole.unionByName(whole.filter("key = '1'")).select("key", "value", "topic"))
    assert rows(read_published(spark, target)) == repaired
    assert [tuple(r) for r in jobs.repair_log(spark, posts, trackers, scorer, target).collect()] == [(1, "alpha", 1, 2)]
    assert rows(read_published(spark, target)) == repaired


def test_repair_of_a_log_written_by_a_stream(spark):
    folder, target = data_dir("sf0.001"), work_dir(spark, "log")
    posts, trackers = runs.posts_table(spark, folder), runs.trackers_table(spark, folder)
    run_scoring(runs.read_posts_stream(spark, folder).filter("id % 3 <> 0"), trackers, runs.lexicon_table(spark, folder), target,
                work_dir(spark, "c")).awaitTermination()
    scorer = LexiconScorer(runs.lexicon_table(spark, folder))
    assert jobs.repair_log(spark, posts, trackers, scorer, target).count() > 0
    assert rows(read_published(spark, target)) == rows(
        encode_messages(score_posts(posts, trackers, scorer, with_topic=True)).select("key", "value", "topic"))


def log_of_days(spark, *days):
    """Log records made up for the test: two posts and an unreadable value in one hour of each day."""
    out = []
    for i, day in enumerate(days):
        for j, value in enumerate([json.dumps({"keyword": "alpha", "sentiment": s, "weighted": 0.0, "text": f"{word} text {day}"})
                                   for s, word in ((0.5, "first"), (-0.25, "second"))] + ["oops"]):
            out.append((str(10 * i + j), value, "sentiment", 0, 10 * i + j, dt.datetime(2024, 1, day, 9, 10 * j, tzinfo=UTC)))
    return spark.createDataFrame(out, MESSAGES)


def test_old_minutes_become_hours_and_stay_away(spark):
    root, log = work_dir(spark, "t"), log_of_days(spark, 1, 7, 8, 15)
    jobs.aggregate_log(spark, log, root)
    minutes = tables.read_series(spark, root).filter("day >= '20240108'").count()
    jobs.expire_history(spark, root)
    want = rows(tables.read_history(spark, root))
    assert sum("span='hour'" in r for r in want) == 2 and len(want) == 2 + minutes
    hour = tables.read_history(spark, root).filter("span = 'hour'").orderBy("timestamp").first()
    assert (hour["timestamp"], hour["sentiment"], hour["count"]) == (int(dt.datetime(2024, 1, 1, 9, tzinfo=UTC).timestamp()), 0.125, 2)
    jobs.expire_history(spark, root)
    jobs.aggregate_log(spark, log, root, batch_id=1)
    jobs.backfill_day(spark, log, root, "20240101")
    assert rows(tables.read_history(spark, root)) == want
    assert {r["day"] for r in tables.read_archive(spark, root).collect()} == {"20240108", "20240115"}
    assert tables.read_rejects(spark, root).count() == 2
    for table in (tables.ARCHIVE_TABLE, tables.REJECTS_TABLE):  # every file, replaced ones too
        column = "text" if table == tables.ARCHIVE_TABLE else "arrival"
        stored = spark.read.parquet(tables.table_path(root, table)).filter(F.col(column).isNotNull())
        assert stored.filter(F.col(column).rlike(" 1$| 7$") if column == "text" else F.col(column) < "2024-01-08").isEmpty()


def test_expiry_of_empty_tables(spark):
    root = work_dir(spark, "t")
    jobs.expire_history(spark, root)
    assert tables.read_history(spark, root).isEmpty()


def best_posts(posts, search, k):
    """Every post scored in turn."""
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    docs = {key: words(text) for key, text in posts.items() if words(text)}
    mean, out = sum(map(len, docs.values())) / len(docs), []
    for (day, post), doc in docs.items():
        uses, score = Counter(doc), 0.0
        for w in set(words(search)) & set(doc):
            n = sum(w in d for d in docs.values())
            score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * uses[w] / (uses[w] + 0.3 + 0.9 * len(doc) / mean)
        if score:
            out.append((round(score, 6), day, post))
    return sorted(out, reverse=True)[:k]


def test_search_finds_the_best_posts_and_follows_the_archive(spark):
    root, stored = work_dir(spark, "t"), {}
    asked = ["red TRAM", "tram tram", "Äpfel", "nothing", "!", "7 red"]
    searches = spark.createDataFrame([(s,) for s in asked], "search string")

    def archive(batch, *posts):
        data = [(day, "2024010109", i, "k", text) for day, i, text in posts]
        tables.upsert_archive(spark.createDataFrame(data, "day string, timestamp string, id long, keyword string, text string"), root, batch)
        stored.update({(day, i): text for day, i, text in posts})

    def check():
        found = search_archive(spark, root, searches, 3).collect()
        for s in asked:
            got = sorted((r for r in found if r["search"] == s), key=lambda r: r["rank"])
            assert [(r["score"], r["day"], r["id"]) for r in got] == best_posts(stored, s, 3)
            assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
            assert all(r["text"] == stored[r["day"], r["id"]] for r in got)

    assert update_search_index(spark, root) == [] and search_archive(spark, root, searches).isEmpty()
    archive(0, ("20240101", 1, "The red tram"), ("20240101", 2, "tram, tram_tram!"), ("20240101", 3, None), ("20240102", 1, "The red tram"), ("20240102", 4, "äpfel 7"))
    assert update_search_index(spark, root) == ["20240101", "20240102"]
    check()
    archive(1, ("20240102", 5, "a red red tram"), ("20240103", 6, "red"))
    assert update_search_index(spark, root) == ["20240102", "20240103"]
    check()
    assert update_search_index(spark, root) == []
    ids = spark.createDataFrame([(6,), (5,)], "id long")
    none = tables.read_series(spark, root)
    tables.delete_posts(spark, root, ids, none, none)
    stored.pop(("20240102", 5)), stored.pop(("20240103", 6))
    update_search_index(spark, root)
    check()
    words = spark.read.parquet(tables.table_path(root, "tweet_words"))
    assert words.filter("id in (5, 6)").isEmpty()


def test_account_trackers_grow_with_each_batch(spark):
    folder, landing = work_dir(spark, "accounts"), work_dir(spark, "landing")
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    checkpoint = work_dir(spark, "c")
    for texts, want in ((["@Bob @ @bob_1!", None], {"bob", "bob_1"}), (["@BOB and @eve@al"], {"bob", "bob_1", "eve", "al"})):
        spark.createDataFrame([(1, 1, at, at, "de", True, t, None) for t in texts], POSTS).write.mode("append").parquet(landing)
        run_account_tracking(spark.readStream.schema(POSTS).parquet(landing), folder, checkpoint).awaitTermination()
        assert sorted(r["tracker"] for r in read_accounts(spark, folder).collect()) == sorted(want)


def test_feed_scored_for_accounts_equals_a_batch_with_the_same_trackers(spark):
    folder = data_dir("sf0.001")
    posts = runs.posts_table(spark, folder)
    want = score_posts(posts, mentioned_accounts(posts), LexiconScorer(runs.lexicon_table(spark, folder)))
    got = runs.score_feed_accounts(spark, folder)
    assert rows(got) == rows(want.select(got.columns))
