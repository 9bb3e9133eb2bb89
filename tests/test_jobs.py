"""The aggregation job and the stored tables on a small hand-worked log."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodwire.operators import aggregate as agg
from moodwire.operators.log import reject_messages
from moodwire.operators.reports import export_current
from moodwire.plans import jobs
from moodwire.schemas import MESSAGES
from moodwire.sources import tables

UTC = dt.timezone.utc


def _value(keyword, sentiment, weighted, text="t"):
    return json.dumps({"id": 1, "keyword": keyword, "text": text, "sentiment": sentiment, "weighted": weighted})


def midnight_log(spark):
    """Made-up log records for the test: three minutes across midnight, a repeat
    delivery, a post under two trackers, a null score and one malformed value."""
    rows = [
        ("1", _value("alpha", 0.5, 0.75), dt.datetime(2024, 1, 1, 23, 58, 10, tzinfo=UTC)),
        ("2", _value("alpha", -0.35, -0.25), dt.datetime(2024, 1, 1, 23, 58, 50, tzinfo=UTC)),
        ("2", _value("beta", -0.35, -0.25), dt.datetime(2024, 1, 1, 23, 58, 55, tzinfo=UTC)),
        ("3", _value("alpha", 0.0, 0.25), dt.datetime(2024, 1, 1, 23, 59, 30, tzinfo=UTC)),
        ("4", _value("alpha", -0.6, -0.3), dt.datetime(2024, 1, 2, 0, 0, 0, tzinfo=UTC)),
        ("5", _value("alpha", 0.5, 0.75), dt.datetime(2024, 1, 2, 0, 0, 20, tzinfo=UTC)),
        ("6", _value("alpha", None, None), dt.datetime(2024, 1, 2, 0, 0, 40, tzinfo=UTC)),
        ("7", "oops", dt.datetime(2024, 1, 2, 0, 0, 41, tzinfo=UTC)),
    ]
    records = [(k, v, "sentiment", 0, i, a) for i, (k, v, a) in enumerate(rows)]
    records.append(records[0])
    return spark.createDataFrame(records, MESSAGES)


SERIES = {
    ("alpha", "20240101", 1704153540): (0.075, 0.25, 2),
    ("beta", "20240101", 1704153540): (-0.35, -0.25, 1),
    ("alpha", "20240102", 1704153600): (0.0, 0.25, 1),
    ("alpha", "20240102", 1704153660): (-0.05, 0.225, 3),
}


def as_dict(df):
    return {(r.keyword, r.day, r.timestamp): (float(r.sentiment), float(r.weighted), r["count"]) for r in df.collect()}


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="moodwire-test-")


def test_minute_series(spark):
    assert as_dict(jobs.minute_series(jobs.decoded_log(midnight_log(spark)))) == SERIES


def test_aggregate_log_writes_four_tables_and_is_repeatable(spark, root):
    log = midnight_log(spark)
    jobs.aggregate_log(spark, log, root)
    first = {t: sorted(map(tuple, df.collect())) for t, df in (
        ("series", tables.read_series(spark, root)), ("current", tables.read_current(spark, root)),
        ("archive", tables.read_archive(spark, root)), ("rejects", tables.read_rejects(spark, root)))}
    assert {(k[0], k[1], k[2]): v for k, v in as_dict(tables.read_series(spark, root)).items()} == SERIES
    assert [(k, float(s), float(w), n) for k, s, w, n in first["current"]] == [("alpha", -0.05, 0.225, 3)]
    archive = {r.id: r.keyword for r in tables.read_archive(spark, root).collect()}
    assert len(first["archive"]) == 6 and archive[2] == "beta"
    assert [r.value for r in tables.read_rejects(spark, root).collect()] == ["oops"]
    jobs.aggregate_log(spark, log, root)
    again = {t: sorted(map(tuple, df.collect())) for t, df in (
        ("series", tables.read_series(spark, root)), ("current", tables.read_current(spark, root)),
        ("archive", tables.read_archive(spark, root)), ("rejects", tables.read_rejects(spark, root)))}
    assert again == first


def test_hourly_rollup_of_the_series(spark):
    hourly = agg.rollup(jobs.minute_series(jobs.decoded_log(midnight_log(spark))), "hour")
    got = {(r.keyword, r.datetime): (r["count"], r.sentiment, r.weighted) for r in hourly.collect()}
    assert got[("alpha", "2024010200")] == (4, pytest.approx(-0.0375), pytest.approx(0.23125))
    assert got[("alpha", "2024010123")] == (2, pytest.approx(0.075), pytest.approx(0.25))
    assert got[("beta", "2024010123")] == (1, pytest.approx(-0.35), pytest.approx(-0.25))


def test_current_snapshot_for_an_empty_minute_exports_empty_array(spark):
    series = jobs.minute_series(jobs.decoded_log(midnight_log(spark)))
    assert agg.current_sentiment(series, as_of=1704153720).count() == 0
    assert export_current(agg.current_sentiment(series, as_of=1704153720)).first().json == "[]"
    exported = json.loads(export_current(agg.current_sentiment(series)).first().json)
    assert exported == [{"keyword": "alpha", "sentiment": -0.05, "weighted": 0.225, "count": 3}]


def test_rejects_hold_only_unreadable_records(spark):
    assert [r.key for r in reject_messages(midnight_log(spark)).collect()] == ["7"]


def batches(spark):
    # Made-up minute rows for the test, written by three batches.
    rows = [("k", "20240101", 60, 0.1, 0.1, 1, 1), ("k", "20240101", 120, 0.2, 0.2, 2, 1),
            ("k", "20240101", 60, 0.3, 0.3, 3, 2), ("k", "20240102", 86460, 0.4, 0.4, 4, 2),
            ("k", "20240102", 86460, 0.5, 0.5, 5, 3), ("k", "20240102", 86460, 0.5, 0.5, 5, 3)]
    df = spark.createDataFrame(rows, "keyword string, day string, timestamp long, sentiment double, "
                                     "weighted double, count int, batch_id long")
    return df.withColumn("sentiment", F.col("sentiment").cast("decimal(4,3)")).withColumn(
        "weighted", F.col("weighted").cast("decimal(4,3)"))


RESOLVED = {("k", "20240101", 60): (0.3, 0.3, 3), ("k", "20240101", 120): (0.2, 0.2, 2),
            ("k", "20240102", 86460): (0.5, 0.5, 5)}


def test_upsert_resolves_latest_and_retries_change_nothing(spark, root):
    tables.upsert_series(batches(spark), root)
    assert as_dict(tables.read_series(spark, root)) == RESOLVED
    retry = batches(spark).filter("batch_id = 2")
    tables.upsert_series(retry, root)
    assert as_dict(tables.read_series(spark, root)) == RESOLVED
    assert tables.read_series_batches(spark, root).count() == 5


def test_many_batches_share_files_and_each_can_run_again(spark, root):
    # Made-up minute rows for the test: 60 batches of two keywords on one day.
    rows = spark.range(120).select(
        F.format_string("k%d", F.col("id") % 2).alias("keyword"), F.lit("20240101").alias("day"), F.expr("60 * (id div 2)").alias("timestamp"),
        F.lit(0.1).alias("sentiment"), F.lit(0.1).alias("weighted"), F.lit(1).alias("count"), F.expr("id div 2").alias("batch_id"))
    tables.upsert_series(rows, root)
    assert len(list(Path(root, tables.SERIES_TABLE).rglob("*.parquet"))) < 10
    # Run again, a batch lacks a keyword and counts more of the other: by itself, then with others, then by itself.
    want = {(f"k{k}", "20240101", 60 * b): (0.1, 0.1, 1) for k in range(2) for b in range(60)}
    for count, again, batch_id in ((5, [7], 7), (6, [7, 8], None), (7, [8], 8)):
        tables.upsert_series(rows.filter(F.col("batch_id").isin(again) & (F.col("keyword") == "k0")).withColumn("count", F.lit(count)), root, batch_id)
        for b in again:
            want.pop(("k1", "20240101", 60 * b), None)
            want["k0", "20240101", 60 * b] = (0.1, 0.1, count)
        assert as_dict(tables.read_series(spark, root)) == want
        assert tables.read_series_batches(spark, root).count() == len(want)
    tables.compact_series(spark, root)
    assert as_dict(tables.read_series(spark, root)) == want


def test_compaction_stores_each_minute_once_and_is_idempotent(spark, root):
    tables.upsert_series(batches(spark), root)
    tables.compact_series(spark, root)
    raw = tables.read_series_batches(spark, root)
    assert raw.count() == 3
    assert as_dict(tables.read_series(spark, root)) == RESOLVED
    tables.compact_series(spark, root)
    assert tables.read_series_batches(spark, root).count() == 3


def test_restating_a_day_leaves_other_days(spark, root):
    tables.upsert_series(batches(spark), root)
    new = batches(spark).filter("day = '20240101' and timestamp = 120").withColumn("count", F.lit(9))
    tables.restate_day(new, root, "20240101", batch_id=7)
    got = as_dict(tables.read_series(spark, root))
    assert got == {("k", "20240101", 120): (0.2, 0.2, 9), ("k", "20240102", 86460): (0.5, 0.5, 5)}


def test_replace_current_also_with_an_empty_batch(spark, root):
    snap = agg.latest_batch(batches(spark))
    tables.replace_current(snap, root)
    assert [r.keyword for r in tables.read_current(spark, root).collect()] == ["k"]
    tables.replace_current(snap.filter(F.lit(False)), root)
    assert tables.read_current(spark, root).count() == 0


def test_backfill_day_equals_the_full_series_of_that_day(spark, root):
    log = midnight_log(spark)
    jobs.backfill_day(spark, log, root, "20240102")
    got = as_dict(tables.read_series(spark, root))
    assert got == {k: v for k, v in SERIES.items() if k[1] == "20240102"}


def test_per_day_compaction_of_series_and_archive(spark, root):
    log = midnight_log(spark)
    jobs.aggregate_log(spark, log, root, batch_id=1)
    jobs.aggregate_log(spark, log, root, batch_id=2)
    series_before = as_dict(tables.read_series(spark, root))
    archive_before = sorted(map(tuple, tables.read_archive(spark, root).collect()))
    days = tables.stored_days(spark, root)
    assert days == ["20240101", "20240102"]
    tables.compact_series(spark, root, days=["20240101"])
    tables.compact_archive(spark, root, days=tables.stored_days(spark, root, tables.ARCHIVE_TABLE))
    assert as_dict(tables.read_series(spark, root)) == series_before
    assert sorted(map(tuple, tables.read_archive(spark, root).collect())) == archive_before
    raw = tables.read_series_batches(spark, root)
    assert raw.filter("day = '20240101'").count() == 2 and raw.filter("day = '20240102'").count() == 4
    assert tables._read(spark, tables.ARCHIVE_TABLE, root).count() == 6
    # The next compaction empties the files that this one replaced.
    tables.compact_archive(spark, root)
    assert spark.read.parquet(tables.table_path(root, tables.ARCHIVE_TABLE)).filter("id is not null").count() == 6
    assert sorted(map(tuple, tables.read_archive(spark, root).collect())) == archive_before


def test_a_batch_can_run_again_after_compaction(spark, root):
    # Made-up archive rows for the test: two batches with one post each.
    rows = [[("2024-01-01 00:01:00", i, "k", f"text {i}", "20240101")] for i in (1, 2)]
    batch = lambda i: spark.createDataFrame(rows[i], "timestamp string, id long, keyword string, text string, day string")
    tables.upsert_archive(batch(0), root, 1)
    tables.upsert_archive(batch(1), root, 2)
    tables.compact_archive(spark, root)
    tables.upsert_archive(batch(1), root, 2)
    assert sorted(r.id for r in tables.read_archive(spark, root).collect()) == [1, 2]


def test_a_stopped_compaction_changes_no_answer(spark, root, monkeypatch):
    tables.upsert_series(batches(spark), root)
    with monkeypatch.context() as stopped:
        # Stopped after the new files are written and before they replace the others.
        stopped.setattr(tables, "_replaced_path", lambda root, table: "file:///dev/null/none")
        with pytest.raises(Exception):
            tables.compact_series(spark, root)
    assert as_dict(tables.read_series(spark, root)) == RESOLVED
    tables.compact_series(spark, root)
    assert as_dict(tables.read_series(spark, root)) == RESOLVED
    assert tables.read_series_batches(spark, root).count() == 3


def test_batches_written_during_a_compaction_stay(spark, root, monkeypatch):
    tables.upsert_series(batches(spark).filter("batch_id < 3"), root)
    resolved = tables._resolved

    def meanwhile(table, rows):
        tables.upsert_series(batches(spark).filter("batch_id = 3"), root)
        return resolved(table, rows)

    monkeypatch.setattr(tables, "_resolved", meanwhile)
    tables.compact_series(spark, root)
    assert as_dict(tables.read_series(spark, root)) == RESOLVED
    monkeypatch.setattr(tables, "_resolved", resolved)
    tables.compact_series(spark, root)
    assert as_dict(tables.read_series(spark, root)) == RESOLVED and tables.read_series_batches(spark, root).count() == 3


def stored_text(root):
    return b"".join(p.read_bytes() for p in Path(root).rglob("*.parquet"))


def test_deleted_posts_leave_all_tables(spark, root):
    log = midnight_log(spark).withColumn("value", F.regexp_replace("value", '"text": "t"', F.concat(F.lit('"text": "words of '), "key", F.lit('."'))))
    log = log.unionByName(log.filter("key = 7").withColumns({"value": F.lit("broken words of 7"), "offset": F.lit(90).cast("long")}))
    spark.conf.set("spark.sql.parquet.compression.codec", "none")
    try:
        jobs.aggregate_log(spark, log, root)
        assert b"words of 5." in stored_text(root) and b"broken words of 7" in stored_text(root)
        notices = spark.createDataFrame([(i,) for i in (2, 3, 5, 7, 99)], "id long")
        want = tempfile.mkdtemp(prefix="moodwire-test-")
        jobs.aggregate_log(spark, log.filter("key not in ('2', '3', '5', '7')"), want)
        read = (tables.read_series, tables.read_current, tables.read_archive, tables.read_rejects)
        rest = [sorted(map(tuple, f(spark, want).collect())) for f in read]
        for again in (lambda: jobs.apply_deletions(spark, log, root, notices), lambda: jobs.apply_deletions(spark, log, root, notices),
                      lambda: jobs.aggregate_log(spark, log, root), lambda: jobs.aggregate_log(spark, log, root, batch_id=4)):
            again()
            assert [sorted(map(tuple, f(spark, root).collect())) for f in read] == rest
            assert not any(words in stored_text(root) for words in (b"words of 5.", b"words of 2.", b"words of 7"))
        assert b"words of 4." in stored_text(root)
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")


def test_an_empty_newest_day_keeps_the_snapshot(spark, root):
    tables.upsert_series(batches(spark), root)
    tables.restate_day(batches(spark).limit(0), root, "20240109", batch_id=9)
    assert tables.latest_day(spark, root) == "20240102"


def test_files_follow_the_size_of_the_data(spark, root):
    days = spark.range(0, 3200, numPartitions=32).select(
        F.lit("2024-01-01 00:01:00").alias("timestamp"), "id", F.lit("k").alias("keyword"), F.lit("t").alias("text"),
        F.format_string("202401%02d", F.col("id") % 14 + 1).alias("day"))
    tables.upsert_archive(days, root, 1)
    assert len(spark.read.parquet(tables.table_path(root, tables.ARCHIVE_TABLE)).inputFiles()) <= 28


def test_export_writes_null_means_as_json_nulls(spark):
    # Made-up snapshot rows for the test.
    snap = spark.createDataFrame([("b", None, None, 2), ("a", 0.5, -0.25, 1)],
                                 "keyword string, sentiment double, weighted double, count int")
    snap = snap.withColumn("sentiment", F.col("sentiment").cast("decimal(4,3)")).withColumn(
        "weighted", F.col("weighted").cast("decimal(4,3)"))
    assert json.loads(export_current(snap).first().json) == [
        {"keyword": "a", "sentiment": 0.5, "weighted": -0.25, "count": 1},
        {"keyword": "b", "sentiment": None, "weighted": None, "count": 2}]
