"""Plan properties the jobs rely on at scale, read from the physical plans."""

import pytest

from moodwire.plans import runs

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("sf0.01")


def test_minute_series_is_two_hash_aggregates_with_the_topic_filter_at_the_scan(spark, tables_dir):
    p = plan(runs.keyword_sentiment(spark, tables_dir))
    assert "SortAggregate" not in p and p.count("HashAggregate") >= 4
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,sentiment)]" in p


def test_series_resolution_is_a_hash_aggregate(spark, tables_dir):
    p = plan(runs.resolve_series(spark, tables_dir))
    assert "SortAggregate" not in p and "max_by" in p


def test_scoring_and_tracking_do_not_shuffle(spark, tables_dir):
    for df in (runs.score_posts(spark, tables_dir), runs.track_keywords(spark, tables_dir),
               runs.classify_sentences(spark, tables_dir)):
        assert "Exchange" not in plan(df)


def test_late_records_window_is_cut_by_offset_chunk(spark, tables_dir):
    p = plan(runs.late_records(spark, tables_dir))
    assert "_chunk" in p and "Window" in p


def test_series_lookup_filters_reach_the_scan(spark, tables_dir):
    p = plan(runs.series_for_keyword_day(spark, tables_dir))
    assert "EqualTo(keyword,harbor)" in p and "EqualTo(day,20250308)" in p


@pytest.mark.parametrize("name", [
    "keyword_sentiment", "hourly_from_log", "decode_messages", "late_records", "verify_message_scores",
    "track_keywords", "score_posts", "series_from_feed", "hourly_rollup", "pivot_hourly", "timeline",
    "current_sentiment", "export_current", "tracker_funnel", "series_gaps", "merge_feeds",
])
def test_no_cross_products(spark, tables_dir, name):
    p = plan(getattr(runs, name)(spark, tables_dir))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
