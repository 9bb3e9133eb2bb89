"""Alternative plans for one operator give the same rows: the inline and the
join path of tracking and scoring, the model path, the chunked running max."""

import pytest
from pyspark.sql import functions as F

from moodwire.operators import log as L
from moodwire.operators import scoring as S
from moodwire.operators import tracking as TR
from moodwire.plans import runs

from .conftest import data_dir


def rows(df):
    return sorted(map(lambda r: tuple(_freeze(x) for x in r), df.collect()), key=repr)


def _freeze(v):
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_freeze(x) for x in v)
    return v


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("odd")


def test_tracking_join_path_equals_inline(spark, tables_dir):
    posts = runs.posts_table(spark, tables_dir).select("id", "arrival", "text")
    trackers = runs.trackers_table(spark, tables_dir)
    inline = TR.track_keywords(posts, trackers, with_topic=True)
    joined = TR.track_keywords(posts, trackers, inline_limit=0, with_topic=True)
    assert rows(inline) == rows(joined)


def test_tracker_that_contains_another_trackers_term(spark):
    # Made-up trackers and posts for the test.
    trackers = spark.createDataFrame([("harbor", "t"), ("port jobs,harbor jobs", "t"), ("alpha,beta", "t")],
                                     "tracker string, topic string")
    posts = spark.createDataFrame([(1, "Harbor jobs!"), (2, "#Beta wins"), (3, "alphabet harbors"),
                                   (4, "alpha or beta"), (5, None), (6, "@harbor")], "id long, text string")
    for limit in (2048, 0):
        got = sorted((r.id, r.keyword) for r in TR.track_keywords(posts, trackers, inline_limit=limit).collect())
        assert got == [(1, "harbor"), (1, "port jobs,harbor jobs"), (2, "alpha,beta"), (4, "alpha,beta"),
                       (6, "harbor")]


def test_lexicon_join_path_equals_inline_in_scored_posts(spark, tables_dir):
    posts, trackers = runs.posts_table(spark, tables_dir), runs.trackers_table(spark, tables_dir)
    lexicon = runs.lexicon_table(spark, tables_dir)
    inline = S.score_posts(posts, trackers, S.LexiconScorer(lexicon))
    joined = S.score_posts(posts, trackers, S.LexiconScorer(lexicon, inline_limit=0))
    assert rows(inline) == rows(joined)


def test_configurations_of_any_size_change_no_row(spark, tables_dir):
    """Terms and words that match nothing take tracking and scoring to their join plans."""
    posts, trackers, lexicon = (read(spark, tables_dir) for read in (runs.posts_table, runs.trackers_table, runs.lexicon_table))
    more_trackers = trackers.union(spark.range(2100).select(F.format_string("zzterm%d", "id"), F.lit("sentiment")))
    more_words = lexicon.union(spark.range(1100).select(F.format_string("zzword%d", "id"), F.lit(1)))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small, large = S.LexiconScorer(lexicon), S.LexiconScorer(more_words)
    want = rows(S.score_posts(posts, trackers, small)), rows(S.tracker_funnel(posts, trackers, small))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
        assert rows(S.score_posts(posts, more_trackers, large)) == want[0]
        assert [tuple(x[:4]) for x in rows(S.tracker_funnel(posts, more_trackers, large))] == [tuple(x[:4]) for x in want[1]]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_model_path_equals_lexicon_path(spark, tables_dir):
    posts, trackers = runs.posts_table(spark, tables_dir), runs.trackers_table(spark, tables_dir)
    lexicon = runs.lexicon_table(spark, tables_dir)
    entries = {r.token: r.polarity for r in lexicon.collect()}
    native = S.score_posts(posts, trackers, S.LexiconScorer(lexicon))
    model = S.score_posts(posts, trackers, S.ModelScorer(S.LexiconModel(entries)))
    assert rows(native) == rows(model)
    a = S.classify_sentences(posts, S.LexiconScorer(lexicon))
    b = S.classify_sentences(posts, S.ModelScorer(S.LexiconModel(entries)))
    assert rows(a) == rows(b)


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_late_records_do_not_depend_on_chunking(spark, chunk):
    messages = runs.messages_table(spark, data_dir("sf0.01"))
    brute = messages.filter("topic = 'sentiment'").dropDuplicates(L.KEYS).alias("a").join(
        messages.filter("topic = 'sentiment'").dropDuplicates(L.KEYS).alias("b"),
        (F.col("a.partition") == F.col("b.partition")) & (F.col("b.offset") < F.col("a.offset")))
    brute = brute.groupBy("a.topic", "a.partition", "a.offset", "a.arrival").agg(
        F.max("b.arrival").alias("prior"))
    brute = brute.select("topic", "partition", "offset", "arrival",
                         ((F.unix_micros("prior") - F.unix_micros("arrival")) / 1e6).alias("lag_seconds"))
    assert rows(L.late_records(messages, chunk=chunk)) == rows(brute.filter("lag_seconds > 3600"))


def test_a_post_matching_two_trackers_gives_two_rows(spark):
    # Made-up trackers and posts for the test.
    trackers = spark.createDataFrame([("alpha", "t"), ("beta", "t"), ("gamma ray", "t")], "tracker string, topic string")
    posts = spark.createDataFrame([(1, "alpha or beta"), (2, "ALPHA, alpha!"), (3, "ray of gamma"), (4, "gamma")],
                                  "id long, text string")
    for limit in (2048, 0):
        got = sorted((r.id, r.keyword) for r in TR.track_keywords(posts, trackers, inline_limit=limit).collect())
        assert got == [(1, "alpha"), (1, "beta"), (2, "alpha"), (3, "gamma ray")]
