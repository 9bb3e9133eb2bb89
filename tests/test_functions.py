"""Hand-worked cases for the column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodwire.functions import json as J
from moodwire.functions.scores import (lexicon_weights, post_sentiment, post_weighted, predicted_class,
                                       rounded_mean)
from moodwire.functions.text import clean_text, hashtags, split_sentences, tokenize
from moodwire.functions.time import batch_time, datetime_key, day_key, hour_key
from moodwire.operators.scoring import LexiconScorer

POS = [0.05, 0.05, 0.20, 0.50, 0.20]
NEG = [0.60, 0.20, 0.10, 0.05, 0.05]
NEUTRAL = [0.05, 0.10, 0.50, 0.25, 0.10]
TIE = [0.30, 0.10, 0.30, 0.20, 0.10]


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


@pytest.mark.parametrize("matrices, sentiment, weighted", [
    ([POS], 0.5, 0.75),
    ([NEG], -1.2, -1.25),
    ([POS, NEG], -0.35, -0.25),
    ([NEUTRAL], 0.0, 0.25),
    ([TIE], -0.6, -0.3),
    ([], None, None),
])
def test_post_scores(spark, matrices, sentiment, weighted):
    sentences = [{"text": "s", "index": None, "matrix": m} for m in matrices]
    df = spark.createDataFrame([(sentences,)], "s array<struct<text:string,index:int,matrix:array<double>>>")
    df = df.withColumn("s", F.transform("s", lambda x: x.withField("index", predicted_class(x["matrix"]))))
    got = df.select(post_sentiment(F.col("s")), post_weighted(F.col("s"))).first()
    for value, want in zip(got, (sentiment, weighted)):
        assert (value is None and want is None) or value == pytest.approx(want, abs=1e-12)


def test_predicted_class_first_on_ties_and_null_unless_five(spark):
    rows = [(TIE,), ([0.1, 0.2],), ([0.1, None, 0.3, 0.2, 0.4],), (None,)]
    assert one(spark, predicted_class(F.col("m")), rows, "m array<double>") == [0, None, None, None]


def test_lexicon_vectors():
    assert lexicon_weights(0) == [v / 40 for v in (4, 8, 16, 8, 4)]
    assert lexicon_weights(1) == [v / 38 for v in (2, 4, 8, 16, 8)]
    assert lexicon_weights(2) == [v / 31 for v in (1, 2, 4, 8, 16)]
    assert lexicon_weights(-2) == list(reversed(lexicon_weights(2)))


def test_clean_text_keeps_mentions_unless_asked(spark):
    # Made-up post texts for the test.
    rows = [("@bob #Vote now",), ("a@b.c",), (None,), ("  #x\t",)]
    assert one(spark, clean_text(F.col("t")), rows, "t string") == ["@bob Vote now", "a@b.c", None, "  x\t"]
    assert one(spark, clean_text(F.col("t"), strip_mentions=True), rows, "t string") == [
        " Vote now", "a.c", None, "  x\t"]


def test_hashtags_from_entities_or_text(spark):
    schema = "h array<struct<text:string>>, t string"
    # Made-up hashtag entities and texts for the test.
    rows = [(None, "#A then #b2 and #A"), ([{"text": "x"}, {"text": None}], "#y"), ([], "#z"), (None, None),
            (None, "#café_1 and #🙂 and #")]
    got = one(spark, hashtags(F.col("h"), F.col("t")), rows, schema)
    assert got == [["A", "b2", "A"], ["x"], [], [], ["café_1"]]


def test_split_sentences(spark):
    # Made-up texts for the test.
    rows = [("Great day! Not bad.",), ("a\nb",), (" ...x?! \t",), ("",), (None,), ("one..two",)]
    got = one(spark, split_sentences(F.col("t")), rows, "t string")
    assert got == [["Great day!", "Not bad."], ["a", "b"], ["...", "x?!"], [], [], ["one..", "two"]]


def test_tokenize(spark):
    # Made-up sentences for the test.
    rows = [("Not BAD, really!",), ("don't stop 2day",), ("🙂",)]
    assert one(spark, tokenize(F.col("t")), rows, "t string") == [
        ["not", "bad", "really"], ["don", "t", "stop", "2day"], []]


def test_lexicon_scorer_negation_and_clamp(spark):
    # A made-up lexicon for the test.
    lexicon = spark.createDataFrame([("good", 1), ("great", 2), ("bad", -1), ("awful", -2)],
                                    "token string, polarity int")
    scorer = LexiconScorer(lexicon)
    rows = [("good",), ("not good",), ("Never great",), ("nothing good",), ("no, bad",), ("great great good",),
            ("awful not awful bad",), ("goodness",), ("not not bad",), ("",)]
    got = one(spark, scorer.sentence_sum(F.col("t")), rows, "t string")
    assert got == [1, -1, -2, 1, 1, 2, -1, 0, 1, 0]
    join_scorer = LexiconScorer(lexicon, inline_limit=0)
    df = spark.createDataFrame(rows, "t string")
    inline = {r["t"]: r["matrix"] for r in scorer.score_frame(df, "t").collect()}
    joined = {r["t"]: r["matrix"] for r in join_scorer.score_frame(df, "t").collect()}
    assert inline == joined


def test_time_keys(spark):
    rows = [(1704153540,), (1704153600,)]
    df = spark.createDataFrame(rows, "t long")
    got = df.select(day_key(F.col("t")), hour_key(F.col("t")), datetime_key(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("20240101", "2024010123", "2024-01-01 23:59:00"),
                                       ("20240102", "2024010200", "2024-01-02 00:00:00")]


def test_batch_time_is_end_of_minute(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2024, 1, 1, 23, 59, 30, tzinfo=utc),), (dt.datetime(2024, 1, 1, 23, 58, 10, tzinfo=utc),),
            (dt.datetime(2024, 1, 2, 0, 0, 0, tzinfo=utc),), (dt.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=utc),)]
    got = one(spark, batch_time(F.col("a")), rows, "a timestamp")
    assert got == [1704153600, 1704153540, 1704153660, 1704153600]


@pytest.mark.parametrize("values, want", [
    ([0.5, -0.35], "0.075"), ([0.0005], "0.001"), ([-0.0005], "-0.001"), ([0.0004999999], "0.000"),
    ([None, 1.0], "1.000"), ([None], None), ([1.0] * 3 + [0.0] * 4, "0.429"), ([2.0, 2.0], "2.000"),
    ([1 / 3, 1 / 3, 1 / 3], "0.333"), ([-0.1235, -0.1235], "-0.124"),
])
def test_rounded_mean_rounds_halves_away_from_zero(spark, values, want):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(rounded_mean(F.col("x"))).first()[0]
    assert (str(got) if got is not None else None) == want


def test_strict_json_fields(spark):
    # Made-up log values for the test, malformed on purpose.
    rows = [('{"keyword":"a","sentiment":0.5,"weighted":NaN,"text":"x"}',),
            ('{"keyword":5,"sentiment":"0.5","text":"caf\\u00e9"}',),
            ("oops",), (None,), ('{"keyword":"c","text":"abc',), ('{"keyword":null,"sentiment":2}',),
            ('[1,2]',), ('{"keyword":"b","sentiment":-1,"text":"café"}',), ('{"keyword":"a"} trailing',),
            ('{"keyword":"a"}{"keyword":"b"}',), ('{"keyword":"a"},{"keyword":"b"}',), ('{"keyword":"a"}]',), ("{'keyword':'a'}",)]
    df = spark.createDataFrame(rows, "value string")
    df = J.parse_values(df, ["keyword", "sentiment", "weighted", "text"])
    got = [tuple(r) for r in df.select(J.as_string(J.field("keyword")), J.as_double(J.field("sentiment")),
                                       J.as_double(J.field("weighted")), J.as_string(J.field("text"))).collect()]
    assert got == [("a", 0.5, None, "x"), (None, None, None, "café"), (None,) * 4, (None,) * 4, (None,) * 4,
                   (None, 2.0, None, None), (None,) * 4, ("b", -1.0, None, "café"), *[(None,) * 4] * 5]


def test_sentence_entries_keep_shape(spark):
    # A made-up, deliberately malformed log value for the test.
    value = ('{"keyword":"b","sentences":[{"text":"s","index":2,"matrix":[0.1,"x",0.3,0.2,null]},'
             ' 7, {"index":2.0}, {"index":3,"matrix":"no"}]}')
    df = spark.createDataFrame([(value,)], "value string")
    df = J.parse_values(df, ["sentences"])
    got = df.select(J.as_sentences(J.field("sentences"))).first()[0]
    assert [tuple(x) for x in got] == [("s", 2, [0.1, None, 0.3, 0.2, None]), (None, None, None),
                                       (None, None, None), (None, 3, None)]


def test_time_keys_do_not_depend_on_session_zone(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2024, 1, 1, 23, 59, 30, tzinfo=utc),), (dt.datetime(2025, 3, 8, 4, 0, 0, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "a timestamp")
    keys = lambda: [tuple(r) for r in df.select(
        batch_time(F.col("a")).alias("t")).select("t", day_key(F.col("t")), hour_key(F.col("t")),
                                                   datetime_key(F.col("t"))).collect()]
    expected = keys()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert keys() == expected
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert keys() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert expected[0] == (1704153600, "20240102", "2024010200", "2024-01-02 00:00:00")


def test_fast_and_entry_by_entry_sentence_decoding_agree(spark):
    # Made-up sentence lists for the test: well-formed ones, with NaN, nulls, a missing
    # matrix, an index too large for an int, and a list that is not well-formed.
    values = [
        '{"sentences":[{"text":"a","index":3,"matrix":[0.05,0.05,0.2,0.5,0.2]}]}',
        '{"sentences":[{"text":"a","index":1,"matrix":[0.1,NaN,0.3,0.2,0.4]},{"text":null,"index":2}]}',
        '{"sentences":[{"text":"b","index":4000000000,"matrix":[1,0,0,0,0]}]}',
        '{"sentences":[{"text":"c","index":0,"matrix":[0.5,null,0.5,0,0]}]}',
        '{"sentences":[]}', '{"sentences":null}', '{"other":1}',
        '{"sentences":[{"text":"d","index":"2","matrix":[0.2,0.2,0.2,0.2,0.2]}]}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    df = J.parse_values(df, ["sentences"])
    both = df.select(J.as_sentences(J.field("sentences")).alias("a"),
                     F.transform(J.as_array(J.field("sentences")), J.as_sentence).alias("b")).collect()
    canon = lambda xs: None if xs is None else [tuple(x) if x is not None else None for x in xs]
    for row in both:
        assert repr(canon(row.a)) == repr(canon(row.b))


def test_filter_originals_keeps_only_original_posts_in_the_language(spark):
    from moodwire.operators.tracking import filter_originals

    # Made-up post flags for the test.
    rows = [(1, "EN", False), (2, "en", True), (3, "fr", False), (4, None, False), (5, "en-GB", False),
            (6, "en", None), (7, " en", False), (8, "En", False)]
    df = spark.createDataFrame(rows, "id long, lang string, is_retweet boolean")
    assert sorted(r.id for r in filter_originals(df).collect()) == [1, 8]
    assert sorted(r.id for r in filter_originals(df, lang="FR").collect()) == [3]


def test_tracker_terms_are_trimmed_lower_cased_and_distinct(spark):
    from moodwire.operators.tracking import tracker_terms

    # Made-up tracker strings for the test.
    rows = [("toll road, tollroad", "t"), ("Green Rail,,greenrail ,GREEN RAIL", "t"), ("Café\tCulture", "t"), (" , ", "t")]
    got = sorted((r.tracker, r.term) for r in tracker_terms(spark.createDataFrame(rows, "tracker string, topic string"))
                 .collect())
    assert got == [("Café\tCulture", "café\tculture"), ("Green Rail,,greenrail ,GREEN RAIL", "green rail"),
                   ("Green Rail,,greenrail ,GREEN RAIL", "greenrail"), ("toll road, tollroad", "toll road"),
                   ("toll road, tollroad", "tollroad")]
