"""Properties over generated inputs."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.functions.scores import lexicon_weights, post_sentiment, post_weighted, predicted_class, rounded_mean
from moodwire.operators.scoring import LexiconScorer, lexicon_probabilities

WORDS = ["good", "bad", "great", "awful", "not", "no", "never", "the", "harbor", "GOOD", "Bad!"]


@given(st.integers(-2, 2))
def test_lexicon_vectors_are_distributions(x):
    p = lexicon_weights(x)
    assert abs(sum(p) - 1) < 1e-12 and all(v > 0 for v in p)
    assert p.index(max(p)) == x + 2


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=8).map(" ".join), min_size=1, max_size=20))
def test_spark_scorer_equals_python_scorer(spark, sentences):
    # A made-up lexicon for the test.
    entries = {"good": 1, "great": 2, "bad": -1, "awful": -2}
    lexicon = spark.createDataFrame(list(entries.items()), "token string, polarity int")
    df = spark.createDataFrame([(s,) for s in sentences], "s string")
    got = [r.m for r in df.select(LexiconScorer(lexicon).matrix(F.col("s")).alias("m")).collect()]
    assert got == lexicon_probabilities(sentences, entries)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.floats(0, 1), min_size=5, max_size=5), max_size=6))
def test_post_scores_stay_in_range(spark, rows):
    sentences = [{"text": "s", "index": None, "matrix": [v / (sum(m) or 1) for v in m]} for m in rows]
    df = spark.createDataFrame([(sentences,)], "s array<struct<text:string,index:int,matrix:array<double>>>")
    df = df.withColumn("s", F.transform("s", lambda x: x.withField("index", predicted_class(x["matrix"]))))
    s, w = df.select(post_sentiment(F.col("s")), post_weighted(F.col("s"))).first()
    if not rows:
        assert s is None and w is None
    else:
        assert -2 - 1e-9 <= s <= 2 + 1e-9 and -2 - 1e-9 <= w <= 2 + 1e-9


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-2000, 2000), min_size=1, max_size=30))
def test_rounded_mean_equals_exact_rational_rounding(spark, thousandths):
    values = [v / 1000 for v in thousandths]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(rounded_mean(F.col("x"))).first()[0]
    total, n = sum(thousandths), len(thousandths)
    sign = -1 if total < 0 else 1
    want = sign * ((2 * abs(total) + n) // (2 * n))
    assert int(got * 1000) == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=20), st.floats(-2, 2)), min_size=1, max_size=10))
def test_json_round_trip_of_keyword_and_score(spark, pairs):
    from moodwire.functions import json as J

    values = [(json.dumps({"keyword": k, "sentiment": s}),) for k, s in pairs]
    df = spark.createDataFrame(values, "value string")
    df = J.parse_values(df, ["keyword", "sentiment"])
    got = [(r[0], r[1]) for r in df.select(J.as_string(J.field("keyword")), J.as_double(J.field("sentiment"))).collect()]
    assert got == [(k, s) for k, s in pairs]
