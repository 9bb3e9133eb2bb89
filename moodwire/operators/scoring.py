"""Sentence classification and the scored post record.

A scorer gives each sentence five class probabilities. The default is a
lexicon scorer: each token's polarity, sign-flipped after 'not', 'no' or
'never', summed and clamped to [-2, 2], becomes ``w[i] = 2^(4 - |i - 2 - x|)``
normalised. A caller with a trained model passes a :class:`ModelScorer`,
which runs the model in Arrow batches through an iterator pandas UDF and
loads it once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions.scores import (N_CLASSES, clamp, lexicon_matrix, lexicon_weights, post_sentiment,
                                       post_weighted, predicted_class)
from moodwire.functions.text import (NEGATIONS, WORD_PATTERN, clean_text, find_scored_words, hashtags, is_word,
                                     split_sentences, tokenize)
from moodwire.operators.tracking import filter_originals, track_keywords

# Lexicons up to this size become a literal map inside the expression; larger
# ones are joined against the distinct sentence tokens.
INLINE_LEXICON_LIMIT = 1000

MATRIX = T.ArrayType(T.DoubleType())
# The record a message value holds as JSON.
RECORD = ("id long, keyword string, text string, tags array<string>, sentiment double, weighted double, "
          "sentences array<struct<text: string, index: int, matrix: array<double>>>")


class LexiconScorer:
    """The default scorer over a (token, polarity) lexicon DataFrame."""

    def __init__(self, lexicon: DataFrame, inline_limit: int = INLINE_LEXICON_LIMIT):
        valid = lexicon.filter(F.col("token").isNotNull() & F.col("polarity").isNotNull())
        rows = valid.limit(inline_limit + 1).collect()
        self.table = valid
        self.entries = {r["token"]: int(r["polarity"]) for r in rows} if len(rows) <= inline_limit else None

    def _lexicon_map(self) -> Column:
        keys = sorted(self.entries)
        if not keys:
            return F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<int>"))
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(self.entries[k]) for k in keys]))

    def _polarity_sum(self, sentence: Column) -> Column:
        lex = self._lexicon_map()
        lowered = F.lower(sentence)
        if any(n in self.entries for n in NEGATIONS):
            # A negation word with its own polarity: walk every token.
            toks = tokenize(sentence)
            signed = F.transform(toks, lambda t, i: F.coalesce(F.element_at(lex, t), F.lit(0)) * F.when(
                F.get(toks, i - 1).isin(*NEGATIONS), F.lit(-1)).otherwise(F.lit(1)))
            return F.aggregate(signed, F.lit(0), lambda acc, v: acc + v)
        # Only lexicon words are pulled out, each with the negation before it.
        words = [w for w in self.entries if is_word(w, underscore=False)]
        hits = find_scored_words(lowered, words)
        negated = r"^(?:" + "|".join(sorted(NEGATIONS)) + r")[^\p{L}\p{N}]"
        return F.aggregate(hits, F.lit(0), lambda acc, h: acc + F.coalesce(
            F.element_at(lex, F.regexp_extract(h, WORD_PATTERN + "$", 0)), F.lit(0)) * F.when(
                h.rlike(negated), F.lit(-1)).otherwise(F.lit(1)))

    def sentence_sum(self, sentence: Column) -> Column | None:
        """The sentence's polarity sum clamped to [-2, 2], or None if a join is needed."""
        if self.entries is None:
            return None
        return clamp(self._polarity_sum(sentence))

    def matrix(self, sentence: Column) -> Column | None:
        """Probabilities of one sentence as an expression, or None if a join is needed."""
        if self.entries is None:
            return None
        return lexicon_matrix(self.sentence_sum(sentence))

    def matrices(self, sentences: Column) -> Column | None:
        """Probabilities of each sentence of an array, or None if a join is needed."""
        if self.entries is None:
            return None
        return F.transform(sentences, lambda s: self.matrix(s))

    def score_frame(self, df: DataFrame, sentence: str) -> DataFrame:
        """``df`` plus ``matrix`` for its ``sentence`` column, through joins.

        Distinct sentences are tokenised once; their tokens join the lexicon,
        signed sums are grouped back per sentence and joined to ``df``.
        """
        m = self.matrix(F.col(sentence))
        if m is not None:
            return df.withColumn("matrix", m)
        texts = df.select(F.col(sentence).alias("_s")).filter(F.col("_s").isNotNull()).distinct()
        toks = texts.select("_s", tokenize(F.col("_s")).alias("_toks"))
        pos = toks.select("_s", "_toks", F.posexplode("_toks").alias("_i", "_tok"))
        hits = pos.join(self.table, pos["_tok"] == self.table["token"])
        signed = F.col("polarity") * F.when(F.get(F.col("_toks"), F.col("_i") - 1).isin(*NEGATIONS),
                                            F.lit(-1)).otherwise(F.lit(1))
        sums = hits.groupBy("_s").agg(F.sum(signed).alias("_x"))
        scored = texts.join(sums, "_s", "left").select(
            "_s", lexicon_matrix(clamp(F.coalesce(F.col("_x"), F.lit(0)))).alias("matrix"))
        return df.join(scored, df[sentence] == scored["_s"], "left").drop("_s")


def lexicon_probabilities(texts: Sequence[str | None], entries: dict[str, int]) -> list[list[float] | None]:
    """The lexicon scorer in plain Python, for models and checks: one vector per sentence."""
    import regex

    word = regex.compile(r"[\p{L}\p{N}]+")
    table = {x: lexicon_weights(x) for x in range(-2, 3)}
    out: list[list[float] | None] = []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        toks = word.findall(text.lower())
        total = 0
        for i, tok in enumerate(toks):
            p = entries.get(tok, 0)
            if i > 0 and toks[i - 1] in NEGATIONS:
                p = -p
            total += p
        out.append(table[max(-2, min(2, total))])
    return out


class LexiconModel:
    """A picklable model object that scores with a lexicon; the shape a trained model takes."""

    def __init__(self, entries: dict[str, int]):
        self.entries = dict(entries)

    def __call__(self) -> Callable[[list[str]], np.ndarray]:
        return lambda texts: np.asarray(lexicon_probabilities(texts, self.entries), dtype=float)


class ModelScorer:
    """A caller-supplied model run through an iterator pandas UDF.

    ``load`` is called once per task and returns ``predict(texts) -> array
    of shape (n, 5)``. Sentences travel in Arrow batches.
    """

    def __init__(self, load: Callable[[], Callable[[list[str]], np.ndarray]]):
        self.load = load

    def _udf(self):
        load = self.load

        @F.pandas_udf(MATRIX)
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            predict = load()
            for texts in batches:
                present = [t for t in texts if t is not None]
                probs = iter(np.asarray(predict(present), dtype=float).tolist() if present else [])
                yield pd.Series([next(probs) if t is not None else None for t in texts], dtype=object)

        return score

    def _udf_many(self):
        load = self.load

        @F.pandas_udf(T.ArrayType(MATRIX))
        def score_many(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            predict = load()
            for lists in batches:
                flat = [s for items in lists if items is not None for s in items]
                probs = np.asarray(predict(flat), dtype=float) if flat else np.zeros((0, 5))
                out, at = [], 0
                for items in lists:
                    if items is None:
                        out.append(None)
                        continue
                    out.append([list(r) for r in probs[at:at + len(items)]])
                    at += len(items)
                yield pd.Series(out, dtype=object)

        return score_many

    def matrix(self, sentence: Column) -> Column:
        return self._udf()(sentence)

    def matrices(self, sentences: Column) -> Column:
        return self._udf_many()(sentences)

    def score_frame(self, df: DataFrame, sentence: str) -> DataFrame:
        return df.withColumn("matrix", self.matrix(F.col(sentence)))


def kept_sentences(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Sentences of original posts in ``lang``: id, position, sentence (cleaned text)."""
    kept = filter_originals(posts, lang)
    return kept.select("id", F.posexplode(split_sentences(clean_text(F.col("text")))).alias("position", "sentence"))


def classify_sentences(posts: DataFrame, scorer, lang: str = "en") -> DataFrame:
    """One row per kept post row and sentence: id, position, sentence, matrix, class."""
    sentences = kept_sentences(posts, lang)
    m = scorer.matrix(F.col("sentence"))
    scored = sentences.withColumn("matrix", m) if m is not None else scorer.score_frame(sentences, "sentence")
    return scored.select("id", F.col("position").cast("int").alias("position"), "sentence", "matrix",
                         predicted_class(F.col("matrix")).alias("class"))


def _record(df: DataFrame, sentences: Column) -> DataFrame:
    return df.select(
        "id", "keyword", "text", hashtags(F.col("hashtags"), F.col("text")).alias("tags"),
        post_sentiment(sentences).alias("sentiment"), post_weighted(sentences).alias("weighted"),
        sentences.alias("sentences"), *[c for c in ("arrival", "author_id", "topic") if c in df.columns])


def _lexicon_record(df: DataFrame, scorer: LexiconScorer) -> DataFrame:
    # With the lexicon scorer a sentence's vector, class and both scores depend
    # only on its clamped sum x in -2..2, so they are looked up from five
    # precomputed values; the post means add them in sentence order.
    vectors = [lexicon_weights(x) for x in range(-2, 3)]
    classes = [v.index(max(v)) for v in vectors]
    sent = [vectors[j][classes[j]] * (classes[j] - 2) for j in range(5)]
    weighted = []
    for v in vectors:
        total = 0.0
        for i in range(N_CLASSES):
            total += v[i] * (i - 2)
        weighted.append(total)
    pick = lambda values, x: F.element_at(F.array(*[F.lit(v) for v in values]), (x + 3).cast("int"))
    xs = df.withColumn("_xs", F.transform("_sents", scorer.sentence_sum))
    sentences = F.zip_with("_sents", "_xs", lambda s, x: F.struct(
        s.alias("text"), pick(classes, x).cast("int").alias("index"), lexicon_matrix(x).alias("matrix")))
    n = F.size("_xs")
    mean = lambda values: F.when(n > 0, F.aggregate("_xs", F.lit(0.0), lambda acc, x: acc + pick(values, x)) / n)
    return xs.select(
        "id", "keyword", "text", hashtags(F.col("hashtags"), F.col("text")).alias("tags"),
        mean(sent).alias("sentiment"), mean(weighted).alias("weighted"), sentences.alias("sentences"),
        *[c for c in ("arrival", "author_id", "topic") if c in df.columns])


def with_scored_sentences(df: DataFrame, scorer) -> DataFrame:
    """``df`` plus ``_scored``: its ``_sents`` as (text, index, matrix) entries.

    Scorers that work per row stay an expression. Others score each distinct
    sentence list once, through joins, and ``df`` joins them back by its lists:
    sentences depend on nothing else, so no row ids are needed.
    """
    matrices = scorer.matrices(F.col("_sents"))
    if matrices is not None:
        return df.withColumn("_scored", F.zip_with("_sents", matrices, lambda s, m: F.struct(
            s.alias("text"), predicted_class(m).alias("index"), m.alias("matrix"))))
    lists = df.select(F.col("_sents").alias("_list")).filter(F.size("_list") > 0).distinct()
    scored = scorer.score_frame(lists.select("_list", F.posexplode("_list").alias("_pos", "_sentence")), "_sentence")
    grouped = scored.groupBy("_list").agg(F.array_sort(F.collect_list(F.struct(
        F.col("_pos"), F.col("_sentence").alias("text"), predicted_class(F.col("matrix")).alias("index"),
        F.col("matrix")))).alias("_entries"))
    entries = F.transform("_entries", lambda e: F.struct(
        e["text"].alias("text"), e["index"].alias("index"), e["matrix"].alias("matrix")))
    none = F.when(F.col("_sents").isNotNull(), F.array().cast("array<struct<text: string, index: int, matrix: array<double>>>"))
    return (df.join(grouped, df["_sents"] == grouped["_list"], "left")
            .withColumn("_scored", F.coalesce(entries, none)).drop("_list", "_entries"))


def score_posts(posts: DataFrame, trackers: DataFrame, scorer, lang: str = "en",
                keep_arrival: bool = False, with_topic: bool = False, keep_author: bool = False) -> DataFrame:
    """The scored record per kept post row and matching tracker.

    Columns: id, keyword, text (original), tags, sentiment, weighted,
    sentences (text, index, matrix); plus arrival when ``keep_arrival``, author_id
    when ``keep_author`` and the tracker's topic when ``with_topic``. Filters run first, so only
    tracked original posts are scored.
    """
    cols = (["id", "keyword", "text", "hashtags"] + (["arrival"] if keep_arrival else [])
            + (["author_id"] if keep_author else []) + (["topic"] if with_topic else []))
    tracked = track_keywords(filter_originals(posts, lang), trackers, with_topic=with_topic).select(*cols)
    tracked = tracked.withColumn("_sents", split_sentences(clean_text(F.col("text"))))
    if isinstance(scorer, LexiconScorer) and scorer.entries is not None:
        return _lexicon_record(tracked, scorer)
    return _record(with_scored_sentences(tracked, scorer), F.col("_scored"))


def encode_messages(scored: DataFrame) -> DataFrame:
    """Log messages from scored records: key is the id as text, value the record as JSON.

    Null fields are written as JSON nulls. Columns: key, value, plus any
    ``topic`` and ``arrival`` columns of the input.
    """
    record = F.struct("id", "keyword", "text", "tags", "sentiment", "weighted", "sentences")
    extra = [c for c in ("topic", "arrival") if c in scored.columns]
    return scored.select(F.col("id").cast("string").alias("key"),
                         F.to_json(record, {"ignoreNullFields": "false"}).alias("value"), *extra)


def tracker_funnel(posts: DataFrame, trackers: DataFrame, scorer, lang: str = "en") -> DataFrame:
    """Per tracker, how the scoring job narrows the feed: post rows matched
    (any language), kept (original posts in ``lang``), scored with at least
    one sentence, and their mean post sentiment and weighted score.

    One pass over the posts: every matched row is scored only when kept, and
    a single aggregation per tracker counts all stages.
    Columns: keyword, matched, kept, with_sentences, sentiment, weighted.
    """
    tracked = track_keywords(posts.select("id", "lang", "is_retweet", "text", "hashtags"), trackers)
    kept = (F.col("is_retweet") == F.lit(False)) & (F.lower(F.col("lang")) == lang.lower())
    flagged = tracked.withColumn("_kept", F.coalesce(kept, F.lit(False)))
    sents = F.when(F.col("_kept"), split_sentences(clean_text(F.col("text"))))
    rows = flagged.withColumn("_sents", sents)
    scored = with_scored_sentences(rows, scorer)
    return scored.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count(F.when(F.col("_kept"), 1)).alias("kept"),
        F.count(F.when(F.size("_sents") > 0, 1)).alias("with_sentences"),
        F.avg(post_sentiment(F.col("_scored"))).alias("sentiment"),
        F.avg(post_weighted(F.col("_scored"))).alias("weighted"))
