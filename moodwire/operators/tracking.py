"""Keyword tracking and post filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions.text import find_words, is_word, strip_ws, term_words, tracking_tokens

# Tracker terms up to this count are matched with an inline expression; more
# terms are matched with an equi-join on each term's first word.
INLINE_TERMS_LIMIT = 2048

_KEYS = ["topic", "partition", "offset"]


def term_list(tracker: Column) -> Column:
    """A tracker string's distinct terms: comma-separated parts, trimmed,
    lower-cased, empty parts dropped, in first-seen order."""
    parts = F.transform(F.split(tracker, ","), lambda p: F.lower(strip_ws(p)))
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def tracker_terms(trackers: DataFrame) -> DataFrame:
    """One row per tracker and distinct term. Columns: tracker, term.

    Terms are computed per row, so repeated terms within a tracker collapse
    without a shuffle."""
    return trackers.select("tracker", F.explode(term_list(F.col("tracker"))).alias("term"))


def _term_catalog(trackers: DataFrame) -> DataFrame:
    """Per tracker and term: the tracker's topic, the term's words and its first word."""
    topics = trackers.select("tracker", F.col("topic") if "topic" in trackers.columns
                             else F.lit(None).cast("string").alias("topic"))
    terms = trackers.select("tracker", F.explode(F.transform(term_list(F.col("tracker")), term_words)).alias("words"))
    terms = terms.join(topics.dropDuplicates(["tracker"]), "tracker")
    return terms.select("tracker", "topic", "words", F.col("words")[0].alias("_anchor"))


def _matches(words: Column, tokens: Column) -> Column:
    return F.forall(words, lambda w: F.array_contains(tokens, w))


def track_keywords(posts: DataFrame, trackers: DataFrame, text: str = "text",
                   inline_limit: int = INLINE_TERMS_LIMIT, with_topic: bool = False) -> DataFrame:
    """Posts labelled with every tracker they match: posts' columns plus ``keyword``.

    A term matches when each of its words is a token of the post (runs of
    letters, digits or underscore in the lower-cased text), so case, '#' and
    '@' do not matter and 'alphabet' does not match 'alpha'. A post matching
    two trackers gives two rows; a tracker matched by several terms, one.
    The tracker configuration is small: when its term count is within
    ``inline_limit`` it becomes a literal in a per-row expression (no join,
    no shuffle); beyond that the terms join on their first word, which in a
    stream happens batch by batch (see ``streaming.scoring``). With ``with_topic`` the tracker's
    ``topic`` is added too.
    """
    topic = F.col("topic") if "topic" in trackers.columns else F.lit(None).cast("string")
    config = trackers.select("tracker", topic.alias("topic"),
                             F.transform(term_list(F.col("tracker")), term_words).alias("terms"))
    rows = config.filter(F.col("tracker").isNotNull()).limit(inline_limit + 1).collect()
    if len(rows) <= inline_limit and sum(len(r["terms"]) for r in rows) <= inline_limit:
        by_tracker: dict[str, list[list[str]]] = {}
        topic_of: dict[str, str] = {}
        for r in rows:
            terms = by_tracker.setdefault(r["tracker"], [])
            terms.extend(list(words) for words in r["terms"] if list(words) not in terms)
            topic_of.setdefault(r["tracker"], r["topic"])
        extra = ["topic"] if with_topic else []
        if not by_tracker:
            empty = posts.withColumn("keyword", F.lit(None).cast("string"))
            if with_topic:
                empty = empty.withColumn("topic", F.lit(None).cast("string"))
            return empty.filter(F.lit(False))
        # Only tracker words are pulled out of the text (one regex pass), and each
        # tracker's test is a plain boolean over them, so the plan stays in
        # generated code.
        words = sorted({w for terms in by_tracker.values() for term in terms for w in term if is_word(w)})
        hits = F.col("_hits")
        label = T.StructType([T.StructField("keyword", T.StringType()), T.StructField("topic", T.StringType())])
        labels = []
        for tracker, terms in sorted(by_tracker.items()):
            cond = F.lit(False)
            for term in terms:
                if all(is_word(w) for w in term):
                    term_cond = F.lit(True)
                    for w in term:
                        term_cond = term_cond & F.array_contains(hits, w)
                    cond = cond | term_cond
            labels.append(F.when(cond, F.struct(F.lit(tracker).alias("keyword"),
                                                F.lit(topic_of[tracker]).cast("string").alias("topic"))))
        matched = F.array_except(F.array(*labels), F.array(F.lit(None).cast(label)))
        labelled = (posts.withColumn("_hits", find_words(F.lower(F.col(text)), words))
                    .withColumn("_tracker", F.explode(matched)))
        return labelled.select(*posts.columns, F.col("_tracker.keyword").alias("keyword"),
                               *[F.col("_tracker.topic").alias("topic") for _ in extra])
    # Large configurations: each token of a distinct text joins the terms whose
    # first word it is; full matches are reduced to one per text and tracker and
    # joined to the posts by text, on which alone they depend.
    texts = posts.select(F.col(text).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
    exploded = texts.select("_text", tracking_tokens(F.col("_text")).alias("_tokens")).withColumn("_token", F.explode("_tokens"))
    joined = exploded.join(_term_catalog(trackers), F.col("_token") == F.col("_anchor"))
    matched = (joined.filter(_matches(F.col("words"), F.col("_tokens")))
               .select("_text", F.col("tracker").alias("_tracker"), F.col("topic").alias("_topic"))
               .dropDuplicates(["_text", "_tracker"]))
    labelled = posts.join(matched, posts[text] == matched["_text"])
    return labelled.select(*[posts[c] for c in posts.columns], F.col("_tracker").alias("keyword"),
                           *([F.col("_topic").alias("topic")] if with_topic else []))


def filter_originals(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Original posts in one language: not a repost, language equal ignoring case.

    Null repost flags and null languages are dropped; 'en-GB' is not 'en'.
    """
    return posts.filter((F.col("is_retweet") == F.lit(False)) & (F.lower(F.col("lang")) == lang.lower()))


def merge_feeds(*feeds: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """One log from several: every distinct record (topic, partition, offset) once.

    Records with equal keys or values but different offsets all stay.
    """
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    if topics is not None:
        merged = merged.filter(F.col("topic").isin(list(topics)))
    return merged.dropDuplicates(_KEYS)



def suggest_terms(posts: DataFrame, trackers: DataFrame, k: int = 20, lang: str = "en") -> DataFrame:
    """Words to add to each tracker, the ``k`` most typical of its posts first: tracker, rank, word, posts, score.

    A post is an id with its original rows in ``lang``. The score is the log-likelihood ratio of a word and a
    tracker occurring in the same posts. Words of the tracker's own terms, words that a single author uses, and words
    that are no more common there than elsewhere are left out.
    """
    kept = filter_originals(posts, lang).select("id", "author_id", "text")
    words = F.regexp_extract_all(F.regexp_replace("text", r"(?U)https?://\S*", ""), F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0))
    # One row per post and word, however often the post is repeated.
    uses = kept.select("id", "author_id", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word")).groupBy("id", "word").agg(
        F.min("author_id").alias("_first"), F.max("author_id").alias("_last"))
    members = track_keywords(kept, trackers).select("id", F.col("keyword").alias("tracker")).distinct()
    inside = uses.join(members, "id").groupBy("tracker", "word").agg(
        F.count("*").alias("posts"), F.min("_first").alias("_first"), F.max("_last").alias("_last")).filter("_first < _last")
    own = tracker_terms(trackers).select("tracker", F.explode(term_words(F.col("term"))).alias("word"))
    counted = (inside.join(own, ["tracker", "word"], "left_anti")
               .join(uses.groupBy("word").agg(F.count("*").alias("_with_word")), "word")
               .join(members.groupBy("tracker").agg(F.count("*").alias("_in_tracker")), "tracker")
               .withColumn("_all", kept.select(F.count_distinct("id")).scalar()))
    both, word, tracker, every = (F.col(c).cast("double") for c in ("posts", "_with_word", "_in_tracker", "_all"))

    def part(seen: Column, rows: Column, columns: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * every / (rows * columns))).otherwise(0.0)

    score = 2 * (part(both, word, tracker) + part(word - both, word, every - tracker) + part(tracker - both, every - word, tracker)
                 + part(every - word - tracker + both, every - word, every - tracker))
    scored = counted.filter(both / tracker > word / every).withColumn("score", F.round(score, 6))
    best = Window.partitionBy("tracker").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("tracker", "rank", "word", "posts", "score")
