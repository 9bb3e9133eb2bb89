"""Every job and report as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as Parquet:
``posts``, ``trackers``, ``lexicon``, ``messages`` and ``series_batches``
(each ``<name>.parquet``). Jobs that write tables or keep checkpoints put
them in a new folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.scores import predicted_class as predicted_class_col
from moodwire.functions.text import clean_text as clean_text_col
from moodwire.functions.text import hashtags, split_sentences as split_col, tokenize as tokenize_col
from moodwire.functions.time import batch_time, day_key
from moodwire.operators import aggregate as agg
from moodwire.operators import log as L
from moodwire.operators import reports as R
from moodwire.operators import scoring as S
from moodwire.operators import tracking as TR
from moodwire.operators.sentence_model import SharedModel, load_sentence_model, share_model
from moodwire.operators.sentence_model import train_sentence_model as fit_sentence_model
from moodwire.plans import jobs
from moodwire.schemas import LEXICON, MESSAGES, SERIES, SERIES_COLUMNS, TRACKERS
from moodwire.session import work_dir
from moodwire.sources import tables
from moodwire.sources.log import read_log, read_published
from moodwire.sources.log import read_messages as read_log_topic
from moodwire.sources.log import write_messages as publish
from moodwire.sources.posts import read_posts as read_post_files
from moodwire.sources.search import search_archive as find_in_archive
from moodwire.sources.search import update_search_index
from moodwire.streaming import aggregation as stream_agg
from moodwire.streaming.accounts import read_accounts, run_account_tracking
from moodwire.streaming.scoring import run_scoring

DEFAULT_DAY = "20250308"
DEFAULT_KEYWORDS = ("harbor", "metrofare")


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed posts of ``tables_dir`` with the declared schema."""
    return read_post_files(spark, _path(tables_dir, "posts"))


def read_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed posts of ``tables_dir`` as a stream of files."""
    return read_post_files(spark, _path(tables_dir, "posts"), streaming=True)


def trackers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracker configuration: tracker, topic."""
    return spark.read.schema(TRACKERS).parquet(_path(tables_dir, "trackers"))


def lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorer lexicon: token, polarity."""
    return spark.read.schema(LEXICON).parquet(_path(tables_dir, "lexicon"))


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log as landed, repeats included."""
    return spark.read.schema(MESSAGES).parquet(_path(tables_dir, "messages"))


def series_batches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute series as appended batch by batch."""
    return spark.read.schema(SERIES).parquet(_path(tables_dir, "series_batches"))


def resolved_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute series at its latest state, one row per keyword and minute."""
    return agg.resolve_series(series_batches_table(spark, tables_dir))


def _land(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Run a stream to the end of its input into a Parquet folder; read the folder back."""
    folder = work_dir(spark, name)
    query = (stream.writeStream.format("parquet").option("path", f"{folder}/data")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/data")


# ---- posts: ingestion, filters, text ----------------------------------------------------------

def read_posts(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Landed posts with the declared schema; the stream, run to its end, gives the same rows."""
    if not streaming:
        return posts_table(spark, tables_dir)
    stream = read_post_files(spark, _path(tables_dir, "posts"), streaming=True)
    return _land(spark, stream, "posts")


def filter_originals(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Original posts in ``lang``: id, arrival, lang, text."""
    return TR.filter_originals(posts_table(spark, tables_dir), lang).select("id", "arrival", "lang", "text")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's text with '#' removed and mentions kept: id, cleaned."""
    return posts_table(spark, tables_dir).select("id", clean_text_col(F.col("text")).alias("cleaned"))


def clean_text_strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's text with '#' and mentions removed: id, cleaned."""
    return posts_table(spark, tables_dir).select(
        "id", clean_text_col(F.col("text"), strip_mentions=True).alias("cleaned"))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's hashtag words: id, tags."""
    return posts_table(spark, tables_dir).select("id", hashtags(F.col("hashtags"), F.col("text")).alias("tags"))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of kept posts: id, position, sentence."""
    kept = TR.filter_originals(posts_table(spark, tables_dir))
    rows = kept.select("id", F.posexplode(split_col(clean_text_col(F.col("text")))).alias("position", "sentence"))
    return rows.select("id", F.col("position").cast("int"), "sentence")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorer tokens per sentence of kept posts: id, position, tokens."""
    return split_sentences(spark, tables_dir).select("id", "position", tokenize_col(F.col("sentence")).alias("tokens"))


def tracker_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracker's distinct terms: tracker, term."""
    return TR.tracker_terms(trackers_table(spark, tables_dir))


def track_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post labelled with each tracker it matches: id, arrival, keyword."""
    posts = posts_table(spark, tables_dir).select("id", "arrival", "text")
    return TR.track_keywords(posts, trackers_table(spark, tables_dir)).select("id", "arrival", "keyword")


# ---- scoring ---------------------------------------------------------------------------------

def classify_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon probabilities and class per sentence of kept posts."""
    scorer = S.LexiconScorer(lexicon_table(spark, tables_dir))
    return S.classify_sentences(posts_table(spark, tables_dir), scorer)


def lexicon_model(spark: SparkSession, tables_dir: str) -> SharedModel:
    """A sentence model that answers like the lexicon scorer. Each executor process holds the
    lexicon once, so it must fit an executor's memory."""
    rows = lexicon_table(spark, tables_dir).dropna().toLocalIterator()
    return share_model(spark, S.LexiconModel({r["token"]: int(r["polarity"]) for r in rows}))


def train_sentence_model(spark: SparkSession, tables_dir: str, path: str | None = None, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Learn a sentence model from the classes published in the log, store it under ``path``, and apply
    the stored model to each distinct text: text, matrix, class."""
    path = path or work_dir(spark, "sentence-model")
    examples = L.explode_sentences(messages_table(spark, tables_dir), topic).filter(
        F.col("index").between(0, 4) & F.col("text").rlike(r"(?U)\S")).select("text", "index")
    fit_sentence_model(examples, path)
    scorer = S.ModelScorer(load_sentence_model(spark, path))
    scored = examples.select("text").distinct().withColumn("matrix", scorer.matrix(F.col("text")))
    return scored.select("text", "matrix", predicted_class_col(F.col("matrix")).cast("int").alias("class"))


def classify_sentences_model(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Probabilities and class per sentence from a caller's model, run in Arrow
    batches. ``model`` is a zero-argument loader returning predict(texts); by
    default a model object built from the lexicon table."""
    model = model or lexicon_model(spark, tables_dir)
    return S.classify_sentences(posts_table(spark, tables_dir), S.ModelScorer(model))


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored record per kept post row and matching tracker."""
    scorer = S.LexiconScorer(lexicon_table(spark, tables_dir))
    return S.score_posts(posts_table(spark, tables_dir), trackers_table(spark, tables_dir), scorer)


def tracker_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracker: posts matched, kept, scored with sentences, and mean scores."""
    scorer = S.LexiconScorer(lexicon_table(spark, tables_dir))
    return S.tracker_funnel(posts_table(spark, tables_dir), trackers_table(spark, tables_dir), scorer)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages of the scored records: key, value."""
    return S.encode_messages(score_posts(spark, tables_dir)).select("key", "value")


def _scored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records encoded as messages, with their tracker topic."""
    scorer = S.LexiconScorer(lexicon_table(spark, tables_dir))
    scored = S.score_posts(posts_table(spark, tables_dir), trackers_table(spark, tables_dir), scorer,
                           with_topic=True)
    return S.encode_messages(scored)


def write_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the scored messages to a folder log, each to its tracker's topic; read back."""
    target = target or work_dir(spark, "log")
    publish(_scored_messages(spark, tables_dir), target)
    return read_published(spark, target)


def score_feed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The scoring job end to end into a folder log; the published records read back."""
    target = target or work_dir(spark, "log")
    jobs.score_feed(posts_table(spark, tables_dir), trackers_table(spark, tables_dir),
                    lexicon_table(spark, tables_dir), target)
    return read_published(spark, target)


def score_feed_model(spark: SparkSession, tables_dir: str, target: str | None = None, model=None) -> DataFrame:
    """The scoring job with a caller's sentence model, a loader as in
    ``classify_sentences_model``; the published records read back and decoded."""
    target = target or work_dir(spark, "log")
    jobs.score_feed(posts_table(spark, tables_dir), trackers_table(spark, tables_dir), lexicon_table(spark, tables_dir),
                    target, scorer=S.ModelScorer(model or lexicon_model(spark, tables_dir)))
    record = F.from_json("value", S.RECORD)
    return read_published(spark, target).select(record.alias("r"), "topic").select(
        "r.id", "r.keyword", "topic", "r.text", "r.tags", "r.sentiment", "r.weighted", "r.sentences")


def score_feed_stream(spark: SparkSession, tables_dir: str, target: str | None = None,
                      checkpoint: str | None = None, interruptions: Sequence[float] = ()) -> DataFrame:
    """The scoring job as a stream over the landed posts, stopped after each of
    ``interruptions`` seconds and resumed from its checkpoint, then run to the
    end; the published records read back, each once."""
    target = target or work_dir(spark, "log")
    checkpoint = checkpoint or work_dir(spark, "scoring-checkpoint")
    trackers, lexicon = trackers_table(spark, tables_dir), lexicon_table(spark, tables_dir)
    for seconds in (*interruptions, None):
        posts = read_posts_stream(spark, tables_dir)
        query = run_scoring(posts, trackers, lexicon, target, checkpoint)
        if seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(seconds)
            query.stop()
    return read_published(spark, target)


def series_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts straight to the minute series: score, stamp by arrival, aggregate."""
    scorer = S.LexiconScorer(lexicon_table(spark, tables_dir))
    return jobs.feed_series(posts_table(spark, tables_dir), trackers_table(spark, tables_dir), scorer)


def account_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's daily sentiment by account, so that a few loud accounts don't decide it."""
    scored = S.score_posts(posts_table(spark, tables_dir), trackers_table(spark, tables_dir),
                           S.LexiconScorer(lexicon_table(spark, tables_dir)), keep_arrival=True, keep_author=True)
    return agg.account_sentiment(scored.withColumn("day", day_key(batch_time(F.col("arrival")))))


def suggest_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Words to add to each tracker, most typical of its posts first."""
    return TR.suggest_terms(posts_table(spark, tables_dir), trackers_table(spark, tables_dir), k)


def score_feed_accounts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Posts streamed and scored for every account that the feed mentions; the published records decoded.

    One stream collects the accounts, the next scores the posts for all of them."""
    target, accounts = target or work_dir(spark, "log"), work_dir(spark, "accounts")
    run_account_tracking(read_posts_stream(spark, tables_dir), accounts, work_dir(spark, "accounts-checkpoint")).awaitTermination()
    run_scoring(read_posts_stream(spark, tables_dir), lambda: read_accounts(spark, accounts), lexicon_table(spark, tables_dir), target,
                work_dir(spark, "scoring-checkpoint")).awaitTermination()
    record = F.from_json("value", S.RECORD).alias("r")
    return read_published(spark, target).select(record).select("r.id", "r.keyword", "r.text", "r.sentiment", "r.weighted")


# ---- the message log -------------------------------------------------------------------------

def read_messages(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC,
                  streaming: bool = False) -> DataFrame:
    """Each record of one topic once: key, value, topic, partition, offset, arrival."""
    if not streaming:
        return read_log_topic(spark, _path(tables_dir, "messages"), topic)
    stream = read_log_topic(spark, _path(tables_dir, "messages"), topic, streaming=True)
    return _land(spark, stream, "log")


def merge_feeds(spark: SparkSession, tables_dir: str,
                topics: Sequence[str] = ("sentiment", "sentiment-lab")) -> DataFrame:
    """One log of the listed topics, each record once."""
    log = read_log(spark, _path(tables_dir, "messages"), list(topics))
    return TR.merge_feeds(log, topics=list(topics))


def decode_messages(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Every log record once with its decoded fields and whether it is accepted."""
    return L.decode_messages(messages_table(spark, tables_dir), topic)


def reject_messages(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Log records without a readable keyword, unchanged, from the table they are set aside in."""
    root = work_dir(spark, "tables")
    tables.write_rejects(L.reject_messages(messages_table(spark, tables_dir), topic), root, 0)
    return tables.read_rejects(spark, root)


def stamp_batches(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Every log record's one-minute batch: end time in epoch seconds and UTC day."""
    return L.stamp_batches(messages_table(spark, tables_dir), topic)


def project_scores(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Accepted log records as the minute aggregate reads them."""
    return L.project_scores(messages_table(spark, tables_dir), topic)


def project_text(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Accepted log records as the text archive stores them."""
    return L.project_text(messages_table(spark, tables_dir), topic)


def explode_sentences(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """One row per sentence entry of every accepted log record."""
    return L.explode_sentences(messages_table(spark, tables_dir), topic)


def predicted_class(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Published and recomputed class of every published sentence."""
    return L.sentence_classes(messages_table(spark, tables_dir), topic)


def post_sentiment(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Each accepted record's sentiment recomputed from its sentence probabilities."""
    r = L.recompute_scores(messages_table(spark, tables_dir), topic)
    return r.select(*L.KEYS, "key", F.col("recomputed_sentiment").alias("sentiment"))


def post_weighted(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Each accepted record's weighted score recomputed from its sentence probabilities."""
    r = L.recompute_scores(messages_table(spark, tables_dir), topic)
    return r.select(*L.KEYS, "key", F.col("recomputed_weighted").alias("weighted"))


def verify_message_scores(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Accepted records whose published scores disagree with the recomputed ones."""
    return L.verify_message_scores(messages_table(spark, tables_dir), topic)


def late_records(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Records stamped more than an hour before an earlier record of their log partition."""
    return L.late_records(messages_table(spark, tables_dir), topic)


def keyword_sentiment(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Minute aggregates of the log: keyword, day, timestamp, sentiment, weighted, count."""
    decoded = jobs.decoded_log(messages_table(spark, tables_dir), topic, with_text=False)
    return jobs.minute_series(decoded).select(*SERIES_COLUMNS)


def order_batch(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """The log's minute aggregates by keyword ascending, then day descending."""
    return R.order_batch(keyword_sentiment(spark, tables_dir, topic))


def hourly_from_log(spark: SparkSession, tables_dir: str, topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """The log's minute aggregates rolled up to UTC hours."""
    return jobs.hourly_from_log(messages_table(spark, tables_dir), topic)


def upsert_archive(spark: SparkSession, tables_dir: str, root: str | None = None,
                   topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Archive the log's post texts into a table; the archive read back."""
    root = root or work_dir(spark, "tables")
    decoded = jobs.decoded_log(messages_table(spark, tables_dir), topic)
    tables.upsert_archive(jobs.archive_rows(decoded), root, 0)
    return tables.read_archive(spark, root)


def search_archive(spark: SparkSession, tables_dir: str, searches: Sequence[str] | None = None, k: int = 10,
                   root: str | None = None) -> DataFrame:
    """Archive the log's post texts, index them, and find the best posts for each of ``searches``
    (default: every tracker)."""
    root = root or work_dir(spark, "tables")
    tables.upsert_archive(jobs.archive_rows(jobs.decoded_log(messages_table(spark, tables_dir))), root, 0)
    update_search_index(spark, root)
    asked = (trackers_table(spark, tables_dir).select(F.col("tracker").alias("search")) if searches is None
             else spark.createDataFrame([(s,) for s in searches], "search string"))
    return find_in_archive(spark, root, asked, k)


def archive_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Archived post texts of one day, archived from that day's arrivals."""
    root = work_dir(spark, "tables")
    decoded = jobs.decoded_log(messages_table(spark, tables_dir).filter(jobs.day_filter(day)))
    tables.upsert_archive(jobs.archive_rows(decoded), root, 0)
    return tables.read_archive(spark, root).filter(F.col("day") == F.lit(day))


def aggregate_log(spark: SparkSession, tables_dir: str, root: str | None = None,
                  topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """The aggregation job over the whole log; the series read back."""
    root = root or work_dir(spark, "tables")
    jobs.aggregate_log(spark, messages_table(spark, tables_dir), root, topic)
    return tables.read_series(spark, root)


def backfill_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, root: str | None = None,
                 topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Restate one day of the stored series from the full log; that day read back."""
    root = root or work_dir(spark, "tables")
    jobs.backfill_day(spark, messages_table(spark, tables_dir), root, day, topic=topic)
    return tables.read_series(spark, root).filter(F.col("day") == F.lit(day))


def _parallelism(spark: SparkSession) -> int:
    """Shuffle and state partitions for the streams these functions start: the
    cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log of ``tables_dir`` as a file stream."""
    return read_log(spark, _path(tables_dir, "messages"), streaming=True)


def aggregate_log_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                         checkpoint: str | None = None, topic: str = L.DEFAULT_TOPIC,
                         trigger: str = "60 seconds") -> DataFrame:
    """The continuous aggregation job, run until the log is processed; the series read back."""
    root = root or work_dir(spark, "tables")
    checkpoint = checkpoint or work_dir(spark, "aggregation-checkpoint")
    job = stream_agg.run_aggregation(spark, _log_stream(spark, tables_dir), root, checkpoint, topic, trigger,
                                     partitions=_parallelism(spark))
    try:
        job.process_all_available()
    finally:
        job.stop()
    return tables.read_series(spark, root)


def catch_up_log(spark: SparkSession, tables_dir: str, root: str | None = None, checkpoint: str | None = None,
                 topic: str = L.DEFAULT_TOPIC) -> DataFrame:
    """Process the backlog once and stop; the series read back."""
    root = root or work_dir(spark, "tables")
    checkpoint = checkpoint or work_dir(spark, "aggregation-checkpoint")
    job = stream_agg.run_aggregation(spark, _log_stream(spark, tables_dir), root, checkpoint, topic,
                                     "availableNow", partitions=_parallelism(spark))
    job.await_termination()
    return tables.read_series(spark, root)


def resume_aggregation(spark: SparkSession, tables_dir: str, root: str | None = None,
                       checkpoint: str | None = None, topic: str = L.DEFAULT_TOPIC,
                       interruptions: Sequence[float] = (0.5, 2.0)) -> DataFrame:
    """Run the aggregation job, stopping it after each of ``interruptions``
    seconds (possibly in the middle of a batch's writes) and restarting it
    from its checkpoint, then let it finish; the series read back.

    A restarted job replays the interrupted micro-batch under the same batch
    id, so its writes replace the partial ones.
    """
    root = root or work_dir(spark, "tables")
    checkpoint = checkpoint or work_dir(spark, "aggregation-checkpoint")
    for seconds in interruptions:
        job = stream_agg.run_aggregation(spark, _log_stream(spark, tables_dir), root, checkpoint, topic,
                                         "availableNow", partitions=_parallelism(spark))
        job.await_termination(seconds)
        job.stop()
    job = stream_agg.run_aggregation(spark, _log_stream(spark, tables_dir), root, checkpoint, topic, "availableNow",
                                     partitions=_parallelism(spark))
    job.await_termination()
    return tables.read_series(spark, root)


def _run_resumed(start, interruptions: Sequence[float]) -> None:
    """Start a stream, stop it after each of ``interruptions`` seconds and start
    it again from its checkpoint; finally run it to the end of its input."""
    for seconds in interruptions:
        query = start()
        query.awaitTermination(seconds)
        query.stop()
    start().awaitTermination()


def stream_keyword_sentiment(spark: SparkSession, tables_dir: str, root: str | None = None,
                             checkpoint: str | None = None, topic: str = L.DEFAULT_TOPIC,
                             watermark: str | None = None, interruptions: Sequence[float] = ()) -> DataFrame:
    """The minute aggregate kept by a stream, stopped and resumed once on the
    way; the stored series read back."""
    root = root or work_dir(spark, "tables")
    checkpoint = checkpoint or work_dir(spark, "series-checkpoint")
    _run_resumed(lambda: stream_agg.run_minute_series(spark, _log_stream(spark, tables_dir), root, checkpoint, topic,
                                                      watermark=watermark, partitions=_parallelism(spark)),
                 interruptions)
    return tables.read_series(spark, root)


def stream_keyword_sentiment_watermark(spark: SparkSession, tables_dir: str, watermark: str = "1 hour",
                                       **kw) -> DataFrame:
    """The streamed minute aggregate with an arrival watermark bounding its state."""
    return stream_keyword_sentiment(spark, tables_dir, watermark=watermark, **kw)


def stream_archive(spark: SparkSession, tables_dir: str, root: str | None = None,
                   checkpoint: str | None = None, topic: str = L.DEFAULT_TOPIC,
                   interruptions: Sequence[float] = ()) -> DataFrame:
    """The archive kept by a stream, stopped and resumed once on the way; the
    archive read back."""
    root = root or work_dir(spark, "tables")
    checkpoint = checkpoint or work_dir(spark, "archive-checkpoint")
    _run_resumed(lambda: stream_agg.run_archive(spark, _log_stream(spark, tables_dir), root, checkpoint, topic,
                                                partitions=_parallelism(spark)), interruptions)
    return tables.read_archive(spark, root)


def list_tables(spark: SparkSession, tables_dir: str, root: str | None = None,
                namespace: str = "sentiment") -> DataFrame:
    """Build the stored tables from the log, name them in the catalog under
    ``namespace`` and list them: namespace, tableName, rows, newestDay."""
    root = root or work_dir(spark, "tables")
    jobs.aggregate_log(spark, messages_table(spark, tables_dir), root)
    tables.register_tables(spark, root, namespace)
    return tables.list_tables(spark, namespace)


def delete_posts(spark: SparkSession, tables_dir: str, ids: DataFrame, root: str | None = None) -> DataFrame:
    """Build the stored tables from the log, then honour deletion notices (id); the series read back."""
    root, log = root or work_dir(spark, "tables"), messages_table(spark, tables_dir)
    jobs.aggregate_log(spark, log, root)
    jobs.apply_deletions(spark, log, root, ids)
    return tables.read_series(spark, root)


def expire_history(spark: SparkSession, tables_dir: str, keep_days: int = 7, root: str | None = None) -> DataFrame:
    """Build the stored tables from the log, then keep only hours of days that are more than ``keep_days``
    before the newest; the whole history read back."""
    root = root or work_dir(spark, "tables")
    jobs.aggregate_log(spark, messages_table(spark, tables_dir), root)
    jobs.expire_history(spark, root, keep_days)
    return tables.read_history(spark, root)


def aggregate_by_day(spark: SparkSession, tables_dir: str, root: str | None = None, topic: str = L.DEFAULT_TOPIC,
                     namespace: str = "sentiment_daily") -> DataFrame:
    """Name the stored tables before their first row, then aggregate the log day by day while the tables
    are being compacted. One row per day and table, as SQL by name finds it after that day: day, table_name, row_count."""
    root, log = root or work_dir(spark, "tables"), messages_table(spark, tables_dir)
    tables.register_tables(spark, root, namespace)
    days = L.stamp_batches(log, topic).select("day").distinct().orderBy("day").collect()
    found = []
    with ThreadPoolExecutor(1) as beside:
        for batch_id, (day,) in enumerate(days):
            compaction = beside.submit(lambda: (tables.compact_series(spark, root), tables.compact_archive(spark, root)))
            jobs.aggregate_log(spark, log.filter(jobs.day_filter(day)), root, topic, batch_id)
            compaction.result()
            found += [(day, table, spark.table(f"{namespace}.{table}").count())
                      for table in (tables.SERIES_TABLE, tables.CURRENT_TABLE, tables.ARCHIVE_TABLE)]
    return spark.createDataFrame(found, "day string, table_name string, row_count long")


# ---- the stored series -------------------------------------------------------------------------

def resolve_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute series at its latest state."""
    return resolved_series(spark, tables_dir)


def upsert_series(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the appended batches as upserts; the stored series read back."""
    root = root or work_dir(spark, "tables")
    tables.upsert_series(series_batches_table(spark, tables_dir), root)
    return tables.read_series(spark, root)


def compact_series(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the appended batches, compact them; the compacted series read back."""
    root = root or work_dir(spark, "tables")
    tables.upsert_series(series_batches_table(spark, tables_dir), root)
    tables.compact_series(spark, root)
    return tables.read_series_batches(spark, root).select(*SERIES_COLUMNS)


def replace_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the snapshot with the last batch; the snapshot read back."""
    root = root or work_dir(spark, "tables")
    tables.replace_current(agg.latest_batch(series_batches_table(spark, tables_dir)), root)
    return tables.read_current(spark, root)


def current_sentiment(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """The snapshot of the newest stored minute, or of minute ``as_of``."""
    stored = series_batches_table(spark, tables_dir)
    minute = F.lit(as_of).cast("long") if as_of is not None else stored.select(F.max("timestamp")).scalar()
    return agg.current_sentiment(agg.resolve_series(stored.filter(F.col("timestamp") == minute)), as_of)


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute series rolled up to UTC hours, weighted by counts."""
    return agg.hourly_rollup(resolved_series(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute series rolled up to UTC days, weighted by counts."""
    return agg.daily_rollup(resolved_series(spark, tables_dir))


def order_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly rollup, newest hour first."""
    return R.order_hourly(hourly_rollup(spark, tables_dir))


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute series with readable date-times, newest first."""
    return R.timeline(resolved_series(spark, tables_dir))


def pivot_hourly(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The hourly rollup as one row per hour with columns per listed keyword."""
    return R.pivot_by_keyword(hourly_rollup(spark, tables_dir), keywords)


def pivot_timeline(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The minute timeline as one row per minute with columns per listed keyword."""
    return R.pivot_by_keyword(R.with_datetime(resolved_series(spark, tables_dir)), keywords)


def export_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last batch written, as one JSON array."""
    return R.export_current(agg.latest_batch(series_batches_table(spark, tables_dir)))


def query_series_view(spark: SparkSession, tables_dir: str, sql: str = "select * from keywords") -> DataFrame:
    """Answer ``sql`` over the resolved series named as view ``keywords``."""
    return R.query_view(spark, resolved_series(spark, tables_dir), sql, "keywords")


def series_for_keyword_day(spark: SparkSession, tables_dir: str, keyword: str = "harbor",
                           day: str = DEFAULT_DAY) -> DataFrame:
    """One keyword's resolved minutes of one day, newest first."""
    rows = series_batches_table(spark, tables_dir).filter(
        (F.col("keyword") == F.lit(keyword)) & (F.col("day") == F.lit(day)))
    return agg.resolve_series(rows).orderBy(F.col("timestamp").desc())


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of minutes inside each keyword's active span with no stored row."""
    return agg.series_gaps(resolved_series(spark, tables_dir))


def time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored batch time with its day, hour and date-time keys."""
    return R.time_keys(series_batches_table(spark, tables_dir))


def sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's hourly sentiment and volume next to the 24 hours before."""
    return R.sentiment_shifts(keyword_sentiment(spark, tables_dir))


def sentiment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon words that raised or lowered each keyword's daily sentiment."""
    tracked = TR.track_keywords(TR.filter_originals(posts_table(spark, tables_dir)), trackers_table(spark, tables_dir))
    rows = tracked.select("keyword", day_key(batch_time(F.col("arrival"))).alias("day"), "text")
    return R.sentiment_drivers(rows, lexicon_table(spark, tables_dir))


def rescore_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The log scored again with the current lexicon, next to its published scores."""
    scorer = S.LexiconScorer(lexicon_table(spark, tables_dir))
    return jobs.rescore_log(messages_table(spark, tables_dir), scorer, target or work_dir(spark, "rescored"))


POSTS_PER_DAY = """
    SELECT s.keyword, s.day, s.minutes, s.messages, coalesce(t.posts, 0) AS posts
    FROM (SELECT keyword, day, count(*) AS minutes, sum(count) AS messages FROM {0}.keyword_sentiment GROUP BY keyword, day) s
    LEFT JOIN (SELECT keyword, day, count(*) AS posts FROM {0}.tweet_text GROUP BY keyword, day) t
    ON s.keyword = t.keyword AND s.day = t.day"""


def query_stored_tables(spark: SparkSession, tables_dir: str, sql: str | None = None, namespace: str = "sentiment") -> DataFrame:
    """Aggregate the log twice into the same tables, name them, and answer ``sql`` over
    them; by default minutes, messages and archived posts per keyword and day."""
    root = work_dir(spark, "tables")
    for batch_id in (0, 1):
        jobs.aggregate_log(spark, messages_table(spark, tables_dir), root, batch_id=batch_id)
    tables.register_tables(spark, root, namespace)
    return spark.sql(sql or POSTS_PER_DAY.format(f"`{namespace}`"))
