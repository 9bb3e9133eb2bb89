"""The continuous aggregation job.

Each micro-batch is decoded once. Its texts and rejected records go to their tables, and
its narrow decoded records to a table by day. The minutes that it touches are then worked out from
that table, as the batch job does, and written under the batch's id. So a minute split across
micro-batches ends as one row with its full mean and count, a record delivered again counts once however
late it comes, and a retried micro-batch replaces its own writes. Spark keeps no state
between micro-batches, however long the log is.

With a watermark, the minute series can also be kept by a streaming aggregation, whose state
is bounded and which drops records arriving later than the watermark.
"""

from __future__ import annotations

import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions import json as J
from moodwire.functions.scores import rounded_mean
from moodwire.functions.time import day_key
from moodwire.operators.aggregate import current_sentiment
from moodwire.operators.log import DEFAULT_TOPIC, KEYS, numeric_id, of_topic
from moodwire.plans.jobs import archive_rows, decoded_log, minute_series, rejected
from moodwire.sources import tables


def _scores(log: DataFrame, topic: str) -> DataFrame:
    parsed = J.parse_values(of_topic(log, topic), ["keyword", "sentiment", "weighted"])
    return parsed.select(
        *KEYS, "key", "arrival", J.as_string(J.field("keyword")).alias("keyword"),
        J.as_double(J.field("sentiment")).alias("sentiment"), J.as_double(J.field("weighted")).alias("weighted"))


def _aggregates(n_col):
    return [rounded_mean(F.col("sentiment")).alias("sentiment"), rounded_mean(F.col("weighted")).alias("weighted"),
            F.count(n_col).cast("int").alias("count")]


def minute_aggregate_stream(log: DataFrame, watermark: str, topic: str = DEFAULT_TOPIC, dedupe: bool = True) -> DataFrame:
    """Streaming minute aggregates (keyword, day, timestamp, sentiment, weighted, count).

    Minutes are event-time windows on arrival. Records later than ``watermark`` (e.g. '1 hour') are
    dropped, which bounds the state. ``dedupe=False`` skips dropping repeated deliveries, for sources that read
    each offset once (Kafka under a checkpoint); state is then only one row per keyword and minute.
    """
    rows = _scores(log, topic).withWatermark("arrival", watermark)
    rows = rows.dropDuplicatesWithinWatermark(KEYS) if dedupe else rows
    agg = (rows.filter(F.col("keyword").isNotNull()).groupBy("keyword", F.window("arrival", "60 seconds").alias("w")).agg(*_aggregates("key"))
           .withColumn("timestamp", F.unix_seconds(F.col("w.end"))).drop("w"))
    return agg.select("keyword", day_key(F.col("timestamp")).alias("day"), "timestamp", "sentiment", "weighted",
                      "count")


def update_minutes(decoded: DataFrame, root: str, batch_id: int) -> None:
    """Store the decoded records of a micro-batch, and work out anew each minute that they belong to."""
    spark = decoded.sparkSession
    records = decoded.filter(F.col("keyword").isNotNull())
    tables.write_records(records, root, batch_id)
    minutes = [(r["day"], r["timestamp"]) for r in records.select("day", "timestamp").distinct().collect()]  # at most 1440 a day
    if minutes:
        touched = spark.createDataFrame(minutes, "day string, timestamp long")
        stored = tables.read_records(spark, root, sorted({day for day, _ in minutes}))
        between = F.col("timestamp").between(min(t for _, t in minutes), max(t for _, t in minutes))  # reaches the scan
        tables.upsert_series(minute_series(stored.filter(between).join(F.broadcast(touched), ["day", "timestamp"], "left_semi")), root, batch_id)


def _unknown(offset) -> bool:
    return offset is None or offset == "None"


def caught_up(query: StreamingQuery) -> bool:
    """True when no trigger is running and either the last trigger found no
    new data, or a batch has completed and each source reached its latest
    offset. File sources report no latest offset; a batch of theirs (without
    ``maxFilesPerTrigger``) takes every file present at its trigger, so their
    end offset counts as caught up."""
    status = query.status
    if status.get("isTriggerActive"):
        return False
    if not status.get("isDataAvailable") and status.get("message", "").startswith("Waiting"):
        return True
    progress = query.lastProgress
    if not progress:
        return False
    sources = progress.get("sources") or []
    return bool(sources) and all(
        not _unknown(s.get("endOffset")) and (_unknown(s.get("latestOffset")) or s["endOffset"] == s["latestOffset"])
        for s in sources)


def takes_limited_files(log: DataFrame) -> bool:
    """True when a file source behind ``log`` has a limit of files per trigger."""
    leaves = log._jdf.queryExecution().analyzed().collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    return any("maxfilespertrigger" in leaf.dataSource().options().toString().lower()
               for leaf in found if leaf.nodeName() == "StreamingRelation")


def wait_until_caught_up(query: StreamingQuery, timeout: float = 3600.0, poll: float = 0.2, limited: bool = False) -> None:
    """Block until ``query`` has processed what its sources held when last polled.

    Unlike ``processAllAvailable`` this does not wait for an idle trigger,
    so a long trigger interval does not delay it. It does so where the source
    takes a limited number of files per trigger: only an idle trigger shows
    that none are left.
    """
    if limited:
        query.processAllAvailable()
        return
    deadline = time.monotonic() + timeout
    while not caught_up(query):
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive or time.monotonic() > deadline:
            query.processAllAvailable()
            return
        time.sleep(poll)


@dataclass
class AggregationJob:
    query: StreamingQuery
    limited: bool = False

    def process_all_available(self) -> None:
        wait_until_caught_up(self.query, limited=self.limited)

    def await_termination(self, timeout: float | None = None) -> None:
        self.query.awaitTermination(timeout)

    def stop(self) -> None:
        self.query.stop()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streams inside this block with ``n`` shuffle and state partitions.

    A query copies the session settings when it starts, so the session's own
    setting is restored right after; a query resuming a checkpoint keeps the
    partition count stored there.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_aggregation(spark: SparkSession, log: DataFrame, root: str, checkpoint: str,
                    topic: str = DEFAULT_TOPIC, trigger: str | None = "60 seconds",
                    partitions: int | None = None) -> AggregationJob:
    """Start the aggregation job over a streaming log; tables live under ``root``.

    ``trigger`` is a processing-time interval, or 'availableNow' to process
    the backlog and stop. Tie one ``root`` to one ``checkpoint``: batch ids
    restart with a new checkpoint. Records of posts deleted from ``root`` are left out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = tables.without_deleted(decoded_log(batch, topic), root, numeric_id(F.col("key"))).persist()
        try:
            tables.upsert_archive(archive_rows(decoded), root, batch_id)
            tables.write_rejects(rejected(decoded), root, batch_id)
            update_minutes(decoded, root, batch_id)
        finally:
            decoded.unpersist()
        tables.replace_current(current_sentiment(tables.read_latest_day(spark, root)), root)

    writer = _trigger(of_topic(log, topic).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
    with state_partitions(spark, partitions):
        return AggregationJob(writer.start(), takes_limited_files(log))


def run_minute_series(spark: SparkSession, log: DataFrame, root: str, checkpoint: str,
                      topic: str = DEFAULT_TOPIC, trigger: str | None = "availableNow",
                      watermark: str | None = None, dedupe: bool = True,
                      partitions: int | None = None) -> StreamingQuery:
    """Only the series part of the job: the minute aggregate kept in ``root``. With ``watermark``, later
    records are dropped and only then does ``dedupe`` matter (see ``minute_aggregate_stream``)."""
    if watermark is None:
        stream, write = of_topic(log, topic), lambda batch, i: update_minutes(decoded_log(batch, topic, with_text=False), root, i)
    else:
        stream, write = minute_aggregate_stream(log, watermark, topic, dedupe), lambda batch, i: tables.upsert_series(batch, root, i)
    writer = _trigger(stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
    with state_partitions(spark, partitions):
        return writer.start()


def run_archive(spark: SparkSession, log: DataFrame, root: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                trigger: str | None = "availableNow", partitions: int | None = None) -> StreamingQuery:
    """Only the archive part of the job: post texts kept in ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.upsert_archive(archive_rows(decoded_log(batch, topic)), root, batch_id)

    writer = _trigger(of_topic(log, topic).writeStream.option("checkpointLocation", checkpoint)
                      .foreachBatch(write), trigger)
    with state_partitions(spark, partitions):
        return writer.start()
