"""The continuous scoring job: landed posts in, one log message per post and
tracker out, each exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.scoring import LexiconScorer, encode_messages, score_posts
from moodwire.sources.log import require_kafka, write_messages


def run_scoring(posts: DataFrame, trackers: DataFrame | Callable[[], DataFrame], lexicon: DataFrame, target: str, checkpoint: str,
                fmt: str = "parquet", trigger: str | None = "availableNow", scorer=None,
                servers: str | None = None) -> StreamingQuery:
    """Start scoring a stream of posts into the log ``target``.

    Each micro-batch is scored like a batch of posts, so trackers and lexicon may
    have any size. In a folder target a batch has a folder of its own and
    replaces it when it runs again, so each record is visible once; Kafka is
    at-least-once, as Kafka sinks are. Trackers and lexicon are read when the job
    starts; restart it to pick up a new configuration, or give ``trackers`` as a function,
    which each micro-batch calls. Tie one ``target`` to one ``checkpoint``: batch ids
    restart with a new checkpoint.
    """
    scorer = scorer or LexiconScorer(lexicon)
    if fmt == "kafka":
        require_kafka(posts.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = trackers() if callable(trackers) else trackers
        messages = encode_messages(score_posts(batch, current, scorer, with_topic=True))
        if fmt == "kafka":
            write_messages(messages, target, fmt, servers)
        else:
            (messages.select("key", "value", "topic").write.mode("overwrite").partitionBy("topic").format(fmt)
             .save(f"{target}/batch_id={batch_id}"))

    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if trigger is None or trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
