"""Operators over the message log (key, value, topic, partition, offset, arrival).

A record is identified by (topic, partition, offset); a record delivered
twice counts once. Values are decoded before duplicates are dropped, so the
shuffle that drops them carries only the narrow decoded columns. Rejected
records are left out after that: an earlier filter would decode each value twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions import json as J
from moodwire.functions.scores import post_sentiment, post_weighted, predicted_class
from moodwire.functions.time import batch_time, datetime_key, day_key

KEYS = ["topic", "partition", "offset"]
DEFAULT_TOPIC = "sentiment"
# Offsets per chunk when computing running maxima along a log partition.
LATE_CHUNK = 1 << 20


def of_topic(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic; the filter reaches the scan."""
    return messages.filter(F.col("topic") == F.lit(topic))


def _decoded(fields: list[str]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for f in fields:
        if f in ("keyword", "text"):
            out[f] = J.as_string(J.field(f))
        elif f in ("sentiment", "weighted"):
            out[f] = J.as_double(J.field(f))
        elif f == "sentences":
            out[f] = J.as_sentences(J.field(f))
    return out


def decode(messages: DataFrame, fields: list[str], keep: list[str], topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct records of ``topic`` with ``keep`` columns and the decoded ``fields``."""
    cols = _decoded(fields)
    narrow = J.parse_values(of_topic(messages, topic), fields).select(*dict.fromkeys(KEYS + keep), *[c.alias(n) for n, c in cols.items()])
    return narrow.dropDuplicates(KEYS)


def decode_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record with its decoded keyword, scores and text, and ``accepted``
    (keyword not null). Columns: topic, partition, offset, key, keyword,
    sentiment, weighted, text, accepted."""
    d = decode(messages, ["keyword", "sentiment", "weighted", "text"], ["key"], topic)
    return d.select(*KEYS, "key", "keyword", "sentiment", "weighted", "text",
                    F.col("keyword").isNotNull().alias("accepted"))


def reject_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records whose keyword cannot be read, unchanged: key, value, topic, partition, offset, arrival."""
    parsed = J.parse_values(of_topic(messages, topic), ["keyword"])
    return parsed.filter(J.as_string(J.field("keyword")).isNull()).select(
        "key", "value", "topic", "partition", "offset", "arrival").dropDuplicates(KEYS)


def stamp_batches(messages: DataFrame, topic: str = DEFAULT_TOPIC, seconds: int = 60) -> DataFrame:
    """Every record's batch: end of its arrival interval in epoch seconds, and that UTC day."""
    recs = of_topic(messages, topic).select(*KEYS, batch_time(F.col("arrival"), seconds).alias("timestamp"))
    return recs.dropDuplicates(KEYS).select(*KEYS, "timestamp", day_key(F.col("timestamp")).alias("day"))


def project_scores(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Accepted records as the minute aggregate reads them: topic, partition,
    offset, day, timestamp, id (the key, unchanged), keyword, sentiment, weighted."""
    cols = _decoded(["keyword", "sentiment", "weighted"])
    narrow = J.parse_values(of_topic(messages, topic), ["keyword", "sentiment", "weighted"]).select(
        *KEYS, F.col("key").alias("id"), batch_time(F.col("arrival")).alias("timestamp"),
        *[c.alias(n) for n, c in cols.items()])
    accepted = narrow.dropDuplicates(KEYS).filter(F.col("keyword").isNotNull())
    return accepted.select(*KEYS, day_key(F.col("timestamp")).alias("day"), "timestamp", "id",
                           "keyword", "sentiment", "weighted")


def numeric_id(key: Column) -> Column:
    """The key as a 64-bit id when it is an optional '-' and decimal digits in range."""
    return F.when(key.rlike(r"^-?[0-9]+\z"), key.try_cast("bigint"))


def project_text(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Accepted records as the archive stores them: topic, partition, offset,
    day, datetime (readable batch time), id (numeric key or null), keyword, text."""
    cols = _decoded(["keyword", "text"])
    narrow = J.parse_values(of_topic(messages, topic), ["keyword", "text"]).select(
        *KEYS, numeric_id(F.col("key")).alias("id"), batch_time(F.col("arrival")).alias("_t"),
        *[c.alias(n) for n, c in cols.items()])
    accepted = narrow.dropDuplicates(KEYS).filter(F.col("keyword").isNotNull())
    return accepted.select(*KEYS, day_key(F.col("_t")).alias("day"), datetime_key(F.col("_t")).alias("datetime"),
                           "id", "keyword", "text")


def _with_sentences(messages: DataFrame, topic: str) -> DataFrame:
    cols = _decoded(["keyword", "sentences"])
    narrow = J.parse_values(of_topic(messages, topic), ["keyword", "sentences"]).select(*KEYS, "key", *[c.alias(n) for n, c in cols.items()])
    return narrow.dropDuplicates(KEYS).filter(F.col("keyword").isNotNull())


def explode_sentences(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per accepted record and sentence entry: topic, partition, offset,
    keyword, position, text, index, matrix. Non-object entries give nulls."""
    recs = _with_sentences(messages, topic)
    rows = recs.select(*KEYS, "keyword", F.posexplode("sentences").alias("position", "s"))
    return rows.select(*KEYS, "keyword", F.col("position").cast("int").alias("position"),
                       F.col("s.text").alias("text"), F.col("s.index").alias("index"),
                       F.col("s.matrix").alias("matrix"))


def sentence_classes(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Published and recomputed class of every sentence entry: topic, partition,
    offset, position, index, predicted."""
    rows = explode_sentences(messages, topic)
    return rows.select(*KEYS, "position", "index", predicted_class(F.col("matrix")).alias("predicted"))


def recompute_scores(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Post scores recomputed from each accepted record's own sentences, next to
    the published ones: topic, partition, offset, key, published_sentiment,
    recomputed_sentiment, published_weighted, recomputed_weighted."""
    cols = _decoded(["keyword", "sentiment", "weighted", "sentences"])
    narrow = J.parse_values(of_topic(messages, topic), ["keyword", "sentiment", "weighted", "sentences"]).select(*KEYS, "key", *[c.alias(n) for n, c in cols.items()])
    recs = narrow.dropDuplicates(KEYS).filter(F.col("keyword").isNotNull())
    return recs.select(*KEYS, "key",
                       F.col("sentiment").alias("published_sentiment"),
                       post_sentiment(F.col("sentences")).alias("recomputed_sentiment"),
                       F.col("weighted").alias("published_weighted"),
                       post_weighted(F.col("sentences")).alias("recomputed_weighted"))


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    return F.coalesce(F.abs(a - b) > tolerance, a.isNull() != b.isNull())


def verify_message_scores(messages: DataFrame, topic: str = DEFAULT_TOPIC, tolerance: float = 1e-9) -> DataFrame:
    """Accepted records whose published scores disagree with the recomputed ones
    by more than ``tolerance``, or where exactly one of the two is null."""
    r = recompute_scores(messages, topic)
    bad = (_differs(F.col("published_sentiment"), F.col("recomputed_sentiment"), tolerance)
           | _differs(F.col("published_weighted"), F.col("recomputed_weighted"), tolerance))
    return r.filter(bad)


def late_records(messages: DataFrame, topic: str = DEFAULT_TOPIC, threshold_seconds: float = 3600.0,
                 chunk: int = LATE_CHUNK) -> DataFrame:
    """Records stamped more than ``threshold_seconds`` before some earlier record
    of their log partition: topic, partition, offset, arrival, lag_seconds.

    lag_seconds is the greatest arrival among records of the same partition
    with a smaller offset, minus the record's own. The running maximum is a
    parallel prefix scan, so one huge log partition is not one task: offsets
    are cut into chunks of ``chunk``; each chunk gets an in-chunk running max
    and its predecessors' max comes from a small per-chunk table.
    """
    recs = of_topic(messages, topic).select(*KEYS, "arrival").dropDuplicates(KEYS)
    recs = recs.withColumn("_chunk", F.col("offset") - F.pmod(F.col("offset"), F.lit(chunk)))
    part = ["topic", "partition", "_chunk"]
    before = Window.partitionBy(*part).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_in_chunk", F.max("arrival").over(before))
    chunk_max = recs.groupBy(*part).agg(F.max("arrival").alias("_chunk_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(*part, F.max("_chunk_max").over(earlier).alias("_earlier"))
    joined = recs.join(prior, part)
    latest = F.greatest(F.col("_in_chunk"), F.col("_earlier"))
    lag = (F.unix_micros(latest) - F.unix_micros(F.col("arrival"))) / F.lit(1e6)
    out = joined.select(*KEYS, "arrival", lag.alias("lag_seconds"))
    return out.filter(F.col("lag_seconds") > F.lit(threshold_seconds))
