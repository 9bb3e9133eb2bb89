"""Declared schemas. Nothing is inferred from data."""

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
])

TRACKERS = T.StructType([
    T.StructField("tracker", T.StringType()),
    T.StructField("topic", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
])

SENTENCE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("matrix", T.ArrayType(T.DoubleType())),
])

SCORED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("weighted", T.DoubleType()),
    T.StructField("sentences", T.ArrayType(SENTENCE)),
])

SCORE = T.DecimalType(4, 3)

# The minute series as stored: one row per keyword, day, minute and writing batch.
SERIES = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("sentiment", SCORE),
    T.StructField("weighted", SCORE),
    T.StructField("count", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])
SERIES_COLUMNS = ["keyword", "day", "timestamp", "sentiment", "weighted", "count"]

# What is left of the minute series of expired days: one row per keyword and hour.
HOURS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("weighted", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("day", T.StringType()),
])

CURRENT = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("sentiment", SCORE),
    T.StructField("weighted", SCORE),
    T.StructField("count", T.IntegerType()),
])

# The text archive as stored; readers resolve one row per (day, id).
ARCHIVE = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
ARCHIVE_COLUMNS = ["day", "timestamp", "id", "keyword", "text"]

REJECTS = T.StructType(MESSAGES.fields + [T.StructField("batch_id", T.LongType())])

# Decoded records of the log that count in the series, as the continuous job keeps them.
RECORDS = T.StructType([
    *(f for f in MESSAGES if f.name in ("topic", "partition", "offset", "key")),
    T.StructField("keyword", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("weighted", T.DoubleType()),
    T.StructField("day", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# A published log record as the folder sink stores it.
PUBLISHED = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
])
