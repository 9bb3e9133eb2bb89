"""The message log: reading it from Kafka or landed files, publishing to it.

The log is Kafka in production (``fmt='kafka'``, needs the Spark Kafka
connector on the class path) or a folder of files with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators.log import DEFAULT_TOPIC, KEYS
from moodwire.schemas import MESSAGES, PUBLISHED
from moodwire.sources.files import stream_path

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "arrival"]
KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def require_kafka(spark: SparkSession) -> None:
    """Fail early, and say why, when the Spark Kafka connector is not on the class path."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(KAFKA_PROVIDER)
    except Exception as err:
        raise RuntimeError("the Kafka log needs the spark-sql-kafka connector on the class path "
                           "(for example via spark.jars.packages)") from err


def _from_kafka(reader, servers: str, topics: list[str]):
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                     "topic", "partition", "offset", F.col("timestamp").alias("arrival"))


def read_log(spark: SparkSession, source: str, topics: list[str] | None = None, streaming: bool = False,
             fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log records (key, value, topic, partition, offset, arrival) from the
    earliest on, possibly with repeats; ``topics`` filters them at the scan.

    File logs must carry each record's identity (topic, partition, offset)
    and arrival, as records landed from a Kafka topic do; a record's identity
    is what repeated deliveries are recognised by.
    """
    if fmt == "kafka":
        require_kafka(spark)
        reader = spark.readStream if streaming else spark.read
        df = _from_kafka(reader, source, topics or [DEFAULT_TOPIC])
    else:
        if streaming:
            reader = spark.readStream.schema(MESSAGES)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            source = stream_path(spark, source)
        else:
            reader = spark.read.schema(MESSAGES)
        df = reader.format(fmt).load(source).select(*MESSAGE_COLUMNS)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def read_messages(spark: SparkSession, source: str, topic: str = DEFAULT_TOPIC, streaming: bool = False,
                  fmt: str = "parquet") -> DataFrame:
    """Each record of one topic once, from the earliest, key and value as strings.

    A batch read drops repeated deliveries by (topic, partition, offset). A
    stream drops them too; without a watermark that keeps every seen key in
    state, so long-running streams should use a watermark or a source that
    does not repeat deliveries.
    """
    return read_log(spark, source, [topic], streaming, fmt).dropDuplicates(KEYS)


def write_messages(records: DataFrame, target: str, fmt: str = "parquet", servers: str | None = None) -> None:
    """Publish (key, value, topic) records, each to its own topic.

    A folder target stores the records partitioned by topic; Kafka routes
    each record by its ``topic`` column and gives it its partition, offset and
    time stamp. The write commits as one job, so a retried task does not
    publish twice. A folder target has no offsets: the aggregation reads the
    log from Kafka, or from files landed from it with their offsets.
    """
    out = records.select("key", "value", "topic")
    if fmt == "kafka":
        require_kafka(records.sparkSession)
        out.write.format("kafka").option("kafka.bootstrap.servers", servers or target).save()
    else:
        out.write.mode("append").partitionBy("topic").format(fmt).save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Records of a folder log target: key, value, topic."""
    return spark.read.schema(PUBLISHED).format(fmt).load(target).select("key", "value", "topic")
