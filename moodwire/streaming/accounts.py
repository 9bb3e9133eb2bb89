"""Keep a tracker for every account that the feed mentions, extended batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_STORED = "tracker string, topic string, batch_id long"
# An account's name: the ASCII word characters after an '@'.
_NAME = "@([A-Za-z0-9_]+)"


def mentioned_accounts(posts: DataFrame, topic: str = "sentiment") -> DataFrame:
    """A tracker for each account name after an '@' in any post: tracker, topic."""
    names = posts.select(F.explode(F.regexp_extract_all("text", F.lit(_NAME), F.lit(1))).alias("name"))
    return names.select(F.lower("name").alias("tracker")).distinct().withColumn("topic", F.lit(topic))


def run_account_tracking(posts: DataFrame, folder: str, checkpoint: str, trigger: str | None = "availableNow",
                         topic: str = "sentiment") -> StreamingQuery:
    """Start adding the accounts mentioned in a stream of posts to the trackers in ``folder``.

    Each micro-batch reads its own posts and the trackers stored so far, and stores the names that are new. One that runs
    again replaces what it wrote. Tie one ``folder`` to one ``checkpoint``.
    """
    spark = posts.sparkSession
    spark.createDataFrame([], "tracker string, topic string").write.mode("ignore").parquet(f"{folder}/batch_id=-1")

    def extend(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.schema(_STORED).parquet(folder).filter(F.col("batch_id") < batch_id)
        mentioned_accounts(batch, topic).join(known, "tracker", "left_anti").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(extend)
    return (writer.trigger(availableNow=True) if trigger in (None, "availableNow") else writer.trigger(processingTime=trigger)).start()


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The trackers stored so far: tracker, topic."""
    return spark.read.schema(_STORED).parquet(folder).select("tracker", "topic")
