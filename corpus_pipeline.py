"""Prepare a corpus for training: drop poor documents and near copies, cut repeated passages, drop
benchmark leaks, and encode what is left.

Each stage takes the documents that the stage before it kept and returns those it keeps, with the
columns of the table `documents`; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from moodwire.llm.bpe import BytePairCoder
from moodwire.llm.decontamination import drop_contaminated
from moodwire.llm.passages import drop_repeated_passages
from moodwire.llm.quality import drop_low_quality
from moodwire.llm.runs import tokenizer_file
from moodwire.llm.simhash import drop_near_duplicates
from moodwire.llm.tables import read_table
from moodwire.session import work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text statistics are no outliers for their language and source."""
    return drop_low_quality(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occurred before; n_chars follows the text."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the table `benchmark`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and a digest of the text that these decode to."""
    coder = BytePairCoder(docs, tokenizer_file())
    coded = docs.withColumn("coded", coder.round_trip(F.col("text")))
    return coded.select(*docs.columns, F.col("coded.ids").alias("token_ids"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicate removal", keep_distinct),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder. Each result is written to the shared
    checkpoint folder and read again, so that a lost executor costs one stage at most."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
