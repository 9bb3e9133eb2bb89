"""Reading corpus tables, cutting lineage and cutting long texts: helpers shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from moodwire.llm.shared import ship_package
from moodwire.session import ensure_checkpoint_dir

SPACE = re.compile(rb"[\x20\x09-\x0D]")
"""The white space that separates words: space, tab, line feed, vertical tab, form feed, return."""
WHITE = re.compile(r"\s")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared checkpoint folder, so that losing an
    executor costs no recomputation. Spark's context cleaner removes the files."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """`df`, to be sent to every executor when it is joined, if it has no more than `most_rows`."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def row_key(df: DataFrame) -> Column:
    """Identifies a document by its id and text. Rows equal in both are the same document."""
    return F.struct(df["doc_id"].alias("doc_id"), F.xxhash64(df["text"]).alias("text_hash"))


def only(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` whose doc_id and text_hash are in `keys`; with `how` left_anti, the others.
    All columns stay, whatever their names."""
    packed = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"))
    return packed.join(keys.select(F.struct("doc_id", "text_hash").alias("key")), "key", how).select("row.*")


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of about `size` bytes, so that the
    words of a very long text never lie in memory together."""
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            cut = SPACE.search(data, end)
            end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def text_blocks(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in pieces of about `size` characters, cut at white space."""
    start = 0
    while start < len(text):
        cut = WHITE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
