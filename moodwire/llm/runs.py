"""Each operator applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, functions as F

from moodwire.llm.bpe import BytePairCoder
from moodwire.llm.decontamination import benchmark_overlaps
from moodwire.llm.merkle import fold, leaf_digest, with_witnesses
from moodwire.llm.page_text import extract_text
from moodwire.llm.passages import drop_repeated_passages
from moodwire.llm.quality import quality_verdicts
from moodwire.llm.search import rank_documents
from moodwire.llm.shards import assign_shards
from moodwire.llm.simhash import near_duplicate_groups
from moodwire.llm.tables import read_table
from moodwire.llm.token_counts import token_count
from moodwire.llm.token_files import read_token_files, write_token_files
from moodwire.llm.toxicity import predict_toxicity
from moodwire.llm.warc import read_archives, write_archives
from moodwire.session import work_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
"""Written after each document's token ids."""
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer used in production, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after passages that occurred before are cut out."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document: 3-word shingles, at most 3 differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, with the item."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return benchmark_overlaps(documents, benchmark).select("doc_id", "item_id", "equal")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text counts of every document, and whether it is kept."""
    return quality_verdicts(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each toxicity category for every document, learnt from the table `labels`."""
    return predict_toxicity(*(read_table(spark, tables_dir, name) for name in ("documents", "labels")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in freshly written WARC archives tells it."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    return read_archives(archives).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    documents = read_table(spark, tables_dir, "documents")
    coder = BytePairCoder(documents, tokenizer_file())
    coded = documents.select("doc_id", coder.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds the context of a model."""
    documents = read_table(spark, tables_dir, "documents")
    text = F.col("text")
    counted = documents.select("doc_id", F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"),
                               token_count(spark, text, tokenizer_file()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash tree over all documents, and what its witnesses say of a copy in which the text of every
    third document or so is lower-cased (A to Z)."""
    documents = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = leaf_digest(*map(F.col, fields), F.col("text"))
    leaves = documents.select("lang", "doc_id", leaf.alias("leaf"), F.when(altered, leaf_digest(*map(F.col, fields), lower)).alias("altered"))
    found = with_witnesses(leaves)
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    told = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        fold(F.coalesce("altered", "leaf"), F.col("witness")).alias("folded_root"))
    return told.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids as compressed files tell them, written in ascending doc_id order."""
    written = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), END_ID, work_dir(spark, "ids"))
    return read_token_files(written).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return rank_documents(documents, benchmark).select("item_id", "rank", "doc_id", "score")
