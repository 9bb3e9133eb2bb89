"""Write the token ids of a corpus to compressed binary files, and read them back.

A file is a row of sections. Each holds some million ids of whole documents: the document table (ids
of the documents and how many token ids each has), then the token ids in blocks that are compressed
and checked one by one. Sections are read in parallel, so one large file is no bottleneck.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from moodwire.llm.range_coder import BLOCK_IDS, HEADER, decode_block, encode_block
from moodwire.llm.shared import store_path
from moodwire.llm.tables import saved

SECTION_IDS = 4 * BLOCK_IDS
PART_BYTES = 24 << 20
"""Bytes of text in a file, unless that gives more than MOST_PARTS files."""
MOST_PARTS = 20_000
TABLE = struct.Struct("<4sII")
"""Mark, documents, and checksum of the document table."""
MARK = b"ids1"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Where byte-level vocabularies split a text before merging."""
SECTION = "part int, path string, offset long, size long, first long, ids long"


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> tiktoken.Encoding:
    """An encoder for the byte-level vocabulary with this JSON definition."""
    told = json.loads(definition)
    split = told["pre_tokenizer"] or {}
    if told["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("not a plain byte-level vocabulary")
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in told["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def pack_section(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    """A section: the document table and the token ids in blocks of about equal size."""
    known = np.array([d is not None for d in doc_ids])
    table = known.tobytes() + np.array([d or 0 for d in doc_ids], "<i8").tobytes() + np.array(counts, "<u4").tobytes()
    blocks = np.array_split(ids, -(-len(ids) // BLOCK_IDS))
    return TABLE.pack(MARK, len(doc_ids), crc32(table)) + table + b"".join(map(encode_block, blocks))


def unpack_section(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The ids of a section's documents, how many token ids each has, and all these token ids. Raises
    ValueError if anything is damaged."""
    mark, n, check = TABLE.unpack_from(data)
    at = TABLE.size + 13 * n
    table = data[TABLE.size:at]
    if mark != MARK or crc32(table) != check:
        raise ValueError("damaged table of documents")
    doc_ids = np.frombuffer(table, "<i8", n, n).tolist()
    blocks = []
    while at < len(data):
        blocks.append(decode_block(data[at:]))
        at += HEADER.size + HEADER.unpack_from(data, at)[1]
    return [d if k else None for d, k in zip(doc_ids, table[:n])], np.frombuffer(table, "<u4", n, 9 * n).astype(np.int64), np.concatenate(blocks)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode the whole texts of `docs` (doc_id long, text) with a byte-level vocabulary, append `end_id` to
    each, and write them in ascending doc_id order to files in `folder`, which all executors share.
    Returns the sections: part (numbers the files in order), path, offset, size, first (token ids
    before it in the file) and ids.

    A null text counts as empty, a null doc_id comes first, and rows with the same doc_id are ordered
    by a hash of their text. Special strings inside texts become the vocabulary's special ids. A task
    that runs again writes a new file, and only finished ones are returned; no rows give no files.
    """
    spark, target = docs.sparkSession, store_path(docs.sparkSession, folder)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = min(MOST_PARTS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, part = byte_pairs(definition.value), TaskContext.get().partitionId()
        path = f"{target}/{part:06d}-{uuid.uuid4().hex}.ids"
        store, local = fs.FileSystem.from_uri(path)
        doc_ids, counts, texts, sections, waiting, first = [], [], [], [], 0, 0
        store.create_dir(local.rpartition("/")[0])
        with store.open_output_stream(local, compression=None) as out:
            def flush() -> None:
                at = out.tell()
                size = out.write(pack_section(doc_ids, counts, np.concatenate(texts)))
                sections.append((part, path, at, size, first, waiting))
                for done in (doc_ids, counts, texts):
                    done.clear()

            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(vocabulary.encode_to_numpy(text.as_py(), allowed_special="all"), np.uint32(end_id))
                    doc_ids.append(doc_id)
                    counts.append(len(ids))
                    texts.append(ids)
                    waiting += len(ids)
                    if waiting >= SECTION_IDS:
                        flush()
                        first, waiting = first + waiting, 0
            if doc_ids:
                flush()
        if sections:
            names = ("part", "path", "offset", "size", "first", "ids")
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "part" else None) for n, c in zip(names, zip(*sections))], names)

    ordered = rows.repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, SECTION))


def read_token_files(sections: DataFrame) -> DataFrame:
    """The documents in `sections`: doc_id, start (token ids of all documents before it) and ids, the
    token ids as little-endian 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, so at most MOST_PARTS.
    files = sections.groupBy("part").agg(F.sum("ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, local = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(local) as source:
                    doc_ids, counts, ids = unpack_section(source.read_at(row["size"], row["offset"]))
                ends = np.cumsum(counts)
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int64))
                values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                starts = pa.array(ends - counts + row["first"] + row["before"])
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), starts, values.cast(pa.binary())], ["doc_id", "start", "ids"])

    placed = sections.join(F.broadcast(files), "part")
    return placed.repartition(max(1, min(sections.count(), MOST_PARTS))).mapInArrow(read, "doc_id long, start long, ids binary")
