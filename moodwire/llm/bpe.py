"""Encode texts with a byte-pair vocabulary and decode them again.

The corpus's frequent words are merged once and compiled into a lexicon that every executor maps
into memory. A word outside it is merged by the tokenizer itself, so the ids are exact for any text.
"""

from __future__ import annotations

import io
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from moodwire.llm.lexicon import Lexicon, build
from moodwire.llm.shared import share_file
from moodwire.llm.tables import saved
from moodwire.llm.tokenizer import encode_words, load_tokenizer, word_groups

LEXICON_WORDS = 100_000
"""Frequent words that the lexicon holds."""
LEXICON_WORD_BYTES = 32
KNOWN_WORDS = 400_000
"""Most words an executor process remembers besides; beyond that it starts afresh."""
MOST_COUNTED = 100_000
"""Words that occur at least this often are equally frequent."""
COUNTED_WORDS = 300_000
"""Distinct words that a task counts before it hands its counts on."""
DECODED_TEXTS = 200
"""Texts decoded at a time."""
CODED_TEXTS = 1000
"""Texts whose ids and decoded text are handed on at a time."""


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[bytes]:
    """At most `size` of the most frequent words of up to 32 bytes in all of `docs` (text): all words
    that occur at least so often. Words that occur once are never frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for group in word_groups(batch.column(0)):
                for _, words in group:
                    counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield packed()
                    counts.clear()
        yield packed()

    counted = docs.select("text").mapInArrow(count, "word binary, n long").where(F.octet_length("word") <= LEXICON_WORD_BYTES)
    repeated = saved(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    # The driver reads no more than `size` words: those above the least count that few enough reach.
    sizes = repeated.groupBy(F.least("n", F.lit(MOST_COUNTED)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    least, total = MOST_COUNTED + 1, 0
    for row in sizes:
        total += row["words"]
        if total > size:
            break
        least = row["n"]
    return [bytes(row["word"]) for row in repeated.where(F.col("n") >= least).select("word").collect()]


class WordIds:
    """Token ids by word: those of the lexicon and of the other words met so far."""

    def __init__(self, definition: str, lexicon_file: str):
        self.tokenizer = load_tokenizer(definition)
        self.lexicon = Lexicon(np.load(SparkFiles.get(lexicon_file), mmap_mode="r"))
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.lengths, self.ids = np.array(self.lexicon.lengths), np.array(self.lexicon.ids)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def learn(self, words: set[bytes]) -> None:
        """Find the ids of new words: in the lexicon, else by merging."""
        new = list(words)
        found = self.lexicon.find(new)
        self.places.update((w, p) for w, p in zip(new, found.tolist()) if p >= 0)
        unseen, ids = [], []
        for word, got in encode_words(self.tokenizer, (w for w, p in zip(new, found) if p < 0)):
            unseen.append(word)
            ids.append(got)
        self.places.update(zip(unseen, range(len(self.lengths), len(self.lengths) + len(unseen))))
        self.lengths = np.append(self.lengths, np.fromiter(map(len, ids), np.int32, len(ids)))
        self.ids = np.append(self.ids, np.fromiter((x for got in ids for x in got), np.int32))
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def encode(self, words: list[bytes]) -> np.ndarray:
        """The ids of known words, one after the other."""
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[at].astype(np.int64)
        shift = self.starts[at] - (np.cumsum(lengths) - lengths)
        return self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=1)
def word_ids(definition: str, lexicon_file: str) -> WordIds:
    return WordIds(definition, lexicon_file)


def encode_texts(texts: pa.Array, known: WordIds) -> pa.Array:
    """The token ids of each text; none for null."""
    parts, counts = [], np.zeros(len(texts) + 1, np.int64)
    for group in word_groups(texts):
        distinct = set().union(*(words for _, words in group))
        unseen = {w for w in distinct if w not in known.places}
        if len(known.places) + len(unseen) > KNOWN_WORDS:
            known.forget()
            unseen = distinct
        known.learn(unseen)
        for i, words in group:
            parts.append(known.encode(words))
            counts[i + 1] += len(parts[-1])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(values, pa.int32()))


@lru_cache(maxsize=1)
def token_texts(definition: str) -> pa.Array:
    tokenizer = load_tokenizer(definition)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])


def decode_ids(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of ids, joined by spaces."""
    parts = []
    for low in range(0, len(lists), DECODED_TEXTS):
        part = lists.slice(low, DECODED_TEXTS)
        lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(part.flatten())), " "))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


class BytePairCoder:
    """Encodes and decodes text columns with the tokenizer of `tokenizer_file`.

    `docs` (text) are the texts whose frequent words the lexicon holds; they decide the speed, not
    the result. An empty table gives an empty lexicon. Token ids leave out special tokens around a
    text; null and empty texts have none. Decoded text is the tokens joined by spaces, special ones
    included.
    """

    def __init__(self, docs: DataFrame, tokenizer_file: str):
        spark: SparkSession = docs.sparkSession
        with open(tokenizer_file, encoding="utf-8") as source:
            text = source.read()
        words, packed = frequent_words(docs), io.BytesIO()
        np.save(packed, build(encode_words(load_tokenizer(text), words)))
        self.definition = spark.sparkContext.broadcast(text)
        self.lexicon_file = f"lexicon-{uuid.uuid4().hex[:12]}.npy"
        spark.sparkContext.addFile(share_file(spark, self.lexicon_file, packed.getvalue()))

    def encode(self, text: Column) -> Column:
        """The token ids (array of int) of each whole text."""
        return self.round_trip(text, decoded=False)["ids"]

    def decode(self, ids: Column) -> Column:
        """The text of token ids."""
        definition = self.definition

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for lists in batches:
                yield decode_ids(lists, token_texts(definition.value))

        return decode(ids)

    def round_trip(self, text: Column, decoded: bool = True) -> Column:
        """A struct of the token ids of each whole text (ids) and the text they decode to (decoded),
        in one pass over the texts."""
        definition, file = self.definition, self.lexicon_file

        @F.arrow_udf("ids array<int>, decoded string")
        def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (batch.slice(low, CODED_TEXTS) for batch in batches for low in range(0, len(batch), CODED_TEXTS)):
                ids = encode_texts(texts, word_ids(definition.value, file))
                back = decode_ids(ids, token_texts(definition.value)) if decoded else pa.nulls(len(ids), pa.string())
                yield pa.StructArray.from_arrays([ids, back], ["ids", "decoded"])

        return code(text)
