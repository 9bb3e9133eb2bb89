"""Count the tokens of whole texts without sending token ids back to Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F

from moodwire.llm.tokenizer import encode_words, load_tokenizer, word_groups

KNOWN_WORDS = 800_000
"""Most word lengths an executor process remembers; beyond that it starts afresh."""
SHORT_WORD = 64
known_lengths: dict[str, dict[bytes, int]] = {}


def count_texts(texts: pa.Array, definition: str) -> pa.Array:
    """The number of tokens of each text, 0 for null. Texts are cut at white space into groups of
    about equal bytes, and each distinct word of a group is encoded once."""
    tokenizer, known = load_tokenizer(definition), known_lengths.setdefault(definition, {})
    counts = np.zeros(len(texts), np.int64)
    for group in word_groups(texts):
        unseen = {w for w in set().union(*(words for _, words in group)) if w not in known}
        if len(known) + len(unseen) > KNOWN_WORDS:
            known.clear()
            unseen = set().union(*(words for _, words in group))
        known.update((word, len(ids)) for word, ids in encode_words(tokenizer, unseen))
        for i, words in group:
            counts[i] += sum(map(known.__getitem__, words))
        for word in unseen:
            if len(word) > SHORT_WORD:
                del known[word]
    return pa.array(counts)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens (long) that the tokenizer gives for each whole text, without special
    tokens around it. Null and empty texts have 0; special strings inside texts count as the
    tokenizer's own tokens."""
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield count_texts(texts, definition.value)

    return count(text)
