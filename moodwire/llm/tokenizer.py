"""Loading a tokenizer in executors, and encoding distinct words with it.

The tokenizers handled here drop white space before they merge, so the tokens of a text are those
of its words one after the other, and any white space is a safe place to cut a text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from moodwire.llm.tables import word_blocks

BATCH_BYTES = 1 << 20
GROUP_BYTES = 4 << 20


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with this JSON definition, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apart = [x.ids for x in tokenizer.encode_batch(["ab", "c."], add_special_tokens=False)]
    if tokenizer.encode("ab \n c.", add_special_tokens=False).ids != apart[0] + apart[1]:
        raise ValueError("the tokens of a text depend on its white space; such tokenizers are not supported")
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
    """Each word with its token ids, encoded in batches of about equal bytes."""
    batch, size = [], 0
    for word in [*words, None]:
        if batch and (word is None or size + len(word) > BATCH_BYTES):
            found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in batch], add_special_tokens=False)
            yield from zip(batch, (x.ids for x in found))
            batch, size = [], 0
        if word is not None:
            batch.append(word)
            size += len(word)


def word_groups(texts: pa.Array) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The words of a batch of texts as (position of the text, words in order), in groups of about
    equal bytes. A long text is spread over several entries and groups; null texts have none."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for words in word_blocks((text.as_py() or "").encode("utf-8", "surrogatepass")):
            group.append((i, words))
            size += sum(map(len, words))
            if size >= GROUP_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group
