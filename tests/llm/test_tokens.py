import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodwire.llm import token_counts
from moodwire.llm.bpe import BytePairCoder, frequent_words
from moodwire.llm.lexicon import Lexicon, build
from moodwire.llm.runs import tokenizer_file
from moodwire.llm.token_counts import count_texts, token_count
from tests.llm.helpers import ODD, documents, prose

TEXTS = [*ODD, *(prose(random.Random(i), 200) for i in range(5)), "don't we'll it's", "a b c\x1cd", "é ́x", "<|startoftext|>a<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def test_ids_and_decoded_text_equal_the_tokenizers(spark, tokenizer):
    docs = documents(spark, TEXTS, clashing=True)
    coder = BytePairCoder(docs, tokenizer_file())
    rows = docs.select("text", coder.encode(F.col("text")).alias("ids")).withColumn("decoded", coder.decode(F.col("ids"))).withColumn(
        "both", coder.round_trip(F.col("text"))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert (r["both"]["ids"], r["both"]["decoded"]) == (ids, r["decoded"])


def test_encoding_with_an_empty_lexicon(spark, tokenizer):
    docs = documents(spark, ["some words"])
    coder = BytePairCoder(docs.limit(0), tokenizer_file())
    assert docs.select(coder.encode(F.col("text"))).first()[0] == tokenizer.encode("some words", add_special_tokens=False).ids


def test_counts_equal_the_tokenizers(spark, tokenizer):
    found = documents(spark, TEXTS).select("text", token_count(spark, F.col("text"), tokenizer_file()).alias("n")).collect()
    assert [r["n"] for r in found] == [len(tokenizer.encode(r["text"] or "", add_special_tokens=False)) for r in found]


def test_counts_when_few_words_are_remembered(monkeypatch, tokenizer):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 20)
    texts = [prose(random.Random(i), 50) for i in range(9)]
    with open(tokenizer_file(), encoding="utf-8") as source:
        found = count_texts(pa.array(texts), source.read())
    assert found.to_pylist() == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def test_frequent_words(spark):
    docs = documents(spark, ["b a a d", "a b c d", None, "x" * 40 + " " + "x" * 40])
    assert sorted(frequent_words(docs, 9)) == [b"a", b"b", b"d"]
    assert frequent_words(docs, 2) == [b"a"]  # two more words are equally frequent


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(11)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))).encode() for _ in range(300)})
    inside, outside = words[::2], [*words[1::2], b"d", b"a" * 40]
    lexicon = Lexicon(build((w, [i, i + 1][:i % 3]) for i, w in enumerate(inside)))
    assert lexicon.find(inside).tolist() == list(range(len(inside)))
    assert set(lexicon.find(outside)) == {-1}
    assert lexicon.lengths.tolist() == [min(i % 3, 2) for i in range(len(inside))]
    assert len(lexicon.ends) < len({w[:n] for w in inside for n in range(len(w) + 1)})  # endings are shared
    assert Lexicon(build([])).find([b"a"]).tolist() == [-1]
    assert lexicon.find([]).dtype == np.int32
