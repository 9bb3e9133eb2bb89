"""Small corpora that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = {"row": "r", "key": "k", "text_hash": "t", "fp": "f", "cut": "c", "covered": "v", "size": "s", "bin": "b", "cell": "e", "words": "w"}
"""Extra columns named like the operators' own."""


def prose(rng: random.Random, words: int) -> str:
    """Made-up sentences of random words."""
    out = []
    for i in range(words):
        word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 7)))
        out.append(word + (". " if rng.random() < 0.12 or i == words - 1 else " "))
    return "".join(out).strip()


def documents(spark, texts, clashing: bool = False):
    """A documents table; an item is a text or (doc_id, text)."""
    rows = [(x if isinstance(x, tuple) else (i, x)) for i, x in enumerate(texts)]
    extra = CLASHING if clashing else {}
    schema = SCHEMA + "".join(f", `{name}` string" for name in extra)
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), *extra.values()) for i, t in rows], schema)


ODD = [None, "", " \n\t ", "one", "Zwölf Boxkämpfer jagen 'VIKTOR' — 12,5 €!", "same words here again", "same words here again",
       (None, "a row without an id"), (4, "an id that is there twice"), (4, "an id that is there twice"), (4, "but not with this text"),
       "x" * 5000, "word " * 30_000, "<|endoftext|> #$%&|<> \x00 İstanbul ΑΣ"]
