"""Text functions: cleaning, hashtags, sentence splitting and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming: Unicode White_Space plus the ASCII separators U+001C-U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_TRIM = rf"(?U)^{_WS}+|{_WS}+$"
# A sentence: a maximal run of characters other than . ! ? and line feed, with its closing marks.
SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*"
# Scorer tokens: runs of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Tracking tokens and hashtag words: runs of Unicode letters, digits or underscore.
TAG_WORD_PATTERN = r"[\p{L}\p{N}_]+"
# A mention: '@' and the ASCII word characters after it.
MENTION_PATTERN = r"@[A-Za-z0-9_]*"
# Words that flip the polarity of the token after them.
NEGATIONS = ("not", "no", "never")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _TRIM, "")


def clean_text(text: Column, strip_mentions: bool = False) -> Column:
    """Text as the scorer sees it: every '#' removed, the tag word kept.

    Mentions are kept by default. With ``strip_mentions`` every '@' and the
    ASCII letters, digits and underscores after it are removed first.
    """
    if strip_mentions:
        text = F.regexp_replace(text, MENTION_PATTERN, "")
    return F.replace(text, F.lit("#"), F.lit(""))


def hashtags_from_text(text: Column) -> Column:
    """Hashtag words parsed from text, in order, repeats and case kept."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("#(" + TAG_WORD_PATTERN + ")"), F.lit(1)),
                      F.array().cast("array<string>"))


def hashtags(entities: Column, text: Column) -> Column:
    """Hashtag words from the feed's entities, or from text when those are missing."""
    from_entities = F.filter(F.transform(entities, lambda e: e["text"]), lambda t: t.isNotNull())
    return F.when(entities.isNotNull(), from_entities).otherwise(hashtags_from_text(text))


def split_sentences(cleaned: Column) -> Column:
    """Sentences of cleaned text, trimmed, empty ones dropped; [] for null text."""
    pieces = F.regexp_extract_all(cleaned, F.lit(SENTENCE_PATTERN), F.lit(0))
    trimmed = F.transform(pieces, strip_ws)
    return F.coalesce(F.filter(trimmed, lambda s: s != ""), F.array().cast("array<string>"))


def tokenize(sentence: Column) -> Column:
    """Lower-case word tokens of a sentence, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD_PATTERN), F.lit(0))


def tracking_tokens(text: Column) -> Column:
    """Distinct lower-case tokens a tracker term is matched against; '#' and '@' ignored."""
    return F.array_distinct(F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TAG_WORD_PATTERN), F.lit(0)),
        F.array().cast("array<string>")))


def term_words(term: Column) -> Column:
    """The words of a tracker term, split on white space."""
    return F.filter(F.split(term, r"(?U)\s+"), lambda w: w != "")


def is_word(s: str, underscore: bool = True) -> bool:
    """True when ``s`` is one token: letters or digits (and underscore if allowed)."""
    return bool(s) and all(ch.isalnum() or (underscore and ch == "_") for ch in s)


def word_alternation(words) -> str:
    """A regular expression matching exactly the given words, shaped as a trie
    so a match attempt compares few characters at each position."""
    tree: dict = {}
    for word in sorted(set(words)):
        node = tree
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node: dict) -> str:
        ends = "" in node
        alts = [ch + build(child) for ch, child in sorted(node.items()) if ch]
        if not alts:
            return ""
        body = alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"
        if ends:
            return body + "?" if len(alts) == 1 and len(alts[0]) == 1 else "(?:" + body + ")?"
        return body

    return build(tree)


def find_words(lowered: Column, words, word_chars: str = r"\p{L}\p{N}_") -> Column:
    """Occurrences of the given whole tokens in lower-cased text, in order."""
    if not words:
        return F.array().cast("array<string>")
    pattern = rf"(?<![{word_chars}])(?:{word_alternation(words)})(?![{word_chars}])"
    return F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))


def find_scored_words(lowered: Column, words, negations=NEGATIONS) -> Column:
    """Occurrences of the given whole letter-or-digit tokens in lower-cased text,
    each with the negation token right before it when there is one ('not bad')."""
    if not words:
        return F.array().cast("array<string>")
    wc = r"\p{L}\p{N}"
    neg = "|".join(sorted(negations))
    pattern = rf"(?<![{wc}])(?:(?:{neg})[^{wc}]+)?(?:{word_alternation(words)})(?![{wc}])"
    return F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))
