"""Remove passages that occurred before, in the same document or an earlier one.

Each text is cut at sentence and line ends, and in long sentences after words that their hashes
select. Runs between these cuts that hold enough words are hashed. Where a hash occurs more than once in the corpus, the occurrence in the smallest
(doc_id, position) stays, and what any other occurrence covers is removed. Of a passage that starts
or ends inside a sentence, the few words before its first cut and after its last one stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from moodwire.llm.tables import broadcast_small, row_key, saved

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
WORD = re.compile(r"\S+\s*")
WINDOW = 16
"""Most words between two cuts. With runs of `min_words`, every repeated passage of at least
`min_words` + 2 * WINDOW - 1 words is found, wherever it starts and ends."""


def word_cuts(words: list[str]) -> set[int]:
    """The numbers of words after which the words themselves ask for a cut: at sentence ends, and in
    every window of words without one after the word with the smallest hash. The words of a window
    decide alone, so the same passage is cut alike wherever it stands."""
    ends = [i for i, word in enumerate(words, 1) if word[-1] in ".!?"]
    cuts, start = set(ends), 0
    for end in [*ends, len(words) + 1]:
        if end - 1 - start >= WINDOW:
            hashes = [crc32(word.encode("utf-8", "surrogatepass")) for word in words[start:end - 1]]
            least = -1
            for last in range(WINDOW - 1, len(hashes)):
                if least <= last - WINDOW:
                    least = min(range(last, last - WINDOW, -1), key=hashes.__getitem__)
                elif hashes[last] <= hashes[least]:
                    least = last
                cuts.add(start + least + 1)
        start = end
    return cuts


def sentences(text: str, cuts: set[int] | None = None) -> list[tuple[int, int, list[str]]]:
    """(start, end, words) of each sentence, line or part of one; together they cover the text without
    gaps. `cuts` are the text's word cuts, if known."""
    cuts = word_cuts(text.split()) if cuts is None else cuts
    found, start, count = [], 0, 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        words = text[start:end].split()
        inner = [i for i in range(1, len(words)) if count + i in cuts]
        if inner:
            ends, at = [m.end() for m in WORD.finditer(text, start, end)], 0
            for i in inner:
                found.append((start, ends[i - 1], words[at:i]))
                start, at = ends[i - 1], i
            found.append((start, end, words[at:]))
        elif words:
            found.append((start, end, words))
        start, count = end, count + len(words)
    return found


def runs(text: str, min_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of the runs: from each cut forward and from each backward, the shortest run
    with at least `min_words` words. Where it ends at a mere line end, the shortest that ends at a word
    cut is added, so that spacing and line ends don't matter."""
    cuts = word_cuts(text.split())
    parts = sentences(text, cuts)
    joined = [" ".join(words).encode("utf-8", "surrogatepass") for _, _, words in parts]
    total = [0]
    for _, _, words in parts:
        total.append(total[-1] + len(words))
    fixed = [n in cuts for n in total]
    pairs, last = set(), 0
    for first in range(len(parts)):
        while last < len(parts) and total[last] - total[first] < min_words:
            last += 1
        if total[last] - total[first] < min_words:
            break
        pairs.add((first, last))
        if not fixed[last] and (further := next((i for i in range(last, len(total)) if fixed[i]), None)):
            pairs.add((first, further))
    first = 0
    for last in range(1, len(total)):
        while total[last] - total[first + 1] >= min_words:
            first += 1
        if total[last] - total[first] >= min_words:
            pairs.add((first, last))
            if not fixed[first] and (further := next((i for i in range(first, 0, -1) if fixed[i]), None)):
                pairs.add((further, last))
    for first, last in pairs:
        yield xxhash.xxh64_intdigest(b" ".join(joined[first:last])), parts[first][0], parts[last - 1][1]


def with_ties(docs: DataFrame) -> DataFrame:
    """The rows of `docs` as structs (row), with doc_id, text, and `tie`, which tells documents with the
    same doc_id apart: a hash of the text for those, else 0, which costs nothing where it is stored."""
    keys = docs.select(row_key(docs).alias("key")).select("key.*")
    shared = keys.groupBy("doc_id").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low < high")
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"), docs["text"]).select("row", "key.*", "text")
    again = broadcast_small(saved(shared.select(F.struct("doc_id").alias("same"), F.lit(1).alias("again"))))
    return rows.withColumn("same", F.struct("doc_id")).join(again, "same", "left").select(
        "row", "doc_id", F.when(F.col("again").isNotNull(), F.col("text_hash")).otherwise(0).alias("tie"), "text")


def sentence_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """All runs of the texts of `docs` (doc_id, tie, text): doc_id, tie, run, start, end (character positions)."""
    kind = dict(docs.dtypes)["doc_id"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for low in range(0, len(batch), 1000):
                rows, found = [], []
                for i in range(low, min(low + 1000, len(batch))):
                    got = list(runs(texts[i].as_py() or "", min_words))
                    found += got
                    rows += [i] * len(got)
                at = pa.array(rows, pa.int64())
                hashes, starts, ends = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("tie").take(at),
                     pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                    ["doc_id", "tie", "run", "start", "end"])

    return docs.select("doc_id", "tie", "text").mapInArrow(compute, f"doc_id {kind}, tie long, run long, start int, end int")


@F.pandas_udf(StringType())
def without(texts: pd.Series, covered: pd.Series) -> pd.Series:
    """Each text without the (start, end) ranges listed for it; null where there are none."""
    def cut(text: str | None, ranges) -> str | None:
        if text is None or ranges is None:
            return None
        kept, at = [], 0
        for r in sorted(ranges, key=lambda r: (r["start"], r["end"])):
            if r["start"] > at:
                kept.append(text[at:r["start"]])
            at = max(at, r["end"])
        return "".join([*kept, text[at:]])

    return pd.Series([cut(t, c) for t, c in zip(texts, covered)], dtype=object)


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """`docs` (doc_id, text) with repeated passages cut out of `text`, and the column
    `removed_chars` (int), the number of characters removed, added or replaced.

    All rows and other columns stay. What isn't removed keeps its exact characters; a text that
    is repeated as a whole becomes empty. Null texts stay null. Rows equal in doc_id and text are
    one document and get the same result; a null doc_id comes before all others.
    """
    rows = with_ties(docs)
    found = sentence_runs(rows, min_words)
    # Hashes alone are counted first: few occur twice, and only those move with their places.
    again = saved(found.join(found.groupBy("run").count().where("count > 1").select("run"), "run"))
    place = F.struct("doc_id", "tie", "start")
    first = again.groupBy("run").agg(F.min(place).alias("first"))
    repeated = again.join(first, "run").where(~place.eqNullSafe(F.col("first")))
    covered = repeated.groupBy(F.struct("doc_id", "tie").alias("key")).agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    joined = rows.select("row", F.struct("doc_id", "tie").alias("key")).join(covered, "key", "left")
    cut = joined.withColumn("cut", without(F.when(F.col("covered").isNotNull(), F.col("row.text")), F.col("covered")))
    changed = {"text": F.coalesce("cut", "row.text"), "removed_chars": F.coalesce(F.length("row.text") - F.length("cut"), F.lit(0))}
    kept = {name: F.col("row")[name] for name in docs.columns}
    return cut.select(*(value.alias(name) for name, value in (kept | changed).items()))
