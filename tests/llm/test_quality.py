import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from moodwire.llm.quality import SHARES, drop_low_quality, quality_verdicts, robust_estimates
from tests.llm.helpers import ODD, documents, prose


def counts(text):
    """The counts of a text, worked out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_whole_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["x", " ", "", "x y", "#|"]) for _ in range(8)) for _ in range(20)] + ["a b c a b c a", "a a a a", "a a a", *ODD]
    docs = documents(spark, texts, clashing=True)
    found = Counter(tuple(r) for r in quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    want = Counter()
    for r in docs.select("doc_id", "text").collect():
        c = counts(r["text"])
        want[(r["doc_id"], *c, c[0] < 50 or 100 * c[4] > 50 * c[0])] += 1
    assert found == want


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(10)
    clean = [prose(rng, rng.randint(60, 300)) for _ in range(300)]
    junk = [" ".join(w + rng.choice(["###", "$$$"]) for w in prose(rng, 200).split()) for _ in range(60)]
    docs = documents(spark, clean + junk, clashing=True)
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & set(range(300, 360)) and len(ids) >= 297


def test_small_sources_are_judged_by_their_language(spark):
    rng = random.Random(11)
    junk = " ".join(w + rng.choice(["###", "$$$"]) for w in prose(rng, 200).split())
    rows = [(i, prose(rng, rng.randint(60, 300)), "en", "web") for i in range(250)]
    rows += [(900, junk, "en", "rare"), (901, prose(rng, 150), "en", "rare"), (902, junk, "xx", "alone"), (903, junk, None, None)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in found.where("doc_id >= 900").collect()}
    assert kept == {900: False, 901: True, 902: False, 903: False}


def test_empty_table_and_unknown_groups(spark):
    assert quality_verdicts(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(i, prose(random.Random(i), 80), None, None) for i in range(5)], "doc_id long, text string, lang string, source string")
    assert quality_verdicts(rows).where("kept").count() == 5


def test_estimates_equal_trying_every_subset(spark):
    """Of twelve rows, the nine with the smallest determinant give the centre and the spread."""
    rng, least = np.random.default_rng(12), np.diag([x ** 2 for _, x in SHARES.values()])
    groups = {}
    for cell in "abc":
        near, far = rng.normal(1, 0.1, (9, 4)), rng.normal(3, 0.5, (3, 4))
        groups[cell] = np.concatenate([near, far])
    rows = spark.createDataFrame([(cell, *map(float, x)) for cell, points in groups.items() for x in points], ["cell", *SHARES])
    found = {r["cell"]: r for r in robust_estimates(rows, lambda cells: cells).collect()}
    assert set(found) == set(groups)
    for cell, points in groups.items():
        def spread(subset):
            return np.cov(points[list(subset)].T, bias=True) + least

        best = min(combinations(range(12), 9), key=lambda subset: np.linalg.det(spread(subset)))
        lower = np.linalg.cholesky(spread(best))
        assert np.allclose([found[cell][f"m_{i}"] for i in range(4)], points[list(best)].mean(axis=0))
        assert np.allclose([[found[cell][f"l_{i}_{j}"] if j <= i else 0 for j in range(4)] for i in range(4)], lower)
