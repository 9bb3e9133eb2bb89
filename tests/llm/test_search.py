import math
import random
import re
from collections import Counter

import pytest

from moodwire.llm.search import rank_documents, share_sums
from tests.llm.helpers import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """Every document scored for every item, one by one."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [c.total() for _, c in counted]
    n, total, having = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), size in zip(counted, sizes):
            norm = 50 + 50 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * norm)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        found += [(item_id, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return Counter(found)


@pytest.mark.parametrize("batch_terms", [200_000, 20])
def test_ranks_equal_one_by_one_scoring(spark, monkeypatch, batch_terms):
    monkeypatch.setattr("moodwire.llm.search.BATCH_TERMS", batch_terms)  # few words at a time: as for very many queries
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdéß3") for _ in range(rng.randint(1, 3))) for _ in range(80)]
    texts = [" ".join(rng.choice(words) + rng.choice(["", ".", "!", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    docs = documents(spark, [*texts, texts[3], texts[3], *ODD], clashing=True)
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12))).upper()) for i in range(25)] + [(90, None), (91, ""), (92, "zzzz"), (3, "same id b"), (None, "ab")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = rank_documents(docs, table, 10)
    assert Counter(map(tuple, found.drop("text_hash").collect())) == ranked([tuple(r) for r in docs.select("doc_id", "text").collect()], items, 10)


def test_shared_sets_are_summed_once():
    rng = random.Random(5)
    common = list(range(8))
    queries = [[*common, *rng.sample(range(8, 60), 4)] for _ in range(30)] + [[7], [1, 2]]
    shared = share_sums(queries, 60)
    layers, nodes = shared.layers()
    assert len(shared.left) < sum(len(q) - 1 for q in queries) / 2
    value = [rng.random() for _ in range(60)] + [0.0] * (nodes - 60)
    for results, left, right in layers:
        for n, a, b in zip(results, left, right):
            value[n] = value[a] + value[b]
    assert [round(value[n], 9) for n in shared.queries] == [round(sum(value[t] for t in q), 9) for q in queries]


def test_empty_tables(spark):
    docs, items = documents(spark, ["some text"]), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
