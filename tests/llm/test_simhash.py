import random

import pytest

from moodwire.llm.components import components
from moodwire.llm.simhash import drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicate_groups
from tests.llm.helpers import ODD, documents, prose


def groups_by_comparison(rows, max_bits):
    """Smallest id of each row's group, from comparing all pairs."""
    prints = [fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, format(p, "016x"), ids[g]) for (i, _), p, g in zip(rows, prints, group)), key=str)


def found_groups(docs, max_bits=3):
    return sorted(((r["doc_id"], format(r["fp"] & (1 << 64) - 1, "016x"), r["component_id"]) for r in near_duplicate_groups(docs, 3, max_bits).collect()), key=str)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(30):
        words = prose(rng, 300).split()
        texts.append(" ".join(words))
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = documents(spark, [*texts, *ODD[:11]], clashing=True)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for max_bits in (2, 3, 5):
        assert found_groups(docs, max_bits) == groups_by_comparison(rows, max_bits)


def test_links_between_random_fingerprints(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), n)) for v in values for n in (1, 2, 3, 4)]
    signed = sorted({v - (v >> 63 << 64) for v in values})
    found = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).distinct().collect()
    mask = (1 << 64) - 1
    assert sorted(map(tuple, found)) == [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3]


def test_fingerprint_of_few_words():
    assert fingerprint(None) == fingerprint(" \t\n") == 0
    assert fingerprint("One  two") == fingerprint("one two") != fingerprint("one two")


def test_long_texts_are_read_in_blocks(monkeypatch):
    from moodwire.llm import simhash, tables

    text = prose(random.Random(3), 2000)
    whole = fingerprint(text)
    monkeypatch.setattr(simhash, "word_blocks", lambda data: tables.word_blocks(data, 50))
    assert fingerprint(text) == whole


@pytest.mark.parametrize("edges, want", [
    ([], set()),
    ([(1, 1)], set()),
    ([(1, 2), (2, 1), (2, 3), (9, 8)], {(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)}),
    ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 60)], {(i, 0) for i in range(41)} | {(i, 50) for i in [*range(50, 60), 100]}),
])
def test_components(spark, edges, want):
    assert {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == want


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(7, "a b c d"), (3, "A b c d"), (5, "other words stay here"), (5, "other words stay here"), (9, None), (8, "")], clashing=True)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 8]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
