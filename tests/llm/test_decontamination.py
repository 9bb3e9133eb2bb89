import random
import re

from moodwire.llm.decontamination import SEEDS, benchmark_overlaps, drop_contaminated
from tests.llm.helpers import ODD, documents, prose


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_replaced_words_are_tolerated(spark, monkeypatch):
    rng = random.Random(8)
    bench = [prose(rng, n) for n in (15, 40, 60)] + [None, "too short"]
    changed = bench[1].split()
    changed[10], changed[22], changed[30] = "altered", "altered", "altered"
    texts = [prose(rng, 50) + " " + bench[0] + " " + prose(rng, 50), " ".join(changed), bench[2].upper().replace(".", " !"),
             " ".join(x if i % 3 else "new" for i, x in enumerate(bench[2].split())), prose(rng, 100)]
    docs = documents(spark, [*texts, *ODD], clashing=True)
    want = [(0, 0), (1, 1), (2, 2)]
    assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, items(spark, bench)).collect()) == want
    monkeypatch.setattr("moodwire.llm.decontamination.BROADCAST_SEEDS", 0)  # as for a large benchmark
    assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, items(spark, bench)).collect()) == want
    kept = drop_contaminated(docs, items(spark, bench))
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_excerpts_from_the_middle_of_an_item(spark):
    rng = random.Random(9)
    item = prose(rng, 80).split()
    excerpts = [item[30:30 + n] for n in (9, 13, 16, 20)]
    docs = documents(spark, [" ".join([prose(rng, 40), *x, prose(rng, 40)]) for x in excerpts])
    assert sorted(r["doc_id"] for r in benchmark_overlaps(docs, items(spark, [" ".join(item)])).collect()) == [1, 2, 3]


def test_empty_tables(spark):
    docs = documents(spark, ["some text"])
    assert benchmark_overlaps(docs.limit(0), items(spark, ["a b c d e f g h i"])).count() == 0
    assert drop_contaminated(docs, items(spark, [])).count() == 1


def shares(text, item):
    """The largest share of equal words in an overlap around any seed, found by comparing all places."""
    a, b = (re.findall(r"[^\W_]+", x.lower()) for x in (text, item))
    best = 0
    for i in range(len(a) - 7):
        for j in range(len(b) - 7):
            if any(all(a[i + k] == b[j + k] for k in range(8) if mask[k] == "1") for mask in SEEDS):
                same = [0 <= i - j + k < len(a) and a[i - j + k] == b[k] for k in range(max(0, j - 9), min(len(b), j + 17))]
                at, least = j - max(0, j - 9), min(13, len(b))
                best = max([best, *(sum(same[x:y]) / (y - x) for x in range(at + 1) for y in range(at + 8, len(same) + 1) if y - x >= least)])
    return best


def test_equals_comparing_all_places(spark):
    rng = random.Random(12)
    bench = [" ".join(rng.choices("abc", weights=[6, 1, 1], k=rng.randint(5, 40))) for _ in range(12)]
    texts = [" ".join(rng.choices("abc", weights=[6, 1, 1], k=rng.randint(0, 50))) for _ in range(25)]
    found = benchmark_overlaps(documents(spark, texts), items(spark, bench)).collect()
    want = {(d, i): share for d, text in enumerate(texts) for i, item in enumerate(bench) if (share := shares(text, item)) >= 0.8}
    assert {(r["doc_id"], r["item_id"]): round(r["equal"], 9) for r in found} == {k: round(v, 9) for k, v in want.items()}
    assert want


def test_one_word_repeated_over_and_over(spark):
    docs = documents(spark, ["word " * 30_000, "word " * 9])
    assert [r["doc_id"] for r in benchmark_overlaps(docs, items(spark, ["Word, " * 500])).collect()] == [0]
