import random

from moodwire.llm.toxicity import predict_toxicity
from tests.llm.helpers import ODD, documents, prose


def corpus(spark, n=400):
    """Made-up texts; every fourth has words that only toxic ones have, some with changing endings."""
    rng, rows, labels = random.Random(14), [], []
    for i in range(n):
        words, toxic = prose(rng, 60).split(), i % 4 == 0
        for _ in range(rng.randint(1, 8) if toxic else 0):
            words[rng.randrange(60)] = rng.choice(["badword", "Insult,", "qwx" + "z" + rng.choice("abcdefgh") * 2])
        rows.append(" ".join(words))
        labels.append((i, int(toxic), 1))
    return documents(spark, rows, clashing=True), spark.createDataFrame(labels, "doc_id long, toxic int, text int")


def test_unlabelled_documents_are_told_apart(spark):
    docs, labels = corpus(spark)
    found = predict_toxicity(docs, labels.where("doc_id < 300")).where("doc_id >= 300").collect()
    right = sum(r["toxic"] == (r["doc_id"] % 4 == 0) for r in found)
    assert right >= 97
    assert not any(r["severe"] and not r["toxic"] for r in found)
    assert {r["severe"] for r in found if r["toxic"]} == {True, False}


def test_odd_documents_and_labels(spark):
    docs, labels = corpus(spark, 80)
    odd = documents(spark, ODD, clashing=True)
    dirty = labels.union(spark.createDataFrame([(1, None, 1), (None, 1, 1), (2, 0, 1)], "doc_id long, toxic int, text int"))
    assert predict_toxicity(docs.union(odd), dirty).count() == 80 + len(ODD)
    assert predict_toxicity(odd, labels.limit(0)).where("toxic or severe").count() == 0
    assert predict_toxicity(docs.limit(0), labels).count() == 0
