"""A sentence model learnt from the log, and models shared with executors."""

import math
import random
import tempfile
from collections import Counter

from moodwire.operators.log import explode_sentences
from moodwire.operators.sentence_model import load_sentence_model, train_sentence_model
from moodwire.plans import runs

from .conftest import data_dir


def test_model_learns_from_the_published_classes(spark):
    log = runs.messages_table(spark, data_dir("sf0.01"))
    examples = [(r["text"], r["index"]) for r in explode_sentences(log).filter("index between 0 and 4").collect() if (r["text"] or "").strip()]
    found = {r["text"]: r for r in runs.train_sentence_model(spark, data_dir("sf0.01")).collect()}
    assert set(found) == {text for text, _ in examples}
    for row in found.values():
        assert abs(sum(row["matrix"]) - 1) < 1e-6 and min(row["matrix"]) >= 0 and row["class"] == row["matrix"].index(max(row["matrix"]))
    shares = Counter(index for _, index in examples)
    plain = -sum(n * math.log(n / len(examples)) for n in shares.values()) / len(examples)
    assert -sum(math.log(found[text]["matrix"][index]) for text, index in examples) / len(examples) < plain - 0.1


def test_a_word_that_marks_a_class_decides_it(spark):
    # Made-up sentences for the test: all of class 4 and no others hold 'zeppelin'.
    rng = random.Random(1)
    words = [f"word{i}" for i in range(40)]
    rows = [(" ".join(rng.choices(words, k=6)) + (" Zeppelin!" if i % 9 == 0 else ""), 4 if i % 9 == 0 else rng.choice([0, 1, 1, 1])) for i in range(900)]
    path = tempfile.mkdtemp(prefix="moodwire-model-") + "/model"
    train_sentence_model(spark.createDataFrame([*rows, ("no class", None), (None, 1), ("", 2)], "text string, index int"), path)
    predict = load_sentence_model(spark, path)()
    answers = predict([text for text, _ in rows]).argmax(1).tolist()
    assert all((answer == 4) == (index == 4) for answer, (_, index) in zip(answers, rows))
    assert predict([]).shape == (0, 5)


def test_no_examples_give_equal_classes(spark):
    path = tempfile.mkdtemp(prefix="moodwire-model-") + "/model"
    train_sentence_model(spark.createDataFrame([], "text string, index int"), path)
    assert load_sentence_model(spark, path)()(["anything"]).tolist() == [[0.2] * 5]
