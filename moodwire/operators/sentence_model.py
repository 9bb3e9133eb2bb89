"""A sentence model learnt from classified sentences, for ``ModelScorer`` to use instead of the lexicon.

A multinomial logistic regression over the words of a sentence, fitted by Spark. It is stored as a
table of words with five weights each, and answers in executors, which read it once per process.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.scores import N_CLASSES
from moodwire.functions.text import tokenize
from moodwire.session import work_dir

VOCABULARY = 20_000
"""Words that the model knows: those in the most sentences."""
STEPS = 80
MODEL = "word string, weights array<double>"


class SharedModel:
    """A model kept in a file that executors fetch and load once per process, so that tasks carry only its name."""

    def __init__(self, file: str):
        self.file = file

    def __call__(self) -> Callable[[list[str]], np.ndarray]:
        return _loaded(self.file)


@lru_cache(maxsize=2)
def _loaded(file: str) -> Callable[[list[str]], np.ndarray]:
    with open(SparkFiles.get(file), "rb") as source:
        return pickle.load(source)()


def share_model(spark: SparkSession, model: Callable[[], Callable[[list[str]], np.ndarray]]) -> SharedModel:
    """Put a picklable model into the shared folder for all executors, later ones included."""
    file = f"model-{uuid.uuid4().hex[:12]}.pickle"
    path = f"{work_dir(spark, 'models')}/{file}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(pickle.dumps(model)))
    out.close()
    spark.sparkContext.addFile(path)
    return SharedModel(file)


class WordModel:
    """Five class probabilities from the weights of a sentence's words."""

    def __init__(self, weights: dict[str, list[float]], base: list[float]):
        self.weights, self.base = weights, base

    def __call__(self) -> Callable[[list[str]], np.ndarray]:
        import regex

        word = regex.compile(r"[\p{L}\p{N}]+")
        weights, base = {w: np.array(v) for w, v in self.weights.items()}, np.array(self.base)

        def predict(texts: list[str]) -> np.ndarray:
            known = [[weights[w] for w in sorted(set(word.findall(text.lower()))) if w in weights] for text in texts]
            sums = np.array([base + np.sum(found, axis=0) if found else base for found in known]).reshape(-1, N_CLASSES)
            odds = np.exp(sums - sums.max(1, keepdims=True, initial=-np.inf))
            return odds / odds.sum(1, keepdims=True)

        return predict


def train_sentence_model(examples: DataFrame, path: str) -> None:
    """Fit the model to ``examples`` (text, index: the class from 0 to 4, repeats count each time) and store it
    under ``path``. Examples with another class or without text are left out; without any, all classes are equally likely."""
    spark = examples.sparkSession
    valid = examples.filter(F.col("index").between(0, N_CLASSES - 1) & F.col("text").isNotNull())
    counted = valid.groupBy("text", "index").agg(F.count("*").cast("double").alias("n")).select(
        F.array_distinct(tokenize(F.col("text"))).alias("words"), F.col("index").cast("double").alias("label"), "n").persist()
    try:
        total = counted.agg(F.sum("n")).first()[0]
        if total is None:
            spark.createDataFrame([(None, [0.0] * N_CLASSES)], MODEL).write.parquet(path)
            return
        # A trace of every class, so that each has a probability.
        traces = spark.range(N_CLASSES).select(F.array().cast("array<string>").alias("words"), F.col("id").cast("double").alias("label"), F.lit(total / 1e4).alias("n"))
        # One word is always there, since a vocabulary can't be empty.
        vectors = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, binary=True).fit(
            counted.unionByName(spark.createDataFrame([(["the"], 0.0, 0.0)], counted.schema)))
        fitted = LogisticRegression(family="multinomial", weightCol="n", regParam=1e-6, maxIter=STEPS).fit(vectors.transform(counted.unionByName(traces)))
    finally:
        counted.unpersist()
    rows = [(None, fitted.interceptVector.toArray().tolist()), *zip(vectors.vocabulary, fitted.coefficientMatrix.toArray().T.tolist())]
    spark.createDataFrame(rows, MODEL).write.parquet(path)


def load_sentence_model(spark: SparkSession, path: str) -> SharedModel:
    """A stored model, ready for ``ModelScorer``."""
    weights = {r["word"]: list(r["weights"]) for r in spark.read.schema(MODEL).parquet(path).toLocalIterator()}
    return share_model(spark, WordModel(weights, weights.pop(None)))
