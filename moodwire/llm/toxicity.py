"""Predict toxicity categories with a chain of linear models trained on labelled documents.

The categories are predicted one after the other, and each model sees the probabilities of the
categories before it. It is trained on out-of-fold probabilities: those that models give which
didn't see the document, as at prediction.

The labels tell only whether a document is toxic. Toxic documents in which marked words are at
least as dense as in half of them form the second category, severe.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from moodwire.llm.tables import saved, text_blocks

CATEGORIES = ("toxic", "severe")
TRAINING_DOCS = 20_000
"""About how many labelled documents are used for training, chosen by a hash of their id."""
FEATURES = 400
"""Words and word beginnings that the models see."""
MIN_TOXIC_DOCS = 5
FOLDS = 5
KNOWN_WORDS = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> set[str]:
    """A word and its beginnings, which inflected forms share; a star marks a beginning."""
    return {word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n)}


class FeatureCounts(dict):
    """Maps each word to the set of chosen features it has, and counts them in texts."""

    def __init__(self, features: list[str]):
        super().__init__()
        self.places = {name: i for i, name in enumerate(features)}

    def __missing__(self, word: str) -> frozenset[int]:
        self[word] = found = frozenset(self.places[x] for x in word_features(word) if x in self.places)
        return found

    def vector(self, text: str | None) -> np.ndarray:
        """log(1 + occurrences) of each feature in a whole text."""
        found: Counter[frozenset[int]] = Counter()
        for block in text_blocks(text or ""):
            found.update(map(self.__getitem__, LETTERS.findall(block.lower())))
        if len(self) > KNOWN_WORDS:
            self.clear()
        counts = np.zeros(len(self.places))
        for places, n in found.items():
            counts[list(places)] += n
        return np.log1p(counts)


def choose_features(labelled: DataFrame, size: int = FEATURES) -> list[tuple[str, bool]]:
    """The features whose share of documents differs most clearly between toxic and other rows of
    `labelled` (text, toxic), and whether each is a mark of toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int]] = Counter()

        def packed() -> pa.RecordBatch:
            names, kinds = zip(*counts) if counts else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(kinds, pa.int32()), pa.array(counts.values(), pa.int64())],
                                              ["feature", "toxic", "n"])

        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                words = {w for block in text_blocks(text or "") for w in LETTERS.findall(block.lower())}
                counts.update((x, toxic) for x in set().union(*map(word_features, words)))
                if len(counts) > KNOWN_WORDS:
                    yield packed()
                    counts.clear()
        yield packed()

    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_other:
        return []
    found = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"))
    both = (F.col("a") + F.col("b")) / (n_toxic + n_other)
    apart = (F.col("a") / n_toxic - F.col("b") / n_other) / F.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_other))
    top = found.where((F.col("a") >= MIN_TOXIC_DOCS) & (both < 1)).withColumn("apart", apart).orderBy(F.desc(F.abs("apart")), "feature").limit(size)
    return [(row["feature"], row["apart"] > 0) for row in top.collect()]


class ClassifierChain:
    """One linear model for each of `categories` (columns with 0 or 1), trained on `rows` with the
    vector column `features`."""

    def __init__(self, rows: DataFrame, categories: tuple[str, ...] = CATEGORIES):
        self.models: list[tuple[np.ndarray, float]] = []
        # The training rows are bounded and read dozens of times: one part per core is enough.
        rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        rows = saved(rows.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))))
        for number, category in enumerate(categories):
            self.models.append(self._fit(rows, category))
            if number + 1 < len(categories):
                parts = [self._with_probability(rows.where(F.col("fold") == k), self._fit(rows.where(F.col("fold") != k), category))
                         for k in range(FOLDS)]
                rows = saved(reduce(DataFrame.union, parts).coalesce(rows.sparkSession.sparkContext.defaultParallelism))

    @staticmethod
    def _fit(rows: DataFrame, category: str) -> tuple[np.ndarray, float]:
        """Weights and intercept. Where all rows are alike, the model always says so; without rows it says no."""
        kinds = {row[0] for row in rows.select(category).distinct().collect()}
        if len(kinds) < 2:
            return np.zeros(0), 50.0 if kinds == {1} else -50.0
        model = LogisticRegression(featuresCol="features", labelCol=category, regParam=1e-3, maxIter=50).fit(rows)
        return model.coefficients.toArray(), float(model.intercept)

    @staticmethod
    def _with_probability(rows: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
        """`rows` with the model's probability as one more feature."""
        weights, intercept = model

        @F.arrow_udf("array<double>")
        def extended(vectors: pa.Array) -> pa.Array:
            return pa.array([[*x, probability(np.array(x), weights, intercept)] for x in vectors.to_pylist()], pa.list_(pa.float64()))

        return rows.withColumn("features", array_to_vector(extended(vector_to_array("features"))))

    def predict(self, features: np.ndarray) -> list[float]:
        """The probability of each category."""
        found: list[float] = []
        for weights, intercept in self.models:
            found.append(probability(np.append(features, found), weights, intercept))
        return found


def probability(features: np.ndarray, weights: np.ndarray, intercept: float) -> float:
    score = intercept + (features @ weights if len(weights) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(score, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[list[str], ClassifierChain]:
    """Features and chain from the texts of `docs` (doc_id, text) and `labels` (doc_id, toxic).
    Rows without a text or a label don't count."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = training_docs / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = saved(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"))
    features = choose_features(labelled)
    names, marks = [name for name, _ in features], np.array([mark for _, mark in features], bool)

    @F.arrow_udf("array<double>")
    def vectors(texts: pa.Array) -> pa.Array:
        counts = FeatureCounts(names)
        return pa.array([counts.vector(text.as_py()).tolist() for text in texts], pa.list_(pa.float64()))

    @F.arrow_udf("double")
    def marked(vectors: pa.Array) -> pa.Array:
        return pa.array([float(np.expm1(np.array(x))[marks].sum()) for x in vectors.to_pylist()], pa.float64())

    rows = saved(labelled.select("doc_id", "toxic", F.length("text").alias("size"), vectors("text").alias("counts")))
    dense = rows.withColumn("density", marked("counts") / F.greatest("size", F.lit(1)))
    median = dense.where("toxic = 1").agg(F.percentile_approx("density", 0.5)).first()[0]
    severe = (F.col("toxic") == 1) & (F.col("density") >= F.lit(median))
    return names, ClassifierChain(dense.select("doc_id", "toxic", severe.cast("int").alias("severe"), array_to_vector("counts").alias("features")))


def predict_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """doc_id, the probabilities p_toxic and p_severe, and toxic and severe (probability of at least
    one half) for every row of `docs` (doc_id, text).

    Null and empty texts have no features and are judged by the share of toxic documents alone.
    Without labels of both kinds, every document gets the only kind there is, or else not toxic.
    """
    names, chain = train(docs, labels, training_docs)

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = FeatureCounts(names)
        for texts in batches:
            yield pa.array([chain.predict(counts.vector(text.as_py())) for text in texts], pa.list_(pa.float64()))

    found = docs.select("doc_id", predict("text").alias("p"))
    return found.select("doc_id", *(F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(CATEGORIES)),
                        *((F.col("p")[i] >= 0.5).alias(name) for i, name in enumerate(CATEGORIES)))
