"""Score functions over five-class probability vectors.

Classes run from 0 (very negative) to 4 (very positive); a class's offset
from neutral is ``class - 2``. A sentence's sentiment is ``p[k] * (k - 2)``
for its predicted class ``k``; its weighted score is the expected offset
``sum(p[i] * (i - 2))``. A post's scores are the means over its sentences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_CLASSES = 5


def lexicon_weights(x: int) -> list[float]:
    """Probabilities for a clamped polarity sum x: w[i] = 2^(4 - |i - 2 - x|), normalised."""
    w = [2.0 ** (4 - abs(i - 2 - x)) for i in range(N_CLASSES)]
    total = 0.0
    for v in w:
        total += v
    return [v / total for v in w]


def clamp(x: Column, low: int = -2, high: int = 2) -> Column:
    return F.least(F.greatest(x, F.lit(low)), F.lit(high))


def lexicon_matrix(clamped_sum: Column) -> Column:
    """The probability vector for an integer polarity sum already clamped to [-2, 2]."""
    table = F.array(*[F.array(*[F.lit(v) for v in lexicon_weights(x)]) for x in range(-2, 3)])
    return F.element_at(table, (clamped_sum + 3).cast("int"))


def is_distribution(matrix: Column) -> Column:
    """True when matrix holds exactly five non-null numbers."""
    return (F.size(matrix) == N_CLASSES) & ~F.exists(matrix, lambda v: v.isNull())


def predicted_class(matrix: Column) -> Column:
    """0-based position of the largest probability, the first on ties; null unless five numbers."""
    return F.when(is_distribution(matrix),
                  (F.array_position(matrix, F.array_max(matrix)) - 1).cast("int"))


def sentence_sentiment(matrix: Column, index: Column) -> Column:
    """p[k] * (k - 2) for class k; null unless k is in 0..4 and matrix has five numbers."""
    ok = is_distribution(matrix) & index.between(0, N_CLASSES - 1)
    return F.when(ok, F.try_element_at(matrix, (index + 1).cast("int")) * (index - 2))


def sentence_weighted(matrix: Column) -> Column:
    """sum(p[i] * (i - 2)); null unless matrix has five numbers."""
    terms = F.transform(matrix, lambda p, i: p * (i - 2))
    return F.when(is_distribution(matrix), F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))


def mean_over(items: Column, score) -> Column:
    """Mean of ``score(item)`` over an array, summed in order; null for null, empty or invalid items."""
    total = F.aggregate(items, F.lit(0.0).cast("double"), lambda acc, s: acc + score(s))
    return F.when(F.size(items) > 0, total / F.size(items))


def post_sentiment(sentences: Column) -> Column:
    """Mean sentence sentiment of a post's (text, index, matrix) sentences."""
    return mean_over(sentences, lambda s: sentence_sentiment(s["matrix"], s["index"]))


def post_weighted(sentences: Column) -> Column:
    """Mean sentence weighted score of a post's sentences."""
    return mean_over(sentences, lambda s: sentence_weighted(s["matrix"]))


def rounded_mean(x: Column, places: int = 3, exact_places: int = 12) -> Column:
    """Aggregate: mean of non-null x, exact on values rounded to ``exact_places``,
    then rounded to ``places`` with halves away from zero; null if no value.

    Only a decimal sum and a count are aggregated, so the plan keeps its
    partial (map-side) aggregation. The final rounding is integer division,
    exact for any group size. A group with a value of a million or more is
    averaged as doubles instead.
    """
    dec = x.try_cast(f"decimal(18,{exact_places})")
    total = F.sum(dec)
    n = F.count(dec)
    scale = 10 ** places
    # floor((2 * scale * |total| + n) / (2 * n)), kept exact in decimal arithmetic
    a = F.abs(total) * (2 * scale) + n
    b = n * 2
    units = ((a - F.pmod(a, b)) / b).cast("decimal(20,0)")
    rounded = F.signum(total).cast("decimal(1,0)") * units
    mean = F.when(n == F.count(x), (rounded / F.lit(scale)).cast("double")).otherwise(F.round(F.avg(x), places))
    return mean.try_cast(f"decimal({places + 1},{places})")
