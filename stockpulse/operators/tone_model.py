"""A news tone classifier learned from labelled texts: multinomial logistic regression on words.

A fitted model is a table of words with a weight for each tone. The empty word
stands in every text and carries the intercept. Loaded again, the table serves
as the scorer of every job that takes one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TONES = ["positive", "neutral", "negative"]
MODEL = "word string, " + ", ".join(f"{tone} double" for tone in TONES)
#: A model knows this many words at most, the most frequent ones.
MOST_WORDS = 50_000

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    """Distinct lower-case words of a text in order, after the empty word."""
    return list(dict.fromkeys(["", *_WORD.findall(text.lower())]))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(words_of)


def learn(texts: DataFrame, most_words: int = MOST_WORDS, penalty: float = 0.3) -> DataFrame:
    """Fit a model to ``text`` and ``label``, one of ``TONES``; returns its table.

    A tone without texts has NULL weights and is never predicted. Without any
    texts the table is empty.
    """
    spark = texts.sparkSession
    seen = {label for label, in texts.select("label").distinct().collect()}
    tones = [tone for tone in TONES if tone in seen]
    weights = {}
    if len(tones) == 1:
        weights[""] = [0.0]
    elif tones:
        rows = texts.select(
            _words("text").alias("words"),
            (F.array_position(F.array(*map(F.lit, tones)), F.col("label")) - 1).cast("double").alias("label"))
        vocabulary = CountVectorizer(inputCol="words", outputCol="features", binary=True, vocabSize=most_words).fit(rows)
        fitted = LogisticRegression(family="multinomial", regParam=penalty).fit(vocabulary.transform(rows))
        table = fitted.coefficientMatrix.toArray().T
        weights = {word: [float(x) for x in row] for word, row in zip(vocabulary.vocabulary, table)}
        weights[""] = [a + float(b) for a, b in zip(weights[""], fitted.interceptVector)]
    return spark.createDataFrame(
        [(word, *(dict(zip(tones, row)).get(tone) for tone in TONES)) for word, row in weights.items()], MODEL)


class ToneModel:
    """The model's rule in Python: texts to ``(tone, probability)``; ties go to the first of ``TONES``."""

    def __init__(self, weights: dict[str, tuple[float, ...]], tones: list[str]):
        self.weights, self.tones = weights, tones

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        return [self._tone(text) for text in texts]

    def _tone(self, text: str) -> tuple[str, float]:
        known = [self.weights[word] for word in words_of(text) if word in self.weights]
        sums = [sum(column) for column in zip(*known)]
        best = max(range(len(sums)), key=sums.__getitem__)
        return self.tones[best], 1 / sum(math.exp(s - sums[best]) for s in sums)


def load_scorer(spark: SparkSession, path: str) -> Callable[[], ToneModel] | None:
    """A saved model as a scorer for the sentiment jobs; None if it was fitted without texts."""
    # A model has MOST_WORDS rows at most.
    rows = {word: weights for word, *weights in spark.read.schema(MODEL).parquet(path).collect()}
    if not rows:
        return None
    known = [i for i in range(len(TONES)) if rows[""][i] is not None]
    model = ToneModel({word: tuple(w[i] for i in known) for word, w in rows.items()}, [TONES[i] for i in known])
    return lambda: model
