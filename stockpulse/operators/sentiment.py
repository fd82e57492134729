"""Article sentiment: scoring with a supplied model, and daily means.

A scorer is either

* a ``ColumnScorer`` - a scorer written as Spark column expressions, which
  runs inside the JVM with whole-stage code generation (the built-in
  ``LexiconScorer`` is one), or
* a *model factory* - a zero-argument callable returning a function
  ``list[str] -> list[(label, confidence)]``, for real text classifiers. It is
  run through an Arrow-batched iterator pandas UDF that builds the model once
  per Python worker and scores a whole batch per call. When a batch call
  raises, the batch is retried text by text so that only the failing texts
  score 0.0 and are flagged ``failed``.

Scores are ``+confidence`` for ``positive``, ``-confidence`` for ``negative``
and 0.0 otherwise. Articles are scored once; the daily mean reuses them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.text import article_text, signed_score, truncate_text

# Word lists of the lexicon scorer (lower case).
POSITIVE_WORDS = ["beats", "surges", "upgraded", "record", "growth", "profit", "strong",
                  "gains", "raises", "outperforms"]
NEGATIVE_WORDS = ["misses", "plunges", "downgraded", "loss", "weak", "lawsuit", "cuts",
                  "recall", "falls", "underperforms"]

RESULT = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("failed", T.BooleanType()),
])

_WORD = re.compile(r"[a-z]+")


class ColumnScorer:
    """A scorer expressed as Spark columns: ``columns(text) -> (label, confidence)``."""

    def columns(self, text: Column) -> tuple[Column, Column]:
        raise NotImplementedError


class LexiconScorer(ColumnScorer):
    """Counts positive and negative words among the maximal runs of a-z.

    On lower-cased text, ``p`` and ``n`` count words of the two lists; the
    label is the larger side (``neutral`` on a tie) and the confidence is
    ``(max(p, n) + 1) / (p + n + 2)``. The same rule is available in Python
    (``__call__``) for use as a model factory's output.
    """

    def __init__(self, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS):
        self.positive = list(positive)
        self.negative = list(negative)

    def columns(self, text: Column) -> tuple[Column, Column]:
        words = F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
        p = F.size(F.filter(words, lambda w: w.isin(self.positive)))
        n = F.size(F.filter(words, lambda w: w.isin(self.negative)))
        label = (F.when(p > n, F.lit("positive")).when(n > p, F.lit("negative"))
                 .otherwise(F.lit("neutral")))
        confidence = (F.greatest(p, n) + F.lit(1)).cast("double") / (p + n + F.lit(2))
        return label, confidence

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        pos, neg = set(self.positive), set(self.negative)
        out = []
        for text in texts:
            words = _WORD.findall(text.lower())
            p = sum(w in pos for w in words)
            n = sum(w in neg for w in words)
            label = "positive" if p > n else "negative" if n > p else "neutral"
            out.append((label, (max(p, n) + 1) / (p + n + 2)))
        return out


_MODELS: dict[str, Callable] = {}


def _model_for(token: str, factory: Callable) -> Callable:
    """Build a factory's model once per Python worker process, keeping only the latest.

    The factory is unpickled anew in every task, so ``token`` tells factories apart.
    """
    if token not in _MODELS:
        _MODELS.clear()
        _MODELS[token] = factory()
    return _MODELS[token]


def _score_batch(model: Callable, texts: list[str]) -> pd.DataFrame:
    try:
        results = list(model(texts))
        if len(results) != len(texts):
            raise ValueError("scorer returned a different number of results")
        rows = [(str(lab), float(conf), False) for lab, conf in results]
    except Exception:
        rows = []
        for text in texts:
            try:
                (lab, conf), = list(model([text]))
                rows.append((str(lab), float(conf), False))
            except Exception:
                rows.append((None, None, True))
    return pd.DataFrame(rows, columns=["label", "confidence", "failed"])


def model_udf(factory: Callable):
    """Arrow-batched pandas UDF ``text -> struct<label, confidence, failed>``."""
    token = uuid.uuid4().hex

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model_for(token, factory)
        for texts in batches:
            yield _score_batch(model, [str(t) for t in texts])

    return score


def model_text(headline: Column, summary: Column) -> Column:
    """What a model reads: headline, ``". "``, summary, cut to 512 characters."""
    return truncate_text(article_text(headline, summary))


def score_texts(rows: DataFrame, text: Column, scorer=None) -> DataFrame:
    """Add ``label``, ``confidence``, ``score`` and ``failed`` of ``text`` to ``rows``."""
    scorer = LexiconScorer() if scorer is None else scorer
    if isinstance(scorer, ColumnScorer):
        label, confidence = scorer.columns(text)
        scored = rows.select("*", label.alias("label"), confidence.alias("confidence"), F.lit(False).alias("failed"))
    else:
        scored = rows.select("*", model_udf(scorer)(text).alias("_r")).select(
            *rows.columns, "_r.label", "_r.confidence", "_r.failed")
    return scored.withColumn("score", F.when(F.col("failed"), F.lit(0.0)).otherwise(
        signed_score(F.col("label"), F.col("confidence"))))


def score_articles(articles: DataFrame, scorer=None) -> DataFrame:
    """One score row per article row, keyed by ``(response_id, position)``."""
    keys = ["response_id", "position", "symbol", "date"]
    scored = score_texts(articles.select(*keys, "headline", "summary"),
                         model_text(F.col("headline"), F.col("summary")), scorer)
    return scored.select(*keys, "label", "confidence", "score", "failed")


def daily_mean(scores: DataFrame) -> DataFrame:
    """Unweighted mean score per symbol and day; every article row counts."""
    return scores.groupBy("symbol", "date").agg(
        F.avg("score").alias("sentiment_score"), F.count(F.lit(1)).alias("articles"))
