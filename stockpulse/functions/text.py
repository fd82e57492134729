"""Article text and sentiment-score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of article text a sentiment model sees (code points, not tokens).
MAX_MODEL_CHARS = 512


def article_text(headline: Column, summary: Column) -> Column:
    """Headline, ``". "`` and summary; a missing part counts as empty text."""
    return F.concat(F.coalesce(headline, F.lit("")), F.lit(". "),
                    F.coalesce(summary, F.lit("")))


def truncate_text(text: Column, n: int = MAX_MODEL_CHARS) -> Column:
    """The first ``n`` characters (code points) of a text."""
    return F.substring(text, 1, n)


def signed_score(label: Column, confidence: Column) -> Column:
    """Confidence signed by the class: +p positive, -p negative, 0 otherwise."""
    return (F.when(label == "positive", confidence)
            .when(label == "negative", -confidence)
            .otherwise(F.lit(0.0)))
