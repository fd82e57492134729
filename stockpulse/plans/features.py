"""Feature stages: sentiment joined to trading rows, fills, lags, labels.

The order of operations is part of the result: restrict to the date range,
left-join daily sentiment, fill NULLs, lag one trading row, then drop each
symbol's first row. Filling before lagging means warm-up correlations and
betas (and days without news) reach the model as zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators import series
from stockpulse.schemas import LAG_COLUMNS


def join_daily_sentiment(rows: DataFrame, daily: DataFrame,
                         columns=("sentiment_score",)) -> DataFrame:
    """Left-join daily sentiment on symbol and date; news on other days is lost."""
    return rows.join(daily.select("symbol", "date", *columns), ["symbol", "date"], "left")


def master_rows(clean: DataFrame, daily: DataFrame, start, end) -> DataFrame:
    """Master feature rows (without ``symbol_id``) of the clean rows in range."""
    rows = series.in_date_range(clean, start, end, end_inclusive=True)
    filled = series.fill_numeric_nulls(join_daily_sentiment(rows, daily))
    lagged = series.with_lags(filled, LAG_COLUMNS)
    first = series.row_position()
    return (lagged.withColumn("_row", first).where(F.col("_row") > 1).drop("_row")
            .select(*clean.columns, "sentiment_score",
                    *[f"{c}_lag1" for c in LAG_COLUMNS]))


def processed_rows(clean: DataFrame, articles: DataFrame, daily: DataFrame,
                   start, end) -> DataFrame:
    """Per stock with news: close, daily sentiment, close-up label, previous sentiment.

    Rows are the clean rows with ``start <= date < end``; NULL closes and
    sentiment become 0 before the label and the shift; the first row of each
    symbol is dropped.
    """
    with_news = articles.select("symbol").distinct()
    rows = series.in_date_range(clean.select("symbol", "date", "close"), start, end)
    rows = rows.join(with_news, "symbol", "left_semi")
    filled = series.fill_numeric_nulls(join_daily_sentiment(rows, daily))
    return (filled.withColumns({
        "label": series.close_rise_label("close"),
        "sentiment_score_shifted": series.lagged("sentiment_score"),
        "_row": series.row_position(),
    }).where(F.col("_row") > 1)
        .select("symbol", "date", "close", "sentiment_score", "label",
                "sentiment_score_shifted"))


def lag_feature_rows(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Previous clean row's values, without any filling."""
    joined = join_daily_sentiment(clean, daily)
    lagged = series.with_lags(joined, LAG_COLUMNS)
    return lagged.select("symbol", "date", *[f"{c}_lag1" for c in LAG_COLUMNS])
