"""Declared schemas of the input tables and of each stage's output."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "array<string>": T.ArrayType(T.StringType()),
    "array<bigint>": T.ArrayType(T.LongType()), "array<double>": T.ArrayType(T.DoubleType()),
}


def _schema(columns: str) -> T.StructType:
    """``"a string, b bigint"`` to a StructType (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Input tables.
FUNDS = _schema(
    "fund_symbol string, role string, sector_name string, fund_name string, "
    "inception_date date")
BAR_LINES = _schema(
    "file_name string, line_no int, date string, close string, high string, "
    "low string, open string, volume string")
LISTINGS = _schema(
    "security_id bigint, symbol string, company_name string, sector_symbol string, "
    "exchange string, currency string, first_trade_date date, last_trade_date date, "
    "updated_at timestamp")
TRADES = _schema(
    "trade_id bigint, symbol string, trade_time timestamp, received_at timestamp, "
    "price double, size bigint, venue string, conditions array<string>")
NEWS_RESPONSES = _schema(
    "response_id bigint, symbol string, query_from string, query_to string, "
    "requested_at timestamp, status int, body string")
ARTICLE_LABELS = _schema(
    "label_id bigint, article_id bigint, annotator string, label string, labelled_at timestamp")

INPUT_SCHEMAS = {
    "funds": FUNDS,
    "bar_lines": BAR_LINES,
    "fund_bar_lines": BAR_LINES,
    "listings": LISTINGS,
    "trades": TRADES,
    "news_responses": NEWS_RESPONSES,
    "article_labels": ARTICLE_LABELS,
}

# One element of a news-service response body.
NEWS_ITEM = _schema(
    "category string, datetime bigint, headline string, id bigint, image string, "
    "related string, source string, summary string")

# Stage outputs.
BARS = _schema(
    "symbol string, date date, open double, high double, low double, close double, "
    "volume bigint")
REJECTS = _schema("file_name string, line_no int, reason string, raw_line string")
CLEAN = _schema(
    "symbol string, date date, open double, high double, low double, close double, "
    "volume bigint, ret double, market_ret double, excess_ret double, corr_30 double, "
    "beta_30 double, sector_ret double, excess_ret_sector double, "
    "corr_30_sector double, beta_30_sector double")
ARTICLES = _schema(
    "response_id bigint, position int, symbol string, article_id bigint, "
    "published_at timestamp, date date, headline string, summary string")
SCORES = _schema(
    "response_id bigint, position int, symbol string, date date, label string, "
    "confidence double, score double, failed boolean")
DAILY_SENTIMENT = _schema(
    "symbol string, date date, sentiment_score double, articles bigint")
PROCESSED = _schema(
    "symbol string, date date, close double, sentiment_score double, label int, "
    "sentiment_score_shifted double")
TRADE_BARS = _schema(
    "symbol string, date date, open double, high double, low double, close double, "
    "volume bigint, trades bigint")

LAG_COLUMNS = ["volume", "ret", "market_ret", "excess_ret", "corr_30", "beta_30",
               "sentiment_score"]
FEATURES_NO_ID = CLEAN.fieldNames() + ["sentiment_score"] + [
    f"{c}_lag1" for c in LAG_COLUMNS]
MASTER = _schema(
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN.fields)
    + ", sentiment_score double, volume_lag1 bigint, ret_lag1 double, "
    "market_ret_lag1 double, excess_ret_lag1 double, corr_30_lag1 double, "
    "beta_30_lag1 double, sentiment_score_lag1 double, symbol_id int")
SAVED_FEATURES = T.StructType([f for f in MASTER.fields if f.name != "symbol_id"])

# Model input, in the order the learner sees the features.
FEATURE_COLUMNS = ["volume_lag1", "ret_lag1", "market_ret_lag1", "excess_ret_lag1",
                   "corr_30_lag1", "beta_30_lag1", "sentiment_score_lag1", "symbol_id"]
