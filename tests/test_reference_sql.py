"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from stockpulse.plans import market, modeling, news, reports, trades, volatility

TABLES = ["funds", "fund_bar_lines", "listings", "bar_lines", "trades", "news_responses"]

CASES = [
    ("parse_bar_lines", market.parse_bar_lines, market.PARSE_BAR_LINES_SQL, ["symbol", "date"]),
    ("bar_line_rejects", market.bar_line_rejects, market.BAR_LINE_REJECTS_SQL,
     ["file_name", "line_no"]),
    ("daily_returns", market.daily_returns, market.DAILY_RETURNS_SQL, ["symbol", "date"]),
    ("benchmark_returns", market.benchmark_returns, market.BENCHMARK_RETURNS_SQL,
     ["fund_symbol", "date"]),
    ("sector_lookup", market.sector_lookup, market.SECTOR_LOOKUP_SQL, ["symbol"]),
    ("market_corr_beta", market.market_corr_beta, market.MARKET_CORR_BETA_SQL,
     ["symbol", "date"]),
    ("rolling_cov_var", market.rolling_cov_var, market.ROLLING_COV_VAR_SQL, ["symbol", "date"]),
    ("clean_market_features", market.clean_market_features, market.CLEAN_MARKET_FEATURES_SQL,
     ["symbol", "date"]),
    ("moving_averages", market.moving_averages, market.MOVING_AVERAGES_SQL, ["symbol", "date"]),
    ("series_preview", market.series_preview, market.SERIES_PREVIEW_SQL, ["symbol", "date"]),
    ("close_diff_labels", market.close_diff_labels, market.CLOSE_DIFF_LABELS_SQL,
     ["symbol", "date"]),
    ("build_daily_bars", trades.build_daily_bars, trades.BUILD_DAILY_BARS_SQL,
     ["symbol", "date"]),
    ("ingest_news", news.ingest_news, news.INGEST_NEWS_SQL, ["response_id", "position"]),
    ("score_sentiment", news.score_sentiment, news.SCORE_SENTIMENT_SQL,
     ["response_id", "position"]),
    ("daily_sentiment", news.daily_sentiment, news.DAILY_SENTIMENT_SQL, ["symbol", "date"]),
    ("news_windows", news.news_windows, news.NEWS_WINDOWS_SQL, ["symbol", "window_from"]),
    ("overlap_duplicate_articles", news.overlap_duplicate_articles,
     news.OVERLAP_DUPLICATE_ARTICLES_SQL, ["symbol", "article_id"]),
    ("master_dataset", news.master_dataset, news.MASTER_DATASET_SQL, ["symbol", "date"]),
    ("sentiment_labels", news.sentiment_labels, news.SENTIMENT_LABELS_SQL, ["symbol", "date"]),
    ("encode_symbols", news.encode_symbols, news.ENCODE_SYMBOLS_SQL, ["symbol"]),
    ("join_sentiment", news.join_sentiment, news.JOIN_SENTIMENT_SQL, ["symbol", "date"]),
    ("lag_features", news.lag_features, news.LAG_FEATURES_SQL, ["symbol", "date"]),
    ("news_off_trading_days", news.news_off_trading_days, news.NEWS_OFF_TRADING_DAYS_SQL,
     ["symbol"]),
    ("direction_labels", modeling.direction_labels, modeling.DIRECTION_LABELS_SQL,
     ["symbol", "date"]),
    ("feature_matrix", modeling.feature_matrix, modeling.FEATURE_MATRIX_SQL, ["symbol", "date"]),
    ("holdout_split", modeling.holdout_split, modeling.HOLDOUT_SPLIT_SQL, ["symbol", "date"]),
    ("expanding_folds", modeling.expanding_folds, modeling.EXPANDING_FOLDS_SQL,
     ["fold", "symbol", "date"]),
    ("prediction_accuracy", modeling.prediction_accuracy, modeling.PREDICTION_ACCURACY_SQL,
     ["rows"]),
    ("classification_report", modeling.classification_report,
     modeling.CLASSIFICATION_REPORT_SQL, ["class"]),
    ("model_comparison", modeling.model_comparison, modeling.MODEL_COMPARISON_SQL, ["model"]),
    ("rule_fold_accuracy", modeling.rule_fold_accuracy, modeling.RULE_FOLD_ACCURACY_SQL,
     ["fold"]),
    ("dataset_counts", modeling.dataset_counts, modeling.DATASET_COUNTS_SQL, ["rows"]),
    ("label_balance", modeling.label_balance, modeling.LABEL_BALANCE_SQL, ["symbol"]),
    ("excess_returns", market.excess_returns, market.EXCESS_RETURNS_SQL, ["symbol", "date"]),
    ("sector_corr_beta", market.sector_corr_beta, market.SECTOR_CORR_BETA_SQL,
     ["symbol", "date"]),
    ("cumulative_returns", market.cumulative_returns, market.CUMULATIVE_RETURNS_SQL,
     ["symbol", "date"]),
    ("bars_in_date_range", market.bars_in_date_range, market.BARS_IN_DATE_RANGE_SQL,
     ["symbol", "date"]),
    ("chart_series", reports.chart_series, reports.CHART_SERIES_SQL, ["symbol", "date"]),
    ("return_distribution", reports.return_distribution, reports.RETURN_DISTRIBUTION_SQL,
     ["symbol", "bin"]),
    ("returns_by_weekday", reports.returns_by_weekday, reports.RETURNS_BY_WEEKDAY_SQL,
     ["symbol", "weekday"]),
    ("trade_bar_corr_beta", trades.trade_bar_corr_beta, trades.TRADE_BAR_CORR_BETA_SQL,
     ["symbol", "date"]),
    ("bars_vs_trades_reconciliation", trades.bars_vs_trades_reconciliation,
     trades.BARS_VS_TRADES_RECONCILIATION_SQL, ["symbol", "date"]),
    ("close_series", news.close_series, news.CLOSE_SERIES_SQL, ["symbol"]),
    ("symbol_status", news.symbol_status, news.SYMBOL_STATUS_SQL, ["symbol"]),
    ("forecast_volatility", volatility.forecast_volatility, volatility.FORECAST_VOLATILITY_SQL, ["symbol", "date"]),
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(v):
    """Aware timestamps as naive UTC, the way a UTC Spark session returns them."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def same_value(a, b) -> bool:
    a, b = plain(a), plain(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    none_a = a is None or (isinstance(a, float) and math.isnan(a))
    none_b = b is None or (isinstance(b, float) and math.isnan(b))
    if none_a or none_b:
        return none_a and none_b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, keys):
    def keyed(rows):
        return {tuple(r[k] for k in keys): r for r in rows}
    left, right = keyed(spark_rows), keyed(duck_rows)
    assert len(left) == len(spark_rows) and len(right) == len(duck_rows)
    assert left.keys() == right.keys()
    for key, row in left.items():
        other = right[key]
        for c in columns:
            assert same_value(row[c], other[c]), (key, c, row[c], other[c])


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, name, job, sql, keys):
    result = job(spark, sf_dir)
    columns = result.columns
    spark_rows = [r.asDict() for r in result.collect()]
    cur = duck(sf_dir).execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = [dict(zip(names, row)) for row in cur.fetchall()]
    assert set(columns) <= set(names)
    assert_same_rows(spark_rows, duck_rows, columns, keys)
