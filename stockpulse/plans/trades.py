"""Trade-print jobs: daily bars, trade-based statistics, vendor reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import bars, joins, series
from stockpulse.plans import market
from stockpulse.plans.context import STUDY_END, STUDY_START, MarketData
from stockpulse.session import drop_work, save_work, work_path
from stockpulse.sources import bar_files, sinks


def build_daily_bars(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Daily open, high, low, close, volume and trade count per symbol."""
    return bars.daily_bars(MarketData(spark, data_dir).trades, tz)


def save_trade_bar_files(spark: SparkSession, data_dir: str, symbols=None, start: date = STUDY_START,
                         end: date = STUDY_END, path: str | None = None) -> DataFrame:
    """One CSV file of daily trade bars per requested symbol, and a report of what was saved.

    ``symbols`` are matched exactly; by default all listed stocks and funds.
    Bars are those with ``start <= date < end``. An earlier file of a symbol
    with bars is replaced; one without bars is reported as ``no_data``.
    """
    data, path = MarketData(spark, data_dir), path or work_path(spark, "trade-bars")
    wanted = (data.listings.select("symbol").union(data.fund_symbols) if symbols is None else
              spark.createDataFrame([(s,) for s in symbols], "symbol string")).distinct()
    # A day's edge in the session time zone, UTC: trades of other days are not read.
    in_range = data.trades.where((F.col("trade_time") >= F.lit(start)) & (F.col("trade_time") < F.lit(end)))
    built, at_built = save_work(bars.daily_bars(in_range.join(wanted, "symbol", "left_semi")), "trade-bars")
    header = [c.capitalize() for c in bar_files.CELL_ORDER]
    sinks.write_named_files(built.select("symbol", *[F.col(c).alias(c) for c in header]), path, "symbol", "Date", header)
    saved = built.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("volume").alias("volume"))
    report, _ = save_work(wanted.join(saved, "symbol", "left").select(
        "symbol", F.when(F.col("bars").isNull(), "no_data").otherwise("saved").alias("status"),
        F.coalesce("bars", F.lit(0)).alias("bars"), "first_date", "last_date",
        F.coalesce("volume", F.lit(0)).alias("volume")), "trade-bar-report")
    drop_work(spark, at_built)
    return report


def trade_bar_corr_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market correlation and beta of every traded stock, on trade-built bars."""
    data = MarketData(spark, data_dir)
    built = series.with_daily_returns(bars.daily_bars(data.trades))
    market_symbol = data.funds.where(F.col("role") == "market").select(
        F.col("fund_symbol").alias("symbol"))
    market = (built.join(F.broadcast(market_symbol), "symbol", "left_semi")
              .select("date", F.col("ret").alias("market_ret")))
    stocks = built.join(F.broadcast(data.fund_symbols), "symbol", "left_anti")
    # One row per trading day, however many trades a day has.
    market, _ = save_work(market, "trade-market")
    rows = joins.join_market(stocks, market)
    stats = series.rolling_stats("ret", "market_ret")
    return rows.select("symbol", "date", "ret", "market_ret",
                       (F.col("ret") - F.col("market_ret")).alias("excess_ret"),
                       stats["corr"].alias("corr_30"), stats["beta"].alias("beta_30"))


def bars_vs_trades_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor daily bars beside trade-built bars for the days both have."""
    data = MarketData(spark, data_dir)
    vendor = data.bars.select("symbol", "date", F.col("close").alias("vendor_close"),
                              F.col("volume").alias("vendor_volume"))
    built = bars.daily_bars(data.trades).select(
        "symbol", "date", F.col("close").alias("trade_close"),
        F.col("volume").alias("trade_volume"))
    joined = vendor.join(built, ["symbol", "date"])
    diff = F.try_divide(F.col("trade_close"), F.col("vendor_close")) - F.lit(1.0)
    return joined.select("symbol", "date", "vendor_close", "trade_close",
                         diff.alias("close_diff"), "vendor_volume", "trade_volume")


# Reference SQL (DuckDB) of the trade-built daily bars, used by the tests.
BUILD_DAILY_BARS_SQL = """
WITH once AS (
  SELECT DISTINCT trade_id, symbol, trade_time, price, size FROM trades
  WHERE price IS NOT NULL
)
SELECT symbol, CAST(trade_time AT TIME ZONE 'UTC' AS DATE) AS date,
  arg_min(price, {'t': trade_time, 'i': trade_id}) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, {'t': trade_time, 'i': trade_id}) AS close,
  CAST(coalesce(sum(size), 0) AS BIGINT) AS volume, count(*) AS trades
FROM once GROUP BY 1, 2"""
TRADE_BAR_CORR_BETA_SQL = market.BAR_STAGES_SQL + ", built AS (" + BUILD_DAILY_BARS_SQL + """
), built_returns AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS ret
  FROM built
), built_market AS (
  SELECT r.date, r.ret AS market_ret FROM built_returns r
  JOIN funds f ON r.symbol = f.fund_symbol AND f.role = 'market'
), kept AS (
  SELECT s.symbol, s.date, s.ret, m.market_ret FROM built_returns s
  JOIN built_market m USING (date) WHERE s.symbol NOT IN (SELECT fund_symbol FROM funds)
)
SELECT symbol, date, ret, market_ret, ret - market_ret AS excess_ret,
  CASE WHEN n = 30 THEN cov / NULLIF(sqrt(vx * vy), 0) END AS corr_30,
  CASE WHEN n = 30 THEN cov / NULLIF(vy, 0) END AS beta_30
FROM (
  SELECT *,
    count(CASE WHEN ret IS NOT NULL AND market_ret IS NOT NULL THEN 1 END) OVER w AS n,
    covar_samp(ret, market_ret) OVER w AS cov, var_samp(ret) OVER w AS vx,
    var_samp(market_ret) OVER w AS vy
  FROM kept
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""
BARS_VS_TRADES_RECONCILIATION_SQL = market.BAR_STAGES_SQL + ", built AS (" + \
    BUILD_DAILY_BARS_SQL + """
)
SELECT v.symbol, v.date, v.close AS vendor_close, t.close AS trade_close,
  t.close / NULLIF(v.close, 0) - 1 AS close_diff, v.volume AS vendor_volume,
  t.volume AS trade_volume
FROM bars v JOIN built t USING (symbol, date)"""
