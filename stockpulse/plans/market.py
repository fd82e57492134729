"""Price jobs: vendor lines to bars, returns, benchmark statistics, clean table.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; ``build_clean_table`` is the one entry point that
runs the whole price stage from raw lines to a written clean table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators import joins, series
from stockpulse.plans.context import CLEAN_COLUMNS, MarketData
from stockpulse.schemas import CLEAN, REJECTS
from stockpulse.session import work_path
from stockpulse.sources import bar_files, sinks


def parse_bar_lines(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed daily bars of stocks and funds, one per symbol and date; other lines are quarantined."""
    data = MarketData(spark, data_dir)
    data.classify_once()
    _quarantine(data, rejects_path or work_path(spark, "rejects"))
    return data.bars


def bar_line_rejects(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The quarantine table: lines that are neither headers nor valid data, with the reason."""
    return _quarantine(MarketData(spark, data_dir), rejects_path or work_path(spark, "rejects"))


def _quarantine(data: MarketData, path: str) -> DataFrame:
    data.rejects.write.mode("overwrite").parquet(path)
    return data.spark.read.schema(REJECTS).parquet(path)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple daily return of every stock and fund from its own previous bar."""
    return MarketData(spark, data_dir).returns.select("symbol", "date", "close", "ret")


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of the market fund and the sector funds, with their role."""
    return MarketData(spark, data_dir).benchmarks


def sector_lookup(spark: SparkSession, data_dir: str, require=None) -> DataFrame:
    """Each listed stock's sector fund; fails if a ``require``d stock has none."""
    data = MarketData(spark, data_dir)
    if require:
        joins.require_mapped(data.lookup, require)
    return data.lookup


def market_corr_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's excess return and 30-row correlation and beta to the market."""
    return MarketData(spark, data_dir).market_stats.select(
        "symbol", "date", "ret", "market_ret", "excess_ret", "corr_30", "beta_30")


def rolling_cov_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row sample covariance with the market and sample market variance."""
    return MarketData(spark, data_dir).market_stats.select(
        "symbol", "date", "cov_30", "var_30")


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock return minus market return, and minus its sector fund's return."""
    data = MarketData(spark, data_dir)
    rows = data.join_mapped(data.join_market(data.stock_returns), how="left")
    rows = data.join_sector(rows, how="left")
    return rows.select(
        "symbol", "date", "ret", "market_ret",
        (F.col("ret") - F.col("market_ret")).alias("excess_ret"), "sector_ret",
        (F.col("ret") - F.col("sector_ret")).alias("excess_ret_sector"))


def sector_corr_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapped stock's 30-row correlation and beta to its own sector fund.

    Rows need a bar of both the market fund and the sector fund on their date.
    """
    data = MarketData(spark, data_dir)
    rows = data.join_sector(data.join_market(data.join_mapped(data.stock_returns)))
    stats = series.rolling_stats("ret", "sector_ret")
    return rows.select(
        "symbol", "date", "sector_symbol", "sector_ret",
        (F.col("ret") - F.col("sector_ret")).alias("excess_ret_sector"),
        stats["corr"].alias("corr_30_sector"), stats["beta"].alias("beta_30_sector"))


def build_clean_table(spark: SparkSession, data_dir: str, clean_path: str,
                      rejects_path: str, symbols=None) -> DataFrame:
    """Raw bar lines to the written clean table, in one call.

    Writes the quarantine of unparseable lines to ``rejects_path`` and the
    clean rows, partitioned by symbol, to ``clean_path`` (both overwritten),
    and returns the clean table read back. ``symbols`` restricts the run to
    those stocks and fails if any of them has no sector fund.
    """
    return write_clean_table(MarketData(spark, data_dir), clean_path, rejects_path, symbols)


def write_clean_table(data: MarketData, clean_path: str, rejects_path: str, symbols=None) -> DataFrame:
    """``build_clean_table`` for tables that are open already."""
    data.classify_once()
    clean = data.clean_rows(symbols)
    _quarantine(data, rejects_path)
    sinks.write_by_symbol(clean, clean_path, mode="overwrite")
    return sinks.read_by_symbol(data.spark, clean_path, CLEAN).select(*CLEAN_COLUMNS)


def clean_from_folders(spark: SparkSession, stock_files: str, fund_files: str, funds: DataFrame, listings: DataFrame,
                       clean_path: str, rejects_path: str) -> DataFrame:
    """The clean table from folders of vendor CSV files, one file per stock or fund."""
    return write_clean_table(MarketData.of_tables(
        spark, funds=funds, listings=listings, bar_lines=bar_files.read_vendor_csv(spark, stock_files),
        fund_bar_lines=bar_files.read_vendor_csv(spark, fund_files)), clean_path, rejects_path)


def clean_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the clean table, built by the full job and read back."""
    base = work_path(spark, "clean")
    return build_clean_table(spark, data_dir, f"{base}/clean", f"{base}/rejects")


def audit_bars(spark: SparkSession, data_dir: str, max_move: float = 0.5) -> DataFrame:
    """Suspicious bars: missing days, missing or impossible values, and jumps, one row per problem."""
    return bar_problems(MarketData(spark, data_dir), max_move)


def bar_problems(data: MarketData, max_move: float = 0.5) -> DataFrame:
    """``audit_bars`` of open tables."""
    o, h, l, c, v = (F.col(name) for name in ("open", "high", "low", "close", "volume"))
    found = {
        "missing_value": o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull(),
        "not_positive": F.coalesce(F.least(o, h, l, c) <= 0, F.lit(False)) | (v < 0),
        "outside_range": F.coalesce(h < l, F.lit(False)) | F.coalesce(F.greatest(o, c) > h, F.lit(False)) | (
            F.least(o, c) < l),
        "jump": F.abs("ret") > max_move,
    }
    problems = data.returns.select("symbol", "date", F.explode(F.array_compact(F.array(*[
        F.when(test, name) for name, test in found.items()]))).alias("problem"))
    # Every day between a symbol's first and last bar that the market fund traded on.
    spans = data.bars.groupBy("symbol").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    missing = spans.join(data.market.select("date"), "date", "left_semi").join(
        data.bars.select("symbol", "date"), ["symbol", "date"], "left_anti")
    return problems.unionByName(missing.select("symbol", "date", F.lit("missing_day").alias("problem")))


def match_sector_funds(spark: SparkSession, data_dir: str, least_days: int = 30) -> DataFrame:
    """How closely each stock moves with each sector fund, the closest first."""
    data = MarketData(spark, data_dir)
    listed = data.lookup.select("symbol", F.col("sector_symbol").alias("own"))
    stocks = data.returns.join(listed, "symbol")
    # A dozen funds: each stock row meets the fund rows of its date.
    together = joins.join_market(
        stocks.select("symbol", "date", "ret"), data.sectors.where("sector_ret is not null"),
        data.rows_of("fund_bar_lines")).where("ret is not null")
    x, y = F.col("ret"), F.col("sector_ret")
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count("*") >= least_days)
    moves = together.groupBy("symbol", "sector_symbol").agg(
        F.count("*").alias("days"), F.when(varies, F.corr(x, y)).alias("corr"))
    funds = [F.lit(r[0]) for r in data.sectors.select("sector_symbol").distinct().collect()]
    pairs = stocks.select("symbol", "own").distinct().withColumn("sector_symbol", F.explode(F.array(*funds)))
    closest = Window.partitionBy("symbol").orderBy(F.desc_nulls_last("corr"), "sector_symbol")
    return pairs.join(moves, ["symbol", "sector_symbol"], "left").select(
        "symbol", F.col("sector_symbol").alias("fund_symbol"), F.coalesce("days", F.lit(0)).alias("days"), "corr",
        F.row_number().over(closest).alias("rank"), F.coalesce(F.col("own") == F.col("sector_symbol"), F.lit(False)).alias("listed"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row moving averages of every series' close."""
    bars = MarketData(spark, data_dir).bars
    return bars.select("symbol", "date", "close",
                       series.moving_average("close", 20).alias("ma_20"),
                       series.moving_average("close", 50).alias("ma_50"))


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded stock and market return from each series' first clean row."""
    clean = MarketData(spark, data_dir).clean
    return clean.select("symbol", "date",
                        series.cumulative_return("ret").alias("cum_ret"),
                        series.cumulative_return("market_ret").alias("cum_market_ret"))


def close_diff_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when a stock's close rose from its previous bar, else 0."""
    data = MarketData(spark, data_dir)
    stocks = data.bars.join(data.fund_symbols, "symbol", "left_anti")
    return stocks.select("symbol", "date", "close",
                         series.close_rise_label("close").alias("label"))


def series_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` bars of every symbol's series."""
    return series.first_rows(MarketData(spark, data_dir).bars, n)


def bars_in_date_range(spark: SparkSession, data_dir: str,
                       start: date = date(2025, 4, 1), end: date = date(2026, 3, 31),
                       end_inclusive: bool = False) -> DataFrame:
    """Typed bars with ``start <= date < end`` (``<= end`` when inclusive)."""
    return series.in_date_range(MarketData(spark, data_dir).bars, start, end,
                                end_inclusive)


# Reference SQL (DuckDB) over the input tables registered as views by name,
# used by the tests to check the jobs above. The WITH clause builds typed
# bars, returns, the sector map and the benchmark series; each query selects
# from it.
BAR_STAGES_SQL = r"""
WITH lines AS (
  SELECT * FROM bar_lines UNION ALL SELECT * FROM fund_bar_lines
), cells AS (
  SELECT file_name, line_no, date AS raw_date, close AS raw_close, high AS raw_high,
         low AS raw_low, open AS raw_open, volume AS raw_volume,
         regexp_replace(file_name, '\.csv$', '') AS symbol,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(close, '^\s+|\s+$', '', 'g') AS c,
         regexp_replace(high, '^\s+|\s+$', '', 'g') AS h,
         regexp_replace(low, '^\s+|\s+$', '', 'g') AS l,
         regexp_replace(open, '^\s+|\s+$', '', 'g') AS o,
         regexp_replace(volume, '^\s+|\s+$', '', 'g') AS v
  FROM lines
), flags AS (
  SELECT *,
    coalesce(lower(d) IN ('ticker', 'date', 'price'), false) AS header,
    CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
    (c IS NULL OR lower(c) IN ('', 'nan', 'null', 'n/a', 'na', 'none')) AS c_null,
    (h IS NULL OR lower(h) IN ('', 'nan', 'null', 'n/a', 'na', 'none')) AS h_null,
    (l IS NULL OR lower(l) IN ('', 'nan', 'null', 'n/a', 'na', 'none')) AS l_null,
    (o IS NULL OR lower(o) IN ('', 'nan', 'null', 'n/a', 'na', 'none')) AS o_null,
    (v IS NULL OR lower(v) IN ('', 'nan', 'null', 'n/a', 'na', 'none')) AS v_null
  FROM cells
), checked AS (
  SELECT *,
    (c_null OR regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (h_null OR regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (l_null OR regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (o_null OR regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (v_null OR regexp_full_match(v, '[+-]?[0-9]+(\.0*)?')) AS numbers_ok
  FROM flags
), classified AS (
  SELECT *,
    CASE WHEN header THEN 'header' WHEN day IS NULL OR NOT numbers_ok THEN 'reject'
         ELSE 'data' END AS kind,
    CASE WHEN header THEN NULL WHEN day IS NULL THEN 'bad_date'
         WHEN NOT numbers_ok THEN 'bad_number' END AS reason
  FROM checked
), bars AS (
  SELECT symbol, day AS date,
    arg_max_null(CASE WHEN NOT o_null THEN CAST(o AS DOUBLE) END, line_no) AS open,
    arg_max_null(CASE WHEN NOT h_null THEN CAST(h AS DOUBLE) END, line_no) AS high,
    arg_max_null(CASE WHEN NOT l_null THEN CAST(l AS DOUBLE) END, line_no) AS low,
    arg_max_null(CASE WHEN NOT c_null THEN CAST(c AS DOUBLE) END, line_no) AS close,
    arg_max_null(CASE WHEN NOT v_null
                      THEN CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS BIGINT) END,
                 line_no) AS volume
  FROM classified WHERE kind = 'data' GROUP BY symbol, day
), returns AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1
         AS ret
  FROM bars
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
                                 ORDER BY updated_at DESC, security_id DESC) AS rn
    FROM listings) WHERE rn = 1
), lookup AS (
  SELECT x.symbol, x.sector_symbol AS sector_raw, f.fund_symbol AS sector_symbol,
         f.fund_symbol IS NOT NULL AS mapped
  FROM latest x LEFT JOIN (SELECT fund_symbol FROM funds WHERE role = 'sector') f
    ON upper(trim(x.sector_symbol)) = f.fund_symbol
), market AS (
  SELECT r.date, r.ret AS market_ret FROM returns r
  JOIN funds f ON r.symbol = f.fund_symbol AND f.role = 'market'
), sectors AS (
  SELECT r.symbol AS sector_symbol, r.date, r.ret AS sector_ret FROM returns r
  JOIN funds f ON r.symbol = f.fund_symbol AND f.role = 'sector'
), stock_market AS (
  SELECT s.symbol, s.date, s.open, s.high, s.low, s.close, s.volume, s.ret, m.market_ret
  FROM returns s JOIN market m USING (date)
  WHERE s.symbol NOT IN (SELECT fund_symbol FROM funds)
), market_stats AS (
  SELECT *, ret - market_ret AS excess_ret,
    CASE WHEN n = 30 THEN cov / NULLIF(sx * sy, 0) END AS corr_30,
    CASE WHEN n = 30 THEN cov / NULLIF(var, 0) END AS beta_30,
    CASE WHEN n = 30 THEN cov END AS cov_30,
    CASE WHEN n = 30 THEN var END AS var_30
  FROM (
    SELECT *,
      count(CASE WHEN ret IS NOT NULL AND market_ret IS NOT NULL THEN 1 END) OVER w AS n,
      covar_samp(ret, market_ret) OVER w AS cov, var_samp(market_ret) OVER w AS var,
      stddev_samp(ret) OVER w AS sx, stddev_samp(market_ret) OVER w AS sy
    FROM stock_market
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
), clean AS (
  SELECT symbol, date, open, high, low, close, volume, ret, market_ret, excess_ret,
    corr_30, beta_30, sector_ret, ret - sector_ret AS excess_ret_sector,
    CASE WHEN s_n = 30 THEN s_cov / NULLIF(s_sx * s_sy, 0) END AS corr_30_sector,
    CASE WHEN s_n = 30 THEN s_cov / NULLIF(s_var, 0) END AS beta_30_sector
  FROM (
    SELECT m.*, s.sector_ret,
      count(CASE WHEN m.ret IS NOT NULL AND s.sector_ret IS NOT NULL THEN 1 END) OVER w
        AS s_n,
      covar_samp(m.ret, s.sector_ret) OVER w AS s_cov,
      var_samp(s.sector_ret) OVER w AS s_var,
      stddev_samp(m.ret) OVER w AS s_sx, stddev_samp(s.sector_ret) OVER w AS s_sy
    FROM market_stats m
    JOIN lookup k ON k.symbol = m.symbol AND k.mapped
    JOIN sectors s ON s.sector_symbol = k.sector_symbol AND s.date = m.date
    WINDOW w AS (PARTITION BY m.symbol ORDER BY m.date
                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
)
"""

PARSE_BAR_LINES_SQL = BAR_STAGES_SQL + "SELECT * FROM bars"
BAR_LINE_REJECTS_SQL = BAR_STAGES_SQL + """
SELECT file_name, line_no, any_value(reason) AS reason,
       any_value(concat_ws(',', coalesce(raw_date, ''), coalesce(raw_close, ''),
                 coalesce(raw_high, ''), coalesce(raw_low, ''), coalesce(raw_open, ''),
                 coalesce(raw_volume, ''))) AS raw_line
FROM classified WHERE kind = 'reject' GROUP BY file_name, line_no"""
DAILY_RETURNS_SQL = BAR_STAGES_SQL + "SELECT symbol, date, close, ret FROM returns"
BENCHMARK_RETURNS_SQL = BAR_STAGES_SQL + """
SELECT r.symbol AS fund_symbol, f.role, r.date, r.ret
FROM returns r JOIN funds f ON r.symbol = f.fund_symbol"""
SECTOR_LOOKUP_SQL = BAR_STAGES_SQL + "SELECT * FROM lookup"
MARKET_CORR_BETA_SQL = BAR_STAGES_SQL + """
SELECT symbol, date, ret, market_ret, excess_ret, corr_30, beta_30 FROM market_stats"""
ROLLING_COV_VAR_SQL = BAR_STAGES_SQL + "SELECT symbol, date, cov_30, var_30 FROM market_stats"
CLEAN_MARKET_FEATURES_SQL = BAR_STAGES_SQL + "SELECT * FROM clean"
MOVING_AVERAGES_SQL = BAR_STAGES_SQL + """
SELECT symbol, date, close,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50
FROM bars
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""
SERIES_PREVIEW_SQL = BAR_STAGES_SQL + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER)
         AS row_number
  FROM bars) WHERE row_number <= 5"""
CLOSE_DIFF_LABELS_SQL = BAR_STAGES_SQL + """
SELECT symbol, date, close,
  CASE WHEN coalesce(close, 0) - lag(coalesce(close, 0)) OVER
       (PARTITION BY symbol ORDER BY date) > 0 THEN 1 ELSE 0 END AS label
FROM bars WHERE symbol NOT IN (SELECT fund_symbol FROM funds)"""
EXCESS_RETURNS_SQL = BAR_STAGES_SQL + """
SELECT m.symbol, m.date, m.ret, m.market_ret, m.ret - m.market_ret AS excess_ret,
  s.sector_ret, m.ret - s.sector_ret AS excess_ret_sector
FROM stock_market m
LEFT JOIN lookup k ON k.symbol = m.symbol
LEFT JOIN sectors s ON s.sector_symbol = k.sector_symbol AND s.date = m.date"""
SECTOR_CORR_BETA_SQL = BAR_STAGES_SQL + """
SELECT c.symbol, c.date, k.sector_symbol, c.sector_ret, c.excess_ret_sector,
  c.corr_30_sector, c.beta_30_sector
FROM clean c JOIN lookup k USING (symbol)"""
CUMULATIVE_RETURNS_SQL = BAR_STAGES_SQL + """
SELECT symbol, date,
  product(1 + coalesce(ret, 0)) OVER w - 1 AS cum_ret,
  product(1 + coalesce(market_ret, 0)) OVER w - 1 AS cum_market_ret
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
BARS_IN_DATE_RANGE_SQL = BAR_STAGES_SQL + """
SELECT * FROM bars WHERE date >= DATE '2025-04-01' AND date < DATE '2026-03-31'"""
