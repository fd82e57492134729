"""Report tables behind the charts: correlation matrix, histograms, quantiles.

These replace drawn figures with tables for all symbols at once; a plotting
front end reads them per symbol.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators import series
from stockpulse.plans import market
from stockpulse.plans.context import MarketData

CORRELATION_COLUMNS = ["ret", "market_ret", "excess_ret", "volume", "corr_30", "beta_30"]
HISTOGRAM_BINS = 100


def correlation_matrix(spark: SparkSession, data_dir: str,
                       columns=CORRELATION_COLUMNS) -> DataFrame:
    """Per stock, the Pearson correlation of every ordered pair of columns.

    Each pair uses the rows where both values are present. One grouped pass
    computes the co-moments of all pairs; constant columns give NULL.
    """
    clean = MarketData(spark, data_dir).clean
    cols = list(columns)
    rows = clean.select("symbol", *[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for a, b in combinations(cols, 2):
        x, y = F.col(a), F.col(b)
        aggs += [F.regr_count(y, x).alias(f"n|{a}|{b}"),
                 F.regr_sxy(y, x).alias(f"sxy|{a}|{b}"),
                 F.regr_sxx(y, x).alias(f"sxx|{a}|{b}"),
                 F.regr_syy(y, x).alias(f"syy|{a}|{b}")]
    for a in cols:
        aggs += [F.count(F.col(a)).alias(f"n|{a}"), F.var_pop(F.col(a)).alias(f"v|{a}")]
    moments = rows.groupBy("symbol").agg(*aggs)

    def pair_corr(a: str, b: str):
        n, sxy = F.col(f"`n|{a}|{b}`"), F.col(f"`sxy|{a}|{b}`")
        sxx, syy = F.col(f"`sxx|{a}|{b}`"), F.col(f"`syy|{a}|{b}`")
        return F.when(n >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))

    entries = []
    for a in cols:
        for b in cols:
            if a == b:
                value = F.when((F.col(f"`n|{a}`") >= 2) & (F.col(f"`v|{a}`") > 0),
                               F.lit(1.0))
            else:
                value = pair_corr(*sorted((a, b), key=cols.index))
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    value.alias("corr")))
    return moments.select("symbol", F.explode(F.array(*entries)).alias("e")).select(
        "symbol", "e.column_a", "e.column_b", "e.corr")


def _non_null_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketData(spark, data_dir).returns.where(F.col("ret").isNotNull()).select(
        "symbol", "ret")


def return_distribution(spark: SparkSession, data_dir: str,
                        bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of each series' daily returns, empty bins included.

    Series bounds come from a window over the series' own partition, and the
    empty bins are added as zero rows to the same grouping, so no join is
    needed.
    """
    whole = Window.partitionBy("symbol")
    rets = _non_null_returns(spark, data_dir).withColumns({
        "_lo": F.min("ret").over(whole), "_hi": F.max("ret").over(whole)})
    rets = rets.where(F.col("_lo") < F.col("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = rets.select(
        "symbol", "_lo", "_w",
        F.least(F.floor((F.col("ret") - F.col("_lo")) / F.col("_w")) + F.lit(1),
                F.lit(bins)).cast("int").alias("bin"),
        F.lit(1).alias("_hit"))
    empty = (rets.groupBy("symbol").agg(F.first("_lo").alias("_lo"),
                                        F.first("_w").alias("_w"))
             .select("symbol", "_lo", "_w",
                     F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
                     F.lit(0).alias("_hit")))
    counted = binned.unionByName(empty).groupBy("symbol", "bin").agg(
        F.first("_lo").alias("_lo"), F.first("_w").alias("_w"),
        F.sum("_hit").cast("bigint").alias("rows"))
    lo = F.col("_lo") + (F.col("bin") - F.lit(1)) * F.col("_w")
    return counted.select("symbol", "bin", lo.alias("lo"), (lo + F.col("_w")).alias("hi"),
                          "rows")


def approx_return_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each series' returns (mergeable sketch)."""
    rets = _non_null_returns(spark, data_dir)
    q = F.percentile_approx("ret", [0.25, 0.5, 0.75], accuracy)
    return rets.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table behind the price, volume, cumulative-return and correlation charts."""
    return chart_rows(MarketData(spark, data_dir).clean)


def chart_rows(clean: DataFrame) -> DataFrame:
    """``chart_series`` of a clean table."""
    corr = F.col("corr_30")
    band = (F.when(corr >= 0.5, F.lit("strong")).when(corr >= 0, F.lit("weak"))
            .when(corr < 0, F.lit("negative")))
    return clean.select(
        "symbol", "date", "open", "high", "low", "close", "volume",
        series.moving_average("close", 20).alias("ma_20"),
        series.moving_average("close", 50).alias("ma_50"),
        series.candle_direction().alias("candle"),
        series.cumulative_return("ret").alias("cum_ret"),
        series.cumulative_return("market_ret").alias("cum_market_ret"),
        "corr_30", band.alias("corr_band"),
        (F.dayofweek("date").between(2, 6)).alias("weekday"))


def returns_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and count of each stock's daily returns per weekday.

    A calendar-effect check on the clean table: weekday is 1 (Monday) to 5.
    """
    clean = MarketData(spark, data_dir).clean.where(F.col("ret").isNotNull())
    weekday = (F.dayofweek("date") + F.lit(5)) % F.lit(7) + F.lit(1)
    return clean.groupBy("symbol", weekday.cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("sd_ret"),
        F.avg(F.when(F.col("ret") > 0, 1.0).otherwise(0.0)).alias("up_share"))


# Reference SQL (DuckDB) of the report tables, used by the tests.
CHART_SERIES_SQL = market.BAR_STAGES_SQL + """
SELECT symbol, date, open, high, low, close, volume,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
  CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS candle,
  product(1 + coalesce(ret, 0)) OVER wall - 1 AS cum_ret,
  product(1 + coalesce(market_ret, 0)) OVER wall - 1 AS cum_market_ret,
  corr_30,
  CASE WHEN corr_30 >= 0.5 THEN 'strong' WHEN corr_30 >= 0 THEN 'weak'
       WHEN corr_30 < 0 THEN 'negative' END AS corr_band,
  isodow(date) <= 5 AS weekday
FROM clean
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
RETURN_DISTRIBUTION_SQL = market.BAR_STAGES_SQL + """
, bounds AS (
  SELECT symbol, min(ret) AS lo, max(ret) AS hi, (max(ret) - min(ret)) / 100.0 AS w
  FROM returns WHERE ret IS NOT NULL GROUP BY symbol HAVING min(ret) < max(ret)
), hits AS (
  SELECT r.symbol, least(CAST(floor((r.ret - b.lo) / b.w) AS BIGINT) + 1, 100) AS bin,
         count(*) AS n
  FROM returns r JOIN bounds b USING (symbol) WHERE r.ret IS NOT NULL GROUP BY 1, 2
)
SELECT b.symbol, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lo,
  b.lo + (g.bin - 1) * b.w + b.w AS hi, coalesce(h.n, 0) AS rows
FROM bounds b, range(1, 101) AS g(bin)
LEFT JOIN hits h ON h.symbol = b.symbol AND h.bin = g.bin"""
RETURNS_BY_WEEKDAY_SQL = market.BAR_STAGES_SQL + """
SELECT symbol, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS rows,
  avg(ret) AS mean_ret, stddev_samp(ret) AS sd_ret,
  avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS up_share
FROM clean WHERE ret IS NOT NULL GROUP BY 1, 2"""
