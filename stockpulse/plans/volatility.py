"""Next-day trading range of every stock and fund, forecast from its own recent ranges."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import series
from stockpulse.plans import market
from stockpulse.plans.context import MarketData
from stockpulse.session import save_work, work_path


def daily_ranges(bars: DataFrame, n: int = 30) -> DataFrame:
    """``day_range`` = ln(high / low), its mean over ``n`` bars, and the next bar's range and date.

    Bars without a valid high and low don't count; a symbol's first ``n - 1`` rows are left out.
    """
    ranges = bars.where("low > 0 and high >= low").select(
        "symbol", "date", F.log(F.col("high") / F.col("low")).alias("day_range"))
    following = series.series_window()
    return ranges.select(
        "symbol", "date", "day_range", F.avg("day_range").over(series.trailing(n)).alias("mean_30"),
        F.lead("day_range").over(following).alias("next_range"), F.lead("date").over(following).alias("next_date"),
        F.row_number().over(following).alias("_row")).where(F.col("_row") >= n).drop("_row")


def fit_ranges(train: DataFrame) -> tuple[float, float, float] | None:
    """Intercept and slopes of ``next_range`` on ``day_range`` and ``mean_30``; None if they aren't unique."""
    x, z, y = "day_range", "mean_30", "next_range"
    m = train.agg(
        F.count("*").alias("n"), F.avg(x).alias("x"), F.avg(z).alias("z"), F.avg(y).alias("y"),
        F.var_pop(x).alias("xx"), F.var_pop(z).alias("zz"), F.covar_pop(x, z).alias("xz"),
        F.covar_pop(x, y).alias("xy"), F.covar_pop(z, y).alias("zy")).first()
    # Spreads this small beside the mean are rounding errors of equal values.
    if m["n"] < 3 or m["xx"] <= 1e-20 * m["x"] ** 2 or m["zz"] <= 1e-20 * m["z"] ** 2:
        return None
    rest = m["xx"] * m["zz"] - m["xz"] ** 2
    if rest <= 1e-12 * m["xx"] * m["zz"]:
        return None
    b = (m["xy"] * m["zz"] - m["zy"] * m["xz"]) / rest
    c = (m["zy"] * m["xx"] - m["xy"] * m["xz"]) / rest
    return m["y"] - b * m["x"] - c * m["z"], b, c


def forecast_ranges(bars: DataFrame, report_path: str, train_share: float = 0.8) -> DataFrame:
    """Forecast each bar's following range with one linear fit over the earlier dates of all symbols.

    Rows whose next bar lies in the first ``train_share`` of the dates train the fit.
    Mean squared error and R2 of the train and test rows are written to ``report_path``.
    """
    rows, _ = save_work(daily_ranges(bars), "ranges")
    # One row per trading day, whatever the number of symbols.
    dates = [d for d, in rows.select("date").distinct().orderBy("date").collect()]
    cut = math.floor(Fraction(str(train_share)) * len(dates))
    is_train = F.col("next_date") <= F.lit(dates[cut - 1]) if cut else F.lit(False)
    rows = rows.withColumn("split", F.when(F.col("next_date").isNull(), "next").when(is_train, "train").otherwise("test"))
    found = fit_ranges(rows.where("split = 'train'"))
    forecast = F.lit(None).cast("double")
    if found:
        a, b, c = map(F.lit, found)
        forecast = a + b * F.col("day_range") + c * F.col("mean_30")
    rows = rows.withColumn("forecast", forecast)
    error = F.avg(F.pow(F.col("next_range") - F.col("forecast"), 2))
    rows.where("split <> 'next'").groupBy("split").agg(
        F.count("*").alias("rows"), error.alias("mse"),
        (1 - F.try_divide(error, F.var_pop("next_range"))).alias("r2")).write.parquet(report_path)
    return rows.select("symbol", "date", "day_range", "mean_30", "next_range", "split", "forecast")


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range forecasts of all stocks and funds from their vendor bars."""
    return forecast_ranges(MarketData(spark, data_dir).bars, work_path(spark, "range-errors"))


# Reference SQL (DuckDB) over the input tables registered as views by name, used by the tests.
FORECAST_VOLATILITY_SQL = market.BAR_STAGES_SQL + """
, ranges AS (
  SELECT symbol, date, ln(high / low) AS day_range FROM bars WHERE low > 0 AND high >= low
), around AS (
  SELECT symbol, date, day_range, avg(day_range) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30,
    lead(day_range) OVER w AS next_range, lead(date) OVER w AS next_date, row_number() OVER w AS rn
  FROM ranges WINDOW w AS (PARTITION BY symbol ORDER BY date)
), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM around WHERE rn >= 30)
), divided AS (
  SELECT a.* EXCLUDE (rn, next_date),
    CASE WHEN next_date IS NULL THEN 'next' WHEN d.day <= floor(d.n * 4 / 5) THEN 'train' ELSE 'test' END AS split
  FROM around a LEFT JOIN days d ON d.date = a.next_date WHERE rn >= 30
), moments AS (
  SELECT avg(day_range) AS x, avg(mean_30) AS z, avg(next_range) AS y, var_pop(day_range) AS xx, var_pop(mean_30) AS zz,
    covar_pop(day_range, mean_30) AS xz, covar_pop(day_range, next_range) AS xy, covar_pop(mean_30, next_range) AS zy
  FROM divided WHERE split = 'train'
), slopes AS (
  SELECT x, y, z, (xy * zz - zy * xz) / (xx * zz - xz * xz) AS b, (zy * xx - xy * xz) / (xx * zz - xz * xz) AS c
  FROM moments
)
SELECT d.*, y + b * (day_range - x) + c * (mean_30 - z) AS forecast FROM divided d, slopes"""
