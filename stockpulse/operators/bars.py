"""Daily OHLCV bars from trade prints.

Trades are delivered at least once (a copy is an identical row), the market
fund alone carries a large share of all prints, and single stocks are skewed.
The bar build is two map-side-combined aggregations:

1. group by ``(symbol, date, trade_id)`` - collapses copies; hashing on the
   trade id spreads even the hottest symbol-day over all tasks;
2. group by ``(symbol, date)`` - partial aggregates per task are merged, so
   the second shuffle moves one small row per symbol-day per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.dates import local_date


def daily_bars(trades: DataFrame, tz: str = "UTC") -> DataFrame:
    """One bar per symbol and calendar day (in ``tz``) that has a priced trade.

    ``open``/``close`` are the prices of the first/last trade ordered by
    ``(trade_time, trade_id)``; ``volume`` sums non-NULL sizes (0 if none);
    ``trades`` counts distinct trade ids. Symbols are taken as given.
    """
    priced = trades.where(F.col("price").isNotNull())
    one_per_trade = priced.groupBy(
        "symbol", local_date(F.col("trade_time"), tz).alias("date"), "trade_id"
    ).agg(F.any_value("trade_time").alias("trade_time"),
          F.any_value("price").alias("price"), F.any_value("size").alias("size"))
    order = F.struct("trade_time", "trade_id")
    return one_per_trade.groupBy("symbol", "date").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trades"))
