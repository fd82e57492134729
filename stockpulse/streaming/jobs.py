"""Streaming ingest jobs: daily trade bars, daily sentiment, article table.

Each job reads a landing folder of Parquet files as a stream (new files are
new arrivals), keeps its progress and operator state in a checkpoint folder,
and can be stopped and restarted at any point without losing or repeating
input:

* a trade or response saved twice is an identical row, so ``dropDuplicates``
  on its id drops the copy, however late either lands; the state holds every
  id seen, for which a cluster should use the RocksDB state store;
* the bar and sentiment aggregations keep one state row per symbol and day,
  so a trade arriving days late updates its own day's bar;
* updated aggregates are stored per micro-batch (``streaming.tables``), and
  articles go to a file sink whose commit log makes appends exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.dates import local_date
from stockpulse.operators.sentiment import score_articles
from stockpulse.schemas import ARTICLES, DAILY_SENTIMENT, NEWS_RESPONSES, TRADE_BARS, TRADES
from stockpulse.sources.news import flatten_articles
from stockpulse.streaming import tables


def read_stream(spark: SparkSession, path: str, schema, bytes_per_batch: int | None = None):
    """New files of a folder, at most ``bytes_per_batch`` at a time.

    A limit in bytes keeps the number of batches in proportion to the data, however many files it lands in.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def bar_updates(trades: DataFrame, tz: str = "UTC") -> DataFrame:
    """Streaming daily bars (update mode) from a stream of trade prints.

    Files may land in any order and at any time: seen ids are kept in state
    without a watermark, since a watermark would drop late rows as well as
    late copies.
    """
    once = trades.dropDuplicates(["trade_id"])
    order = F.struct("trade_time", "trade_id")
    bars = (once.where(F.col("price").isNotNull())
            .groupBy("symbol", local_date(F.col("trade_time"), tz).alias("date"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades")))
    return bars.select("symbol", "date", "open", "high", "low", "close",
                       F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
                       F.col("trades").cast("bigint").alias("trades"))


def maintain_daily_bars(spark: SparkSession, source: str, table: str, checkpoint: str,
                        tz: str = "UTC", bytes_per_batch: int | None = None,
                        trigger_once: bool = True):
    """Keep the daily bar table of ``table`` up to date with ``source``."""
    updates = bar_updates(read_stream(spark, source, TRADES, bytes_per_batch), tz)
    builder = (updates.writeStream.outputMode("update")
               .foreachBatch(tables.batch_writer(table)))
    return tables.run_until_caught_up(builder, checkpoint, trigger_once)


def daily_bars_table(spark: SparkSession, table: str) -> DataFrame:
    return tables.current(spark, table, TRADE_BARS, ["symbol", "date"])


def sentiment_updates(responses: DataFrame, tz: str = "UTC", scorer=None) -> DataFrame:
    """Streaming mean sentiment per symbol and day (update mode)."""
    once = responses.dropDuplicates(["response_id"])
    scores = score_articles(flatten_articles(once, tz), scorer)
    return scores.groupBy("symbol", "date").agg(
        F.avg("score").alias("sentiment_score"), F.count(F.lit(1)).alias("articles"))


def maintain_daily_sentiment(spark: SparkSession, source: str, table: str,
                             checkpoint: str, tz: str = "UTC", scorer=None,
                             bytes_per_batch: int | None = None,
                             trigger_once: bool = True):
    """Keep the daily sentiment table of ``table`` up to date with ``source``."""
    updates = sentiment_updates(read_stream(spark, source, NEWS_RESPONSES, bytes_per_batch),
                                tz, scorer)
    builder = (updates.writeStream.outputMode("update")
               .foreachBatch(tables.batch_writer(table)))
    return tables.run_until_caught_up(builder, checkpoint, trigger_once)


def daily_sentiment_table(spark: SparkSession, table: str) -> DataFrame:
    return tables.current(spark, table, DAILY_SENTIMENT, ["symbol", "date"])


def append_articles(spark: SparkSession, source: str, table: str, checkpoint: str,
                    tz: str = "UTC", bytes_per_batch: int | None = None,
                    trigger_once: bool = True):
    """Append served articles of newly arrived responses to ``table``."""
    responses = read_stream(spark, source, NEWS_RESPONSES, bytes_per_batch)
    once = responses.dropDuplicates(["response_id"])
    builder = (flatten_articles(once, tz).writeStream.outputMode("append")
               .format("parquet").option("path", table))
    return tables.run_until_caught_up(builder, checkpoint, trigger_once)


def articles_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ARTICLES).parquet(table)
