"""Round trips through CSV and per-symbol folders, and restart-safe streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockpulse.schemas import TRADES
from stockpulse.session import work_path
from stockpulse.streaming import jobs
from tests.conftest import rows_of

UTC = dt.timezone.utc


def trade(tid, symbol, day, hour, price, size, late_days=0):
    t = dt.datetime(2025, 10, day, hour, 0, tzinfo=UTC)
    return (tid, symbol, t, t + dt.timedelta(days=late_days, minutes=1), price, size,
            "V", None)


def test_daily_bars_stream_survives_restart_and_copies(spark):
    # Made-up trade prints: a copy in the next file, a print three days late, and
    # one whose file lands a day after newer prints.
    first = [trade(1, "AAA", 1, 14, 10.0, 100), trade(2, "AAA", 1, 15, 11.0, None),
             trade(3, "AAA", 2, 14, 12.0, 50)]
    second = [trade(2, "AAA", 1, 15, 11.0, None), trade(4, "AAA", 1, 16, 9.5, 10, 3),
              trade(5, "BBB", 2, 14, None, 10), trade(6, "BBB", 2, 15, 7.0, 5),
              trade(7, "AAA", 1, 13, 10.5, 1)]
    base = work_path(spark, "test-stream")
    source, table, checkpoint = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    spark.createDataFrame(first, TRADES).coalesce(1).write.parquet(f"{source}/0")
    jobs.maintain_daily_bars(spark, f"{source}/*", table, checkpoint)
    before = {(r["symbol"], r["date"].day): r for r in
              rows_of(jobs.daily_bars_table(spark, table))}
    assert before[("AAA", 1)]["close"] == 11.0 and before[("AAA", 1)]["volume"] == 100
    spark.createDataFrame(second, TRADES).coalesce(1).write.parquet(f"{source}/1")
    jobs.maintain_daily_bars(spark, f"{source}/*", table, checkpoint)
    jobs.maintain_daily_bars(spark, f"{source}/*", table, checkpoint)
    after = {(r["symbol"], r["date"].day): r for r in
             rows_of(jobs.daily_bars_table(spark, table))}
    aaa = after[("AAA", 1)]
    assert (aaa["open"], aaa["high"], aaa["low"], aaa["close"], aaa["volume"],
            aaa["trades"]) == (10.5, 11.0, 9.5, 9.5, 111, 4)
    assert after[("BBB", 2)]["trades"] == 1 and after[("AAA", 2)]["volume"] == 50
    assert len(after) == 3


def test_many_small_files_are_one_batch(spark):
    # Made-up trade prints, one a file.
    base = work_path(spark, "test-files")
    prints = [trade(i, "AAA", 1 + i % 3, 14, 10.0 + i, 1) for i in range(12)]
    spark.createDataFrame(prints, TRADES).repartition(12, "trade_id").write.parquet(f"{base}/landing/0")
    jobs.maintain_daily_bars(spark, f"{base}/landing/*", f"{base}/table", f"{base}/checkpoint", bytes_per_batch=2 ** 20)
    table = spark.read.parquet(f"{base}/table")
    assert [r[0] for r in table.select("batch_id").distinct().collect()] == [0]
    assert sum(r["trades"] for r in jobs.daily_bars_table(spark, f"{base}/table").collect()) == 12


def test_article_stream_appends_each_article_once(spark):
    import json
    from stockpulse.schemas import NEWS_RESPONSES
    t0 = dt.datetime(2025, 4, 9, 6, 0, tzinfo=UTC)
    body = json.dumps([{"datetime": 1743638400, "id": 1, "headline": "h", "summary": "s"}])
    # Made-up saved responses; response 1 is saved twice, once in each file.
    first = [(1, "AAA", "2025-04-01", "2025-04-08", t0, 200, body)]
    second = [(1, "AAA", "2025-04-01", "2025-04-08", t0, 200, body),
              (2, "AAA", "2025-04-08", "2025-04-15", t0 + dt.timedelta(minutes=5), 200, body)]
    base = work_path(spark, "test-articles")
    source, table, checkpoint = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    spark.createDataFrame(first, NEWS_RESPONSES).coalesce(1).write.parquet(f"{source}/0")
    jobs.append_articles(spark, f"{source}/*", table, checkpoint)
    spark.createDataFrame(second, NEWS_RESPONSES).coalesce(1).write.parquet(f"{source}/1")
    jobs.append_articles(spark, f"{source}/*", table, checkpoint)
    got = rows_of(jobs.articles_table(spark, table), "response_id")
    assert [(r["response_id"], r["position"]) for r in got] == [(1, 0), (2, 0)]


def test_missing_requested_stock_fails(spark, tiny_dir):
    from stockpulse.plans.context import MarketData
    with pytest.raises(ValueError):
        MarketData(spark, tiny_dir).clean_rows(symbols=["NOPE"])
