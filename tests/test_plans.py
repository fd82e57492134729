"""Physical plans: no Python in the price stage, partitioned windows, pruned scans."""

from __future__ import annotations

import re

from stockpulse.plans import market, news, trades
from stockpulse.plans.context import MarketData


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_table_stays_in_the_jvm_and_partitions_every_window(spark, tiny_dir):
    plan = plan_of(MarketData(spark, tiny_dir).clean)
    assert "Python" not in plan and "ArrowEval" not in plan
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(w.startswith("symbol") for w in windows)
    bar_aggregates = [line for line in plan.splitlines() if "max_by(open_value" in line]
    assert bar_aggregates and all("HashAggregate" in line for line in bar_aggregates)


def test_clean_table_reads_no_whole_frame_for_each_row(spark, tiny_dir):
    frames = re.findall(r"specifiedwindowframe\(RowFrame, (-\d+), currentrow", plan_of(MarketData(spark, tiny_dir).clean))
    assert frames and all(frame == "-4" for frame in frames)


def test_benchmark_joins_are_broadcast(spark, tiny_dir):
    plan = plan_of(market.market_corr_beta(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_of(trades.build_daily_bars(spark, tiny_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "venue" not in schema and "conditions" not in schema
    assert "received_at" not in schema
    assert "IsNotNull(price)" in plan


def test_sentiment_scoring_is_native_by_default(spark, tiny_dir):
    plan = plan_of(news.daily_sentiment(spark, tiny_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    funds_plan = plan_of(MarketData(spark, tiny_dir).benchmarks)
    assert "PushedFilters" in funds_plan
