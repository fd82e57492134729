"""Global positions, symbol ids, holdout split, expanding folds and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import ordering, splits
from tests.conftest import rows_of


def grid(spark, symbols, n_days):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(n_days)]
    return spark.createDataFrame([(s, d) for s in symbols for d in days],
                                 "symbol string, date date")


def test_symbol_ids_in_binary_order(spark):
    df = spark.createDataFrame([(s,) for s in ["b", "B.A", "BA", "B", "A", "a", "ZZ"]],
                               "symbol string")
    got = [r["symbol"] for r in rows_of(ordering.symbol_ids(df), "symbol_id")]
    assert got == sorted(["b", "B.A", "BA", "B", "A", "a", "ZZ"])
    ids = [r["symbol_id"] for r in rows_of(ordering.symbol_ids(df), "symbol_id")]
    assert ids == list(range(7))


def test_positions_follow_symbol_then_date(spark):
    df = grid(spark, ["CC", "AA", "AB", "B"], 3).repartition(5)
    got = rows_of(ordering.with_positions(df), "position")
    assert [(r["symbol"], r["position"]) for r in got][:4] == [
        ("AA", 0), ("AA", 1), ("AA", 2), ("AB", 3)]
    assert [r["position"] for r in got] == list(range(12))
    dates = [r["date"] for r in got if r["symbol"] == "B"]
    assert dates == sorted(dates)


def test_holdout_is_last_symbols_and_time_order_cuts_whole_dates(spark):
    df = grid(spark, ["A", "B", "C", "D", "E"], 10)
    by_symbol = splits.holdout_split(df)
    test = {r["symbol"] for r in by_symbol.where("split = 'test'").collect()}
    assert test == {"E"} and by_symbol.where("split = 'train'").count() == 40
    by_time = splits.holdout_split(df, order="time")
    test_days = {r["date"] for r in by_time.where("split = 'test'").collect()}
    assert test_days == {dt.date(2025, 1, 9), dt.date(2025, 1, 10)}


def test_expanding_folds_sizes(spark):
    rows = spark.createDataFrame([("S", dt.date(2025, 1, 1) + dt.timedelta(days=i), i)
                                  for i in range(20)],
                                 "symbol string, date date, position long")
    folds = splits.expanding_folds(rows)
    sizes = {r["fold"]: (r["t"], r["v"]) for r in folds.groupBy("fold").agg(
        F.count(F.when(F.col("role") == "train", 1)).alias("t"),
        F.count(F.when(F.col("role") == "validate", 1)).alias("v")).collect()}
    assert sizes == {0: (5, 3), 1: (8, 3), 2: (11, 3), 3: (14, 3), 4: (17, 3)}
    first_validate = folds.where("fold = 0 and role = 'validate'").agg(
        F.min("position")).first()[0]
    last_train = folds.where("fold = 0 and role = 'train'").agg(F.max("position")).first()[0]
    assert last_train < first_validate
