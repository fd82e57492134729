"""Audits of bars, fund matches, reader agreement and explained predictions. Rows here are made up for the tests."""

from __future__ import annotations

import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from stockpulse.plans import market, models
from stockpulse.plans.context import MarketData
from stockpulse.schemas import BARS, FEATURE_COLUMNS, FUNDS
from tests.conftest import rows_of

DAYS = [date(2025, 4, 1) + timedelta(n) for n in range(6)]


def test_bar_problems(spark):
    sound = (10.0, 11.0, 9.0, 10.0, 5)
    bars = {"QMX": [sound] * 6, "A": [
        sound, None, (None, 11.0, 9.0, 10.0, -1), (10.0, 9.0, 9.5, 10.0, None), (0.0, 40.0, 0.0, 40.0, 1), sound],
        "B": [None, sound, None, None, None, None]}
    data = MarketData.of_tables(spark, funds=spark.createDataFrame([("QMX", "market", None, "m", None)], FUNDS))
    data.bars = spark.createDataFrame([(s, d, *b) for s, rows in bars.items() for d, b in zip(DAYS, rows) if b], BARS)
    data.fund_bars = data.bars.where("symbol = 'QMX'")
    found = {(r["symbol"], r["date"].day, r["problem"]) for r in rows_of(market.bar_problems(data))}
    assert found == {
        ("A", 2, "missing_day"), ("A", 3, "missing_value"), ("A", 3, "not_positive"), ("A", 4, "missing_value"),
        ("A", 4, "outside_range"), ("A", 5, "not_positive"), ("A", 5, "jump"), ("A", 6, "jump")}


def test_fund_matches_follow_pandas(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    data = MarketData(spark, data_dir)
    returns = data.returns.select("symbol", "date", "ret").toPandas().pivot(index="date", columns="symbol", values="ret")
    found = pd.DataFrame(rows_of(market.match_sector_funds(spark, data_dir)))
    for r in found.sample(20, random_state=1).itertuples():
        both = returns[[r.symbol, r.fund_symbol]].dropna()
        assert r.days == len(both) and r.corr == pytest.approx(both.corr().iloc[0, 1])
    for _, one in found.groupby("symbol"):
        assert len(one) == 11 and list(one.sort_values("rank")["corr"]) == sorted(one["corr"], reverse=True)
        assert one["listed"].sum() <= 1


def test_explained_predictions_add_up(spark, data_root):
    rows = pd.DataFrame(rows_of(models.explain_baseline_model(spark, os.path.join(data_root, "sf0.01"))))
    total = rows["base_value"] + rows[[f"shap_{c}" for c in FEATURE_COLUMNS]].sum(axis=1)
    assert np.abs(total - np.log(rows["probability"] / (1 - rows["probability"]))).max() < 1e-6
    assert rows["base_value"].nunique() == 1 and len(rows) > 100
