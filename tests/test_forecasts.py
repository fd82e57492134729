"""Forecast and study jobs: their laws on the small tables, and plain-Python versions on made-up rows."""

from __future__ import annotations

import os
import threading
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockpulse.plans import  studies
from tests.conftest import rows_of

DAYS = [date(2025, 1, 1) + timedelta(n) for n in range(40)]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_event_returns_match_a_plain_version(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], {(t, k): [] for t in studies.TONES for k in range(-5, 6)}
    for symbol, n in (("A", 30), ("B", 4), ("C", 1)):
        values = [None if rng.random() < .2 else float(rng.normal()) for _ in range(n)]
        tones = [rng.choice(["positive", "neutral", None]) for _ in range(n)]
        rows += [(symbol, DAYS[i], v, t) for i, (v, t) in enumerate(zip(values, tones))]
        for i, t in enumerate(tones):
            for k in range(-5, 6):
                if t and 0 <= i + k < n and values[i + k] is not None:
                    expected[t, k].append(values[i + k])
    table = spark.createDataFrame(rows, "symbol string, date date, excess_ret double, tone string").orderBy(F.rand(2))
    found = rows_of(studies.event_returns(table, F.col("tone")))
    assert len(found) == 33
    for r in found:
        values = expected[r["tone"], r["offset"]]
        assert r["events"] == len(values)
        assert r["mean_excess_ret"] == (pytest.approx(np.mean(values)) if values else None)
        assert r["sd_excess_ret"] == (pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None)


def test_event_study_counts_every_news_day(spark, data_dir):
    from stockpulse.plans import market, news
    rows = rows_of(studies.sentiment_event_study(spark, data_dir))
    joined = news.join_sentiment(spark, data_dir).where("sentiment_score is not null").join(
        market.market_corr_beta(spark, data_dir).select("symbol", "date", "excess_ret"), ["symbol", "date"])
    assert sum(r["events"] for r in rows if r["offset"] == 0) == joined.where("excess_ret is not null").count()


def test_linear_models_match_numpy_in_any_unit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    ret = x @ [0.3, -0.2, 0.0] + 0.05 + rng.normal(size=400)
    rows = [("train" if i < 300 else "test", float(r), int(r > 0), *map(float, v), 7.0) for i, (r, v) in enumerate(zip(ret, x))]
    names = ["a", "b", "c", "same"]
    table = spark.createDataFrame(rows, "split string, ret double, label int, " + ", ".join(f"{c} double" for c in names))
    found = rows_of(studies.score_linear_models(table, names), "model", "split")
    scaled = table.withColumns({"a": F.col("a") * 1e9, "b": F.col("b") * 1e-7 + 3})
    for one, other in zip(found, rows_of(studies.score_linear_models(scaled, names), "model", "split")):
        assert all(one[k] == (pytest.approx(other[k], rel=1e-6) if isinstance(one[k], float) else other[k]) for k in one)
    full = np.column_stack((np.ones(400), x))
    fitted = full @ np.linalg.lstsq(full[:300], ret[:300], rcond=None)[0]
    beta = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-full[:300] @ beta))
        beta += np.linalg.solve(full[:300].T @ (full[:300] * (p * (1 - p))[:, None]), full[:300].T @ ((ret[:300] > 0) - p))
    odds = full @ beta
    for r in found:
        part = slice(0, 300) if r["split"] == "train" else slice(300, 400)
        up = ret[part] > 0
        if r["model"] == "linear":
            mse = np.mean((ret[part] - fitted[part]) ** 2)
            assert r["mse"] == pytest.approx(mse) and r["r2"] == pytest.approx(1 - mse / np.var(ret[part]))
            assert r["accuracy"] == pytest.approx(np.mean((fitted[part] > 0) == up)) and r["log_loss"] is None
        else:
            assert r["log_loss"] == pytest.approx(np.mean(np.log1p(np.exp(np.where(up, -odds[part], odds[part])))))
            assert r["accuracy"] == pytest.approx(np.mean((odds[part] > 0) == up)) and r["mse"] is None
