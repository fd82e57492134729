"""Window operators: returns, rolling correlation and beta, averages, lags."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from stockpulse.operators import series
from tests.conftest import rows_of

START = dt.date(2020, 1, 1)


def days(n):
    return [START + dt.timedelta(days=i) for i in range(n)]


def pair_frame(spark, x, y, symbol="S"):
    rows = [(symbol, d, None if a is None else float(a), None if b is None else float(b))
            for d, a, b in zip(days(len(x)), x, y)]
    return spark.createDataFrame(rows, "symbol string, date date, ret double, market_ret double")


def with_stats(df):
    stats = series.rolling_stats("ret", "market_ret")
    return df.withColumns({"excess_ret": df["ret"] - df["market_ret"],
                           "corr_30": stats["corr"], "beta_30": stats["beta"],
                           "cov_30": stats["cov"], "var_30": stats["var"]})


def test_constant_returns_give_null_statistics(spark):
    # The original feature test: 40 days of constant returns.
    df = with_stats(pair_frame(spark, [0.01] * 40, [0.005] * 40))
    got = rows_of(df, "date")
    assert round(got[0]["excess_ret"], 3) == 0.005
    assert all(r["corr_30"] is None and r["beta_30"] is None for r in got)
    sector = with_stats(pair_frame(spark, [0.01] * 40, [0.004] * 40))
    assert round(rows_of(sector, "date")[0]["excess_ret"], 3) == 0.006


def test_beta_two_and_correlation_one(spark):
    rng = np.random.default_rng(1)
    m = rng.normal(0, 0.01, 45)
    got = rows_of(with_stats(pair_frame(spark, 2 * m, m)), "date")
    full = [r for r in got if r["beta_30"] is not None]
    assert len(full) == 45 - 29
    assert all(abs(r["beta_30"] - 2) < 1e-9 and abs(r["corr_30"] - 1) < 1e-9 for r in full)


def test_matches_pandas_rolling_with_a_null_inside(spark):
    rng = np.random.default_rng(2)
    x = list(rng.normal(0, 0.02, 80))
    y = list(0.5 * np.array(x) + rng.normal(0, 0.01, 80))
    x[0] = None
    x[40] = None
    got = pd.DataFrame(rows_of(with_stats(pair_frame(spark, x, y)), "date"))
    s = pd.Series([np.nan if v is None else v for v in x], dtype=float)
    t = pd.Series(y)
    expected_corr = s.rolling(30).corr(t)
    expected_beta = s.rolling(30).cov(t) / t.rolling(30).var()
    for i in range(80):
        e = expected_corr[i]
        if np.isnan(e):
            assert got.loc[i, "corr_30"] is None or np.isnan(got.loc[i, "corr_30"])
        else:
            assert got.loc[i, "corr_30"] == pytest.approx(e, rel=1e-9)
            assert got.loc[i, "beta_30"] == pytest.approx(expected_beta[i], rel=1e-9)
    # Rows 0..29 (first return NULL) and the 30 frames holding row 40 are NULL.
    nulls = [i for i in range(80) if got.loc[i, "corr_30"] is None
             or np.isnan(got.loc[i, "corr_30"])]
    assert nulls == list(range(30)) + list(range(40, 70))


def test_beta_one_against_itself(spark):
    rng = np.random.default_rng(3)
    m = rng.normal(0, 0.01, 35)
    got = rows_of(with_stats(pair_frame(spark, m, m)), "date")
    assert abs(got[-1]["beta_30"] - 1.0) < 1e-12


def test_daily_return_zero_and_null_closes(spark):
    rows = [("S", d, c) for d, c in zip(days(5), [10.0, 0.0, 5.0, None, 6.0])]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = [r["ret"] for r in rows_of(series.with_daily_returns(df), "date")]
    assert got[0] is None and got[1] == -1.0 and got[2] is None
    assert got[3] is None and got[4] is None
    padded = [r["ret"] for r in rows_of(series.with_daily_returns(df, pad=True), "date")]
    assert padded[4] == pytest.approx(0.2)


def test_cumulative_return_treats_null_as_zero(spark):
    rows = [("S", d, r) for d, r in zip(days(4), [None, 0.1, -1.0, 0.5])]
    df = spark.createDataFrame(rows, "symbol string, date date, ret double")
    got = [r["c"] for r in rows_of(df.select("date", series.cumulative_return("ret")
                                             .alias("c")), "date")]
    assert got == pytest.approx([0.0, 0.1, -1.0, -1.0])


def test_moving_average_needs_full_frame(spark):
    closes = [float(i) for i in range(1, 26)]
    closes[22] = None
    rows = [("S", d, c) for d, c in zip(days(25), closes)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = [r["m"] for r in rows_of(df.select("date", series.moving_average("close", 20)
                                             .alias("m")), "date")]
    assert got[:19] == [None] * 19
    assert got[19] == pytest.approx(10.5) and got[21] == pytest.approx(12.5)
    assert got[22:] == [None] * 3


def test_close_rise_label_and_direction(spark):
    rows = [("S", d, c, r) for d, c, r in zip(days(5), [1.0, 2.0, None, 3.0, 3.0],
                                             [None, 0.1, 0.0, -0.1, None])]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, ret double")
    got = rows_of(df.select("date", series.close_rise_label().alias("l"),
                            series.direction_label().alias("d")), "date")
    assert [r["l"] for r in got] == [0, 1, 0, 1, 0]
    assert [r["d"] for r in got] == [0, 1, 0, 0, 0]


def test_candle_direction_flat_day_is_up(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (None, 1.0)],
                               "open double, close double")
    got = [r[0] for r in df.select(series.candle_direction()).collect()]
    assert got == ["up", "down", None]


def test_symbols_never_mix_and_order_does_not_matter(spark):
    rng = np.random.default_rng(4)
    a = pair_frame(spark, rng.normal(0, 0.01, 40), rng.normal(0, 0.01, 40), "A")
    b = pair_frame(spark, rng.normal(0, 0.01, 40), rng.normal(0, 0.01, 40), "B")
    both = with_stats(a.unionByName(b).repartition(3))
    alone = with_stats(a)
    x = rows_of(both.where("symbol = 'A'"), "date")
    y = rows_of(alone, "date")
    assert [r["beta_30"] for r in x] == [r["beta_30"] for r in y]


def test_lags_skip_absent_columns(spark):
    df = spark.createDataFrame([("S", d, float(i)) for i, d in enumerate(days(3))],
                               "symbol string, date date, ret double")
    out = series.with_lags(df, ["ret", "volume"])
    assert "ret_lag1" in out.columns and "volume_lag1" not in out.columns
    assert [r["ret_lag1"] for r in rows_of(out, "date")] == [None, 0.0, 1.0]


def test_statistics_put_together_from_short_runs_equal_those_of_whole_frames(spark):
    rng = np.random.default_rng(7)
    x, y = rng.normal(0, 0.02, 150), rng.normal(0, 0.01, 150)
    x[60:100], y[100:140] = 0.1, 0.3
    x, y = list(x), list(y)
    x[0] = y[20] = None
    df = pair_frame(spark, x, y).unionByName(pair_frame(spark, x[50:70], y[50:70], "SHORT"))
    names = {"cov": "cov_30", "var": "var_30", "corr": "corr_30", "beta": "beta_30"}
    got = series.with_rolling_stats(df, "ret", "market_ret", names)
    assert "-29" not in got._jdf.queryExecution().executedPlan().toString()
    for a, b in zip(rows_of(got, "symbol", "date"), rows_of(with_stats(df), "symbol", "date"), strict=True):
        for c in names.values():
            assert (a[c] is None) == (b[c] is None), (a, c)
            assert a[c] is None or a[c] == pytest.approx(b[c], rel=1e-9, abs=1e-15)
