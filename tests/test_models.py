"""Boosted-tree models: planted signal, node-table laws, exact attributions."""

from __future__ import annotations

import time
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockpulse.operators import attribution, boosting, search
from stockpulse.plans.models import feature_importance_of
from stockpulse.schemas import FEATURE_COLUMNS


def brute_force_shap(arrays, x_row):
    """Shapley values of the path-dependent tree value by enumerating subsets."""
    m = len(x_row)

    def value(known):
        total = 0.0
        for root in arrays.offsets:
            stack = [(int(root), 1.0)]
            while stack:
                node, w = stack.pop()
                if arrays.left[node] < 0:
                    total += w * arrays.value[node]
                    continue
                f = int(arrays.feature[node])
                if f in known:
                    go_left = x_row[f] <= arrays.threshold[node]
                    stack.append((int(arrays.left[node] if go_left else arrays.right[node]), w))
                else:
                    for child in (arrays.left[node], arrays.right[node]):
                        stack.append((int(child), w * arrays.cover[child] / arrays.cover[node]))
        return total

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for subset in combinations(others, k):
                s = frozenset(subset)
                w = factorial(k) * factorial(m - k - 1) / factorial(m)
                phi[i] += w * (value(s | {i}) - value(s))
    return phi


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up feature rows whose label is decided by ret_lag1 alone.
    rng = np.random.default_rng(7)
    n = 600
    pdf = pd.DataFrame(rng.normal(size=(n, len(FEATURE_COLUMNS))), columns=FEATURE_COLUMNS)
    pdf["symbol_id"] = rng.integers(0, 5, n)
    pdf["label"] = (pdf["ret_lag1"] > 0).astype(int)
    pdf["symbol"] = "S" + pdf["symbol_id"].astype(str)
    pdf["date"] = pd.date_range("2025-01-01", periods=n).date
    rows = spark.createDataFrame(pdf)
    settings = boosting.BoostSettings(trees=8, depth=3, rate=0.3)
    return rows, pdf, boosting.fit(rows, settings), settings


def test_planted_signal_is_learned(planted):
    rows, pdf, nodes, settings = planted
    preds = boosting.predict(nodes, rows).toPandas()
    accuracy = (preds["prediction"] == preds["label"]).mean()
    assert accuracy > max(pdf["label"].mean(), 1 - pdf["label"].mean()) + 0.2
    shapes = boosting.tree_shapes(nodes).collect()
    assert len(shapes) == 8 and all(s["depth"] <= 3 and s["nodes"] <= 15 for s in shapes)


def test_node_table_laws(planted, spark):
    rows, pdf, nodes, settings = planted
    table = nodes.toPandas()
    inner = table[table["left"].notna()]
    by_key = table.set_index(["tree", "node"])
    for _, r in inner.iterrows():
        left = by_key.loc[(r["tree"], int(r["left"])), "cover"]
        right = by_key.loc[(r["tree"], int(r["right"])), "cover"]
        assert left + right == pytest.approx(r["cover"])
    roots = table[table["node"] == 0]
    assert (roots["cover"] <= len(pdf)).all()
    leaves = table[table["left"].isna()]
    assert leaves["value"].notna().all() and leaves["feature"].isna().all()


def test_importance_ranks_the_planted_feature_first(planted):
    rows, pdf, nodes, settings = planted
    imp = feature_importance_of(nodes, "m").toPandas().sort_values("rank")
    assert imp.iloc[0]["feature"] == "ret_lag1"
    assert imp["importance"].sum() == pytest.approx(1.0)
    assert sorted(imp["rank"]) == list(range(1, 9))


def test_attributions_add_up_and_match_brute_force(planted, spark):
    rows, pdf, nodes, settings = planted
    arrays = boosting.collect_arrays(nodes)
    x = pdf[FEATURE_COLUMNS].to_numpy(float)
    probability = boosting.predict(nodes, rows).toPandas()["probability"].to_numpy()
    log_odds = arrays.log_odds(x)
    assert np.abs(1 / (1 + np.exp(-log_odds)) - probability).max() < 1e-9
    phi = attribution.shap_matrix(arrays, x[:40])
    assert np.abs(phi.sum(axis=1) + arrays.expected_value() - log_odds[:40]).max() < 1e-6
    for i in range(3):
        assert np.abs(brute_force_shap(arrays, x[i]) - phi[i]).max() < 1e-9
    long = attribution.explain(rows, arrays).toPandas()
    assert len(long) == 8 * len(pdf)
    totals = long.groupby(["symbol", "date"]).size()
    assert (totals % 8 == 0).all()
    unused = set(FEATURE_COLUMNS) - set(nodes.toPandas()["feature"].dropna())
    assert (long[long["feature"].isin(unused)]["shap"] == 0).all()


def test_truncated_ensembles_equal_shorter_fits(planted, spark):
    rows, pdf, nodes, settings = planted
    short = boosting.fit(rows, boosting.BoostSettings(trees=4, depth=3, rate=0.3))
    x = pdf[FEATURE_COLUMNS].to_numpy(float)
    full = boosting.collect_arrays(nodes)
    p_short = boosting.predict(short, rows).toPandas()["probability"].to_numpy()
    p_trunc = 1 / (1 + np.exp(-full.log_odds(x, trees=4)))
    assert np.abs(p_short - p_trunc).max() < 1e-9


def test_fits_depend_on_neither_partitions_nor_order(planted, monkeypatch):
    rows, pdf, nodes, settings = planted
    order = ["tree", "node"]
    expected = nodes.orderBy(*order).collect()
    # The rows are spread over several tasks, which send their sums.
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 150)
    again = boosting.fit(rows.orderBy(F.rand(3)).repartition(5), settings)
    assert again.orderBy(*order).collect() == expected


def test_spread_rows_give_the_same_scores_without_waiting(planted, monkeypatch):
    rows, pdf, nodes, settings = planted
    blocks = rows.withColumn("block", F.when(F.month("date") < 9, -1).otherwise(0)).repartition(3).cache()
    fits = [boosting.Fit(4, boosting.BoostSettings(trees=30, depth=2), 0), boosting.Fit(5, boosting.BoostSettings(trees=2), 0)]
    score = lambda: {(r["fit"], r["trees"]): r for r in boosting.score_folds(blocks, fits).collect()}
    here = score()
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 150)
    started = time.monotonic()
    spread = score()
    # Tasks that wait for each other at each level take a second for each of the 60 levels.
    assert time.monotonic() - started < 45
    assert len(here) == 32 and here.keys() == spread.keys()
    for key, r in here.items():
        assert (r["rows"], r["correct"]) == (spread[key]["rows"], spread[key]["correct"])
        assert r["log_loss"] == pytest.approx(spread[key]["log_loss"])


def test_scores_after_each_tree_are_those_of_shorter_models(planted):
    rows, pdf, nodes, settings = planted
    blocks = rows.withColumn("block", F.when(F.month("date") < 8, -1).when(F.month("date") < 10, 0).otherwise(1))
    models = boosting.fit_folds(blocks, [0, 1], settings)
    scores = {(r["fit"], r["trees"]): r for r in boosting.score_folds(
        blocks, [boosting.Fit(0, settings, 0), boosting.Fit(1, settings, 1)]).collect()}
    assert len(scores) == 16
    for fold in (0, 1):
        test = blocks.where(F.col("block") == fold).toPandas()
        arrays = boosting.collect_arrays(models.where(F.col("fit") == fold))
        for trees in (1, 5, 8):
            odds = arrays.log_odds(test[FEATURE_COLUMNS].to_numpy(float), trees)
            up = np.where(test["label"] == 1, odds, -odds)
            got = scores[fold, trees]
            assert (got["rows"], got["correct"]) == (len(test), ((odds > 0) == (test["label"] == 1)).sum())
            assert got["log_loss"] == pytest.approx(np.log1p(np.exp(-up)).sum())


@pytest.mark.parametrize("rows_per_task", [150, boosting.ROWS_PER_TASK])
def test_fits_are_scored_only_after_the_trees_they_name(planted, monkeypatch, rows_per_task):
    rows, pdf, nodes, settings = planted
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", rows_per_task)
    blocks = rows.withColumn("block", F.when(F.month("date") < 8, -1).otherwise(0))
    some, every = boosting.Fit(0, settings, 0, frozenset([2, 5])), boosting.Fit(1, settings, 0)
    scores = {(r["fit"], r["trees"]): (r["rows"], r["correct"]) for r in boosting.score_folds(blocks, [some, every]).collect()}
    assert {trees for fit, trees in scores if fit == 0} == {2, 5}
    assert all(scores[0, trees] == scores[1, trees] for trees in (2, 5))


def test_grid_settings_order_and_ranking(spark):
    settings = search.grid_settings()
    assert len(settings) == 108
    n0, s0 = settings[0]
    n1, s1 = settings[1]
    assert (s0.feature_sampling, s0.rate, s0.depth, s0.trees, s0.row_sampling) == \
        (0.7, 0.01, 3, 100, 0.7)
    assert s1.row_sampling == 0.9 and s1.trees == 100
    assert settings[-1][1].feature_sampling == 0.9 and settings[-1][1].trees == 300
    scores = spark.createDataFrame(
        [(f, n, 10, c) for n, c in [(0, 5), (1, 7), (2, 7)] for f in range(2)],
        "fold int, setting int, rows long, correct long")
    ranked = search.rank_settings(spark, scores, settings[:3]).toPandas().set_index("setting")
    assert ranked.loc[1, "rank"] == 1 and ranked.loc[2, "rank"] == 2
    assert ranked.loc[0, "rank"] == 3 and ranked.loc[1, "cv_accuracy"] == pytest.approx(0.7)


def test_equal_settings_rank_by_number_whatever_the_order_of_folds(spark):
    # Summed in these orders, the second mean is larger by its last digit.
    scores = spark.createDataFrame(
        [(f, n, 10, c) for n, found in [(0, (3, 2, 1)), (1, (1, 2, 3))] for f, c in enumerate(found)],
        "fold int, setting int, rows long, correct long").coalesce(1)
    ranked = search.rank_settings(spark, scores, search.grid_settings()[:2])
    assert {r["setting"]: r["rank"] for r in ranked.collect()} == {0: 1, 1: 2}
