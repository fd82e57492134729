"""Hyper-parameter search over boosted-tree settings with expanding folds.

Every setting is trained on every fold's training rows and scored by accuracy
on the fold's validation rows. All fits grow together (``boosting.score_folds``),
and settings that differ only in the number of trees share a fit, which is
scored after each of these numbers.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators import boosting
from stockpulse.operators.boosting import BoostSettings, Fit
from stockpulse.schemas import FEATURE_COLUMNS

# The search space, in the nesting order of the setting numbers (last fastest).
GRID = {
    "feature_sampling": [0.7, 0.9],
    "rate": [0.01, 0.05, 0.1],
    "depth": [3, 4, 6],
    "trees": [100, 200, 300],
    "row_sampling": [0.7, 0.9],
}

SEARCH_SCHEMA = T.StructType([
    T.StructField("setting", T.IntegerType()),
    T.StructField("feature_sampling", T.DoubleType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("trees", T.IntegerType()),
    T.StructField("row_sampling", T.DoubleType()),
])


def grid_settings(grid: dict = GRID, seed: int = 42) -> list[tuple[int, BoostSettings]]:
    """Numbered settings in nested order, the last parameter varying fastest."""
    keys = list(grid)
    out = []
    for i, values in enumerate(product(*[grid[k] for k in keys])):
        params = dict(zip(keys, values))
        out.append((i, BoostSettings(trees=int(params["trees"]), depth=int(params["depth"]),
                                     rate=float(params["rate"]),
                                     row_sampling=float(params["row_sampling"]),
                                     feature_sampling=float(params["feature_sampling"]),
                                     seed=seed)))
    return out


def fold_blocks(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """``rows`` with their ``block``: the fold that validates them, or -1 for earlier rows.

    ``folds`` are expanding folds ``(fold, symbol, date, role)``; rows of no fold are left out.
    """
    block = F.coalesce(F.max(F.when(F.col("role") == "validate", F.col("fold"))), F.lit(-1))
    return rows.join(folds.groupBy("symbol", "date").agg(block.alias("block")), ["symbol", "date"])


def search(rows: DataFrame, folds: DataFrame, settings=None, features=FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Score settings on expanding folds.

    ``rows``: training rows with features, ``label``, ``symbol`` and ``date``;
    ``folds``: ``(fold, symbol, date, role)``. Returns the per-fold scores
    ``(fold, setting, rows, correct)`` and the ranked settings table.
    """
    spark = rows.sparkSession
    settings = grid_settings() if settings is None else settings
    counts: dict[BoostSettings, set[int]] = {}
    for _, s in settings:
        counts.setdefault(replace(s, trees=0), set()).add(s.trees)
    fold_ids = sorted(r[0] for r in folds.select("fold").distinct().collect())
    fits = [Fit(i * len(fold_ids) + j, replace(s, trees=max(trees)), fold, frozenset(trees))
            for i, (s, trees) in enumerate(counts.items()) for j, fold in enumerate(fold_ids)]
    scored = boosting.score_folds(fold_blocks(rows, folds), fits, features)
    place = {s: i for i, s in enumerate(counts)}
    wanted = spark.createDataFrame(
        [(fold, n, place[replace(s, trees=0)] * len(fold_ids) + j, s.trees) for n, s in settings for j, fold in enumerate(fold_ids)],
        "fold int, setting int, fit int, trees int")
    scores = scored.join(F.broadcast(wanted), ["fit", "trees"]).select("fold", "setting", "rows", "correct")
    return scores, rank_settings(spark, scores, settings)


def rank_settings(spark: SparkSession, scores: DataFrame, settings) -> DataFrame:
    """Mean fold accuracy per setting; rank 1 is best, ties to the lower number."""
    table = spark.createDataFrame(
        [(n, s.feature_sampling, s.rate, s.depth, s.trees, s.row_sampling)
         for n, s in settings], SEARCH_SCHEMA)
    fold_acc = scores.select("fold", "setting", F.try_divide(
        F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))
    mean = fold_acc.groupBy("setting").agg(F.avg("accuracy").alias("cv_accuracy"))
    joined = table.join(mean, "setting", "left")
    # A mean's last digits depend on the order of its rows, and must not decide a tie.
    order = Window.orderBy(F.desc_nulls_last(F.round("cv_accuracy", 12)), F.asc("setting"))
    # The settings table has one row per setting (108 by default).
    return joined.withColumn("rank", F.row_number().over(order).cast("int"))


def best_settings(ranked: DataFrame, settings) -> BoostSettings:
    best = ranked.where(F.col("rank") == 1).select("setting").first()[0]
    return dict(settings)[best]
