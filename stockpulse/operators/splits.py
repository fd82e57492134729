"""Train/test split and expanding cross-validation folds by row position.

Rows are stacked in ``order`` and numbered with ``ordering.with_positions``:
``order="symbol"`` stacks whole symbols (symbol, then date), as the original
study did, so the test set is the last symbols' rows on dates also seen in
training; ``order="time"`` orders by date first and cuts between whole dates,
which is the split to use for an honest out-of-time evaluation.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.ordering import with_positions


def positioned(df: DataFrame, order: str = "symbol") -> DataFrame:
    """Add ``position``, the 0-based index in the stacking order."""
    if order == "symbol":
        return with_positions(df, "symbol", "date")
    if order == "time":
        keyed = df.withColumn("_day", F.date_format("date", "yyyy-MM-dd"))
        return with_positions(keyed, "_day", "symbol", prefix_chars=7).drop("_day")
    raise ValueError(f"unknown order {order!r}; use 'symbol' or 'time'")


def holdout_split(df: DataFrame, train_share: float = 0.8,
                  order: str = "symbol") -> DataFrame:
    """Add ``position`` and ``split``: the first ``floor(share * n)`` rows train.

    With ``order="time"`` the cut moves back to the start of the date it falls
    in, so no date is on both sides.
    """
    rows = positioned(df, order)
    n = rows.count()
    cut = math.floor(Fraction(str(train_share)) * n)
    if order == "time" and 0 < cut < n:
        first_test_day = rows.where(F.col("position") == cut).select("date").first()[0]
        cut_row = rows.where(F.col("date") >= F.lit(first_test_day)).agg(
            F.min("position")).first()[0]
        cut = int(cut_row)
    return rows.withColumn(
        "split", F.when(F.col("position") < F.lit(cut), F.lit("train"))
        .otherwise(F.lit("test")))


def fold_bounds(n: int, folds: int = 5) -> list[tuple[int, int, int]]:
    """``(fold, validate_start, validate_end)`` of expanding time-series folds.

    With ``t = n // (folds + 1)``, fold ``i`` validates positions
    ``[n - (folds - i) t, n - (folds - i - 1) t)`` and trains on all before.
    """
    t = n // (folds + 1)
    return [(i, n - (folds - i) * t, n - (folds - i - 1) * t) for i in range(folds)]


def expanding_folds(train: DataFrame, folds: int = 5) -> DataFrame:
    """One row per fold and assigned training row with role train or validate.

    ``train`` holds the training rows with their 0-based ``position``; the
    fold bounds come from their count alone.
    """
    n = train.count()
    bounds = fold_bounds(n, folds)
    fold_col = F.explode(F.array(*[F.lit(i) for i, _, _ in bounds])).alias("fold")
    rows = train.select("*", fold_col)
    lo = F.lit(0)
    hi = F.lit(0)
    for i, start, end in bounds:
        lo = F.when(F.col("fold") == i, F.lit(start)).otherwise(lo)
        hi = F.when(F.col("fold") == i, F.lit(end)).otherwise(hi)
    role = (F.when(F.col("position") < lo, F.lit("train"))
            .when(F.col("position") < hi, F.lit("validate")))
    return rows.withColumn("role", role).where(F.col("role").isNotNull()) \
        .withColumn("fold", F.col("fold").cast("int"))
