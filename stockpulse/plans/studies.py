"""Study jobs: how prices move around news, and linear models to beat."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import series
from stockpulse.plans.context import MarketData
from stockpulse.plans.features import join_daily_sentiment
from stockpulse.plans.modeling import ModelData
from stockpulse.session import drop_work, save_work

# Rows before and after an event that the event study looks at.
EVENT_REACH = 5
TONES = ["positive", "negative", "neutral"]

LINEAR_FEATURES = ["volume_lag1", "ret_lag1", "market_ret_lag1", "corr_30_lag1", "beta_30_lag1", "sentiment_score_lag1"]


def event_returns(rows: DataFrame, tone: Column, value: str = "excess_ret", reach: int = EVENT_REACH) -> DataFrame:
    """Mean ``value`` in the rows around events, by the event's ``tone``.

    Rows whose ``tone`` is not NULL are events. Each symbol's rows count in date
    order, and the neighbours of an event are read in one pass. Always returns
    a row per tone and offset.
    """
    offsets = range(-reach, reach + 1)
    around = rows.select(tone.alias("tone"), *[
        F.lead(value, k).over(series.series_window()).alias(f"r{k + reach}") for k in offsets]).where("tone is not null")
    sums = around.groupBy("tone").agg(*[measure for k in offsets for measure in (
        F.count(f"r{k + reach}").alias(f"n{k + reach}"), F.avg(f"r{k + reach}").alias(f"m{k + reach}"),
        F.stddev_samp(f"r{k + reach}").alias(f"s{k + reach}"))])
    tones = rows.sparkSession.createDataFrame([(t,) for t in TONES], "tone string")
    lines = F.explode(F.array(*[F.struct(
        F.lit(k).alias("offset"), F.coalesce(f"n{k + reach}", F.lit(0)).alias("events"),
        F.col(f"m{k + reach}").alias("mean_excess_ret"), F.col(f"s{k + reach}").alias("sd_excess_ret")) for k in offsets]))
    return tones.join(sums, "tone", "left").select("tone", lines.alias("line")).select("tone", "line.*")


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean excess return in the five rows either side of positive, negative and neutral news days."""
    data = MarketData(spark, data_dir)
    rows = join_daily_sentiment(data.clean.select("symbol", "date", "excess_ret"), data.daily_sentiment)
    score = F.col("sentiment_score")
    tone = F.when(score > 1e-9, "positive").when(score < -1e-9, "negative").when(score.isNotNull(), "neutral")
    return event_returns(rows, tone)


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _moments(rows: DataFrame, columns: list[str], weight: Column, target: Column) -> tuple[np.ndarray, np.ndarray]:
    """Weighted products of all pairs of ``columns``, and of each with ``target``, in one pass."""
    n = len(columns)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = rows.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j]) * weight) for i, j in pairs],
                    *[F.sum(F.col(c) * target) for c in columns]).first()
    matrix = np.zeros((n, n))
    for (i, j), value in zip(pairs, sums):
        matrix[i, j] = matrix[j, i] = value or 0.0
    return matrix, np.array([v or 0.0 for v in sums[len(pairs):]])


def least_squares(rows: DataFrame, columns: list[str], target: str) -> np.ndarray:
    """Coefficients of the least-squares fit, from one pass over the rows."""
    matrix, right = _moments(rows, columns, F.lit(1.0), F.col(target))
    return np.linalg.lstsq(matrix, right, rcond=1e-12)[0]


def logistic(rows: DataFrame, columns: list[str], label: str, rounds: int = 50) -> np.ndarray:
    """Maximum-likelihood coefficients by Newton's method, one pass over the rows a step.

    Labels that a plane divides have no largest likelihood; the fit then ends
    after ``rounds`` steps, with probabilities near 0 and 1.
    """
    found = np.zeros(len(columns))
    for _ in range(rounds):
        up = 1 / (1 + F.exp(-linear(columns, found)))
        matrix, slope = _moments(rows, columns, up * (1 - up), F.col(label) - up)
        step = np.linalg.lstsq(matrix, slope, rcond=1e-12)[0]
        found = found + step
        if np.abs(step).max() < 1e-10:
            break
    return found


def linear(columns: list[str], coefficients: np.ndarray) -> Column:
    return _total([F.col(c) * F.lit(float(b)) for c, b in zip(columns, coefficients)])


def score_linear_models(rows: DataFrame, features: list[str] = LINEAR_FEATURES) -> DataFrame:
    """Fit and score both models on ``rows`` with ``split``, ``ret``, ``label`` and the features.

    Features are scaled by the train rows' mean and spread, so units don't
    matter; one without spread is left out.
    """
    rows, path = save_work(rows.select("split", "ret", F.col("label").cast("double").alias("label"),
                                       *[F.col(c).cast("double").alias(c) for c in features]), "linear")
    train = rows.where("split = 'train'")
    stats = train.agg(*[f(c).alias(f"{c}_{i}") for c in features for i, f in enumerate((F.avg, F.stddev_pop, F.min, F.max))]).first()
    used = [c for c in features if stats[f"{c}_2"] is not None and stats[f"{c}_2"] < stats[f"{c}_3"]]
    scaled, at_scaled = save_work(rows.select("split", "ret", "label", F.lit(1.0).alias("one"), *[
        ((F.col(c) - stats[f"{c}_0"]) / stats[f"{c}_1"]).alias(c) for c in used]), "scaled")
    train, columns = scaled.where("split = 'train'"), ["one", *used]
    expected = linear(columns, least_squares(train, columns, "ret"))
    odds = linear(columns, logistic(train, columns, "label"))
    right = lambda rises: F.avg((rises == (F.col("label") == 1)).cast("double"))
    sums = scaled.withColumns({"expected": expected, "odds": odds}).groupBy("split").agg(
        F.count("*").alias("rows"), F.avg(F.pow(F.col("ret") - F.col("expected"), 2)).alias("mse"),
        F.var_pop("ret").alias("spread"), right(F.col("expected") > 0).alias("linear_accuracy"),
        # ln(1 + exp(-x)) without overflow, x being the log-odds of the row's own label.
        F.avg(F.greatest(-_own(F.col("odds")), F.lit(0.0)) + F.log1p(F.exp(-F.abs("odds")))).alias("log_loss"),
        right(F.col("odds") > 0).alias("logistic_accuracy"))
    none = F.lit(None).cast("double")
    lines = F.explode(F.array(
        F.struct(F.lit("linear").alias("model"), F.col("mse"), (1 - F.try_divide("mse", "spread")).alias("r2"),
                 none.alias("log_loss"), F.col("linear_accuracy").alias("accuracy")),
        F.struct(F.lit("logistic").alias("model"), none.alias("mse"), none.alias("r2"), F.col("log_loss"),
                 F.col("logistic_accuracy").alias("accuracy"))))
    result, _ = save_work(sums.select("split", "rows", lines.alias("x")).select(
        "x.model", "split", "rows", "x.mse", "x.r2", "x.log_loss", "x.accuracy"), "linear-scores")
    drop_work(rows.sparkSession, path, at_scaled)
    return result


def _own(odds: Column) -> Column:
    """Log-odds of the row's own label."""
    return F.when(F.col("label") == 1, odds).otherwise(-odds)


def linear_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of the day's return and logistic regression of its direction."""
    data = ModelData(spark, data_dir)
    return score_linear_models(data.split.join(data.master.select("symbol", "date", "ret"), ["symbol", "date"]))
