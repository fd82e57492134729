"""Model data jobs: labels, feature matrix, split, folds and rule baselines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import metrics, series, splits
from stockpulse.plans import news
from stockpulse.plans.context import MarketData
from stockpulse.schemas import FEATURE_COLUMNS


def labelled(master: DataFrame) -> DataFrame:
    """Master rows with ``label``: an existing label is kept, else ret > 0."""
    if "label" in master.columns:
        return master
    return master.withColumn("label", series.direction_label("ret"))


def features_of(master: DataFrame) -> DataFrame:
    """Model input rows: the eight features and the label; NULL rows dropped."""
    rows = labelled(master).select("symbol", "date", *FEATURE_COLUMNS,
                                   F.col("label").cast("int").alias("label"))
    return rows.na.drop("any")


class ModelData(MarketData):
    """``MarketData`` plus the model-input stages.

    The feature rows and the split are checkpointed to the shared folder
    once per job: counts, folds, fits and metrics all read them, and the
    checkpoint both avoids re-deriving them and cuts their lineage so a lost
    executor does not send the job back to the raw inputs.
    """

    def __init__(self, spark, data_dir, order: str = "symbol", **kw):
        super().__init__(spark, data_dir, **kw)
        self.order = order

    @cached_property
    def features(self) -> DataFrame:
        return features_of(self.master).checkpoint()

    @cached_property
    def split(self) -> DataFrame:
        return splits.holdout_split(self.features, order=self.order).checkpoint()

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    @cached_property
    def folds(self) -> DataFrame:
        return splits.expanding_folds(self.train.select("symbol", "date", "position"))


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day direction label of every master row."""
    return labelled(MarketData(spark, data_dir).master).select(
        "symbol", "date", "ret", F.col("label").cast("int").alias("label"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven lagged features, the symbol id and the label per master row."""
    return features_of(MarketData(spark, data_dir).master)


def holdout_split(spark: SparkSession, data_dir: str, order: str = "symbol") -> DataFrame:
    """First 80% of the stacked rows train, the rest test."""
    return ModelData(spark, data_dir, order=order).split.select(
        "symbol", "date", "position", "split")


def expanding_folds(spark: SparkSession, data_dir: str, order: str = "symbol") -> DataFrame:
    """Five expanding folds over the training rows."""
    return ModelData(spark, data_dir, order=order).folds.select(
        "fold", "symbol", "date", "position", "role")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of momentum stand-in predictions on the test rows."""
    test = ModelData(spark, data_dir).test
    return metrics.accuracy(test.withColumn("prediction", metrics.momentum()))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of momentum stand-in predictions on the test rows."""
    test = ModelData(spark, data_dir).test
    return metrics.classification_report(test.withColumn("prediction", metrics.momentum()))


def model_comparison(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    """Test accuracy of the rule predictors (and any trained ones) beside 50%.

    ``models`` optionally maps further model names to prediction columns over
    the test rows.
    """
    test = ModelData(spark, data_dir).test
    predictors = {"momentum": metrics.momentum(), "reversal": metrics.reversal()}
    predictors.update(models or {})
    return metrics.model_comparison(test, predictors)


def rule_fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum accuracy on each expanding fold's validation rows."""
    data = ModelData(spark, data_dir)
    rows = data.folds.join(data.features.select("symbol", "date", "ret_lag1", "label"),
                           ["symbol", "date"])
    hit = (metrics.momentum() == F.col("label")).cast("double")
    validate = F.col("role") == "validate"
    return rows.groupBy("fold").agg(
        F.count(F.when(F.col("role") == "train", 1)).alias("train_rows"),
        F.count(F.when(validate, 1)).alias("validate_rows"),
        F.avg(F.when(validate, hit)).alias("accuracy"))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols, master rows, training rows and test rows, in one pass."""
    data = ModelData(spark, data_dir)
    tagged = data.master.select("symbol", F.lit(None).cast("string").alias("split")) \
        .unionByName(data.split.select("symbol", "split"))
    in_master = F.col("split").isNull()
    return tagged.agg(
        F.count_distinct(F.when(in_master, F.col("symbol"))).alias("symbols"),
        F.count(F.when(in_master, 1)).alias("rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of up days per stock in the model data."""
    rows = ModelData(spark, data_dir).features
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("up_rows"),
    ).withColumn("up_share", F.col("up_rows") / F.col("rows"))


# Reference SQL (DuckDB) of the model-data stages, used by the tests.
MODEL_STAGES_SQL = news.MASTER_STAGES_SQL + """
, features AS (
  SELECT symbol, date, volume_lag1, ret_lag1, market_ret_lag1, excess_ret_lag1,
    corr_30_lag1, beta_30_lag1, sentiment_score_lag1, symbol_id,
    CASE WHEN ret > 0 THEN 1 ELSE 0 END AS label, ret
  FROM master
), split AS (
  SELECT *, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY symbol, date) - 1 AS position,
               count(*) OVER () AS n
        FROM features)
), folds AS (
  SELECT * FROM (
    SELECT CAST(f.fold AS INTEGER) AS fold, t.symbol, t.date, t.position,
      CASE WHEN t.position < c.nt - (5 - f.fold) * c.tt THEN 'train'
           WHEN t.position < c.nt - (4 - f.fold) * c.tt THEN 'validate' END AS role
    FROM (SELECT * FROM split WHERE split = 'train') t,
         (SELECT count(*) AS nt, count(*) // 6 AS tt FROM split WHERE split = 'train') c,
         range(5) AS f(fold))
  WHERE role IS NOT NULL
), test_rows AS (
  SELECT *, CASE WHEN ret_lag1 > 0 THEN 1 ELSE 0 END AS prediction
  FROM split WHERE split = 'test'
)
"""

DIRECTION_LABELS_SQL = MODEL_STAGES_SQL + "SELECT symbol, date, ret, label FROM features"
FEATURE_MATRIX_SQL = MODEL_STAGES_SQL + "SELECT * EXCLUDE (ret) FROM features"
HOLDOUT_SPLIT_SQL = MODEL_STAGES_SQL + "SELECT symbol, date, position, split FROM split"
EXPANDING_FOLDS_SQL = MODEL_STAGES_SQL + "SELECT * FROM folds"
PREDICTION_ACCURACY_SQL = MODEL_STAGES_SQL + """
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
  count(*) FILTER (WHERE prediction = label) / NULLIF(count(*), 0) AS accuracy
FROM test_rows"""
CLASSIFICATION_REPORT_SQL = MODEL_STAGES_SQL + """
, counts AS (
  SELECT c.class,
    count(*) FILTER (WHERE t.prediction = c.class AND t.label = c.class) AS tp,
    count(*) FILTER (WHERE t.prediction = c.class) AS predicted,
    count(*) FILTER (WHERE t.label = c.class) AS support
  FROM test_rows t, (SELECT 0 AS class UNION ALL SELECT 1) c GROUP BY c.class
), per_class AS (
  SELECT class, support,
    coalesce(tp / NULLIF(predicted, 0), 0) AS precision,
    coalesce(tp / NULLIF(support, 0), 0) AS recall
  FROM counts
), with_f1 AS (
  SELECT *, coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1
  FROM per_class
)
SELECT CAST(class AS VARCHAR) AS class, precision, recall, f1, support FROM with_f1
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM with_f1
UNION ALL
SELECT 'weighted avg', coalesce(sum(precision * support) / NULLIF(sum(support), 0), 0),
  coalesce(sum(recall * support) / NULLIF(sum(support), 0), 0),
  coalesce(sum(f1 * support) / NULLIF(sum(support), 0), 0), sum(support)
FROM with_f1"""
MODEL_COMPARISON_SQL = MODEL_STAGES_SQL + """
SELECT 'random' AS model, count(*) AS rows, 0.5 AS accuracy FROM test_rows
UNION ALL
SELECT 'momentum', count(*), avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
FROM test_rows
UNION ALL
SELECT 'reversal', count(*),
  avg(CASE WHEN (CASE WHEN ret_lag1 < 0 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
FROM test_rows"""
RULE_FOLD_ACCURACY_SQL = MODEL_STAGES_SQL + """
SELECT f.fold, count(*) FILTER (WHERE f.role = 'train') AS train_rows,
  count(*) FILTER (WHERE f.role = 'validate') AS validate_rows,
  avg(CASE WHEN (CASE WHEN x.ret_lag1 > 0 THEN 1 ELSE 0 END) = x.label THEN 1.0 ELSE 0.0 END)
    FILTER (WHERE f.role = 'validate') AS accuracy
FROM folds f JOIN features x USING (symbol, date) GROUP BY f.fold"""
DATASET_COUNTS_SQL = MODEL_STAGES_SQL + """
SELECT (SELECT count(DISTINCT symbol) FROM master) AS symbols,
  (SELECT count(*) FROM master) AS rows,
  (SELECT count(*) FROM split WHERE split = 'train') AS train_rows,
  (SELECT count(*) FROM split WHERE split = 'test') AS test_rows"""
LABEL_BALANCE_SQL = MODEL_STAGES_SQL + """
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS up_rows,
  count(*) FILTER (WHERE label = 1) / count(*) AS up_share
FROM features GROUP BY symbol"""
