"""Model jobs: train, tune, predict, evaluate and explain direction models.

``ModelRun`` owns one folder's model data and its fitted models. A model is its
node table, saved to the shared folder once it is fitted and found again there
by every later job on the same inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse import registry
from stockpulse.operators import attribution, boosting, metrics, search
from stockpulse.operators.boosting import BoostSettings
from stockpulse.plans import news
from stockpulse.plans.modeling import ModelData
from stockpulse.schemas import FEATURE_COLUMNS
from stockpulse.session import work_path

# Input tables the model data is derived from.
MODEL_INPUTS = ("bar_lines", "fund_bar_lines", "funds", "listings", "news_responses")

_RUNS: dict[tuple, ModelRun] = {}


class ModelRun:
    """Baseline and tuned direction models of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 baseline: BoostSettings = BoostSettings(), grid: dict = search.GRID,
                 order: str = "symbol"):
        self.spark = spark
        self.data = ModelData(spark, data_dir, order=order)
        self.baseline_settings = baseline
        self.grid = grid
        self.key = registry.fingerprint(spark, data_dir, MODEL_INPUTS, order)

    def saved(self, name: str, settings, write) -> str:
        """Path of a result that ``write(path)`` makes once per inputs and settings."""
        tag = registry.fingerprint(self.spark, self.data.data_dir, (), repr(settings))
        return registry.publish(self.spark, registry.entry_path(self.spark, self.key, f"{name}-{tag}"), write)

    def _model(self, name: str, settings: BoostSettings) -> DataFrame:
        """Node table of a saved model, fitted on the training rows if it is new."""
        return self.spark.read.parquet(
            self.saved(name, settings, lambda path: boosting.fit(self.data.train, settings).write.parquet(path)))

    @classmethod
    def get(cls, spark: SparkSession, data_dir: str, **kw) -> ModelRun:
        key = (id(spark), data_dir, tuple(sorted((k, repr(v)) for k, v in kw.items())))
        if key not in _RUNS:
            _RUNS[key] = cls(spark, data_dir, **kw)
        return _RUNS[key]

    @cached_property
    def baseline_nodes(self) -> DataFrame:
        return self._model("baseline", self.baseline_settings)

    # -- search and tuned model -------------------------------------------------
    @cached_property
    def settings(self):
        return search.grid_settings(self.grid)

    @cached_property
    def search_result(self) -> tuple[DataFrame, DataFrame]:
        """Per-fold scores and ranked settings, computed once per inputs and grid."""
        def write(path: str) -> None:
            folds = self.data.folds.select("fold", "symbol", "date", "role")
            scores, ranked = search.search(self.data.train, folds, self.settings)
            scores.write.parquet(f"{path}/scores")
            ranked.write.parquet(f"{path}/ranked")

        path, read = self.saved("search", self.grid, write), self.spark.read
        return read.parquet(f"{path}/scores"), read.parquet(f"{path}/ranked")

    @cached_property
    def tuned_settings(self) -> BoostSettings:
        return search.best_settings(self.search_result[1], self.settings)

    @cached_property
    def tuned_nodes(self) -> DataFrame:
        return self._model("tuned", self.tuned_settings)

    # -- outputs -----------------------------------------------------------------
    def predictions(self, which: str = "baseline") -> DataFrame:
        scored = boosting.predict(self.nodes(which), self.data.test)
        return scored.select("symbol", "date", "label", "probability", "prediction")

    def nodes(self, which: str) -> DataFrame:
        return self.baseline_nodes if which == "baseline" else self.tuned_nodes

    def importance(self, which: str) -> DataFrame:
        return feature_importance_of(self.nodes(which), which)

    @cached_property
    def baseline_attributions(self) -> DataFrame:
        return self._explained(self.baseline_nodes)

    @cached_property
    def tuned_attributions(self) -> DataFrame:
        return self._explained(self.tuned_nodes)

    def _explained(self, nodes: DataFrame) -> DataFrame:
        return attribution.explain(self.data.test, boosting.collect_arrays(nodes)).checkpoint()

    def attributions(self, which: str) -> DataFrame:
        return self.baseline_attributions if which == "baseline" else self.tuned_attributions


def feature_importance_of(nodes: DataFrame, model: str,
                          features=FEATURE_COLUMNS) -> DataFrame:
    """Mean split gain per feature, normalised to 1, ranked (ties: feature order)."""
    splits_ = nodes.where(F.col("feature").isNotNull())
    means = splits_.agg(*[F.avg(F.when(F.col("feature") == f, F.col("gain"))).alias(f"g{i}")
                          for i, f in enumerate(features)])
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("order"),
                        F.coalesce(F.col(f"g{i}"), F.lit(0.0)).alias("gain"))
               for i, f in enumerate(features)]
    rows = means.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    # Eight rows per model: ranking them in one window is bounded.
    total = F.sum("gain").over(Window.partitionBy(F.lit(1)))
    ranked = rows.withColumn("importance", F.coalesce(F.try_divide("gain", total),
                                                      F.lit(0.0)))
    order = Window.orderBy(F.desc("importance"), F.asc("order"))
    return ranked.select(F.lit(model).alias("model"), "feature", "importance",
                         F.row_number().over(order).cast("int").alias("rank"))


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on the training rows; one row per tree."""
    run = ModelRun.get(spark, data_dir)
    return boosting.tree_shapes(run.baseline_nodes)


def predict_direction(spark: SparkSession, data_dir: str, which: str = "baseline") -> DataFrame:
    """Up/down probability and prediction for every test row."""
    return ModelRun.get(spark, data_dir).predictions(which)


def tree_nodes(spark: SparkSession, data_dir: str, which: str = "baseline") -> DataFrame:
    """Node table of every tree of a fitted model."""
    return ModelRun.get(spark, data_dir).nodes(which).drop("level")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All settings with mean expanding-fold accuracy and rank; refits the best."""
    run = ModelRun.get(spark, data_dir)
    ranked = run.search_result[1]
    _ = run.tuned_nodes
    return ranked.select("setting", "feature_sampling", "rate", "depth", "trees",
                         "row_sampling", "cv_accuracy", "rank")


def grid_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold validation accuracy of every setting of the search."""
    scores = ModelRun.get(spark, data_dir).search_result[0]
    return scores.select("fold", "setting", "rows", "correct", F.try_divide(
        F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised mean-gain importance of each feature, baseline and tuned."""
    run = ModelRun.get(spark, data_dir)
    return run.importance("baseline").unionByName(run.importance("tuned"))


def shap_values(spark: SparkSession, data_dir: str, which: str = "tuned") -> DataFrame:
    """Per test row and feature, the contribution to the model's log-odds."""
    return ModelRun.get(spark, data_dir).attributions(which)


def baseline_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised mean-gain importance of each feature in the baseline model."""
    return ModelRun.get(spark, data_dir).importance("baseline")


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class report of the baseline model on the test rows."""
    return metrics.classification_report(predict_direction(spark, data_dir), with_accuracy=True)


def baseline_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row and feature, the contribution to the baseline model's log-odds."""
    return shap_values(spark, data_dir, "baseline")


def baseline_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute contribution to the baseline model."""
    return shap_summary(spark, data_dir, "baseline")


def explain_from_master(master: DataFrame, path: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Train on a saved master table and explain every test prediction in one row.

    Saves the ``model``, its ranked ``importance`` and the test ``report`` under ``path``.
    """
    spark = master.sparkSession
    data = ModelData(spark, "")
    data.master = master
    boosting.fit(data.train, settings).write.mode("overwrite").parquet(f"{path}/model")
    nodes = spark.read.parquet(f"{path}/model")
    predicted = boosting.predict(nodes, data.test).select("symbol", "date", "label", "probability", "prediction")
    feature_importance_of(nodes, "baseline").write.mode("overwrite").parquet(f"{path}/importance")
    metrics.classification_report(predicted, with_accuracy=True).write.mode("overwrite").parquet(f"{path}/report")
    parts = attribution.explain(data.test, boosting.collect_arrays(nodes)).groupBy("symbol", "date").agg(
        F.first("base_value").alias("base_value"),
        *[F.max(F.when(F.col("feature") == c, F.col("shap"))).alias(f"shap_{c}") for c in FEATURE_COLUMNS])
    return predicted.join(parts, ["symbol", "date"])


def explain_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test prediction of the baseline model with its parts, from the saved master table."""
    base = work_path(spark, "explained")
    return explain_from_master(news.master_dataset(spark, data_dir, f"{base}/master"), base)


def shap_summary(spark: SparkSession, data_dir: str, which: str = "tuned") -> DataFrame:
    """Features ranked by mean absolute contribution over the test rows."""
    shap = shap_values(spark, data_dir, which)
    stats = shap.groupBy("feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs_shap"),
        F.try_divide(F.regr_sxy("shap", "value"),
                     F.sqrt(F.regr_sxx("shap", "value") * F.regr_syy("shap", "value")))
        .alias("value_shap_corr"))
    order_of = F.array_position(F.array(*[F.lit(f) for f in FEATURE_COLUMNS]),
                                F.col("feature"))
    # One row per feature (eight): a global window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), order_of))
    return stats.select("feature", "mean_abs_shap", rank.cast("int").alias("rank"),
                        "value_shap_corr")


def shap_waterfall(spark: SparkSession, data_dir: str, rows=None) -> DataFrame:
    """Contributions by size with a running total, for chosen test rows.

    ``rows`` is a list of ``(symbol, date)``; by default the test row at
    position 1 of the test split (0-based).
    """
    run = ModelRun.get(spark, data_dir)
    shap = run.attributions("tuned")
    if rows is None:
        test = run.data.test
        first = test.agg(F.min("position")).first()[0]
        chosen = test.where(F.col("position") == first + 1).select("symbol", "date")
    else:
        chosen = spark.createDataFrame(list(rows), "symbol string, date date")
    picked = shap.join(chosen, ["symbol", "date"], "left_semi")
    w = Window.partitionBy("symbol", "date").orderBy(F.desc(F.abs("shap")), "feature")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return picked.select(
        "symbol", "date", "feature", "shap", F.row_number().over(w).cast("int").alias("step"),
        (F.col("base_value") + F.sum("shap").over(running)).alias("cumulative"))


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class report of the baseline and tuned models."""
    run = ModelRun.get(spark, data_dir)
    parts = []
    for which in ("baseline", "tuned"):
        report = metrics.classification_report(run.predictions(which), with_accuracy=True)
        parts.append(report.select(F.lit(which).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and tuned models end to end: one tidy table of results.

    Rows ``(section, model, item, value)``: test accuracy beside the random
    baseline, the per-class report, normalised importances and mean absolute
    attributions of the tuned model.
    """
    run = ModelRun.get(spark, data_dir)
    test = run.data.test
    preds = {}
    for which in ("baseline", "tuned"):
        p = run.predictions(which).select("symbol", "date",
                                          F.col("prediction").alias(f"p_{which}"))
        preds[which] = p
    joined = test.join(preds["baseline"], ["symbol", "date"]).join(
        preds["tuned"], ["symbol", "date"])
    compared = metrics.model_comparison(joined, {
        "momentum": metrics.momentum(), "reversal": metrics.reversal(),
        "baseline": F.col("p_baseline"), "tuned": F.col("p_tuned")})
    accuracy = compared.select(F.lit("accuracy").alias("section"), "model",
                               F.lit("test").alias("item"), F.col("accuracy").alias("value"))
    report = model_classification_report(spark, data_dir).select(
        F.lit("report").alias("section"), "model",
        F.concat_ws(":", "class", F.lit("f1")).alias("item"), F.col("f1").alias("value"))
    importance = feature_importance(spark, data_dir).select(
        F.lit("importance").alias("section"), "model", F.col("feature").alias("item"),
        F.col("importance").alias("value"))
    attributions = shap_summary(spark, data_dir).select(
        F.lit("mean_abs_shap").alias("section"), F.lit("tuned").alias("model"),
        F.col("feature").alias("item"), F.col("mean_abs_shap").alias("value"))
    return accuracy.unionByName(report).unionByName(importance).unionByName(attributions)
