"""Training of the news tone model on human labels."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import metrics, ordering, sentiment, tone_model
from stockpulse.plans.context import MarketData
from stockpulse.plans.news import human_tones
from stockpulse.session import save_work, work_path


def train_on_labels(articles: DataFrame, labels: DataFrame, path: str, train_share: float = 0.8) -> DataFrame:
    """Learn tones from the earlier labelled articles, and score every article as it was last served.

    ``labels`` has one tone per ``article_id``. The first ``train_share`` of the
    labelled articles by publication time train the model, the others test it.
    ``<path>/model`` can be loaded with ``tone_model.load_scorer``; ``<path>/report``
    has the test articles' accuracy and per-class report.
    """
    spark = articles.sparkSession
    latest = articles.where("article_id is not null").groupBy("article_id").agg(F.max_by(
        F.struct("headline", "summary", "published_at"), F.struct("response_id", "position")).alias("last"))
    rows, _ = save_work(latest.select(
        "article_id", "last.published_at",
        sentiment.model_text(F.col("last.headline"), F.col("last.summary")).alias("text")).join(
        labels.select("article_id", F.col("label").alias("human")), "article_id", "left"), "served")
    # Articles without a time come first, as the empty day does.
    labelled = rows.where("human is not null").select("article_id", "published_at", F.coalesce(
        F.date_format("published_at", "yyyy-MM-dd"), F.lit("")).alias("day"))
    placed, _ = save_work(ordering.with_positions(labelled, "day", ["published_at", "article_id"], prefix_chars=7), "placed")
    cut = math.floor(Fraction(str(train_share)) * placed.count())
    rows = rows.join(placed.select("article_id", F.when(F.col("position") < cut, "train").otherwise("test").alias(
        "split")), "article_id", "left")
    tone_model.learn(rows.where("split = 'train'").select("text", F.col("human").alias("label"))).write.parquet(f"{path}/model")
    scorer = tone_model.load_scorer(spark, f"{path}/model")
    if scorer is None:
        scored = rows.withColumns({"label": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double"),
                                   "score": F.lit(None).cast("double")})
    else:
        scored = sentiment.score_texts(rows, F.col("text"), scorer)
    result, _ = save_work(scored.select("article_id", F.col("human").alias("label"), "split",
                                        F.col("label").alias("prediction"), "confidence", "score"), "tones")
    metrics.class_report(result.where("split = 'test'"), tone_model.TONES).write.parquet(f"{path}/report")
    return result


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone of every served article by a model trained on the human labels."""
    data = MarketData(spark, data_dir)
    return train_on_labels(data.articles, human_tones(data.table("article_labels")), work_path(spark, "tone-model"))
