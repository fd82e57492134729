"""Range forecasts, the tone model, and the whole study. Rows and articles here are made up for the tests."""

from __future__ import annotations

import os
import random
import shutil
from datetime import date, datetime, timedelta

import pytest

from stockpulse.operators import sentiment, tone_model
from stockpulse.plans import news, tones, volatility
from stockpulse.plans.study import Study
from stockpulse.schemas import ARTICLES, BARS
from tests.conftest import rows_of
from tests.test_reference_sql import same_value

SMALL_GRID = {"feature_sampling": [0.9], "rate": [0.1], "depth": [3], "trees": [3, 5], "row_sampling": [0.9]}


def _bars(spark, highs: dict[str, list]):
    return spark.createDataFrame([
        (s, date(2025, 1, 1) + timedelta(i), 10.0, high, 10.0, 10.0, 1) for s, line in highs.items()
        for i, high in enumerate(line)], "symbol string, date date, open double, high double, low double, close double, volume bigint")


def test_range_forecast_needs_a_unique_fit(spark, tmp_path):
    rng = random.Random(3)
    lively = [10 + rng.random() for _ in range(60)]
    same = rows_of(volatility.forecast_ranges(_bars(spark, {"A": [11.0] * 60}), f"{tmp_path}/a"), "date")
    assert len(same) == 31 and {r["forecast"] for r in same} == {None}
    assert [r["split"] for r in same] == ["train"] * 23 + ["test"] * 7 + ["next"]
    found = rows_of(volatility.forecast_ranges(_bars(spark, {"A": lively, "B": [None, 9.0, *lively[:20]]}), f"{tmp_path}/b"), "date")
    assert len(found) == 31 and all(r["forecast"] is not None for r in found)
    assert {r["split"] for r in rows_of(spark.read.parquet(f"{tmp_path}/b"))} == {"train", "test"}
    assert rows_of(volatility.forecast_ranges(spark.createDataFrame([], BARS), f"{tmp_path}/c")) == []


def _articles(spark, texts: list[str]):
    rows = [(i, 0, "AAAA", i, None if i == 0 else datetime(2025, 5, 1) + timedelta(hours=i), date(2025, 5, 1), text, "")
            for i, text in enumerate(texts)]
    names = ["response_id", "position", "symbol", "article_id", "published_at", "date", "headline", "summary"]
    return spark.createDataFrame([tuple(dict(zip(names, row))[c] for c in ARTICLES.fieldNames()) for row in rows], ARTICLES)


def test_tone_model_learns_the_deciding_word(spark, tmp_path):
    rng, words = random.Random(5), {"positive": "soars", "neutral": "meets", "negative": "Verlust"}
    said = [rng.choice(tone_model.TONES) for _ in range(120)]
    texts = [" ".join([rng.choice("abcdefgh") for _ in range(8)] + [words[t]]) for t in said] + ["", "g soars"]
    articles = _articles(spark, texts)
    label = lambda tones_: spark.createDataFrame(list(enumerate(tones_)), "article_id bigint, label string")
    found = rows_of(tones.train_on_labels(articles, label(said), f"{tmp_path}/a"), "article_id")
    assert [r["split"] for r in found] == ["train"] * 96 + ["test"] * 24 + [None] * 2
    assert sum(r["prediction"] == r["label"] for r in found[96:120]) >= 22 and found[-1]["prediction"] == "positive"
    assert all(r["score"] == {"positive": 1, "neutral": 0, "negative": -1}[r["prediction"]] * r["confidence"] for r in found)
    # Labels of test articles decide nothing.
    other = rows_of(tones.train_on_labels(articles, label(said[:96] + ["neutral"] * 24), f"{tmp_path}/b"), "article_id")
    assert [r["prediction"] for r in other] == [r["prediction"] for r in found]
    # The saved model scores like any other scorer.
    scorer = tone_model.load_scorer(spark, f"{tmp_path}/a/model")
    again = rows_of(sentiment.score_articles(articles, scorer), "response_id")
    assert [r["score"] for r in again] == pytest.approx([r["score"] for r in found])
    one = rows_of(tones.train_on_labels(articles, label(["neutral"] * 5), f"{tmp_path}/c"))
    assert {(r["prediction"], r["confidence"]) for r in one} == {("neutral", 1.0)}
    none = rows_of(tones.train_on_labels(articles, label(["neutral"]), f"{tmp_path}/d"))
    assert {r["prediction"] for r in none} == {None} and len(none) == 122


def test_study_redoes_only_what_changed(spark, tiny_dir, tmp_path):
    data_dir, output = f"{tmp_path}/data", f"{tmp_path}/study"
    os.makedirs(data_dir)
    for name in ("bar_lines", "fund_bar_lines", "funds", "listings", "news_responses"):
        shutil.copyfile(os.path.join(tiny_dir, f"{name}.parquet"), os.path.join(data_dir, f"{name}.parquet"))
    first = Study(spark, data_dir, output, SMALL_GRID)
    table = rows_of(first.run(), "table_name")
    assert len(table) == 7 and len(first.computed) == 14
    second = Study(spark, data_dir, output, SMALL_GRID)
    assert rows_of(second.run(), "table_name") == table and second.computed == []
    # Half of the news goes: bars stay as they are, what rests on news is made anew.
    spark.read.parquet(f"{tiny_dir}/news_responses.parquet").where("response_id % 2 = 0").toPandas().to_parquet(
        f"{data_dir}/news_responses.parquet", coerce_timestamps="us")
    third = Study(spark, data_dir, output, SMALL_GRID)
    made = third.tables()
    assert third.computed == ["ingest_news", "sentiment_labels", "master_dataset"]
    expected = rows_of(news.master_dataset(spark, data_dir), "symbol", "date")
    found = rows_of(made["master_dataset"], "symbol", "date")
    assert len(found) == len(expected) and all(same_value(a[c], b[c]) for a, b in zip(found, expected) for c in a)
