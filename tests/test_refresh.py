"""Incremental refresh, model reuse within workers, and keys of saved models."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from stockpulse import registry
from stockpulse.operators import sentiment
from stockpulse.plans import news, storage
from stockpulse.plans.context import MarketData
from stockpulse.session import work_path
from tests.conftest import rows_of


class LoggingScorer:
    """Model factory that leaves a file for each model built and each text scored."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self):
        import pathlib
        import uuid
        folder = pathlib.Path(self.folder)
        (folder / f"model-{uuid.uuid4().hex}").touch()

        def score(texts):
            (folder / f"texts-{uuid.uuid4().hex}").write_text(str(len(texts)))
            return [("positive", 0.5)] * len(texts)

        return score


def texts_scored(folder) -> int:
    return sum(int(f.read_text()) for f in folder.glob("texts-*"))


def test_refresh_scores_only_unfinished_symbols(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    base = work_path(spark, "test-refresh")
    logs = [tmp_path / name for name in ("first", "second", "third")]
    for folder in logs:
        folder.mkdir()

    def refresh(n):
        return rows_of(storage.refresh_master(spark, data_dir, f"{base}/features", f"{base}/master-{n}",
                                              batches=2, scorer=LoggingScorer(logs[n])), "symbol", "date")

    first = refresh(0)
    assert first == rows_of(news.master_dataset(spark, data_dir, scorer=LoggingScorer(tmp_path)), "symbol", "date")
    assert texts_scored(logs[0]) > 0

    assert refresh(1) == first
    assert texts_scored(logs[1]) == 0

    # A copy of the saved features without one stock: only its news is scored.
    missing = first[0]["symbol"]
    spark.read.parquet(f"{base}/features").where(F.col("symbol") != missing).write.partitionBy("symbol").parquet(
        f"{base}/partial")
    again = storage.refresh_master(spark, data_dir, f"{base}/partial", f"{base}/master-2", batches=2,
                                   scorer=LoggingScorer(logs[2]))
    assert rows_of(again, "symbol", "date") == first
    assert texts_scored(logs[2]) < texts_scored(logs[0])


def test_a_stock_without_rows_enters_once_it_has_lines(spark, tiny_dir, tmp_path):
    """A stock's first few lines give no rows; the whole file does."""
    symbol = news.encode_symbols(spark, tiny_dir).first()["symbol"]
    for name in ("fund_bar_lines", "funds", "listings", "news_responses"):
        os.symlink(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    lines = spark.read.parquet(f"{tiny_dir}/bar_lines.parquet").where(F.col("file_name") == f"{symbol}.csv")
    features, counts = str(tmp_path / "features"), []
    for n, rows in enumerate((lines.where("line_no < 3"), lines, lines)):
        rows.write.mode("overwrite").parquet(str(tmp_path / "bar_lines.parquet"))
        counts.append(storage.refresh_master(spark, str(tmp_path), features, str(tmp_path / f"master-{n}")).count())
    assert counts[0] == 0 and counts[1] == counts[2] > 100


def test_a_worker_builds_a_model_once(tmp_path):
    built = []

    def factory():
        built.append(1)
        return len

    assert sentiment._model_for("a", factory) is sentiment._model_for("a", lambda: factory())
    assert len(built) == 1
    sentiment._model_for("b", factory)
    assert list(sentiment._MODELS) == ["b"]


def test_saved_models_are_keyed_on_code_and_nested_files(spark, tmp_path, monkeypatch):
    table = tmp_path / "t.parquet" / "part=1"
    table.mkdir(parents=True)
    (table / "a").write_text("x")
    before = registry.fingerprint(spark, str(tmp_path), ["t"])
    assert registry.fingerprint(spark, str(tmp_path), ["t"]) == before
    (table / "b").write_text("y")
    more_files = registry.fingerprint(spark, str(tmp_path), ["t"])
    assert more_files != before
    monkeypatch.setattr(registry, "source_digest", lambda: "other code")
    assert registry.fingerprint(spark, str(tmp_path), ["t"]) != more_files


def test_counting_news_shuffles_no_bodies(spark, tiny_dir):
    for job in (news.news_windows, news.overlap_duplicate_articles, news.approx_distinct_articles):
        plan = job(spark, tiny_dir)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert exchanged and not any("body" in columns for columns in exchanged), job.__name__


def test_stocks_are_found_in_either_line_table(spark, tiny_dir):
    usual, moved = MarketData(spark, tiny_dir), MarketData(spark, tiny_dir)
    moved.fund_bar_lines, moved.bar_lines = moved.all_lines, moved.bar_lines.limit(0)
    del moved.all_lines
    for rows in ("market_stats", "clean"):
        expected = rows_of(getattr(usual, rows), "symbol", "date")
        assert expected and rows_of(getattr(moved, rows), "symbol", "date") == expected
