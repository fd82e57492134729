"""The master store gives the master table however its rows are delivered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockpulse import registry
from stockpulse.plans import news
from stockpulse.plans.context import MarketData
from stockpulse.plans.updates import MasterStore
from tests.conftest import rows_of
from tests.test_refresh import LoggingScorer, texts_scored


def close_to(found, expected):
    """Equal rows, but for the last digits of sums taken in another order."""
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a.keys() == b.keys()
        for name in a:
            assert a[name] == (pytest.approx(b[name], rel=1e-9, abs=1e-12) if isinstance(b[name], float) else b[name]), (a, b)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def expected(spark, data_dir):
    return rows_of(news.master_dataset(spark, data_dir), "symbol", "date")


def store_of(spark, data_dir, path, scorer=None):
    data = MarketData(spark, data_dir)
    return data, MasterStore(spark, str(path), data.funds, data.listings, scorer)


def test_any_portions_in_any_order_give_the_master_table(spark, data_dir, expected, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    data, store = store_of(spark, data_dir, tmp_path / "store", LoggingScorer(log))
    part = lambda c: F.pmod(F.xxhash64(*c), F.lit(3))
    lines, responses = part(["file_name", "line_no"]), part(["response_id"])
    for n in (2, 0, 1):
        store.deliver(data.all_lines.where(lines == n), data.news_responses.where(responses == n))
    texts = data.articles.select("headline", "summary").distinct().count()
    assert texts_scored(log) <= texts
    scored = rows_of(news.master_dataset(spark, data_dir, scorer=LoggingScorer(tmp_path)), "symbol", "date")
    close_to(rows_of(store.master(), "symbol", "date"), scored)

    # Everything once more: no new version, no text scored again.
    before = store.versions(), texts_scored(log)
    store.deliver(data.all_lines, data.news_responses)
    assert (store.versions(), texts_scored(log)) == before


def test_a_delivery_recomputes_only_what_it_reaches(spark, data_dir, expected, tmp_path):
    data, store = store_of(spark, data_dir, tmp_path / "store")
    symbol = expected[0]["symbol"]
    dates = [r["date"] for r in expected if r["symbol"] == symbol]
    day = str(dates[100])
    is_day = (F.col("file_name") == f"{symbol}.csv") & F.col("date").startswith(day)
    store.deliver(data.all_lines.where(~is_day), data.news_responses)
    assert len(rows_of(store.master())) == len(expected) - 1

    store.deliver(data.all_lines.where(is_day))
    close_to(rows_of(store.master(), "symbol", "date"), expected)
    again = spark.read.parquet(f"{store.versions()[-1]}/recomputed")
    assert [tuple(r) for r in again.select("symbol", "date").orderBy("date").collect()] == [
        (symbol, d) for d in dates[100:132]]


def test_a_store_without_rows(spark, data_dir, tmp_path):
    data, store = store_of(spark, data_dir, tmp_path / "store")
    assert store.master().count() == 0
    assert store.deliver(data.all_lines.limit(0), data.news_responses.limit(0)).count() == 0
    assert registry.folders(spark, f"{tmp_path}/missing") == []
