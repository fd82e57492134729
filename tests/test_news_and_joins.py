"""News flattening, sentiment scoring, daily means, sector map and benchmark joins."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import joins, sentiment
from stockpulse.plans.features import processed_rows
from stockpulse.plans.news import request_windows
from stockpulse.schemas import FUNDS, LISTINGS, NEWS_RESPONSES
from stockpulse.sources import news
from tests.conftest import rows_of

T0 = dt.datetime(2025, 4, 9, 6, 0, tzinfo=dt.timezone.utc)


def body(*items):
    return json.dumps(list(items))


def response(rid, symbol, status, text, qfrom="2025-04-01", qto="2025-04-08"):
    return (rid, symbol, qfrom, qto, T0, status, text)


def articles_of(spark, rows, tz="UTC"):
    df = spark.createDataFrame(rows, NEWS_RESPONSES)
    return news.flatten_articles(news.distinct_responses(df), tz)


def test_flatten_keeps_text_and_skips_failures(spark):
    # Made-up responses: a normal body, a saved copy, an error object, an empty body.
    item = {"datetime": 1743638400, "headline": "  Beats &amp; raises “guidance” ",
            "id": 7, "summary": None}
    rows = [
        response(1, "AAA", 200, body(item, {"datetime": 1743638400, "id": 8})),
        response(1, "AAA", 200, body(item, {"datetime": 1743638400, "id": 8})),
        response(2, "AAA", 429, '{"error":"API limit reached."}'),
        response(3, "AAA", 200, "[]"),
        response(4, "AAA", 200, '{"error": "not a list"}'),
        response(5, "AAA", 500, None),
        response(6, "AAA", 200, ""),
    ]
    got = rows_of(articles_of(spark, rows), "response_id", "position")
    assert [(r["response_id"], r["position"], r["article_id"]) for r in got] == [
        (1, 0, 7), (1, 1, 8)]
    assert got[0]["headline"] == "  Beats &amp; raises “guidance” "
    assert got[0]["summary"] == "" and got[1]["headline"] == ""
    assert got[0]["date"] == dt.date(2025, 4, 3)


def test_article_date_in_new_york(spark):
    # 02:00 UTC belongs to the previous calendar day in New York.
    item = {"datetime": int(dt.datetime(2025, 4, 3, 2, 0, tzinfo=dt.timezone.utc)
                            .timestamp()), "id": 1, "headline": "h", "summary": "s"}
    rows = [response(1, "AAA", 200, body(item))]
    assert rows_of(articles_of(spark, rows, "America/New_York"))[0]["date"] == \
        dt.date(2025, 4, 2)
    assert rows_of(articles_of(spark, rows))[0]["date"] == dt.date(2025, 4, 3)


def test_lexicon_scorer_columns_match_python(spark):
    texts = ["Profit surges to record; strong growth. ", "Shares plunges after lawsuit",
             "Beats. Misses. ", ". ", "BEATS beats beatsx", "loss loss gains"]
    scorer = sentiment.LexiconScorer()
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    label, conf = scorer.columns(F.col("text"))
    got = [(r[0], r[1]) for r in df.select(label, conf).collect()]
    expected = scorer(texts)
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[1] for g in got] == pytest.approx([e[1] for e in expected])
    assert expected[0] == ("positive", pytest.approx(6 / 7))
    assert expected[4][0] == "positive" and expected[4][1] == pytest.approx(3 / 4)


def test_model_scorer_isolates_a_failing_text(spark):
    lexicon = sentiment.LexiconScorer()

    def factory():
        def model(texts):
            if any("explode" in t for t in texts):
                raise RuntimeError("model failed")
            return lexicon(texts)
        return model

    item = [{"datetime": 1743638400, "id": i, "headline": h, "summary": "strong growth"}
            for i, h in enumerate(["ok", "explode", "fine"])]
    arts = articles_of(spark, [response(1, "AAA", 200, body(*item))])
    got = rows_of(sentiment.score_articles(arts, factory), "position")
    assert [r["failed"] for r in got] == [False, True, False]
    assert got[1]["score"] == 0.0 and got[1]["label"] is None
    assert got[0]["score"] == pytest.approx(0.75)
    native = rows_of(sentiment.score_articles(arts), "position")
    assert native[0]["score"] == pytest.approx(got[0]["score"])


def test_daily_mean_counts_every_article(spark):
    scores = spark.createDataFrame(
        [("A", dt.date(2025, 4, 1), 0.8), ("A", dt.date(2025, 4, 1), 0.0),
         ("A", dt.date(2025, 4, 1), -0.2), ("A", dt.date(2025, 4, 2), 0.5)],
        "symbol string, date date, score double")
    got = rows_of(sentiment.daily_mean(scores), "date")
    assert got[0]["sentiment_score"] == pytest.approx(0.2) and got[0]["articles"] == 3


def test_windows_share_end_dates(spark):
    sym = spark.createDataFrame([("A",)], "symbol string")
    got = rows_of(request_windows(sym), "window_from")
    assert got[0]["window_from"] == dt.date(2025, 4, 1)
    assert got[0]["window_to"] == got[1]["window_from"]
    assert got[-1]["window_from"] < dt.date(2026, 3, 31)
    assert len(got) == 52


def funds_df(spark):
    rows = [("QMX", "market", None, "m", dt.date(2000, 1, 1)),
            ("QTE", "sector", "Tech", "t", dt.date(2000, 1, 1)),
            ("QFN", "sector", "Fin", "f", dt.date(2000, 1, 1))]
    return spark.createDataFrame(rows, FUNDS)


def listing(sid, symbol, sector, updated):
    return (sid, symbol, "Co", sector, "X", "USD", dt.date(2024, 4, 1), None,
            dt.datetime(2025, 1, updated, tzinfo=dt.timezone.utc))


def test_sector_lookup_cleans_and_takes_latest(spark):
    rows = [listing(1, "AAA", " qte ", 1), listing(2, "BBB", "QMX", 1),
            listing(3, "CCC", None, 1), listing(4, "DDD", "XYZ", 1),
            listing(5, "EEE", "QTE", 1), listing(6, "EEE", "QFN", 2),
            listing(7, "FFF", "QTE", 3), listing(8, "FFF", "QFN", 3)]
    lookup = joins.sector_lookup(spark.createDataFrame(rows, LISTINGS), funds_df(spark))
    got = {r["symbol"]: r for r in rows_of(lookup)}
    assert got["AAA"]["sector_symbol"] == "QTE" and got["AAA"]["sector_raw"] == " qte "
    assert [got[s]["mapped"] for s in ("BBB", "CCC", "DDD")] == [False] * 3
    assert got["EEE"]["sector_symbol"] == "QFN" and got["FFF"]["sector_symbol"] == "QFN"
    joins.require_mapped(lookup, ["AAA"])
    with pytest.raises(ValueError):
        joins.require_mapped(lookup, ["AAA", "BBB"])


def test_sector_gap_drops_row_but_keeps_market_statistics(spark):
    from stockpulse.operators import series
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    stock = spark.createDataFrame(
        [("S", d, 0.01 * ((i * 7) % 5 - 2), "QTE") for i, d in enumerate(days)],
        "symbol string, date date, ret double, sector_symbol string")
    market = spark.createDataFrame([(d, 0.004 * ((i * 3) % 4 - 1.5)) for i, d in
                                    enumerate(days)], "date date, market_ret double")
    sectors = spark.createDataFrame([("QTE", d, 0.001 * i) for i, d in enumerate(days)
                                     if i != 35], "sector_symbol string, date date, "
                                     "sector_ret double")
    stats = series.rolling_stats("ret", "market_ret")
    with_market = joins.join_market(stock, market).withColumn("beta_30", stats["beta"])
    both = joins.join_sector(with_market, sectors)
    assert both.count() == 39
    before = {r["date"]: r["beta_30"] for r in with_market.collect()}
    after = {r["date"]: r["beta_30"] for r in both.collect()}
    assert all(after[d] == before[d] for d in after)


def test_processed_rows_fill_label_and_shift(spark):
    clean = spark.createDataFrame(
        [("A", dt.date(2025, 4, 1), 10.0), ("A", dt.date(2025, 4, 2), 11.0),
         ("A", dt.date(2025, 4, 3), None), ("A", dt.date(2025, 4, 4), 12.0),
         ("B", dt.date(2025, 4, 1), 5.0), ("B", dt.date(2025, 4, 2), 6.0)],
        "symbol string, date date, close double")
    arts = spark.createDataFrame([("A",)], "symbol string")
    daily = spark.createDataFrame([("A", dt.date(2025, 4, 2), 0.5, 1)],
                                  "symbol string, date date, sentiment_score double, "
                                  "articles long")
    got = rows_of(processed_rows(clean, arts, daily, dt.date(2025, 4, 1),
                                 dt.date(2025, 4, 4)), "date")
    assert [r["date"].day for r in got] == [2, 3]
    assert [r["close"] for r in got] == [11.0, 0.0]
    assert [r["label"] for r in got] == [1, 0]
    assert [r["sentiment_score_shifted"] for r in got] == [0.0, 0.5]
