"""News jobs: saved responses to articles, sentiment, and the master table.

Articles are scored once per job (``MarketData.scores``) and both the daily
mean and every later stage reuse those scores.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions import cells
from stockpulse.functions.dates import date_to_epoch, format_date
from stockpulse.operators import metrics, ordering, sentiment, series
from stockpulse.operators.tone_model import TONES
from stockpulse.plans import market
from stockpulse.plans.context import STUDY_END, STUDY_START, MarketData
from stockpulse.plans.features import (join_daily_sentiment, lag_feature_rows,
                                       processed_rows)
from stockpulse.schemas import ARTICLES, MASTER, PROCESSED
from stockpulse.session import work_path
from stockpulse.sources import bar_files, news, sinks

# Width of one news request window; neighbouring windows share an end date.
WINDOW_DAYS = 7


def ingest_news(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """One row per served article per response, written by symbol and read back."""
    path = work_path(spark, "news")
    return build_news_table(spark, data_dir, path, tz)


def build_news_table(spark: SparkSession, data_dir: str, path: str,
                     tz: str = "UTC") -> DataFrame:
    """Flatten responses (read with a declared schema) and write them by symbol."""
    articles = MarketData(spark, data_dir, tz=tz).articles
    sinks.write_by_symbol(articles, path, mode="overwrite", order="response_id")
    return sinks.read_by_symbol(spark, path, ARTICLES)


def request_windows(symbols: DataFrame, start: date = STUDY_START,
                    end: date = STUDY_END, days: int = WINDOW_DAYS) -> DataFrame:
    """``(symbol, window_from, window_to)`` of every 7-day request window."""
    last_from = end - timedelta(days=1)
    froms = F.sequence(F.lit(start), F.lit(last_from), F.expr(f"INTERVAL {days} DAYS"))
    return (symbols.select("symbol", F.explode(froms).alias("window_from"))
            .withColumn("window_to", F.date_add("window_from", days)))


def news_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, successful responses and served articles per stock and window."""
    data = MarketData(spark, data_dir)
    windows = request_windows(data.listings.select("symbol").distinct())
    # Only the number of articles in a body goes through the shuffle.
    counted = news.distinct_responses(data.news_responses.select(
        "response_id", "symbol", "query_from", "query_to", "status",
        news.served_count(F.col("body")).alias("served")))
    per_query = counted.groupBy("symbol", "query_from", "query_to").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(news.ok(F.col("status")), 1)).alias("ok_responses"),
        F.sum(F.when(news.ok(F.col("status")), F.col("served"))).alias("articles"))
    keyed = windows.withColumns({"query_from": format_date(F.col("window_from")),
                                 "query_to": format_date(F.col("window_to"))})
    joined = keyed.join(per_query, ["symbol", "query_from", "query_to"], "left")
    return joined.select(
        "symbol", "window_from", "window_to",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("ok_responses", F.lit(0)).cast("bigint").alias("ok_responses"),
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))


def score_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Every served article's sentiment score in [-1, 1]."""
    return MarketData(spark, data_dir, scorer=scorer).scores


def daily_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Mean article sentiment and article count per stock and calendar day."""
    return MarketData(spark, data_dir, scorer=scorer).daily_sentiment


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with its day's mean sentiment (NULL on days without news)."""
    data = MarketData(spark, data_dir)
    joined = join_daily_sentiment(data.clean, data.daily_sentiment,
                                  ("sentiment_score", "articles"))
    return joined.select("symbol", "date", "ret", "sentiment_score", "articles")


def human_tones(labels: DataFrame) -> DataFrame:
    """``(article_id, label)``: each article's latest label, if it names a tone."""
    return labels.groupBy("article_id").agg(
        F.lower(cells.strip(F.max_by("label", F.struct("labelled_at", "label_id")))).alias("label")).where(
        F.col("label").isin(TONES))


def sentiment_model_report(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """How well a sentiment model agrees with human readers, by tone.

    An article's latest label counts, if it names a tone. Only labelled articles
    are scored, each once and as it was last served.
    """
    data = MarketData(spark, data_dir, scorer=scorer)
    labels = human_tones(data.table("article_labels"))
    served = data.articles.join(labels, "article_id").groupBy("article_id", "label").agg(
        F.max_by(F.struct("headline", "summary"), F.struct("response_id", "position")).alias("text")).select(
        F.col("label").alias("human"), "text.*")
    scored = sentiment.score_texts(served, sentiment.model_text(F.col("headline"), F.col("summary")), scorer)
    return metrics.class_report(scored.withColumn("tone", F.coalesce("label", F.lit("neutral"))), TONES, "human", "tone")


def news_off_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served articles per stock and the share on days without a clean row."""
    data = MarketData(spark, data_dir)
    per_day = data.articles.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n"))
    traded = data.clean.select("symbol", "date", F.lit(True).alias("_traded"))
    flagged = per_day.join(traded, ["symbol", "date"], "left")
    return flagged.groupBy("symbol").agg(
        F.sum("n").alias("articles"),
        F.sum(F.when(F.col("_traded").isNull(), F.col("n")).otherwise(0))
        .alias("articles_off"),
    ).select("symbol", F.col("articles").cast("bigint"),
             F.col("articles_off").cast("bigint"),
             (F.col("articles_off") / F.col("articles")).alias("off_share"))


def overlap_duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles served by more than one response for the same stock."""
    data = MarketData(spark, data_dir)
    ids = news.served_article_ids(data.news_responses)
    return (ids.groupBy("symbol", "article_id").agg(
        F.count_distinct("response_id").alias("responses"),
        F.min("query_from").alias("first_from"), F.max("query_from").alias("last_from"))
        .where(F.col("responses") > 1))


def approx_distinct_articles(spark: SparkSession, data_dir: str,
                             rsd: float = 0.01) -> DataFrame:
    """Served elements per stock beside a HyperLogLog++ distinct-id estimate."""
    data = MarketData(spark, data_dir)
    ids = news.served_article_ids(data.news_responses)
    return ids.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("served"),
        F.approx_count_distinct("article_id", rsd).alias("_estimate"),
    ).select("symbol", "served",
             F.least(F.col("_estimate"), F.col("served")).cast("double")
             .alias("distinct_estimate"))


def sentiment_labels(spark: SparkSession, data_dir: str, path: str | None = None,
                     start: date = STUDY_START, end: date = STUDY_END) -> DataFrame:
    """Processed table per stock with news, written by symbol and read back."""
    data = MarketData(spark, data_dir)
    rows = processed_rows(data.clean, data.articles, data.daily_sentiment, start, end)
    path = path or work_path(spark, "processed")
    sinks.write_by_symbol(rows, path, mode="overwrite")
    return sinks.read_by_symbol(spark, path, PROCESSED)


def master_dataset(spark: SparkSession, data_dir: str, path: str | None = None,
                   scorer=None) -> DataFrame:
    """The master feature table, written (overwriting) and read back."""
    data = MarketData(spark, data_dir, scorer=scorer)
    path = path or work_path(spark, "master")
    data.master.select(*MASTER.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(MASTER).parquet(path)


def encode_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based ids of the master table's symbols in binary string order."""
    return ordering.symbol_ids(MarketData(spark, data_dir).master_no_id)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous clean row's volume, returns, correlation, beta and sentiment."""
    data = MarketData(spark, data_dir)
    return lag_feature_rows(data.clean, data.daily_sentiment)


def close_series(spark: SparkSession, data_dir: str, start: date = STUDY_START,
                 end: date = STUDY_END) -> DataFrame:
    """Per listed stock: status and parallel lists of epoch days and closes.

    A series in a date range is bounded by the calendar, so gathering one
    symbol's points into a row is safe at any number of symbols.
    """
    data = MarketData(spark, data_dir)
    rows = series.in_date_range(data.clean.select("symbol", "date", "close"), start, end)
    points = rows.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", "close"))).alias("pts"))
    listed = data.listings.select("symbol").distinct()
    joined = listed.join(points, "symbol", "left")
    has = F.col("pts").isNotNull()
    return joined.select(
        "symbol",
        F.when(has, F.lit("ok")).otherwise(F.lit("no_data")).alias("status"),
        F.transform("pts", lambda p: date_to_epoch(p["date"])).alias("t"),
        F.transform("pts", lambda p: p["close"]).alias("c"))


def symbol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed stock: what each stage found, and the first problem if any."""
    data = MarketData(spark, data_dir)
    listed = data.listings.select("symbol").distinct()
    bars = data.bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_rows"))
    rejects = (bar_files.bar_line_rejects(data.all_lines)
               .select(bar_files.symbol_of_file(F.col("file_name")).alias("symbol"))
               .groupBy("symbol").agg(F.count(F.lit(1)).alias("rejected_lines")))
    responses = data.responses.groupBy("symbol").agg(
        F.count(F.when(news.ok(F.col("status")), 1)).alias("ok_responses"),
        F.count(F.when(~news.ok(F.col("status")), 1)).alias("failed_responses"))
    articles = data.articles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("article_rows"))
    mapped = data.lookup.select("symbol", "mapped")
    out = listed
    for part in (bars, rejects, responses, articles, mapped):
        out = out.join(part, "symbol", "left")
    counts = ["bar_rows", "rejected_lines", "ok_responses", "failed_responses",
              "article_rows"]
    out = out.select("symbol", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in counts], "mapped")
    status = (F.when(F.col("bar_rows") == 0, F.lit("no_bars"))
              .when(~F.coalesce(F.col("mapped"), F.lit(False)), F.lit("no_sector"))
              .when(F.col("article_rows") == 0, F.lit("no_news"))
              .otherwise(F.lit("ok")))
    return out.select("symbol", *counts, status.alias("status"))


# Reference SQL (DuckDB) of the news stages over the input tables registered
# as views by name, used by the tests. The lexicon lists are those of
# ``operators.sentiment``.
NEWS_CTES_SQL = r"""
responses AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM news_responses)
  WHERE rn = 1
), served AS (
  SELECT response_id, symbol, query_from, query_to, status, body,
    CASE WHEN status = 200 AND json_valid(body) AND ltrim(body) LIKE '[%'
         THEN from_json(body, '[{"datetime": "BIGINT", "headline": "VARCHAR",
                                  "id": "BIGINT", "summary": "VARCHAR"}]') END AS items
  FROM responses
), articles AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, symbol,
    item.id AS article_id, to_timestamp(item.datetime) AS published_at,
    CAST(to_timestamp(item.datetime) AT TIME ZONE 'UTC' AS DATE) AS date,
    coalesce(item.headline, '') AS headline, coalesce(item.summary, '') AS summary
  FROM (SELECT response_id, symbol, unnest(range(len(items))) AS position,
               unnest(items) AS item
        FROM served WHERE items IS NOT NULL)
), counted AS (
  SELECT *,
    len(list_filter(words, lambda w: list_contains(['beats', 'surges', 'upgraded',
        'record', 'growth', 'profit', 'strong', 'gains', 'raises', 'outperforms'], w))) AS p,
    len(list_filter(words, lambda w: list_contains(['misses', 'plunges', 'downgraded',
        'loss', 'weak', 'lawsuit', 'cuts', 'recall', 'falls', 'underperforms'], w))) AS n
  FROM (SELECT *, regexp_extract_all(lower(substr(headline || '. ' || summary, 1, 512)),
                                     '[a-z]+') AS words
        FROM articles)
), scores AS (
  SELECT response_id, position, symbol, date,
    CASE WHEN p > n THEN 'positive' WHEN n > p THEN 'negative' ELSE 'neutral' END AS label,
    (greatest(p, n) + 1) / (p + n + 2) AS confidence,
    CASE WHEN p > n THEN (greatest(p, n) + 1) / (p + n + 2)
         WHEN n > p THEN -(greatest(p, n) + 1) / (p + n + 2) ELSE 0.0 END AS score,
    false AS failed
  FROM counted
), daily AS (
  SELECT symbol, date, avg(score) AS sentiment_score, count(*) AS articles
  FROM scores GROUP BY symbol, date
)
"""
NEWS_STAGES_SQL = "WITH " + NEWS_CTES_SQL

INGEST_NEWS_SQL = NEWS_STAGES_SQL + "SELECT * FROM articles"
SCORE_SENTIMENT_SQL = NEWS_STAGES_SQL + "SELECT * FROM scores"
DAILY_SENTIMENT_SQL = NEWS_STAGES_SQL + "SELECT * FROM daily"
NEWS_WINDOWS_SQL = NEWS_STAGES_SQL + """
, windows AS (
  SELECT DISTINCT l.symbol, CAST(w.d AS DATE) AS window_from
  FROM listings l, range(DATE '2025-04-01', DATE '2026-03-31', INTERVAL 7 DAY) AS w(d)
), per_query AS (
  SELECT symbol, query_from, query_to, count(*) AS requests,
    count(*) FILTER (WHERE status = 200) AS ok_responses,
    sum(CASE WHEN status = 200 AND json_valid(body) AND ltrim(body) LIKE '[%'
             THEN json_array_length(body) END) AS articles
  FROM served GROUP BY symbol, query_from, query_to
)
SELECT w.symbol, w.window_from, w.window_from + 7 AS window_to,
  CAST(coalesce(q.requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(q.ok_responses, 0) AS BIGINT) AS ok_responses,
  CAST(coalesce(q.articles, 0) AS BIGINT) AS articles
FROM windows w LEFT JOIN per_query q
  ON q.symbol = w.symbol AND q.query_from = strftime(w.window_from, '%Y-%m-%d')
 AND q.query_to = strftime(w.window_from + 7, '%Y-%m-%d')"""
OVERLAP_DUPLICATE_ARTICLES_SQL = NEWS_STAGES_SQL + """
, ids AS (
  SELECT symbol, response_id, query_from, unnest(items).id AS article_id
  FROM served WHERE items IS NOT NULL
)
SELECT symbol, article_id, count(DISTINCT response_id) AS responses,
  min(query_from) AS first_from, max(query_from) AS last_from
FROM ids GROUP BY symbol, article_id HAVING count(DISTINCT response_id) > 1"""

# The news stages joined to the clean table: processed rows, master rows.
MASTER_STAGES_SQL = market.BAR_STAGES_SQL + ", " + NEWS_CTES_SQL + """
, in_range AS (
  SELECT c.*, d.sentiment_score, d.articles FROM clean c
  LEFT JOIN daily d USING (symbol, date)
  WHERE c.date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
), filled AS (
  SELECT symbol, date, coalesce(open, 0) AS open, coalesce(high, 0) AS high,
    coalesce(low, 0) AS low, coalesce(close, 0) AS close, coalesce(volume, 0) AS volume,
    coalesce(ret, 0) AS ret, coalesce(market_ret, 0) AS market_ret,
    coalesce(excess_ret, 0) AS excess_ret, coalesce(corr_30, 0) AS corr_30,
    coalesce(beta_30, 0) AS beta_30, coalesce(sector_ret, 0) AS sector_ret,
    coalesce(excess_ret_sector, 0) AS excess_ret_sector,
    coalesce(corr_30_sector, 0) AS corr_30_sector,
    coalesce(beta_30_sector, 0) AS beta_30_sector,
    coalesce(sentiment_score, 0) AS sentiment_score
  FROM in_range
), lagged AS (
  SELECT *, lag(volume) OVER w AS volume_lag1, lag(ret) OVER w AS ret_lag1,
    lag(market_ret) OVER w AS market_ret_lag1, lag(excess_ret) OVER w AS excess_ret_lag1,
    lag(corr_30) OVER w AS corr_30_lag1, lag(beta_30) OVER w AS beta_30_lag1,
    lag(sentiment_score) OVER w AS sentiment_score_lag1, row_number() OVER w AS rn
  FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY date)
), master AS (
  SELECT * EXCLUDE (rn),
    CAST(dense_rank() OVER (ORDER BY symbol) - 1 AS INTEGER) AS symbol_id
  FROM lagged WHERE rn > 1
), processed AS (
  SELECT symbol, date, close, sentiment_score,
    CASE WHEN close - lag(close) OVER w > 0 THEN 1 ELSE 0 END AS label,
    lag(sentiment_score) OVER w AS sentiment_score_shifted,
    row_number() OVER w AS rn
  FROM (
    SELECT c.symbol, c.date, coalesce(c.close, 0) AS close,
           coalesce(d.sentiment_score, 0) AS sentiment_score
    FROM clean c LEFT JOIN daily d USING (symbol, date)
    WHERE c.date >= DATE '2025-04-01' AND c.date < DATE '2026-03-31'
      AND c.symbol IN (SELECT symbol FROM articles))
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
"""

MASTER_DATASET_SQL = MASTER_STAGES_SQL + "SELECT * FROM master"
SENTIMENT_LABELS_SQL = MASTER_STAGES_SQL + "SELECT * EXCLUDE (rn) FROM processed WHERE rn > 1"
ENCODE_SYMBOLS_SQL = MASTER_STAGES_SQL + "SELECT DISTINCT symbol, symbol_id FROM master"
JOIN_SENTIMENT_SQL = MASTER_STAGES_SQL + """
SELECT c.symbol, c.date, c.ret, d.sentiment_score, d.articles
FROM clean c LEFT JOIN daily d USING (symbol, date)"""
LAG_FEATURES_SQL = MASTER_STAGES_SQL + """
SELECT symbol, date, lag(volume) OVER w AS volume_lag1, lag(ret) OVER w AS ret_lag1,
  lag(market_ret) OVER w AS market_ret_lag1, lag(excess_ret) OVER w AS excess_ret_lag1,
  lag(corr_30) OVER w AS corr_30_lag1, lag(beta_30) OVER w AS beta_30_lag1,
  lag(sentiment_score) OVER w AS sentiment_score_lag1
FROM (SELECT c.*, d.sentiment_score FROM clean c LEFT JOIN daily d USING (symbol, date))
WINDOW w AS (PARTITION BY symbol ORDER BY date)"""
NEWS_OFF_TRADING_DAYS_SQL = MASTER_STAGES_SQL + """
SELECT a.symbol, count(*) AS articles,
  count(*) FILTER (WHERE c.symbol IS NULL) AS articles_off,
  count(*) FILTER (WHERE c.symbol IS NULL) / count(*) AS off_share
FROM articles a LEFT JOIN clean c ON c.symbol = a.symbol AND c.date = a.date
GROUP BY a.symbol"""
CLOSE_SERIES_SQL = MASTER_STAGES_SQL + """
, points AS (
  SELECT symbol, list(epoch(date)::BIGINT ORDER BY date) AS t,
         list(close ORDER BY date) AS c
  FROM clean WHERE date >= DATE '2025-04-01' AND date < DATE '2026-03-31'
  GROUP BY symbol
)
SELECT l.symbol, CASE WHEN p.symbol IS NULL THEN 'no_data' ELSE 'ok' END AS status, p.t, p.c
FROM (SELECT DISTINCT symbol FROM listings) l LEFT JOIN points p USING (symbol)"""
SYMBOL_STATUS_SQL = MASTER_STAGES_SQL + """
, listed AS (SELECT DISTINCT symbol FROM listings),
bar_counts AS (SELECT symbol, count(*) AS n FROM bars GROUP BY symbol),
reject_counts AS (
  SELECT symbol, count(*) AS n FROM (
    SELECT DISTINCT file_name, line_no, symbol FROM classified WHERE kind = 'reject')
  GROUP BY symbol),
response_counts AS (
  SELECT symbol, count(*) FILTER (WHERE status = 200) AS ok_n,
         count(*) FILTER (WHERE status <> 200) AS failed_n
  FROM responses GROUP BY symbol),
article_counts AS (SELECT symbol, count(*) AS n FROM articles GROUP BY symbol)
SELECT l.symbol, coalesce(b.n, 0) AS bar_rows, coalesce(r.n, 0) AS rejected_lines,
  coalesce(q.ok_n, 0) AS ok_responses, coalesce(q.failed_n, 0) AS failed_responses,
  coalesce(a.n, 0) AS article_rows,
  CASE WHEN coalesce(b.n, 0) = 0 THEN 'no_bars'
       WHEN NOT coalesce(k.mapped, false) THEN 'no_sector'
       WHEN coalesce(a.n, 0) = 0 THEN 'no_news' ELSE 'ok' END AS status
FROM listed l
LEFT JOIN bar_counts b USING (symbol) LEFT JOIN reject_counts r USING (symbol)
LEFT JOIN response_counts q USING (symbol) LEFT JOIN article_counts a USING (symbol)
LEFT JOIN lookup k USING (symbol)"""
