"""A master table that follows its inputs, delivery by delivery.

``MasterStore`` keeps the master table in a folder of versions. A delivery is
any set of vendor lines and news responses: new days, restated bars, late
articles, new stocks, or rows that came before. From what it changes, the store
finds the master rows that can differ and works out only those:

* a changed bar reaches its own row, the next return, the 30-row windows that
  hold either, and one row more through the lag;
* a changed return of the market fund does so for every stock with a bar on
  that date, one of a sector fund for the stocks of its sector;
* new articles reach their day's row and the next row's lag.

A version holds the bars, articles and text scores that its delivery added, the
rows that it recomputed and the whole master table. It is moved into place when
it is complete, so readers see one state or the next, and a stopped run leaves
the last version as it was. Older versions stay until the owner removes the
whole folder; the store reads their added rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse import registry
from stockpulse.operators import sentiment, series
from stockpulse.operators.ordering import with_symbol_ids
from stockpulse.plans.context import STUDY_END, STUDY_START, MarketData
from stockpulse.plans.features import master_rows
from stockpulse.schemas import BARS, MASTER, SAVED_FEATURES
from stockpulse.session import drop_work, prepare_session, save_work
from stockpulse.sources import bar_files, news

# Rows after a changed bar that it can reach: the next row's return, the 29
# further windows that hold this return, and the lag.
PRICE_REACH = 31
NEWS_REACH = 1
# Rows before a recomputed one that its windows, returns and lags read.
CONTEXT_ROWS = 33

VALUES = ["open", "high", "low", "close", "volume"]
BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint, line_no int"
ARTICLE_SCHEMA = "response_id bigint, position int, symbol string, date date, text_key string"
SCORE_SCHEMA = "text_key string, score double"


class MasterStore:
    """The master table at ``path``, for stocks in ``listings`` and funds in ``funds``.

    Both dimension tables are complete from the start; begin a new folder when
    they change.
    """

    def __init__(self, spark: SparkSession, path: str, funds: DataFrame, listings: DataFrame, scorer=None):
        self.spark, self.path, self.scorer = prepare_session(spark), path.rstrip("/"), scorer
        self.funds, self.listings = funds, listings

    def versions(self) -> list[str]:
        return [f"{self.path}/{name}" for name in registry.folders(self.spark, self.path)
                if name.startswith("version-") and ".tmp-" not in name]

    def _added(self, name: str, schema: str) -> DataFrame:
        """Rows that all versions together added to a table."""
        paths = [f"{v}/{name}" for v in self.versions()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def master(self) -> DataFrame:
        """The master table after the last delivery."""
        versions = self.versions()
        return self.spark.read.schema(MASTER).parquet(f"{versions[-1]}/master") if versions else \
            self.spark.createDataFrame([], MASTER)

    def deliver(self, lines: DataFrame | None = None, responses: DataFrame | None = None) -> DataFrame:
        """Take in bar-file lines (of stocks and funds) and news responses; returns the master table.

        Rows that came before change nothing, in whatever order or portions
        deliveries arrive. A text is scored once, however often it is served.
        """
        before, made = latest(self._added("bars", BAR_SCHEMA)), []

        def saved(df: DataFrame, name: str) -> DataFrame:
            df, path = save_work(df, name)
            made.append(path)
            return df

        bars = saved(self._new_bars(lines, before), "new-bars") if lines is not None else \
            self.spark.createDataFrame([], f"{BAR_SCHEMA}, changed boolean")
        articles = saved(self._new_articles(responses), "new-articles") if responses is not None else \
            self.spark.createDataFrame([], f"{ARTICLE_SCHEMA}, text string")
        if self.versions() and bars.isEmpty() and articles.isEmpty():
            drop_work(self.spark, *made)
            return self.master()
        after = saved(latest(before.unionByName(bars.drop("changed"))), "bars")
        data = self._data(after)
        marked = saved(self._marked(data, self._data(before), bars, articles), "marked")

        def write(path: str) -> None:
            def put(df: DataFrame, name: str) -> DataFrame:
                df.write.parquet(f"{path}/{name}")
                return self.spark.read.schema(df.schema).parquet(f"{path}/{name}")

            put(bars.drop("changed"), "bars")
            put(articles.drop("text"), "articles")
            scores = put(self._new_scores(articles), "scores")
            rows = put(self._recomputed(data, marked, articles, scores), "recomputed")
            replaced = marked.where("affected").select("symbol", "date")
            whole = self.master().drop("symbol_id").join(replaced, ["symbol", "date"], "left_anti").unionByName(rows)
            put(with_symbol_ids(whole).select(*MASTER.fieldNames()), "master")

        number = int(self.versions()[-1].rsplit("-", 1)[1]) + 1 if self.versions() else 1
        registry.publish(self.spark, f"{self.path}/version-{number:06d}", write)
        drop_work(self.spark, *made)
        return self.master()

    def _data(self, bars: DataFrame) -> MarketData:
        data = MarketData.of_tables(self.spark, funds=self.funds, listings=self.listings)
        data.bars = bars.select(*BARS.fieldNames())
        data.fund_bars = data.bars.join(F.broadcast(data.fund_symbols), "symbol", "left_semi")
        # Benchmark rows are at most the funds' bars.
        data.fund_bar_lines = data.fund_bars
        return data

    def _new_bars(self, lines: DataFrame, before: DataFrame) -> DataFrame:
        """Bars from a later line than the saved one, and whether their values differ."""
        known = before.select("symbol", "date", F.col("line_no").alias("_line"), F.struct(*VALUES).alias("_values"))
        return bar_files.numbered_bars(lines).join(known, ["symbol", "date"], "left").where(
            "_line is null or line_no > _line").select(
            *[f.split()[0] for f in BAR_SCHEMA.split(", ")],
            (F.col("_line").isNull() | ~F.struct(*VALUES).eqNullSafe(F.col("_values"))).alias("changed"))

    def _new_articles(self, responses: DataFrame) -> DataFrame:
        """Articles of responses that no earlier delivery held, with their text and its key."""
        known = self._added("articles", ARTICLE_SCHEMA).select("response_id").distinct()
        fresh = responses.where(news.ok(F.col("status"))).join(known, "response_id", "left_anti")
        text = sentiment.model_text(F.col("headline"), F.col("summary"))
        return news.flatten_articles(news.distinct_responses(fresh)).select(
            "response_id", "position", "symbol", "date", F.sha2(text.cast("binary"), 256).alias("text_key"),
            text.alias("text"))

    def _new_scores(self, articles: DataFrame) -> DataFrame:
        """Scores of texts that were not scored before."""
        known = self._added("scores", SCORE_SCHEMA).select("text_key")
        texts = articles.select("text_key", "text").dropDuplicates(["text_key"]).join(known, "text_key", "left_anti")
        return sentiment.score_texts(texts, F.col("text"), self.scorer).select("text_key", "score")

    def _marked(self, data: MarketData, old: MarketData, bars: DataFrame, articles: DataFrame) -> DataFrame:
        """Stock bars to recompute (``affected``) and those that this reads (all returned)."""
        returns = data.benchmarks.join(
            old.benchmarks.select("fund_symbol", "date", F.col("ret").alias("_ret"), F.lit(True).alias("_known")),
            ["fund_symbol", "date"], "left").withColumn(
            "moved", F.col("_known").isNull() | ~F.col("ret").eqNullSafe(F.col("_ret")))
        market = returns.where("role = 'market'").select("date", F.col("moved").alias("market_moved"))
        sector = returns.where("role = 'sector'").select(
            F.col("fund_symbol").alias("sector_symbol"), "date", F.col("moved").alias("sector_moved"))
        day = ["symbol", "date"]
        rows = data.join_mapped(data.bars.select(*day)).join(market, "date", "left").join(
            sector, ["sector_symbol", "date"], "left").join(
            bars.where("changed").select(*day, F.lit(True).alias("restated")), day, "left").join(
            articles.select(*day, F.lit(True).alias("reported")).distinct(), day, "left")
        kept = F.col("market_moved").isNotNull() & F.col("sector_moved").isNotNull()
        price = F.coalesce("restated", F.lit(False)) | F.coalesce("market_moved", F.lit(False)) | F.coalesce(
            "sector_moved", F.lit(False))
        so_far = series.series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        from_here = series.series_window().rowsBetween(Window.currentRow, Window.unboundedFollowing)
        # Only rows with a market and a sector bar count for windows and lags.
        counted = rows.select(*day, kept.alias("kept"), price.alias("price"), "reported").withColumn(
            "n", F.sum(F.col("kept").cast("int")).over(so_far))
        since = lambda flag: F.col("n") - F.max(F.when(flag, F.col("n"))).over(so_far)
        affected = F.col("kept") & (F.coalesce(since(F.col("price")) <= PRICE_REACH, F.lit(False)) | F.coalesce(
            since(F.col("reported") & F.col("kept")) <= NEWS_REACH, F.lit(False)))
        return counted.withColumn("affected", affected).withColumn(
            "next", F.min(F.when(F.col("affected"), F.col("n"))).over(from_here)).where(
            F.col("next") - F.col("n") <= CONTEXT_ROWS).select(*day, "affected")

    def _recomputed(self, data: MarketData, marked: DataFrame, articles: DataFrame, scores: DataFrame) -> DataFrame:
        """Master rows, without ids, of the affected stock days."""
        day = ["symbol", "date"]
        data.returns = series.with_daily_returns(data.bars.join(marked.select(*day), day, "left_semi"))
        served = self._added("articles", ARTICLE_SCHEMA).unionByName(articles.drop("text")).join(
            marked.select(*day), day, "left_semi")
        daily = sentiment.daily_mean(served.join(self._added("scores", SCORE_SCHEMA).unionByName(scores), "text_key"))
        rows = master_rows(data.clean, daily, STUDY_START, STUDY_END)
        return rows.join(marked.where("affected").select(*day), day, "left_semi").select(*SAVED_FEATURES.fieldNames())


def latest(bars: DataFrame) -> DataFrame:
    """Of several bars for a symbol and date, the one from the highest line number."""
    return bars.groupBy("symbol", "date").agg(
        *[F.max_by(c, "line_no").alias(c) for c in VALUES], F.max("line_no").alias("line_no"))
