"""Shared lazy building blocks of the jobs over one folder of tables.

``MarketData`` reads each input table once per job and exposes the derived
DataFrames (bars, returns, benchmark series, clean rows, articles, scores,
master rows, ...) as lazily built properties, so a job that needs several of
them composes one Spark plan instead of re-reading and re-deriving inputs.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import joins, series
from stockpulse.session import prepare_session, save_work
from stockpulse.sources import bar_files, news
from stockpulse.sources.tables import read_table

# Study period of the news and model stages.
STUDY_START = date(2025, 4, 1)
STUDY_END = date(2026, 3, 31)

CLEAN_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "ret",
                 "market_ret", "excess_ret", "corr_30", "beta_30", "sector_ret",
                 "excess_ret_sector", "corr_30_sector", "beta_30_sector"]


class MarketData:
    """Lazy tables and stages for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, tz: str = "UTC",
                 scorer=None):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir
        self.tz = tz
        self.scorer = scorer

    @classmethod
    def of_tables(cls, spark: SparkSession, scorer=None, **tables: DataFrame) -> MarketData:
        """The same stages over tables given as DataFrames, by their names."""
        data = cls(spark, "", scorer=scorer)
        for name, table in tables.items():
            setattr(data, name, table)
        return data

    def of_symbols(self, symbols: DataFrame) -> MarketData:
        """The same tables with only these stocks' bar lines and news (benchmarks stay whole)."""
        part = MarketData(self.spark, self.data_dir, self.tz, self.scorer)
        part.all_lines = self.all_lines.join(
            symbols.select(F.col("symbol").alias("_symbol")),
            bar_files.symbol_of_file(F.col("file_name")) == F.col("_symbol"), "left_semi")
        part.news_responses = self.news_responses.join(symbols, "symbol", "left_semi")
        return part

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def rows_of(self, name: str) -> int:
        """Row count of an input table (of a saved one from its metadata), cached per job."""
        counts = self.__dict__.setdefault("_row_counts", {})
        if name not in counts:
            counts[name] = getattr(self, name).count()
        return counts[name]

    # -- raw inputs ---------------------------------------------------------
    @cached_property
    def funds(self) -> DataFrame:
        return self.table("funds")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def bar_lines(self) -> DataFrame:
        return self.table("bar_lines")

    @cached_property
    def fund_bar_lines(self) -> DataFrame:
        return self.table("fund_bar_lines")

    @cached_property
    def all_lines(self) -> DataFrame:
        return self.bar_lines.unionByName(self.fund_bar_lines)

    @cached_property
    def trades(self) -> DataFrame:
        return self.table("trades")

    @cached_property
    def news_responses(self) -> DataFrame:
        return self.table("news_responses")

    @cached_property
    def fund_symbols(self) -> DataFrame:
        return self.funds.select(F.col("fund_symbol").alias("symbol"))

    def classify_once(self) -> None:
        """Classify and save all bar lines now, so that every later stage reads the result."""
        lines, _ = save_work(bar_files.classify_lines(self.all_lines).where("kind != 'header'"), "lines")
        self.rejects, self.bars = bar_files.rejects_of(lines), bar_files.bars_of(lines).drop("line_no")
        self.fund_bars = self.bars.where(F.col("symbol").isin(self._fund_list))

    @cached_property
    def rejects(self) -> DataFrame:
        """Lines that are neither headers nor valid data, with the reason."""
        return bar_files.bar_line_rejects(self.all_lines)

    # -- bars and returns ----------------------------------------------------
    @cached_property
    def bars(self) -> DataFrame:
        """Typed bars of stocks and funds together."""
        return bar_files.parse_bar_lines(self.all_lines)

    @cached_property
    def returns(self) -> DataFrame:
        """Bars plus daily return, stocks and funds alike."""
        return series.with_daily_returns(self.bars)

    @cached_property
    def stock_bars(self) -> DataFrame:
        """Bars of symbols that are not funds."""
        lines = self.all_lines.where(
            ~bar_files.symbol_of_file(F.col("file_name")).isin(self._fund_list))
        return bar_files.parse_bar_lines(lines)

    @cached_property
    def stock_returns(self) -> DataFrame:
        return series.with_daily_returns(self.stock_bars)

    @cached_property
    def _fund_list(self) -> list[str]:
        # The fund list is a fixed dimension of a dozen rows.
        return [r[0] for r in self.funds.select("fund_symbol").distinct().collect()]

    @cached_property
    def fund_bars(self) -> DataFrame:
        lines = self.fund_bar_lines.where(
            bar_files.symbol_of_file(F.col("file_name")).isin(self._fund_list))
        return bar_files.parse_bar_lines(lines)

    @cached_property
    def benchmarks(self) -> DataFrame:
        """``(fund_symbol, role, date, ret)`` of every fund bar."""
        returns = series.with_daily_returns(self.fund_bars)
        roles = self.funds.select(F.col("fund_symbol").alias("symbol"), "role")
        joins.check_funds(self.funds)
        roles = joins.checked_broadcast(roles, bound=self.rows_of("funds"))
        return (returns.join(roles, "symbol")
                .select(F.col("symbol").alias("fund_symbol"), "role", "date", "ret"))

    @cached_property
    def market(self) -> DataFrame:
        return joins.market_fund_returns(self.benchmarks)

    @cached_property
    def sectors(self) -> DataFrame:
        return joins.sector_fund_returns(self.benchmarks)

    @cached_property
    def lookup(self) -> DataFrame:
        return joins.sector_lookup(self.listings, self.funds, self.rows_of("funds"))

    def join_market(self, stock: DataFrame) -> DataFrame:
        """Benchmark rows are at most the fund files' lines."""
        return joins.join_market(stock, self.market, bound=self.rows_of("fund_bar_lines"))

    def join_sector(self, stock: DataFrame, how: str = "inner") -> DataFrame:
        return joins.join_sector(stock, self.sectors, how,
                                 bound=self.rows_of("fund_bar_lines"))

    def join_mapped(self, stock: DataFrame, how: str = "inner") -> DataFrame:
        """Attach ``sector_symbol``; the map has at most one row per listing."""
        mapped = self.lookup.select("symbol", "sector_symbol", "mapped")
        if how == "inner":
            mapped = mapped.where(F.col("mapped"))
        return stock.join(joins.checked_broadcast(mapped.drop("mapped"),
                                                  bound=self.rows_of("listings")),
                          "symbol", how)

    # -- market and sector statistics ----------------------------------------
    def with_market_stats(self, stock_returns: DataFrame, n: int = 30) -> DataFrame:
        """Stock rows having a market bar, with excess return, corr and beta."""
        joined = self.join_market(stock_returns).withColumn("excess_ret", F.col("ret") - F.col("market_ret"))
        return series.with_rolling_stats(
            joined, "ret", "market_ret", {"cov": "cov_30", "var": "var_30", "corr": "corr_30", "beta": "beta_30"}, n)

    @cached_property
    def market_stats(self) -> DataFrame:
        return self.with_market_stats(self.stock_returns)

    def clean_rows(self, symbols=None, n: int = 30) -> DataFrame:
        """The clean table: returns, market and sector statistics per stock row.

        Stocks are listed symbols mapped to a sector fund. Market statistics
        are computed over the rows having a market bar, before the sector
        join removes any; sector statistics over the rows kept after it.
        """
        stocks = self.returns
        if symbols is not None:
            joins.require_mapped(self.lookup, symbols)
            stocks = stocks.where(F.col("symbol").isin(list(symbols)))
        stocks = self.join_mapped(stocks)
        with_market = self.with_market_stats(stocks, n)
        with_sector = self.join_sector(with_market).withColumn("excess_ret_sector", F.col("ret") - F.col("sector_ret"))
        return series.with_rolling_stats(with_sector, "ret", "sector_ret", {
            "corr": "corr_30_sector", "beta": "beta_30_sector"}, n).select(*CLEAN_COLUMNS)

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_rows()

    # -- news ----------------------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        """One row per response id (saved copies collapse)."""
        return news.distinct_responses(self.news_responses)

    @cached_property
    def articles(self) -> DataFrame:
        # Copies of a response are alike, so failed ones go before the shuffle.
        served = news.distinct_responses(self.news_responses.where(news.ok(F.col("status"))))
        return news.flatten_articles(served, self.tz)

    @cached_property
    def scores(self) -> DataFrame:
        from stockpulse.operators import sentiment
        return sentiment.score_articles(self.articles, self.scorer)

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        from stockpulse.operators import sentiment
        return sentiment.daily_mean(self.scores)

    @cached_property
    def master_no_id(self) -> DataFrame:
        from stockpulse.plans.features import master_rows
        return master_rows(self.clean, self.daily_sentiment, STUDY_START, STUDY_END)

    @cached_property
    def master(self) -> DataFrame:
        """Master rows with symbol ids; the rows are saved once, as the ids derive from them."""
        from stockpulse.operators.ordering import with_symbol_ids
        rows, _ = save_work(self.master_no_id, "master-rows")
        return with_symbol_ids(rows)
