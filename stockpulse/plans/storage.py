"""Storage jobs: per-symbol export, CSV round trip, incremental master refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import registry
from stockpulse.operators.ordering import with_symbol_ids
from stockpulse.plans.context import CLEAN_COLUMNS, STUDY_END, STUDY_START, MarketData
from stockpulse.plans.features import master_rows
from stockpulse.schemas import ARTICLES, CLEAN, MASTER, SAVED_FEATURES
from stockpulse.session import drop_work, save_work, work_path
from stockpulse.sources import bar_files, sinks


def export_clean_by_symbol(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the clean table as one folder per symbol (replacing those symbols)."""
    clean = MarketData(spark, data_dir).clean
    sinks.write_by_symbol(clean, path, mode="replace")
    return sinks.read_by_symbol(spark, path, CLEAN).select(*CLEAN_COLUMNS)


def export_series_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written per symbol (twice, to show it is idempotent), read back."""
    path = work_path(spark, "export")
    export_clean_by_symbol(spark, data_dir, path)
    return export_clean_by_symbol(spark, data_dir, path)


def news_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table saved as CSV with a header and read back with its schema."""
    path = work_path(spark, "articles-csv")
    sinks.write_csv(MarketData(spark, data_dir).articles, path)
    return sinks.read_csv(spark, path, ARTICLES)


def _unfinished_symbols(spark: SparkSession, data: MarketData, features_dir: str, finished_dir: str) -> DataFrame:
    """Mapped stocks with bar lines but no saved rows, with a digest of the lines they depend on.

    Stocks that gave no rows are left out as long as their lines and those of the funds are the same.
    """
    line = F.xxhash64(*data.all_lines.columns).cast("decimal(38,0)")
    lines = data.all_lines.groupBy(bar_files.symbol_of_file(F.col("file_name")).alias("symbol")).agg(F.sum(line).alias("own"))
    funds = data.fund_bar_lines.agg(F.sum(line)).first()[0]
    todo = data.lookup.where("mapped").select("symbol").join(lines, "symbol").select(
        "symbol", F.xxhash64("own", F.lit(funds)).alias("lines"))
    if registry.exists(spark, features_dir):
        saved = sinks.read_by_symbol(spark, features_dir, SAVED_FEATURES).select("symbol").distinct()
        todo = todo.join(saved, "symbol", "left_anti")
    if registry.exists(spark, finished_dir):
        todo = todo.join(spark.read.schema("symbol string, lines bigint").parquet(finished_dir), ["symbol", "lines"], "left_anti")
    return todo


def refresh_master(spark: SparkSession, data_dir: str, features_dir: str,
                   master_path: str, batches: int = 4, scorer=None) -> DataFrame:
    """Rebuild the master table, computing only symbols that are not finished.

    ``features_dir`` holds per-symbol feature rows of earlier runs (one
    folder per symbol). A symbol with saved rows keeps exactly those rows:
    existence is the only test. Symbols that were computed but have no rows in
    the study period are listed in ``<features_dir>-finished`` and computed again
    once their lines have changed. The other stocks with bar lines are computed in ``batches`` groups, each saved as soon as it is done, so a
    stopped run resumes where it stopped. Only their own bar lines and news
    are parsed and scored. ``symbol_id`` is then recomputed over all symbols
    and the master table at ``master_path`` is rewritten.
    """
    data = MarketData(spark, data_dir, scorer=scorer)
    finished_dir = f"{features_dir.rstrip('/')}-finished"
    todo, at_todo = save_work(
        _unfinished_symbols(spark, data, features_dir, finished_dir)
        .withColumn("batch", F.pmod(F.hash("symbol"), F.lit(batches))), "refresh-symbols")
    for (batch,) in todo.select("batch").distinct().orderBy("batch").collect():
        members = todo.where(F.col("batch") == batch).select("symbol", "lines")
        part = data.of_symbols(members.select("symbol"))
        rows = master_rows(part.clean, part.daily_sentiment, STUDY_START, STUDY_END)
        sinks.write_by_symbol(rows.select(*SAVED_FEATURES.fieldNames()), features_dir,
                              mode="replace")
        members.write.mode("append").parquet(finished_dir)
    drop_work(spark, at_todo)
    everything = sinks.read_by_symbol(spark, features_dir, SAVED_FEATURES)
    master = with_symbol_ids(everything).select(*MASTER.fieldNames())
    master.write.mode("overwrite").parquet(master_path)
    return spark.read.schema(MASTER).parquet(master_path)


def refresh_master_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master table refreshed from an empty saved-features folder, then again.

    The second refresh finds every symbol saved and computes nothing.
    """
    base = work_path(spark, "refresh")
    refresh_master(spark, data_dir, f"{base}/features", f"{base}/master-1")
    return refresh_master(spark, data_dir, f"{base}/features", f"{base}/master-2")
