"""The whole study in one run: all stage tables, models and reports in one folder.

Every result is saved under a fingerprint of the input tables it derives from,
in one step once it is complete. A run therefore computes only what is missing:
all of it in a new folder, the unfinished rest after a stop, and what depends on
an input that has changed. Results of earlier inputs stay beside the new ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import registry
from stockpulse.operators import metrics, search
from stockpulse.plans import market, reports
from stockpulse.plans.context import CLEAN_COLUMNS, STUDY_END, STUDY_START, MarketData
from stockpulse.plans.features import processed_rows
from stockpulse.plans.models import MODEL_INPUTS, ModelRun
from stockpulse.schemas import ARTICLES, CLEAN, MASTER, PROCESSED
from stockpulse.session import work_path
from stockpulse.sources import sinks

BAR_INPUTS = ("bar_lines", "fund_bar_lines", "funds", "listings")
NEWS_INPUTS = ("news_responses",)


class Study:
    """Results of one data folder, saved in ``output``."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str, grid: dict = search.GRID):
        self.spark, self.data_dir, self.output, self.grid = spark, data_dir, output.rstrip("/"), grid
        self.computed: list[str] = []

    def _saved(self, name: str, inputs: tuple[str, ...], write: Callable[[str], None], *settings) -> str:
        """Folder of a result; ``write(folder)`` makes it if these inputs have none yet."""
        def make(path: str) -> None:
            write(path)
            self.computed.append(name)

        tag = registry.fingerprint(self.spark, self.data_dir, inputs, *settings)
        return registry.publish(self.spark, f"{self.output}/{name}/{tag}", make)

    def tables(self) -> dict[str, DataFrame]:
        """The five feature and chart tables, computed where they are missing."""
        spark, data = self.spark, MarketData(self.spark, self.data_dir)
        path = self._saved("clean_market_features", BAR_INPUTS, lambda to: market.build_clean_table(
            spark, self.data_dir, f"{to}/clean", f"{to}/rejects"))
        data.clean = sinks.read_by_symbol(spark, f"{path}/clean", CLEAN).select(*CLEAN_COLUMNS)
        charts = self._saved("chart_series", BAR_INPUTS, lambda to: reports.chart_rows(data.clean).write.parquet(to))
        path = self._saved("ingest_news", NEWS_INPUTS, lambda to: sinks.write_by_symbol(
            data.articles, to, order="response_id"))
        data.articles = sinks.read_by_symbol(spark, path, ARTICLES)
        labels = self._saved("sentiment_labels", MODEL_INPUTS, lambda to: sinks.write_by_symbol(processed_rows(
            data.clean, data.articles, data.daily_sentiment, STUDY_START, STUDY_END), to))
        master = self._saved("master_dataset", MODEL_INPUTS, lambda to: data.master.select(
            *MASTER.fieldNames()).write.parquet(to))
        return {"clean_market_features": data.clean, "chart_series": spark.read.parquet(charts),
                "ingest_news": data.articles, "sentiment_labels": sinks.read_by_symbol(spark, labels, PROCESSED),
                "master_dataset": spark.read.schema(MASTER).parquet(master)}

    def predictions(self, master: DataFrame) -> dict[str, DataFrame]:
        """Test predictions of both models; also saves the models, their reports and what drives them."""
        run = ModelRun(self.spark, self.data_dir, grid=self.grid)
        run.data.master = master
        read = self.spark.read
        save = lambda name, rows: read.parquet(self._saved(
            name, MODEL_INPUTS, lambda to: rows().write.parquet(to), self.grid))
        found = {}
        for which in ("baseline", "tuned"):
            save(f"{which}_model", lambda: run.nodes(which))
            predicted = save(f"{which}_predictions", lambda: run.predictions(which))
            save(f"{which}_report", lambda: metrics.classification_report(predicted, with_accuracy=True))
            save(f"{which}_importance", lambda: run.importance(which))
            found[f"{which}_predictions"] = predicted
        save("tuned_contributions", lambda: run.attributions("tuned"))
        return found

    def run(self) -> DataFrame:
        """Save everything; one row per table with its rows, symbols and dates."""
        tables = self.tables()
        tables |= self.predictions(tables["master_dataset"])
        return reduce(DataFrame.unionByName, [table.agg(
            F.count("*").alias("rows"), F.count_distinct("symbol").alias("symbols"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date")).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()])


def run_all_stages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole study into ``output``, by default a new folder, and summarise its tables."""
    return Study(spark, data_dir, output or work_path(spark, "study")).run()
