"""Restart-safe upsert tables for streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the
current value of every key it changed. ``write_batch`` stores those rows in
the batch's own folder (``batch_id=N``), overwriting it, so replaying a batch
after a restart rewrites the same folder instead of adding rows. The current
table is, per key, the row of the highest batch id (``current``). Nothing is
read-modify-written in place, so a stop at any moment leaves a consistent
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(table_path: str):
    """A ``foreachBatch`` function storing each batch's rows under its id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))

    return write_batch


def current(spark: SparkSession, table_path: str, schema: T.StructType,
            keys: Sequence[str]) -> DataFrame:
    """Latest row per key over all stored batches."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    stored = (spark.read.schema(with_batch)
              .option("basePath", table_path).parquet(f"{table_path}/batch_id=*"))
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    cols = [f.name for f in schema.fields if f.name != "batch_id"]
    return (stored.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).select(*cols))


def run_until_caught_up(query_builder, checkpoint: str, trigger_once: bool = True):
    """Start a streaming query, process what is available, and wait for it."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query
