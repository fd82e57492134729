"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import save_work

#: Rows of a group that are put in order together, and runs at most.
RUN_ROWS, MOST_RUNS = 1000, 4096


def running_total(df: DataFrame, group: str, amount: Column, order: list[str], rows: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come before in the group.

    Rows are in an order that the hash of the ``order`` columns shuffles and
    fixes, the same in every run. Each group is dealt out to runs by that
    hash; totals of runs are added up first and then within each run. ``rows``
    is about how many rows ``df`` has. A null group is a group of its own.
    """
    runs = max(1, min(MOST_RUNS, rows // RUN_ROWS))
    df = df.withColumn("_draw", F.xxhash64(*order)).withColumn("_run", F.pmod("_draw", F.lit(runs)))
    before = Window.partitionBy("_group").orderBy("_of_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(F.col(group).alias("_group"), F.col("_run").alias("_of_run")).agg(
        F.sum(amount).alias("_total")).select(
        "_group", "_of_run", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_run").orderBy("_draw", *order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_run") == F.col("_of_run")))
    return joined.withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop(
        "_draw", "_run", "_group", "_of_run", "_offset")


def place_in_order(df: DataFrame, group: list[str], order: list[str], name: str) -> tuple[DataFrame, str]:
    """Save ``df`` with ``name``: the 0-based place of each row in its group, nulls first.

    Rows are sorted over all tasks by range, so a group may span many of them;
    only the number of rows that each task has of each group is added up.
    Returns the saved table and its folder.
    """
    keys = [F.col(c).asc_nulls_first() for c in group + order]
    tasks, path = save_work(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({
        "_task": F.spark_partition_id(), "_line": F.monotonically_increasing_id()}), "sorted")
    starts = tasks.groupBy(*[F.col(c).alias(f"_{c}") for c in group], F.col("_task").alias("_at")).agg(
        F.min("_line").alias("_from"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*[f"_{c}" for c in group]).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    shifts = starts.withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_from"))
    same = F.col("_task") == F.col("_at")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return tasks.join(shifts, same).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_line") + F.col("_shift")).alias(name)), path
