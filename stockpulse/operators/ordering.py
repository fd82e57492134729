"""Global order without funnelling a table through one task.

Symbol ids (0-based rank of a symbol in binary string order) and global row
positions (symbol, then date) need a running count across all symbols. A
window without ``partitionBy`` would move every row into a single task.
Instead the running count is built in two levels over per-symbol counts:

1. symbols are bucketed by their first ``PREFIX_CHARS`` characters (string
   order is consistent with prefix order), and the small table of bucket
   totals gets its offsets from a window over buckets;
2. inside a bucket, a window partitioned by bucket adds the counts of the
   symbols before each one.

Rows then get ``offset(symbol) + row_number within the symbol - 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 2


def key_offsets(counts: DataFrame, key: str = "symbol", count_col: str = "n",
                prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Add ``offset``: the sum of ``count_col`` over all keys sorting before ``key``.

    ``prefix_chars`` sets the bucket: the leading characters that spread the
    keys (2 for ticker symbols, 7 - year and month - for ISO dates).
    """
    before = Window.unboundedPreceding
    bucketed = counts.withColumn("_bucket", F.substring(F.col(key), 1, prefix_chars))
    totals = bucketed.groupBy("_bucket").agg(F.sum(count_col).alias("_total"))
    totals = totals.select("_bucket", F.coalesce(
        F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(before, -1)),
        F.lit(0)).alias("_bucket_offset"))
    within = bucketed.withColumn("_inner_offset", F.coalesce(
        F.sum(count_col).over(
            Window.partitionBy("_bucket").orderBy(key).rowsBetween(before, -1)),
        F.lit(0)))
    return (within.join(F.broadcast(totals), "_bucket")
            .withColumn("offset", (F.col("_bucket_offset") + F.col("_inner_offset"))
                        .cast("bigint"))
            .drop("_bucket", "_bucket_offset", "_inner_offset"))


def symbol_ids(df: DataFrame, key: str = "symbol", out: str = "symbol_id") -> DataFrame:
    """``(key, out)``: 0-based rank of each distinct key in ascending order."""
    keys = df.select(key).distinct().withColumn("_one", F.lit(1))
    return key_offsets(keys, key, "_one").select(key, F.col("offset").cast("int").alias(out))


def with_symbol_ids(df: DataFrame, key: str = "symbol", out: str = "symbol_id") -> DataFrame:
    """Add the key's 0-based rank.

    The id table is one row per key; adaptive execution broadcasts it once
    its shuffle shows it is small, and keeps a shuffled join otherwise.
    """
    return df.join(symbol_ids(df, key, out), key)


def with_positions(df: DataFrame, key: str = "symbol", order: str | list[str] = "date",
                   out: str = "position", prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Add the 0-based index of each row in ``(key, order)`` order."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = key_offsets(counts, key, "_n", prefix_chars).select(key, "offset")
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return (df.join(offsets, key)
            .withColumn(out, F.col("offset") + rank - F.lit(1))
            .drop("offset"))
