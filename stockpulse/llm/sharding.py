"""Shards in Hilbert-curve order of several metadata dimensions.

Source, language and size are quantised to a grid, on which their values lie
in order, each as wide as its share of the rows. The Hilbert curve visits
all its cells so that neighbours on the curve are neighbours on the grid;
shards are equal runs along it. Each shard then covers a narrow part of every
dimension at once, and a reader that filters on any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.positions import running_total
from stockpulse.operators.ordering import key_offsets
from stockpulse.session import save_work

BITS, DIMENSIONS = 4, 3


def curve_place(cell: int) -> int:
    """Place on the Hilbert curve of a grid cell (dimensions packed ``BITS`` each)."""
    n, full = DIMENSIONS, 2 ** DIMENSIONS - 1
    gray = lambda w: w ^ (w >> 1)
    turn = lambda x, by: (x << by % n | x >> (n - by % n)) & full
    place = entry = axis = 0
    for level in reversed(range(BITS)):
        part = sum((cell >> BITS * d + level & 1) << d for d in range(n))
        rank = next(w for w in range(full + 1) if gray(w) == turn(part ^ entry, -axis - 1))
        # In each part the curve enters at one corner and leaves along one axis.
        odd = rank if rank & 1 else max(rank - 1, 0)
        entry ^= turn(gray(max(rank - 1, 0) // 2 * 2), axis + 1)
        axis = (axis + 1 + (next(i for i in range(n + 1) if not odd >> i & 1) if rank else 0)) % n
        place = place << n | rank
    return place


def hilbert_curve(spark: SparkSession) -> DataFrame:
    """Every cell of the grid with its place on the curve; a fixed small table."""
    return spark.createDataFrame([(cell, curve_place(cell)) for cell in range(2 ** (BITS * DIMENSIONS))],
                                 "cell int, curve int")


def _level(docs: DataFrame, column: Column, rows: int) -> Column:
    """Level of a column's value on the grid, from 0; null counts as empty."""
    value = F.coalesce(column.cast("string"), F.lit(""))
    counts = docs.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    middle = (F.col("offset") + F.col("n") / 2) / max(rows, 1)
    # One row for each level, whatever the number of values.
    begins = key_offsets(counts, "value", "n").groupBy(
        F.floor(middle * 2 ** BITS).cast("int").alias("level")).agg(F.min("value").alias("least")).collect()
    return F.greatest(F.lit(0), F.lit(0), *[F.when(value >= begin.least, begin.level) for begin in begins])


def shard(docs: DataFrame, shards: int = 8, name: str = "placement", id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Add a struct column ``name`` with each row's place in ``shards`` equal shards.

    Fields: ``shard`` from 0, ``slot`` within it from 0 without gaps, and
    ``curve``, the place on the curve. Shards differ by one row at most. A null
    source, language or text is a value like any other; repeated rows have
    slots of their own. All rows and other columns stay; reruns agree.
    """
    docs = docs.drop(name)
    rows = docs.count()
    # Four classes for each doubling of the size, as text that sorts like numbers.
    size = F.lpad(F.floor(4 * F.log2(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)).cast("string"), 3, "0")
    source, lang, size = (_level(docs, column, rows) for column in (F.col(source_col), F.col(lang_col), size))
    cell = source + lang * 2 ** BITS + size * 4 ** BITS
    celled = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), cell.cast("int").alias("cell"))
    # The grid has a fixed number of cells, so this table is small.
    along = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    begins, _ = save_work(
        celled.groupBy("cell").count().join(F.broadcast(hilbert_curve(docs.sparkSession)), "cell").select(
            "cell", "curve", F.coalesce(F.sum("count").over(along), F.lit(0)).alias("begins")), "cells")
    placed = running_total(celled, "cell", F.lit(1), ["id"], rows, "place").join(F.broadcast(begins), "cell")
    # Shard s begins at the first position p with p * shards >= s * rows.
    number = f"((begins + place) * {shards} div {max(rows, 1)})"
    first = F.expr(f"({number} * {rows} + {shards} - 1) div {shards}")
    return placed.select("row.*", F.struct(
        F.expr(number).cast("int").alias("shard"), (F.col("begins") + F.col("place") - first).cast("long").alias("slot"),
        "curve").alias(name))


def write_shards(placed: DataFrame, path: str, name: str = "placement") -> None:
    """Write a folder of files for each shard, in slot order, partitioned by ``shard``."""
    placed.withColumn("shard", F.col(f"{name}.shard")).repartitionByRange("shard", f"{name}.slot").sortWithinPartitions(
        "shard", f"{name}.slot").write.partitionBy("shard").parquet(path)
