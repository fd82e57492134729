"""From raw documents to shards for training, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of input tables (for labels and benchmark items), and returns the
documents it keeps, with their columns. ``run`` writes every stage's result to
the shared work folder and hands it to the next, so a lost executor or a
failed stage never costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import decontamination, mixing, near_duplicates, quality, sharding
from stockpulse.llm.queries import trusted_documents
from stockpulse.llm.tables import free_name, read_table, small_side
from stockpulse.session import drop_work, save_work


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language."""
    verdict = free_name(docs, "verdict")
    trusted = trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return quality.judge(docs, trusted, verdict).where(F.col(f"{verdict}.keep")).select(*_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    dropped, _ = save_work(groups.where("not kept").select("doc_id").distinct(), "dropped")
    repeated, _ = save_work(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where(
        "count > 1").select("doc_id"), "repeated")
    kept = docs.join(small_side(dropped), "doc_id", "left_anti").select(*_columns(docs))
    if repeated.isEmpty():
        return kept
    once = kept.join(small_side(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(small_side(repeated), "doc_id", "left_anti").unionByName(once).select(*_columns(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    passages = free_name(docs, "passages")
    return decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"), passages).where(
        F.size(f"{passages}.spans") == 0).select(*_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their targets.

    A document stands as often as the mix takes it, to the nearest whole number.
    """
    mixed, _ = mixing.mix(docs)
    times, copies = free_name(docs, "times"), free_name(docs, "copies")
    taken, _ = save_work(
        mixed.where("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(
            F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias(times)).where(F.col(times) > 0), "taken")
    return docs.join(small_side(taken), F.col("doc_id").eqNullSafe(F.col("taken_id"))).withColumn(
        copies, F.explode(F.array_repeat(F.lit(1), F.col(times)))).select(*_columns(docs))


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and slot along the Hilbert curve.

    Shards gather like documents, so the mix holds for all of them together:
    training should read them side by side, not one after the other.
    """
    place, shard, slot = (free_name(docs, c) for c in ("placement", "shard", "slot"))
    return sharding.shard(docs, name=place).select(
        *_columns(docs), F.col(f"{place}.shard").alias(shard), F.col(f"{place}.slot").alias(slot))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        docs, path = save_work(stage(spark, docs, data_dir), name.replace(" ", "-"))
        if before:
            drop_work(spark, before)
        before = path
    return docs
