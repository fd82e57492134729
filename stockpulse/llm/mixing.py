"""Mixing sources to target weights along a low-discrepancy schedule.

Each source is a stream of its documents in shuffled order, cut into blocks of
equal word count and repeated as its target asks. Slot ``i`` of the schedule is
the point ``i * g mod n``, a rotation by about the golden ratio that meets
every one of the ``n`` slots' points once. The points are laid over the
sources' cumulative shares: the source under a point fills the slot, with the
block of the point's rank within the source. So any stretch of the schedule,
short or long, holds the sources in nearly their target proportions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.positions import running_total
from stockpulse.session import drop_work, save_work

BLOCK_WORDS = 4096
#: Bins over which slots find their source.
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def mix_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """Word targets of the sources of ``sized`` (columns ``source``, ``size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size: what is above goes to the others by weight. Returns ``source``,
    ``source_size`` and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)).withColumn(
        "cap", F.col("source_size") * most)
    # Filled from the source that reaches its cap first, the level rises up to
    # the last capped source and sinks after it, so the highest one is right.
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - capped) / open_weight
    return sources.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **settings) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all ``docs``; returns the documents and the schedule.

    Documents, a row per row of ``docs``: ``doc_id``, ``source``, ``size`` in
    words (runs other than white space; null: 0), ``source_size``, ``target``
    and ``taken``, the words of it in the mix, repeats counted. Schedule, a row
    for each piece of a document: ``slot``, ``doc_id``, ``source``,
    ``first_word`` and ``words``; a slot's pieces together are one block, the
    last of a source a shorter one.

    Reruns agree. Empty documents are never taken; repeated rows are documents
    of their own; other columns are ignored. ``settings`` go to ``mix_targets``.
    """
    spark = docs.sparkSession
    sized, at_sized = save_work(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sized")
    # How many blocks a source fills, and where its share of the schedule begins.
    targets, at_targets = save_work(
        mix_targets(sized, **settings).withColumn("blocks", F.ceil(F.floor("target") / BLOCK_WORDS)).withColumn(
            "begins", F.sum("blocks").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("blocks")), "targets")
    placed, at_placed = save_work(
        running_total(sized, "source", F.col("size"), ["doc_id", "size"], sized.count(), "start").alias("d").join(
            targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
            "d.*", "source_size", "target", "begins"), "streams")
    slots = targets.agg(F.sum("blocks")).first()[0] or 0
    schedule, _ = save_work(
        _slots(targets, slots).join(_pieces(placed), ["begins", "block"]).select(
            "slot", "doc_id", "source", "start", "first_word", "words"), "schedule")
    taken = schedule.groupBy("source", "start").agg(F.sum("words").alias("taken"))
    result, _ = save_work(
        placed.alias("d").join(taken.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (
            F.col("d.start") == F.col("t.start")) & (F.col("d.size") > 0), "left").select(
            "doc_id", "d.source", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken")), "mix")
    drop_work(spark, at_sized, at_targets, at_placed)
    return result, schedule.drop("start")


def golden_step(slots: int) -> int:
    """Step of about the golden ratio of ``slots`` that meets every slot's point once."""
    step = max(1, round(slots * (5 ** 0.5 - 1) / 2))
    while math.gcd(step, slots) > 1:
        step += 1
    return step


def point_of(slot: str, step: int, slots: int) -> Column:
    """``slot * step mod slots``, in decimals: the product passes a long from about four billion slots on."""
    whole = lambda c: c.cast("decimal(18,0)")
    return (whole(F.col(slot)) * whole(F.lit(step)) % whole(F.lit(slots))).cast("long")


def _slots(targets: DataFrame, slots: int) -> DataFrame:
    """The source (by where its share begins) and block of every slot."""
    step = golden_step(slots)
    width = max(1, -(-slots // BINS))
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("slot"), point_of("id", step, max(slots, 1)).alias("point")).withColumn(
        "bin", F.floor(F.col("point") / width))
    shares = targets.where("blocks > 0").select("begins", "blocks", F.explode(F.sequence(
        F.floor(F.col("begins") / width), F.floor((F.col("begins") + F.col("blocks") - 1) / width))).alias("bin"))
    return points.join(shares, "bin").where("point >= begins and point < begins + blocks").select(
        "slot", "begins", (F.col("point") - F.col("begins")).alias("block"))


def _pieces(placed: DataFrame) -> DataFrame:
    """Cut every round of each source's stream into blocks, up to its target."""
    rounds = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1, F.lit(0)))
    streams = placed.where("size > 0").withColumn("round", F.explode(rounds)).withColumn(
        "from", F.col("start") + F.col("round") * F.col("source_size")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), F.floor("target"))).where("to > from")
    block = lambda at: F.floor(at / BLOCK_WORDS)
    lo = F.greatest("from", F.col("block") * BLOCK_WORDS)
    return streams.withColumn("block", F.explode(F.sequence(block(F.col("from")), block(F.col("to") - 1)))).select(
        "begins", "block", "doc_id", "source", "start", (lo - F.col("from")).alias("first_word"),
        (F.least("to", (F.col("block") + 1) * BLOCK_WORDS) - lo).alias("words"))
