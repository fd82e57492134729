"""Connected components of a link table by alternating star contractions.

Every round points each node's neighbours at the smallest node nearby, first
those above the node, then those below it, so that long chains halve and end
as stars around their smallest node. All steps are grouped minima and joins on
a table of links; nothing is gathered per node or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import drop_work, save_work


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a``, ``b``) by component.

    Returns ``node`` and ``component``, the smallest node it is connected
    with, for every node that is not itself the smallest. Links to itself,
    repeated and null links don't matter.
    """
    start = links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                         F.least("a", "b").alias("low")).distinct()
    stars, path = save_work(start, "links")
    seen = _digest(stars)
    while True:
        after, new_path = save_work(_small_star(_large_star(stars)), "links")
        now = _digest(after)
        drop_work(links.sparkSession, path)
        stars, path = after, new_path
        if now == seen:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = now


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**31)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the smallest of its neighbourhood."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").where("low != least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(least.select("high", F.col("least").alias("low"))).distinct()
