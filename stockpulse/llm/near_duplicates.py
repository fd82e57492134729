"""Near-duplicate documents by bottom-k sketches and exact confirmation.

A document's set holds its distinct word shingles, hashed by one function; its
sketch is the ``SKETCH`` smallest of them. Documents with equal sets form one
class, so copies cost nothing further on.

1. Retained values are counted over all classes. Two linked sets miss few of
   each other's retained values, so each class only enters the inverted lists
   of its rarest ones - as many as a partner could miss, plus one. A class
   whose rare values are all its own enters no list.
2. Short lists give pairs; the sketch of the union estimates their similarity
   and drops clear misses.
3. A long list (many near copies of one text) gives no pairs of its own. Its
   most ordinary member, the hub, is compared with every member. Members that
   don't match the hub are compared with others only if what each shares with
   the hub, and with anyone beyond it, could still reach the threshold.
4. Remaining pairs are confirmed on their full sets and joined to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.tables import small_side
from stockpulse.llm.text import SPACE_WORDS, chunks, hash_words, shingle_sets
from stockpulse.session import drop_work, save_work

#: Values in a sketch, and standard deviations a sketch may be off by chance.
SKETCH, SPREAD = 64, 5
#: Members up to which a list gives all its pairs.
SHORT_LIST = 32
#: Parts, by value, into which shingles shared with a hub are counted.
PARTS = 32


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard index of ``percent``/100 or more.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (the document is that smallest one).

    Words are runs of characters other than white space, ``A-Z`` lower-cased. A
    text of fewer than ``words`` words is one shingle. Null and empty texts are
    linked with nothing. Rows with the same id count as one document. Rows
    without an id are kept, with a null ``component_id``. Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketched, at_sketches = save_work(docs.mapInArrow(
        _sketches(words), f"id {id_type}, n long, set_key binary, sketch array<long>"), "sketches")
    classes = sketched.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("node"))
    sketches, at_classes = save_work(
        sketched.join(classes.withColumnRenamed("node", "id"), ["set_key", "id"]).select(
            F.col("id").alias("node"), "n", "sketch"), "classes")
    postings, at_postings = save_work(_postings(sketches, percent), "postings")
    pairs, at_pairs = save_work(_estimated(_short_list_pairs(postings, percent), sketches, percent), "pairs")
    crowd, at_crowd = save_work(_long_lists(postings), "crowd")

    nodes, at_nodes = save_work(pairs.select(F.col("a").alias("id")).union(
        pairs.select("b")).union(crowd.select("node")).distinct(), "nodes")
    sets, at_sets = save_work(
        docs.join(small_side(nodes), "id", "left_semi").mapInArrow(
            _full_sets(words), f"node {id_type}, shingles array<long>"), "sets")
    links = _confirmed(pairs, sets, percent)
    used = [at_sketches, at_classes, at_postings, at_pairs, at_crowd, at_nodes, at_sets]
    if not crowd.isEmpty():
        near, hubs, at_hubs = _hub_links(crowd, sets, percent)
        rest = _estimated(_off_hub_pairs(near, hubs, percent), sketches, percent)
        links = links.union(near.where("linked").select("node", "hub")).union(
            _confirmed(rest, sets, percent))
        used += at_hubs
    components = connected_components(links)
    result = (
        sketched.select("id", "n", "set_key").join(classes, "set_key", "left")
        .join(components, "node", "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
    result, _ = save_work(result, "near-duplicates")
    drop_work(spark, *used)
    return result


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, digest of its whole set, and its smallest values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, keys, low = [], [], []
            for values in shingle_sets(hash_words(batch.column("text"), SPACE_WORDS), words):
                sizes.append(len(values))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest()
                            if len(values) else None)
                low.append(values[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(low)],
                ["id", "n", "set_key", "sketch"])

    return run


def _full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = list(shingle_sets(hash_words(batch.column("text"), SPACE_WORDS), words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(sets)], ["node", "shingles"])

    return run


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def _may_miss(percent: int) -> Column:
    """Retained values that a linked partner's sketch may lack."""
    n, share, wider = F.col("n"), 1 - percent / 100, 100 / percent - 1
    sampled = SKETCH * wider + SPREAD * F.sqrt(SKETCH * share * (1 - share) * (1 - SKETCH / n))
    return F.when(n <= SKETCH, F.floor(n * (100 - percent) / percent)).otherwise(F.ceil(sampled)).cast("int")


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _postings(sketches: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (``value``, ``node``, ``n``) of each class's rarest retained values."""
    values = sketches.select("node", "n", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    shared = values.join(counts, "value").groupBy("node", "n").agg(
        F.sort_array(F.collect_set(F.struct("classes", "value"))).alias("shared"))
    own = F.least(F.lit(SKETCH), F.col("n")) - F.size("shared")
    enters = (_may_miss(percent) + 1 - own).cast("int")
    return shared.where(enters > 0).select(
        "node", "n", F.explode(F.slice("shared", F.lit(1), enters)).alias("one")).select(
        F.col("one.value").alias("value"), "node", "n")


def _short_list_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` of classes of fitting size that share a short list."""
    short = postings.groupBy("value").agg(F.count("*").alias("members")).where(
        F.col("members").between(2, SHORT_LIST)).select("value")
    lists = postings.join(short, "value").groupBy("value").agg(
        F.collect_list(F.struct("node", "n")).alias("members"))
    return (
        lists.select("members", F.explode("members").alias("x"))
        .select("x", F.explode("members").alias("y"))
        .where((F.col("x.node") < F.col("y.node")) & _sizes_fit("x.n", "y.n", percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )


def _long_lists(postings: DataFrame) -> DataFrame:
    """Postings of the lists too long for pairs."""
    long = postings.groupBy("value").agg(F.count("*").alias("members")).where(
        F.col("members") > SHORT_LIST).select("value")
    return postings.join(long, "value")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Attach a column of ``table`` to both ends, as ``<column>_a`` and ``<column>_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _estimated(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose union sketch shares clearly too few values."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    share = F.size(F.array_intersect("union", F.array_intersect("sketch_a", "sketch_b"))) / F.size("union")
    off = SPREAD * (percent / 100 * (1 - percent / 100) / SKETCH) ** 0.5
    return _with_both(pairs, sketches, "sketch").withColumn("union", union).where(
        share >= percent / 100 - off).select("a", "b")


def _similar(a: str, b: str, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the threshold."""
    return _with_both(pairs, sets, "shingles").where(
        _similar("shingles_a", "shingles_b", percent)).select("a", "b")


def _hub_links(crowd: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Compare each member of a long list with the list's hub.

    The hub has the fewest shingles that no other listed class has. Returns
    (``node``, ``hub``, ``linked``), the size and shareable shingles of every
    listed class, and the work folders that hold them.
    """
    listed = crowd.select("node", "n").distinct()
    own = (
        sets.join(listed, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("classes"), F.min("node").alias("node"))
        .where("classes = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    reach, at_reach = save_work(listed.join(own, "node", "left").select(
        "node", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("reach")), "reach")
    hubs = crowd.select("value", "node").join(reach, "node").groupBy("value").agg(
        F.min(F.struct((F.col("n") - F.col("reach")).alias("own"), "node")).alias("least"))
    rows = crowd.select("value", "node").join(
        hubs.select("value", F.col("least.node").alias("hub")), "value").select("node", "hub").distinct()
    linked = _with_both(rows.select(F.col("node").alias("a"), F.col("hub").alias("b")), sets, "shingles")
    near, at_near = save_work(linked.select(
        F.col("a").alias("node"), F.col("b").alias("hub"),
        _similar("shingles_a", "shingles_b", percent).alias("linked"),
        F.array_intersect("shingles_a", "shingles_b").alias("common")).select(
        "node", "hub", "linked", F.size("common").alias("inside"),
        F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.size(
            F.filter("common", lambda x: x % PARTS == part))).alias("parts")), "hubs")
    return near, reach, [at_reach, at_near]


def _off_hub_pairs(near: DataFrame, reach: DataFrame, percent: int) -> DataFrame:
    """Pairs around a hub that the hub doesn't connect, if they could be similar."""
    # A set with too many shingles of its own is similar to none, so pages that
    # fill in one template drop out here instead of meeting each other.
    able = reach.where(100 * F.col("reach") >= percent * F.col("n"))
    members = near.where("node != hub").join(able, "node").withColumn("outside", F.col("reach") - F.col("inside"))
    loose = members.where("not linked").select(
        "hub", F.col("node").alias("x"), *(F.col(c).alias(f"{c}_x") for c in ("n", "inside", "outside", "parts")))
    # Two sets have no more in common than the smaller part within the hub and
    # the smaller part outside it that others have too. Counted by parts, sets
    # that lack different shingles of the hub show as further apart.
    def fits(inside: Column) -> Column:
        most = inside + F.least("outside", "outside_x")
        return 100 * most >= percent * (F.col("n") + F.col("n_x") - most)

    by_part = F.aggregate(F.zip_with("parts", "parts_x", lambda a, b: F.least(a, b)), F.lit(0), lambda total, part: total + part)
    # A pair of two loose members would come twice; the lower one asks.
    once = F.col("linked") | (F.col("x") < F.col("node"))
    return loose.join(members, "hub").where(
        fits(F.least("inside", "inside_x")) & fits(by_part) & once & (F.col("x") != F.col("node"))).select(
        F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()
