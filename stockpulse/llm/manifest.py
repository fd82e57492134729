"""Merkle manifest of a dataset, and audits of its rows against it.

Each row is a leaf. The leaves of a group (a language, say), in order of their
key, form a binary hash tree, and the groups' roots form one more, whose root
stands for the whole dataset. A digest is the lower-case hex SHA-256 of what
it covers, one after the other; a node without a neighbour is hashed alone.

Trees are persistent. A row that has changed since starts a new version of its
tree, which copies only the nodes above the row and shares all others. Aligned
blocks of ``2 ** BLOCK_LEVELS`` leaves are hashed in one task each; their tops
are the leaves of the next storey, cut into blocks again, up to the root. A
version begun in a block goes on along the path that the storeys above laid
down for that block. So no task holds more than a block, however large a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.positions import place_in_order
from stockpulse.llm.tables import small_side
from stockpulse.session import drop_work, save_work

BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Sequence[str]) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for null."""
    as_text = [F.col(f"`{f}`").cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in as_text)).cast("binary"), 256)


class Block:
    """The part of a tree over one aligned run of leaves, ``levels`` high."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest_of(below[i:i + 2]) for i in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, leaf: int) -> list[str]:
        """Neighbours on the way up: ``<`` or ``>`` for their side and the digest, or nothing."""
        steps = []
        for level in self.levels[:-1]:
            other = leaf ^ 1
            steps.append("" if other >= len(level) else ("<" if other < leaf else ">") + level[other])
            leaf >>= 1
        return steps


def copy_path(digest: str, path: Sequence[str]) -> str:
    """Root of the version in which the leaf below ``path`` has this digest."""
    for step in path:
        other = step[1:]
        digest = digest_of((other, digest) if step[:1] == "<" else (digest, other))
    return digest


def _levels(size: int) -> int:
    """Levels to climb within a block of a tree with ``size`` leaves."""
    return min(BLOCK_LEVELS, max(size - 1, 0).bit_length())


def _tops(block: pa.Table) -> pa.Table:
    """Tops of the block, as the node of the next storey."""
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    top = Block(block["digest"].to_pylist(), _levels(size)).top
    return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() >> BLOCK_LEVELS], pa.int64()),
                     "size": pa.array([-(-size >> BLOCK_LEVELS)], pa.int64()), "digest": [top]})


def _paths(block: pa.Table, above: pa.Table) -> pa.Table:
    """Whole path to the root of every node of the block."""
    block, rest = block.sort_by("place"), above["path"][0].as_py()
    tree = Block(block["digest"].to_pylist(), _levels(block["size"][0].as_py()))
    return pa.table({"tree": block["tree"], "place": block["place"],
                     "path": pa.array([tree.path(i) + rest for i in range(len(block))], pa.list_(pa.string()))})


def _audit(block: pa.Table, above: pa.Table) -> pa.Table:
    """Path digest of every row of the block, and the root of its present version."""
    block, rest = block.sort_by("place"), above["path"][0].as_py()
    tree = Block(block["digest"].to_pylist(), _levels(block["size"][0].as_py()))
    proofs, roots = [], []
    for i, now in enumerate(block["now"].to_pylist()):
        path = tree.path(i) + rest
        proofs.append(digest_of([step[1:] for step in path]))
        roots.append(copy_path(now, path))
    return pa.table({"row": block["row"], "tree": block["tree"], "leaf": block["digest"],
                     "proof_sha256": proofs, "folded_root": roots})


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"))


NODE, PATH = "tree long, place long, size long, digest string", "tree long, place long, path array<string>"


def _raise(nodes: DataFrame, size: int, made: list[str]) -> list[DataFrame]:
    """Storeys of the trees over ``nodes``, up to one node a tree; ``size`` is that of the largest."""
    storeys = [nodes]
    while size > 1:
        top, path = save_work(_blocks(storeys[-1].select("tree", "place", "size", "digest")).applyInArrow(
            _tops, NODE), "storey")
        made.append(path)
        storeys.append(top)
        size = -(-size >> BLOCK_LEVELS)
    return storeys


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the nodes of the lowest of ``storeys``, given those of the last one's."""
    for nodes in reversed(storeys):
        above = _blocks(nodes.select("tree", "place", "size", "digest")).cogroup(
            above.groupBy("tree", "place")).applyInArrow(_paths, PATH)
    return above


def audit(docs: DataFrame, now: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
          group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Manifest of ``docs``, and whether each row still agrees with it.

    The manifest covers the values of ``fields``. ``now`` names, for fields
    that may have changed since, the columns with their present values. Returns
    a row per row: ``doc_id`` (the ``key``), ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (digest of the neighbours on the way to
    the root), ``folded_root`` (the root that the present values lead to) and
    ``verified`` (both roots are equal).

    A null group is a group, and the first. Rows with equal keys are in order of
    their digests, so their order in the table has no effect. Columns that are
    not named play no part. Without rows there is no manifest and no result.
    """
    spark, now, made = docs.sparkSession, now or {}, []
    rows = docs.select(
        F.col(f"`{key}`").alias("row"), F.col(f"`{group}`").cast("string").alias("grouped"),
        leaf_digest(fields).alias("digest"), leaf_digest([now.get(f, f) for f in fields]).alias("now"))
    placed, path = place_in_order(rows, ["grouped"], ["row", "digest", "now"], "place")
    made.append(path)
    groups, path = place_in_order(placed.groupBy("grouped").agg(F.count("*").alias("size")), [], ["grouped"], "tree")
    made.append(path)
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    same = F.col("grouped").eqNullSafe(F.col("of"))
    leaves = placed.join(small_side(groups.select(F.col("grouped").alias("of"), "tree", "size")), same).drop("grouped", "of")

    storeys = _raise(leaves, largest, made)
    subroots = storeys[-1].select("tree", F.col("digest").alias("subroot"))
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                           F.lit(n_groups).cast("long").alias("size"), F.col("subroot").alias("digest"))
    upper = _raise(tops, n_groups, made)
    root = upper[-1].select("digest").first()
    start = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    of_trees = _descend(upper[:-1], start).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    above, path = save_work(_descend(storeys[1:-1], of_trees), "paths")
    made.append(path)
    checked = _blocks(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(
        _audit, f"row {rows.schema['row'].dataType.simpleString()}, tree long, leaf string, proof_sha256 string, folded_root string")
    result, _ = save_work(
        checked.join(small_side(subroots), "tree").withColumn("root", F.lit(root and root.digest).cast("string")).select(
            F.col("row").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified")), "manifest")
    drop_work(spark, *made)
    return result
