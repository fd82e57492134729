"""Prefix trie of conversations: which of them share their first turns.

A node stands for a distinct sequence of first turns. Conversations are
sorted by their turns over all tasks, so those below a node are neighbours. In
each task, links between neighbours, as deep as the turns that the two share,
are joined deepest first in a union-find: each merge of components makes the
node at which they branch. Nodes that reach the edge of a task's run may go on
in the next one. They are the first turns of a run's first or last
conversation, so they are few, and are contracted to one row each before the
runs' forests are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import small_side
from stockpulse.session import drop_work, save_work

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: ``spot`` and ``above`` name a node and its parent if they may go on in another
#: run; ``weight`` is the size of the node's last turn, ``ends`` the ids that end there.
PARTIAL = f"{NODE}, spot binary, above binary, weight long, ends string"
NO_ENDS = sha256().hexdigest()


class Run(NamedTuple):
    """Conversations of one task in order: ids, turns each, and two hashes and a size a turn."""

    ids: np.ndarray
    turns: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray


def _read_run(batches: Iterator[pa.RecordBatch]) -> Run | None:
    batches = [b for b in batches if len(b)]
    if not batches:
        return None
    table = pa.Table.from_batches(batches).combine_chunks()
    paths = table["path"].combine_chunks()
    turns = np.asarray(paths.value_lengths(), np.int64) // 2
    return Run(np.asarray(table["conv_id"]), turns, np.concatenate(([0], np.cumsum(turns))),
               np.asarray(paths.flatten()).reshape(-1, 2), np.asarray(table["sizes"].combine_chunks().flatten()))


def shared_turns(run: Run) -> np.ndarray:
    """How many first turns each conversation shares with the next."""
    shared = np.zeros(max(len(run.ids) - 1, 0), np.int64)
    pairs, depth = np.arange(len(shared)), 0
    while len(pairs):
        pairs = pairs[np.minimum(run.turns[pairs], run.turns[pairs + 1]) > depth]
        pairs = pairs[(run.keys[run.first[pairs] + depth] == run.keys[run.first[pairs + 1] + depth]).all(axis=1)]
        depth += 1
        shared[pairs] = depth
    return shared


class Forest:
    """Union-find over the neighbours of a run.

    Component ``c`` covers rows ``low[c]`` to ``high[c]``, which share
    ``top[c]`` turns. Once closed it hangs from component ``under[c]`` and is
    the chain of nodes from there down to ``top[c]``.
    """

    def __init__(self, run: Run, shared: np.ndarray):
        n = len(run.ids)
        self.before = np.concatenate(([0], np.cumsum(run.sizes)))
        self.run, self.top, self.least = run, run.turns.tolist(), run.ids.tolist()
        self.low, self.high = list(range(n)), list(range(n))
        self.ends, self.kids, self.leaves, self.saved = [1] * n, [0] * n, [0] * n, [0] * n
        self.under, self.floor = [-1] * n, [-1] * n
        self.taken_by = list(range(n))
        starting, ending = list(range(n)), list(range(n))
        for edge in np.argsort(-shared, kind="stable").tolist():
            depth, left, right = int(shared[edge]), ending[edge], starting[edge + 1]
            node = self._merge(left, right, depth)
            starting[self.low[node]] = ending[self.high[node]] = node
        self._hang(ending[-1], -1, -1)

    def is_open(self, c: int) -> bool:
        return self.low[c] == 0 or self.high[c] == len(self.run.ids) - 1

    def _merge(self, left: int, right: int, depth: int) -> int:
        """Join two components that share ``depth`` turns; returns the node of that depth."""
        low, high, least = self.low[left], self.high[right], min(self.least[left], self.least[right])
        if self.top[left] == depth:
            node = left
        elif self.top[right] == depth:
            node = right
        else:
            node = len(self.top)
            for column, value in ((self.top, depth), (self.least, least), (self.low, low), (self.high, high),
                                  (self.ends, 0), (self.kids, 0), (self.leaves, 0), (self.saved, 0),
                                  (self.under, -1), (self.floor, -1), (self.taken_by, node)):
                column.append(value)
        for part in (left, right):
            if part == node:
                continue
            if self.top[part] > depth:
                self._hang(part, node, depth)
            else:
                self.taken_by[part] = node
                self.ends[node] += self.ends[part]
                self.kids[node] += self.kids[part]
                self.leaves[node] += self.leaves[part]
                self.saved[node] += self.saved[part]
        self.low[node], self.high[node], self.least[node] = low, high, least
        return node

    def _hang(self, c: int, node: int, depth: int) -> None:
        """Close ``c`` and count it in ``node``, unless it may go on in another run."""
        self.under[c], self.floor[c] = node, depth
        if self.is_open(c):
            return
        if not self.kids[c]:
            self.leaves[c] = 1
        begin = self.run.first[self.low[c]]
        size = int(self.before[begin + self.top[c]] - self.before[begin + depth])
        self.kids[node] += 1
        self.leaves[node] += self.leaves[c]
        self.saved[node] += self.saved[c] + (self.high[c] - self.low[c]) * size

    def nodes(self) -> pa.Table:
        """A row per node; those that may go on in another run are partial."""
        run, taken = self.run, np.array(self.taken_by)
        while not np.array_equal(taken, taken[taken]):
            taken = taken[taken]
        chains = np.flatnonzero(taken == np.arange(len(taken)))
        top, floor, low, high, least, kids, leaves, saved, ends = (np.array(v, np.int64)[chains] for v in (
            self.top, self.floor, self.low, self.high, self.least, self.kids, self.leaves, self.saved, self.ends))
        opened = (low == 0) | (high == len(run.ids) - 1)
        under = np.searchsorted(chains, taken[np.array(self.under)[chains]])
        ended = [",".join(map(str, run.ids[a:a + n].tolist())) for a, n in zip(low, ends)]
        digests = [NO_ENDS if hidden else sha256(e.encode()).hexdigest() for e, hidden in zip(ended, opened)]

        # From here on a row per node: ``of`` is its chain.
        of = np.repeat(np.arange(len(chains)), top - floor)
        depth = np.arange(len(of)) - np.repeat(np.cumsum(top - floor) - top - 1, top - floor)
        last, part, begin, root = depth == top[of], opened[of], run.first[low[of]], depth == 0
        parent = np.where(depth == floor[of] + 1, under[of], of)
        above = self.before[begin + np.maximum(depth - 1, 0)]
        spots = pa.array(self._spots(), pa.binary())
        spot = lambda chain, at: np.where(low[chain] == 0, 0, run.turns[0] + 1) + at
        return pa.table({
            "conv_id": least[of], "depth": depth,
            "parent_conv_id": pa.array(least[parent], mask=opened[parent] | root),
            "n_convs": (high - low + 1)[of],
            "n_children": np.where(last, kids[of], ~part),
            "n_leaves": np.where(last | ~part, leaves[of], 0),
            "saved_tokens": np.where(part, np.where(last, saved[of], 0),
                                     saved[of] + (high - low)[of] * (self.before[begin + top[of]] - above)),
            "ends_sha256": pa.array([*digests, NO_ENDS]).take(pa.array(np.where(last, of, len(chains)), mask=part)),
            "spot": spots.take(pa.array(spot(of, depth), mask=~part)),
            "above": spots.take(pa.array(spot(parent, np.maximum(depth - 1, 0)), mask=~opened[parent] | root)),
            "weight": self.before[begin + depth] - above,
            "ends": pa.array(ended, pa.string()).take(pa.array(of, mask=~(part & last)))})

    def _spots(self) -> list[bytes]:
        """Names of the nodes along the run's first conversation, then along its last."""
        names = []
        for row in (0, len(self.run.ids) - 1):
            digest = blake2b(digest_size=16)
            names.append(digest.digest())
            for key in self.run.keys[self.run.first[row]:self.run.first[row + 1]]:
                digest.update(key.tobytes())
                names.append(digest.digest())
        return names


def _run_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = _read_run(batches)
    if run:
        yield from Forest(run, shared_turns(run)).nodes().to_batches(max_chunksize=10_000)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each spot, from pieces in order."""
    spot, digest = None, None
    for batch in batches:
        for at, ids in zip(batch["spot"].to_pylist(), batch["ends"].to_pylist()):
            if at == spot:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                yield pa.record_batch({"spot": [spot], "digest": [digest.hexdigest()]})
            spot, digest = at, sha256(ids.encode())
    if digest:
        yield pa.record_batch({"spot": [spot], "digest": [digest.hexdigest()]})


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes that several runs share, from the deepest to the root."""
    nodes = {row["spot"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda row: -row["depth"]):
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["weight"]
        parent = nodes.get(node["above"])
        if parent:
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    if nodes:
        rows = pa.Table.from_pylist(list(nodes.values()), pa.schema([
            *((name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, NODE.split(", "))),
            ("spot", pa.binary())]))
        yield from rows.to_batches()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """All nodes of the trie over the conversations in ``turns``.

    A turn is a role and a text (null: empty). A conversation's turns are in
    order of ``turn``, null first, and equal turns in an order of their own that
    is the same in every run. ``conversations`` may list ids, to count those
    without a turn as well. Returns for each node ``conv_id``, the smallest of
    the conversations that start with it; ``depth`` in turns, 0 for the root;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, childless nodes
    from it on down; ``saved_tokens``, the bytes of text from its last turn on
    down that are stored once instead of once a conversation; and
    ``ends_sha256``, the digest of the ids that end there, ascending.

    Rows without an id are part of no conversation. Without conversations there
    is no node, not even the root. Other columns play no part.
    """
    spark = turns.sparkSession
    said = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col)]
    keyed = turns.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.struct(
            F.col(f"`{order_col}`").alias("turn"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
            F.octet_length(said[1]).cast("long").alias("size")).alias("said"))
    whole = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if conversations is not None:
        ids = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        whole = whole.join(ids, "conv_id", "full")
    said = F.coalesce("said", F.array())
    paths = whole.select("conv_id", F.flatten(F.transform(said, lambda t: F.array(t["a"], t["b"]))).alias("path"),
                         F.transform(said, lambda t: t["size"]).alias("sizes"))
    nodes, at_nodes = save_work(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                                .mapInArrow(_run_nodes, PARTIAL), "runs")

    partial = nodes.where("spot is not null")
    digests = partial.where("ends != ''").withColumn("first", F.substring_index("ends", ",", 1).cast("long")).repartition(
        "spot").sortWithinPartitions("spot", "first").select("spot", "ends").mapInArrow(_digest_ends, "spot binary, digest string")
    sums = partial.groupBy("spot").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.first("weight").alias("weight"), F.first("above").alias("above"))
    # A few rows a run, whatever the size of the runs: the forests are merged by one task.
    merged, at_merged = save_work(
        sums.join(digests, "spot", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest")
        .repartition(1).mapInArrow(_merge_forests, f"{NODE}, spot binary"), "merged")
    columns = [name.split()[0] for name in NODE.split(", ")]
    parents = merged.select(F.col("spot").alias("above"), F.col("conv_id").alias("open_parent"))
    inner = nodes.where("spot is null").join(small_side(parents), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "open_parent"))
    result, _ = save_work(inner.select(*columns).unionByName(merged.select(*columns)), "trie")
    drop_work(spark, at_nodes, at_merged)
    return result
