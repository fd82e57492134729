"""Boosted-tree direction models: many fits at once, the same on any partitions.

A table of labelled rows is cut into blocks. The model of fold ``i`` trains on
the blocks before ``i`` and is scored on block ``i``; a single model trains on
all rows. Log-loss gradients are summed by node, feature and bin, and the sums
decide the splits of each level of a tree. Up to ``ROWS_PER_TASK`` rows, a fit is
one task's work, and many fits grow side by side; beyond, each task holds a part
of the rows and only the sums leave it.

Fits don't depend on the order or the partitions of the rows: bins come from
exact counts, gradients are whole multiples of a small unit, so that their sums
are exact, and rows are drawn for a tree by a hash of their symbol and date.

A model is its node table: one row per node with children, split feature and
threshold (values up to it go left), gain (total loss reduction), cover
(training rows drawn that reach the node) and, for leaves, the output on the
log-odds scale. ``TreeArrays`` packs it into NumPy arrays, whose size is bounded
by the settings and never by the data, so it is safe to broadcast.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.schemas import FEATURE_COLUMNS
from stockpulse.session import drop_work, save_work

#: Rows that one task trains on; more rows are spread over more tasks.
ROWS_PER_TASK = 16_000_000
#: Rows that are summed at a time, and trees after which margins are computed anew.
SLICE, RENEWED = 2 ** 16, 25
#: Freed arrays up to this many bytes are reused (the C library's limit is 32 MiB).
LARGEST_REUSED = 31 * 2 ** 20
#: Bins a feature, and the bits of a double that are dropped to count its values.
BINS, CELL_BITS = 32, 42
#: Gradients are multiples of 1 / UNIT: sums over billions of rows stay exact.
UNIT = 2.0 ** 20
#: Second-order regularisation of leaf outputs, and the least curvature of a leaf.
SHRINKAGE, LEAST_CURVATURE = 1.0, 1.0

NODES = ("tree int, node int, left int, right int, feature string, threshold double, gain double, cover double, "
         "value double, level int")
SCORES = "trees int, rows long, correct long, log_loss double"


@dataclass(frozen=True)
class BoostSettings:
    """Learner settings; the defaults are the baseline direction model."""

    trees: int = 200
    depth: int = 4
    rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42


class Fit(NamedTuple):
    """One model to grow: its number, settings, and the fold whose earlier blocks it learns.

    ``scored`` are the numbers of trees after which it is scored; None: after every tree.
    """

    number: int
    settings: BoostSettings
    fold: int
    scored: frozenset[int] | None = None


def _cells(x: np.ndarray) -> np.ndarray:
    """Number the values of doubles in their order, close ones alike."""
    bits = (x + 0.0).view(np.int64)
    return np.where(bits < 0, ~(bits & np.int64(2 ** 63 - 1)), bits) >> CELL_BITS


def _last_of_cell(cell: np.ndarray) -> np.ndarray:
    """The largest double of a cell."""
    bits = ((cell + 1) << CELL_BITS) - 1
    return np.where(bits < 0, ~bits | np.int64(-2 ** 63), bits).view(np.float64)


def bin_edges(rows: DataFrame, features: Sequence[str]) -> Callable[[int], list[np.ndarray]]:
    """Upper edges of each feature's bins, as a function of the fold.

    Bins hold about equally many of the rows that the fold trains on.
    """
    names = list(features)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.asarray(batch["block"])
            for one in np.unique(block):
                mine = block == one
                for i, name in enumerate(names):
                    cell, n = np.unique(_cells(np.asarray(batch[name])[mine]), return_counts=True)
                    yield pa.record_batch({"feature": np.full(len(n), i, np.int32), "block": np.full(len(n), one), "cell": cell, "n": n})

    counts = rows.select("block", *names).mapInArrow(count, "feature int, block long, cell long, n long").groupBy(
        "feature", "block", "cell").agg(F.sum("n").alias("n")).toPandas()

    def edges(fold: int) -> list[np.ndarray]:
        out = []
        for i in range(len(names)):
            mine = counts[(counts.feature == i) & (counts.block < fold)].groupby("cell").n.sum().sort_index()
            # A bin ends where the running share of rows passes a multiple of 1 / BINS.
            part = np.floor(mine.cumsum().to_numpy() * BINS / max(mine.sum(), 1))
            ends = np.flatnonzero(np.diff(part, prepend=0) > 0)
            out.append(_last_of_cell(mine.index.to_numpy(np.int64)[ends[ends < len(mine) - 1]]))
        return out

    return edges


class _Rows(NamedTuple):
    """Binned rows of one task: those that a fold trains on, then those that test it."""

    bins: np.ndarray
    label: np.ndarray
    key: np.ndarray
    trained: int

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], names: Sequence[str], edges: list[np.ndarray], fold: int) -> _Rows:
        bins, label, key, trained = [np.zeros((len(names), 0), np.uint8)], [np.zeros(0, bool)], [np.zeros(0, np.uint64)], [
            np.zeros(0, bool)]
        for batch in batches:
            bins.append(np.stack([np.searchsorted(e, np.asarray(batch[n]), "left") for n, e in zip(names, edges)]).astype(np.uint8))
            label.append(np.asarray(batch["label"]) > 0)
            key.append(np.asarray(batch["key"]).view(np.uint64))
            trained.append(np.asarray(batch["block"]) < fold)
        trained = np.concatenate(trained)
        order = np.argsort(~trained, kind="stable")
        return cls(np.concatenate(bins, axis=1)[:, order], np.concatenate(label)[order], np.concatenate(key)[order],
                   int(trained.sum()))


def _slices(n: int) -> Iterator[slice]:
    """Runs of rows that fit the processor's cache."""
    return (slice(at, min(at + SLICE, n)) for at in range(0, n, SLICE))


def _keep_freed_memory() -> None:
    """Let the process reuse the memory of short-lived arrays.

    The C library gives freed memory back to the system and has to fetch it again for the next
    array, until it has seen a larger block freed.
    """
    np.empty(LARGEST_REUSED, np.uint8)


class _Grower:
    """One model while it grows, over the rows of one task.

    A row's node is its place in its level, counted as if all nodes above had
    split; rows of a node that doesn't split keep to the left.
    """

    def __init__(self, fit: Fit, rows: _Rows, keep: bool):
        self.settings, self.scored, self.rows, self.keep = fit.settings, fit.scored, rows, keep
        self.margin = np.zeros(len(rows.label))
        self.trees: list[dict] = []
        #: What this task's rows tell of a tree: how many drawn ones end in each place, or the scores.
        self.found: list[np.ndarray] = []

    def begin(self, number: int) -> None:
        _keep_freed_memory()
        s, size, n_features = self.settings, 2 ** (self.settings.depth + 1) - 1, len(self.rows.bins)
        self.number, self.level, self.sums = number, 0, None
        chosen = np.random.default_rng([s.seed, number]).permutation(n_features)
        self.used = chosen[:max(1, int(s.feature_sampling * n_features + 1e-9))]
        self.node = np.zeros(len(self.margin), np.min_scalar_type(2 ** s.depth))
        self.picked = np.zeros(self.rows.trained, bool)
        self.tree = {"feature": np.full(size, -1), "cut": np.zeros(size, np.int64), "gain": np.zeros(size),
                     "cover": np.zeros(size), "value": np.zeros(size), "there": np.arange(size) == 0,
                     "right_smaller": np.zeros(size, bool)}

    def _drawn(self, part: slice) -> np.ndarray:
        """Which of some rows are drawn for this tree."""
        s = self.settings
        draw = self.rows.key[part] ^ np.uint64((s.seed * 1_000_003 + self.number) * 0x9E3779B97F4A7C15 % 2 ** 64)
        draw ^= draw >> np.uint64(31)
        draw *= np.uint64(0xBF58476D1CE4E5B9)
        draw ^= draw >> np.uint64(29)
        draw >>= np.uint64(32)
        return draw < np.uint64(np.ceil(s.row_sampling * 2 ** 32))

    def _draw(self) -> None:
        """Gradient (real part) and curvature (imaginary part) of the rows drawn for this tree; 0 for others."""
        trained = self.rows.trained
        self.sums = np.empty(trained, complex)
        self.drawn = np.empty(trained, bool)
        for part in _slices(trained):
            self.drawn[part] = drawn = self._drawn(part)
            up = np.exp(-self.margin[part])
            up += 1
            np.reciprocal(up, out=up)
            unit = drawn * UNIT
            self.sums.real[part] = np.rint((up - self.rows.label[part]) * unit)
            up *= 1 - up
            up *= unit
            self.sums.imag[part] = np.rint(up, out=up)

    def histogram(self) -> np.ndarray:
        """Sums of gradient and curvature by feature and bin: of the root, or of each parent's smaller child."""
        if self.sums is None:
            self._draw()
        bins, parents = self.rows.bins, 2 ** max(self.level - 1, 0)
        # Two features are counted at a time, by both their bins, and both sums in one pass.
        pairs = list(zip(self.used[::2], [*self.used[1::2], self.used[-1]]))
        joint = np.zeros((len(pairs), parents * BINS * BINS), complex)
        for part in _slices(self.rows.trained):
            sums = self.sums[part]
            # At the root, rows that were not drawn add 0.
            if self.level:
                mine = np.flatnonzero(self.picked[part] & self.drawn[part])
                sums, node = sums.take(mine), (self.node[part].take(mine) >> 1).astype(np.int64) * (BINS * BINS)
            for total, (a, b) in zip(joint, pairs):
                both = bins[a, part].astype(np.uint16) * BINS + bins[b, part]
                np.add.at(total, both.take(mine) + node if self.level else both.astype(np.int64), sums)
        found = np.zeros((2, parents, len(bins), BINS))
        for (a, b), total in zip(pairs, joint.reshape(len(pairs), parents, BINS, BINS)):
            for feature, axis in ((b, 1), (a, 2)):
                one = total.sum(axis=axis)
                found[:, :, feature] = one.real, one.imag
        return found

    def split(self, sums: np.ndarray) -> bool:
        """Split the nodes of this level by the sums of all tasks; False if none splits."""
        first, tree = 2 ** self.level - 1, self.tree
        if self.level:
            # The larger child has what the smaller one leaves of the parent; all sums are exact.
            left = np.where(tree["right_smaller"][first // 2:first, None, None], self.whole - sums, sums)
            sums = np.stack((left, self.whole - left), axis=2).reshape(len(sums), -1, *sums.shape[2:])
        self.whole = sums
        value = lambda g, h: -g / (h + SHRINKAGE * UNIT)
        score = lambda g, h: g * g / (h + SHRINKAGE * UNIT) / UNIT
        whole = sums[:, :, self.used[0]].sum(axis=2)
        if not first:
            tree["value"][0] = value(*whole[:, 0]) * self.settings.rate
        left = np.cumsum(sums, axis=3)[..., :-1]
        right = whole[:, :, None, None] - left
        gain = score(*left) + score(*right) - score(*whole)[:, None, None]
        gain[np.minimum(left[1], right[1]) < LEAST_CURVATURE * UNIT] = 0
        flat = gain.reshape(len(gain), -1)
        best = flat.argmax(axis=1)
        nodes = np.flatnonzero((flat[np.arange(len(flat)), best] > 1e-9) & tree["there"][first:2 * first + 1])
        if not len(nodes):
            return False
        at = nodes + first
        feature, cut = np.divmod(best[nodes], BINS - 1)
        tree["feature"][at], tree["cut"][at], tree["gain"][at] = feature, cut, flat[nodes, best[nodes]]
        tree["right_smaller"][at] = right[1, nodes, feature, cut] < left[1, nodes, feature, cut]
        for side, part in ((1, left), (2, right)):
            chosen = part[:, nodes, feature, cut]
            child = 2 * at + side
            tree["value"][child], tree["there"][child] = value(*chosen) * self.settings.rate, True
        self.descend()
        return self.level < self.settings.depth

    def descend(self) -> None:
        """Move all rows from this level to the next by the tree's splits."""
        first = 2 ** self.level - 1
        splits = [(n - first, self.tree["feature"][n], int(self.tree["cut"][n]), self.tree["right_smaller"][n])
                  for n in range(first, 2 * first + 1) if self.tree["feature"][n] >= 0]
        for part in _slices(len(self.node)):
            node, right = self.node[part], np.zeros(len(self.node[part]), bool)
            picked = right.copy()
            for number, feature, cut, right_smaller in splits:
                here = node == number
                over = here & (self.rows.bins[feature, part] > cut)
                right |= over
                picked |= over if right_smaller else here ^ over
            self.node[part] = 2 * node + right
            self.picked[part] = picked[:len(self.picked[part])]
        self.level += 1

    def finish(self) -> None:
        tree, values = self.tree, self.tree["value"][:1]
        for level in range(self.level):
            first = 2 ** level - 1
            below = tree["value"][2 * first + 1:4 * first + 3]
            values = np.where(np.repeat(tree["feature"][first:2 * first + 1] >= 0, 2), below, np.repeat(values, 2))
        for part in _slices(len(self.margin)):
            self.margin[part] += values[self.node[part].astype(np.int64)]
        if self.keep:
            self.trees.append(tree)
            self.found.append(sum((np.bincount(self.node[part][self._drawn(part)], minlength=len(values))
                                   for part in _slices(self.rows.trained)), np.zeros(len(values))))
        elif self.scored is None or self.number + 1 in self.scored:
            margin, label = self.margin[self.rows.trained:], self.rows.label[self.rows.trained:]
            self.found.append(np.array([len(label), ((margin > 0) == label).sum(), np.logaddexp(0, np.where(label, -margin, margin)).sum()]))
        self.node = self.picked = self.drawn = self.sums = self.whole = None

    def follow(self, number: int, tree: dict, level: int) -> _Grower:
        """Take over the first levels of a tree that was split elsewhere."""
        self.begin(number)
        self.tree = tree
        while self.level < level:
            self.descend()
        return self

    def result(self, fit: Fit, names: Sequence[str], edges: list[np.ndarray]) -> pd.DataFrame:
        """The fit's nodes, or its scores by the number of trees."""
        if self.keep:
            found = self._nodes(names, edges)
        else:
            found = pd.DataFrame(np.reshape(self.found, (-1, 3)), columns=["rows", "correct", "log_loss"]).astype({"rows": int, "correct": int})
            found.insert(0, "trees", [n for n in range(1, fit.settings.trees + 1) if fit.scored is None or n in fit.scored])
        found.insert(0, "fit", fit.number)
        return found

    def _nodes(self, names: Sequence[str], edges: list[np.ndarray]) -> pd.DataFrame:
        parts = []
        for number, (tree, cover) in enumerate(zip(self.trees, self.found)):
            while len(cover):
                tree["cover"][len(cover) - 1:2 * len(cover) - 1] = cover
                cover = cover[::2] + cover[1::2] if len(cover) > 1 else cover[:0]
            there = np.flatnonzero(tree["there"])
            place = np.cumsum(tree["there"]) - 1
            feature, cut = tree["feature"][there], tree["cut"][there]
            inner = feature >= 0
            child = lambda side: pd.array(np.where(inner, place[np.minimum(2 * there + side, len(place) - 1)], -1), "Int32")
            parts.append(pd.DataFrame({
                "tree": number, "node": np.arange(len(there)), "left": child(1), "right": child(2),
                "feature": [names[f] if f >= 0 else None for f in feature],
                "threshold": [edges[f][c] if f >= 0 else None for f, c in zip(feature, cut)],
                "gain": np.where(inner, tree["gain"][there], np.nan), "cover": tree["cover"][there],
                "value": np.where(inner, np.nan, tree["value"][there]),
                "level": np.floor(np.log2(there + 1)).astype(int)}))
        nodes = pd.concat(parts)
        nodes[["left", "right"]] = nodes[["left", "right"]].where(nodes["feature"].notna())
        return nodes


def _grow_here(fits: list[Fit], edges: list[np.ndarray], names: list[str], keep: bool):
    """Grow ``fits`` of one fold in one task that holds all their rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows.read(batches, names, edges, fits[0].fold)
        for fit in fits:
            grower = _Grower(fit, rows, keep)
            for number in range(fit.settings.trees):
                grower.begin(number)
                while grower.split(grower.histogram()):
                    pass
                grower.finish()
            yield pa.RecordBatch.from_pandas(grower.result(fit, names, edges), _arrow(_schema(keep)), preserve_index=False)

    return run


def _grow_spread(rows: DataFrame, fits: list[Fit], edges: list[np.ndarray], names: list[str], keep: bool, tasks: int) -> DataFrame:
    """Grow ``fits`` of one fold over rows in many tasks: each level of a tree is one job.

    Tasks keep the rows' bins and margins, and send sums; the splits are chosen
    from the totals, whose size is bounded by the settings.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = _Rows.read(batches, names, edges, fits[0].fold)
        yield pa.record_batch({"growers": [pickle.dumps([_Grower(fit, mine, keep) for fit in fits], 5)]})

    def sums_of(number: int, trees: dict[int, tuple[dict, int]]):
        return lambda growers: [growers[i].follow(number, *tree).histogram() for i, tree in trees.items()]

    def grown_by(first: int, done: list[dict[int, tuple[dict, int]]]):
        def grow(growers: list[_Grower]) -> list[_Grower]:
            for number, trees in enumerate(done, first):
                for i, tree in trees.items():
                    growers[i].follow(number, *tree).finish()
            return growers
        return grow

    packed = rows.repartition(tasks, "key").mapInArrow(pack, "growers binary").rdd
    start = packed.map(lambda row: pickle.loads(row[0])).persist(StorageLevel.MEMORY_AND_DISK)
    state, before, done = start, None, []
    none = _Rows(np.zeros((len(names), 0), np.uint8), np.zeros(0, bool), np.zeros(0, np.uint64), 0)
    heads = [_Grower(fit, none, keep) for fit in fits]
    for number in range(max(fit.settings.trees for fit in fits)):
        growing = {i: head for i, head in enumerate(heads) if number < head.settings.trees}
        for head in growing.values():
            head.begin(number)
        splitting = growing
        while splitting:
            parts = state.map(sums_of(number, {i: (h.tree, h.level) for i, h in splitting.items()})).collect()
            splitting = {i: h for (i, h), sums in zip(splitting.items(), map(sum, zip(*parts))) if h.split(sums)}
        done.append({i: (head.tree, head.level) for i, head in growing.items()})
        for head in growing.values():
            head.finish()
        if before not in (None, start):
            before.unpersist()
        # Now and then margins are computed anew from the rows, so that a lost one needs few steps.
        anew = len(done) % RENEWED == 0
        before, state = state, (start.map(grown_by(0, list(done))) if anew else state.map(grown_by(number, done[-1:]))).persist(
            StorageLevel.MEMORY_AND_DISK)
    found = state.map(lambda growers: [grower.found for grower in growers]).collect()
    for head, parts in zip(heads, zip(*found)):
        head.found = [sum(after) for after in zip(*parts)]
    for kept in {before, state, start}:
        kept.unpersist()
    results = [pa.RecordBatch.from_pandas(head.result(fit, names, edges), _arrow(_schema(keep)), preserve_index=False)
               for fit, head in zip(fits, heads)]
    return rows.sparkSession.createDataFrame(pa.Table.from_batches(results), _schema(keep))


def _schema(keep: bool) -> str:
    return f"fit int, {NODES if keep else SCORES}"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])


def _run(rows: DataFrame, fits: list[Fit], features: Sequence[str], keep: bool) -> DataFrame:
    """Grow all ``fits``; returns nodes or scores by ``fit``."""
    spark, names = rows.sparkSession, list(features)
    data, path = save_work(rows.select(
        *[F.col(c).cast("double").alias(c) for c in names], F.col("label").cast("double").alias("label"),
        F.col("block").cast("long").alias("block"), F.xxhash64("symbol", "date").alias("key")), "training")
    slots = spark.sparkContext.defaultParallelism
    sizes = dict(data.groupBy("block").count().collect())
    edges_of = bin_edges(data, names)
    edges = {fold: edges_of(fold) for fold in {fit.fold for fit in fits}}
    # Fits of a fold share its rows. Large folds go first, in several parts for each slot.
    size = -(-len(fits) // (5 * slots))
    parts = [mine[i:i + size] for fold in sorted(edges, reverse=True) for mine in [[fit for fit in fits if fit.fold == fold]]
             for i in range(0, len(mine), size)]

    def job(part: list[Fit]) -> str:
        fold = part[0].fold
        mine, n = data.where(F.col("block") <= fold), sum(n for block, n in sizes.items() if block <= fold)
        grown = mine.coalesce(1).mapInArrow(_grow_here(part, edges[fold], names, keep), _schema(keep)) if n <= ROWS_PER_TASK else \
            _grow_spread(mine, part, edges[fold], names, keep, max(slots, -(-n // ROWS_PER_TASK)))
        return save_work(grown, "grown")[1]

    with ThreadPoolExecutor(slots) as pool:
        done = list(pool.map(job, parts))
    result, _ = save_work(spark.read.schema(_schema(keep)).parquet(*done), "models")
    drop_work(spark, path, *done)
    return result


def fit_folds(rows: DataFrame, folds: Sequence[int], settings: BoostSettings = BoostSettings(),
              features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Node tables of one model a fold, with the fold in ``fit``.

    ``rows`` have the features, ``symbol``, ``date``, ``label`` and ``block``; fold
    ``i`` learns the blocks below ``i``.
    """
    return _run(rows, [Fit(i, settings, i) for i in folds], features, True)


def fit(rows: DataFrame, settings: BoostSettings = BoostSettings(), features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Node table of one model that learns all ``rows``."""
    return fit_folds(rows.withColumn("block", F.lit(0)), [1], settings, features).drop("fit")


def score_folds(rows: DataFrame, fits: list[Fit], features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Scores of each fit on its fold's own block, after every tree or those that it names.

    Returns ``fit``, ``trees``, ``rows``, ``correct`` and the summed ``log_loss``.
    """
    grown = _run(rows, fits, features, False)
    return grown.groupBy("fit", "trees").agg(*[F.sum(c).alias(c) for c in ("rows", "correct", "log_loss")])


def predict(nodes: DataFrame, rows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows plus ``probability`` of an up day and ``prediction`` (p > 0.5)."""
    shared = rows.sparkSession.sparkContext.broadcast(collect_arrays(nodes, features))

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-shared.value.log_odds(np.stack([c.to_numpy(float) for c in columns], axis=1)))))

    return rows.withColumn("probability", probability(*[F.col(c).cast("double") for c in features])).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)))


def tree_shapes(nodes: DataFrame) -> DataFrame:
    """``(tree, nodes, depth)`` of every tree."""
    return nodes.groupBy("tree").agg(F.count("*").cast("int").alias("nodes"), F.max("level").alias("depth"))


@dataclass
class TreeArrays:
    """A node table as flat arrays indexed by ``offset[tree] + node``."""

    offsets: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    n_trees: int
    depth: int
    leaf_paths: list = field(default_factory=list)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features=FEATURE_COLUMNS) -> TreeArrays:
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        counts = nodes.groupby("tree").size().sort_index()
        offsets = np.concatenate([[0], np.cumsum(counts.to_numpy())[:-1]]).astype(np.int64)
        index = {f: i for i, f in enumerate(features)}
        base = offsets[nodes["tree"].to_numpy()]
        leaf = nodes["left"].isna().to_numpy()
        left = np.where(leaf, -1, base + nodes["left"].fillna(0).to_numpy()).astype(np.int64)
        right = np.where(leaf, -1, base + nodes["right"].fillna(0).to_numpy()).astype(np.int64)
        feat = np.array([index.get(f, -1) if isinstance(f, str) else -1
                         for f in nodes["feature"]], dtype=np.int64)
        arrays = cls(offsets=offsets, left=left, right=right, feature=feat,
                     threshold=nodes["threshold"].fillna(0.0).to_numpy(float),
                     cover=nodes["cover"].to_numpy(float),
                     value=nodes["value"].fillna(0.0).to_numpy(float),
                     n_trees=len(offsets), depth=0)
        arrays.leaf_paths = arrays._paths()
        arrays.depth = max((len(p[1]) for p in arrays.leaf_paths), default=0)
        return arrays

    def _paths(self):
        """Per leaf: (tree, [(node, feature, threshold, goes_left, cover_ratio)], leaf)."""
        out = []
        for t, root in enumerate(self.offsets):
            stack = [(int(root), [])]
            while stack:
                node, path = stack.pop()
                if self.left[node] < 0:
                    out.append((t, path, node))
                    continue
                for child, goes_left in ((self.left[node], True), (self.right[node], False)):
                    ratio = self.cover[child] / self.cover[node] if self.cover[node] else 0.0
                    stack.append((int(child), path + [(node, int(self.feature[node]),
                                                       float(self.threshold[node]),
                                                       goes_left, ratio)]))
        return out

    def leaf_outputs(self, x: np.ndarray) -> np.ndarray:
        """Per row and tree, the log-odds output of the leaf the row reaches."""
        n = x.shape[0]
        out = np.empty((n, self.n_trees))
        rows = np.arange(n)
        for t, root in enumerate(self.offsets):
            node = np.full(n, root, dtype=np.int64)
            for _ in range(64):
                inner = self.left[node] >= 0
                if not inner.any():
                    break
                f = np.where(inner, self.feature[node], 0)
                go_left = x[rows, f] <= self.threshold[node]
                node = np.where(inner, np.where(go_left, self.left[node], self.right[node]),
                                node)
            out[:, t] = self.value[node]
        return out

    def log_odds(self, x: np.ndarray, trees: int | None = None) -> np.ndarray:
        outputs = self.leaf_outputs(x)
        return outputs[:, : (trees or self.n_trees)].sum(axis=1)

    def expected_value(self) -> float:
        """Cover-weighted mean log-odds output (the attribution base value)."""
        total = 0.0
        for t, path, leaf in self.leaf_paths:
            root = self.offsets[t]
            total += self.value[leaf] * self.cover[leaf] / self.cover[root]
        return float(total)


def collect_arrays(nodes: DataFrame, features=FEATURE_COLUMNS) -> TreeArrays:
    """Bring a model's node table to the driver (bounded by the settings)."""
    return TreeArrays.from_nodes(nodes.toPandas(), features)
