"""Exact top-k vector search by Fagin's threshold algorithm.

Vectors are packed into blocks. Within a block every dimension has a list of
its values in order. A query walks all lists at once from their best end and
scores each vector it meets in full; what the lists still hold can score no
more than the products at the current depth add up to. Once the k-th score is
above that bound, nothing unseen can enter, or tie with, the best k. The best
of all blocks are then ranked per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, QUERY_BLOCK, SLICES = 4096, 1024, 64


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: float = 1024.0) -> DataFrame:
    """Best ``k`` vectors for each query by integer inner product.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores go to the smaller id, and
    vectors with the query's own id are left out. With fewer than ``k`` others
    all are returned. Vectors that are null, empty or hold a null or non-finite
    component take no part; shorter vectors end in zeros. Repeated queries
    count once, repeated vectors each time. Other columns are ignored.
    """
    packed = "ids binary, width int, matrix binary"
    asked = _whole(queries, id_col, vector_col).dropDuplicates(["id"]).mapInArrow(_pack(QUERY_BLOCK, scale), packed)
    blocks = _whole(vectors, id_col, vector_col).mapInArrow(_pack(BLOCK, scale), packed)
    # Every block of vectors meets every block of queries. The slice spreads
    # the meetings over tasks: a vector block is in one, a query block in all.
    asked = asked.select(F.struct(*asked.columns).alias("queries"),
                         F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    blocks = blocks.select(F.struct(*blocks.columns).alias("vectors"),
                           F.pmod(F.xxhash64("ids"), F.lit(SLICES)).cast("int").alias("slice"))
    best = blocks.join(asked, "slice").select("vectors", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _whole(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that can be scored."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & (F.size("v") > 0) & finite)


def _pack(rows: int, scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack up to ``rows`` vectors of a task into one row with a matrix of whole numbers."""

    def packed(ids: np.ndarray, vectors: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.zeros((len(ids), max(map(len, vectors))))
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = np.floor(vector * scale)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.tobytes()]), pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.tobytes()])],
            ["ids", "width", "matrix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            column = batch.column("v")
            flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            ids += batch.column("id").to_pylist()
            vectors += np.split(flat, ends[:-1]) if len(ends) else []
            while len(ids) >= rows:
                yield packed(np.array(ids[:rows], np.int64), vectors[:rows])
                ids, vectors = ids[rows:], vectors[rows:]
        if ids:
            yield packed(np.array(ids, np.int64), vectors)

    return run


def _unpack(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(row["matrix"]).reshape(-1, row["width"])
    return np.frombuffer(row["ids"], np.int64), np.pad(matrix, ((0, 0), (0, width - row["width"])))


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                vectors, queries = (batch.column(c)[i].as_py() for c in ("vectors", "queries"))
                width = max(vectors["width"], queries["width"])
                ids, matrix = _unpack(vectors, width)
                lists = np.argsort(matrix, axis=0)
                found: list[list[np.ndarray]] = [[], [], []]
                for query_id, query in zip(*_unpack(queries, width)):
                    best, scores = threshold_search(matrix, lists, ids, query, k, query_id)
                    for column, values in zip(found, (np.full(len(best), query_id), ids[best], scores)):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in found], ["query_id", "vec_id", "score"])

    return run


def threshold_search(matrix: np.ndarray, lists: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int,
                     own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` best whole-number products with ``query``, and the products.

    ``lists`` orders every column of ``matrix``. Rows whose id is ``own`` don't count.
    """
    n = len(matrix)
    dims = np.flatnonzero(query)
    exact = np.abs(matrix).max(initial=0) * np.abs(query).sum() < 2 ** 53
    product = (lambda rows: (matrix[rows] @ query).astype(np.int64)) if exact else (
        lambda rows: matrix[rows].astype(np.int64) @ query.astype(np.int64))
    seen = ids == own
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth, step = 0, max(16, k)
    while True:
        # The lists of negative weights are best at their low end.
        to = min(n, depth + step)
        if len(dims) == 0 or to >= n // 2:
            new = np.flatnonzero(~seen)
            bound = None
        else:
            up = np.where(query[dims] > 0, n - 1 - np.arange(depth, to)[:, None], np.arange(depth, to)[:, None])
            met = np.zeros(n, bool)
            met[lists[up, dims]] = True
            new = np.flatnonzero(met & ~seen)
            last = matrix[lists[up[-1], dims], dims]
            bound = float(last @ query[dims])
        seen[new] = True
        rows, scores = np.concatenate((rows, new)), np.concatenate((scores, product(new)))
        if len(rows) > k:
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        if bound is None or (len(rows) == k and scores.min() > bound):
            return rows, scores
        depth, step = to, step * 2
