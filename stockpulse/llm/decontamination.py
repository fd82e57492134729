"""Verbatim benchmark passages in documents, found with suffix arrays.

Each task sorts all word suffixes of a bounded shard of its documents into a
suffix array and binary-searches every test suffix in it. A range of the array
that starts with the sought words names all places where they occur, at no
cost for documents without any. Matches that overlap add up to the longest
passages, which are returned with their places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import free_name
from stockpulse.llm.text import ALNUM_WORDS, chunks, hash_words

#: Test windows searched at a time; more are searched in further passes.
BLOCK_WINDOWS = 1_000_000
#: Bytes of text in one suffix array.
SHARD_BYTES = 2 << 20


class Windows(NamedTuple):
    """Distinct word windows of test items, by word count.

    ``words[n]`` has a row of word hashes per window; ``items[n]`` the ids of
    the items it is in.
    """

    words: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str = "passages", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Add a struct column ``name`` with what each text shares verbatim with benchmark items.

    Fields: ``n_words``; ``spans``, the passages found as (``first`` word from
    0, ``words``), in order and apart; ``items``, the sorted ids, as text, of
    the items that share a window with the document.

    A window is any ``window`` consecutive words of an item, or all words of a
    shorter one. Words are runs of ASCII letters, digits and non-ASCII
    characters, ``A-Z`` lower-cased. Null and empty texts, on either side, have
    no words and match nothing. An item without an id marks words but isn't
    listed. Repeated items count once. All rows and other columns stay.
    """
    docs, spark = docs.drop(name), docs.sparkSession
    text, n_words, spans, items = (free_name(docs, c) for c in ("text_searched", "n_words", "spans", "items"))
    out = docs.withColumns({
        text: F.col(text_col).cast("string"), n_words: F.lit(0).cast("long"),
        spans: F.array().cast("array<struct<first:bigint,words:bigint>>"), items: F.array().cast("array<string>")})
    schema, passes = out.schema, 0
    for block in _blocks(benchmark.select(F.col(item_col).cast("string"),
                                          F.col(item_text_col).cast("string")), window):
        out = out.mapInArrow(_search(spark.sparkContext.broadcast(block), text, n_words, spans, items), schema)
        passes += 1
    if passes > 1:
        out = out.withColumns({spans: _merged(spans), items: F.array_sort(F.array_distinct(items))})
    return out.withColumn(name, F.struct(
        F.col(n_words).alias("n_words"), F.col(spans).alias("spans"), F.col(items).alias("items"))).drop(
        text, n_words, spans, items)


def _merged(spans: str) -> Column:
    """Join overlapping and touching spans of several passes."""
    end = lambda s: s["first"] + s["words"]
    def step(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"),
                          (F.greatest(end(last), end(span)) - last["first"]).alias("words"))
        return F.when((F.size(done) > 0) & (span["first"] <= end(last)),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), step)


def _blocks(items: DataFrame, window: int) -> Iterator[Windows]:
    """Read the test items piece by piece into blocks of bounded size.

    There is always one block, which also counts the documents' words.
    """
    found: dict[bytes, set[str]] = {}
    for item, text in items.toLocalIterator():
        hashes = hash_words(pa.array([text], pa.string()), ALNUM_WORDS).hashes
        n = min(window, len(hashes))
        for i in range(len(hashes) - n + 1 if n else 0):
            found.setdefault(hashes[i:i + n].tobytes(), set()).update([item] if item is not None else [])
        if len(found) >= BLOCK_WINDOWS:
            yield _packed(found)
            found = {}
    yield _packed(found)


def _packed(found: dict[bytes, set[str]]) -> Windows:
    words, items = {}, {}
    for n in sorted({len(k) // 8 for k in found}):
        keys = [k for k in found if len(k) == 8 * n]
        words[n] = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, n)
        items[n] = [sorted(found[k]) for k in keys]
    return Windows(words, items)


class SuffixArray:
    """All suffixes of a run of documents in word order.

    Words are numbered from 1 by hash; a 0 ends each document, so no match
    runs on into the next one.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray, depth: int):
        """``first`` has each document's first word; order holds for ``depth`` words."""
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        docs = len(first) - 1
        self.doc_starts = first + np.arange(docs + 1)
        self.words = np.zeros(len(hashes) + docs + depth, np.int64)
        self.words[np.arange(len(hashes)) + np.repeat(np.arange(docs), np.diff(first))] = numbers + 1
        n = len(hashes) + docs
        # The first words make one sort key; suffixes that tie are then ranked
        # by the ranks of the suffixes that follow, twice as deep each time.
        self.base = len(self.vocabulary) + 1
        self.lead = 3 if self.base < 1 << 21 else 2
        key = self.words[:n]
        for i in range(1, self.lead):
            key = key * self.base + self.words[i:n + i]
        order = np.argsort(key)
        self.keys = key[order]
        self.order, done = order, self.lead
        new = np.concatenate(([True], self.keys[1:] != self.keys[:-1]))
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
        while done < depth:
            at = np.flatnonzero(~new | np.concatenate((~new[1:], [False])))
            if not len(at):
                break
            places = order[at]
            group, after = rank[places], rank[np.minimum(places + done, n)]
            by = np.lexsort((after, group))
            order[at] = places[by]
            group, after = group[by], after[by]
            split = np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])))
            new[at] = split
            rank[order[at]] = at[np.flatnonzero(split)[np.cumsum(split) - 1]] + 1
            done *= 2

    def ranges(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the array whose suffixes start with each row of word hashes."""
        place = np.minimum(np.searchsorted(self.vocabulary, sought), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == sought
        numbers, n = np.where(known, place + 1, -1), sought.shape[1]
        low = sum(numbers[:, i] * self.base ** (self.lead - 1 - i) for i in range(min(n, self.lead)))
        lo = np.searchsorted(self.keys, low)
        hi = np.searchsorted(self.keys, low + self.base ** max(0, self.lead - n))
        hi = np.where(known.all(1), hi, lo)
        for i in range(self.lead, n):
            left = np.flatnonzero(hi > lo)
            if not len(left):
                break
            want = numbers[left, i]
            lo[left], hi[left] = (self._bound(lo[left], hi[left], i, want),
                                  self._bound(lo[left], hi[left], i, want + 1))
        return lo, hi

    def _bound(self, lo: np.ndarray, hi: np.ndarray, depth: int, want: np.ndarray) -> np.ndarray:
        """First place in each range whose word at ``depth`` is at least ``want``."""
        lo, hi = lo.copy(), hi.copy()
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            less = self.words[self.order[np.minimum(mid, len(self.order) - 1)] + depth] < want
            lo, hi = np.where(open_ & less, mid + 1, lo), np.where(open_ & ~less, mid, hi)
        return lo


def _search(block: Broadcast, text: str, n_words: str, spans: str, items: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = block.value
        for batch in chunks(batches, text, SHARD_BYTES):
            found = _matches(batch.column(text), windows)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns[n_words] = pa.array(found["n_words"], pa.int64())
            for column, new in ((spans, found["spans"]), (items, found["items"])):
                columns[column] = pa.array([[*old, *more] for old, more in zip(columns[column].to_pylist(), new)],
                                           columns[column].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return run


def _matches(texts: pa.Array, windows: Windows) -> dict[str, list]:
    """Word count, passages and item ids of each text of a shard."""
    pieces = [hash_words(piece.column(0), ALNUM_WORDS)
              for piece in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
    hashes = np.concatenate([p.hashes for p in pieces])
    counts = np.concatenate([np.diff(p.first) for p in pieces])
    spans: list[list] = [[] for _ in counts]
    items: list[set] = [set() for _ in counts]
    if len(hashes) and windows.words:
        array = SuffixArray(hashes, np.concatenate(([0], np.cumsum(counts))),
                            max(3, *windows.words))
        steps = np.zeros(len(array.words) + 1, np.int64)
        for n, sought in windows.words.items():
            lo, hi = array.ranges(sought)
            for w in np.flatnonzero(hi > lo):
                places = array.order[lo[w]:hi[w]]
                np.add.at(steps, places, 1)
                np.add.at(steps, places + n, -1)
                if windows.items[n][w]:
                    for doc in np.unique(np.searchsorted(array.doc_starts, places, "right") - 1):
                        items[doc].update(windows.items[n][w])
        hit = np.concatenate(([0], np.cumsum(steps) > 0, [0])).astype(np.int8)
        turns = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        for (start, end), doc in zip(turns, np.searchsorted(array.doc_starts, turns[:, 0], "right") - 1):
            spans[doc].append({"first": int(start - array.doc_starts[doc]), "words": int(end - start)})
    return {"n_words": counts, "spans": spans, "items": [sorted(x) for x in items]}
