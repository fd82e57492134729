"""Document quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of n-grams of whole
Unicode characters, whatever the script. n-grams of all trusted text are
counted in the tasks that read it and added up by n-gram; joins of the count
tables give the discounted probabilities, order by order. The model stays a
table: texts are packed into groups, each group's distinct n-grams are joined
with it, and what was found goes back to the group to score its texts. So both
the model and the text can grow with the number of machines.

An n-gram is stored as its last character and its context, the characters
before that, ``BITS`` bits each; a context of 0 means a single character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import free_name, small_side
from stockpulse.llm.text import chunks, give_back_memory, mix
from stockpulse.session import drop_work, save_work

ORDER, BITS = 4, 21
#: Trusted documents of a language that weigh as much as all others in its limit.
EVEN_TRUSTED = 5
#: Bytes of text scored at a time, and bytes that look up their n-grams together.
PIECE_BYTES, GROUP_BYTES = 1 << 19, 1 << 25

_LAST = (1 << BITS) - 1
_GAP = "\n" * (ORDER - 1)
_READINGS = ["perplexity", "left_out", "foreign"]


class Model(NamedTuple):
    """Natural logs of probabilities and backoff weights by n-gram.

    ``p_by`` and ``backoff_by`` tell whether a single trusted text (1), texts of
    a single language (2) or of several (3) have shown it.
    ``unknown`` is the log probability of any character that none has.
    """

    grams: DataFrame
    unknown: float
    path: str


class _Grams(NamedTuple):
    """Distinct n-grams of one order, and which of them ends at each character."""

    ids: np.ndarray
    context: np.ndarray
    last: np.ndarray


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts with gaps around them, and each text's range; null is empty."""
    found = [(t or b"").decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()]
    sizes = np.array([len(t) for t in found], np.int64)
    ends = np.cumsum(sizes + len(_GAP))
    joined = (_GAP + _GAP.join(found)).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32).astype(np.int64) + 1, ends - sizes, ends


def _grams(chars: np.ndarray) -> list[_Grams]:
    """n-grams of orders 1 to ``ORDER``; those at the very start have zeros in front."""
    single, _ = pd.factorize(chars)
    ids, context, found = single, np.zeros(len(chars), np.int64), []
    for order in range(1, ORDER + 1):
        if order > 1:
            before = np.concatenate(([-1], ids[:-1])) + 1
            ids, _ = pd.factorize(before * (single.max() + 1) + single)
            context = np.concatenate(([0], (context[:-1] << BITS) | chars[:-1]))
        at = np.zeros(ids.max() + 1, np.int64)
        at[ids] = np.arange(len(ids))
        found.append(_Grams(ids, context[at], chars[at]))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest n-grams, with the least and greatest key of their texts."""
    for batch in chunks(batches, limit=PIECE_BYTES):
        batch = batch.take(pa.array(np.argsort(batch.column("text_key").to_numpy())))
        chars, starts, ends = _read(batch.column("text"))
        text = np.repeat(np.arange(len(starts)), ends - starts)
        inside = np.arange(len(text)) + np.repeat(starts - np.cumsum(ends - starts) + (ends - starts), ends - starts)
        top = _grams(chars)[-1]
        ids = top.ids[inside]
        n = np.bincount(ids, minlength=len(top.last))
        low, high = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
        low[ids[::-1]], high[ids] = text[::-1], text
        keys, seen = batch.column("text_key").to_numpy(), n > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[seen]) for c in (top.context, top.last, n, keys[low], keys[high])],
            ["context", "last", "n", "low", "high"])


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")).where(F.length("text") > 0)


def _shown_by(low: str, high: str):
    """1 for one text, 2 for one language, 3 for several, from the range of text keys."""
    return F.when(F.expr(f"{low} = {high}"), 1).when(F.expr(f"{low} >> 32 = {high} >> 32"), 2).otherwise(3)


def train(trusted: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Learn the model from all trusted text; ``None`` without any text."""
    spark, ends = trusted.sparkSession, [F.min("low").alias("low"), F.max("high").alias("high")]
    # Keys of one language share their upper half, so that a range of keys shows if it spans several.
    lang = F.shiftleft(F.hash(F.col(f"`{lang_col}`")).cast("long"), 32)
    text = F.col(f"`{text_col}`").cast("string")
    keyed = trusted.select(lang.bitwiseOR(F.xxhash64(text).bitwiseAND(F.lit(2 ** 32 - 1))).alias("text_key"),
                           text.alias("text")).where(F.length("text") > 0)
    level, path = save_work(
        keyed.mapInArrow(_count, "context long, last long, n long, low long, high long")
        .groupBy("context", "last").agg(F.sum("n").alias("n"), *ends), "grams")
    paths, levels = [path], [level]
    if level.isEmpty():
        drop_work(spark, path)
        return None
    for order in range(ORDER - 1, 0, -1):
        # Below the top, what counts is how many different characters precede an n-gram.
        level, path = save_work(
            level.groupBy(_shorter(order).alias("context"), "last").agg(F.count("*").alias("n"), *ends), "grams")
        paths.append(path)
        levels.insert(0, level)
    lower, grams, unknown = None, [], 0.0
    for order, level in enumerate(levels, 1):
        seen = {r.n: r.grams for r in level.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
        one, two, more = _discounts([seen.get(i, 0) for i in (1, 2, 3, 4)])
        level = level.withColumn("cut", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))
        contexts = level.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("backoff"),
            *ends).withColumn(
            "backoff_by", _shown_by("low", "high")).drop("low", "high")
        share = (F.col("n") - F.col("cut")) / F.col("total")
        by = _shown_by("low", "high").alias("p_by")
        if order == 1:
            # Characters that no trusted text has count as one more character.
            whole = contexts.first()
            rest = whole.backoff / (level.count() + 1)
            unknown = math.log(rest)
            level = level.select("context", "last", ((F.col("n") - F.col("cut")) / whole.total + rest).alias("p"), by)
        else:
            level = level.join(contexts, "context").withColumn("shorter", _shorter(order - 1)).join(
                lower.select(F.col("context").alias("shorter"), "last", F.col("p").alias("lower")),
                ["shorter", "last"]).select(
                "context", "last", (share + F.col("backoff") * F.col("lower")).alias("p"), by)
            grams.append(contexts.select(
                F.shiftright("context", BITS).alias("context"), F.col("context").bitwiseAND(_LAST).alias("last"),
                F.log("backoff").cast("float").alias("backoff"), "backoff_by"))
        lower, path = save_work(level, "gram-shares")
        paths.append(path)
        grams.append(lower.select("context", "last", F.log("p").cast("float").alias("p"), "p_by"))
    table = grams[0]
    for more in grams[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    table, path = save_work(table.groupBy("context", "last").agg(
        *[F.max(c).alias(c) for c in ("p", "p_by", "backoff", "backoff_by")]), "model")
    drop_work(spark, *paths)
    return Model(table, unknown, path)


def _shorter(order: int):
    """Context of an n-gram's last ``order`` characters."""
    return F.col("context").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1).cast("long"))


def _discounts(grams: list[int]) -> list[float]:
    """Discounts of n-grams seen once, twice and more often, from how many there are.

    ``grams`` has the number of n-grams seen 1 to 4 times. Too few of them
    make the estimate fail; a discount then stays between 0.1 and the count.
    """
    share = grams[0] / max(grams[0] + 2 * grams[1], 1)
    found = [n - (n + 1) * share * grams[n] / max(grams[n - 1], 1) for n in (1, 2, 3)]
    return [float(min(max(d, 0.1), n - 0.1)) for n, d in enumerate(found, 1)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of about ``GROUP_BYTES`` of text, as compressed pieces."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    group, pieces, size = TaskContext.get().partitionId() << 32, [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([group]), pa.array([pieces], pa.list_(pa.binary()))], ["group", "pieces"])

    for batch in chunks(batches, limit=PIECE_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        pieces.append(sink.getvalue().to_pybytes())
        size += batch.column("text").nbytes
        if size >= GROUP_BYTES:
            yield packed()
            group, pieces, size = group + 1, [], 0
    if pieces:
        yield packed()


def _unpack(piece: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(piece).read_next_batch()


def _keys(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(mix(context) + last.astype(np.uint64))


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of all orders of each group."""
    for batch in batches:
        for group, pieces in zip(batch.column("group").to_pylist(), batch.column("pieces")):
            known = np.zeros(0, np.uint64)
            for piece in pieces:
                levels = _grams(_read(_unpack(piece.as_py()).column("text"))[0])
                context, last = (np.concatenate([getattr(g, c) for g in levels]) for c in ("context", "last"))
                keys = _keys(context, last)
                new = ~np.isin(keys, known)
                known = np.concatenate((known, keys[new]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(new.sum(), group, np.int64)), pa.array(context[new]), pa.array(last[new])],
                    ["group", "context", "last"])


def _values(levels: list[_Grams], keys: np.ndarray, p: np.ndarray, backoff: np.ndarray, unknown: float) -> np.ndarray:
    """Log probability of each character after those before it; NaN in ``p`` and ``backoff`` is unseen."""
    value = weight = None
    for grams in levels:
        sought = _keys(grams.context, grams.last)
        at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
        there = keys[at] == sought
        found = np.where(there, p[at], np.nan)[grams.ids]
        less = unknown if value is None else value + weight
        value = np.where(np.isnan(found), less, found)
        after = np.nan_to_num(np.where(there, backoff[at], 0.0))[grams.ids]
        weight = np.concatenate(([0.0], after[:-1]))
    return value


def perplexities(model: Model, texts: DataFrame) -> DataFrame:
    """Perplexity per character of each text, by ``text_key``.

    ``perplexity`` uses the whole model. ``left_out`` ignores what only one
    trusted text has shown: how a trusted text reads to a model without it.
    ``foreign`` ignores what only one language has shown: how a trusted text
    reads to a model that doesn't know its language.
    """
    spark, unknown = texts.sparkSession, model.unknown

    def score(groups: pa.Table, found: pa.Table) -> pa.Table:
        context, last, p, backoff, p_by, backoff_by = (
            found.column(c).to_numpy() for c in ("context", "last", "p", "backoff", "p_by", "backoff_by"))
        # One entry that no n-gram has stands in for an empty table.
        keys = np.concatenate((_keys(context, last), np.array([2 ** 64 - 1], np.uint64)))
        order = np.argsort(keys)
        tables = [[np.append(np.where(by <= hidden, np.nan, values), np.nan).astype(np.float32)[order]
                   for values, by in ((p, p_by), (backoff, backoff_by))] for hidden in range(3)]
        keys, rows = keys[order], []
        for pieces in groups.column("pieces"):
            for piece in pieces:
                batch = _unpack(piece.as_py())
                chars, starts, ends = _read(batch.column("text"))
                levels, scores = _grams(chars), []
                for table in tables:
                    sums = np.concatenate(([0.0], np.cumsum(_values(levels, keys, *table, unknown), dtype=np.float64)))
                    scores.append(pa.array(np.exp((sums[starts] - sums[ends]) / (ends - starts))))
                rows.append(pa.table([batch.column("text_key"), *scores], ["text_key", *_READINGS]))
        give_back_memory()
        return pa.concat_tables(rows)

    packed, at_packed = save_work(texts.mapInArrow(_pack, "group long, pieces array<binary>"), "packed")
    found = packed.mapInArrow(_wanted, "group long, context long, last long").join(model.grams, ["context", "last"])
    scores, _ = save_work(
        packed.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(
            score, "text_key long, perplexity double, left_out double, foreign double")
        .groupBy("text_key").agg(*[F.max(c).alias(c) for c in _READINGS]), "scores")
    drop_work(spark, at_packed)
    return scores


def judge(docs: DataFrame, trusted: DataFrame, name: str = "quality", text_col: str = "text",
          lang_col: str = "lang", quantile: float = 0.99) -> DataFrame:
    """Add a struct column ``name`` with ``perplexity``, ``limit`` and ``keep``.

    ``trusted`` holds text to learn from, with the same text and language
    columns. A language's ``limit`` is the ``quantile`` of the perplexities of
    its trusted documents, each read as if it had not been learned from; a null
    language is one of its own. A document is kept unless its perplexity is
    above the limit. The fewer trusted documents a language has, the more its
    limit leans on that of all trusted documents, each read as if its language
    were unknown, since good text in a language that the model hardly knows
    reads like that; with ``n`` of them, its own limit weighs ``n / (n +
    EVEN_TRUSTED)`` on a log scale. Null and empty texts have no perplexity and
    aren't kept. If nothing is trusted, every text that isn't empty is kept. All
    rows and other columns stay.
    """
    spark = docs.sparkSession
    model = train(trusted, text_col, lang_col)
    none = F.lit(None).cast("double")
    if model is None:
        return docs.withColumn(name, F.struct(none.alias("perplexity"), none.alias("limit"), (
            F.coalesce(F.length(text_col), F.lit(0)) > 0).alias("keep")))
    scores = perplexities(model, _texts(docs, text_col))
    # Trusted text needn't be among the documents.
    others = _texts(trusted, text_col).join(small_side(scores.select("text_key")), "text_key", "left_anti")
    known = scores if others.isEmpty() else scores.unionByName(perplexities(model, others))
    drop_work(spark, model.path)
    text_key = F.xxhash64(F.col(f"`{text_col}`").cast("string"))
    read, at_read = save_work(
        trusted.select(F.col(lang_col).alias("limit_lang"), text_key.alias("text_key"))
        .join(small_side(known), "text_key").select("limit_lang", "left_out", "foreign"), "trusted")
    highest = lambda reading: F.percentile_approx(reading, quantile, 10_000).alias("limit")
    overall, share = F.lit(read.agg(highest("foreign")).first().limit), F.col("n") / (F.col("n") + EVEN_TRUSTED)
    limits, _ = save_work(read.groupBy("limit_lang").agg(highest("left_out"), F.count("*").alias("n")).select(
        "limit_lang", (F.pow("limit", share) * F.pow(overall, 1 - share)).alias("limit")), "limits")
    drop_work(spark, at_read)
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c != name]
    key, p, limit = free_name(docs, "text_key"), F.col("s.perplexity"), F.coalesce("l.limit", overall)
    return docs.withColumn(key, text_key).alias("d").join(
        small_side(scores).alias("s"), F.col(f"d.`{key}`") == F.col("s.text_key"), "left").join(
        F.broadcast(limits).alias("l"), F.col(f"d.`{lang_col}`").eqNullSafe(F.col("l.limit_lang")), "left").select(
        *columns, F.struct(p.alias("perplexity"), limit.alias("limit"), (
            p.isNotNull() & (p <= limit)).alias("keep")).alias(name))
