"""Toxicity scores from weak supervision.

1. Terms (whole words and word beginnings) that a bounded sample of labelled
   documents links with toxicity form lexicons; with a few patterns they are
   voters, each of which marks a text, or not.
2. A generative label model estimates how often each voter is right, and how
   voters depend on each other, from their votes on all sampled texts. It
   turns votes into posterior labels.
3. A linear classifier learns the posterior labels from the terms, and scores
   every whole text in one pass, without moving it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import small_side
from stockpulse.llm.text import ALNUM_WORDS, chunks, hash_words
from stockpulse.session import drop_work, save_work

#: Labelled documents to learn from; of more, so many are drawn by hash.
SAMPLE = 20_000
#: A term is a whole word or its first bytes.
PREFIXES = (4, 5, 6)
#: Share of a term's documents that must be toxic, and lexicons for each kind of term.
PRECISION, LEXICONS = 0.8, 8
#: Correlation from which voters count as dependent and not as alike by chance.
CLOSE = 0.25


class Model(NamedTuple):
    """Linear classifier over terms, given by sorted hashes and their weights."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _kinds(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """First word of each text, and the term of each word by kind (0: none)."""
    words = hash_words(texts, ALNUM_WORDS)
    return words.first, [words.hashes.view(np.int64)] + [
        words.prefix_hashes(n).view(np.int64) for n in PREFIXES]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, with its label."""
    for batch in chunks(batches):
        first, kinds = _kinds(batch.column("text"))
        found = [np.unique(np.concatenate([k[lo:hi] for k in kinds])) for lo, hi in zip(first[:-1], first[1:])]
        offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))],
            ["label", "terms"])


def _held(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place in ``terms``) pairs of the known terms in each text."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, kinds = _kinds(texts)
    pairs = []
    for found in kinds:
        place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        at = np.flatnonzero(terms[place] == found)
        pairs.append((np.searchsorted(first, at, "right") - 1) * len(terms) + place[at])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // len(terms), pairs % len(terms)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model:
    """Train on up to about ``SAMPLE`` documents that have a label of 0 or 1.

    Null labels and labels without a document don't count; null texts are
    empty. Without any toxic or any clean text the model scores 0 everywhere.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    share = min(1.0, SAMPLE / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample, at_sample = save_work(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .join(small_side(drawn), "id").select("label", "text"), "labelled")
    n, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return Model(np.zeros(0, np.int64), np.zeros(0), -50.0)
    base = toxic / n
    terms, at_terms = save_work(
        sample.mapInArrow(_terms, "label int, terms array<long>").select("label", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"))
        .withColumn("p", F.col("toxic") / F.col("docs")).where((F.col("p") >= PRECISION) & (F.col("term") != 0))
        # The likelihood ratio must beat what the best term reaches by chance;
        # a text adds about twenty terms that others hold often enough to try.
        .where(2 * (F.col("toxic") * F.log(F.col("p") / base) + F.when(F.col("p") < 1, (
            F.col("docs") - F.col("toxic")) * F.log((1 - F.col("p")) / (1 - base))).otherwise(0))
            >= 2 * float(np.log(20 * n))).select("term"), "terms")
    known = np.sort(np.array([r.term for r in terms.collect()], np.int64))
    parts = sample.select("text").mapInArrow(_marks(known), "texts long, rows array<long>, places array<long>").collect()
    drop_work(spark, at_sample, at_terms)
    rows, places, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for texts, in_rows, in_places in parts:
        rows.append(np.array(in_rows, np.int64) + start)
        places.append(np.array(in_places, np.int64))
        start += texts
    rows, places = np.concatenate(rows), np.concatenate(places)
    votes = np.zeros((start, (1 + len(PREFIXES)) * LEXICONS), bool)
    votes[rows, places % votes.shape[1]] = True
    posterior = label_model(votes, base)
    return Model(known, *_fit(rows, places, len(known), posterior))


def _marks(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, places = _held(batch.column("text"), terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(batch)]), pa.array([rows]), pa.array([places])], ["texts", "rows", "places"])

    return run


def label_model(votes: np.ndarray, share: float, rounds: int = 25) -> np.ndarray:
    """Posterior probability of label 1 for each row of 0/1 votes.

    Estimates each voter's rate of votes in either class by expectation
    maximisation, without labels, from the expected ``share`` of 1. Voters that
    tend to agree within a class repeat each other: each counts for less by its
    correlations with the others.
    """
    votes = votes.astype(float)
    posterior = np.where(votes.any(1), 0.9, 0.01)
    for _ in range(rounds):
        rates, echo = [], np.zeros((votes.shape[1],) * 2)
        for weight in (1 - posterior, posterior):
            total = weight.sum() + 1
            rate = (weight @ votes + 0.5 * votes.mean(0)) / total
            off = (votes - rate) * np.sqrt(weight)[:, None]
            cov = off.T @ off / total
            spread = np.sqrt(np.diag(cov)) + 1e-9
            close = np.abs(cov / spread / spread[:, None])
            echo += np.where(close >= CLOSE, close, 0) / 2
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
        counts_for = 1 / np.maximum(echo.sum(0), 1)
        clean, toxic = rates
        odds = np.log(share / (1 - share)) + votes @ (counts_for * np.log(toxic / clean)) + (
            1 - votes) @ (counts_for * np.log((1 - toxic) / (1 - clean)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _fit(rows: np.ndarray, places: np.ndarray, terms: int, target: np.ndarray,
         steps: int = 500, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression of soft targets on the terms that each row holds."""
    weights, bias, n = np.zeros(terms), 0.0, len(target)
    scale = np.bincount(places, minlength=terms) / n + 1e-3
    for _ in range(steps):
        odds = bias + np.bincount(rows, weights[places], n)
        miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        weights -= 0.5 * (np.bincount(places, miss[rows], terms) / n + decay * weights) / scale
        bias -= 2 * miss.mean()
    return weights, float(bias)


def toxicity(model: Model, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts hold no terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for batch in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            rows, places = _held(batch.column("text"), model.terms)
            odds = model.bias + np.bincount(rows, model.weights[places], len(batch))
            found.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        return pa.array(np.concatenate(found))

    return score(text)
