"""Exact per-row feature attributions (TreeSHAP) for boosted trees, on Spark.

The value of a feature subset S for one tree follows each tree path, taking
the row's branch at splits on known features and averaging the branches of
unknown features by training cover (Lundberg, Erion and Lee, "Consistent
Individualized Feature Attribution for Tree Ensembles", 2018). That value is
linear in the leaves, and each leaf's term is a product over the features
on its path of ``o_j`` (the row follows every split on j) when j is known or
``z_j`` (product of cover fractions of those splits) when it is not. The
Shapley value of such a product game has a closed form:

    phi_i = value_leaf * (o_i - z_i) * sum_k c_k * k! (d - k - 1)! / d!

where ``c_k`` is the coefficient of t^k in prod_{j != i} (z_j + o_j t) and d
is the number of distinct features on the path. A row enters only by which of
these features it follows, so each leaf's values are worked out once for all
``2 ** d`` patterns and looked up for a whole Arrow batch of rows at once: about
``trees x leaves x depth`` vector operations per batch. Rows are explained
in parallel by ``mapInPandas``; the model arrays are broadcast (their size is
bounded by the model settings).
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockpulse.operators.boosting import TreeArrays
from stockpulse.schemas import FEATURE_COLUMNS

ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("shap", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
])


def _leaf_terms(arrays: TreeArrays):
    """Per leaf: the steps on each distinct path feature, and the attributions of every pattern.

    A pattern says which of the ``d`` features a row follows to the leaf; bit ``k`` is the ``k``-th one's.
    """
    terms = []
    for _t, path, leaf in arrays.leaf_paths:
        steps: dict[int, list] = {}
        ratios: dict[int, float] = {}
        for _node, feat, thr, goes_left, ratio in path:
            steps.setdefault(feat, []).append((thr, goes_left))
            ratios[feat] = ratios.get(feat, 1.0) * ratio
        if arrays.value[leaf] != 0.0 and steps:
            terms.append((steps, _pattern_values(arrays.value[leaf], list(ratios.values()))))
    return terms


def _pattern_values(value: float, z: list[float]) -> np.ndarray:
    """Attribution of each feature (rows) in each of the ``2 ** d`` patterns (columns)."""
    d = len(z)
    o = (np.arange(2 ** d) >> np.arange(d)[:, None] & 1).astype(float)
    weights = [factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)]
    out = np.empty((d, 2 ** d))
    for i in range(d):
        coeffs = np.zeros((d, 2 ** d))
        coeffs[0] = 1.0
        for j in range(d):
            if j != i:
                coeffs[1:] = coeffs[1:] * z[j] + coeffs[:-1] * o[j]
                coeffs[0] *= z[j]
        out[i] = value * (o[i] - z[i]) * sum(c * w for c, w in zip(coeffs, weights))
    return out


def shap_matrix(arrays: TreeArrays, x: np.ndarray, terms=None) -> np.ndarray:
    """Attributions of every row (rows x features) to the log-odds output."""
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros(columns.shape)
    for steps, values in _leaf_terms(arrays) if terms is None else terms:
        pattern = np.zeros(len(x), np.intp)
        for k, (j, splits) in enumerate(steps.items()):
            follow = np.ones(len(x), dtype=bool)
            for thr, goes_left in splits:
                side = columns[j] <= thr
                follow &= side if goes_left else ~side
            pattern |= follow.astype(np.intp) << k
        for j, value in zip(steps, values):
            phi[j] += value.take(pattern)
    return phi.T


def explain(rows: DataFrame, arrays: TreeArrays, features=FEATURE_COLUMNS) -> DataFrame:
    """Long table ``(symbol, date, feature, value, shap, base_value)`` per row."""
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(arrays)
    names = list(features)
    base = arrays.expected_value()

    def explain_batches(batches):
        local, terms = model.value, None
        for pdf in batches:
            if pdf.empty:
                continue
            terms = _leaf_terms(local) if terms is None else terms
            x = pdf[names].to_numpy(dtype=float)
            phi = shap_matrix(local, x, terms)
            n = len(pdf)
            yield pd.DataFrame({
                "symbol": np.repeat(pdf["symbol"].to_numpy(), len(names)),
                "date": np.repeat(pdf["date"].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), n),
                "value": x.reshape(-1),
                "shap": phi.reshape(-1),
                "base_value": np.full(n * len(names), base),
            })

    # Rows are few bytes but much work: spread them over all slots.
    spread = rows.select("symbol", "date", *names).repartition(spark.sparkContext.defaultParallelism, "symbol", "date")
    return spread.mapInPandas(explain_batches, ATTRIBUTION_SCHEMA)
