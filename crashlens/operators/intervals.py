"""How certain the models' test metrics are: percentile intervals over resampled test rows.

A resample draws as many rows as there are, at random with replacement.  Rows
with equal values are interchangeable, so rows are counted by value and each
resample draws counts.  That is the same draw, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
PERCENTILES = [0.025, 0.975]
SEED = 42
SCHEMA = "metric string, n_test bigint, estimate double, lower double, upper double"
#: Squared errors that differ by less than this share are counted together.
_STEPS_PER_DOUBLING = 256
_AT_ONCE = 200


def _draws(counts: np.ndarray) -> np.ndarray:
    """Blocks of resamples: how often each value is drawn in each."""
    rng, n = np.random.default_rng(SEED), int(counts.sum())
    for first in range(0, RESAMPLES, _AT_ONCE):
        yield rng.multinomial(n, counts / n, size=min(_AT_ONCE, RESAMPLES - first)).astype(float)


def _row(name: str, n: int, estimate: float, resampled: np.ndarray) -> tuple:
    if not n or np.isnan(estimate):
        return name, n, None, None, None
    known = resampled[~np.isnan(resampled)]
    lower, upper = np.quantile(known, PERCENTILES, method="inverted_cdf")
    return name, n, float(estimate), float(lower), float(upper)


def rmse_interval(predictions: DataFrame) -> tuple:
    """The root mean squared error of (label, prediction) rows with its interval.

    Squared errors are counted in steps of a fixed share of their size, so a
    few thousand counts stand for any number of rows.
    """
    squared = F.pow(F.col("label") - F.col("prediction"), F.lit(2))
    step = F.floor(F.log2("squared") * _STEPS_PER_DOUBLING)
    steps = predictions.select(squared.alias("squared")).groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("squared").alias("mean")
    ).toPandas().sort_values("step", na_position="first")
    n, mean = steps["n"].to_numpy(dtype=np.int64), steps["mean"].to_numpy(dtype=float)
    total = int(n.sum())
    if not total:
        return "rmse", 0, None, None, None
    resampled = np.concatenate([np.sqrt(drawn @ mean / total) for drawn in _draws(n)])
    return _row("rmse", total, float(np.sqrt(n @ mean / total)), resampled)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b > 0)


def classifier_metrics(drawn: np.ndarray, label: np.ndarray, prediction: np.ndarray) -> dict[str, np.ndarray]:
    """Each metric for every row of ``drawn``, the counts of (score, label, prediction) cells in score order.

    Cells of one score must stand together, as ``level`` in :func:`classifier_intervals` has them.
    """
    n = drawn.sum(axis=1)
    precision = np.zeros(len(drawn))
    for c in (0.0, 1.0):
        hit, guessed = drawn[:, (label == c) & (prediction == c)].sum(axis=1), drawn[:, prediction == c].sum(axis=1)
        precision += np.nan_to_num(_ratio(hit, guessed)) * drawn[:, label == c].sum(axis=1)
    accuracy = _ratio(drawn[:, label == prediction].sum(axis=1), n)
    return {"accuracy": accuracy, "weighted_precision": _ratio(precision, n), "weighted_recall": accuracy}


def _auc(drawn: np.ndarray, label: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The chance that a positive row scores above a negative one, ties counting one half."""
    of_level = (level[:, None] == np.arange(level.max(initial=0) + 1)).astype(float)
    positive, negative = (drawn * (label == 1)) @ of_level, (drawn * (label == 0)) @ of_level
    below = np.cumsum(negative, axis=1) - negative
    return _ratio((positive * (below + negative / 2)).sum(axis=1), positive.sum(axis=1) * negative.sum(axis=1))


def classifier_intervals(predictions: DataFrame) -> list[tuple]:
    """AUC, accuracy, weighted precision and recall of (label, probability, prediction) rows, with intervals.

    Meant for a classifier with few distinct probabilities, since one count is
    kept for each.
    """
    cells = predictions.groupBy("probability", "label", "prediction").agg(F.count(F.lit(1)).alias("n")).toPandas()
    cells = cells.sort_values(["probability", "label", "prediction"], na_position="first")
    label, prediction = cells["label"].to_numpy(dtype=float), cells["prediction"].to_numpy(dtype=float)
    counts = cells["n"].to_numpy(dtype=np.int64)
    level = cells["probability"].astype(float).fillna(-1.0).rank(method="dense").to_numpy(dtype=int) - 1

    def metrics(drawn: np.ndarray) -> dict[str, np.ndarray]:
        return {"roc_auc": _auc(drawn, label, level), **classifier_metrics(drawn, label, prediction)}

    total = int(counts.sum())
    if not total:
        return [(name, 0, None, None, None) for name in ("roc_auc", "accuracy", "weighted_precision", "weighted_recall")]
    blocks = [metrics(drawn) for drawn in _draws(counts)]
    return [
        _row(name, total, float(value[0]), np.concatenate([b[name] for b in blocks]))
        for name, value in metrics(counts[None, :].astype(float)).items()
    ]
