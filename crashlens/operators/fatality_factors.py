"""Which circumstances make a crash more likely to be fatal, each adjusted for the others.

The features of a crash are all 0 or 1, so crashes with equal features are
interchangeable: a model needs only how many crashes each combination has, and
how many of them were fatal.  One grouped count gives that, at most 48
combinations, and every fit works on the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import bands
from crashlens.functions.parsing import trimmed_upper
from crashlens.functions.search import ROAD_SURFACE, factor_matches
from crashlens.operators import features

BOROUGHS = ["brooklyn", "queens", "manhattan", "bronx", "staten island"]
CONTEXT = ["dawn", "dusk", "night", "road_surface", *BOROUGHS]
ENVIRONMENT = ["dark"]
#: Weight of the squared coefficients in the fitted mean loss; it keeps them finite.
PENALTY = 0.000005
FOLDS = 5


class SingleLabelError(ValueError):
    """Training crashes are all fatal or all non-fatal."""


def _conditions() -> dict[str, Column]:
    lighting, borough = bands.lighting_condition(), trimmed_upper("borough")
    found = {
        "dawn": lighting == bands.DAWN,
        "dusk": lighting == bands.DUSK,
        "night": lighting == bands.NIGHT,
        "road_surface": factor_matches(ROAD_SURFACE),
        "dark": bands.environmental_condition() == bands.ENV_NIGHT,
    }
    return found | {b: F.coalesce(borough == b.upper(), F.lit(False)) for b in BOROUGHS}


def feature_counts(current: DataFrame, **groups: Column) -> pd.DataFrame:
    """Crashes (``n``) and fatal ones (``fatal``) for each combination of features and ``groups``."""
    keys = [c.cast("int").alias(name) for name, c in (_conditions() | groups).items()]
    counts = current.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(bands.severity_label()).alias("fatal"))
    return counts.toPandas().astype("int64")


def fold_of(key: str = schema.KEY, seed: int = features.DEFAULT_SEED) -> Column:
    """The fold of a crash, 0 to 4, by the hash that also gives the train/test split."""
    return features.hash_number(key, seed) % FOLDS


@dataclass(frozen=True)
class OddsModel:
    """A logistic model of a fatal crash on 0/1 features."""

    features: list[str]
    intercept: float
    coefficients: np.ndarray

    def margins(self, counts: pd.DataFrame) -> np.ndarray:
        return self.intercept + counts[self.features].to_numpy(dtype=float) @ self.coefficients

    def table(self, spark: SparkSession) -> DataFrame:
        """(feature, coefficient), with the intercept under ``(intercept)``."""
        rows = [("(intercept)", self.intercept), *zip(self.features, map(float, self.coefficients))]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def _losses(margin: np.ndarray, n: np.ndarray, fatal: np.ndarray) -> np.ndarray:
    """The negative log-likelihood of each combination's crashes."""
    return fatal * np.logaddexp(0, -margin) + (n - fatal) * np.logaddexp(0, margin)


def fit_odds(counts: pd.DataFrame, names: list[str], penalty: float = PENALTY) -> OddsModel:
    """Minimise the mean negative log-likelihood plus ``penalty`` times the sum of squared coefficients.

    The intercept is not penalised.  Newton's method with step halving, until
    no coefficient moves.  Raises :class:`SingleLabelError` without both labels.
    """
    n, fatal = counts["n"].to_numpy(dtype=float), counts["fatal"].to_numpy(dtype=float)
    total, rate = n.sum(), fatal.sum() / max(n.sum(), 1)
    if not 0 < rate < 1:
        raise SingleLabelError("cannot fit a fatality model: fatal and non-fatal crashes must both occur in training")
    x = np.column_stack([np.ones(len(counts)), counts[names].to_numpy(dtype=float)])
    weights = np.array([0.0, *[penalty] * len(names)])
    b = np.array([np.log(rate / (1 - rate)), *[0.0] * len(names)])

    def loss(b: np.ndarray) -> float:
        return _losses(x @ b, n, fatal).sum() / total + weights @ b**2

    for _ in range(1000):
        p = 1 / (1 + np.exp(-(x @ b)))
        gradient = x.T @ (n * p - fatal) / total + 2 * weights * b
        curvature = (x.T * (n * p * (1 - p) / total)) @ x + np.diag(2 * weights)
        step, now = np.linalg.lstsq(curvature, gradient, rcond=None)[0], loss(b)
        while loss(b - step) > now and np.abs(step).max() > 1e-12:
            step /= 2
        b = b - step
        if np.abs(step).max() < 1e-10:
            break
    return OddsModel(names, float(b[0]), b[1:])


def factor_odds(spark: SparkSession, counts: pd.DataFrame, model: OddsModel) -> DataFrame:
    """(feature, n_crashes, n_fatal, odds_ratio) for each feature of ``model``."""
    rows = [
        (name, int(counts["n"][counts[name] == 1].sum()), int(counts["fatal"][counts[name] == 1].sum()), float(np.exp(b)))
        for name, b in zip(model.features, model.coefficients)
    ]
    return spark.createDataFrame(rows, "feature string, n_crashes bigint, n_fatal bigint, odds_ratio double")


def _auc(score: np.ndarray, n: np.ndarray, fatal: np.ndarray) -> float | None:
    """The chance that a fatal crash scores above another one; ties count one half."""
    _, level = np.unique(score.round(9), return_inverse=True)
    positive, negative = np.bincount(level, fatal), np.bincount(level, n - fatal)
    if not positive.sum() or not negative.sum():
        return None
    below = np.cumsum(negative) - negative
    return float(positive @ (below + negative / 2) / positive.sum() / negative.sum())


def cross_validate(spark: SparkSession, counts: pd.DataFrame, models: dict[str, list[str]]) -> DataFrame:
    """(model, fold, n_test, n_fatal, log_loss, auc): each model fitted without a fold and tested on it.

    ``counts`` has a column ``fold``.  A fold without crashes has no loss and no AUC.
    """
    rows = []
    for name, used in models.items():
        for fold in range(FOLDS):
            model, test = fit_odds(counts[counts["fold"] != fold], used), counts[counts["fold"] == fold]
            n, fatal = test["n"].to_numpy(), test["fatal"].to_numpy()
            margin = model.margins(test)
            loss = float(_losses(margin, n, fatal).sum() / n.sum()) if n.sum() else None
            rows.append((name, fold, int(n.sum()), int(fatal.sum()), loss, _auc(margin, n, fatal)))
    return spark.createDataFrame(
        rows, "model string, fold int, n_test bigint, n_fatal bigint, log_loss double, auc double"
    )
