"""Severity models: a seeded random-forest regressor and a logistic fatality classifier.

Model fits are the only eager steps.  Their input derives from a written
current crash table, so each training pass re-reads compact Parquet, and a
lost executor recomputes from that table rather than from the raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.features import _ALL_ENV_CTE, SPLIT_SQL, TEST, TRAIN

FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = 42
# Training partitions.
TRAIN_PARTITIONS = 64


def deterministic_layout(df: DataFrame, partitions: int = TRAIN_PARTITIONS) -> DataFrame:
    """Hash-partition by crash key into a fixed number of partitions, sorted by key.

    Spark's forest draws bootstrap samples per partition in row order, so a
    fixed layout is what makes a seeded forest repeat on any cluster.
    """
    return df.repartition(partitions, schema.KEY).sortWithinPartitions(schema.KEY)


def fit_severity_forest(
    train: DataFrame, seed: int = FOREST_SEED, partitions: int = TRAIN_PARTITIONS
) -> RandomForestRegressionModel:
    """20 bootstrap trees, depth at most 5, 32 bins, variance impurity, fixed seed.

    ``partitions`` is part of what the seed stands for: another number gives
    other bootstrap samples.  Raise it for more training rows than fit 64 tasks.
    """
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        maxBins=FOREST_BINS,
        impurity="variance",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="auto",
        seed=seed,
    )
    return forest.fit(deterministic_layout(train.select(schema.KEY, "features", "label"), partitions))


def forest_summary(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """One row per tree: its id, depth and node count (model metadata, a few rows)."""
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_id int, depth int, num_nodes int")


def score_forest(model: RandomForestRegressionModel, test: DataFrame) -> DataFrame:
    """Forest predictions for the test rows: the mean of the tree outputs."""
    return model.transform(test).select(schema.KEY, "label", "prediction")


@dataclass(frozen=True)
class LevelLogit:
    """A fitted logistic model of a binary label on a 0/1 level index.

    With one categorical feature the maximum-likelihood logistic regression
    (unpenalised, with intercept) is exactly the per-level log-odds of the
    training label: intercept = logit(p_0), coefficient = logit(p_1) -
    logit(p_0).  One grouped aggregate gives it, where an iterative optimiser
    would scan the training rows dozens of times and still stop short of the
    optimum when fatal crashes are rare.  A level without both classes has no
    finite optimum; its parameters are None.
    """

    intercept: float | None
    coefficient: float | None
    feature: str = "environment_index"

    def probability(self) -> Column:
        if self.intercept is None or self.coefficient is None:
            return F.lit(None).cast("double")
        margin = F.lit(self.intercept) + F.lit(self.coefficient) * F.col(self.feature)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _logit(p: Column) -> Column:
    return F.ln(F.try_divide(p, F.lit(1.0) - p))


def fit_fatality_logistic(train: DataFrame, feature: str = "environment_index") -> LevelLogit:
    """Fit the fatality classifier on the training rows (label 0/1, feature a 0/1 index)."""
    rates = train.groupBy(feature).agg(F.avg("label").alias("p"))
    fitted = rates.agg(
        _logit(F.max(F.when(F.col(feature) == 0.0, F.col("p")))).alias("b0"),
        _logit(F.max(F.when(F.col(feature) == 1.0, F.col("p")))).alias("b1"),
    ).first()
    b0, b1 = fitted["b0"], fitted["b1"]
    coefficient = None if b0 is None or b1 is None else b1 - b0
    return LevelLogit(b0, coefficient, feature)


def logistic_parameters(spark: SparkSession, model: LevelLogit) -> DataFrame:
    return spark.createDataFrame([(model.intercept, model.coefficient)], "intercept double, coefficient double")


def score_logistic(model: LevelLogit, test: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of a fatal crash and the 0/1 prediction (1.0 when above the threshold)."""
    probability = model.probability()
    return test.select(
        schema.KEY,
        "label",
        probability.alias("probability"),
        F.when(probability > threshold, 1.0).otherwise(0.0).alias("prediction"),
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TRAIN)


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TEST)


# Expected-result SQL (DuckDB).  The one-feature logistic fit has a closed form:
# with p_v the training fatality rate at index v, the intercept is logit(p_0)
# and the coefficient logit(p_1) - logit(p_0).
CLASSIFICATION_CTE = _ALL_ENV_CTE + (
    ", data AS (SELECT d.collision_id, CAST(ea.i AS DOUBLE) AS x, CAST(d.severity_label AS DOUBLE) AS label, "
    + SPLIT_SQL
    + " AS split FROM derived d JOIN ea USING (environmental_condition)),\n"
    "rates AS (SELECT x, avg(label) AS p FROM data WHERE split = 'train' GROUP BY x),\n"
    "fit AS (SELECT ln(p0 / (1 - p0)) AS intercept, ln(p1 / (1 - p1)) - ln(p0 / (1 - p0)) AS coefficient "
    "FROM (SELECT max(p) FILTER (WHERE x = 0) AS p0, max(p) FILTER (WHERE x = 1) AS p1 FROM rates)),\n"
    "pred AS (SELECT d.collision_id, d.label, 1 / (1 + exp(-(f.intercept + f.coefficient * d.x))) AS probability "
    "FROM data d, fit f WHERE d.split = 'test'),\n"
    "scored AS (SELECT *, CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM pred)\n"
)

FATALITY_LOGISTIC_FIT_SQL = CLASSIFICATION_CTE + "SELECT intercept, coefficient FROM fit"

FATALITY_LOGISTIC_PREDICT_SQL = CLASSIFICATION_CTE + (
    "SELECT collision_id, label, probability, prediction FROM scored"
)
