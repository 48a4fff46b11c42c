"""Feature preparation for the severity models, with Spark ML transformers.

Indexers are fitted before the split: the regressor's indexers over complete
cases only, the classifier's over all current crashes.  Fitting an indexer is one distributed count per label; only
the handful of labels reach the driver.  Train/test membership is a hash of
the crash key, so it never depends on partitioning or row order.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.derive import DERIVED_CTE

TRAIN, TEST = "train", "test"
DEFAULT_SEED = 42
TEST_PERCENT = 20

# Regression inputs, in vector slot order after one-hot encoding.
REGRESSION_NUMERIC = ["total_injured", "total_killed"]


class SingleLevelError(ValueError):
    """A band to be one-hot encoded has fewer than two levels."""


def fit_indexer(df: DataFrame, inputs: list[str], outputs: list[str]) -> StringIndexerModel:
    """Index labels by frequency: most frequent is 0.0, ties go to the smaller label."""
    return StringIndexer(inputCols=inputs, outputCols=outputs, stringOrderType="frequencyDesc").fit(df)


BANDS = ["lighting_condition", "environmental_condition"]
BAND_INDICES = ["lighting_index", "environment_index"]
BAND_VECTORS = ["lighting_ohe", "environment_ohe"]


def index_conditions(complete: DataFrame) -> DataFrame:
    """Lighting and environment indices, frequencies counted over the given rows only."""
    return fit_indexer(complete, BANDS, BAND_INDICES).transform(complete)


def _require_two_levels(indexed: DataFrame) -> None:
    for name in BAND_INDICES:
        levels = len(indexed.schema[name].metadata.get("ml_attr", {}).get("vals", []))
        if levels < 2:
            raise SingleLevelError(f"cannot one-hot encode {name}: {levels} level(s) present, at least two are needed")


def _one_hot_encoder() -> OneHotEncoder:
    return OneHotEncoder(inputCols=BAND_INDICES, outputCols=BAND_VECTORS, dropLast=True)


def one_hot_conditions(indexed: DataFrame) -> DataFrame:
    """One-hot vectors dropping the last level; a band with a single level is an error."""
    _require_two_levels(indexed)
    return _one_hot_encoder().fit(indexed).transform(indexed)


def fit_regression_encoders(complete: DataFrame) -> PipelineModel:
    """The steps from a complete case to its feature vector, fitted over the given rows.

    Kept together with a model, they give each band the index that it had in
    training.  A band that the rows lacked has no index; such a crash is
    skipped.
    """
    indexer = fit_indexer(complete, BANDS, BAND_INDICES).setHandleInvalid("skip")
    indexed = indexer.transform(complete)
    _require_two_levels(indexed)
    return PipelineModel([indexer, _one_hot_encoder().fit(indexed), _regression_assembler()])


def _regression_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[*BAND_VECTORS, *REGRESSION_NUMERIC], outputCol="features")


def regression_slots(encoders: PipelineModel) -> list[str]:
    """What each slot of the feature vector stands for: a band's label or a count's name."""
    lighting, environment = encoders.stages[0].labelsArray
    return [*lighting[:-1], *environment[:-1], *REGRESSION_NUMERIC]


def regression_features(encoded: DataFrame) -> DataFrame:
    """Feature vector: lighting one-hot, environment one-hot, total injured, total killed.

    total_killed contains the label's own value (persons killed); the leak is
    kept on purpose, so any error reported for this model is optimistic.
    """
    return with_severity(_regression_assembler().transform(encoded))


def with_severity(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("severity").cast("double"))


def index_environment(derived: DataFrame) -> DataFrame:
    """Environment index fitted over all given rows (all current crashes)."""
    return fit_indexer(derived, ["environmental_condition"], ["environment_index"]).transform(derived)


def classification_features(indexed: DataFrame) -> DataFrame:
    """One-slot feature holding the raw environment index, and the fatality label."""
    assembler = VectorAssembler(inputCols=["environment_index"], outputCol="features")
    return assembler.transform(indexed).withColumn("label", F.col("severity_label").cast("double"))


def hash_number(key: Column | str = schema.KEY, seed: int = DEFAULT_SEED) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as a number."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_of(key: Column | str = schema.KEY, seed: int = DEFAULT_SEED) -> Column:
    """'test' when the key's :func:`hash_number`, modulo 100, is at least 80."""
    bucket = hash_number(key, seed) % 100
    return F.when(bucket >= 100 - TEST_PERCENT, F.lit(TEST)).otherwise(F.lit(TRAIN))


def train_test_split(current: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return current.select(schema.KEY, split_of(schema.KEY, seed).alias("split"))


def as_array(vector_col: str) -> Column:
    return vector_to_array(F.col(vector_col)).alias(vector_col)


# Expected-result SQL (DuckDB).
_COMPLETE_CTE = DERIVED_CTE + (
    ", complete AS (SELECT * FROM derived WHERE severity IS NOT NULL AND total_injured IS NOT NULL "
    "AND total_killed IS NOT NULL),\n"
    "li AS (SELECT lighting_condition, row_number() OVER (ORDER BY count(*) DESC, lighting_condition) - 1 AS i "
    "FROM complete GROUP BY 1),\n"
    "ei AS (SELECT environmental_condition, row_number() OVER (ORDER BY count(*) DESC, environmental_condition) - 1 "
    "AS i FROM complete GROUP BY 1)\n"
)

INDEX_CONDITIONS_SQL = _COMPLETE_CTE + (
    "SELECT c.collision_id, c.lighting_condition, CAST(li.i AS DOUBLE) AS lighting_index, "
    "c.environmental_condition, CAST(ei.i AS DOUBLE) AS environment_index "
    "FROM complete c JOIN li USING (lighting_condition) JOIN ei USING (environmental_condition)"
)

ONE_HOT_CONDITIONS_SQL = _COMPLETE_CTE + (
    ", sizes AS (SELECT (SELECT count(*) FROM li) AS nl, (SELECT count(*) FROM ei) AS ne)\n"
    "SELECT c.collision_id, "
    "list_transform(range(nl - 1), lambda s: CASE WHEN s = li.i THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS lighting_vec, "
    "list_transform(range(ne - 1), lambda s: CASE WHEN s = ei.i THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS environment_vec "
    "FROM complete c JOIN li USING (lighting_condition) JOIN ei USING (environmental_condition), sizes"
)

REGRESSION_FEATURES_SQL = _COMPLETE_CTE + (
    ", sizes AS (SELECT (SELECT count(*) FROM li) AS nl, (SELECT count(*) FROM ei) AS ne)\n"
    "SELECT c.collision_id, "
    "list_concat(list_transform(range(nl - 1), lambda s: CASE WHEN s = li.i THEN 1.0 ELSE 0.0 END), "
    "list_transform(range(ne - 1), lambda s: CASE WHEN s = ei.i THEN 1.0 ELSE 0.0 END), "
    "[CAST(c.total_injured AS DOUBLE), CAST(c.total_killed AS DOUBLE)])::DOUBLE[] AS features, "
    "CAST(c.severity AS DOUBLE) AS label "
    "FROM complete c JOIN li USING (lighting_condition) JOIN ei USING (environmental_condition), sizes"
)

_ALL_ENV_CTE = DERIVED_CTE + (
    ", ea AS (SELECT environmental_condition, row_number() OVER (ORDER BY count(*) DESC, environmental_condition) - 1 "
    "AS i FROM derived GROUP BY 1)\n"
)

INDEX_ENVIRONMENT_SQL = _ALL_ENV_CTE + (
    "SELECT d.collision_id, d.environmental_condition, CAST(ea.i AS DOUBLE) AS environment_index "
    "FROM derived d JOIN ea USING (environmental_condition)"
)

CLASSIFICATION_FEATURES_SQL = _ALL_ENV_CTE + (
    "SELECT d.collision_id, [CAST(ea.i AS DOUBLE)] AS features, CAST(d.severity_label AS DOUBLE) AS label "
    "FROM derived d JOIN ea USING (environmental_condition)"
)

SPLIT_SQL = (
    "CASE WHEN CAST(concat('0x', substr(md5(concat('42:', CAST(collision_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 "
    ">= 80 THEN 'test' ELSE 'train' END"
)

TRAIN_TEST_SPLIT_SQL = DERIVED_CTE + "SELECT collision_id, " + SPLIT_SQL + " AS split FROM derived"
