"""Model training plans: features, split, fit, score and evaluate.

Plans take the current crashes as a written table (the jobs and analyses pass
one), so every fitting and scoring pass re-reads compact Parquet plus a
projection, never the raw text.  Fitted models stay in memory for scoring and
can be saved with :func:`save_model` by callers that keep them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators import derive, features, metrics, models


def complete_case_table(current: DataFrame) -> DataFrame:
    """Complete cases of the analysis table (a projection and filter of ``current``)."""
    return derive.complete_cases(derive.derived_crash_table(current))


def regression_dataset(complete: DataFrame, seed: int = features.DEFAULT_SEED) -> DataFrame:
    """Complete cases with indices, one-hot vectors, the feature vector, label and split."""
    return _encoded(complete, features.fit_regression_encoders(complete), seed)


def _encoded(complete: DataFrame, encoders: PipelineModel, seed: int) -> DataFrame:
    return features.with_severity(encoders.transform(complete)).withColumn("split", features.split_of(schema.KEY, seed))


def classification_dataset(current: DataFrame, seed: int = features.DEFAULT_SEED) -> DataFrame:
    """All current crashes with the environment index, one-slot feature, label and split."""
    derived = derive.derived_crash_table(current)
    indexed = features.index_environment(derived)
    return features.classification_features(indexed).withColumn("split", features.split_of(schema.KEY, seed))


@dataclass
class SeverityRegression:
    dataset: DataFrame
    encoders: PipelineModel
    model: RandomForestRegressionModel
    predictions: DataFrame

    def pipeline(self) -> PipelineModel:
        """The encoders and the forest as one model that scores complete cases."""
        return PipelineModel([*self.encoders.stages, self.model])

    def importances(self, spark: SparkSession) -> DataFrame:
        """(slot, feature, importance) of every feature slot; all together sum to 1.

        total_killed contains the label, persons killed, so it leads.
        """
        weights = self.model.featureImportances.toArray()
        rows = [(i, name, float(weights[i])) for i, name in enumerate(features.regression_slots(self.encoders))]
        return spark.createDataFrame(rows, "slot int, feature string, importance double")

    def trees(self, spark: SparkSession) -> DataFrame:
        return models.forest_summary(spark, self.model)

    def rmse(self) -> DataFrame:
        return metrics.regression_rmse(self.predictions)


def run_severity_regression(current: DataFrame, seed: int = features.DEFAULT_SEED) -> SeverityRegression:
    """Fit the forest on training complete cases and score the test complete cases."""
    complete = complete_case_table(current)
    encoders = features.fit_regression_encoders(complete)
    dataset = _encoded(complete, encoders, seed)
    model = models.fit_severity_forest(models.train_rows(dataset))
    predictions = models.score_forest(model, models.test_rows(dataset))
    return SeverityRegression(dataset, encoders, model, predictions)


@dataclass
class FatalityClassification:
    dataset: DataFrame
    model: models.LevelLogit
    predictions: DataFrame
    levels: list[str]

    def parameters(self, spark: SparkSession) -> DataFrame:
        return models.logistic_parameters(spark, self.model)

    def rates(self) -> dict[str, float]:
        """The share of fatal crashes among the training crashes of each environment band."""
        by_band = models.train_rows(self.dataset).groupBy("environmental_condition").agg(F.avg("label").alias("rate"))
        return {r["environmental_condition"]: r["rate"] for r in by_band.collect()}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters, the environment bands in the order of their indices, and each band's rate.

        The rates say what the parameters cannot where a band's training
        crashes are all fatal or all non-fatal.
        """
        pairs = [F.lit(x) for pair in self.rates().items() for x in pair]
        self.parameters(spark).withColumns(
            {"levels": F.array(*map(F.lit, self.levels)), "rates": F.create_map(*pairs).cast("map<string,double>")}
        ).write.parquet(path)

    def confusion(self) -> DataFrame:
        return metrics.confusion_counts(self.predictions)

    def metrics(self) -> DataFrame:
        return metrics.classification_metrics(self.confusion())

    def auc(self) -> DataFrame:
        """Exact AUC; the model scores each of its two levels with one value."""
        return metrics.auc_from_score_counts(self.predictions)


def run_fatality_classification(current: DataFrame, seed: int = features.DEFAULT_SEED) -> FatalityClassification:
    """Fit the logistic classifier on training crashes and score every test crash."""
    dataset = classification_dataset(current, seed)
    model = models.fit_fatality_logistic(models.train_rows(dataset))
    predictions = models.score_logistic(model, models.test_rows(dataset))
    levels = dataset.schema["environment_index"].metadata["ml_attr"]["vals"]
    return FatalityClassification(dataset, model, predictions, levels)


def score_severity(spark: SparkSession, model_path: str, current: DataFrame) -> DataFrame:
    """(collision_id, prediction): deaths that a saved severity model expects for complete cases."""
    scored = PipelineModel.load(model_path).transform(complete_case_table(current))
    return scored.select(schema.KEY, "prediction")


def score_fatality(spark: SparkSession, model_path: str, current: DataFrame) -> DataFrame:
    """(collision_id, probability, prediction) of every crash by a saved fatality classifier."""
    saved = spark.read.parquet(model_path).first()
    model = models.LevelLogit(saved["intercept"], saved["coefficient"])
    levels = F.array(*map(F.lit, saved["levels"]))
    index = F.nullif(F.array_position(levels, F.col("environmental_condition")), F.lit(0)) - 1
    crashes = derive.environmental_condition(current).withColumn("environment_index", index.cast("double"))
    return models.score_logistic(model, crashes.withColumn("label", F.lit(None).cast("double"))).drop("label")


def score_new(spark: SparkSession, severity_path: str, fatality_path: str, crashes: DataFrame) -> DataFrame:
    """Scores of every crash by both saved models; no crash is lost.

    Returns (collision_id, environmental_condition, fatal_probability,
    fatal_prediction, predicted_deaths).  The probability is the rate that the
    crash's environment band had in training, null for a band without training
    crashes.  Expected deaths are null unless the crash is a complete case
    whose bands the forest knows.
    """
    rates = spark.read.parquet(fatality_path).select("rates")
    deaths = score_severity(spark, severity_path, crashes).withColumnRenamed("prediction", "predicted_deaths")
    # The stored classifier is a single row, so the cross join only appends its rates.
    scored = derive.environmental_condition(crashes).crossJoin(F.broadcast(rates)).withColumn(
        "fatal_probability", F.try_element_at("rates", F.col("environmental_condition"))
    )
    return scored.join(deaths, schema.KEY, "left").select(
        schema.KEY, "environmental_condition", "fatal_probability",
        F.when(F.col("fatal_probability") > 0.5, 1.0).otherwise(0.0).alias("fatal_prediction"), "predicted_deaths",
    )


def save_model(model, path: str) -> str:
    """Save a fitted model to a new path (never over an existing one)."""
    model.write().save(path)
    return path


def regression_summary(run: SeverityRegression, predictions: DataFrame | None = None) -> DataFrame:
    """n_train, n_test, the tree count and the test RMSE in one row.

    Only the test rows are scored: the RMSE comes from ``predictions`` (the
    run's own, or a written copy of them) and the training count from one
    count over the feature table.
    """
    n_train = run.dataset.agg(F.count_if(F.col("split") == features.TRAIN).alias("n")).first()["n"]
    scored = metrics.regression_rmse(run.predictions if predictions is None else predictions)
    return scored.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        F.lit(len(run.model.trees)).cast("int").alias("num_trees"),
        "rmse",
    )


def classification_summary(run: FatalityClassification, predictions: DataFrame | None = None) -> DataFrame:
    """n_test, AUC, accuracy, weighted precision and recall, and the confusion cells in one row.

    ``predictions`` may be a written copy of the run's predictions, so the
    summary reads them instead of scoring again.
    """
    scored = run.predictions if predictions is None else predictions
    auc = metrics.auc_from_score_counts(scored).first()["auc"]
    return metrics.classification_metrics(metrics.confusion_counts(scored)).select(
        "n_test",
        F.lit(auc).cast("double").alias("auc"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "true_neg",
        "false_pos",
        "false_neg",
        "true_pos",
    )
