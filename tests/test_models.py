"""Models, metrics and the split: closed forms, invariants and repeatability."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import features, metrics, models
from crashlens.plans import modeling

from .conftest import rows_of


def test_metrics_on_hand_rows(spark):
    # (label, score, prediction) rows made up for the test.
    preds = spark.createDataFrame(
        [(1.0, 0.9, 1.0), (1.0, 0.4, 0.0), (0.0, 0.4, 0.0), (0.0, 0.2, 0.0), (0.0, 0.1, 0.0)],
        "label double, probability double, prediction double",
    )
    m = metrics.classification_metrics(metrics.confusion_counts(preds)).first()
    assert m.accuracy == pytest.approx(0.8)
    assert m.weighted_precision == pytest.approx(0.85)
    assert m.weighted_recall == pytest.approx(0.8)
    assert (m.true_neg, m.false_pos, m.false_neg, m.true_pos) == (3, 0, 1, 1)
    assert metrics.auc_value(preds) == pytest.approx(11 / 12)
    rmse = metrics.regression_rmse(preds.withColumnRenamed("probability", "unused")).first()
    assert rmse.rmse == pytest.approx(math.sqrt(0.2))


def test_metrics_without_rows_are_null(spark):
    preds = spark.createDataFrame([], "label double, probability double, prediction double")
    m = metrics.classification_metrics(metrics.confusion_counts(preds)).first()
    assert (m.n_test, m.accuracy, m.weighted_precision) == (0, None, None)
    assert metrics.auc_value(preds) is None
    assert metrics.regression_rmse(preds).first().rmse is None


def test_never_predicted_class_has_zero_precision(spark):
    preds = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = metrics.classification_metrics(metrics.confusion_counts(preds)).first()
    assert m.weighted_precision == pytest.approx((2 / 3) * (2 / 3))
    assert m.weighted_recall == pytest.approx(m.accuracy)


def test_split_is_stable_and_about_one_fifth(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    split = jobs.train_test_split(spark, base)
    reshuffled = jobs.train_test_split(spark, base).repartition(7, F.rand(3))
    assert sorted(rows_of(split)) == sorted(rows_of(reshuffled))
    share = split.where("split = 'test'").count() / split.count()
    assert 0.18 < share < 0.22
    # '42:4000000' hashes to a fixed bucket, independent of everything else.
    one = spark.createDataFrame([(4000000,)], "collision_id bigint").select(features.split_of().alias("s")).first().s
    assert one == "train"


def test_logistic_fit_is_the_per_level_log_odds(spark, data_dir):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.01")
    run = modeling.run_fatality_classification(current)
    rates = {
        r.environment_index: r.p
        for r in models.train_rows(run.dataset).groupBy("environment_index").agg(F.avg("label").alias("p")).collect()
    }
    def logit(p):
        return math.log(p / (1 - p))

    assert run.model.intercept == pytest.approx(logit(rates[0.0]), rel=1e-9)
    assert run.model.coefficient == pytest.approx(logit(rates[1.0]) - logit(rates[0.0]), rel=1e-9)


def test_forest_is_seeded_layout_independent_and_bounded(spark, data_dir):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.001")
    first = modeling.run_severity_regression(current)
    shuffled = modeling.run_severity_regression(current.repartition(5, F.rand(11)))
    trees = rows_of(first.trees(spark))
    assert trees == rows_of(shuffled.trees(spark))
    assert len(trees) == 20
    assert all(0 <= depth <= 5 and n % 2 == 1 and n <= 63 for _, depth, n in trees)
    assert sorted(rows_of(first.predictions)) == sorted(rows_of(shuffled.predictions))
    train = models.train_rows(first.dataset)
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    p_lo, p_hi = first.predictions.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi


def test_one_hot_rejects_a_single_level(spark):
    derived = spark.createDataFrame(
        [(1, "Daylight", "Daylight"), (2, "Dawn", "Daylight")],
        "collision_id bigint, lighting_condition string, environmental_condition string",
    )
    with pytest.raises(features.SingleLevelError, match="environment_index"):
        features.one_hot_conditions(features.index_conditions(derived))


def test_index_ties_go_to_the_smaller_label(spark):
    rows = [(1, "Night", "Night/Dark"), (2, "Dawn", "Night/Dark"), (3, "Dusk", "Night/Dark"), (4, "Dusk", "Daylight")]
    df = spark.createDataFrame(rows, "collision_id bigint, lighting_condition string, environmental_condition string")
    got = {r.lighting_condition: r.lighting_index for r in features.index_conditions(df).collect()}
    assert got == {"Dusk": 0.0, "Dawn": 1.0, "Night": 2.0}



def test_rmse_and_regression_summary_agree_with_a_direct_computation(spark, data_dir):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.001")
    run = modeling.run_severity_regression(current)
    preds = [(r.label, r.prediction) for r in run.predictions.collect()]
    direct = math.sqrt(sum((y - p) ** 2 for y, p in preds) / len(preds))
    rmse = run.rmse().first()
    assert rmse.n_test == len(preds) and rmse.rmse == pytest.approx(direct, rel=1e-12)
    summary = modeling.regression_summary(run).first()
    complete = jobs.complete_cases(spark, f"{data_dir}/sf0.001").count()
    assert summary.n_train + summary.n_test == complete
    assert summary.n_test == len(preds) and summary.num_trees == 20
    assert summary.rmse == pytest.approx(direct, rel=1e-12)


def test_grouped_auc_equals_the_evaluator(spark, data_dir):
    run = modeling.run_fatality_classification(jobs.current_crashes(spark, f"{data_dir}/sf0.01"))
    grouped = run.auc().first().auc
    assert grouped == pytest.approx(metrics.auc_value(run.predictions), rel=1e-12)
    # Hand rows (made up for the test) with a tie across classes at 0.4.
    preds = spark.createDataFrame(
        [(1.0, 0.9), (1.0, 0.4), (0.0, 0.4), (0.0, 0.2), (0.0, 0.1)], "label double, probability double"
    )
    assert metrics.auc_from_score_counts(preds).first().auc == pytest.approx(11 / 12)
    assert metrics.auc_from_score_counts(preds.where("label = 1")).first().auc is None


def test_saved_models_score_as_they_did_before(spark, data_dir, tmp_path):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.001")
    run = modeling.run_severity_regression(current)
    modeling.save_model(run.pipeline(), f"{tmp_path}/severity")
    scored = {r.collision_id: r.prediction for r in modeling.score_severity(spark, f"{tmp_path}/severity", current).collect()}
    tested = run.predictions.collect()
    assert tested and all(scored[r.collision_id] == pytest.approx(r.prediction) for r in tested)
    fatal = modeling.run_fatality_classification(current)
    fatal.save(spark, f"{tmp_path}/fatality")
    scored = {r.collision_id: (r.probability, r.prediction) for r in modeling.score_fatality(spark, f"{tmp_path}/fatality", current).collect()}
    assert all(scored[r.collision_id] == (r.probability, r.prediction) for r in fatal.predictions.collect())
    slots = run.importances(spark).collect()
    assert [r.slot for r in slots] == list(range(len(run.dataset.first()["features"])))
    assert sum(r.importance for r in slots) == pytest.approx(1)
    assert max(slots, key=lambda r: r.importance).feature == "total_killed"
