"""Evaluation metrics as one-row DataFrames.

Classification metrics derive from the confusion counts, a (label,
prediction) aggregate of at most four rows, so the test rows are scanned once
for all of them.  The area under the ROC curve uses Spark's distributed
ranking without score binning, which is exact (ties count one half); a
scorer with few distinct scores uses a grouped rank statistic instead.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.models import CLASSIFICATION_CTE


def regression_rmse(predictions: DataFrame) -> DataFrame:
    """Test-row count and root mean squared error (null without rows)."""
    err = F.pow(F.col("label") - F.col("prediction"), 2)
    return predictions.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err)).alias("rmse"))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _class_table(confusion: DataFrame) -> DataFrame:
    """Per label value c: rows labelled c, rows predicted c, and rows both."""
    labelled = confusion.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("label_n"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("hit_n")
    )
    predicted = confusion.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("pred_n"))
    return labelled.join(predicted, "c", "left")


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, class-weighted precision and recall, and the four confusion cells.

    A class that is never predicted has precision 0.  Weighted recall always
    equals accuracy.  All values are null when there are no rows.
    """
    classes = _class_table(confusion)
    hit = F.coalesce(F.col("hit_n"), F.lit(0))
    precision = F.coalesce(F.try_divide(hit.cast("double"), F.col("pred_n")), F.lit(0.0))
    recall = F.try_divide(hit.cast("double"), F.col("label_n"))
    # Each confusion cell carries its label's precision and recall; summing
    # them weighted by the cell's rows weights each class by its share.
    cells = confusion.join(classes, F.col("label") == F.col("c"), "left")

    def cell(y: float, p: float) -> F.Column:
        return F.coalesce(F.sum(F.when((F.col("label") == y) & (F.col("prediction") == p), F.col("n"))), F.lit(0))

    n = F.sum("n").cast("double")
    return cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_test"),
        F.try_divide(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).cast("double"), n).alias(
            "accuracy"
        ),
        F.try_divide(F.sum(precision * F.col("n")), n).alias("weighted_precision"),
        F.try_divide(F.sum(recall * F.col("n")), n).alias("weighted_recall"),
        cell(0.0, 0.0).cast("bigint").alias("true_neg"),
        cell(0.0, 1.0).cast("bigint").alias("false_pos"),
        cell(1.0, 0.0).cast("bigint").alias("false_neg"),
        cell(1.0, 1.0).cast("bigint").alias("true_pos"),
    )


def auc_from_score_counts(predictions: DataFrame, score: str = "probability") -> DataFrame:
    """Exact AUC (ties count one half) as a lazy one-row frame, for few distinct scores.

    The rank statistic is computed over one row per distinct score, ordered in
    a single window.  Use it only where the scorer bounds the number of
    distinct scores (a model on a few categorical levels scores each level
    with one value); for continuous scores use :func:`auc_value`.
    """
    by_score = predictions.groupBy(score).agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    )
    below = F.coalesce(
        F.sum("neg").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    pairs = by_score.select("pos", "neg", (F.col("pos") * (below + F.col("neg") * 0.5)).alias("wins"))
    totals = pairs.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum("wins").alias("w"))
    both = (F.col("p") > 0) & (F.col("n") > 0)
    return totals.select(F.when(both, F.col("w") / (F.col("p") * F.col("n"))).cast("double").alias("auc"))


def auc_value(predictions: DataFrame, score: str = "probability") -> float | None:
    """Exact area under the ROC curve; None when either class is absent."""
    counts = predictions.agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    ).first()
    if not (counts["pos"] and counts["neg"]):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(predictions.select(score, "label")))


# Expected-result SQL (DuckDB), over the closed-form classifier of the models module.
FATALITY_CONFUSION_COUNTS_SQL = CLASSIFICATION_CTE + (
    "SELECT label, prediction, CAST(count(*) AS BIGINT) AS n FROM scored GROUP BY label, prediction"
)

_CLASS_CTE = CLASSIFICATION_CTE + (
    ", cls AS (SELECT l.c, l.label_n, l.hit_n, coalesce(p.pred_n, 0) AS pred_n FROM "
    "(SELECT label AS c, count(*) AS label_n, count(*) FILTER (WHERE label = prediction) AS hit_n "
    "FROM scored GROUP BY 1) l LEFT JOIN (SELECT prediction AS c, count(*) AS pred_n FROM scored GROUP BY 1) p "
    "USING (c))\n"
)

ACCURACY_SQL = CLASSIFICATION_CTE + (
    "SELECT CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / nullif(count(*), 0) AS accuracy "
    "FROM scored"
)

WEIGHTED_PRECISION_SQL = _CLASS_CTE + (
    "SELECT sum(CASE WHEN pred_n = 0 THEN 0.0 ELSE hit_n / pred_n END * label_n) / nullif(sum(label_n), 0) "
    "AS weighted_precision FROM cls"
)

WEIGHTED_RECALL_SQL = _CLASS_CTE + (
    "SELECT sum(hit_n / label_n * label_n) / nullif(sum(label_n), 0) AS weighted_recall FROM cls"
)

ROC_AUC_SQL = CLASSIFICATION_CTE + (
    ", s AS (SELECT probability AS sc, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY 1),\n"
    "c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY sc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    "AS below FROM s)\n"
    "SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END "
    "AS auc FROM c"
)
