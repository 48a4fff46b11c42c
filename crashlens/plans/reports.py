"""End-to-end analyses from the raw extract, each writing its outputs to a folder.

Every analysis types and de-duplicates the raw extract once, writes that
current crash table, and computes from the written table: the lineage to the
raw text is cut, a lost executor re-reads compact Parquet, and several
analyses (see :func:`crash_analysis_run`) share the one table.  Side outputs
that are sums of a main result are derived from it, not from another scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import bands
from crashlens.operators import derive, factors, metrics, reports, typed, versions
from crashlens.plans import modeling

REGRESSION_LEAK_NOTE = (
    "The RMSE is optimistic: the feature total_killed contains persons_killed, which is the label itself."
)

IMPORTANCE_LEAK_NOTE = (
    "total_killed leads because it contains persons_killed, which is the label itself; the importances are no causes."
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare_current(raw: DataFrame, out_dir: str) -> DataFrame:
    """Type and de-duplicate the raw extract, write the current crash table, read it back."""
    return write_table(versions.current_versions(raw, typed.type_crashes), f"{out_dir}/current_crashes")


def exploratory_report_from(current: DataFrame, out_dir: str) -> DataFrame:
    """Column profile (returned) plus factor, borough and daily counts and the worst crashes."""
    write_table(reports.factor_counts(current), f"{out_dir}/factor_counts")
    write_table(reports.borough_counts(current), f"{out_dir}/borough_counts")
    write_table(reports.daily_counts(current), f"{out_dir}/daily_counts")
    write_table(reports.top_injury_crashes(current, 20), f"{out_dir}/top_injury_crashes")
    write_table(reports.top_fatal_crashes(current, 20), f"{out_dir}/top_fatal_crashes")
    return write_table(reports.summary_stats(current), f"{out_dir}/summary_stats")


def _rank_of(groups: DataFrame, ranked: DataFrame, name: str) -> DataFrame:
    """Attach ``ranked``'s rank to the matching group (null-safe on both keys)."""
    r = ranked.select(
        F.col("borough").alias("_rb"), F.col("hour_of_day").alias("_rh"), F.col("rank").alias(name)
    )
    cond = F.col("borough").eqNullSafe(F.col("_rb")) & F.col("hour_of_day").eqNullSafe(F.col("_rh"))
    # The ranked list has at most k rows (a caller bound), so broadcasting it is safe.
    return groups.join(F.broadcast(r), cond, "left").drop("_rb", "_rh")


def severity_hotspot_report_from(current: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Every borough-hour with its crash and death totals and its rank in both top-k lists."""
    groups = write_table(reports.borough_hour_severity(current), f"{out_dir}/borough_hour_severity")
    ranked = _rank_of(groups, reports.hotspots_by_volume(groups, k), "volume_rank")
    ranked = _rank_of(ranked, reports.hotspots_by_severity(groups, k), "severity_rank")
    return write_table(
        ranked.select("borough", "hour_of_day", "total_accidents", "total_severity", "volume_rank", "severity_rank"),
        f"{out_dir}/hotspots",
    )


def lighting_environment_report_from(current: DataFrame, out_dir: str) -> DataFrame:
    """Hourly profile with both bands; band counts are sums of it, not another scan."""
    hourly = write_table(
        current.groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "hour_of_day",
            bands.lighting_condition().alias("lighting_condition"),
            bands.environmental_condition().alias("environmental_condition"),
            "n",
        )
        .orderBy(F.asc_nulls_first("hour_of_day")),
        f"{out_dir}/hourly_profile",
    )
    for band, name in (("lighting_condition", "lighting_counts"), ("environmental_condition", "environment_counts")):
        counts = hourly.groupBy(band).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.asc(band))
        write_table(counts, f"{out_dir}/{name}")
    return hourly


def road_surface_report_from(current: DataFrame, out_dir: str) -> DataFrame:
    """Road-surface share (returned), the matching crashes, factor counts and the top 10."""
    write_table(factors.road_surface_crashes(current), f"{out_dir}/road_surface_crashes")
    counts = write_table(reports.factor_counts(current), f"{out_dir}/factor_counts")
    order = [F.desc("n"), F.asc_nulls_last("factor_1")]
    top = counts.orderBy(*order).limit(10)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", "factor_1", "n")
    write_table(top, f"{out_dir}/top_factors")
    return write_table(factors.road_surface_share(current), f"{out_dir}/road_surface_share")


def adverse_factor_report_from(current: DataFrame, out_dir: str) -> DataFrame:
    """Factor counts at adverse hours (returned), from the written adverse crashes."""
    adverse = write_table(derive.adverse_crashes(current), f"{out_dir}/adverse_crashes")
    counts = adverse.groupBy("factor_1").agg(F.count(F.lit(1)).alias("n"))
    return write_table(
        counts.orderBy(F.desc("n"), F.asc_nulls_last("factor_1")), f"{out_dir}/adverse_factor_counts"
    )


def vehicle_spread_report_from(current: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Borough breakdown of the k most widespread vehicle types (returned), and both inputs."""
    groups = write_table(reports.borough_vehicle_counts(current), f"{out_dir}/borough_vehicle_counts")
    write_table(reports.widespread_vehicle_types(groups, k), f"{out_dir}/widespread_vehicle_types")
    return write_table(reports.widespread_vehicle_breakdown(groups, k), f"{out_dir}/widespread_vehicle_breakdown")


def severity_regression_from(current: DataFrame, out_dir: str) -> DataFrame:
    """Fit and evaluate the severity forest; writes predictions, the model and the leak note."""
    run = modeling.run_severity_regression(current)
    predictions = write_table(run.predictions, f"{out_dir}/severity_predictions")
    modeling.save_model(run.pipeline(), f"{out_dir}/severity_model")
    summary = modeling.regression_summary(run, predictions)
    write_table(summary.withColumn("note", F.lit(REGRESSION_LEAK_NOTE)), f"{out_dir}/severity_regression")
    return current.sparkSession.read.parquet(f"{out_dir}/severity_regression").drop("note")


def fatality_classification_from(current: DataFrame, out_dir: str) -> DataFrame:
    """Fit and evaluate the fatality classifier; writes predictions and the fitted parameters."""
    spark = current.sparkSession
    run = modeling.run_fatality_classification(current)
    predictions = write_table(run.predictions, f"{out_dir}/fatality_predictions")
    run.save(spark, f"{out_dir}/fatality_model")
    summary = modeling.classification_summary(run, predictions)
    return write_table(summary, f"{out_dir}/fatality_classification")


def crash_analysis_run_from(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Every report and both models over one written current crash table.

    Returns one row per analysis: its name, output folder and returned rows.
    """
    current = prepare_current(raw, out_dir)
    steps = [
        ("exploratory_report", exploratory_report_from),
        ("severity_hotspot_report", severity_hotspot_report_from),
        ("lighting_environment_report", lighting_environment_report_from),
        ("road_surface_report", road_surface_report_from),
        ("adverse_factor_report", adverse_factor_report_from),
        ("vehicle_spread_report", vehicle_spread_report_from),
        ("severity_regression", severity_regression_from),
        ("fatality_classification", fatality_classification_from),
    ]
    done = []
    for name, step in steps:
        folder = f"{out_dir}/{name}"
        result = step(current, folder)
        done.append((name, folder, result.count()))
    return spark.createDataFrame(done, "analysis string, output_dir string, result_rows bigint")


# Expected-result SQL (DuckDB) for the returned rows of the analyses that SQL can state.
EXPLORATORY_REPORT_SQL = reports.SUMMARY_STATS_SQL
ROAD_SURFACE_REPORT_SQL = factors.ROAD_SURFACE_SHARE_SQL
ADVERSE_FACTOR_REPORT_SQL = reports.ADVERSE_FACTOR_COUNTS_SQL
VEHICLE_SPREAD_REPORT_SQL = reports.WIDESPREAD_VEHICLE_BREAKDOWN_SQL

SEVERITY_HOTSPOT_REPORT_SQL = versions.CURRENT_CRASHES_CTE + """,
g AS (SELECT borough, hour_of_day, CAST(count(*) AS BIGINT) AS total_accidents,
             CAST(sum(persons_killed) AS BIGINT) AS total_severity FROM current GROUP BY borough, hour_of_day),
r AS (SELECT *,
        row_number() OVER (ORDER BY total_accidents DESC, borough ASC NULLS LAST, hour_of_day ASC NULLS LAST) AS vr,
        row_number() OVER (ORDER BY total_severity DESC NULLS LAST, borough ASC NULLS LAST,
                           hour_of_day ASC NULLS LAST) AS sr
      FROM g)
SELECT borough, hour_of_day, total_accidents, total_severity,
       CAST(CASE WHEN vr <= 20 THEN vr END AS INTEGER) AS volume_rank,
       CAST(CASE WHEN sr <= 20 THEN sr END AS INTEGER) AS severity_rank
FROM r
"""

LIGHTING_ENVIRONMENT_REPORT_SQL = derive.DERIVED_CTE + (
    "SELECT hour_of_day, lighting_condition, environmental_condition, CAST(count(*) AS BIGINT) AS n FROM derived "
    "GROUP BY hour_of_day, lighting_condition, environmental_condition ORDER BY hour_of_day ASC NULLS FIRST"
)

FATALITY_CLASSIFICATION_SQL = metrics.CLASSIFICATION_CTE + """,
s AS (SELECT probability AS sc, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM scored GROUP BY 1),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY sc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS below FROM s),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg))
        END AS auc FROM c),
cls AS (SELECT l.c, l.label_n, l.hit_n, coalesce(p.pred_n, 0) AS pred_n FROM
        (SELECT label AS c, count(*) AS label_n, count(*) FILTER (WHERE label = prediction) AS hit_n
         FROM scored GROUP BY 1) l
        LEFT JOIN (SELECT prediction AS c, count(*) AS pred_n FROM scored GROUP BY 1) p USING (c)),
w AS (SELECT sum(CASE WHEN pred_n = 0 THEN 0.0 ELSE hit_n / pred_n END * label_n) / nullif(sum(label_n), 0) AS wp,
             sum(hit_n) / nullif(sum(label_n), 0) AS wr FROM cls)
SELECT CAST(count(*) AS BIGINT) AS n_test, (SELECT auc FROM auc) AS auc,
       CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / nullif(count(*), 0) AS accuracy,
       (SELECT wp FROM w) AS weighted_precision, (SELECT wr FROM w) AS weighted_recall,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS true_neg,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS false_pos,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS false_neg,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS true_pos
FROM scored
"""
