"""Ready-to-run jobs: each takes a session and the folder holding the tables.

A job reads the Parquet tables it needs from ``base_dir`` (crash_records,
crash_corrections, crash_persons, crash_csv_files, zip_areas,
weather_readings), builds its plan from the
operators and returns the result DataFrame.  Most jobs return a lazy plan.
Jobs whose result is a table of record (the typed, derived, quarantine and
corrected tables, the analyses and the streaming jobs) write it to a new
folder under the session's checkpoint folder and return it read back; model
jobs fit eagerly.  Every job over current crashes reads the shared current
crash table (see ``crashlens.plans.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators import (
    associations,
    cleaning,
    density,
    derive,
    factors,
    fatality_factors,
    features,
    intervals,
    level_changes,
    lookups,
    patterns,
    reports,
    sketches,
    typed,
    versions,
    weather,
)
from crashlens.plans import commit, modeling, tables
from crashlens.plans import reports as report_plans
from crashlens.session import new_run_dir
from crashlens.streaming import ingest
from crashlens.sources import csv_files
from crashlens.sources import raw as sources


# Inputs -------------------------------------------------------------------

def raw_path(spark: SparkSession, base_dir: str) -> str:
    """The crash extract in ``base_dir``: crash_records.parquet, or else crash_records.csv."""
    parquet = sources.table_path(base_dir, sources.CRASH_RECORDS)
    text = f"{base_dir.rstrip('/')}/{sources.CRASH_RECORDS}.csv"
    return text if not commit.exists(spark, parquet) and commit.exists(spark, text) else parquet


def raw_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.read_raw_crashes(spark, raw_path(spark, base_dir))


def typed_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row typed, as a lazy plan; bad values become null."""
    return typed.type_crashes(raw_crashes(spark, base_dir))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder for this run of job ``name`` and read it back."""
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def current_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per crash: the greatest delivered version of each collision_id.

    Read from the current crash table written for this snapshot of the extract
    (written on first use), so jobs share one typing and de-duplication pass.
    """
    return tables.current_table(spark, raw_path(spark, base_dir))


def corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.read_table(spark, base_dir, sources.CRASH_CORRECTIONS)


def persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.read_table(spark, base_dir, sources.CRASH_PERSONS)


def zip_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.read_table(spark, base_dir, sources.ZIP_AREAS)


def weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.read_table(spark, base_dir, sources.WEATHER_READINGS)


# Scan and typing ------------------------------------------------------------

def raw_crash_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw extract as delivered, with every column under its own name."""
    return raw_crashes(spark, base_dir)


def parse_crash_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed.parse_crash_date(raw_crashes(spark, base_dir))


def parse_crash_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed.parse_crash_time(raw_crashes(spark, base_dir))


def cast_zip_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed.cast_zip_code(raw_crashes(spark, base_dir))


def cast_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed.cast_coordinates(raw_crashes(spark, base_dir))


def cast_count_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed.cast_count_columns(raw_crashes(spark, base_dir))


def typed_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed crash table (every raw row, repeats included) and return it."""
    return _written(spark, "typed_crashes", typed_input(spark, base_dir))


def crash_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rows with unparseable values, apart from the typed table, and return them."""
    return _written(spark, "crash_quarantine", typed.crash_quarantine(raw_crashes(spark, base_dir)))


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed.data_quality_summary(raw_crashes(spark, base_dir))


# Versions -------------------------------------------------------------------

def latest_crash_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_crashes(spark, base_dir)


def _delivered_crashes(spark: SparkSession, base_dir: str, run: str) -> DataFrame:
    """The accepted records of the delivered CSV files, typed; the others are written apart with their file."""
    csv_files.parse_csv_files(sources.read_table(spark, base_dir, sources.CRASH_CSV_FILES)).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    rejected = records.where("not accepted").select("file_id", "published_at", "record", "rejected_text")
    rejected.write.parquet(f"{run}/rejected_records")
    return typed.type_crashes(records.where("accepted").drop(*csv_files.SOURCE_COLUMNS))


def csv_delivery_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delivered CSV files into the current crash table and return the table.

    A record replaces a crash where it is the later delivery.  Rejected records
    are written apart with their file and text, and loading a file again
    changes nothing.
    """
    run = new_run_dir(spark, "csv_delivery_merge")
    merged = versions.merge_delivery(current_crashes(spark, base_dir), _delivered_crashes(spark, base_dir, run))
    merged.write.parquet(f"{run}/current_crashes")
    return spark.read.parquet(f"{run}/current_crashes")


def late_arrivals(spark: SparkSession, base_dir: str, max_days: int = 30) -> DataFrame:
    return versions.late_arrivals(typed_input(spark, base_dir), max_days)


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.duplicate_deliveries(raw_crashes(spark, base_dir))


def correction_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corrected current crash table and the orphan revisions; return the table.

    The merge always starts from the delivered current crashes, so a rerun
    writes the same table.
    """
    current, revisions = current_crashes(spark, base_dir), corrections(spark, base_dir)
    run = new_run_dir(spark, "correction_merge")
    versions.match_corrections(current, revisions).write.parquet(f"{run}/matched_corrections")
    matched = spark.read.parquet(f"{run}/matched_corrections")
    versions.unmatched(matched).write.parquet(f"{run}/orphan_corrections")
    versions.apply_matched(current, matched).write.parquet(f"{run}/current_crashes")
    return spark.read.parquet(f"{run}/current_crashes")


def cleaned_crash_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corrected crashes with missing and inconsistent values mended, and return them."""
    run = new_run_dir(spark, "cleaned_crash_table")

    def keep(df: DataFrame, name: str) -> DataFrame:
        return report_plans.write_table(df, f"{run}/{name}")

    cleaned = cleaning.cleaned_crashes(correction_merge(spark, base_dir), zip_areas(spark, base_dir), keep)
    return keep(cleaned, "cleaned_crashes")


def orphan_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions naming a collision_id that has no current crash (they change nothing)."""
    return versions.orphan_corrections(current_crashes(spark, base_dir), corrections(spark, base_dir))


# Derived measures -------------------------------------------------------------

def severity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.severity_score(current_crashes(spark, base_dir))


def lighting_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.lighting_condition(current_crashes(spark, base_dir))


def environmental_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.environmental_condition(current_crashes(spark, base_dir))


def adverse_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.adverse_condition(current_crashes(spark, base_dir))


def total_injured(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.total_injured(current_crashes(spark, base_dir))


def total_killed(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.total_killed(current_crashes(spark, base_dir))


def casualty_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.casualty_totals(current_crashes(spark, base_dir))


def severity_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.severity_label(current_crashes(spark, base_dir))


def derived_crash_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the analysis table (bands, totals and labels per current crash) and return it."""
    return _written(spark, "derived_crash_table", derive.derived_crash_table(current_crashes(spark, base_dir)))


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.complete_cases(derive.derived_crash_table(current_crashes(spark, base_dir)))


def adverse_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive.adverse_crashes(current_crashes(spark, base_dir))


# Factor search ----------------------------------------------------------------

def road_surface_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return factors.road_surface_crashes(current_crashes(spark, base_dir))


def factor_search(spark: SparkSession, base_dir: str, term: str = factors.UNSPECIFIED) -> DataFrame:
    return factors.factor_search(current_crashes(spark, base_dir), term)


def road_surface_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return factors.road_surface_share(current_crashes(spark, base_dir))


def factor_search_share(spark: SparkSession, base_dir: str, term: str = factors.UNSPECIFIED) -> DataFrame:
    return factors.factor_search_share(current_crashes(spark, base_dir), term)


def factor_term_shares(
    spark: SparkSession, base_dir: str, terms: tuple[str, ...] = factors.DEFAULT_TERMS
) -> DataFrame:
    return factors.factor_term_shares(current_crashes(spark, base_dir), terms)


# Reports ------------------------------------------------------------------------

def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.summary_stats(current_crashes(spark, base_dir))


def factor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.factor_counts(current_crashes(spark, base_dir))


def borough_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.borough_counts(current_crashes(spark, base_dir))


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_counts(current_crashes(spark, base_dir))


def crash_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.crash_trend(current_crashes(spark, base_dir))


def borough_hour_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.borough_hour_severity(current_crashes(spark, base_dir))


def lighting_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.lighting_counts(current_crashes(spark, base_dir))


def environment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.environment_counts(current_crashes(spark, base_dir))


def hour_environment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hour_environment_counts(current_crashes(spark, base_dir))


def adverse_factor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.adverse_factor_counts(current_crashes(spark, base_dir))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.row_count(current_crashes(spark, base_dir))


def borough_vehicle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.borough_vehicle_counts(current_crashes(spark, base_dir))


def vehicle_factor_report(
    spark: SparkSession, base_dir: str, vehicles: tuple[int, ...] = reports.ALL_VEHICLES
) -> DataFrame:
    """Vehicles and crashes per borough, vehicle type and factor, over all vehicles of each crash.

    The share of crashes that cite each search term in the factor of any of
    these vehicles is written beside the report.
    """
    current, run = current_crashes(spark, base_dir), new_run_dir(spark, "vehicle_factor_report")
    searched = tuple(f"factor_{v}" for v in vehicles)
    factors.factor_term_shares(current, columns=searched).write.parquet(f"{run}/factor_shares")
    return reports.vehicle_factor_counts(current, vehicles)


def top_injury_crashes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_injury_crashes(current_crashes(spark, base_dir), k)


def top_fatal_crashes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_fatal_crashes(current_crashes(spark, base_dir), k)


def hotspots_by_volume(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.hotspots_by_volume(borough_hour_severity(spark, base_dir), k)


def hotspots_by_severity(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.hotspots_by_severity(borough_hour_severity(spark, base_dir), k)


def top_factors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return reports.top_factors(current_crashes(spark, base_dir), k)


def widespread_vehicle_types(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return reports.widespread_vehicle_types(borough_vehicle_counts(spark, base_dir), k)


def widespread_vehicle_breakdown(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return reports.widespread_vehicle_breakdown(borough_vehicle_counts(spark, base_dir), k)


def weather_crash_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes, deaths and crashes an hour for each kind of weather."""
    return weather.weather_crash_report(
        current_crashes(spark, base_dir), zip_areas(spark, base_dir), weather_readings(spark, base_dir)
    )


def severity_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly fatal crashes go with each of eight attributes; the counts by value are written beside it."""
    counts = associations.severity_by_value(
        current_crashes(spark, base_dir), zip_areas(spark, base_dir), weather_readings(spark, base_dir)
    )
    return associations.associations(_written(spark, "severity_by_value", counts))


def factor_vehicle_patterns(spark: SparkSession, base_dir: str, min_percent: float = 1) -> DataFrame:
    """Factors and vehicle types that at least ``min_percent`` percent of all crashes have together."""
    return patterns.factor_vehicle_patterns(current_crashes(spark, base_dir), min_percent)


def crash_density_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes and deaths on a grid of 0.01 degrees, with the crashes around each cell."""
    return density.crash_density_map(current_crashes(spark, base_dir))


def crash_level_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the level of daily crashes changed in each borough, and by how much."""
    return level_changes.crash_level_changes(current_crashes(spark, base_dir))


# Lookups and sketches ------------------------------------------------------------

def borough_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.borough_backfill(current_crashes(spark, base_dir), zip_areas(spark, base_dir))


def zip_area_crash_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.zip_area_crash_density(current_crashes(spark, base_dir), zip_areas(spark, base_dir))


def casualty_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.casualty_reconciliation(current_crashes(spark, base_dir), persons(spark, base_dir))


def person_casualty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.person_casualty_counts(persons(spark, base_dir))


def approx_distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_locations(current_crashes(spark, base_dir))


def approx_injury_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_injury_quantiles(current_crashes(spark, base_dir))


# Features and models ------------------------------------------------------------

def index_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = modeling.complete_case_table(current_crashes(spark, base_dir))
    return features.index_conditions(complete).select(
        schema.KEY, "lighting_condition", "lighting_index", "environmental_condition", "environment_index"
    )


def one_hot_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = modeling.complete_case_table(current_crashes(spark, base_dir))
    encoded = features.one_hot_conditions(features.index_conditions(complete))
    return encoded.select(
        schema.KEY,
        features.as_array("lighting_ohe").alias("lighting_vec"),
        features.as_array("environment_ohe").alias("environment_vec"),
    )


def regression_features(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = modeling.complete_case_table(current_crashes(spark, base_dir))
    return modeling.regression_dataset(complete).select(schema.KEY, features.as_array("features"), "label")


def index_environment(spark: SparkSession, base_dir: str) -> DataFrame:
    derived = derive.derived_crash_table(current_crashes(spark, base_dir))
    return features.index_environment(derived).select(schema.KEY, "environmental_condition", "environment_index")


def classification_features(spark: SparkSession, base_dir: str) -> DataFrame:
    dataset = modeling.classification_dataset(current_crashes(spark, base_dir))
    return dataset.select(schema.KEY, features.as_array("features"), "label")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.train_test_split(current_crashes(spark, base_dir))


def severity_forest_fit(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the forest, save it with its encoders to ``model_path`` or a new folder, and list its trees."""
    run = modeling.run_severity_regression(current_crashes(spark, base_dir))
    modeling.save_model(run.pipeline(), model_path or f"{new_run_dir(spark, 'severity_forest_fit')}/model")
    return run.trees(spark)


def severity_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each input drives the severity forest; total_killed leads because it contains the label.

    The importances are written with a note that says so.
    """
    found = modeling.run_severity_regression(current_crashes(spark, base_dir)).importances(spark)
    noted = found.withColumn("note", F.lit(report_plans.IMPORTANCE_LEAK_NOTE))
    return _written(spark, "severity_feature_importance", noted).drop("note")


def severity_forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_severity_regression(current_crashes(spark, base_dir)).predictions


def regression_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the severity forest; optimistic, because a feature contains the label."""
    return modeling.run_severity_regression(current_crashes(spark, base_dir)).rmse()


def fatality_logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_fatality_classification(current_crashes(spark, base_dir)).parameters(spark)


def fatality_logistic_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_fatality_classification(current_crashes(spark, base_dir)).predictions


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_fatality_classification(current_crashes(spark, base_dir)).auc()


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_fatality_classification(current_crashes(spark, base_dir)).metrics().select("accuracy")


def weighted_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    run = modeling.run_fatality_classification(current_crashes(spark, base_dir))
    return run.metrics().select("weighted_precision")


def weighted_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_fatality_classification(current_crashes(spark, base_dir)).metrics().select("weighted_recall")


def fatality_confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.run_fatality_classification(current_crashes(spark, base_dir)).confusion()


def score_new_crashes(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Score the crashes that came with delivered CSV files and aren't in the crash extract.

    ``models_dir`` is a folder that an earlier run wrote its models to.
    Without one, both models are trained on the extract and saved first.
    Scores always come from the models as loaded from storage.
    """
    run, current = new_run_dir(spark, "score_new_crashes"), current_crashes(spark, base_dir)
    if models_dir is None:
        models_dir = f"{run}/models"
        modeling.save_model(modeling.run_severity_regression(current).pipeline(), f"{models_dir}/severity")
        modeling.run_fatality_classification(current).save(spark, f"{models_dir}/fatality")
    delivered = _delivered_crashes(spark, base_dir, run).join(current.select(schema.KEY), schema.KEY, "left_anti")
    new = report_plans.write_table(versions.latest_versions(delivered), f"{run}/new_crashes")
    scores = modeling.score_new(spark, f"{models_dir}/severity", f"{models_dir}/fatality", new)
    return report_plans.write_table(scores, f"{run}/scores")


def fatality_factor_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each circumstance raises the odds that a crash is fatal; the fitted model is written beside it."""
    counts = fatality_factors.feature_counts(current_crashes(spark, base_dir))
    model = fatality_factors.fit_odds(counts, fatality_factors.CONTEXT)
    _written(spark, "fatality_factor_model", model.table(spark))
    return fatality_factors.factor_odds(spark, counts, model)


def fatality_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validate the one-feature fatality classifier against the one with all circumstances.

    The model with the lower mean loss is written beside the folds.
    """
    counts = fatality_factors.feature_counts(current_crashes(spark, base_dir), fold=fatality_factors.fold_of())
    models = {"environment": fatality_factors.ENVIRONMENT, "context": fatality_factors.CONTEXT}
    folds = fatality_factors.cross_validate(spark, counts, models)
    mean_loss = folds.groupBy("model").agg(F.avg("log_loss").alias("mean_log_loss"))
    _written(spark, "selected_fatality_model", mean_loss.orderBy("mean_log_loss", "model").limit(1))
    return folds


def model_metric_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The test metrics of both models with their 95 % intervals; a note on the label leak is written with them."""
    current = current_crashes(spark, base_dir)
    rows = [
        intervals.rmse_interval(modeling.run_severity_regression(current).predictions),
        *intervals.classifier_intervals(modeling.run_fatality_classification(current).predictions),
    ]
    note = F.when(F.col("metric") == "rmse", report_plans.REGRESSION_LEAK_NOTE)
    return _written(
        spark, "model_metric_intervals", spark.createDataFrame(rows, intervals.SCHEMA).withColumn("note", note)
    ).drop("note")


# Streaming ----------------------------------------------------------------------

def crash_stream_ingest(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream what the crash feed holds into a current crash table and return that table.

    A later call with the same ``run_dir`` resumes: it reads only files that
    came since.  Without one, each call starts afresh in a new folder.
    """
    run = run_dir or new_run_dir(spark, "crash_stream_ingest")
    feed = ingest.read_feed(spark, sources.table_path(base_dir, sources.CRASH_RECORDS))
    ingest.run_until_caught_up(
        ingest.start_ingest(feed, f"{run}/current", f"{run}/quarantine", f"{run}/checkpoints")
    )
    ingest.compact(spark, f"{run}/current")
    return ingest.read_current_table(spark, f"{run}/current")


def stream_borough_hour_severity(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Crashes and deaths per borough and hour, from the table the stream keeps current."""
    return reports.borough_hour_severity(crash_stream_ingest(spark, base_dir, run_dir))


def stream_daily_counts(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Crashes per date, from the table the stream keeps current."""
    return reports.daily_counts(crash_stream_ingest(spark, base_dir, run_dir))


def stream_factor_search_share(
    spark: SparkSession, base_dir: str, term: str = factors.UNSPECIFIED, run_dir: str | None = None
) -> DataFrame:
    """The share of crashes that cite ``term``, from the table the stream keeps current."""
    return factors.factor_search_share(crash_stream_ingest(spark, base_dir, run_dir), term)


# End-to-end analyses ---------------------------------------------------------------
# Each run writes to a new folder under the session's checkpoint folder.

def _analysis(spark: SparkSession, base_dir: str, name: str, step) -> DataFrame:
    out_dir = new_run_dir(spark, name)
    current = report_plans.prepare_current(raw_crashes(spark, base_dir), out_dir)
    return step(current, out_dir)


def exploratory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "exploratory_report", report_plans.exploratory_report_from)


def severity_hotspot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "severity_hotspot_report", report_plans.severity_hotspot_report_from)


def lighting_environment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "lighting_environment_report", report_plans.lighting_environment_report_from)


def road_surface_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "road_surface_report", report_plans.road_surface_report_from)


def adverse_factor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "adverse_factor_report", report_plans.adverse_factor_report_from)


def vehicle_spread_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "vehicle_spread_report", report_plans.vehicle_spread_report_from)


def severity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest fit and test RMSE; the RMSE is optimistic because a feature contains the label."""
    return _analysis(spark, base_dir, "severity_regression", report_plans.severity_regression_from)


def fatality_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return _analysis(spark, base_dir, "fatality_classification", report_plans.fatality_classification_from)


def crash_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "crash_analysis_run")
    return report_plans.crash_analysis_run_from(spark, raw_crashes(spark, base_dir), out_dir)
