"""End-to-end analyses: returned rows and written side outputs equal the standalone queries."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import reports as report_plans
from crashlens.session import new_run_dir

from .conftest import rows_of, same_rows


@pytest.fixture(scope="module")
def analysis(spark, data_dir):
    base = f"{data_dir}/odd"
    out_dir = new_run_dir(spark, "test_analysis")
    summary = report_plans.crash_analysis_run_from(spark, jobs.raw_crashes(spark, base), out_dir)
    return base, out_dir, {r.analysis: r for r in summary.collect()}


def _side(spark, folder, name):
    return rows_of(spark.read.parquet(f"{folder}/{name}"))


def test_every_analysis_ran(analysis):
    _, _, done = analysis
    assert set(done) == {
        "exploratory_report", "severity_hotspot_report", "lighting_environment_report", "road_surface_report",
        "adverse_factor_report", "vehicle_spread_report", "severity_regression", "fatality_classification",
    }
    assert done["severity_regression"].result_rows == 1 and done["fatality_classification"].result_rows == 1


@pytest.mark.parametrize(
    "analysis_name,side,query",
    [
        ("exploratory_report", "factor_counts", "factor_counts"),
        ("exploratory_report", "borough_counts", "borough_counts"),
        ("exploratory_report", "daily_counts", "daily_counts"),
        ("exploratory_report", "top_injury_crashes", "top_injury_crashes"),
        ("exploratory_report", "top_fatal_crashes", "top_fatal_crashes"),
        ("exploratory_report", "summary_stats", "summary_stats"),
        ("lighting_environment_report", "lighting_counts", "lighting_counts"),
        ("lighting_environment_report", "environment_counts", "environment_counts"),
        ("road_surface_report", "road_surface_crashes", "road_surface_crashes"),
        ("road_surface_report", "top_factors", "top_factors"),
        ("road_surface_report", "road_surface_share", "road_surface_share"),
        ("adverse_factor_report", "adverse_crashes", "adverse_crashes"),
        ("adverse_factor_report", "adverse_factor_counts", "adverse_factor_counts"),
        ("vehicle_spread_report", "borough_vehicle_counts", "borough_vehicle_counts"),
        ("vehicle_spread_report", "widespread_vehicle_types", "widespread_vehicle_types"),
        ("vehicle_spread_report", "widespread_vehicle_breakdown", "widespread_vehicle_breakdown"),
        ("severity_hotspot_report", "borough_hour_severity", "borough_hour_severity"),
        ("severity_regression", "severity_predictions", "severity_forest_predict"),
        ("fatality_classification", "fatality_predictions", "fatality_logistic_predict"),
    ],
)
def test_side_output_equals_query(spark, analysis, analysis_name, side, query):
    base, out_dir, done = analysis
    written = _side(spark, done[analysis_name].output_dir, side)
    assert same_rows(written, rows_of(getattr(jobs, query)(spark, base)))


def test_regression_summary_carries_the_leak_note(spark, analysis):
    _, _, done = analysis
    note = spark.read.parquet(f"{done['severity_regression'].output_dir}/severity_regression").first().note
    assert "total_killed" in note and "label" in note


def test_hotspot_ranks_match_the_top_lists(spark, analysis):
    base, _, done = analysis
    hot = spark.read.parquet(f"{done['severity_hotspot_report'].output_dir}/hotspots")
    by_volume = {(r.borough, r.hour_of_day): r["rank"] for r in jobs.hotspots_by_volume(spark, base).collect()}
    got = {(r.borough, r.hour_of_day): r.volume_rank for r in hot.where("volume_rank IS NOT NULL").collect()}
    assert got == by_volume
