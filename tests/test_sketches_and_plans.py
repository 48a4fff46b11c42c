"""Sketch accuracy against exact answers, and the shape of the physical plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import factors, reports, sketches, typed, versions


def test_approx_distinct_locations_within_tolerance(spark, data_dir):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.01")
    approx = {r.borough: (r.n_crashes, r.approx_locations) for r in sketches.approx_distinct_locations(current).collect()}
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    exact = {
        r.borough: (r.n, r.d)
        for r in current.groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.when(both, F.struct(F.col("latitude") + 0.0, F.col("longitude") + 0.0))).alias("d"),
        )
        .collect()
    }
    assert approx.keys() == exact.keys()
    within = [abs(approx[b][1] - exact[b][1]) <= 0.05 * max(exact[b][1], 1) for b in exact]
    assert all(approx[b][0] == exact[b][0] for b in exact)
    assert sum(within) >= 0.95 * len(within)


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.01")
    got = {r.borough: r for r in sketches.approx_injury_quantiles(current).collect()}
    values: dict = {}
    for r in current.select("borough", "persons_injured").where("persons_injured IS NOT NULL").collect():
        values.setdefault(r.borough, []).append(r.persons_injured)
    for borough, row in got.items():
        vals = sorted(values.get(borough, []))
        assert row.n == len(vals)
        if not vals:
            assert row.p50 is None and row.p90 is None
            continue
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} does not occur in {borough}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(vals) + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_queries_stay_on_the_jvm(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for name in ("derived_crash_table", "factor_term_shares", "borough_backfill", "casualty_reconciliation"):
        plan = _plan(getattr(jobs, name)(spark, base))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_share_is_one_scan_and_top_k_is_not_a_full_sort(spark, data_dir):
    current = jobs.current_crashes(spark, f"{data_dir}/sf0.001")
    share_plan = _plan(factors.factor_search_share(current))
    assert share_plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in _plan(reports.top_fatal_crashes(current))


@pytest.mark.parametrize(
    "name",
    ["top_injury_crashes", "top_fatal_crashes", "hotspots_by_volume", "hotspots_by_severity", "top_factors",
     "widespread_vehicle_types"],
)
def test_every_top_k_list_avoids_a_full_sort(spark, data_dir, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_search_filter_reaches_the_scan(spark, data_dir):
    raw = jobs.raw_crashes(spark, f"{data_dir}/sf0.001")
    plan = _plan(raw.where(F.col("contributing_factor_vehicle_1").contains("Road Surface")).select("collision_id"))
    assert "PushedFilters: [IsNotNull(contributing_factor_vehicle_1), StringContains" in plan
    assert "ReadSchema: struct<collision_id:bigint,contributing_factor_vehicle_1:string>" in plan


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    raw = jobs.raw_crashes(spark, f"{data_dir}/sf0.001")
    plan = _plan(versions.latest_versions(typed.type_crashes(raw)))
    assert "partial_max" in plan


def test_current_table_is_written_once_and_reused(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = jobs.current_crashes(spark, base).inputFiles()
    second = jobs.current_crashes(spark, base).inputFiles()
    assert first == second
    assert "FileScan parquet" in _plan(jobs.current_crashes(spark, base))


def test_density_counts_before_joining(spark, data_dir):
    plan = _plan(jobs.zip_area_crash_density(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan
