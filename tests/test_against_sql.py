"""Every query with expected-result SQL returns exactly the rows DuckDB returns for that SQL.

Runs on the smallest scale and on the odd tables, which carry nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.operators import (
    cleaning,
    density,
    derive,
    factors,
    features,
    lookups,
    metrics,
    models,
    reports,
    typed,
    versions,
    weather,
)
from crashlens.plans import reports as report_plans
from crashlens.streaming import ingest

from .conftest import duck, rows_of, same_rows, sql_rows

SQL_MODULES = [
    typed, versions, derive, factors, reports, lookups, weather, density, cleaning, features, models, metrics, report_plans,
    ingest,
]

# Queries whose result order is part of their definition.
ORDERED = {
    "factor_counts", "borough_counts", "daily_counts", "lighting_counts", "environment_counts",
    "hour_environment_counts", "adverse_factor_counts", "borough_vehicle_counts", "top_injury_crashes",
    "top_fatal_crashes", "hotspots_by_volume", "hotspots_by_severity", "top_factors", "widespread_vehicle_types",
    "widespread_vehicle_breakdown",
}


def _cases():
    out = []
    for module in SQL_MODULES:
        for const in dir(module):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out.append((name, getattr(module, const)))
    return sorted(dict(out).items())


CASES = _cases()


def test_cases_cover_the_queries():
    assert len(CASES) >= 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, sql):
    base = f"{data_dir}/{folder}"
    actual = rows_of(getattr(jobs, name)(spark, base))
    expected = sql_rows(duck(base), sql)
    assert same_rows(actual, expected), f"{name}: {len(actual)} rows vs {len(expected)} expected"
    if name in ORDERED:
        assert actual == expected
