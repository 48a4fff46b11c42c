"""The analysis table: bands, totals and labels for every current crash.

Everything here is a projection or filter on the current crashes: no shuffle,
fused into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens import schema
from crashlens.functions import bands
from crashlens.operators.versions import CURRENT_CRASHES_CTE

DERIVED_COLUMNS = [
    "severity",
    "lighting_condition",
    "environmental_condition",
    "adverse_condition",
    "total_injured",
    "total_killed",
    "severity_label",
]


def with_derived(current: DataFrame) -> DataFrame:
    """The current crashes with every derived measure appended."""
    return current.withColumns(
        {
            "severity": bands.severity(),
            "lighting_condition": bands.lighting_condition(),
            "environmental_condition": bands.environmental_condition(),
            "adverse_condition": bands.adverse_condition(),
            "total_injured": bands.total_injured(),
            "total_killed": bands.total_killed(),
            "severity_label": bands.severity_label(),
        }
    )


def derived_crash_table(current: DataFrame) -> DataFrame:
    """One row per current crash with severity, the three bands, both totals and the label."""
    return with_derived(current).select(schema.KEY, *DERIVED_COLUMNS)


def severity_score(current: DataFrame) -> DataFrame:
    return current.select(schema.KEY, bands.severity().alias("severity"))


def lighting_condition(current: DataFrame) -> DataFrame:
    return current.select(schema.KEY, "hour_of_day", bands.lighting_condition().alias("lighting_condition"))


def environmental_condition(current: DataFrame) -> DataFrame:
    return current.select(
        schema.KEY, "hour_of_day", bands.environmental_condition().alias("environmental_condition")
    )


def adverse_condition(current: DataFrame) -> DataFrame:
    return current.select(schema.KEY, "hour_of_day", bands.adverse_condition().alias("adverse_condition"))


def total_injured(current: DataFrame) -> DataFrame:
    return current.select(schema.KEY, bands.total_injured().alias("total_injured"))


def total_killed(current: DataFrame) -> DataFrame:
    return current.select(schema.KEY, bands.total_killed().alias("total_killed"))


def casualty_totals(current: DataFrame) -> DataFrame:
    return current.select(
        schema.KEY, bands.total_injured().alias("total_injured"), bands.total_killed().alias("total_killed")
    )


def severity_label(current: DataFrame) -> DataFrame:
    return current.select(schema.KEY, bands.severity_label().alias("severity_label"))


COMPLETE_CASE_COLUMNS = ["severity", "lighting_condition", "environmental_condition", "total_injured", "total_killed"]


def complete_cases(derived: DataFrame) -> DataFrame:
    """Derived rows whose severity, bands and both totals are all known.

    The bands are never null, so this keeps the crashes whose eight casualty
    counts are all known (and whose totals fit in an int).
    """
    return derived.dropna(how="any", subset=COMPLETE_CASE_COLUMNS)


def adverse_crashes(current: DataFrame) -> DataFrame:
    """Current crashes at adverse hours (below 6 or from 18); a null hour is not adverse."""
    return current.where(bands.adverse_condition() == bands.ADVERSE).select(schema.KEY, "hour_of_day", "factor_1")


# Expected-result SQL (DuckDB).  DERIVED_CTE adds ``derived`` to the current crashes.
DERIVED_CTE = CURRENT_CRASHES_CTE + """,
derived AS (
  SELECT *,
    persons_killed AS severity,
    CASE WHEN hour_of_day = 5 THEN 'Dawn' WHEN hour_of_day >= 6 AND hour_of_day < 18 THEN 'Daylight'
         WHEN hour_of_day = 18 THEN 'Dusk' ELSE 'Night' END AS lighting_condition,
    CASE WHEN hour_of_day >= 6 AND hour_of_day < 18 THEN 'Daylight' ELSE 'Night/Dark' END
      AS environmental_condition,
    CASE WHEN hour_of_day < 6 OR hour_of_day >= 18 THEN 'Adverse' ELSE 'Normal' END AS adverse_condition,
    CAST(CASE WHEN CAST(persons_injured AS BIGINT) + pedestrians_injured + cyclists_injured + motorists_injured
                   BETWEEN -2147483648 AND 2147483647
              THEN CAST(persons_injured AS BIGINT) + pedestrians_injured + cyclists_injured + motorists_injured
         END AS INTEGER) AS total_injured,
    CAST(CASE WHEN CAST(persons_killed AS BIGINT) + pedestrians_killed + cyclists_killed + motorists_killed
                   BETWEEN -2147483648 AND 2147483647
              THEN CAST(persons_killed AS BIGINT) + pedestrians_killed + cyclists_killed + motorists_killed
         END AS INTEGER) AS total_killed,
    CASE WHEN persons_killed > 0 THEN 1 ELSE 0 END AS severity_label
  FROM current
)
"""

SEVERITY_SCORE_SQL = DERIVED_CTE + "SELECT collision_id, severity FROM derived"
LIGHTING_CONDITION_SQL = DERIVED_CTE + "SELECT collision_id, hour_of_day, lighting_condition FROM derived"
ENVIRONMENTAL_CONDITION_SQL = DERIVED_CTE + "SELECT collision_id, hour_of_day, environmental_condition FROM derived"
ADVERSE_CONDITION_SQL = DERIVED_CTE + "SELECT collision_id, hour_of_day, adverse_condition FROM derived"
TOTAL_INJURED_SQL = DERIVED_CTE + "SELECT collision_id, total_injured FROM derived"
TOTAL_KILLED_SQL = DERIVED_CTE + "SELECT collision_id, total_killed FROM derived"
CASUALTY_TOTALS_SQL = DERIVED_CTE + "SELECT collision_id, total_injured, total_killed FROM derived"
SEVERITY_LABEL_SQL = DERIVED_CTE + "SELECT collision_id, severity_label FROM derived"
DERIVED_CRASH_TABLE_SQL = DERIVED_CTE + (
    "SELECT collision_id, severity, lighting_condition, environmental_condition, adverse_condition, "
    "total_injured, total_killed, severity_label FROM derived"
)
COMPLETE_CASES_SQL = DERIVED_CRASH_TABLE_SQL + (
    " WHERE severity IS NOT NULL AND total_injured IS NOT NULL AND total_killed IS NOT NULL"
)
ADVERSE_CRASHES_SQL = DERIVED_CTE + (
    "SELECT collision_id, hour_of_day, factor_1 FROM derived WHERE adverse_condition = 'Adverse'"
)
