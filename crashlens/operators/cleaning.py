"""The corrected crashes with missing and inconsistent values mended."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.parsing import WHITESPACE
from crashlens.operators.density import LOCATED_SQL, is_located
from crashlens.operators.lookups import with_filled_borough, zip_lookup_sql
from crashlens.operators.versions import CORRECTION_MERGE_SQL

FACTORS = [typed for _, typed in schema.FACTOR_COLUMNS]
VEHICLES = [typed for _, typed in schema.VEHICLE_COLUMNS]


def _tidy(column: str) -> Column:
    return F.nullif(F.btrim(column, F.lit(WHITESPACE)), F.lit(""))


def respellings(crashes: DataFrame, columns: list[str]) -> DataFrame:
    """(spelling, commonest): the texts in ``columns`` that are more often spelled in another case.

    Spellings are counted over all columns together; ties go to the least by
    code point.
    """
    counts = crashes.select(F.explode(F.array_compact(F.array(*columns))).alias("spelling")).groupBy("spelling").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The least (-n, spelling) is the commonest spelling.
    best = counts.groupBy(F.lower("spelling").alias("word")).agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best"))
    return counts.join(best, F.lower("spelling") == F.col("word")).where("spelling != best.spelling").select(
        "spelling", F.col("best.spelling").alias("commonest")
    )


def cleaned_crashes(
    corrected: DataFrame, zip_areas: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """One row for each corrected crash, with its columns.

    Text loses surrounding white space, and empty text becomes null.  A missing
    borough is filled from the postal code.  Factors and vehicle types take
    their commonest spelling.  An impossible hour becomes the hour of the crash
    time.  Negative counts and coordinates off the map become null.  Cleaning
    the result again changes nothing.

    ``keep`` writes a table under a name and reads it back; it holds the
    respellings, few beside the crashes, which each column looks up.
    """
    tidy = corrected.withColumns({c: _tidy(c) for c in ["borough", *FACTORS, *VEHICLES]})
    filled = with_filled_borough(tidy, zip_areas)
    hour = F.when(F.col("hour_of_day").between(0, 23), F.col("hour_of_day")).otherwise(F.floor(F.col("crash_minute") / 60).cast("int"))
    located = is_located()
    cleaned = filled.withColumns(
        {"borough": F.upper(_tidy("borough")), "hour_of_day": hour}
        | {c: F.when(F.col(c) >= 0, F.col(c)) for _, c in schema.COUNT_COLUMNS}
        | {c: F.when(located, F.col(c)) for c in ("latitude", "longitude")}
    )
    for name, columns in (("factor_respellings", FACTORS), ("vehicle_respellings", VEHICLES)):
        changes = keep(respellings(tidy, columns), name)
        for c in columns:
            change = changes.select(F.col("spelling").alias("_from"), F.col("commonest").alias("_to"))
            cleaned = cleaned.join(change, F.col(c) == F.col("_from"), "left").withColumn(c, F.coalesce("_to", c)).drop("_from", "_to")
    return cleaned.select(*corrected.columns)


# Expected-result SQL (DuckDB).
def _spelling_sql(name: str, columns: list[str]) -> str:
    texts = ", ".join(columns)
    return f"""{name}_n AS (
  SELECT s, count(*) AS n FROM (SELECT unnest([{texts}]) AS s FROM tidy) WHERE s IS NOT NULL GROUP BY s
),
{name} AS (SELECT lower(s) AS w, first(s ORDER BY n DESC, encode(s)) AS best FROM {name}_n GROUP BY 1)"""


_TIDY_SQL = ", ".join(f"nullif(trim({c}), '') AS {c}" for c in ["borough", *FACTORS, *VEHICLES])
_COUNTS_SQL = ", ".join(f"CASE WHEN {c} >= 0 THEN {c} END AS {c}" for _, c in schema.COUNT_COLUMNS)
_BEST_SQL = ", ".join(
    f"(SELECT best FROM {name} WHERE w = lower(t.{c})) AS {c}"
    for name, columns in (("factors", FACTORS), ("vehicles", VEHICLES)) for c in columns
)
CLEANED_CRASH_TABLE_SQL = f"""
WITH corrected AS ({CORRECTION_MERGE_SQL}),
tidy AS (SELECT * REPLACE ({_TIDY_SQL}) FROM corrected),
lk AS ({zip_lookup_sql()}),
{_spelling_sql("factors", FACTORS)},
{_spelling_sql("vehicles", VEHICLES)}
SELECT t.* REPLACE (
  upper(coalesce(t.borough, nullif(trim(lk.b), ''))) AS borough,
  CASE WHEN hour_of_day BETWEEN 0 AND 23 THEN hour_of_day ELSE CAST(crash_minute // 60 AS INTEGER) END AS hour_of_day,
  CASE WHEN {LOCATED_SQL} THEN latitude END AS latitude,
  CASE WHEN {LOCATED_SQL} THEN longitude END AS longitude,
  {_COUNTS_SQL}, {_BEST_SQL})
FROM tidy t LEFT JOIN lk ON t.zip_code = lk.z
"""
