"""Crashes joined with their companion tables: postal areas and person records.

Joins are planned so the hot keys never meet a shuffle un-reduced: the busiest
postal code is counted per task before any join (density), the postal lookup
is small enough for Spark's size-checked broadcast, and person records are
reduced to one row per crash before they meet the crash table (broadcast at
runtime when that reduced side is small, otherwise one shuffle per side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.parsing import lenient_int
from crashlens.operators.versions import CURRENT_CRASHES_CTE

REPORTED, FROM_ZIP, NO_SOURCE = "reported", "zip", "none"
INJURED, KILLED = "Injured", "Killed"


def zip_lookup(zip_areas: DataFrame) -> DataFrame:
    """Postal code as an integer -> borough; one row per code (the first borough if a code repeats)."""
    return (
        zip_areas.select(lenient_int("zip_code").alias("_zip"), F.col("borough").alias("_zip_borough"))
        .where(F.col("_zip").isNotNull())
        .groupBy("_zip")
        .agg(F.min("_zip_borough").alias("_zip_borough"))
    )


def with_filled_borough(crashes: DataFrame, zip_areas: DataFrame, source: str | None = None) -> DataFrame:
    """``crashes`` with a missing borough filled from the postal lookup; a reported one is kept as is.

    ``source`` names a further column that says where the borough comes from.
    """
    joined = crashes.join(zip_lookup(zip_areas), F.col("zip_code") == F.col("_zip"), "left")
    found = (
        F.when(F.col("borough").isNotNull(), F.lit(REPORTED))
        .when(F.col("_zip_borough").isNotNull(), F.lit(FROM_ZIP))
        .otherwise(F.lit(NO_SOURCE))
    )
    filled = {"borough": F.coalesce("borough", "_zip_borough")} | ({source: found} if source else {})
    return joined.withColumns(filled).drop("_zip", "_zip_borough")


def borough_backfill(current: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """The borough of every crash, filled from the postal lookup where it is missing, and its source."""
    return with_filled_borough(current.select(schema.KEY, "zip_code", "borough"), zip_areas, "borough_source")


def zip_area_crash_density(current: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Crashes per postal area and per square kilometre; one row per area.

    Crashes are counted per postal code first (partial counts per task), so
    the join only meets one row per code, however hot the code is.
    """
    per_zip = current.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("crashes")
    )
    areas = zip_areas.select("zip_code", "borough", "area_name", "area_sq_km", lenient_int("zip_code").alias("_zip"))
    joined = areas.join(
        per_zip.withColumnRenamed("zip_code", "_crash_zip"), F.col("_zip") == F.col("_crash_zip"), "left"
    )
    crashes = F.coalesce(F.col("crashes"), F.lit(0).cast("bigint"))
    return joined.select(
        "zip_code",
        "borough",
        "area_name",
        crashes.alias("crashes"),
        F.try_divide(crashes.cast("double"), F.col("area_sq_km")).alias("crashes_per_sq_km"),
    )


def person_counts_per_crash(persons: DataFrame) -> DataFrame:
    """Distinct injured and killed persons per collision_id.

    Copies of a person row collapse in the first aggregate, and the second rolls
    people up per crash.  Both, and a join on the crash that follows, use one
    partitioning by crash, so person rows cross the network once.
    """
    people = persons.repartition(schema.KEY).groupBy(schema.KEY, "person_id").agg(
        F.max((F.col("person_injury") == INJURED).cast("int")).alias("_inj"),
        F.max((F.col("person_injury") == KILLED).cast("int")).alias("_kil"),
    )
    return people.groupBy(schema.KEY).agg(
        F.sum("_inj").cast("bigint").alias("person_injured"), F.sum("_kil").cast("bigint").alias("person_killed")
    )


def casualty_reconciliation(current: DataFrame, persons: DataFrame) -> DataFrame:
    """Reported casualty counts against person records, one row per current crash."""
    counts = person_counts_per_crash(persons)
    joined = current.select(schema.KEY, "persons_injured", "persons_killed").join(counts, schema.KEY, "left")
    p_inj = F.coalesce(F.col("person_injured"), F.lit(0).cast("bigint"))
    p_kil = F.coalesce(F.col("person_killed"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("persons_injured").isNull() | F.col("persons_killed").isNull(), F.lit("unknown"))
        .when((F.col("persons_injured") == p_inj) & (F.col("persons_killed") == p_kil), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        schema.KEY,
        F.col("persons_injured").alias("reported_injured"),
        p_inj.alias("person_injured"),
        F.col("persons_killed").alias("reported_killed"),
        p_kil.alias("person_killed"),
        status.alias("status"),
    )


def person_casualty_counts(persons: DataFrame) -> DataFrame:
    """Distinct people per (road-user type, injury outcome); copies count once."""
    return (
        persons.select("person_type", "person_injury", "person_id")
        .distinct()
        .groupBy("person_type", "person_injury")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Expected-result SQL (DuckDB).
_ZIP_SQL = r"TRY_CAST(regexp_extract(zip_code, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)"

def zip_lookup_sql() -> str:
    """The postal lookup as (z, b): the code as a number and its borough."""
    return f"SELECT {_ZIP_SQL} AS z, min(borough) AS b FROM zip_areas WHERE {_ZIP_SQL} IS NOT NULL GROUP BY 1"


BOROUGH_BACKFILL_SQL = CURRENT_CRASHES_CTE + (
    ", lk AS (" + zip_lookup_sql() + ")\n"
    "SELECT c.collision_id, c.zip_code, CASE WHEN c.borough IS NOT NULL THEN c.borough ELSE lk.b END AS borough, "
    "CASE WHEN c.borough IS NOT NULL THEN 'reported' WHEN lk.b IS NOT NULL THEN 'zip' ELSE 'none' END "
    "AS borough_source FROM current c LEFT JOIN lk ON c.zip_code = lk.z"
)

ZIP_AREA_CRASH_DENSITY_SQL = CURRENT_CRASHES_CTE + (
    ", per_zip AS (SELECT zip_code AS z, count(*) AS crashes FROM current WHERE zip_code IS NOT NULL "
    "GROUP BY 1)\n"
    "SELECT a.zip_code, a.borough, a.area_name, CAST(coalesce(p.crashes, 0) AS BIGINT) AS crashes, "
    "coalesce(p.crashes, 0) / a.area_sq_km AS crashes_per_sq_km "
    "FROM zip_areas a LEFT JOIN per_zip p ON " + _ZIP_SQL.replace("zip_code", "a.zip_code") + " = p.z"
)

CASUALTY_RECONCILIATION_SQL = CURRENT_CRASHES_CTE + """,
pc AS (
  SELECT collision_id,
         count(DISTINCT person_id) FILTER (WHERE person_injury = 'Injured') AS pi,
         count(DISTINCT person_id) FILTER (WHERE person_injury = 'Killed') AS pk
  FROM crash_persons GROUP BY collision_id
)
SELECT c.collision_id, c.persons_injured AS reported_injured, CAST(coalesce(pc.pi, 0) AS BIGINT) AS person_injured,
       c.persons_killed AS reported_killed, CAST(coalesce(pc.pk, 0) AS BIGINT) AS person_killed,
       CASE WHEN c.persons_injured IS NULL OR c.persons_killed IS NULL THEN 'unknown'
            WHEN c.persons_injured = coalesce(pc.pi, 0) AND c.persons_killed = coalesce(pc.pk, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM current c LEFT JOIN pc USING (collision_id)
"""

PERSON_CASUALTY_COUNTS_SQL = """
SELECT person_type, person_injury, CAST(count(DISTINCT person_id) AS BIGINT) AS n
FROM crash_persons GROUP BY person_type, person_injury
"""
