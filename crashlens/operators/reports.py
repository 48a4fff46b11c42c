"""Profiles, breakdowns and rankings of the current crashes.

Every count is a hash aggregate with map-side partial counts, so a hot key
(the null borough, the busiest postal code, 'Unspecified') is pre-reduced in
each task before the shuffle.  Top-k lists use ``orderBy(...).limit(k)``,
which Spark runs as a per-task top-k followed by a k-row merge, never a full
sort; ranks are numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import bands
from crashlens.operators.derive import DERIVED_CTE
from crashlens.operators.versions import CURRENT_CRASHES_CTE

NUMERIC_PROFILE = [
    "zip_code",
    "latitude",
    "longitude",
    "hour_of_day",
    *[typed for _, typed in schema.COUNT_COLUMNS],
]
TEXT_PROFILE = ["borough", "factor_1", "factor_2", "vehicle_type_1"]


def summary_stats(current: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and extremes per profiled column, in one pass."""
    aggs: list[Column] = []
    for c in NUMERIC_PROFILE:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    for c in TEXT_PROFILE:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = current.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
            null_s.alias("min_text"),
            null_s.alias("max_text"),
        )
        for c in NUMERIC_PROFILE
    ] + [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            null_d.alias("mean"),
            null_d.alias("stddev"),
            null_d.alias("min"),
            null_d.alias("max"),
            F.col(f"{c}__min").alias("min_text"),
            F.col(f"{c}__max").alias("max_text"),
        )
        for c in TEXT_PROFILE
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _counts(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def factor_counts(current: DataFrame) -> DataFrame:
    """Crashes per exact factor_1 text, most frequent first; null is a group."""
    return _counts(current, ["factor_1"]).orderBy(F.desc("n"), F.asc_nulls_last("factor_1"))


def borough_counts(current: DataFrame) -> DataFrame:
    """Crashes per exact borough text, most frequent first; null is a group."""
    return _counts(current, ["borough"]).orderBy(F.desc("n"), F.asc_nulls_last("borough"))


def daily_counts(current: DataFrame) -> DataFrame:
    """Crashes per crash date in date order, null last; no gap filling."""
    return _counts(current, ["crash_date"]).orderBy(F.asc_nulls_last("crash_date"))


def crash_trend(current: DataFrame) -> DataFrame:
    """Crashes and deaths of every calendar date, with the weekly level and the change on the year.

    Dates without crashes count 0.  The windows run over one row for each date,
    however many crashes there are.
    """
    dated = current.where(F.col("crash_date").isNotNull())
    daily = dated.groupBy("crash_date").agg(F.count(F.lit(1)).alias("n"), F.sum("persons_killed").alias("deaths"))
    days = daily.agg(F.min("crash_date").alias("first"), F.max("crash_date").alias("last")).where("first is not null")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("crash_date"))
    by_date = Window.orderBy("crash_date")
    zero = F.lit(0).cast("bigint")
    return (
        calendar.join(daily, "crash_date", "left")
        .select(
            "crash_date", (F.weekday("crash_date") + 1).alias("weekday"), F.coalesce("n", zero).alias("n"),
            F.coalesce("deaths", zero).alias("deaths"),
        )
        .withColumn("avg_7_days", F.when(F.row_number().over(by_date) > 6, F.avg("n").over(by_date.rowsBetween(-6, 0))))
        .withColumn("change_on_year", F.col("n") - F.lag("n", 364).over(by_date))
    )


def borough_hour_severity(current: DataFrame) -> DataFrame:
    """Crashes and deaths per (borough, hour); deaths sum to null when all are unknown."""
    return current.groupBy("borough", "hour_of_day").agg(
        F.count(F.lit(1)).alias("total_accidents"),
        F.sum(bands.severity()).cast("bigint").alias("total_severity"),
    )


def lighting_counts(current: DataFrame) -> DataFrame:
    return _counts(current, [bands.lighting_condition().alias("lighting_condition")]).orderBy(
        F.desc("n"), F.asc("lighting_condition")
    )


def environment_counts(current: DataFrame) -> DataFrame:
    return _counts(current, [bands.environmental_condition().alias("environmental_condition")]).orderBy(
        F.desc("n"), F.asc("environmental_condition")
    )


def hour_environment_counts(current: DataFrame) -> DataFrame:
    """Crashes per observed hour with its environment band, hour ascending, null first."""
    return (
        _counts(current, ["hour_of_day"])
        .select("hour_of_day", bands.environmental_condition().alias("environmental_condition"), "n")
        .orderBy(F.asc_nulls_first("hour_of_day"))
    )


def adverse_factor_counts(current: DataFrame) -> DataFrame:
    """factor_1 counts over adverse-hour crashes, all factors, most frequent first."""
    adverse = current.where(bands.adverse_condition() == bands.ADVERSE)
    return _counts(adverse, ["factor_1"]).orderBy(F.desc("n"), F.asc_nulls_last("factor_1"))


def row_count(current: DataFrame) -> DataFrame:
    return current.agg(F.count(F.lit(1)).alias("n"))


#: A crash names up to five vehicles.
ALL_VEHICLES = (1, 2, 3, 4, 5)


def vehicle_factor_counts(current: DataFrame, vehicles: tuple[int, ...] = ALL_VEHICLES) -> DataFrame:
    """Vehicles, and crashes with such a vehicle, per borough, vehicle type and factor.

    A vehicle exists when its type or its factor is known.  The vehicles of a
    crash that agree in both are counted before they are spread over rows, so
    the report takes one aggregate and no distinct count.
    """
    named = [F.struct(F.col(f"vehicle_type_{v}").alias("vehicle_type"), F.col(f"factor_{v}").alias("factor")) for v in vehicles]
    known = F.filter(F.array(*named), lambda v: v["vehicle_type"].isNotNull() | v["factor"].isNotNull())
    kinds = current.select("borough", known.alias("known")).select(
        "borough", "known", F.explode(F.array_distinct("known")).alias("kind")
    )
    alike = F.size(F.filter("known", lambda v: v.eqNullSafe(F.col("kind"))))
    return kinds.groupBy("borough", "kind.vehicle_type", "kind.factor").agg(
        F.sum(alike).alias("n_vehicles"), F.count(F.lit(1)).alias("n_crashes")
    )


def borough_vehicle_counts(current: DataFrame) -> DataFrame:
    """Crashes per (borough, first vehicle type); ordered by borough then n, both descending."""
    return _counts(current, ["borough", "vehicle_type_1"]).orderBy(
        F.desc_nulls_last("borough"), F.desc("n"), F.asc_nulls_last("vehicle_type_1")
    )


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k; the order must be total."""
    if k < 0:
        raise ValueError("k must not be negative")
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top_crashes(current: DataFrame, measure: str, k: int) -> DataFrame:
    cols = [schema.KEY, "crash_date", "borough", "persons_injured", "persons_killed"]
    ranked = _ranked_top(
        current.select(*cols), [F.desc_nulls_last(measure), F.asc(schema.KEY)], k
    )
    return ranked.select("rank", *cols)


def top_injury_crashes(current: DataFrame, k: int = 20) -> DataFrame:
    return _top_crashes(current, "persons_injured", k)


def top_fatal_crashes(current: DataFrame, k: int = 20) -> DataFrame:
    return _top_crashes(current, "persons_killed", k)


_HOTSPOT_COLUMNS = ["rank", "borough", "hour_of_day", "total_accidents", "total_severity"]


def hotspots_by_volume(groups: DataFrame, k: int = 20) -> DataFrame:
    """The k borough-hours with the most crashes (``groups`` from borough_hour_severity)."""
    order = [F.desc("total_accidents"), F.asc_nulls_last("borough"), F.asc_nulls_last("hour_of_day")]
    return _ranked_top(groups, order, k).select(*_HOTSPOT_COLUMNS)


def hotspots_by_severity(groups: DataFrame, k: int = 20) -> DataFrame:
    """The k borough-hours with the most deaths; unknown totals rank last."""
    order = [F.desc_nulls_last("total_severity"), F.asc_nulls_last("borough"), F.asc_nulls_last("hour_of_day")]
    return _ranked_top(groups, order, k).select(*_HOTSPOT_COLUMNS)


def top_factors(current: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent factor_1 values; the null group may take a slot."""
    order = [F.desc("n"), F.asc_nulls_last("factor_1")]
    return _ranked_top(_counts(current, ["factor_1"]), order, k).select("rank", "factor_1", "n")


def widespread_vehicle_types(vehicle_groups: DataFrame, k: int = 10) -> DataFrame:
    """Vehicle types ranked by how many (borough, type) groups they occur in, not by volume.

    ``vehicle_groups`` is borough_vehicle_counts; each exact borough spelling
    and the null borough count as separate groups.
    """
    spread = (
        vehicle_groups.where(F.col("vehicle_type_1").isNotNull())
        .groupBy("vehicle_type_1")
        .agg(F.count(F.lit(1)).alias("n_boroughs"))
    )
    order = [F.desc("n_boroughs"), F.asc("vehicle_type_1")]
    return _ranked_top(spread, order, k).select("rank", "vehicle_type_1", "n_boroughs")


def widespread_vehicle_breakdown(vehicle_groups: DataFrame, k: int = 10) -> DataFrame:
    """The borough breakdown of only the k widespread types.

    The type list has at most k rows, a bound set by the caller, so it is
    broadcast for a semi join and the groups never shuffle for it.
    """
    chosen = widespread_vehicle_types(vehicle_groups, k).select("vehicle_type_1")
    return (
        vehicle_groups.join(F.broadcast(chosen), "vehicle_type_1", "left_semi")
        .select("borough", "vehicle_type_1", "n")
        .orderBy(F.desc_nulls_last("borough"), F.desc("n"), F.asc("vehicle_type_1"))
    )


# Expected-result SQL (DuckDB).
def _profile_numeric_sql(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
        f"max(CAST({c} AS DOUBLE)) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM current"
    )


def _profile_text_sql(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, NULL::DOUBLE AS mean, "
        f"NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS max, min({c}) AS min_text, "
        f"max({c}) AS max_text FROM current"
    )


SUMMARY_STATS_SQL = CURRENT_CRASHES_CTE + "\nUNION ALL\n".join(
    [_profile_numeric_sql(c) for c in NUMERIC_PROFILE] + [_profile_text_sql(c) for c in TEXT_PROFILE]
)

FACTOR_COUNTS_SQL = CURRENT_CRASHES_CTE + (
    "SELECT factor_1, CAST(count(*) AS BIGINT) AS n FROM current GROUP BY factor_1 "
    "ORDER BY n DESC, factor_1 ASC NULLS LAST"
)
BOROUGH_COUNTS_SQL = CURRENT_CRASHES_CTE + (
    "SELECT borough, CAST(count(*) AS BIGINT) AS n FROM current GROUP BY borough "
    "ORDER BY n DESC, borough ASC NULLS LAST"
)
DAILY_COUNTS_SQL = CURRENT_CRASHES_CTE + (
    "SELECT crash_date, CAST(count(*) AS BIGINT) AS n FROM current GROUP BY crash_date "
    "ORDER BY crash_date ASC NULLS LAST"
)
BOROUGH_HOUR_SEVERITY_SQL = CURRENT_CRASHES_CTE + (
    "SELECT borough, hour_of_day, CAST(count(*) AS BIGINT) AS total_accidents, "
    "CAST(sum(persons_killed) AS BIGINT) AS total_severity FROM current GROUP BY borough, hour_of_day"
)
LIGHTING_COUNTS_SQL = DERIVED_CTE + (
    "SELECT lighting_condition, CAST(count(*) AS BIGINT) AS n FROM derived GROUP BY lighting_condition "
    "ORDER BY n DESC, lighting_condition"
)
ENVIRONMENT_COUNTS_SQL = DERIVED_CTE + (
    "SELECT environmental_condition, CAST(count(*) AS BIGINT) AS n FROM derived "
    "GROUP BY environmental_condition ORDER BY n DESC, environmental_condition"
)
HOUR_ENVIRONMENT_COUNTS_SQL = DERIVED_CTE + (
    "SELECT hour_of_day, environmental_condition, CAST(count(*) AS BIGINT) AS n FROM derived "
    "GROUP BY hour_of_day, environmental_condition ORDER BY hour_of_day ASC NULLS FIRST"
)
ADVERSE_FACTOR_COUNTS_SQL = DERIVED_CTE + (
    "SELECT factor_1, CAST(count(*) AS BIGINT) AS n FROM derived WHERE adverse_condition = 'Adverse' "
    "GROUP BY factor_1 ORDER BY n DESC, factor_1 ASC NULLS LAST"
)
ROW_COUNT_SQL = CURRENT_CRASHES_CTE + "SELECT CAST(count(*) AS BIGINT) AS n FROM current"
BOROUGH_VEHICLE_COUNTS_SQL = CURRENT_CRASHES_CTE + (
    "SELECT borough, vehicle_type_1, CAST(count(*) AS BIGINT) AS n FROM current "
    "GROUP BY borough, vehicle_type_1 ORDER BY borough DESC NULLS LAST, n DESC, vehicle_type_1 ASC NULLS LAST"
)


def _top_crashes_sql(measure: str) -> str:
    return CURRENT_CRASHES_CTE + (
        f"SELECT CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, collision_id) AS INTEGER) AS rank, "
        "collision_id, crash_date, borough, persons_injured, persons_killed FROM current "
        f"ORDER BY {measure} DESC NULLS LAST, collision_id LIMIT 20"
    )


TOP_INJURY_CRASHES_SQL = _top_crashes_sql("persons_injured")
TOP_FATAL_CRASHES_SQL = _top_crashes_sql("persons_killed")

_GROUPS_CTE = CURRENT_CRASHES_CTE + (
    ", groups AS (SELECT borough, hour_of_day, CAST(count(*) AS BIGINT) AS total_accidents, "
    "CAST(sum(persons_killed) AS BIGINT) AS total_severity FROM current GROUP BY borough, hour_of_day)\n"
)
HOTSPOTS_BY_VOLUME_SQL = _GROUPS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY total_accidents DESC, borough ASC NULLS LAST, "
    "hour_of_day ASC NULLS LAST) AS INTEGER) AS rank, borough, hour_of_day, total_accidents, total_severity "
    "FROM groups ORDER BY rank LIMIT 20"
)
HOTSPOTS_BY_SEVERITY_SQL = _GROUPS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY total_severity DESC NULLS LAST, borough ASC NULLS LAST, "
    "hour_of_day ASC NULLS LAST) AS INTEGER) AS rank, borough, hour_of_day, total_accidents, total_severity "
    "FROM groups ORDER BY rank LIMIT 20"
)
TOP_FACTORS_SQL = CURRENT_CRASHES_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, factor_1 ASC NULLS LAST) AS INTEGER) AS rank, "
    "factor_1, CAST(count(*) AS BIGINT) AS n FROM current GROUP BY factor_1 ORDER BY rank LIMIT 10"
)
_SPREAD_CTE = CURRENT_CRASHES_CTE + (
    ", vgroups AS (SELECT borough, vehicle_type_1, CAST(count(*) AS BIGINT) AS n FROM current "
    "GROUP BY borough, vehicle_type_1),\n"
    "spread AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, vehicle_type_1) AS INTEGER) AS rank, "
    "vehicle_type_1, CAST(count(*) AS BIGINT) AS n_boroughs FROM vgroups WHERE vehicle_type_1 IS NOT NULL "
    "GROUP BY vehicle_type_1)\n"
)
WIDESPREAD_VEHICLE_TYPES_SQL = _SPREAD_CTE + "SELECT * FROM spread WHERE rank <= 10 ORDER BY rank"
WIDESPREAD_VEHICLE_BREAKDOWN_SQL = _SPREAD_CTE + (
    "SELECT borough, vehicle_type_1, n FROM vgroups "
    "WHERE vehicle_type_1 IN (SELECT vehicle_type_1 FROM spread WHERE rank <= 10) "
    "ORDER BY borough DESC NULLS LAST, n DESC, vehicle_type_1"
)

VEHICLE_FACTOR_REPORT_SQL = CURRENT_CRASHES_CTE + (
    ", vehicles AS ("
    + " UNION ALL ".join(
        f"SELECT collision_id, borough, vehicle_type_{v} AS vehicle_type, factor_{v} AS factor FROM current"
        for v in ALL_VEHICLES
    )
    + ")\nSELECT borough, vehicle_type, factor, count(*) AS n_vehicles, count(DISTINCT collision_id) AS n_crashes "
    "FROM vehicles WHERE vehicle_type IS NOT NULL OR factor IS NOT NULL GROUP BY ALL"
)

CRASH_TREND_REPORT_SQL = CURRENT_CRASHES_CTE + (
    ", days AS (SELECT CAST(unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY)) AS DATE) AS d "
    "FROM current), counted AS (SELECT d, count(collision_id) AS n, "
    "CAST(coalesce(sum(persons_killed), 0) AS BIGINT) AS deaths FROM days LEFT JOIN current ON crash_date = d GROUP BY d)\n"
    "SELECT a.d AS crash_date, isodow(a.d) AS weekday, a.n, a.deaths, "
    "CASE WHEN a.d >= (SELECT min(d) FROM days) + 6 "
    "THEN (SELECT avg(b.n) FROM counted b WHERE b.d BETWEEN a.d - 6 AND a.d) END AS avg_7_days, "
    "a.n - y.n AS change_on_year FROM counted a LEFT JOIN counted y ON y.d = a.d - 364"
)
