"""Typing the raw crash extract: parse rules, the typed table, quarantine and quality counts.

All of this is row-local (narrow): it runs in the scan's stage with no
shuffle, except the data-quality summary, which is one global aggregate with
map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.parsing import (
    decimal_double,
    is_blank,
    lenient_int,
    strict_date,
    strict_minute_of_day,
)

# Typed value of each checked raw column, keyed by the raw name.
PARSERS = {
    "crash_date": strict_date,
    "crash_time": strict_minute_of_day,
    "time_of_day": lenient_int,
    "zip_code": lenient_int,
    "latitude": decimal_double,
    "longitude": decimal_double,
    **{raw: lenient_int for raw, _ in schema.COUNT_COLUMNS},
}

# Typed name of each checked raw column.
TYPED_NAMES = {
    "crash_date": "crash_date",
    "crash_time": "crash_minute",
    "time_of_day": "hour_of_day",
    "zip_code": "zip_code",
    "latitude": "latitude",
    "longitude": "longitude",
    **dict(schema.COUNT_COLUMNS),
}

RENAMES = dict(schema.FACTOR_COLUMNS + schema.VEHICLE_COLUMNS)


def typed_columns(raw_columns: list[str]) -> list[Column]:
    """Select list turning raw columns into typed ones; unknown columns pass through."""
    out = []
    for c in raw_columns:
        if c in PARSERS:
            out.append(PARSERS[c](c).alias(TYPED_NAMES[c]))
        elif c in RENAMES:
            out.append(F.col(c).alias(RENAMES[c]))
        else:
            out.append(F.col(c))
    return out


def type_crashes(raw: DataFrame) -> DataFrame:
    """One typed row per raw row, repeats included; bad values become null, never an error."""
    return raw.select(*typed_columns(raw.columns))


def parse_crash_date(raw: DataFrame) -> DataFrame:
    return raw.select(
        schema.KEY, F.col("crash_date").alias("raw_date"), strict_date("crash_date").alias("crash_date")
    )


def parse_crash_time(raw: DataFrame) -> DataFrame:
    return raw.select(
        schema.KEY, F.col("crash_time").alias("raw_time"), strict_minute_of_day("crash_time").alias("crash_minute")
    )


def cast_zip_code(raw: DataFrame) -> DataFrame:
    return raw.select(schema.KEY, F.col("zip_code").alias("raw_zip"), lenient_int("zip_code").alias("zip_code"))


def cast_coordinates(raw: DataFrame) -> DataFrame:
    return raw.select(
        schema.KEY, decimal_double("latitude").alias("latitude"), decimal_double("longitude").alias("longitude")
    )


def cast_count_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        schema.KEY,
        lenient_int("time_of_day").alias("hour_of_day"),
        *[lenient_int(r).alias(t) for r, t in schema.COUNT_COLUMNS],
    )


def _is_bad(raw_name: str) -> Column:
    """A non-blank value that its parse rule turns into null."""
    return ~is_blank(raw_name) & PARSERS[raw_name](raw_name).isNull()


def crash_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows holding at least one non-blank value that fails its parse rule.

    bad_columns lists the failing raw column names in table order.  The same
    rows still reach the typed table, with nulls in those columns.
    """
    bad = F.array_compact(
        F.array(*[F.when(_is_bad(c), F.lit(c)) for c in schema.CHECKED_RAW_COLUMNS])
    )
    return (
        raw.select(schema.KEY, schema.PUBLISHED, bad.alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )


def data_quality_summary(raw: DataFrame) -> DataFrame:
    """Missing, unparseable and valid counts per checked raw column, in one pass.

    One global aggregate (partial counts per task, then a single tiny merge),
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in schema.CHECKED_RAW_COLUMNS:
        aggs.append(F.count_if(is_blank(c)).alias(f"{c}__missing"))
        aggs.append(F.count_if(_is_bad(c)).alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__missing").alias("n_missing"),
                    F.col(f"{c}__bad").alias("n_bad"),
                )
                for c in schema.CHECKED_RAW_COLUMNS
            ]
        )
    )
    return (
        wide.select("n_rows", rows.alias("r"))
        .select(
            "r.column_name",
            "n_rows",
            "r.n_missing",
            "r.n_bad",
            (F.col("n_rows") - F.col("r.n_missing") - F.col("r.n_bad")).alias("n_valid"),
        )
    )


# Expected-result SQL (DuckDB): the typed select list over the raw crash_records view.
TYPED_SELECT_SQL = r"""
  collision_id, published_at,
  CASE WHEN regexp_full_match(crash_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
       THEN CAST(try_strptime(crash_date, '%m-%d-%Y') AS DATE) END AS crash_date,
  CASE WHEN regexp_full_match(crash_time, '([01][0-9]|2[0-3]):([0-5][0-9])')
       THEN CAST(substr(crash_time, 1, 2) AS INTEGER) * 60 + CAST(substr(crash_time, 4, 2) AS INTEGER) END
       AS crash_minute,
  TRY_CAST(regexp_extract(time_of_day, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS hour_of_day,
  borough,
  TRY_CAST(regexp_extract(zip_code, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS zip_code,
  TRY_CAST(regexp_extract(latitude, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)
       AS latitude,
  TRY_CAST(regexp_extract(longitude, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)
       AS longitude,
  location, on_street_name, cross_street_name, off_street_name,
  TRY_CAST(regexp_extract(number_of_persons_injured, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS persons_injured,
  TRY_CAST(regexp_extract(number_of_persons_killed, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS persons_killed,
  TRY_CAST(regexp_extract(number_of_pedestrians_injured, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS pedestrians_injured,
  TRY_CAST(regexp_extract(number_of_pedestrians_killed, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS pedestrians_killed,
  TRY_CAST(regexp_extract(number_of_cyclist_injured, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS cyclists_injured,
  TRY_CAST(regexp_extract(number_of_cyclist_killed, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS cyclists_killed,
  TRY_CAST(regexp_extract(number_of_motorist_injured, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS motorists_injured,
  TRY_CAST(regexp_extract(number_of_motorist_killed, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)
       AS motorists_killed,
  contributing_factor_vehicle_1 AS factor_1, contributing_factor_vehicle_2 AS factor_2,
  contributing_factor_vehicle_3 AS factor_3, contributing_factor_vehicle_4 AS factor_4,
  contributing_factor_vehicle_5 AS factor_5,
  vehicle_type_code_1 AS vehicle_type_1, vehicle_type_code_2 AS vehicle_type_2,
  vehicle_type_code_3 AS vehicle_type_3, vehicle_type_code_4 AS vehicle_type_4,
  vehicle_type_code_5 AS vehicle_type_5
"""

TYPED_CRASHES_SQL = "SELECT " + TYPED_SELECT_SQL + " FROM crash_records"

PARSE_CRASH_DATE_SQL = r"""
SELECT collision_id, crash_date AS raw_date,
  CASE WHEN regexp_full_match(crash_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
       THEN CAST(try_strptime(crash_date, '%m-%d-%Y') AS DATE) END AS crash_date
FROM crash_records
"""

PARSE_CRASH_TIME_SQL = r"""
SELECT collision_id, crash_time AS raw_time,
  CASE WHEN regexp_full_match(crash_time, '([01][0-9]|2[0-3]):([0-5][0-9])')
       THEN CAST(substr(crash_time, 1, 2) AS INTEGER) * 60 + CAST(substr(crash_time, 4, 2) AS INTEGER) END
       AS crash_minute
FROM crash_records
"""

CAST_ZIP_CODE_SQL = r"""
SELECT collision_id, zip_code AS raw_zip,
  TRY_CAST(regexp_extract(zip_code, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS zip_code
FROM crash_records
"""

CAST_COORDINATES_SQL = "SELECT collision_id, latitude, longitude FROM (" + TYPED_CRASHES_SQL + ")"

CAST_COUNT_COLUMNS_SQL = (
    "SELECT collision_id, hour_of_day, persons_injured, persons_killed, pedestrians_injured, "
    "pedestrians_killed, cyclists_injured, cyclists_killed, motorists_injured, motorists_killed "
    "FROM (" + TYPED_CRASHES_SQL + ")"
)

RAW_CRASH_SCAN_SQL = "SELECT * FROM crash_records"

# One row per (raw row, checked column) with its state: 'missing' (blank),
# 'bad' (non-blank but fails its rule) or 'ok'.
CELL_STATES_SQL = r"""
WITH t AS (
  SELECT row_number() OVER () AS rid,
    crash_date AS r_crash_date, crash_time AS r_crash_time, time_of_day AS r_time_of_day,
    zip_code AS r_zip_code, latitude AS r_latitude, longitude AS r_longitude,
    number_of_persons_injured AS r_pi, number_of_persons_killed AS r_pk,
    number_of_pedestrians_injured AS r_pdi, number_of_pedestrians_killed AS r_pdk,
    number_of_cyclist_injured AS r_ci, number_of_cyclist_killed AS r_ck,
    number_of_motorist_injured AS r_mi, number_of_motorist_killed AS r_mk,
""" + TYPED_SELECT_SQL + r"""
  FROM crash_records
),
cells AS (
  SELECT rid, collision_id, published_at, ord, column_name,
         CASE WHEN raw IS NULL OR regexp_full_match(raw, '\s*') THEN 'missing'
              WHEN typed_null THEN 'bad' ELSE 'ok' END AS state
  FROM t, LATERAL (VALUES
    (1, 'crash_date', r_crash_date, crash_date IS NULL),
    (2, 'crash_time', r_crash_time, crash_minute IS NULL),
    (3, 'time_of_day', r_time_of_day, hour_of_day IS NULL),
    (4, 'zip_code', r_zip_code, zip_code IS NULL),
    (5, 'latitude', r_latitude, latitude IS NULL),
    (6, 'longitude', r_longitude, longitude IS NULL),
    (7, 'number_of_persons_injured', r_pi, persons_injured IS NULL),
    (8, 'number_of_persons_killed', r_pk, persons_killed IS NULL),
    (9, 'number_of_pedestrians_injured', r_pdi, pedestrians_injured IS NULL),
    (10, 'number_of_pedestrians_killed', r_pdk, pedestrians_killed IS NULL),
    (11, 'number_of_cyclist_injured', r_ci, cyclists_injured IS NULL),
    (12, 'number_of_cyclist_killed', r_ck, cyclists_killed IS NULL),
    (13, 'number_of_motorist_injured', r_mi, motorists_injured IS NULL),
    (14, 'number_of_motorist_killed', r_mk, motorists_killed IS NULL)
  ) AS v(ord, column_name, raw, typed_null)
)
"""

DATA_QUALITY_SUMMARY_SQL = CELL_STATES_SQL + """
SELECT column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE state = 'missing') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE state = 'bad') AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE state = 'ok') AS BIGINT) AS n_valid
FROM cells GROUP BY column_name
"""

CRASH_QUARANTINE_SQL = CELL_STATES_SQL + """
SELECT collision_id, published_at, list(column_name ORDER BY ord) AS bad_columns
FROM cells WHERE state = 'bad'
GROUP BY rid, collision_id, published_at
"""
