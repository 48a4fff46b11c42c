"""Crashes beside the weather at their time and place.

A crash has the weather of its borough's latest reading.  Only the borough and
the minute of a crash matter for that, so crashes are counted by both first and
the counts, not the crashes, meet the readings: at most one row for each minute
and borough, however many crashes there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import bands
from crashlens.functions.parsing import trimmed_upper
from crashlens.operators.lookups import with_filled_borough, zip_lookup_sql
from crashlens.operators.versions import CURRENT_CRASHES_CTE

_DAY = 86_400_000_000


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date")).cast("bigint")


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a timestamp without zone; daylight saving plays no part."""
    t = F.col(time)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60
    return _day(t.cast("date")) * _DAY + seconds.cast("bigint") * 1_000_000 + (
        F.date_part(F.lit("SECOND"), t) * 1_000_000
    ).cast("bigint")


def counting_readings(readings: DataFrame) -> DataFrame:
    """(place, at, weather, until): each borough's readings, one for each moment.

    Of several readings at one moment the one with the greatest id counts.
    ``until`` is the borough's next reading, null for the last.
    """
    timed = readings.select(trimmed_upper("borough").alias("place"), _micros("observed_at").alias("at"), "reading_id", "weather")
    counting = timed.groupBy("place", "at").agg(F.max_by("weather", "reading_id").alias("weather"))
    return counting.withColumn("until", F.lead("at").over(Window.partitionBy("place").orderBy("at")))


def _crashes_by_minute(current: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """(place, day, at, label, n_crashes, deaths) of crashes; ``at`` is null without a time."""
    day = _day(F.col("crash_date"))
    located = with_filled_borough(current.select("borough", "zip_code", "crash_date", "crash_minute", "persons_killed"), zip_areas)
    return located.groupBy(
        trimmed_upper("borough").alias("place"), day.alias("day"),
        (day * _DAY + F.col("crash_minute").cast("bigint") * 60_000_000).alias("at"),
        bands.severity_label().alias("label"),
    ).agg(F.count(F.lit(1)).alias("n_crashes"), F.sum("persons_killed").alias("deaths"))


def _spells(readings: DataFrame, days: DataFrame) -> DataFrame:
    """(place, day, from, until, weather): the weather in force, cut at the start of each of ``days``.

    So a crash finds its weather among the rows of its own day, even where the
    last reading is from long before.  Readings and days grow with time only.
    """
    starts = days.select("place", (F.col("day") * _DAY).alias("at"), F.lit(None).cast("struct<weather:string>").alias("seen"))
    seen = readings.select("place", "at", F.struct("weather").alias("seen")).unionByName(starts)
    by_time = Window.partitionBy("place").orderBy("at", F.col("seen").isNotNull())
    in_force = seen.select(
        "place", F.floor(F.col("at") / _DAY).alias("day"), F.col("at").alias("from"),
        F.lead("at").over(by_time).alias("until"),
        F.last("seen", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"),
    )
    return in_force.where("seen is not null").select("place", "day", "from", "until", "seen.weather")


def weather_counts(current: DataFrame, zip_areas: DataFrame, readings: DataFrame) -> DataFrame:
    """(weather, label, n_crashes, deaths): crashes by their weather and whether they were fatal.

    A crash without a time, a borough or an earlier reading has null weather.
    A missing borough is filled from the postal code.
    """
    crashes = _crashes_by_minute(current, zip_areas)
    days = crashes.select("place", "day").where("place is not null and day is not null").distinct()
    spells = _spells(counting_readings(readings), days)
    holds = (F.col("at") >= F.col("from")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    same_day = (crashes["place"] == spells["place"]) & (crashes["day"] == spells["day"])
    return crashes.join(spells, same_day & holds, "left").groupBy("weather", "label").agg(
        F.sum("n_crashes").alias("n_crashes"), F.sum("deaths").alias("deaths")
    )


def weather_crash_report(current: DataFrame, zip_areas: DataFrame, readings: DataFrame) -> DataFrame:
    """Crashes, deaths, hours and crashes an hour for each kind of weather.

    A reading holds until its borough's next one and the last holds no time;
    hours are summed over all boroughs.  Crashes of unknown weather share a
    null row, without hours.
    """
    none = F.lit(0).cast("bigint")
    hours = counting_readings(readings).select(
        "weather", none.alias("n_crashes"), none.alias("deaths"),
        (F.coalesce(F.col("until") - F.col("at"), F.lit(0)) / 3.6e9).alias("hours"),
    )
    counts = weather_counts(current, zip_areas, readings).select(
        "weather", "n_crashes", "deaths", F.lit(None).cast("double").alias("hours")
    )
    report = counts.union(hours).groupBy("weather").agg(
        F.sum("n_crashes").alias("n_crashes"), F.coalesce(F.sum("deaths"), none).alias("deaths"), F.sum("hours").alias("hours")
    )
    known = F.col("weather").isNotNull()
    return report.where(known | (F.col("n_crashes") > 0)).select(
        "weather", "n_crashes", "deaths", F.when(known, F.col("hours")).alias("hours"),
        F.when(known, F.try_divide("n_crashes", "hours")).alias("crashes_per_hour"),
    )


# Expected-result SQL (DuckDB).  WEATHER_CTE adds ``with_weather``, the current crashes with their weather.
WEATHER_CTE = CURRENT_CRASHES_CTE + ", lk AS (" + zip_lookup_sql() + """),
reading AS (
  SELECT upper(trim(borough)) AS place, observed_at, arg_max(weather, reading_id) AS weather
  FROM weather_readings GROUP BY 1, 2
),
placed AS (
  SELECT c.*, upper(trim(coalesce(c.borough, lk.b))) AS place,
         c.crash_date::TIMESTAMP + to_minutes(c.crash_minute) AS crashed_at
  FROM current c LEFT JOIN lk ON c.zip_code = lk.z
),
with_weather AS (
  SELECT p.*, r.weather FROM placed p ASOF LEFT JOIN reading r ON p.place = r.place AND p.crashed_at >= r.observed_at
)
"""

WEATHER_CRASH_REPORT_SQL = WEATHER_CTE + """,
held AS (
  SELECT weather, lead(observed_at) OVER (PARTITION BY place ORDER BY observed_at) - observed_at AS lasted FROM reading
),
hours AS (SELECT weather, coalesce(sum(epoch(lasted)), 0) / 3600 AS hours FROM held GROUP BY weather),
crashes AS (SELECT weather, count(*) AS n, sum(persons_killed) AS deaths FROM with_weather GROUP BY weather)
SELECT coalesce(h.weather, c.weather) AS weather, CAST(coalesce(c.n, 0) AS BIGINT) AS n_crashes,
       CAST(coalesce(c.deaths, 0) AS BIGINT) AS deaths, h.hours, coalesce(c.n, 0) / nullif(h.hours, 0) AS crashes_per_hour
FROM hours h FULL JOIN crashes c ON h.weather = c.weather
"""
