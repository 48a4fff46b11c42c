"""How strongly fatal crashes go with each attribute of a crash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import bands
from crashlens.functions.parsing import is_blank, trimmed_upper
from crashlens.functions.search import ROAD_SURFACE, factor_matches
from crashlens.operators.weather import WEATHER_CTE, weather_counts


def _attributes() -> dict[str, Column]:
    return {
        "lighting_condition": bands.lighting_condition(),
        "environmental_condition": bands.environmental_condition(),
        "hour_of_day": F.col("hour_of_day").cast("string"),
        "road_surface": factor_matches(ROAD_SURFACE).cast("string"),
        "borough": F.col("borough"),
        "factor_1": F.col("factor_1"),
        "vehicle_type_1": F.col("vehicle_type_1"),
    }


def severity_by_value(current: DataFrame, zip_areas: DataFrame, readings: DataFrame) -> DataFrame:
    """(attribute, value, n_fatal, n_other): fatal and other crashes for each value of each attribute.

    Text is compared without surrounding white space and case; crashes without
    a value are left out of that attribute.  All attributes but the weather
    come from one pass, in which every task counts its own values first.
    """
    fatal = bands.severity_label() == 1
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in _attributes().items()])
    one = F.lit(1).cast("bigint")
    plain = current.select(fatal.alias("fatal"), one.alias("n"), F.inline(pairs))
    weather = weather_counts(current, zip_areas, readings).select(
        (F.col("label") == 1).alias("fatal"), F.col("n_crashes").alias("n"), F.lit("weather").alias("attribute"),
        F.col("weather").alias("value"),
    )
    return plain.unionByName(weather).where(~is_blank("value")).groupBy("attribute", trimmed_upper("value").alias("value")).agg(
        F.coalesce(F.sum(F.when(F.col("fatal"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_fatal"),
        F.coalesce(F.sum(F.when(~F.col("fatal"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_other"),
    )


def _upper_tail(spark: SparkSession, chi_square: float, degrees: int) -> float:
    """The probability that a chi-square variable reaches a value, from the library that Spark ML's tests use."""
    gamma = spark.sparkContext._jvm.org.apache.commons.math3.special.Gamma
    return float(gamma.regularizedGammaQ(degrees / 2, chi_square / 2))


def associations(by_value: DataFrame) -> DataFrame:
    """Pearson's statistic, Cramér's V and the p-value of each attribute, from its counts by value.

    The statistics are null where an attribute has fewer than two values or
    only one label occurs.
    """
    n = (F.col("n_fatal") + F.col("n_other")).cast("double")
    totals = by_value.groupBy("attribute").agg(
        F.sum(F.col("n_fatal") + F.col("n_other")).alias("n_crashes"), F.count(F.lit(1)).alias("n_values"),
        (F.sum("n_fatal") / F.sum(F.col("n_fatal") + F.col("n_other"))).alias("rate"),
    )
    # With two labels, both squared deviations of a value are equal, so one term stands for both.
    deviation = F.try_divide(F.pow(F.col("n_fatal") - n * F.col("rate"), F.lit(2)), n * F.col("rate") * (1 - F.col("rate")))
    rows = by_value.join(totals, "attribute").groupBy("attribute", "n_crashes", "n_values", "rate").agg(
        F.sum(deviation).alias("chi_square")
    )
    spark, found = by_value.sparkSession, []
    for r in rows.collect():  # one row for each attribute
        tested = r["n_values"] > 1 and 0 < r["rate"] < 1
        chi = float(r["chi_square"]) if tested else None
        found.append((
            r["attribute"], r["n_crashes"], r["n_values"], chi, (chi / r["n_crashes"]) ** 0.5 if tested else None,
            _upper_tail(spark, chi, r["n_values"] - 1) if tested else None,
        ))
    found += [(a, 0, 0, None, None, None) for a in [*_attributes(), "weather"] if a not in {f[0] for f in found}]
    return spark.createDataFrame(
        found, "attribute string, n_crashes bigint, n_values bigint, chi_square double, cramers_v double, p_value double"
    )


# Expected-result SQL (DuckDB) for the counts by value, which the statistics follow from.
SEVERITY_BY_VALUE_SQL = WEATHER_CTE + """,
item AS (
  SELECT persons_killed > 0 AS fatal, unnest([
    {'attribute': 'lighting_condition', 'value': CASE WHEN hour_of_day = 5 THEN 'Dawn' WHEN hour_of_day BETWEEN 6 AND 17
      THEN 'Daylight' WHEN hour_of_day = 18 THEN 'Dusk' ELSE 'Night' END},
    {'attribute': 'environmental_condition', 'value': CASE WHEN hour_of_day BETWEEN 6 AND 17 THEN 'Daylight' ELSE 'Night/Dark' END},
    {'attribute': 'hour_of_day', 'value': CAST(hour_of_day AS VARCHAR)},
    {'attribute': 'weather', 'value': weather},
    {'attribute': 'road_surface', 'value': CAST(coalesce(contains(factor_1, 'Road Surface'), false)
      OR coalesce(contains(factor_2, 'Road Surface'), false) AS VARCHAR)},
    {'attribute': 'borough', 'value': borough},
    {'attribute': 'factor_1', 'value': factor_1},
    {'attribute': 'vehicle_type_1', 'value': vehicle_type_1}], recursive := true)
  FROM with_weather
)
SELECT attribute, upper(trim(value)) AS value, CAST(count(*) FILTER (WHERE fatal) AS BIGINT) AS n_fatal,
       CAST(count(*) FILTER (WHERE NOT coalesce(fatal, false)) AS BIGINT) AS n_other
FROM item WHERE trim(value) <> '' GROUP BY 1, 2
"""
