"""Where crashes concentrate: counts on a grid of 0.01 degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.versions import CURRENT_CRASHES_CTE

CELLS_PER_DEGREE = 100


def is_located() -> Column:
    """Whether latitude and longitude name a place on Earth; both 0 stands for an unknown one."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def _cell(degrees: str) -> Column:
    return F.floor(F.col(degrees) * F.lit(float(CELLS_PER_DEGREE))).cast("int")


def crash_density_map(current: DataFrame) -> DataFrame:
    """Crashes and deaths of every grid cell with a crash, and the crashes in it and its eight neighbours.

    Crashes are counted by cell first.  Each count then goes to the nine cells
    around it, which are summed: two aggregates and no join of the grid with itself.
    """
    cells = current.where(is_located()).groupBy(_cell("latitude").alias("lat_cell"), _cell("longitude").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("persons_killed"), F.lit(0)).cast("bigint").alias("killed")
    )
    steps = F.array(*[F.struct(F.lit(i).alias("lat"), F.lit(j).alias("lon")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    sent = cells.withColumn("step", F.explode(steps))
    own = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    around = sent.groupBy((F.col("lat_cell") + F.col("step.lat")).alias("lat_cell"), (F.col("lon_cell") + F.col("step.lon")).alias("lon_cell")).agg(
        F.sum(F.when(own, F.col("n"))).alias("n_crashes"), F.sum(F.when(own, F.col("killed"))).alias("deaths"),
        F.sum("n").alias("n_around"),
    )
    return around.where("n_crashes is not null")


# Expected-result SQL (DuckDB).
LOCATED_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"

CRASH_DENSITY_MAP_SQL = CURRENT_CRASHES_CTE + f""",
cell AS (
  SELECT CAST(floor(latitude * 100.0::DOUBLE) AS INTEGER) AS a, CAST(floor(longitude * 100.0::DOUBLE) AS INTEGER) AS o,
         count(*) AS n, coalesce(sum(persons_killed), 0) AS deaths
  FROM current WHERE {LOCATED_SQL} GROUP BY 1, 2
)
SELECT c.a AS lat_cell, c.o AS lon_cell, CAST(c.n AS BIGINT) AS n_crashes, CAST(c.deaths AS BIGINT) AS deaths,
       CAST((SELECT sum(d.n) FROM cell d WHERE d.a BETWEEN c.a - 1 AND c.a + 1 AND d.o BETWEEN c.o - 1 AND c.o + 1) AS BIGINT)
         AS n_around
FROM cell c
"""
