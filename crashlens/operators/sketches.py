"""Approximate per-borough statistics from mergeable sketches.

Both aggregates build a fixed-size sketch per group in every task and merge
sketches after the shuffle, so memory per group stays bounded and the large
null-borough group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.  At 0.01 about 95%
# of estimates fall within 2% of the true count, inside a 5% tolerance.
LOCATION_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_locations(current: DataFrame, rsd: float = LOCATION_RSD) -> DataFrame:
    """Exact crash count and estimated distinct (latitude, longitude) pairs per borough.

    Pairs count only when both coordinates are known; 0.0 is a value.  Adding
    0.0 folds -0.0 into 0.0 so both spellings are one location.
    """
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    location = F.when(both, F.struct((F.col("latitude") + 0.0).alias("lat"), (F.col("longitude") + 0.0).alias("lon")))
    return current.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.approx_count_distinct(location, rsd).alias("approx_locations"),
    )


def approx_injury_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of persons injured per borough; values that occur in the group."""
    q = F.percentile_approx("persons_injured", [0.5, 0.9], accuracy)
    return (
        current.groupBy("borough")
        .agg(F.count("persons_injured").alias("n"), q.alias("_q"))
        .select(
            "borough",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )
