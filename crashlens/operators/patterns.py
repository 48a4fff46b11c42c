"""Contributing factors and vehicle types that occur together in crashes."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.parsing import WHITESPACE, is_blank
from crashlens.operators.versions import CURRENT_CRASHES_CTE

_KINDS = {"factor: ": [typed for _, typed in schema.FACTOR_COLUMNS], "vehicle: ": [typed for _, typed in schema.VEHICLE_COLUMNS]}

#: Crashes whose items one task holds in memory.
CRASHES_PER_TASK = 250_000


def crash_items() -> Column:
    """The distinct factors and vehicle types of a crash, over all its vehicles, as labelled text."""
    items = [
        F.when(~is_blank(c), F.concat(F.lit(kind), F.lower(F.btrim(c, F.lit(WHITESPACE)))))
        for kind, columns in _KINDS.items() for c in columns
    ]
    return F.array_distinct(F.array_compact(F.array(*items)))


def factor_vehicle_patterns(current: DataFrame, min_percent: float = 1) -> DataFrame:
    """(items, n_crashes, lift) of every set of two or more items that enough crashes hold.

    Enough is ``min_percent`` percent of all crashes, those without items
    included.  ``lift`` compares a set's share of crashes with what it would
    be if its items were independent.  Spark's frequent-pattern growth finds
    the sets; no pairs of crashes or items are listed for it.
    """
    total = current.count()
    schema_out = "items array<string>, n_crashes bigint, lift double"
    if not total:
        return current.sparkSession.createDataFrame([], schema_out)
    # A little below the bound, so that no set is lost to rounding; the filter is exact.
    miner = FPGrowth(itemsCol="items", minSupport=min(1.0, max(0.0, (min_percent / 100) * (1 - 1e-9))))
    # Parts of the stored table grow with its files, and the miner keeps each part in memory.
    spread = current.select(crash_items().alias("items")).repartition(-(-total // CRASHES_PER_TASK))
    sets = miner.fit(spread).freqItemsets
    frequent = sets.where(F.col("freq") * 100 >= F.lit(min_percent) * F.lit(total)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("n_crashes")
    )
    alone = frequent.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("n_crashes") / total).alias("share"))
    together = frequent.where("size(items) > 1")
    expected = together.select("items", F.explode("items").alias("item")).join(alone, "item").groupBy("items").agg(
        F.product("share").alias("expected")
    )
    return together.join(expected, "items").select(
        "items", "n_crashes", (F.col("n_crashes") / total / F.col("expected")).alias("lift")
    )


# Expected-result SQL (DuckDB) for the sets of two items.
_ITEM_SQL = reduce(
    lambda a, b: f"{a}, {b}",
    [f"'{kind}' || lower(nullif(trim({c}), ''))" for kind, columns in _KINDS.items() for c in columns],
)
PAIR_PATTERNS_SQL = CURRENT_CRASHES_CTE + f""",
item AS (SELECT DISTINCT collision_id, unnest([{_ITEM_SQL}]) AS item FROM current),
single AS (SELECT item, count(*) AS n FROM item WHERE item IS NOT NULL GROUP BY item),
total AS (SELECT count(*) AS total FROM current),
pair AS (
  SELECT a.item AS a, b.item AS b, count(*) AS n FROM item a JOIN item b USING (collision_id) WHERE a.item < b.item GROUP BY 1, 2
)
SELECT [a, b] AS items, CAST(p.n AS BIGINT) AS n_crashes, p.n * total / (x.n * y.n)::DOUBLE AS lift
FROM pair p JOIN single x ON p.a = x.item JOIN single y ON p.b = y.item, total WHERE p.n * 100 >= total
"""
