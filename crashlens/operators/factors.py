"""Contributing-factor search and its shares.

A share is one conditional aggregate (matching and total in the same pass),
not a filtered count plus a second full count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.search import ROAD_SURFACE, SEARCHED_FACTORS, UNSPECIFIED, factor_matches
from crashlens.operators.versions import CURRENT_CRASHES_CTE

DEFAULT_TERMS = (ROAD_SURFACE, UNSPECIFIED)


def factor_search(
    current: DataFrame, term: str = UNSPECIFIED, columns: tuple[str, ...] = SEARCHED_FACTORS
) -> DataFrame:
    """Current crashes in which one of the factor ``columns`` contains ``term`` literally."""
    return current.where(factor_matches(term, columns)).select(schema.KEY, *columns)


def road_surface_crashes(current: DataFrame) -> DataFrame:
    return factor_search(current, ROAD_SURFACE)


def _pct(matching: F.Column, total: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(matching * F.lit(100.0), total), F.lit(0.0))


def factor_search_share(
    current: DataFrame, term: str = UNSPECIFIED, columns: tuple[str, ...] = SEARCHED_FACTORS
) -> DataFrame:
    """One row: the term, matching crashes, all crashes and the percentage (0.0 when empty)."""
    counts = current.agg(
        F.count_if(factor_matches(term, columns)).alias("matching"), F.count(F.lit(1)).alias("total")
    )
    return counts.select(
        F.lit(term).alias("term"), "matching", "total", _pct(F.col("matching"), F.col("total")).alias("pct")
    )


def road_surface_share(current: DataFrame) -> DataFrame:
    return factor_search_share(current, ROAD_SURFACE)


def factor_term_shares(
    current: DataFrame,
    terms: tuple[str, ...] | list[str] = DEFAULT_TERMS,
    columns: tuple[str, ...] = SEARCHED_FACTORS,
) -> DataFrame:
    """Shares of many search terms from a single scan: one conditional count per term."""
    distinct_terms = list(dict.fromkeys(terms))
    if not distinct_terms:
        raise ValueError("at least one search term is required")
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(factor_matches(t, columns)).alias(f"m{i}") for i, t in enumerate(distinct_terms)
    ]
    wide = current.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("term"), F.col(f"m{i}").alias("matching"))
                for i, t in enumerate(distinct_terms)
            ]
        )
    )
    return wide.select("total", rows.alias("r")).select(
        "r.term", "r.matching", "total", _pct(F.col("r.matching"), F.col("total")).alias("pct")
    )


# Expected-result SQL (DuckDB).
def _match_sql(term: str) -> str:
    quoted = term.replace("'", "''")
    return (
        f"(coalesce(contains(factor_1, '{quoted}'), false) OR coalesce(contains(factor_2, '{quoted}'), false))"
    )


def _share_select_sql(term: str) -> str:
    quoted = term.replace("'", "''")
    return (
        f"SELECT '{quoted}' AS term, CAST(count(*) FILTER (WHERE {_match_sql(term)}) AS BIGINT) AS matching, "
        "CAST(count(*) AS BIGINT) AS total, "
        f"coalesce(100.0 * count(*) FILTER (WHERE {_match_sql(term)}) / nullif(count(*), 0), 0.0) AS pct "
        "FROM current"
    )


FACTOR_SEARCH_SQL = CURRENT_CRASHES_CTE + (
    "SELECT collision_id, factor_1, factor_2 FROM current WHERE " + _match_sql(UNSPECIFIED)
)
ROAD_SURFACE_CRASHES_SQL = CURRENT_CRASHES_CTE + (
    "SELECT collision_id, factor_1, factor_2 FROM current WHERE " + _match_sql(ROAD_SURFACE)
)
FACTOR_SEARCH_SHARE_SQL = CURRENT_CRASHES_CTE + _share_select_sql(UNSPECIFIED)
ROAD_SURFACE_SHARE_SQL = CURRENT_CRASHES_CTE + _share_select_sql(ROAD_SURFACE)
FACTOR_TERM_SHARES_SQL = (
    CURRENT_CRASHES_CTE + _share_select_sql(ROAD_SURFACE) + "\nUNION ALL\n" + _share_select_sql(UNSPECIFIED)
)
