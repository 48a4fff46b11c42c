"""Literal factor search, as a native Column predicate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SEARCHED_FACTORS = ("factor_1", "factor_2")
ROAD_SURFACE = "Road Surface"
UNSPECIFIED = "Unspecified"


def factor_matches(term: str, columns: tuple[str, ...] = SEARCHED_FACTORS) -> Column:
    """True when any searched column contains ``term`` as a literal, case-sensitive substring.

    ``contains`` has no pattern characters ('%' and '_' are plain) and is
    pushed down to Parquet scans as a string filter.  A null column simply
    does not match, so a match beside a null still counts; the result is never null.
    """
    if not term:
        raise ValueError("search term must be a non-empty string")
    hits = [F.coalesce(F.col(c).contains(F.lit(term)), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, hits)
