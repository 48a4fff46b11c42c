"""Derived crash measures as native Column expressions.

The three time bands look only at hour_of_day, never at crash_minute.  They
deliberately disagree on a missing hour: lighting calls it Night, the
environment calls it Night/Dark, and the adverse flag calls it Normal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schema

# Lighting band labels.
DAWN, DAYLIGHT, DUSK, NIGHT = "Dawn", "Daylight", "Dusk", "Night"
# Environment band labels.
ENV_DAYLIGHT, ENV_NIGHT = "Daylight", "Night/Dark"
# Adverse flag labels.
ADVERSE, NORMAL = "Adverse", "Normal"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def lighting_condition(hour: Column | str = "hour_of_day") -> Column:
    """5 is Dawn, 6-17 Daylight, 18 Dusk; everything else, null included, is Night."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when(h == 5, DAWN)
        .when((h >= 6) & (h < 18), DAYLIGHT)
        .when(h == 18, DUSK)
        .otherwise(NIGHT)
    )


def environmental_condition(hour: Column | str = "hour_of_day") -> Column:
    """6-17 is Daylight; every other hour, null included, is Night/Dark."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when((h >= 6) & (h < 18), ENV_DAYLIGHT).otherwise(ENV_NIGHT)


def adverse_condition(hour: Column | str = "hour_of_day") -> Column:
    """Below 6 or at least 18 is Adverse; 6-17 and a null hour are Normal."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when((h < 6) | (h >= 18), ADVERSE).otherwise(NORMAL)


def severity(killed: str = "persons_killed") -> Column:
    """Severity is the death count as reported; null stays null."""
    return F.col(killed)


def severity_label(killed: str = "persons_killed") -> Column:
    """1 when anyone died, else 0; an unknown death count is 0."""
    return F.when(F.col(killed) > 0, 1).otherwise(0)


def checked_sum(columns: list[str]) -> Column:
    """Sum of int columns; null when any term is null or the sum leaves the int range.

    The sum is taken as bigint, so it cannot overflow before the range check.
    """
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.col(c).cast("bigint")
    return F.when(total.between(INT_MIN, INT_MAX), total.cast("int"))


def total_injured() -> Column:
    """Persons + pedestrians + cyclists + motorists injured.

    The persons figure probably already includes the other three, so this
    double counts; the total is defined this way on purpose and kept so.
    """
    return checked_sum(schema.INJURED_COUNTS)


def total_killed() -> Column:
    """The same four-term sum for deaths (double counting kept as defined)."""
    return checked_sum(schema.KILLED_COUNTS)
