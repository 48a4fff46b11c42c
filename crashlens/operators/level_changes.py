"""When the level of daily crashes changed, for each borough."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parsing import trimmed_upper

#: Days that a period has at least.
SHORTEST = 7


def best_cuts(counts: np.ndarray) -> list[int]:
    """Where to cut daily counts into periods of constant level: the first day of each but the first.

    The cuts minimise the squared differences between counts and their
    period's mean, plus 2 * v * ln(days) for each cut; v is half the mean
    squared difference between successive days.  Of equally good cuts the
    fewest are taken, then the earliest.  Series under two periods stay whole.

    Found exactly, by the best cuts of each shorter series: the work grows
    with the square of the number of days, not with the number of crashes.
    """
    days = len(counts)
    if days < 2 * SHORTEST:
        return []
    counts = counts.astype(float)
    penalty = np.mean(np.diff(counts) ** 2) * np.log(days)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts**2))
    cost, cuts, last = np.full(days + 1, np.inf), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    cost[0] = 0

    def path(end: int) -> list[int]:
        found = []
        while end:
            found.append(end)
            end = int(last[end])
        return found[::-1]

    for end in range(SHORTEST, days + 1):
        start = np.arange(end - SHORTEST + 1)
        whole = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + whole + penalty * (start > 0)
        best = total.min()
        near = start[total <= best + 1e-9 * (1 + best)]  # equal but for rounding
        n_cuts = cuts[near] + (near > 0)
        near = near[n_cuts == n_cuts.min()]
        chosen = int(near[0]) if len(near) == 1 else min(near.tolist(), key=path)
        cost[end], cuts[end], last[end] = best, cuts[chosen] + (chosen > 0), chosen
    return path(days)[:-1]


def crash_level_changes(current: DataFrame) -> DataFrame:
    """(borough, first_date, last_date, n_crashes, mean_per_day, change): periods of constant daily level.

    Crashes are first counted by borough and day.  Every borough's series runs
    from the first to the last crash date of all crashes, days without a crash
    included.  ``change`` is against the period before, null for the first.
    Missing and blank boroughs form one null borough; crashes without a date
    are left out.
    """
    place = F.nullif(trimmed_upper("borough"), F.lit("")).alias("borough")
    daily = current.where("crash_date is not null").groupBy(place, "crash_date").agg(F.count(F.lit(1)).alias("n"))
    ends = current.agg(F.min("crash_date").alias("first"), F.max("crash_date").alias("last")).first()
    origin = np.datetime64(ends["first"] or dt.date(1970, 1, 1), "D")
    days = int((np.datetime64(ends["last"], "D") - origin).astype(int)) + 1 if ends["last"] else 0

    def periods(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, dtype=np.int64)
        counts[(pdf["crash_date"].to_numpy().astype("datetime64[D]") - origin).astype(int)] = pdf["n"]
        starts = np.array([0, *best_cuts(counts)])
        ends = np.append(starts[1:], days)
        n = np.add.reduceat(counts, starts)
        mean = n / (ends - starts)
        return pd.DataFrame({
            "borough": pdf["borough"].iloc[0], "first_date": (origin + starts).astype(object),
            "last_date": (origin + ends - 1).astype(object), "n_crashes": n, "mean_per_day": mean,
            "change": [None, *np.diff(mean)],
        })

    return daily.groupBy("borough").applyInPandas(
        periods, "borough string, first_date date, last_date date, n_crashes bigint, mean_per_day double, change double"
    )
