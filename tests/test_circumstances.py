"""What makes crashes fatal, frequent or clustered: hand-made rows and plain recomputation."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from crashlens import jobs, schema
from crashlens.operators import (
    associations,
    cleaning,
    density,
    fatality_factors,
    intervals,
    level_changes,
    patterns,
    weather,
)

from .conftest import duck, rows_of, same_rows, sql_rows

DAY = dt.date(2023, 5, 1)


def crashes(spark, rows: list[dict]):
    """Current crashes made up for the test; columns that are not named are null."""
    filled = [{schema.KEY: i, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.TYPED_COLUMNS) for r in filled], schema.TYPED_DDL)


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(
        [("11101", " queens", "A", 2.0)], "zip_code string, borough string, area_name string, area_sq_km double"
    )


def test_weather_is_that_of_the_last_reading(spark, areas):
    readings = spark.createDataFrame(
        [
            (1, "QUEENS", dt.datetime(2023, 4, 1, 0, 0), "Snow"), (2, "QUEENS", dt.datetime(2023, 5, 1, 6, 0), "Fog"),
            (3, "QUEENS", dt.datetime(2023, 5, 1, 6, 0), "Rain"), (4, "QUEENS", dt.datetime(2023, 5, 1, 8, 0), "Clear"),
            (5, "BRONX", dt.datetime(2023, 5, 1, 9, 0), "Cloudy"),
        ],
        "reading_id long, borough string, observed_at timestamp_ntz, weather string",
    )
    at = {"borough": "Queens ", "crash_date": DAY, "persons_killed": 0}
    table = crashes(spark, [
        at | {"crash_minute": 359, "persons_killed": 2},  # one minute before the rain: the snow of a month ago
        at | {"crash_minute": 360}, at | {"crash_minute": 479, "borough": None, "zip_code": 11101},
        at | {"crash_minute": 480}, at | {"crash_minute": 480, "crash_date": dt.date(2024, 1, 1), "persons_killed": None},
        at | {"crash_minute": None, "persons_killed": 1}, at | {"crash_minute": 500, "borough": "BRONX"},
        at | {"crash_minute": 500, "borough": None}, at | {"crash_minute": 1, "crash_date": dt.date(2023, 3, 1)},
    ])
    rows = {r[0]: tuple(r)[1:] for r in weather.weather_crash_report(table, areas, readings).collect()}
    month = 30 * 24 + 6
    assert rows == {
        "Snow": (1, 2, month, 1 / month), "Rain": (2, 0, 2.0, 1.0), "Clear": (2, 0, 0.0, None), "Cloudy": (0, 0, 0.0, None),
        None: (4, 1, None, None),
    }


def test_density_counts_neighbours(spark):
    places = [(40.701, -73.999), (40.709, -73.991), (40.711, -73.989), (40.731, -73.989), (0.0, 0.0), (91.0, 1.0), (None, 1.0), (-0.001, 0.0)]
    table = crashes(spark, [{"latitude": a, "longitude": o, "persons_killed": 1} for a, o in places])
    rows = sorted(tuple(r) for r in density.crash_density_map(table).select("lat_cell", "lon_cell", "n_crashes", "deaths", "n_around").collect())
    assert rows == [(-1, 0, 1, 1, 1), (4070, -7400, 2, 2, 3), (4071, -7399, 1, 1, 3), (4073, -7399, 1, 1, 1)]


def test_odds_are_at_the_minimum(spark, data_dir):
    counts = fatality_factors.feature_counts(jobs.current_crashes(spark, f"{data_dir}/sf0.01"))
    names = fatality_factors.CONTEXT
    model = fatality_factors.fit_odds(counts, names)
    x = np.column_stack([np.ones(len(counts)), counts[names]])
    n, fatal = counts["n"].to_numpy(), counts["fatal"].to_numpy()
    b = np.array([model.intercept, *model.coefficients])

    def loss(b):
        margin = x @ b
        nll = (n * np.log1p(np.exp(margin)) - fatal * margin).sum() / n.sum()
        return nll + 0.000005 * (b[1:] ** 2).sum()

    for i in range(len(b)):  # no coefficient can move by half a percent without a loss
        for step in (-0.005, 0.005):
            assert loss(b + step * np.eye(len(b))[i]) > loss(b)
    report = {r[0]: tuple(r)[1:] for r in jobs.fatality_factor_odds(spark, f"{data_dir}/sf0.01").collect()}
    assert list(report) == names and report["night"][2] == pytest.approx(math.exp(b[3]))
    assert report["night"][0] == n[counts["night"] == 1].sum()


def test_odds_of_a_feature_that_no_crash_has_or_that_settles_the_label(spark):
    rows = [{"hour_of_day": 12, "persons_killed": k, "borough": b} for k, b in [(0, "BRONX"), (0, None), (1, None), (0, "bronx ")]]
    counts = fatality_factors.feature_counts(crashes(spark, rows))
    odds = {r[0]: tuple(r)[1:] for r in fatality_factors.factor_odds(spark, counts, fatality_factors.fit_odds(counts, fatality_factors.CONTEXT)).collect()}
    assert odds["queens"] == (0, 0, 1.0) and odds["bronx"][:2] == (2, 0) and 0 < odds["bronx"][2] < 0.01
    with pytest.raises(fatality_factors.SingleLabelError, match="fatal"):
        fatality_factors.fit_odds(counts[counts["fatal"] == 0], fatality_factors.CONTEXT)


def test_cross_validation_agrees_with_row_by_row_scores(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    folds = {(r["model"], r["fold"]): r for r in jobs.fatality_model_selection(spark, base).collect()}
    assert len(folds) == 10 and sum(r["n_test"] for r in folds.values()) == 2 * jobs.current_crashes(spark, base).count()
    rows = jobs.current_crashes(spark, base).select(
        fatality_factors.fold_of().alias("fold"), "hour_of_day", (schema_killed() > 0).alias("fatal")
    ).collect()

    def dark(r):
        return r["hour_of_day"] is None or not 6 <= r["hour_of_day"] < 18

    for fold in range(5):
        rate = {}
        for d in (False, True):
            train = [bool(r["fatal"]) for r in rows if r["fold"] != fold and dark(r) == d]
            rate[d] = sum(train) / len(train)
        test = [(rate[dark(r)], bool(r["fatal"])) for r in rows if r["fold"] == fold]
        got = folds["environment", fold]
        assert (got["n_test"], got["n_fatal"]) == (len(test), sum(f for _, f in test))
        assert got["log_loss"] == pytest.approx(-sum(math.log(p if f else 1 - p) for p, f in test) / len(test), rel=0.01)
        pairs = [(p > q) + (p == q) / 2 for p, f in test if f for q, g in test if not g]
        assert got["auc"] == pytest.approx(sum(pairs) / len(pairs))


def schema_killed():
    from pyspark.sql import functions as F

    return F.col("persons_killed")


def test_association_by_hand(spark):
    rows = [("a", 8, 2), ("b", 5, 5), ("c", 9, 1)]
    counts = spark.createDataFrame([("factor_1", v, f, o) for v, o, f in rows] + [("borough", "x", 1, 2)], "attribute string, value string, n_fatal long, n_other long")
    found = {r[0]: tuple(r)[1:] for r in associations.associations(counts).collect()}
    expected = sum((o - 10 * 22 / 30) ** 2 / (10 * 22 / 30) + (f - 10 * 8 / 30) ** 2 / (10 * 8 / 30) for _, o, f in rows)
    # With two degrees of freedom the upper tail is exp(-x / 2).
    assert found["factor_1"] == (30, 3, pytest.approx(expected), pytest.approx(math.sqrt(expected / 30)), pytest.approx(math.exp(-expected / 2)))
    assert found["borough"] == (3, 1, None, None, None) and found["weather"][:2] == (0, 0) and len(found) == 8


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_by_value_match_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    counts = associations.severity_by_value(jobs.current_crashes(spark, base), jobs.zip_areas(spark, base), jobs.weather_readings(spark, base))
    assert same_rows(rows_of(counts), sql_rows(duck(base), associations.SEVERITY_BY_VALUE_SQL))


def test_patterns_agree_with_every_combination(spark):
    random.seed(4)
    texts = [None, "", "Glare", "glare ", "Rain", "Fog", "Ice"]
    rows = [
        {f"factor_{i}": random.choice(texts) for i in range(1, 6)} | {"vehicle_type_1": random.choice(["Sedan", "Taxi", None])}
        for _ in range(200)
    ]
    held = []
    for r in rows:
        items = {("vehicle: " if c.startswith("v") else "factor: ") + v.strip().lower() for c, v in r.items() if v and v.strip()}
        held.append(items)
    every = sorted(set().union(*held))
    share = {i: sum(i in h for h in held) / len(held) for i in every}
    expected = {}
    for size in range(2, len(every) + 1):
        for items in itertools.combinations(every, size):
            n = sum(set(items) <= h for h in held)
            if n * 100 >= 7 * len(held):
                expected[items] = (n, pytest.approx(n / len(held) / math.prod(share[i] for i in items)))
    got = {tuple(r["items"]): (r["n_crashes"], r["lift"]) for r in patterns.factor_vehicle_patterns(crashes(spark, rows), 7).collect()}
    assert got == expected and any(len(k) > 3 for k in got)
    assert patterns.factor_vehicle_patterns(crashes(spark, [])).count() == 0


def test_patterns_hold_few_crashes_in_each_task(spark, monkeypatch):
    parts, fit = [], patterns.FPGrowth.fit
    monkeypatch.setattr(patterns, "CRASHES_PER_TASK", 4)
    monkeypatch.setattr(patterns.FPGrowth, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    made_up = [{"factor_1": "Ice", "vehicle_type_1": "Bus"}] * 10
    found = patterns.factor_vehicle_patterns(crashes(spark, made_up).coalesce(1)).collect()
    assert [(r["items"], r["n_crashes"]) for r in found] == [(["factor: ice", "vehicle: bus"], 10)]
    assert parts == [3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, data_dir, folder):
    found = jobs.factor_vehicle_patterns(spark, f"{data_dir}/{folder}").where("size(items) = 2")
    assert same_rows(rows_of(found), sql_rows(duck(f"{data_dir}/{folder}"), patterns.PAIR_PATTERNS_SQL))


def best_by_trying(counts: list[int]) -> list[int]:
    """The best cuts among all that leave periods of a week or more."""
    days = len(counts)
    penalty = sum((a - b) ** 2 for a, b in itertools.pairwise(counts)) / (days - 1) * math.log(days)
    best = None
    for size in range(days // 7):
        for cuts in itertools.combinations(range(7, days - 6), size):
            parts = [counts[a:b] for a, b in itertools.pairwise([0, *cuts, days])]
            if min(map(len, parts)) >= 7:
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + size * penalty
                if best is None or (round(cost, 7), size, cuts) < best:
                    best = (round(cost, 7), size, cuts)
    return list(best[2])


def test_level_changes_are_the_best_of_all():
    random.seed(1)
    for days in (14, 20, 29, 33):
        for _ in range(6):
            levels = [random.choice([0, 3, 30]) for _ in range(4)]
            counts = [levels[i * 4 // days] + random.choice([0, 1]) for i in range(days)]
            assert level_changes.best_cuts(np.array(counts)) == best_by_trying(counts)
    assert level_changes.best_cuts(np.array([5] * 60)) == [] == level_changes.best_cuts(np.array([0] * 6 + [99] * 7))


def test_level_changes_by_borough(spark):
    days = [DAY + dt.timedelta(i) for i in range(30)]
    rows = [{"crash_date": d, "borough": "queens "} for i, d in enumerate(days) for _ in range(1 if i < 20 else 9)]
    rows += [{"crash_date": DAY, "borough": " "}, {"crash_date": DAY}, {"borough": "BRONX"}]
    got = sorted((tuple(r) for r in level_changes.crash_level_changes(crashes(spark, rows)).collect()), key=str)
    assert got == [
        ("QUEENS", days[0], days[19], 20, 1.0, None), ("QUEENS", days[20], days[29], 90, 9.0, 8.0),
        (None, days[0], days[29], 2, pytest.approx(2 / 30), None),
    ]
    assert level_changes.crash_level_changes(crashes(spark, [{"borough": "BRONX"}])).count() == 0


def test_intervals_agree_with_resampled_rows(spark):
    rng = np.random.default_rng(3)
    label = (rng.random(400) < 0.15).astype(float)
    score = np.where(rng.random(400) < 0.3 + 0.4 * label, 0.7, 0.1)
    rows = [(float(y), float(s), float(s > 0.5)) for y, s in zip(label, score)]
    table = spark.createDataFrame(rows, "label double, probability double, prediction double")
    found = {r[0]: r[1:] for r in [intervals.rmse_interval(table), *intervals.classifier_intervals(table)]}
    metrics = {"rmse": [], "accuracy": [], "weighted_precision": [], "roc_auc": []}
    for picked in [np.arange(400), *rng.integers(0, 400, (3000, 400))]:
        y, s = label[picked], score[picked]
        p = (s > 0.5).astype(float)
        metrics["rmse"].append(np.sqrt(np.mean((y - p) ** 2)))
        metrics["accuracy"].append(np.mean(y == p))
        metrics["weighted_precision"].append(sum(np.mean(y[p == c] == c) * np.mean(y == c) for c in (0.0, 1.0)))
        high, low = np.mean(s[y == 1] > 0.5), np.mean(s[y == 0] > 0.5)
        metrics["roc_auc"].append(high * (1 - low) + (high * low + (1 - high) * (1 - low)) / 2)
    for name, values in metrics.items():
        n, estimate, lower, upper = found[name]
        assert n == 400 and estimate == pytest.approx(values[0], rel=1e-9)
        assert np.quantile(values, 0.005) <= lower <= np.quantile(values, 0.05)
        assert np.quantile(values, 0.95) <= upper <= np.quantile(values, 0.995)
    assert found["weighted_recall"] == found["accuracy"]


def test_intervals_without_rows_or_one_label(spark):
    table = spark.createDataFrame([], "label double, probability double, prediction double")
    assert intervals.rmse_interval(table) == ("rmse", 0, None, None, None)
    assert all(r[1:] == (0, None, None, None) for r in intervals.classifier_intervals(table))
    one = spark.createDataFrame([(0.0, 0.2, 0.0)], table.schema)
    assert intervals.classifier_intervals(one)[:2] == [("roc_auc", 1, None, None, None), ("accuracy", 1, 1.0, 1.0, 1.0)]


def test_metric_intervals_use_the_models_metrics(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    found = {r["metric"]: r for r in jobs.model_metric_intervals(spark, base).collect()}
    assert found["rmse"]["estimate"] == pytest.approx(jobs.regression_rmse(spark, base).first()["rmse"])
    assert found["roc_auc"]["estimate"] == pytest.approx(jobs.roc_auc(spark, base).first()[0])
    assert found["weighted_precision"]["estimate"] == pytest.approx(jobs.weighted_precision(spark, base).first()[0])
    assert all(r["lower"] <= r["estimate"] <= r["upper"] for r in found.values()) and len(found) == 5


def test_cleaning_by_hand_and_again(spark, areas):
    rows = [
        {"borough": " ", "zip_code": 11101, "factor_1": "Glare ", "factor_2": "GLARE", "hour_of_day": 24, "crash_minute": 90},
        {"borough": "bronx", "factor_1": "GLARE", "vehicle_type_5": "", "hour_of_day": -1, "persons_injured": -2},
        {"factor_3": "glare", "vehicle_type_1": "Van", "vehicle_type_2": "VAN", "latitude": 0.0, "longitude": 0.0},
    ]

    def keep(df, name):
        return df

    once = cleaning.cleaned_crashes(crashes(spark, rows), areas, keep)
    got = {r[schema.KEY]: r.asDict() for r in once.collect()}
    assert [got[i]["borough"] for i in range(3)] == ["QUEENS", "BRONX", None]
    assert [got[0]["factor_1"], got[0]["factor_2"], got[1]["factor_1"], got[2]["factor_3"]] == ["GLARE"] * 4
    assert [got[0]["hour_of_day"], got[1]["hour_of_day"], got[1]["persons_injured"], got[1]["vehicle_type_5"]] == [1, None, None, None]
    assert (got[2]["vehicle_type_1"], got[2]["vehicle_type_2"], got[2]["latitude"]) == ("VAN", "VAN", None)
    assert same_rows(rows_of(cleaning.cleaned_crashes(once, areas, keep)), rows_of(once))


def test_new_crashes_are_scored_by_stored_models(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    scores = {r[schema.KEY]: r for r in jobs.score_new_crashes(spark, base).collect()}
    known = {r[0] for r in jobs.current_crashes(spark, base).select(schema.KEY).collect()}
    merged = {r[schema.KEY]: r for r in jobs.csv_delivery_merge(spark, base).collect()}
    assert scores.keys() == merged.keys() - known
    rates = {}
    for band, split, fatal in (
        jobs.classification_features(spark, base).join(jobs.train_test_split(spark, base), schema.KEY)
        .join(jobs.environmental_condition(spark, base), schema.KEY).select("environmental_condition", "split", "label").collect()
    ):
        if split == "train":
            rates.setdefault(band, []).append(fatal)
    counts = [typed for _, typed in schema.COUNT_COLUMNS]
    for key, r in scores.items():
        fatal = rates[r["environmental_condition"]]
        assert r["fatal_probability"] == pytest.approx(sum(fatal) / len(fatal)) and r["fatal_prediction"] == 0.0
        assert (r["predicted_deaths"] is None) == any(merged[key][c] is None for c in counts)
