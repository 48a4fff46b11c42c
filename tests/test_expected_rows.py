"""Reports on seven made-up crashes, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens import schema
from crashlens.operators import derive, lookups, reports, typed

JAN_1, JAN_3 = dt.date(2023, 1, 1), dt.date(2023, 1, 3)
CRASHES = [
    # key, date, hour, borough, zip, injured, killed, factor, vehicle
    (1, JAN_1, 5, "QUEENS", 11101, 2, 0, "Glare", "Sedan"),
    (2, JAN_1, 6, "QUEENS", 11101, 0, 1, "Glare", "Taxi"),
    (3, JAN_3, 18, "BRONX", 10451, 5, 2, "Unspecified", "Sedan"),
    (4, JAN_3, 18, "BRONX", None, 1, None, "Glare", "Sedan"),
    (5, None, None, None, 11101, None, 0, None, None),
    (6, JAN_3, 23, None, 99999, 0, 0, "Unspecified", "Bus"),
    (7, JAN_1, 17, "QUEENS", 10451, 2, 0, "Unspecified", "Sedan"),
]


@pytest.fixture(scope="module")
def current(spark):
    rows = []
    for key, date, hour, borough, area, injured, killed, factor, vehicle in CRASHES:
        row = {
            "collision_id": key, "crash_date": date, "hour_of_day": hour, "borough": borough, "zip_code": area,
            "persons_injured": injured, "persons_killed": killed, "factor_1": factor, "vehicle_type_1": vehicle,
            "pedestrians_injured": 1, "cyclists_injured": 0, "motorists_injured": 0,
            "pedestrians_killed": 0, "cyclists_killed": 0, "motorists_killed": killed,
        }
        rows.append(tuple(row.get(c) for c in schema.TYPED_COLUMNS))
    return spark.createDataFrame(rows, schema.TYPED_DDL)


def listed(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_counts(current):
    assert listed(reports.row_count(current)) == [(7,)]
    assert listed(reports.factor_counts(current)) == [("Glare", 3), ("Unspecified", 3), (None, 1)]
    assert listed(reports.borough_counts(current)) == [("QUEENS", 3), ("BRONX", 2), (None, 2)]
    assert listed(reports.daily_counts(current)) == [(JAN_1, 3), (JAN_3, 3), (None, 1)]
    assert listed(reports.lighting_counts(current)) == [("Daylight", 2), ("Dusk", 2), ("Night", 2), ("Dawn", 1)]
    assert listed(reports.environment_counts(current)) == [("Night/Dark", 5), ("Daylight", 2)]
    assert listed(reports.adverse_factor_counts(current)) == [("Glare", 2), ("Unspecified", 2)]
    by_hour = {tuple(r.asDict().values()) for r in reports.hour_environment_counts(current).collect()}
    assert {frozenset(r) for r in by_hour} == {
        frozenset(r) for r in [
            (5, "Night/Dark", 1), (6, "Daylight", 1), (17, "Daylight", 1), (18, "Night/Dark", 2), (23, "Night/Dark", 1),
            (None, "Night/Dark", 1),
        ]
    }


def test_hotspots_and_rankings(current):
    groups = reports.borough_hour_severity(current)
    assert set(listed(groups)) == {
        ("QUEENS", 5, 1, 0), ("QUEENS", 6, 1, 1), ("QUEENS", 17, 1, 0), ("BRONX", 18, 2, 2), (None, None, 1, 0), (None, 23, 1, 0),
    }
    assert listed(reports.hotspots_by_volume(groups, 2)) == [(1, "BRONX", 18, 2, 2), (2, "QUEENS", 5, 1, 0)]
    assert listed(reports.hotspots_by_severity(groups, 2)) == [(1, "BRONX", 18, 2, 2), (2, "QUEENS", 6, 1, 1)]
    assert listed(reports.top_injury_crashes(current, 3)) == [
        (1, 3, JAN_3, "BRONX", 5, 2), (2, 1, JAN_1, "QUEENS", 2, 0), (3, 7, JAN_1, "QUEENS", 2, 0),
    ]
    assert listed(reports.top_factors(current, 2)) == [(1, "Glare", 3), (2, "Unspecified", 3)]


def test_vehicles(current):
    groups = reports.borough_vehicle_counts(current)
    assert listed(groups) == [
        ("QUEENS", "Sedan", 2), ("QUEENS", "Taxi", 1), ("BRONX", "Sedan", 2), (None, "Bus", 1), (None, None, 1),
    ]
    assert listed(reports.widespread_vehicle_types(groups, 2)) == [(1, "Sedan", 2), (2, "Bus", 1)]
    assert listed(reports.widespread_vehicle_breakdown(groups, 1)) == [("QUEENS", "Sedan", 2), ("BRONX", "Sedan", 2)]
    assert ("QUEENS", "Sedan", "Glare", 1, 1) in listed(reports.vehicle_factor_counts(current))


def test_totals_and_adverse_hours(current):
    totals = {r[0]: r[1:] for r in listed(derive.casualty_totals(current))}
    assert totals == {1: (3, 0), 2: (1, 2), 3: (6, 4), 4: (2, None), 5: (None, 0), 6: (1, 0), 7: (3, 0)}
    assert {r[0]: r[1] for r in listed(derive.total_injured(current))} == {k: v[0] for k, v in totals.items()}
    assert sorted(r[0] for r in listed(derive.adverse_crashes(current))) == [1, 3, 4, 6]


def test_profile(current):
    rows = {r.column_name: r for r in reports.summary_stats(current).collect()}
    hours = rows["hour_of_day"]
    assert (hours.n, hours.min, hours.max) == (6, 5.0, 23.0) and hours.mean == pytest.approx(14.5)
    assert (rows["persons_injured"].n, rows["persons_injured"].stddev) == (6, pytest.approx(1.861898673))
    assert (rows["borough"].n, rows["borough"].min_text, rows["borough"].max_text) == (5, "BRONX", "QUEENS")


def test_trend_counts_days_without_crashes(current):
    assert listed(reports.crash_trend(current).orderBy("crash_date")) == [
        (JAN_1, 7, 3, 1, None, None), (dt.date(2023, 1, 2), 1, 0, 0, None, None), (JAN_3, 2, 3, 2, None, None),
    ]


def test_lookups(spark, current):
    areas = spark.createDataFrame(
        [("11101", "QUEENS", "A", 2.0), ("10451", "BRONX", "B", 4.0), ("10001", "MANHATTAN", "C", 1.0)],
        "zip_code string, borough string, area_name string, area_sq_km double",
    )
    filled = {r[0]: r[2] for r in listed(lookups.borough_backfill(current, areas))}
    assert filled == {1: "QUEENS", 2: "QUEENS", 3: "BRONX", 4: "BRONX", 5: "QUEENS", 6: None, 7: "QUEENS"}
    density = {r.area_name: (r.crashes, r.crashes_per_sq_km) for r in lookups.zip_area_crash_density(current, areas).collect()}
    assert density == {"A": (3, 1.5), "B": (2, 0.5), "C": (0, 0.0)}
    people = spark.createDataFrame(
        [(1, 1, "Occupant", "Injured"), (2, 1, "Pedestrian", "Injured"), (2, 1, "Pedestrian", "Injured"),
         (3, 2, "Occupant", "Injured"), (4, 99, "Bicyclist", "Killed")],
        "person_id long, collision_id long, person_type string, person_injury string",
    )
    compared = {r.collision_id: (r.person_injured, r.person_killed, r.status) for r in lookups.casualty_reconciliation(current, people).collect()}
    assert compared[1] == (2, 0, "match") and compared[2] == (1, 0, "mismatch")
    assert compared[4] == compared[5] == (0, 0, "unknown") and compared[6] == (0, 0, "match") and len(compared) == 7
    counts = {tuple(r)[:3] for r in lookups.person_casualty_counts(people).collect()}
    assert ("Pedestrian", "Injured", 1) in counts and ("Bicyclist", "Killed", 1) in counts


def test_quality_summary_counts_blank_and_bad_values(spark):
    dates = ["01-02-2023", "13-40-2023", " ", None]
    rows = [tuple({"collision_id": i, "crash_date": d}.get(c) for c in schema.RAW_COLUMNS) for i, d in enumerate(dates)]
    summary = typed.data_quality_summary(spark.createDataFrame(rows, schema.RAW_DDL))
    row = next(r for r in summary.collect() if r.column_name == "crash_date")
    assert (row.n_rows, row.n_missing, row.n_bad, row.n_valid) == (4, 2, 1, 1)
