"""Hand-written rows for parse rules, bands, search, totals, versions and corrections.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import bands
from crashlens.functions.parsing import decimal_double, lenient_int, strict_date, strict_minute_of_day
from crashlens.operators import derive, factors, reports, typed, versions
from crashlens.sources.raw import MissingColumnError, bind_raw_crashes, read_raw_crashes_csv


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_lenient_int(spark):
    values = ["2.0", "2.7", "-1", " 7 ", "7.", "+5", "07030", "abc", "1e1", "99999999999", "N/A", "", "   ", None]
    assert one_col(spark, values, lenient_int) == [2, 2, -1, 7, 7, 5, 7030, None, None, None, None, None, None, None]


def test_decimal_double(spark):
    values = ["-73.95", "0", " 40.5 ", "1e2", "-0.5E-1", ".5", "north", "", None, "1.2.3"]
    assert one_col(spark, values, decimal_double) == [-73.95, 0.0, 40.5, 100.0, -0.05, 0.5, None, None, None, None]


def test_strict_date(spark):
    values = ["02-29-2024", "02-29-2023", "02-30-2024", "09/11/2021", "9-1-2021", "2022-07-14", "", None, "01-05-2024 "]
    assert one_col(spark, values, strict_date) == [dt.date(2024, 2, 29)] + [None] * 8


def test_strict_minute_of_day(spark):
    values = ["00:00", "09:35", "23:59", "9:35", "24:00", "12:60", "0935", "noon", "", None]
    assert one_col(spark, values, strict_minute_of_day) == [0, 575, 1439] + [None] * 7


def test_time_bands(spark):
    hours = [-1, 0, 4, 5, 6, 17, 18, 19, 23, 24, None]
    df = spark.createDataFrame([(h,) for h in hours], "hour_of_day int")
    got = df.select(
        bands.lighting_condition().alias("l"), bands.environmental_condition().alias("e"), bands.adverse_condition().alias("a")
    ).collect()
    expected = [
        ("Night", "Night/Dark", "Adverse"),
        ("Night", "Night/Dark", "Adverse"),
        ("Night", "Night/Dark", "Adverse"),
        ("Dawn", "Night/Dark", "Adverse"),
        ("Daylight", "Daylight", "Normal"),
        ("Daylight", "Daylight", "Normal"),
        ("Dusk", "Night/Dark", "Adverse"),
        ("Night", "Night/Dark", "Adverse"),
        ("Night", "Night/Dark", "Adverse"),
        ("Night", "Night/Dark", "Adverse"),
        ("Night", "Night/Dark", "Normal"),
    ]
    assert [tuple(r) for r in got] == expected


def _current(spark, rows):
    """Current-crash rows with only the columns a test needs; the rest null."""
    df = spark.createDataFrame([], schema.TYPED_DDL)
    extra = spark.createDataFrame(rows["data"], rows["ddl"])
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name not in extra.columns]
    return extra.select("*", *missing).select(*schema.TYPED_COLUMNS)


def test_road_surface_search_and_share(spark):
    data = [
        (1, "Road Surface Defect", None),
        (2, None, "Road Surface Defect"),
        (3, "Road Surface Defect", "Road Surface Defect"),
        (4, "road surface wet", "Unspecified"),
        (5, "Pavement Slippery", None),
        (6, None, None),
    ]
    current = _current(spark, {"data": data, "ddl": "collision_id bigint, factor_1 string, factor_2 string"})
    hits = sorted(r[0] for r in factors.road_surface_crashes(current).collect())
    assert hits == [1, 2, 3]
    share = factors.road_surface_share(current).first()
    assert (share.matching, share.total, share.pct) == (3, 6, 50.0)
    assert factors.factor_search_share(current, "%").first().matching == 0
    empty = current.where(F.lit(False))
    assert tuple(factors.road_surface_share(empty).first()) == ("Road Surface", 0, 0, 0.0)


def test_empty_search_term_is_rejected(spark):
    with pytest.raises(ValueError):
        factors.factor_search_share(spark.createDataFrame([], schema.TYPED_DDL), "")


def test_deaths_totals_labels_and_complete_cases(spark):
    ddl = (
        "collision_id bigint, persons_killed int, pedestrians_killed int, cyclists_killed int, motorists_killed int, "
        "persons_injured int, pedestrians_injured int, cyclists_injured int, motorists_injured int"
    )
    data = [
        (1, 0, 0, 0, 0, 0, 0, 0, 0),
        (2, 2, 1, 0, 1, 0, 0, 0, 0),
        (3, 1, None, 0, 1, 0, 0, 0, 0),
        (4, None, 1, 0, 0, 0, 0, 0, 0),
        (5, 2147483647, 1, 0, 0, 0, 0, 0, 0),
    ]
    derived = derive.derived_crash_table(_current(spark, {"data": data, "ddl": ddl}))
    got = {r.collision_id: (r.severity, r.total_killed, r.severity_label) for r in derived.collect()}
    assert got == {1: (0, 0, 0), 2: (2, 4, 1), 3: (1, None, 1), 4: (None, None, 0), 5: (2147483647, None, 1)}
    kept = sorted(r.collision_id for r in derive.complete_cases(derived).collect())
    assert kept == [1, 2]


def _raw(spark, rows):
    cols = schema.RAW_COLUMNS
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema.RAW_DDL)


def test_latest_version_prefers_later_then_greater_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 3, 1, 8)
    rows = [
        {"collision_id": 1, "published_at": t1, "number_of_persons_killed": "0"},
        {"collision_id": 1, "published_at": t2, "number_of_persons_killed": "1"},
        {"collision_id": 1, "published_at": t2, "number_of_persons_killed": "1"},
        {"collision_id": 2, "published_at": t1, "crash_date": "01-02-2024", "borough": None},
        {"collision_id": 2, "published_at": t1, "crash_date": "01-02-2024", "borough": "QUEENS"},
        {"collision_id": 3, "published_at": t1, "crash_date": None},
        {"collision_id": 3, "published_at": t1, "crash_date": "01-01-2024"},
    ]
    current = versions.latest_versions(typed.type_crashes(_raw(spark, rows)))
    got = {r.collision_id: r for r in current.collect()}
    assert len(got) == 3
    assert got[1].persons_killed == 1 and got[1].published_at == t2
    assert got[2].borough == "QUEENS"
    assert got[3].crash_date == dt.date(2024, 1, 1)


@pytest.mark.parametrize("slots", [64, versions.MARK_SLOTS])
def test_only_crashes_delivered_again_are_compared(spark, monkeypatch, slots):
    monkeypatch.setattr(versions, "MARK_SLOTS", slots)
    rows = [(i % 90 if i % 9 else None, i) for i in range(100)]
    crashes = spark.createDataFrame(rows, "collision_id bigint, persons_killed int")
    expected = sorted(versions.latest_versions(crashes).collect(), key=str)
    compared, latest = [], versions.latest_versions

    def counted(df):
        compared.append(df.count())
        return latest(df)

    monkeypatch.setattr(versions, "latest_versions", counted)
    assert sorted(versions.current_versions(crashes).collect(), key=str) == expected
    delivered = spark.createDataFrame([(1, 500), (1, 400), (1000, 0)], crashes.schema)
    merged = {r["collision_id"]: r["persons_killed"] for r in versions.merge_delivery(crashes.where("persons_killed < 50"), delivered).collect()}
    assert (merged[1], merged[2], merged[1000]) == (500, 2, 0)
    if slots > 64:
        repeated = 12 + 2 * 8  # without a key, and those of 91 to 98 with their first deliveries
        assert compared == [repeated, 4]


def test_duplicate_deliveries_and_late_arrivals(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 3, 1, 8)
    rows = [
        {"collision_id": 1, "published_at": t1, "crash_date": "12-01-2023"},
        {"collision_id": 1, "published_at": t1, "crash_date": "12-01-2023"},
        {"collision_id": 1, "published_at": t2, "crash_date": "12-01-2023", "borough": "BRONX"},
        {"collision_id": 2, "published_at": t1, "crash_date": "12-31-2023"},
        {"collision_id": 3, "published_at": t1, "crash_date": None},
    ]
    raw = _raw(spark, rows)
    dup = {r.collision_id: (r.n_rows, r.n_versions) for r in versions.duplicate_deliveries(raw).collect()}
    assert dup == {1: (3, 2)}
    late = {(r.collision_id, r.published_at): r.delay_days for r in versions.late_arrivals(typed.type_crashes(raw)).collect()}
    assert late == {(1, t1): 31, (1, t2): 91}


def test_corrections_apply_in_order_and_delete(spark):
    t0 = dt.datetime(2024, 1, 1)
    current = _current(
        spark,
        {
            "data": [(1, t0, 1, 0, "Glare"), (2, t0, 0, 0, "Unspecified"), (3, t0, 5, 5, "Glare")],
            "ddl": "collision_id bigint, published_at timestamp_ntz, persons_injured int, persons_killed int, factor_1 string",
        },
    )
    corr = spark.createDataFrame(
        [
            (10, 1, dt.datetime(2024, 2, 1), "UPDATE", "3", None, None),
            (11, 1, dt.datetime(2024, 3, 1), " update ", "4", "x", "Unsafe Speed"),
            (11, 1, dt.datetime(2024, 3, 1), " update ", "4", "x", "Unsafe Speed"),
            (12, 1, dt.datetime(2023, 3, 1), "UPDATE", "9", "9", None),
            (13, 2, dt.datetime(2024, 2, 1), "Delete ", None, None, None),
            (14, 2, dt.datetime(2024, 3, 1), "UPDATE", "7", None, None),
            (15, 3, dt.datetime(2024, 2, 1), "ARCHIVE", "0", "0", None),
            (16, 99, dt.datetime(2024, 2, 1), "DELETE", None, None, None),
        ],
        "correction_id bigint, collision_id bigint, revised_at timestamp_ntz, action string, "
        "number_of_persons_injured string, number_of_persons_killed string, contributing_factor_vehicle_1 string",
    )
    merged = versions.apply_corrections(current, corr)
    got = {r.collision_id: (r.persons_injured, r.persons_killed, r.factor_1) for r in merged.collect()}
    assert got == {1: (4, 0, "Unsafe Speed"), 3: (5, 5, "Glare")}
    again = versions.apply_corrections(current, corr.union(corr))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert [r.collision_id for r in versions.orphan_corrections(current, corr).collect()] == [99]


def test_quarantine_lists_bad_columns_in_order(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        {"collision_id": 1, "published_at": t, "crash_date": "2022-07-14", "time_of_day": "24", "zip_code": "N/A"},
        {"collision_id": 2, "published_at": t, "crash_date": "", "number_of_motorist_killed": "1e1"},
        {"collision_id": 3, "published_at": t, "crash_time": "09:35", "latitude": "   "},
    ]
    got = {r.collision_id: r.bad_columns for r in typed.crash_quarantine(_raw(spark, rows)).collect()}
    assert got == {1: ["crash_date", "zip_code"], 2: ["number_of_motorist_killed"]}


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([(1,)], "collision_id bigint")
    with pytest.raises(MissingColumnError, match="published_at"):
        bind_raw_crashes(df)


def test_extra_columns_pass_through(spark):
    t = dt.datetime(2024, 1, 1)
    raw = _raw(spark, [{"collision_id": 1, "published_at": t}]).withColumn("source_file", F.lit("feed-1"))
    assert "source_file" in typed.type_crashes(bind_raw_crashes(raw)).columns


def test_top_k_ties_break_by_key_and_nulls_rank_last(spark):
    current = _current(
        spark,
        {"data": [(3, 1), (1, 1), (2, None), (4, 0)], "ddl": "collision_id bigint, persons_killed int"},
    )
    got = [(r["rank"], r.collision_id) for r in reports.top_fatal_crashes(current, 3).collect()]
    assert got == [(1, 1), (2, 3), (3, 4)]
    assert reports.top_fatal_crashes(current, 0).count() == 0


def test_csv_reader_binds_upper_case_headers(spark, tmp_path):
    # A tiny CSV extract made up for the test, with headers as a city feed writes them.
    header = (
        "CRASH DATE,CRASH TIME,COLLISION_ID,PUBLISHED_AT,TIME OF DAY,BOROUGH,ZIP CODE,LATITUDE,LONGITUDE,"
        "NUMBER OF PERSONS INJURED,NUMBER OF PERSONS KILLED,CONTRIBUTING FACTOR VEHICLE 1,"
        "CONTRIBUTING FACTOR VEHICLE 2,VEHICLE TYPE CODE 1,SOURCE NOTE"
    )
    rows = [
        "01-30-2024,09:35,17,2024-02-01T08:00:00.123456,9,QUEENS , 07030,40.617,-73.95, 2 ,0,Glare,,Sedan,x",
        "02-30-2024,24:00,18,2024-02-02T08:00:00,x,,,north,,abc,,Unspecified,Road Surface Defect,SUV,y",
    ]
    path = tmp_path / "extract.csv"
    path.write_text("\n".join([header, *rows]) + "\n")
    raw = read_raw_crashes_csv(spark, str(path))
    assert raw.columns[: len(schema.RAW_COLUMNS)] == schema.RAW_COLUMNS
    assert "source_note" in raw.columns
    t = {r.collision_id: r for r in typed.type_crashes(raw).collect()}
    assert t[17].crash_date == dt.date(2024, 1, 30) and t[17].crash_minute == 575
    assert t[17].borough == "QUEENS " and t[17].zip_code == 7030 and t[17].persons_injured == 2
    assert t[17].published_at == dt.datetime(2024, 2, 1, 8, 0, 0, 123456)
    assert t[18].crash_date is None and t[18].crash_minute is None and t[18].hour_of_day is None
    assert t[18].latitude is None and t[18].persons_injured is None and t[18].factor_2 == "Road Surface Defect"


def test_csv_delivery_times_ignore_the_session_zone(spark, tmp_path):
    # Made-up extract whose delivery time falls in a daylight-saving gap of the zone set below.
    path = tmp_path / "gap.csv"
    header = ",".join(schema.REQUIRED_RAW_COLUMNS)
    path.write_text(header + "\n" + "1,2024-03-10T02:30:00.000001" + "," * (len(schema.REQUIRED_RAW_COLUMNS) - 2) + "\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = read_raw_crashes_csv(spark, str(path)).first().published_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2024, 3, 10, 2, 30, 0, 1)


def test_versions_differing_only_in_null_positions_are_distinct(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        {"collision_id": 5, "published_at": t, "on_street_name": "ELM", "cross_street_name": None},
        {"collision_id": 5, "published_at": t, "on_street_name": None, "cross_street_name": "ELM"},
        {"collision_id": 5, "published_at": t, "on_street_name": None, "cross_street_name": "ELM"},
    ]
    dup = {r.collision_id: (r.n_rows, r.n_versions) for r in versions.duplicate_deliveries(_raw(spark, rows)).collect()}
    assert dup == {5: (3, 2)}
