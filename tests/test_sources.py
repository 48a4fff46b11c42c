"""Reading extracts: CSV quoting and headers, absent columns, and the shared current table."""

from __future__ import annotations

import os
import tempfile

import pytest

from crashlens import jobs, schema
from crashlens.functions import parsing
from crashlens.operators import typed, versions
from crashlens.plans import commit, tables
from crashlens.sources import csv_files, raw

# Made-up extract headers in the form a city portal exports.
HEADER = [c.upper().replace("_", " ") for c in schema.REQUIRED_RAW_COLUMNS if c != schema.PUBLISHED]


def csv_line(**values: str) -> str:
    return ",".join(values.get(name.lower().replace(" ", "_"), "") for name in HEADER)


def write_csv(lines: list[str], name: str = "part.csv", folder: str | None = None) -> str:
    folder = folder or os.path.join(tempfile.mkdtemp(prefix="crash-csv-"), "crash_records.csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    return folder


def test_csv_quotes_and_wrong_field_counts(spark):
    folder = write_csv([
        ",".join(HEADER),
        csv_line(collision_id="1", borough="QUEENS", contributing_factor_vehicle_1='"Glare ""low"", sun"', vehicle_type_code_1="Van"),
        csv_line(collision_id="pending", borough="BRONX"),
        "3,too,few",
    ])
    rows = {r["collision_id"]: r for r in raw.read_raw_crashes_csv(spark, folder).collect()}
    assert set(rows) == {1, None}
    assert rows[1]["contributing_factor_vehicle_1"] == 'Glare "low", sun' and rows[1]["vehicle_type_code_1"] == "Van"
    assert [r["record"] for r in raw.read_corrupt_csv_records(spark, folder).collect()] == ["3,too,few"]


def test_csv_line_breaks_in_quotes(spark):
    line = csv_line(collision_id="1", contributing_factor_vehicle_1='"one\ntwo"', vehicle_type_code_1="Van")
    folder = write_csv([",".join(HEADER), line])
    row = raw.read_raw_crashes_csv(spark, folder, multi_line=True).first()
    assert (row["contributing_factor_vehicle_1"], row["vehicle_type_code_1"]) == ("one\ntwo", "Van")


def test_only_csv_files_with_line_breaks_are_read_whole(spark):
    plain = [csv_line(collision_id=str(i), contributing_factor_vehicle_1='"Glare ""low"" sun"') for i in range(2000)]
    folder = write_csv([",".join(HEADER), *plain], "plain file.csv")
    write_csv([",".join(HEADER), csv_line(collision_id="-1", contributing_factor_vehicle_1='"one\n""two"""')], "broken.csv", folder)
    files = raw._files_by_open_quotes(spark, folder)
    assert [[os.path.basename(f) for f in files[state]] for state in (False, True)] == [["plain file.csv"], ["broken.csv"]]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        table = raw.read_raw_crashes_csv(spark, folder, multi_line=True)
        assert table.rdd.getNumPartitions() > 4
        factors = {r["collision_id"]: r["contributing_factor_vehicle_1"] for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert factors == {-1: 'one\n"two"', **{i: 'Glare "low" sun' for i in range(2000)}}


def test_csv_files_with_another_header_fail_instead_of_mixing_columns(spark):
    folder = write_csv([",".join(HEADER), csv_line(collision_id="1")], "a.csv")
    write_csv([",".join(reversed(HEADER)), csv_line(collision_id="2")], "b.csv", folder)
    with pytest.raises(Exception, match="(?i)header"):
        raw.read_raw_crashes_csv(spark, folder).collect()


def test_reports_run_from_a_csv_extract(spark):
    folder = write_csv([
        ",".join(HEADER), *[csv_line(collision_id=str(i), borough="QUEENS", time_of_day="7") for i in range(3)],
        csv_line(collision_id="2", borough="QUEENS", time_of_day="7"),
    ])
    base = os.path.dirname(folder)
    assert [tuple(r) for r in jobs.borough_counts(spark, base).collect()] == [("QUEENS", 3)]
    assert jobs.exploratory_report(spark, base).count() > 0


def test_absent_optional_columns_are_null(spark):
    required = spark.createDataFrame(
        [(1, None, *["0"] * 12)], "collision_id long, published_at timestamp_ntz, " + ", ".join(f"{c} string" for c in schema.REQUIRED_RAW_COLUMNS[2:])
    )
    table = typed.type_crashes(raw.bind_raw_crashes(required))
    assert table.columns == schema.TYPED_COLUMNS
    assert table.first()["cyclists_killed"] is None


def test_a_line_break_after_a_date_or_time_makes_it_bad(spark):
    row = spark.createDataFrame([("09:35\n", "01-02-2023\n", "09:35", "01-02-2023")], "a string, b string, c string, d string").select(
        parsing.strict_minute_of_day("a"), parsing.strict_date("b"), parsing.strict_minute_of_day("c"), parsing.strict_date("d")
    ).first()
    assert (row[0], row[1], row[2]) == (None, None, 575) and row[3] is not None


def test_repeated_orphan_revisions_are_listed_once(spark):
    current = spark.createDataFrame([(1, None)], "collision_id long, published_at timestamp_ntz")
    revisions = spark.createDataFrame([(5, 9, "UPDATE"), (5, 9, "UPDATE"), (6, 1, "DELETE")], "correction_id long, collision_id long, action string")
    assert [tuple(r) for r in versions.orphan_corrections(current, revisions).collect()] == [(5, 9, "UPDATE")]


def test_current_table_of_a_csv_extract_keeps_line_breaks_and_corrupt_records(spark):
    line = csv_line(collision_id="1", contributing_factor_vehicle_1='"one\ntwo"', vehicle_type_code_1="Van")
    folder = write_csv([",".join(HEADER), line, "3,too,few"])
    assert [r["collision_id"] for r in tables.current_table(spark, folder).collect()] == [1]
    assert [r["record"].strip() for r in tables.corrupt_records(spark, folder).collect()] == ["3,too,few"]


def test_current_table_follows_a_replaced_part_file(spark):
    base = tempfile.mkdtemp(prefix="crash-parts-")
    path = raw.table_path(base, "crash_records")
    ddl = schema.RAW_DDL

    def part(killed: str):
        row = {"collision_id": 1, "number_of_persons_killed": killed}
        return spark.createDataFrame([tuple(row.get(c) for c in schema.RAW_COLUMNS)], ddl).coalesce(1)

    part("1").write.parquet(f"{path}/day=1")
    assert jobs.current_crashes(spark, base).first()["persons_killed"] == 1
    other = f"{tempfile.mkdtemp(prefix='crash-part-')}/p"
    part("2").write.parquet(other)
    new, old = [next(os.path.join(d, f) for f in os.listdir(d) if f.startswith("part-")) for d in (other, f"{path}/day=1")]
    with open(new, "rb") as source, open(old, "wb") as target:
        target.write(source.read())
    os.utime(old, (1, 1))
    os.remove(os.path.join(os.path.dirname(old), f".{os.path.basename(old)}.crc"))
    assert jobs.current_crashes(spark, base).first()["persons_killed"] == 2


def test_a_table_without_its_marker_is_not_read(spark):
    folder = f"{tempfile.mkdtemp(prefix='crash-commit-')}/t"
    spark.range(3).write.parquet(f"{folder}/version-unfinished")
    assert commit.current_version(spark, folder) is None
    name = commit.write_version(spark.range(5), folder)
    assert commit.current_version(spark, folder) == name
    assert spark.read.parquet(f"{folder}/{name}").count() == 5


def test_delivered_csv_files_bind_by_their_own_header(spark):
    # File contents made up for the test.
    files = [
        (1, "2023-01-02", 'COLLISION_ID,BOROUGH,ON STREET NAME\r\n7,QUEENS,"A ""b"", c\nd"\r\n8,,x\r\n'),
        (2, "2023-01-03", "ON STREET NAME,REPORT SOURCE,COLLISION_ID\n y ,web,7\ntoo,few\nz,web,pending\nz,web,99999999999999999999\n"),
        (3, "2023-01-04", None),
    ]
    table = spark.createDataFrame(files, "file_id long, delivered_at string, content string")
    rows = csv_files.parse_csv_files(table.withColumn("delivered_at", table["delivered_at"].cast("timestamp_ntz"))).collect()
    got = [(r["file_id"], r["record"], r["accepted"], r["collision_id"], r["borough"], r["on_street_name"]) for r in rows]
    assert sorted(got[:3]) == [
        (1, 1, True, 7, "QUEENS", 'A "b", c\nd'), (1, 2, True, 8, None, "x"), (2, 1, True, 7, None, " y "),
    ]
    assert [(r[0], r[1], r[2]) for r in got[3:]] == [(2, 2, False), (2, 3, False), (2, 4, False)]
    assert [r["rejected_text"] for r in rows] == [None] * 3 + ["too,few", "z,web,pending", "z,web,99999999999999999999"]


def test_delivered_csv_files_are_not_gathered_in_arrow_batches(spark):
    files = spark.createDataFrame([(1, None, "COLLISION_ID\n5\n")], "file_id bigint, delivered_at timestamp_ntz, content string")
    plan = csv_files.parse_csv_files(files)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "InPandas" not in plan


def test_csv_deliveries_replace_older_versions(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    before = {r["collision_id"]: r for r in jobs.current_crashes(spark, base).collect()}
    after = {r["collision_id"]: r for r in jobs.csv_delivery_merge(spark, base).collect()}
    assert before.keys() < after.keys()
    assert all(after[k]["published_at"] >= v["published_at"] for k, v in before.items())
    assert any(after[k]["published_at"] > v["published_at"] for k, v in before.items())
