"""Streaming jobs: replacement of earlier versions, late rows, and stop/restart.

The feed rows are made up for the tests and split into part files delivered
in published_at order.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from crashlens import jobs, schema
from crashlens.operators import factors, reports, typed, versions
from crashlens.sources.raw import table_path
from crashlens.streaming import ingest

from .conftest import rows_of, same_rows


def _raw_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.RAW_COLUMNS) for r in rows], schema.RAW_DDL)


def _feed_rows():
    day = dt.datetime(2023, 6, 1)
    rows = []
    for i in range(40):
        rows.append(
            {
                "collision_id": 100 + i,
                "published_at": day + dt.timedelta(hours=i),
                "crash_date": f"05-{1 + i % 28:02d}-2023",
                "time_of_day": str(i % 24),
                "borough": ["BROOKLYN", "QUEENS", None, "bronx "][i % 4],
                "number_of_persons_killed": ["0", "1", None, "abc"][i % 4],
                "contributing_factor_vehicle_1": ["Unspecified", "Glare", None, "UNSPECIFIED"][i % 4],
            }
        )
    # Re-exports arriving later (one a year late) that replace earlier versions,
    # plus an exact repeat and a repeat of an old version arriving after the new one.
    rows.append(dict(rows[3], published_at=day + dt.timedelta(days=400), borough="QUEENS", number_of_persons_killed="2"))
    rows.append(dict(rows[5], published_at=day + dt.timedelta(days=2), time_of_day="23"))
    rows.append(dict(rows[7]))
    rows.append(dict(rows[5]))
    # Same delivery time, differing rows: the greater row wins, null lowest.
    rows.append(dict(rows[9], borough=None))
    rows.append(dict(rows[11], borough="ZZZ"))
    rows.append(dict(rows[13], time_of_day="23", number_of_persons_killed="1"))
    rows.append(dict(rows[15], crash_date=None))
    # Same delivery time, a coordinate beyond any number and a plain one.
    rows.append(dict(rows[17], latitude="1e999"))
    rows.append(dict(rows[17], latitude="40.5"))
    return sorted(rows, key=lambda r: r["published_at"])


def _deliver(spark, rows, base):
    """Add one part file to the extract, which is a folder."""
    _raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(table_path(base, "crash_records"))


def test_jobs_resume_and_match_batch_on_a_folder_of_part_files(spark):
    rows, base, run = _feed_rows(), tempfile.mkdtemp(prefix="crash-feed-"), tempfile.mkdtemp(prefix="crash-run-")
    third = len(rows) // 3
    for part in (rows[:10], rows[10:third], rows[third : 2 * third]):
        _deliver(spark, part, base)
    current = versions.latest_versions(typed.type_crashes(_raw_rows(spark, rows[: 2 * third])))
    assert same_rows(rows_of(jobs.crash_stream_ingest(spark, base, run)), rows_of(current))
    _deliver(spark, rows[2 * third :], base)
    current = versions.latest_versions(typed.type_crashes(_raw_rows(spark, rows)))
    assert same_rows(rows_of(jobs.crash_stream_ingest(spark, base, run)), rows_of(current))
    got = jobs.stream_borough_hour_severity(spark, base, run)
    assert same_rows(rows_of(got), rows_of(reports.borough_hour_severity(current)))
    assert rows_of(jobs.stream_daily_counts(spark, base, run)) == rows_of(reports.daily_counts(current))
    got = jobs.stream_factor_search_share(spark, base, "Unspecified", run)
    assert rows_of(got) == rows_of(factors.factor_search_share(current, "Unspecified"))
    quarantined = ingest.read_quarantine(spark, f"{run}/quarantine")
    assert same_rows(rows_of(quarantined), rows_of(typed.crash_quarantine(_raw_rows(spark, rows))))


def test_small_batches_and_a_replay_give_the_same_table(spark):
    rows, base, run = _feed_rows(), tempfile.mkdtemp(prefix="crash-feed-"), tempfile.mkdtemp(prefix="crash-run-")
    for at in range(0, len(rows), 12):
        _deliver(spark, rows[at : at + 12], base)
    feed = ingest.read_feed(spark, table_path(base, "crash_records"), files_per_batch=1)
    ingest.run_until_caught_up(ingest.start_ingest(feed, f"{run}/t", f"{run}/q", f"{run}/c"))
    current = versions.latest_versions(typed.type_crashes(_raw_rows(spark, rows)))
    ingest._append_batch(f"{run}/t")(current, 1)  # a batch that is written a second time
    assert same_rows(rows_of(ingest.read_current_table(spark, f"{run}/t")), rows_of(current))
    ingest.compact(spark, f"{run}/t")
    ingest.compact(spark, f"{run}/t")
    assert same_rows(rows_of(ingest.read_current_table(spark, f"{run}/t")), rows_of(current))
