"""Run every crash analysis end to end: ``python -m crashlens BASE_DIR``.

BASE_DIR holds crash_records.parquet (and optionally the companion tables).
Outputs go to a new folder under the session's ``spark.checkpoint.dir``; the
command prints one line per analysis with its output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crashlens import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("base_dir", help="folder holding crash_records.parquet and its companion tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    for row in jobs.crash_analysis_run(spark, args.base_dir).collect():
        print(f"{row.analysis}\t{row.result_rows}\t{row.output_dir}")


if __name__ == "__main__":
    main()
