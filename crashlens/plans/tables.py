"""The current crash table, written once per source snapshot and reused.

Typing and de-duplicating the raw extract is the one expensive step that
nearly every query shares: it parses every raw value and compares the versions
of every crash.  Jobs therefore write the current crash table once to the
session's checkpoint folder and read that compact Parquet table afterwards.

A written table is reused only for the same source snapshot and the same
typing code: its folder is named by a fingerprint of every source file (path,
length and modification time) and of the source code of the typing and version
modules.  A new delivery, a replaced part file or a code change gets a new
table.  A table counts only once a marker names it (see
:mod:`crashlens.plans.commit`), so a reader never sees a half-written one and
concurrent writers cannot clash.
"""

from __future__ import annotations

import hashlib
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from crashlens import schema
from crashlens.functions import parsing
from crashlens.operators import typed, versions
from crashlens.plans import commit
from crashlens.session import checkpoint_root
from crashlens.sources import raw as raw_source
from crashlens.sources.raw import read_corrupt_csv_records, read_raw_crashes


def _code_fingerprint() -> str:
    digest = hashlib.sha256()
    for module in (schema, parsing, typed, versions, raw_source, sys.modules[__name__]):
        digest.update(inspect.getsource(module).encode())
    return digest.hexdigest()[:16]


CODE_FINGERPRINT = _code_fingerprint()


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of every file of a source, hashed."""
    fs, target = commit.hadoop_path(spark, path)
    files = fs.listFiles(target, True)
    parts = []
    while files.hasNext():
        file = files.next()
        parts.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha256("\n".join([CODE_FINGERPRINT, *sorted(parts)]).encode()).hexdigest()[:24]


def _table_folder(spark: SparkSession, raw_path: str) -> str:
    return f"{checkpoint_root(spark)}/crashlens/current_crashes/{source_fingerprint(spark, raw_path)}"


def corrupt_records(spark: SparkSession, raw_path: str) -> DataFrame:
    """The records that the current table of a CSV extract leaves out, written beside it."""
    current_table(spark, raw_path)
    folder = f"{_table_folder(spark, raw_path)}/corrupt_records"
    return spark.read.parquet(f"{folder}/{commit.current_version(spark, folder)}")


def current_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The current crashes of the extract at ``raw_path``, from a written table.

    Records of a CSV extract with too few or too many fields are written beside
    it (see :func:`corrupt_records`).
    """
    folder = _table_folder(spark, raw_path)
    version = commit.current_version(spark, folder)
    if version is None:
        if raw_path.rstrip("/").endswith(".csv"):
            corrupt = read_corrupt_csv_records(spark, raw_path, multi_line=True)
            commit.write_version(corrupt, f"{folder}/corrupt_records")
        current = versions.current_versions(read_raw_crashes(spark, raw_path), typed.type_crashes)
        version = commit.write_version(current, folder)
    return spark.read.parquet(f"{folder}/{version}")
