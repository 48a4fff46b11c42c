"""Tables that become visible at once, by a marker file written last.

A folder holds any number of written versions of a table and one small file
that names the one in force.  A reader goes by that file alone, so a version
that is incomplete, or was never finished, is not seen.  No folder is renamed,
so this holds on object stores too, where a folder is copied file by file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "current-version.txt"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for its calls."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target = hadoop_path(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = hadoop_path(spark, path)
    return fs.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, target = hadoop_path(spark, path)
    fs.mkdirs(target)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The name of the version in force, or None."""
    fs, marker = hadoop_path(spark, f"{folder}/{MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        name = bytes(stream.readNBytes(1000)).decode().strip()
    finally:
        stream.close()
    return name[:-1] if name.endswith(";") else None  # a name cut short has no end sign


def write_version(df: DataFrame, folder: str, prefix: str = "version") -> str:
    """Write ``df`` as a new version, then put it in force; returns its name."""
    spark, name = df.sparkSession, f"{prefix}-{uuid.uuid4().hex}"
    df.write.parquet(f"{folder}/{name}")
    fs, marker = hadoop_path(spark, f"{folder}/{MARKER}")
    stream = fs.create(marker, True)
    try:
        stream.write(bytearray(f"{name};".encode()))
    finally:
        stream.close()
    return name
