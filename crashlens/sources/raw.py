"""Readers for the crash extract and its companion tables.

The raw extract is bound by header name, never by position: a real extract
may reorder columns or carry extra ones, which pass through untouched.  A
missing required column fails the read with a message that names it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema

CRASH_RECORDS = "crash_records"
CRASH_CORRECTIONS = "crash_corrections"
CRASH_PERSONS = "crash_persons"
ZIP_AREAS = "zip_areas"
WEATHER_READINGS = "weather_readings"
CRASH_CSV_FILES = "crash_csv_files"


class MissingColumnError(ValueError):
    """A raw extract lacks a column the jobs require."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: list[str], what: str) -> DataFrame:
    """Fail with a message naming every required column the frame lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def bind_raw_crashes(df: DataFrame) -> DataFrame:
    """Check a raw crash frame and put the known columns first, extras after.

    Values are not touched: no trimming, case change or null replacement.  A
    known column that the extract may lack is added as null, so every typed
    table has all its columns.
    """
    require_columns(df, schema.REQUIRED_RAW_COLUMNS, "crash extract")
    known = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in schema.RAW_COLUMNS]
    extra = [c for c in df.columns if c not in set(schema.RAW_COLUMNS)]
    return df.select(*known, *extra)


def read_raw_crashes(spark: SparkSession, path: str) -> DataFrame:
    """Read a crash extract as delivered, bound by column name.

    ``path`` is a Parquet file or folder, or a CSV extract whose name ends in
    ``.csv`` (see :func:`read_raw_crashes_csv`), whose quoted fields may hold
    line breaks.
    """
    if path.rstrip("/").endswith(".csv"):
        return read_raw_crashes_csv(spark, path, multi_line=True)
    return bind_raw_crashes(spark.read.parquet(path))


CORRUPT_RECORD = "_corrupt_record"


def _files_by_open_quotes(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """The files of a CSV extract, by whether some line has a quote that it does not close.

    Only such a file can hold a field with a line break.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    is_open = (F.length("value") - F.length(F.translate("value", '"', ""))) % 2
    files = lines.groupBy("file").agg(F.max(is_open).alias("open")).collect()  # one row for each file
    return {state: [unquote(f["file"]) for f in files if bool(f["open"]) == state] for state in (False, True)}


def _csv_records(spark: SparkSession, path: str, null_value: str | None, multi_line: bool) -> DataFrame:
    """Every record of a CSV extract as text, with the whole record where its field count is wrong."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    names = reader.csv(path).columns
    fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in [*names, CORRUPT_RECORD])
    # A file whose header names other columns, or in another order, fails the read.
    reader = reader.option("enforceSchema", False).schema(fields)
    files = _files_by_open_quotes(spark, path) if multi_line else {}
    if not files.get(True):
        return reader.csv(path)
    whole = reader.option("multiLine", True).csv(files[True])
    return whole.union(reader.option("multiLine", False).csv(files[False])) if files[False] else whole


def read_raw_crashes_csv(
    spark: SparkSession, path: str, null_value: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV crash extract with a header; every column arrives as text.

    Header names are normalised to the lower-case, underscore form the jobs
    use ("CRASH DATE" becomes crash_date).  All files of a folder must have the
    same header; one that differs fails the read instead of mixing up columns.
    Quotes inside quoted fields are doubled.  Set ``multi_line`` for extracts
    that may have line breaks inside quoted fields.  A file that does is read
    by one task; a pass over the lines tells which ones those are, and many
    tasks read each of the others.
    Records with too few or too many fields are left out; see
    :func:`read_corrupt_csv_records`.

    Values keep their surrounding spaces.  An empty field reads as null unless
    ``null_value`` names the extract's null marker (such as ``\\N``), in which
    case empty text stays empty.  The key and delivery time are the only
    columns typed here, leniently (the time without any zone), so a bad key
    never fails the read.  An extract without delivery times gets null ones.
    """
    records = _csv_records(spark, path, null_value, multi_line).where(F.col(CORRUPT_RECORD).isNull())
    df = records.drop(CORRUPT_RECORD)
    renamed = df.toDF(*[_normal_name(c) for c in df.columns])
    if schema.PUBLISHED not in renamed.columns:
        renamed = renamed.withColumn(schema.PUBLISHED, F.lit(None).cast("string"))
    if schema.KEY in renamed.columns:
        renamed = renamed.withColumn(schema.KEY, F.col(schema.KEY).try_cast("bigint"))
    return bind_raw_crashes(
        renamed.withColumn(schema.PUBLISHED, F.trim(F.col(schema.PUBLISHED)).try_cast("timestamp_ntz"))
    )


def read_corrupt_csv_records(
    spark: SparkSession, path: str, null_value: str | None = None, multi_line: bool = False
) -> DataFrame:
    """The records of a CSV extract with too few or too many fields.

    ``record`` is the whole record; the other columns hold what could be read.
    """
    records = _csv_records(spark, path, null_value, multi_line)
    return records.where(F.col(CORRUPT_RECORD).isNotNull()).withColumnRenamed(CORRUPT_RECORD, "record")


def _normal_name(name: str) -> str:
    return "_".join(name.strip().lower().replace("-", " ").split())


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
