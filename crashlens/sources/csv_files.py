"""Delivered CSV files held as text, one row for each file."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema

#: What a record carries besides the columns of the crash extract.
SOURCE_COLUMNS = ["file_id", "record", "accepted", "rejected_text"]
_TEXT_COLUMNS = [c for c in schema.RAW_COLUMNS if c not in (schema.KEY, schema.PUBLISHED)]


def _key(text: str) -> int | None:
    value = int(text) if re.fullmatch("[0-9]{1,19}", text) else None
    return value if value is not None and value < 1 << 63 else None


def _records(content: str) -> Iterator[tuple]:
    """(key, the text columns, record, accepted, rejected_text) of every record."""
    taken: list[str] = []  # the lines that the reader took for the record at hand

    def lines() -> Iterator[str]:
        for line in io.StringIO(content, newline=""):
            taken.append(line)
            yield line

    records = csv.reader(lines())
    names = [n.strip().lower().replace(" ", "_") for n in next(records, [])]
    taken.clear()
    for number, fields in enumerate(records, start=1):
        text = "".join(taken)
        taken.clear()
        row = dict(zip(names, fields))
        key = _key(row.get(schema.KEY, "")) if len(fields) == len(names) else None
        values = [row.get(c) or None for c in _TEXT_COLUMNS]
        yield key, *values, number, key is not None, text.rstrip("\r\n") if key is None else None


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Every record of the files as a row of the crash extract, bound by its own file's header.

    ``files`` has (file_id, delivered_at, content).  Adds file_id, record (its
    number in the file, from 1) and ``accepted``: false where the number of
    fields differs from the header's or the key is no plain number; such a
    record's own text is in ``rejected_text``.  Columns a file lacks and empty
    fields are null, unknown columns are ignored, and the delivery time is the
    file's.
    """

    columns = ", ".join(f"{c} string" for c in _TEXT_COLUMNS)

    # Rows reach this function a few at a time, where an Arrow batch would hold thousands of whole files.
    @F.udf(f"array<struct<{schema.KEY}: bigint, {columns}, record: bigint, accepted: boolean, rejected_text: string>>", useArrow=False)
    def parse(content: str) -> list[tuple]:
        csv.field_size_limit(sys.maxsize)
        return list(_records(content))

    records = files.select("file_id", F.col("delivered_at").alias(schema.PUBLISHED), F.explode(parse(F.coalesce("content", F.lit("")))).alias("r"))
    return records.select("file_id", schema.PUBLISHED, "r.*").select(*schema.RAW_COLUMNS, *SOURCE_COLUMNS)
