"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    The folder is shared by all executors, so the rows outlive the executors
    that made them, and everything computed before is computed once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_in_worker: dict[Hashable, object] = {}


def kept_in_worker(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept by this Python worker for its next tasks.

    A worker serves one operator after another, so it keeps only the object
    asked for last: what an earlier operator remembered is let go first.
    """
    if key not in _in_worker:
        _in_worker.clear()
        _in_worker[key] = make()
    return _in_worker[key]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
