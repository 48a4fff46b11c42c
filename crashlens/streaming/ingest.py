"""Continuous ingest of the crash feed into the current crash table.

The feed is read with Structured Streaming as raw text and typed on the fly.
The current version of every crash lives in Spark's state store (RocksDB): a
streaming ``max(struct(...))`` per collision_id, the same ordering the batch jobs use,
so no row is dropped for lateness and a re-export replaces the earlier
version whenever it arrives.  Progress and state are checkpointed; a stopped
job resumes where it left off.

Each micro-batch appends the versions it changed to a log, in a folder of its
batch id.  Readers keep the greatest version per crash, which makes the table
idempotent: a batch replayed after a failure appends rows that the reduction
absorbs, so nothing is lost or applied twice.  ``compact`` writes the current
versions out once, and readers then skip the log up to there.  Rows with bad
values go to a quarantine folder through Spark's exactly-once file sink.
Results that shall follow the feed are batch queries over the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import schema
from crashlens.operators.typed import crash_quarantine, type_crashes
from crashlens.operators import factors, reports, versions
from crashlens.operators.versions import latest_versions
from crashlens.plans import commit
from crashlens.sources.raw import bind_raw_crashes
from crashlens.streaming.state import start_with_rocksdb

BATCH_COLUMN = "batch_id"


#: Files that one micro-batch reads at most, so a long history arrives in steps.
FILES_PER_BATCH = 200


def read_feed(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The raw crash feed as a stream: the Parquet files in the folder ``path``, or one file."""
    reader = spark.readStream.schema(schema.RAW_DDL).option("maxFilesPerTrigger", files_per_batch)
    if not commit.is_folder(spark, path):
        # A stream reads folders, so a single file is picked by its name.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return bind_raw_crashes(reader.parquet(path))


def current_versions_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the greatest typed version per collision_id so far."""
    return latest_versions(type_crashes(raw_stream))


def _append_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy(BATCH_COLUMN).parquet(f"{table_dir}/log")

    return write


def start_ingest(
    raw_stream: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the ingest and quarantine queries; returns both handles.

    ``available_now`` processes what the feed holds and stops (a scheduled
    run); otherwise the queries run continuously with ``processing_time``.
    """

    spark = raw_stream.sparkSession
    commit.make_folder(spark, f"{table_dir}/log")

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "1 minute")

    ingest = start_with_rocksdb(
        spark,
        trigger(
            current_versions_stream(raw_stream)
            .writeStream.outputMode("update")
            .foreachBatch(_append_batch(table_dir))
            .option("checkpointLocation", f"{checkpoint_dir}/current")
        ),
    )
    quarantine = trigger(
        crash_quarantine(raw_stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .option("path", quarantine_dir)
    ).start()
    return [ingest, quarantine]


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schema.TYPED_DDL + f", {BATCH_COLUMN} bigint").parquet(f"{table_dir}/log")


def _compacted(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The compacted versions and the last batch that they hold."""
    name = commit.current_version(spark, f"{table_dir}/compacted")
    if name is None:
        return None, -1
    table = spark.read.schema(schema.TYPED_DDL).parquet(f"{table_dir}/compacted/{name}")
    return table, int(name.split("-")[1])


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current crash table written by the ingest: one greatest version per crash."""
    table, last = _compacted(spark, table_dir)
    newer = _log(spark, table_dir).where(F.col(BATCH_COLUMN) > last).drop(BATCH_COLUMN)
    return versions.current_versions(newer if table is None else table.union(newer))


def compact(spark: SparkSession, table_dir: str) -> None:
    """Write the current versions out, so that readers skip the log up to its last batch.

    Call it while no ingest writes to the table.  Log folders up to that batch
    are no longer read; expire them with the storage's own rules.
    """
    last = _log(spark, table_dir).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is not None and last > _compacted(spark, table_dir)[1]:
        commit.write_version(read_current_table(spark, table_dir), f"{table_dir}/compacted", prefix=f"through-{last}")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for availableNow queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")


# Expected-result SQL (DuckDB): after all rows, the ingested table and its results equal the batch ones.
CRASH_STREAM_INGEST_SQL = versions.LATEST_CRASH_VERSIONS_SQL
STREAM_BOROUGH_HOUR_SEVERITY_SQL = reports.BOROUGH_HOUR_SEVERITY_SQL
STREAM_DAILY_COUNTS_SQL = reports.DAILY_COUNTS_SQL
STREAM_FACTOR_SEARCH_SHARE_SQL = factors.FACTOR_SEARCH_SHARE_SQL
