"""State store selection for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_rocksdb(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query on the RocksDB state store.

    The streaming jobs keep state per crash, which grows with the data:
    RocksDB spills it to local disk and checkpoints it incrementally, where
    the default store keeps everything in executor memory.  Per-entry map
    state needs RocksDB as well.

    The query keeps the provider it started with (it is recorded in the
    checkpoint); the session's own setting is restored right after the start.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
