"""Runs a streaming job over all currently available data.

A job takes its input streams and a directory for its tables and checkpoint. It processes all new
data, stops, and returns its stored result; the next call resumes from the checkpoint. No job sets
a watermark, because charts can arrive weeks late and late rows must not be dropped.

Spark retries a micro-batch that failed before it was committed, so every write must be idempotent.
Merges skip batch IDs they have already applied, and appends overwrite the batch's partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartmill.operators.sizes import sortable_splits
from chartmill.schemas import Layout
from chartmill.sources.partitioned import PartitionedTable

# State never expires, so keep it on executor disks in RocksDB and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


def process_available(stream: DataFrame, job_dir: str, handler: BatchHandler) -> None:
    """Call `handler` for each new micro-batch since the checkpoint in `job_dir`."""
    with sortable_splits(stream.sparkSession):
        _build_stream_writer(stream, job_dir, handler).start().awaitTermination()


def process_updates(
    aggregated_df: DataFrame, job_dir: str, handler: BatchHandler
) -> None:
    """Like `process_available`, but run an aggregation in update mode, emitting only changed rows.

    A query copies the session config when it starts, so the settings are applied only for startup.
    """
    conf = aggregated_df.sparkSession.conf
    unset_keys = [key for key in ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, ROCKSDB_STATE_SETTINGS[key])
    try:
        query = (
            _build_stream_writer(aggregated_df, job_dir, handler)
            .outputMode("update")
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
    query.awaitTermination()


def _build_stream_writer(
    stream: DataFrame, job_dir: str, handler: BatchHandler
) -> DataStreamWriter:
    writer = stream.writeStream.foreachBatch(handler).trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{job_dir}/progress")


class IdempotentAppendTable:
    """A table that stores each micro-batch exactly once, even if the batch is retried."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Layout,
        partition_by: Sequence[str] = (),
    ):
        storage_schema = {**schema, "batch_id": "bigint"}
        self.batches = PartitionedTable(
            spark, path, storage_schema, [*partition_by, "batch_id"]
        )

    def append(self, df: DataFrame, batch_id: int, rebalance: bool = False) -> None:
        """Append a batch, overwriting any rows left by an earlier attempt at the same batch."""
        self.batches.replace_partitions(
            df.withColumn("batch_id", F.lit(batch_id)), rebalance
        )

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self.batches.read().drop("batch_id")
