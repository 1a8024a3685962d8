"""Sizing heuristics based on session config and Spark's plan statistics. None triggers a job."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.chartmill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

SORTED_SPLIT_SETTING = "spark.chartmill.sortedSplitBytes"
DEFAULT_SORTED_SPLIT_BYTES = 16 * 2**20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Spark's default minimum input split size, which applies even when cores are idle.
MIN_SPLIT_BYTES = 4 * 2**20
# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 2**18
# Cap on the task count, exceeded only if the session configures more shuffle partitions.
MAX_GROUPING_TASKS = 2**15


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may hold in memory as one group."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, which Spark derives from file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_grouping_tasks(df: DataFrame) -> int:
    """Estimate the grouping task count: one per small split, at least the shuffle partition count.

    The estimate uses the plan's leaf nodes and ignores those of unknown size.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    known_bytes = sum(
        size for size in leaf_sizes if size < spark._jconf.defaultSizeInBytes()
    )
    split_bytes = min(MIN_SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
    return max(
        get_shuffle_partitions(spark),
        min(math.ceil(known_bytes / split_bytes), MAX_GROUPING_TASKS),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input with fewer splits than cores before costly work; leave larger input as is."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * math.ceil(size_bytes / MIN_SPLIT_BYTES)
        else df
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling.

    Partitioned writes and first-per-key deduplication sort in the scan task, where chart rows
    are about twenty times larger than in Parquet.
    """
    max_split_bytes = int(
        spark.conf.get(SORTED_SPLIT_SETTING, str(DEFAULT_SORTED_SPLIT_BYTES))
    )
    original_value = spark.conf.get(SPLIT_SETTING, None)
    if (
        original_value == str(max_split_bytes)
        or spark._jconf.filesMaxPartitionBytes() <= max_split_bytes
    ):
        yield
        return
    spark.conf.set(SPLIT_SETTING, str(max_split_bytes))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(SPLIT_SETTING)
        else:
            spark.conf.set(SPLIT_SETTING, original_value)
