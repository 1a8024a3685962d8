"""Helpers for splitting a raw table into individual loads by `loaded_at`."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.times import epoch_micros
from chartmill.operators.frames import union_all
from chartmill.sources.partitioned import PartitionedTable
from chartmill.sources.scratch import new_scratch_path


def iter_loads(raw_table: DataFrame) -> Iterator[DataFrame]:
    """Yield each load in a raw table, oldest first.

    A single pass writes one partition per load. Filtering instead would scan the whole table
    for each load, because Spark does not push `timestamp_ntz` predicates down to Parquet.
    """
    spark = raw_table.sparkSession
    schema = {**dict(raw_table.dtypes), "load": "bigint"}
    loads = PartitionedTable(spark, new_scratch_path(spark, "loads"), schema, ["load"])
    loads.replace_partitions(
        raw_table.withColumn("load", epoch_micros("loaded_at")), regroup=False
    )
    for partition in sorted(loads.partitions(), key=int):
        yield loads.read([partition]).drop("load")


def get_latest_load_time(*raw_tables: DataFrame) -> datetime | None:
    """Return the latest `loaded_at` across the tables, or None if they are all empty."""
    load_times = union_all(table.select("loaded_at") for table in raw_tables)
    return load_times.agg(F.max("loaded_at")).first()[0]
