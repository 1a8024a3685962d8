"""Merge-on-read Parquet tables: merges append, so their cost depends only on the incoming rows.

Each merge writes a new directory, called a step, and commits it with a marker file, so an
interrupted merge leaves the table unchanged. Reads reduce the steps to the current rows.
Periodically, a merge compacts all steps into one in the table's inactive slot.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.sizes import sortable_splits
from chartmill.schemas import Layout, to_ddl
from chartmill.sources import files, versions
from chartmill.sources.tables import TABLE_CODEC, create_literal_df

# Name prefix of the empty commit marker files, followed by the step number and optional batch id.
STEP_MARKER_PREFIX = "_step_"


@dataclass(frozen=True)
class MergedTable:
    """A single-writer table whose contents are `reduce` applied to all rows merged into it.

    `reduce` must return the same result whether or not part of its input was already reduced. If
    `partition_by` is set (to a non-null column), `reduce` must also handle each partition
    independently; partitions found in only one step are then read as is. `regroup` adds a
    rebalance shuffle to avoid one file per task and partition; disable it for large tables.
    """

    spark: SparkSession
    path: str
    layout: Layout
    reduce: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None
    max_steps: int = 32
    regroup: bool = True

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        partition_by_path = self._folders(partitions)
        step_counts = Counter(partition_by_path.values())
        single_step_paths = [
            path
            for path, partition in partition_by_path.items()
            if step_counts[partition] == 1
        ]
        if len(single_step_paths) == len(partition_by_path):
            return self._scan(single_step_paths)
        reduced_df = self._reduced(
            self._scan(sorted(partition_by_path.keys() - single_step_paths))
        )
        return (
            reduced_df.union(self._scan(single_step_paths))
            if single_step_paths
            else reduced_df
        )

    def unreduced(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the rows of all steps, including superseded rows, without a shuffle."""
        return self._scan(list(self._folders(partitions)))

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows matching the table schema, unless `batch_id` matches the last commit."""
        version = versions.newest(self.spark, self.path)
        committed_batches = self._batches(version)
        current_batch = "" if batch_id is None else str(batch_id)
        if current_batch and committed_batches[-1:] == [current_batch]:
            return
        df = df.select(*self.layout)
        step = len(committed_batches)
        if step >= self.max_steps:
            df, step = self.unreduced().union(df), 0
        slot_path = versions.get_slot_path(self.path, version if step else version + 1)
        self._write(self._reduced(df), slot_path, step)
        files.make_marker(
            self.spark, f"{slot_path}/{STEP_MARKER_PREFIX}{step}_{current_batch}"
        )
        if not step:
            versions.publish(self.spark, self.path, version + 1)

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self.reduce(df).select(*self.layout)

    def _write(self, df: DataFrame, slot_path: str, step: int) -> None:
        """Write a step, overwriting any uncommitted output. Step 0 overwrites the whole slot."""
        partition_columns = [self.partition_by] if self.partition_by else []
        df = (
            df.hint("rebalance", *partition_columns)
            if partition_columns and self.regroup
            else df
        )
        if step:
            writer = df.write.partitionBy(*partition_columns)
            output_path = f"{slot_path}/step={step}"
        else:
            writer = df.withColumn("step", F.lit(0)).write.partitionBy(
                "step", *partition_columns
            )
            output_path = slot_path
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        with sortable_splits(self.spark):
            writer.parquet(output_path, compression=TABLE_CODEC)

    def _batches(self, version: int) -> list[str]:
        """Return the batch id ('' if none) of each committed step of a version, in step order."""
        markers = files.list_name_suffixes(
            self.spark, versions.get_slot_path(self.path, version), STEP_MARKER_PREFIX
        )
        batch_by_step = dict(marker.split("_") for marker in markers)
        return [batch_by_step[step] for step in sorted(batch_by_step, key=int)]

    def _folders(self, partitions: Iterable[str] | None) -> dict[str, str | None]:
        """Map each data directory of the requested partitions to its partition value."""
        version = versions.newest(self.spark, self.path)
        slot_path = versions.get_slot_path(self.path, version)
        step_paths = [
            f"{slot_path}/step={step}" for step in range(len(self._batches(version)))
        ]
        if not self.partition_by:
            return {
                step_path: None
                for step_path in step_paths
                if files.exists(self.spark, step_path)
            }
        requested_partitions = None if partitions is None else set(partitions)
        return {
            f"{step_path}/{self.partition_by}={value}": value
            for step_path in step_paths
            for value in files.list_partition_values(
                self.spark, step_path, self.partition_by
            )
            if requested_partitions is None or value in requested_partitions
        }

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, self.layout)
        slot_path = paths[0].rpartition("/step=")[0]
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "basePath", slot_path
        )
        return reader.parquet(*paths).select(*self.layout)


def make_sum_reducer(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that sums non-key columns. Merge with a `batch_id` for idempotency."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return sum_by_key
