"""Parquet tables that are rebuilt a few partitions at a time using dynamic partition overwrite.

Spark swaps partitions only after every task has succeeded, but the swap itself is not atomic. Use
these tables only for data that rerunning the job can restore; otherwise use `merged.py`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartmill.operators.sizes import sortable_splits
from chartmill.schemas import Layout, to_ddl
from chartmill.sources import files
from chartmill.sources.scratch import cached
from chartmill.sources.tables import TABLE_CODEC, create_literal_df

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table whose first `partition_by` column holds dates, integers or simple strings."""

    spark: SparkSession
    path: str
    layout: Layout
    partition_by: Sequence[str]

    def partitions(self) -> list[str]:
        """List the existing values of the first partition column."""
        return files.list_partition_values(self.spark, self.path, self.partition_by[0])

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` for each value of the first partition column."""
        counts = df.groupBy(self.partition_by[0]).count().collect()
        return {
            NULL_PARTITION if value is None else str(value): count
            for value, count in counts
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, list and read only those directories."""
        existing = set(self.partitions())
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return create_literal_df(self.spark, self.layout)
        paths = (
            [self.path] if selected == existing else map(self._folder, sorted(selected))
        )
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.layout)

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in `df`.

        `regroup` rebalances the data to avoid one small file per task and partition, and lets Spark
        split partitions that are too large for one task. Disable it if the input is read in
        partition order or is too large to shuffle again.
        """
        df = df.select(*self.layout)
        if regroup:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with sortable_splits(self.spark):
            writer.partitionBy(*self.partition_by).parquet(
                self.path, compression=TABLE_CODEC
            )

    def replace_days(
        self, df: DataFrame, start: date, end: date, regroup: bool = True
    ) -> None:
        """Overwrite an inclusive date range, truncating partitions that have no rows in `df`."""
        existing = {
            day
            for day in self.partitions()
            if start.isoformat() <= day <= end.isoformat()
        }
        if not existing:
            self.replace_partitions(df, regroup)
            return
        with sortable_splits(self.spark), cached(df):
            stale_days = existing.difference(self.partitions_of(df))
            self.replace_partitions(df, regroup)
        empty_df = create_literal_df(self.spark, self.layout).drop(self.partition_by[0])
        for day in stale_days:
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*self.partition_by[1:]).parquet(self._folder(day))

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"
