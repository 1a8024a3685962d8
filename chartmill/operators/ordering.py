"""Deduplication, top-k and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.sources.scratch import written

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1 in `rank_col`. Null keys form a group.

    For `k` up to 1,000 Spark also applies the limit before the shuffle, so even a huge group sends
    at most `k` rows per input partition. List the highest-cardinality column first in `group_cols`:
    Spark sorts on a prefix of that column and compares whole rows only when the prefixes tie.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Keep the first row per key by `order_by`; `dropDuplicates` would keep an arbitrary one."""
    return top_per_group(df, key, order_by, 1, "_place").drop("_place")


def top_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str, k: int
) -> DataFrame:
    """Return the top `k` counts with their rank (`place`) and sum (`top_total`); lowest keys win ties."""
    top_k = counts.orderBy(F.desc(count_col), *keys).limit(k)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(-F.col(count_col), *keys, count_col))
    )
    return (
        top_k.agg(sorted_rows.alias("leaders"), F.sum(count_col).alias("top_total"))
        .select(F.posexplode("leaders").alias("position", "leader"), "top_total")
        .select(
            *(F.col("leader")[name].alias(name) for name in (*keys, count_col)),
            (F.col("position") + 1).alias("place"),
            "top_total",
        )
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "place",
) -> DataFrame:
    """Add 1-based row numbers within each non-null group, regardless of group size.

    Rows are range-partitioned and numbered within each partition. Only the per-partition counts
    go through a window function, which converts them to offsets.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return add_row_numbers_presorted(sorted_df, group_cols, rank_col)


def add_row_numbers_presorted(
    df: DataFrame, group_cols: Sequence[str], rank_col: str = "place"
) -> DataFrame:
    """Like `add_row_numbers`, for input already range-sorted with `group_cols` as leading keys."""
    # Materialize to pin the sampled range boundaries, so both join sides see the same partitions.
    partitioned = written(
        df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_size"), F.max("_id").alias("_last"))
        .select(
            *group_cols, "_range", (cumulative_count - F.col("_last")).alias("_offset")
        )
    )
    with_offsets = partitioned.join(offsets, [*group_cols, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias(rank_col)
    )
