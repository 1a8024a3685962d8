"""Spans of consecutive weeks. Keys have at most one row per week, so windows stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.functions.tracks import best_rank


def build_single_week_spans(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-week span with its best rank for each key and snapshot date."""
    week = F.col("snapshot_date")
    return entries.groupBy(*key, week.alias("first_week")).agg(
        week.alias("last_week"),
        F.lit(1).cast("bigint").alias("weeks"),
        best_rank().alias("best_rank"),
    )


def merge_spans(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge each key's spans that overlap or are at most a week apart. This is idempotent."""
    window = Window.partitionBy(*key).orderBy("first_week")
    max_previous_end = F.max("last_week").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", F.datediff("first_week", max_previous_end) > DAYS_PER_WEEK
        )
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy(*key, "span")
        .agg(
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
            _length_in_weeks(F.min("first_week"), F.max("last_week")).alias("weeks"),
            F.min("best_rank").alias("best_rank"),
        )
        .drop("span")
    )


def _length_in_weeks(first_week: Column, last_week: Column) -> Column:
    # Snapshot dates are always Sundays.
    return F.floor(F.datediff(last_week, first_week) / DAYS_PER_WEEK) + 1
