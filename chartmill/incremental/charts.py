"""Incremental weekly refresh of the chart history marts, including corrections to past weeks."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.incremental.archive import EntryArchive
from chartmill.operators.frames import union_all
from chartmill.operators.skew import salted_join
from chartmill.quality import checks
from chartmill.schemas import (
    ARTIST_KEY,
    CHART_ENTRIES_SCHEMA,
    MARKET_WEEK_KEY,
    select_fields,
)
from chartmill.sources import versions
from chartmill.sources.landing import list_landed_weeks, read_landed
from chartmill.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

FACT = "weekly_fact"
ARTISTS = "artists"
REPORT = "report"
FACT_KEY = ("track_id", *MARKET_WEEK_KEY)
TRACK_MARKET_KEY = ("track_id", "chart_market")
CHART_FACT_SCHEMA = {
    **select_fields(
        CHART_ENTRIES_SCHEMA, *MARKET_WEEK_KEY, "track_id", "track_name", "artist_name"
    ),
    **dict.fromkeys(("best_rank", "charts", "previous_rank", "peak_rank"), "bigint"),
    "weeks_charted": "bigint",
}


@dataclass(frozen=True)
class ChartHistory:
    """The published marts, their data quality report, and whether all checks passed."""

    fact: DataFrame
    artists: DataFrame
    report: DataFrame
    passed: bool

    def fact_with_artists(self) -> DataFrame:
        """Return the fact table with `artist_tracks` joined on artist and market."""
        joined = salted_join(
            self.fact, self.artists, ARTIST_KEY, "left", spread_by=["track_id"]
        )
        return joined.select(*CHART_FACT_SCHEMA, "artist_tracks")


def refresh_chart_history(
    archived_entries: DataFrame, landing_dir: str, output_dir: str
) -> ChartHistory:
    """Refresh the marts in `output_dir` from the valid landed documents and run quality checks.

    The first run bootstraps the marts from `archived_entries`. Weeks before the earliest document
    are left untouched, and failed checks do not trigger a rollback. Interrupted runs can be retried.
    """
    spark = archived_entries.sparkSession
    archive = EntryArchive(spark, f"{output_dir}/archive")
    fact = PartitionedTable(
        spark, f"{output_dir}/{FACT}", CHART_FACT_SCHEMA, ["snapshot_date"]
    )

    def publish_marts(first_week: date) -> None:
        needs_refresh = F.col("snapshot_date") >= first_week.isoformat()
        weekly_ranks = _aggregate_weekly_ranks(
            archive.read().filter(needs_refresh), fact.read().filter(~needs_refresh)
        )
        refreshed_rows = _with_chart_metrics(weekly_ranks).filter(needs_refresh)
        fact.replace_days(refreshed_rows, first_week, date.max, regroup=False)
        track_count = F.count_distinct("track_id").alias("artist_tracks")
        versions.replace(
            f"{output_dir}/{ARTISTS}", fact.read().groupBy(*ARTIST_KEY).agg(track_count)
        )

    if not versions.newest(spark, f"{output_dir}/{ARTISTS}"):
        archive.merge_entries(archived_entries)
        publish_marts(date.min)
    if landed_weeks := list_landed_weeks(spark, landing_dir):
        archive.merge_documents(read_landed(spark, landing_dir))
        publish_marts(landed_weeks[0])
    return _validate_marts(spark, fact.read(), output_dir)


def _aggregate_weekly_ranks(entries: DataFrame, prior_fact: DataFrame) -> DataFrame:
    """Aggregate to one row per track, market and week, taking names from the top-ranked entry.

    Only ranks are carried over from the earlier weeks in `prior_fact`. A single shuffle by track
    and market is reused for the top-ranked entry, the distinct count and the chart metrics.
    """
    name_cols = ["track_name", "artist_name"]
    valid_entries = entries.dropna(subset=["track_id", *name_cols]).select(
        *FACT_KEY,
        "entry_pos",
        "chart_id",
        *(F.trim(name).alias(name) for name in name_cols),
    )
    prior_ranks = prior_fact.select(
        *FACT_KEY, (F.col("best_rank") - 1).alias("entry_pos")
    )
    top_entry = F.min(F.struct("entry_pos", "chart_id", *name_cols)).alias("first")
    return (
        union_all([valid_entries, prior_ranks])
        .repartition(*TRACK_MARKET_KEY)
        .groupBy(*FACT_KEY)
        .agg(top_entry, F.count_distinct("chart_id").alias("charts"))
        .withColumn("best_rank", F.col("first.entry_pos") + 1)
        .select(
            *FACT_KEY, "first.track_name", "first.artist_name", "best_rank", "charts"
        )
    )


def _with_chart_metrics(weekly_ranks: DataFrame) -> DataFrame:
    # A track has one row per market and week, so the number of weeks bounds each window partition.
    track_window = Window.partitionBy(*TRACK_MARKET_KEY).orderBy("snapshot_date")
    is_consecutive_week = (
        F.datediff("snapshot_date", F.lag("snapshot_date").over(track_window))
        == DAYS_PER_WEEK
    )
    return weekly_ranks.withColumns(
        {
            "previous_rank": F.when(
                is_consecutive_week, F.lag("best_rank").over(track_window)
            ),
            "peak_rank": F.min("best_rank").over(track_window),
            "weeks_charted": F.count("*").over(track_window),
        }
    )


def _validate_marts(
    spark: SparkSession, fact: DataFrame, output_dir: str
) -> ChartHistory:
    marts = {FACT: fact, ARTISTS: versions.read(spark, f"{output_dir}/{ARTISTS}")}
    check_results = [
        checks.unique_key_report(marts, FACT, FACT_KEY),
        checks.unique_key_report(marts, ARTISTS, ARTIST_KEY),
        checks.relationship_report(
            marts, checks.Relationship(FACT, ARTISTS, ARTIST_KEY)
        ),
    ]
    versions.replace(f"{output_dir}/{REPORT}", union_all(check_results))
    report = versions.read(spark, f"{output_dir}/{REPORT}")
    passed = report.filter(~F.col("passed")).isEmpty()
    level, status = (logging.INFO, "passed") if passed else (logging.WARNING, "failed")
    log.log(level, "The chart history in %s %s its checks", output_dir, status)
    return ChartHistory(fact, marts[ARTISTS], report, passed)
