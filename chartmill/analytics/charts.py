"""Weekly track metrics: ranks, movement, chart runs and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.functions.times import weekly_date_sequence
from chartmill.functions.tracks import (
    best_rank,
    count_distinct_positions,
    position_block,
    release_age_days,
    release_category,
)
from chartmill.operators.frames import max_subquery
from chartmill.operators.ordering import top_per_group
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.operators.spans import merge_spans, build_single_week_spans
from chartmill.plans.load import CHART_SIZE
from chartmill.schemas import CHART_WEEK_KEY, ENTRY_KEY, MARKET_WEEK_KEY, TRACK_FIELDS
from chartmill.sources.scratch import written


def filter_with_track_id(entries: DataFrame) -> DataFrame:
    """Return the entries with a non-null track id."""
    return entries.filter(F.col("track_id").isNotNull())


def get_latest_week(entries: DataFrame) -> Column:
    """Eagerly compute the latest snapshot date as a literal that several jobs can reuse."""
    return F.lit(entries.agg(F.max("snapshot_date")).first()[0]).cast("date")


def chart_ranks(entries: DataFrame) -> DataFrame:
    """Return each track's best `chart_rank` per chart and week, across fetches and duplicates."""
    return (
        filter_with_track_id(entries)
        .groupBy(*CHART_WEEK_KEY, "track_id")
        .agg(best_rank().alias("chart_rank"))
    )


def count_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `entries` per key, ignoring redelivered duplicates."""
    return (
        entries.groupBy(*keys, "feed_id", position_block())
        .agg(count_distinct_positions().alias("entries"))
        .groupBy(*keys)
        .agg(F.sum("entries").alias("entries"))
    )


def get_latest_charts(entries: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """Return the top `chart_size` raw entries of each chart's last fetch in the latest week."""
    latest_entries = entries.filter(
        F.col("snapshot_date") == max_subquery(entries, "snapshot_date")
    )
    latest_feed_id = F.max(F.struct("extracted_at", "feed_id"))["feed_id"]
    latest_fetches = latest_entries.groupBy("chart_id").agg(
        latest_feed_id.alias("feed_id")
    )
    fetch_key = ["chart_id", "feed_id"]
    output_columns = [*MARKET_WEEK_KEY, "feed_id", *TRACK_FIELDS]
    # Take the top N of every fetch before the join to avoid skewed join keys.
    deduplicated = latest_entries.select(
        "chart_id", "entry_pos", *output_columns
    ).distinct()
    ranked = top_per_group(
        deduplicated, fetch_key, ["entry_pos"], chart_size, "chart_rank"
    )
    return ranked.join(latest_fetches, fetch_key, "left_semi").select(
        "chart_id", "chart_rank", *output_columns
    )


def compute_weekly_movement(entries: DataFrame) -> DataFrame:
    """Compute rank, previous rank, movement, peak and weeks on chart per chart, week and track.

    Each week is compared with the chart's previous available snapshot, so a missing week does not
    turn its tracks into re-entries.
    """
    previous_chart_week = F.lag("snapshot_date").over(
        Window.partitionBy("chart_id").orderBy("snapshot_date")
    )
    chart_weeks = written(
        filter_with_track_id(entries)
        .groupBy(*CHART_WEEK_KEY)
        .count()
        .withColumn("chart_before", previous_chart_week)
    )
    hot_keys = HotKeys(chart_weeks, CHART_WEEK_KEY, weight="count")
    ranks = salted_join(
        chart_ranks(entries), chart_weeks.drop("count"), CHART_WEEK_KEY, hot=hot_keys
    )

    track_window = Window.partitionBy("chart_id", "track_id").orderBy("snapshot_date")
    on_previous_chart = F.lag("snapshot_date").over(track_window) == F.col(
        "chart_before"
    )
    history_columns = {
        "previous_rank": F.when(
            on_previous_chart, F.lag("chart_rank").over(track_window)
        ),
        "peak_rank": F.min("chart_rank").over(track_window),
        "weeks_on_chart": F.count("*").over(track_window),
    }
    rank = F.col("chart_rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(F.col("weeks_on_chart") == 1, "new")
        .when(previous_rank.isNull(), "re_entry")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    ).alias("movement")
    return ranks.withColumns(history_columns).select(
        *CHART_WEEK_KEY,
        "track_id",
        rank,
        previous_rank,
        movement,
        "peak_rank",
        "weeks_on_chart",
    )


def compute_track_runs(entries: DataFrame) -> DataFrame:
    """Find consecutive-week runs per track and market; runs reaching the latest week are open."""
    run_key = ["track_id", "chart_market"]
    runs = merge_spans(
        build_single_week_spans(filter_with_track_id(entries), run_key), run_key
    )
    return runs.withColumn(
        "is_open", F.col("last_week") == max_subquery(entries, "snapshot_date")
    )


def compute_cohort_retention(entries: DataFrame) -> DataFrame:
    """Compute weekly chart retention for track cohorts by debut week and release category."""
    category = release_category(release_age_days()).alias("release_category")
    debut_week = F.col("snapshot_date").alias("debut_week")
    debut_entry = F.min(
        F.struct(debut_week, *ENTRY_KEY, "release_date", "extracted_at")
    )
    cohort_key = ["debut_week", "release_category"]
    # The collected weeks per track and counts per cohort are both bounded by the number of weeks.
    cohorts = (
        filter_with_track_id(entries)
        .groupBy("track_id")
        .agg(debut_entry.alias("debut"), F.collect_set("snapshot_date").alias("weeks"))
        .select("debut.*", "weeks")
        .select("debut_week", category, "weeks")
        .withColumn("week", F.explode("weeks"))
        .groupBy(*cohort_key, "week")
        .count()
        .groupBy(*cohort_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "tracks"
            )
        )
        .withColumn("last_week", max_subquery(entries, "snapshot_date"))
    )
    weeks = F.posexplode(weekly_date_sequence(F.col("debut_week"), F.col("last_week")))
    cohort_size = F.try_element_at("tracks", F.col("debut_week"))
    charting_count = F.coalesce(F.try_element_at("tracks", F.col("week")), F.lit(0))
    return cohorts.select("*", weeks.alias("weeks_after", "week")).select(
        *cohort_key,
        "weeks_after",
        cohort_size.alias("cohort_tracks"),
        charting_count.alias("charting_tracks"),
        (charting_count / cohort_size).alias("retention"),
    )
