"""Feed delivery audits: missed, failed and late fetches, and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.times import days_after_snapshot, weekly_date_sequence, is_late
from chartmill.functions.tracks import count_distinct_positions, position_block
from chartmill.operators.sizes import ensure_min_parallelism
from chartmill.schemas import CHART_WEEK_KEY, MARKET_WEEK_KEY
from chartmill.sources.feeds import VALID, parse_documents, with_entry_array
from chartmill.sources.scratch import written

NOT_FETCHED = "not_fetched"


def find_missed_chart_weeks(sources: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the expected chart weeks within the archive's date range that have no entries."""
    # The collected set is bounded by the number of weeks, regardless of the entry count.
    present_weeks_df = entries.groupBy("chart_id").agg(
        F.collect_set("snapshot_date").alias("present")
    )
    calendar_df = entries.agg(
        weekly_date_sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    )
    missing_weeks = F.array_except("weeks", F.coalesce("present", F.array()))
    earlier_weeks = F.filter("present", lambda week: week < F.col("snapshot_date"))
    return (
        sources.join(present_weeks_df, "chart_id", "left")
        .withColumn("weeks", calendar_df.scalar())
        .withColumn("snapshot_date", F.explode(missing_weeks))
        .filter(F.col("snapshot_date") >= F.col("listed_on"))
        .select(
            "chart_id",
            "snapshot_date",
            "chart_market",
            F.array_max(earlier_weeks).alias("last_present"),
        )
    )


def measure_entry_schema_drift(documents: DataFrame) -> DataFrame:
    """Count the entries per week that contain each JSON key seen in any feed entry."""
    entries_df = (
        with_entry_array(ensure_min_parallelism(documents), "MAP<STRING, VARIANT>")
        .select("snapshot_date", F.explode_outer("entry").alias("fields"))
        .filter(F.col("fields").isNotNull())
    )
    null_flags = F.transform_values("fields", lambda _, value: F.is_variant_null(value))
    # Each entry also yields one row with a null key; counting those gives the weekly entry total.
    exploded_keys = F.inline(F.array_append(F.map_entries(null_flags), F.lit(None)))
    counts_df = written(
        entries_df.select("snapshot_date", exploded_keys.alias("entry_key", "is_null"))
        .groupBy("snapshot_date", "entry_key")
        .agg(F.count("*").alias("entries"), F.count_if("is_null").alias("null_entries"))
    )
    key_counts_df = counts_df.filter(F.col("entry_key").isNotNull())
    weekly_totals_df = counts_df.filter(F.col("entry_key").isNull()).agg(
        F.collect_list(
            F.struct("snapshot_date", F.col("entries").alias("week_entries"))
        )
    )
    return (
        key_counts_df.select("entry_key")
        .distinct()
        .withColumn("weeks", weekly_totals_df.scalar())
        .select("entry_key", F.inline("weeks"))
        .join(key_counts_df, ["snapshot_date", "entry_key"], "left")
        .fillna(0, ["entries", "null_entries"])
        .withColumn("share", F.col("entries") / F.col("week_entries"))
        .drop("week_entries")
    )


def find_charts_to_refetch(
    sources: DataFrame, documents: DataFrame, archived_entries: DataFrame | None = None
) -> DataFrame:
    """For each week with documents, return the charts whose latest document is invalid or missing.

    An invalid document causes its whole week to be rejected, so it is reported with its source URL
    even if its chart is not expected. Chart weeks in `archived_entries` do not need a document.
    """
    latest_fetch = F.max(F.struct("extracted_at", "feed_id", "status", "feed_url"))
    latest_status_df = written(
        parse_documents(ensure_min_parallelism(documents))
        .groupBy(*CHART_WEEK_KEY)
        .agg(latest_fetch.alias("last"), F.count("*").alias("attempts"))
    )
    expected_df = (
        sources.withColumn(
            "weeks", latest_status_df.agg(F.collect_set("snapshot_date")).scalar()
        )
        .withColumn("snapshot_date", F.explode("weeks"))
        .filter(F.col("snapshot_date") >= F.col("listed_on"))
    )
    candidates_df = expected_df.join(
        latest_status_df, list(CHART_WEEK_KEY), "full"
    ).select(
        *CHART_WEEK_KEY,
        F.coalesce("feed_url", "last.feed_url").alias("feed_url"),
        F.coalesce("last.status", F.lit(NOT_FETCHED)).alias("reason"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
    )
    if archived_entries is not None:
        archived_keys_df = archived_entries.select(
            *CHART_WEEK_KEY, F.lit(NOT_FETCHED).alias("reason")
        ).distinct()
        candidates_df = candidates_df.join(
            archived_keys_df, archived_keys_df.columns, "left_anti"
        ).select(*candidates_df.columns)
    return candidates_df.filter(F.col("reason") != VALID)


def summarize_fetch_delays(entries: DataFrame) -> DataFrame:
    """Return total, late and redelivered fetch counts and the maximum delay per week and market."""
    fetch_key = [*MARKET_WEEK_KEY, "feed_id"]
    first_loaded_at = F.min("loaded_at").alias("loaded_at")
    return (
        entries.groupBy(*fetch_key, position_block())
        .agg(
            (F.count("*") > count_distinct_positions()).alias("has_copies"),
            first_loaded_at,
        )
        .groupBy(*fetch_key)
        .agg(F.bool_or("has_copies").alias("has_copies"), first_loaded_at)
        .groupBy(*MARKET_WEEK_KEY)
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_late("loaded_at")).alias("late_fetches"),
            F.count_if("has_copies").alias("redelivered_fetches"),
            F.max(days_after_snapshot("loaded_at")).alias("longest_delay_days"),
        )
    )
