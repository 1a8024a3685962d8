"""Streaming jobs over chart entries.

These jobs keep their state in tables that each micro-batch only appends to, which avoids holding
the full entry history in a state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.tracks import (
    NEW_RELEASE_DAYS,
    count_distinct_positions,
    position_block,
    release_age_days,
)
from chartmill.operators.contested import reduce_conflicting_keys
from chartmill.operators.frames import union_all, filter_new_rows
from chartmill.operators.ordering import first_per_key
from chartmill.operators.spans import merge_spans, build_single_week_spans
from chartmill.plans.load import CHART_SIZE
from chartmill.schemas import (
    ARTIST_KEY,
    CHART_ENTRIES_SCHEMA,
    ENTRY_KEY,
    FEED_ENTRIES_SCHEMA,
    MARKET_WEEK_KEY,
    TRACK_FIELDS,
    select_fields,
)
from chartmill.sources.merged import MergedTable, make_sum_reducer
from chartmill.streaming.runner import IdempotentAppendTable, process_available

FIRST_SEEN_SCHEMA = select_fields(
    CHART_ENTRIES_SCHEMA,
    "snapshot_date",
    *TRACK_FIELDS,
    "chart_market",
    *ENTRY_KEY,
    "market_order",
)

ENTRY_METRICS_SCHEMA = {
    "week_start": "date",
    **select_fields(
        CHART_ENTRIES_SCHEMA, "chart_market", *ENTRY_KEY, "track_id", "price"
    ),
    "age": "int",
}

WEEKLY_METRICS_KEY = ["week_start", "chart_market"]
WEEKLY_SUMS_SCHEMA = {
    **select_fields(ENTRY_METRICS_SCHEMA, *WEEKLY_METRICS_KEY),
    **dict.fromkeys(
        ("entries", "tracks", "new_releases", "days", "dated", "priced"), "bigint"
    ),
    "prices": "double",
}

ARTIST_STREAKS_SCHEMA = {
    **select_fields(CHART_ENTRIES_SCHEMA, *ARTIST_KEY),
    "first_week": "date",
    "last_week": "date",
    "weeks": "bigint",
    "best_rank": "bigint",
}


def keep_first_seen_tracks(entries: DataFrame, folder: str) -> DataFrame:
    """Maintain the first entry per track and week in `first_seen`, by feed order, not arrival."""

    def get_first_seen(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, ["track_id", "snapshot_date"], ["market_order", *ENTRY_KEY]
        )

    spark = entries.sparkSession
    path = f"{folder}/first_seen"
    table = MergedTable(
        spark, path, FIRST_SEEN_SCHEMA, get_first_seen, "snapshot_date", regroup=False
    )
    top_entries = entries.filter(F.col("entry_pos") < CHART_SIZE).select(
        *FIRST_SEEN_SCHEMA
    )
    process_available(top_entries, folder, table.merge)
    return table.read().drop("market_order")


def store_entries_once(entries: DataFrame, folder: str) -> DataFrame:
    """Deduplicate entries within and across batches, and append them to the `entries` table."""
    spark = entries.sparkSession
    table = IdempotentAppendTable(
        spark, f"{folder}/entries", FEED_ENTRIES_SCHEMA, ["snapshot_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_new_entries(table, batch_df, batch_id)

    process_available(entries.select(*FEED_ENTRIES_SCHEMA), folder, process_batch)
    return table.read()


def keep_weekly_figures(entries: DataFrame, folder: str) -> DataFrame:
    """Maintain exact KPIs per market and extraction week in `figures`."""
    spark = entries.sparkSession
    metrics_table = IdempotentAppendTable(
        spark, f"{folder}/measured", ENTRY_METRICS_SCHEMA, ["week_start"]
    )
    sums_table = MergedTable(
        spark,
        f"{folder}/figures",
        WEEKLY_SUMS_SCHEMA,
        make_sum_reducer(*WEEKLY_METRICS_KEY),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = metrics_table.batches.read(
            _append_new_entries(metrics_table, batch_df, batch_id)
        )
        is_new = F.col("batch_id") == batch_id
        sums_table.merge(
            _compute_weekly_deltas(stored_df.filter(is_new), stored_df.filter(~is_new)),
            batch_id,
        )

    day = F.col("extracted_at").cast("date")
    derived_cols = {
        "week_start": F.date_sub(day, F.dayofweek(day) - 1),
        "age": release_age_days(),
    }
    process_available(
        entries.withColumns(derived_cols).select(*ENTRY_METRICS_SCHEMA),
        folder,
        process_batch,
    )
    return sums_table.read().select(
        *WEEKLY_METRICS_KEY,
        "entries",
        F.coalesce("tracks", F.lit(0)).alias("tracks"),
        "new_releases",
        F.try_divide("days", "dated").alias("avg_days"),
        F.try_divide("prices", "priced").alias("avg_price"),
    )


def keep_artist_spells(entries: DataFrame, folder: str) -> DataFrame:
    """Maintain weekly streaks per artist and market in `spells`. Late data can merge streaks."""
    merge_streaks = partial(merge_spans, key=ARTIST_KEY)
    table = MergedTable(
        entries.sparkSession, f"{folder}/spells", ARTIST_STREAKS_SCHEMA, merge_streaks
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(build_single_week_spans(batch_df, ARTIST_KEY), batch_id)

    artist_entries = entries.dropna(subset="artist_name").select(
        F.trim("artist_name").alias("artist_name"), *MARKET_WEEK_KEY, "entry_pos"
    )
    process_available(artist_entries, folder, process_batch)
    return table.read()


def _append_new_entries(
    table: IdempotentAppendTable, batch_df: DataFrame, batch_id: int
) -> list[str]:
    """Append entries not stored by an earlier batch, and return the batch's week partitions.

    Duplicates are identical in every column, so only those partitions need to be checked. Rows are
    shuffled only for fetches with a duplicate position across the batch and those partitions.
    """
    weeks = list(table.batches.partitions_of(batch_df))
    existing_df = table.batches.read(weeks).filter(F.col("batch_id") < batch_id)
    redelivered_feeds = (
        union_all(df.select(*ENTRY_KEY) for df in (batch_df, existing_df))
        .groupBy("feed_id", position_block())
        .agg(count_distinct_positions().eqNullSafe(F.count("*")).alias("once"))
        .filter(~F.col("once"))
        .select("feed_id")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return filter_new_rows(
            df.dropDuplicates(list(ENTRY_KEY)), existing_df, ENTRY_KEY
        )

    table.append(
        reduce_conflicting_keys(batch_df, redelivered_feeds, deduplicate), batch_id
    )
    return weeks


def _compute_weekly_deltas(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute `WEEKLY_SUMS_SCHEMA` deltas, counting only tracks new to their week and market."""
    sums = new_df.groupBy(*WEEKLY_METRICS_KEY).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("age") <= NEW_RELEASE_DAYS).alias("new_releases"),
        F.sum("age").alias("days"),
        F.count("age").alias("dated"),
        F.sum("price").alias("prices"),
        F.count("price").alias("priced"),
    )
    track_key = ["track_id", *WEEKLY_METRICS_KEY]
    batch_tracks, existing_tracks = (
        df.select(*track_key).dropna().distinct() for df in (new_df, existing_df)
    )
    track_counts = (
        filter_new_rows(batch_tracks, existing_tracks, track_key)
        .groupBy(*WEEKLY_METRICS_KEY)
        .agg(F.count("*").alias("tracks"))
    )
    return union_all([sums, track_counts])
