"""Merge and history jobs over a directory of input tables, each using a new scratch table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.times import timestamp_ntz_literal
from chartmill.incremental import archive, charts, history
from chartmill.incremental.artists import ArtistTable
from chartmill.incremental.loads import iter_loads, get_latest_load_time
from chartmill.incremental.tracks import CurrentTracks
from chartmill.sources.landing import land_documents
from chartmill.sources.scratch import new_scratch_path
from chartmill.sources.tables import read_table


def weekly_fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly fact table from the full archive: one row per week, market and track."""
    entries = read_table(spark, data_dir, "chart_entries")
    return archive.backfill_weekly_fact(entries, new_scratch_path(spark, "weekly-fact"))


def entries_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new documents into the archive, keeping the latest fetch per chart and week."""
    table = archive.EntryArchive(spark, new_scratch_path(spark, "archive"))
    table.merge_entries(read_table(spark, data_dir, "chart_entries"))
    table.merge_documents(read_table(spark, data_dir, "chart_feeds"))
    return table.read().drop("loaded_at")


def chart_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly fact table with chart metrics from the archive, then apply new documents."""
    landing_dir = new_scratch_path(spark, "landing")
    archived_entries = read_table(spark, data_dir, "chart_entries")
    land_documents(
        read_table(spark, data_dir, "chart_feeds"), landing_dir, compress=True
    )
    marts = charts.refresh_chart_history(
        archived_entries, landing_dir, new_scratch_path(spark, "chart-history")
    )
    return marts.fact_with_artists()


def track_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row per track after upserting each load and replaying the latest one."""
    loads = list(iter_loads(read_table(spark, data_dir, "raw_tracks")))
    table = CurrentTracks(spark, new_scratch_path(spark, "current-tracks"))
    for load in loads + loads[-1:]:
        table.merge(load)
    return table.read()


def dim_artists_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension from earlier loads, then merge and replay the latest load."""
    raw_tables = [
        read_table(spark, data_dir, name) for name in ("raw_tracks", "raw_artists")
    ]
    table = ArtistTable(spark, new_scratch_path(spark, "artist-table"))
    for increment in _split_increments_with_replay(*raw_tables):
        table.merge(*increment)
    return table.read()


def artist_genre_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's SCD Type 2 genre history after merging and replaying the latest load."""
    table = history.GenreHistory(spark, new_scratch_path(spark, "genre-history"))
    for increment in _split_increments_with_replay(
        read_table(spark, data_dir, "raw_artists")
    ):
        table.merge(*increment)
    return table.read()


def artist_genre_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track with its artist's genre as of load time, rather than the latest genre."""
    raw_tracks = read_table(spark, data_dir, "raw_tracks")
    return history.join_genre_as_of_load(
        raw_tracks, read_table(spark, data_dir, "raw_artists")
    )


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks added, removed or changed in each load relative to the previous load."""
    return history.diff_consecutive_loads(read_table(spark, data_dir, "raw_tracks"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly price changes per track and market, with the previous and new price tiers."""
    return history.detect_price_changes(read_table(spark, data_dir, "chart_entries"))


def _split_increments_with_replay(*raw_tables: DataFrame) -> list[list[DataFrame]]:
    """Split the tables into three increments: all earlier loads, the latest load, and its replay."""
    is_latest = F.col("loaded_at") == timestamp_ntz_literal(
        get_latest_load_time(*raw_tables) or datetime.min
    )
    predicates = (~is_latest, is_latest, is_latest)
    return [
        [table.filter(predicate) for table in raw_tables] for predicate in predicates
    ]
