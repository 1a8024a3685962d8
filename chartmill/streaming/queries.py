"""Queries that replay input tables in arrival order, restarting a streaming job for each chunk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartmill.plans.staging import staged_artists
from chartmill.sources.scratch import new_scratch_path, written
from chartmill.sources.tables import read_table
from chartmill.streaming import documents, entries, raw
from chartmill.streaming.replay import (
    replay_in_arrival_order,
    replay_in_load_order,
    replay,
)


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all valid documents, each appended once as the documents land."""
    feeds = read_table(spark, data_dir, "chart_feeds")
    return replay(documents.ingest_documents, replay_in_arrival_order(feeds))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, invalid, empty and late document counts per landing date and market."""
    feeds = read_table(spark, data_dir, "chart_feeds")
    return replay(documents.monitor_feed_health, replay_in_arrival_order(feeds))


def stream_first_seen_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry per track and week in feed order, regardless of arrival order."""
    chart_entries = read_table(spark, data_dir, "chart_entries")
    return replay(entries.keep_first_seen_tracks, replay_in_load_order(chart_entries))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart entries, deduplicated across redelivered fetches."""
    chart_entries = read_table(spark, data_dir, "chart_entries")
    return replay(entries.store_entries_once, replay_in_load_order(chart_entries))


def stream_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per market and extraction week, updated as late entries arrive."""
    chart_entries = read_table(spark, data_dir, "chart_entries")
    kpi_inputs = chart_entries.drop("track_name", "artist_name", "album_name", "genre")
    return replay(entries.keep_weekly_figures, replay_in_load_order(kpi_inputs))


def stream_artist_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive chart weeks per artist and market."""
    artist_entries = read_table(spark, data_dir, "chart_entries").select(
        "artist_name", "chart_market", "snapshot_date", "entry_pos", "loaded_at"
    )
    return replay(entries.keep_artist_spells, replay_in_load_order(artist_entries))


def stream_latest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged artists, upserted from a stream of raw artist rows."""
    return replay(
        raw.keep_latest_artists,
        replay_in_load_order(read_table(spark, data_dir, "raw_artists")),
    )


def stream_track_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track fact table from streamed raw tracks, enriched with static artist data."""
    artists = written(staged_artists(read_table(spark, data_dir, "raw_artists")))
    job = partial(raw.append_track_fact, artists=artists)
    return replay(job, replay_in_load_order(read_table(spark, data_dir, "raw_tracks")))


def stream_track_artist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed tracks with the genre of the streamed artist row from the same load."""
    # Use different split points so that the track stream leads first, then the artist stream.
    track_streams = replay_in_load_order(
        read_table(spark, data_dir, "raw_tracks"), cuts=(0.4, 0.6)
    )
    artist_streams = replay_in_load_order(
        read_table(spark, data_dir, "raw_artists"), cuts=(0.2, 0.8)
    )
    job_dir = new_scratch_path(spark, "stream")
    for streams in zip(track_streams, artist_streams):
        joined_df = raw.join_tracks_to_artists(*streams, job_dir)
    return joined_df


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top 15 artists for each market."""
    return replay(
        raw.keep_top_artists,
        replay_in_load_order(read_table(spark, data_dir, "raw_tracks")),
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw track counts per load and data quality check result."""
    return replay(
        raw.monitor_quality,
        replay_in_load_order(read_table(spark, data_dir, "raw_tracks")),
    )
