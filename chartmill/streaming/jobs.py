"""Registry of streaming jobs and their input sources, keyed by job name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartmill.plans.staging import staged_artists
from chartmill.sources.landing import stream_landed
from chartmill.sources.scratch import written
from chartmill.sources.tables import read_table, stream_table
from chartmill.streaming import documents, entries, raw

LANDING = "landing"

JOBS = {
    "ingest": (documents.ingest_documents, [LANDING]),
    "feed-health": (documents.monitor_feed_health, [LANDING]),
    "first-seen-tracks": (entries.keep_first_seen_tracks, ["chart_entries"]),
    "entries-once": (entries.store_entries_once, ["chart_entries"]),
    "weekly-figures": (entries.keep_weekly_figures, ["chart_entries"]),
    "artist-spells": (entries.keep_artist_spells, ["chart_entries"]),
    "latest-artists": (raw.keep_latest_artists, ["raw_artists"]),
    "track-fact": (raw.append_track_fact, ["raw_tracks"]),
    "track-artist-join": (raw.join_tracks_to_artists, ["raw_tracks", "raw_artists"]),
    "top-artists": (raw.keep_top_artists, ["raw_tracks"]),
    "quality-monitor": (raw.monitor_quality, ["raw_tracks"]),
}


def run_job(
    spark: SparkSession, name: str, source: str, folder: str, **options: str
) -> DataFrame:
    """Run a job on new data in `source`, a landing or data directory, and return its output table.

    `folder` holds the job's tables and checkpoint. `options` are passed to the stream readers.
    """
    job, inputs = JOBS[name]
    if inputs == [LANDING]:
        return job(stream_landed(spark, source, **options), folder)
    if job is raw.append_track_fact:
        artists = written(staged_artists(read_table(spark, source, "raw_artists")))
        job = partial(job, artists=artists)
    return job(
        *(stream_table(spark, source, table, **options) for table in inputs), folder
    )
