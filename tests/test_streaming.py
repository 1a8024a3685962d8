"""Tests for streaming jobs with late data, cross-batch duplicates and replayed micro-batches."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from chartmill.plans.staging import staged_artists
from chartmill.sources.landing import land_documents, stream_landed
from chartmill.sources.scratch import new_scratch_path
from chartmill.sources.tables import read_table
from chartmill.streaming import documents as document_jobs
from chartmill.streaming import entries as entry_jobs
from chartmill.streaming import raw as raw_jobs
from chartmill.streaming.runner import ROCKSDB_STATE_SETTINGS
from tests.builders import (
    make_feed_row,
    documents,
    entries,
    make_feed_entry,
    fetch,
    load_time,
    raw,
    raw_artists,
    raw_tracks,
    week,
)
from tests.support import (
    SHUFFLED_ROWS_METRIC,
    assert_same_rows,
    list_data_files,
    metrics_of_writes,
)
from tests.verdicts import assert_matches_reference

JOBS = {
    "stream_first_seen_tracks": (entry_jobs.keep_first_seen_tracks, "chart_entries"),
    "stream_drop_redeliveries": (entry_jobs.store_entries_once, "chart_entries"),
    "stream_weekly_kpis": (entry_jobs.keep_weekly_figures, "chart_entries"),
    "stream_artist_runs": (entry_jobs.keep_artist_spells, "chart_entries"),
    "stream_latest_artists": (raw_jobs.keep_latest_artists, "raw_artists"),
    "stream_track_fact": (raw_jobs.append_track_fact, "raw_tracks"),
    "stream_top_artists": (raw_jobs.keep_top_artists, "raw_tracks"),
    "stream_quality_monitor": (raw_jobs.monitor_quality, "raw_tracks"),
}


class FileStreamSource:
    """A streaming source backed by a scratch directory that tests append Parquet files to."""

    def __init__(self, template_df):
        self._like = template_df
        self._path = new_scratch_path(template_df.sparkSession, "inbox")

    def deliver(self, df):
        df.write.mode("append").parquet(self._path)
        return self._like.sparkSession.readStream.schema(self._like.schema).parquet(
            self._path
        )


def run_stream_batches(job, folder, *batches):
    source = FileStreamSource(batches[0])
    return [job(source.deliver(batch_df), folder) for batch_df in batches][-1]


def inject_failure_after_write(monkeypatch):
    """Make each micro-batch fail after writing its output but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def write_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, write_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_arrival_order_and_batch_replay(
    spark, awkward_dir, folder, monkeypatch, name
):
    job, table_name = JOBS[name]
    if job is raw_jobs.append_track_fact:
        job = partial(
            job, artists=staged_artists(read_table(spark, awkward_dir, "raw_artists"))
        )
    input_df = read_table(spark, awkward_dir, table_name)
    source = FileStreamSource(input_df)

    job(source.deliver(input_df.filter("_metadata.row_index % 2 = 0")), folder)
    stream = source.deliver(input_df.filter("_metadata.row_index % 2 = 1"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_failure_after_write(patch)
        job(stream, folder)
    assert_matches_reference(name, job(stream, folder), awkward_dir)


def test_ingest_quarantines_invalid_documents_and_is_noop_without_new_files(
    spark, folder
):
    landing_dir = f"{folder}/landing"
    tables_dir = f"{folder}/tables"
    land_documents(
        documents(
            spark, make_feed_row(1, [make_feed_entry("a")]), make_feed_row(2, "")
        ),
        landing_dir,
    )
    document_jobs.ingest_documents(
        stream_landed(spark, landing_dir, maxFilesPerTrigger="1"), tables_dir
    )
    files_before = list_data_files(tables_dir)
    stored_df = document_jobs.ingest_documents(
        stream_landed(spark, landing_dir), tables_dir
    )
    assert_same_rows(stored_df.select("feed_id", "track_id"), [(1, "a")])
    rejected_df = spark.read.parquet(f"{tables_dir}/rejected")
    assert_same_rows(rejected_df.select("feed_id", "reason"), [(2, "bad_json")])
    assert list_data_files(tables_dir) == files_before


def test_feed_health_counts_replayed_batch_once_and_includes_late_documents(
    spark, folder, monkeypatch
):
    def run_health_monitor(*feed_rows):
        land_documents(documents(spark, *feed_rows), f"{folder}/landing")
        return document_jobs.monitor_feed_health(
            stream_landed(spark, f"{folder}/landing"), folder
        )

    run_health_monitor(make_feed_row(1, [make_feed_entry("a")]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_failure_after_write(patch)
        run_health_monitor(make_feed_row(2, ""), make_feed_row(3, []))
    run_health_monitor(
        {**make_feed_row(4, [make_feed_entry("b")]), "landed_at": load_time(9)}
    )
    assert_same_rows(
        run_health_monitor(make_feed_row(5, [])),
        [
            (load_time(0).date(), "us", 4, 1, 2, 0, 1),
            (load_time(9).date(), "us", 1, 0, 0, 1, 1),
        ],
    )


def test_late_us_entry_replaces_gb_entry_without_affecting_other_weeks(spark, folder):
    source = FileStreamSource(entries(spark))
    initial_df = entries(
        spark, fetch(1, "a", market="gb"), fetch(2, "a", week_number=1, market="gb")
    )
    entry_jobs.keep_first_seen_tracks(source.deliver(initial_df), folder)
    files_before = list_data_files(f"{folder}/first_seen")
    stored_df = entry_jobs.keep_first_seen_tracks(
        source.deliver(entries(spark, fetch(9, "a"))), folder
    )
    markets_df = stored_df.select("snapshot_date", "chart_market")
    assert_same_rows(markets_df, [(week(0), "us"), (week(1), "gb")])
    assert files_before and files_before <= list_data_files(folder)


def test_only_redelivered_fetches_are_shuffled(spark, folder):
    fetches = [fetch(i, map(str, range(70)), chart_id=i) for i in range(40)]
    first_batch_df = entries(spark, *fetches[1:20], fetches[0][:30], fetches[1][66:])
    second_batch_df = entries(spark, *fetches[20:], fetches[0])
    with metrics_of_writes(*SHUFFLED_ROWS_METRIC) as shuffled_row_counts:
        stored_df = run_stream_batches(
            entry_jobs.store_entries_once, folder, first_batch_df, second_batch_df
        )
    expected = [(feed_id, position) for feed_id in range(40) for position in range(70)]
    assert_same_rows(stored_df.select("feed_id", "entry_pos"), expected)
    assert sum(shuffled_row_counts) < len(expected) / 4


def test_first_seen_tracks_are_shuffled_once(spark, folder):
    tracks = [str(i) for i in range(50)]
    batch_df = entries(spark, *(fetch(n, tracks, week_number=n) for n in range(4)))
    with metrics_of_writes(*SHUFFLED_ROWS_METRIC) as shuffled_row_counts:
        stored_df = run_stream_batches(
            entry_jobs.keep_first_seen_tracks, folder, batch_df
        )
    assert sum(shuffled_row_counts) == stored_df.count() == 200


def test_late_week_merges_adjacent_artist_streaks(spark, folder):
    initial_df = entries(spark, *(fetch(n, "a", week_number=n) for n in (0, 1, 3, 6)))
    late_df = entries(spark, fetch(2, "a", week_number=2))
    streaks_df = run_stream_batches(
        entry_jobs.keep_artist_spells, folder, initial_df, late_df
    )
    assert_same_rows(
        streaks_df.select("first_week", "last_week", "weeks"),
        [(week(0), week(3), 4), (week(6), week(6), 1)],
    )


def test_state_retains_counts_for_artists_outside_top_k(spark, folder):
    def make_tracks_df(names):
        return raw_tracks(spark, *(raw(artist_name=name) for name in names))

    ranking_df = run_stream_batches(
        partial(raw_jobs.keep_top_artists, k=1),
        folder,
        make_tracks_df("aaabb"),
        make_tracks_df("bb"),
    )
    assert_same_rows(ranking_df, [("us", 1, "b", 4)])
    assert list(Path(folder, "progress", "state").rglob("*.changelog"))
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in ROCKSDB_STATE_SETTINGS
    )


def test_track_is_rejoined_when_higher_priority_artist_row_arrives_for_same_load(
    spark, folder, monkeypatch
):
    track_source = FileStreamSource(raw_tracks(spark))
    artist_source = FileStreamSource(raw_artists(spark))

    def run_join(new_tracks, new_artists):
        track_stream = track_source.deliver(raw_tracks(spark, *new_tracks))
        artist_stream = artist_source.deliver(raw_artists(spark, *new_artists))
        joined_df = raw_jobs.join_tracks_to_artists(track_stream, artist_stream, folder)
        return joined_df.select("artist_genre", "matched")

    assert_same_rows(run_join([raw(0)], [raw(1, genre="Soul")]), [(None, False)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_failure_after_write(patch)
        run_join([raw(0)], [raw(0, genre="Rock")])
    assert_same_rows(
        run_join([raw(1)], [raw(0, genre="Jazz")]),
        [("Jazz", True), ("Jazz", True), ("Soul", True)],
    )


def test_batch_rejoins_only_tracks_whose_artist_row_is_superseded(spark, folder):
    track_source = FileStreamSource(raw_tracks(spark))
    artist_source = FileStreamSource(raw_artists(spark))
    initial_rows = [raw(artist_name=str(i)) for i in range(50)]
    track_stream = track_source.deliver(raw_tracks(spark, *initial_rows))
    late_rows = [raw(artist_name="1", genre="Jazz"), raw(artist_name="2", genre="Soul")]
    for rows in (initial_rows, late_rows):
        files_before = list_data_files(f"{folder}/joined")
        artist_stream = artist_source.deliver(raw_artists(spark, *rows))
        raw_jobs.join_tracks_to_artists(track_stream, artist_stream, folder)
    appended_df = spark.read.parquet(
        *map(str, list_data_files(f"{folder}/joined") - files_before)
    )
    assert_same_rows(appended_df.select("artist_name", "genre"), [("1", "Jazz")])


def test_quality_monitor_classifies_rows_by_first_failed_check(spark, folder):
    rows = [
        raw(),
        raw(track_id=None, chart_market="fr"),
        raw(track_id="3", chart_market="US"),
    ]
    run_stream_batches(raw_jobs.monitor_quality, folder, raw_tracks(spark, *rows))
    assert_same_rows(
        spark.read.parquet(f"{folder}/passed").select("track_id"), [("1",)]
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/failed").select("track_id", "verdict"),
        [(None, "null_track_id"), ("3", "bad_chart_market")],
    )
