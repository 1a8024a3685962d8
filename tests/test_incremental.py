"""Tests for out-of-order, replayed and interrupted merges, and preservation of unaffected data."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from chartmill.incremental.archive import (
    EntryArchive,
    backfill_weekly_fact,
    weekly_fact,
)
from chartmill.incremental.artists import ArtistTable
from chartmill.incremental.charts import refresh_chart_history
from chartmill.incremental.history import GenreHistory
from chartmill.incremental.loads import iter_loads
from chartmill.incremental.tracks import CurrentTracks
from chartmill.operators.contested import reduce_conflicting_keys
from chartmill.operators.sizes import (
    SORTED_SPLIT_SETTING,
    SPLIT_SETTING,
    sortable_splits,
)
from chartmill.sources import files
from chartmill.sources.landing import land_documents, read_landed
from chartmill.sources.merged import MergedTable, make_sum_reducer
from tests.builders import (
    make_feed_row,
    documents,
    entries,
    make_feed_entry,
    fetch,
    make_df,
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
    get_final_plan,
    metrics_of_writes,
    settings,
)

MICROSECOND = timedelta(microseconds=1)
SUMS_SCHEMA = {"key": "int", "value": "bigint"}


def make_sums_table(spark, folder, **options):
    return MergedTable(spark, folder, SUMS_SCHEMA, make_sum_reducer("key"), **options)


@contextmanager
def stopped_at(marker):
    """Inject and expect a merge failure after data is written but before `marker` is created."""
    original_make_marker = files.make_marker

    def fail_on_marker(spark, path):
        if marker in path.rpartition("/")[2]:
            raise RuntimeError("made-up crash")
        original_make_marker(spark, path)

    with patch.object(files, "make_marker", fail_on_marker), pytest.raises(
        RuntimeError, match="made-up"
    ):
        yield


def test_failed_merge_leaves_table_unchanged(spark, folder):
    table = make_sums_table(spark, folder)
    table.merge(make_df(spark, SUMS_SCHEMA, [(1, 10), (2, 20), (None, 30)]))
    failing_df = make_df(spark, SUMS_SCHEMA, [(1, 11), (2, 99)])
    with pytest.raises(PySparkException):
        table.merge(failing_df.filter(F.assert_true(F.col("value") < 99).isNull()))
    table.merge(make_df(spark, SUMS_SCHEMA, [(None, 31)]))
    assert_same_rows(table.read(), [(1, 10), (2, 20), (None, 61)])


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_merge_retry_is_idempotent_after_commit_or_compaction_failure(
    spark, folder, partition_by
):
    table = make_sums_table(spark, folder, partition_by=partition_by, max_steps=2)
    for batch_id in range(5):
        batch_df = make_df(spark, SUMS_SCHEMA, [(0, 1), (batch_id + 1, 1)])
        snapshot = table.read().collect()
        with stopped_at("_step_" if batch_id % 2 else "_version_"):
            table.merge(batch_df, batch_id)
        assert_same_rows(table.read(), snapshot)
        table.merge(batch_df, batch_id)
        table.merge(batch_df, batch_id)
    assert_same_rows(table.read(), [(0, 5), *((key, 1) for key in range(1, 6))])


def test_merge_writes_only_updated_keys(spark, folder):
    make_sums_table(spark, folder).merge(
        make_df(spark, SUMS_SCHEMA, [(key, 1) for key in range(2000)])
    )
    original_files = list_data_files(folder)
    make_sums_table(spark, folder).merge(
        make_df(spark, SUMS_SCHEMA, [(key, 1) for key in range(20)])
    )
    assert original_files < list_data_files(folder)
    assert (
        spark.read.parquet(*map(str, list_data_files(folder) - original_files)).count()
        == 20
    )


def test_unmodified_partitions_are_read_without_shuffle(spark, folder):
    table = make_sums_table(spark, folder, partition_by="key")
    for keys in ([], [1, 2], [2, 3]):
        table.merge(make_df(spark, SUMS_SCHEMA, [(key, 1) for key in keys]))
    assert "Exchange" not in get_final_plan(table.read(["1", "3"]))
    assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 1)])


def test_iter_loads_yields_complete_loads_in_chronological_order(spark):
    times = [
        datetime(1960, 1, 1),
        datetime(1971, 1, 1),
        load_time(0),
        load_time(0) + MICROSECOND,
    ]
    backlog_df = raw_tracks(
        spark, *(raw(loaded_at=time) for time in reversed(times * 2))
    )
    loads = [
        [row.loaded_at for row in load_df.collect()]
        for load_df in iter_loads(backlog_df)
    ]
    assert loads == [[time, time] for time in times]


def test_empty_latest_fetch_supersedes_older_fetches_and_preserves_other_weeks(
    spark, folder
):
    archive = EntryArchive(spark, folder)
    archive.merge_entries(entries(spark, fetch(1, "ab"), fetch(2, "c", week_number=1)))
    original_files = list_data_files(folder)

    archive.merge_documents(documents(spark, make_feed_row(4, [], minute=9)))
    archive.merge_documents(
        documents(spark, make_feed_row(3, [make_feed_entry("late")], minute=5))
    )
    archive.merge_entries(entries(spark, fetch(1, "ab")))
    assert_same_rows(archive.read().select("track_id"), [("c",)])
    assert original_files and original_files < list_data_files(folder)


def test_document_replaces_all_archived_entries_from_same_fetch(spark, folder):
    archive = EntryArchive(spark, folder)
    archive.merge_entries(entries(spark, fetch(1, "abc")))
    for landed_at in (load_time(1), load_time(0)):
        landed_row = {
            **make_feed_row(1, [make_feed_entry("new")]),
            "landed_at": landed_at,
        }
        archive.merge_documents(documents(spark, landed_row))
    stored_df = archive.read().select("entry_pos", "track_id", "loaded_at")
    assert_same_rows(stored_df, [(0, "new", load_time(0))])


def test_archive_shuffles_only_refetched_and_duplicated_chart_weeks(spark, folder):
    tracks = [str(number) for number in range(70)]
    fetches = [fetch(number, tracks, chart_id=number) for number in range(40)]
    archive = EntryArchive(spark, folder)
    with metrics_of_writes(*SHUFFLED_ROWS_METRIC) as shuffled_rows:
        archive.merge_entries(
            entries(spark, *fetches, fetches[0][66:], fetch(99, "x", chart_id=1))
        )
    unchanged_rows = [
        (feed, *entry) for feed in range(40) if feed != 1 for entry in enumerate(tracks)
    ]
    stored_df = archive.read().select("feed_id", "entry_pos", "track_id")
    assert_same_rows(stored_df, [*unchanged_rows, (99, 0, "x")])
    assert sum(shuffled_rows) < len(unchanged_rows) / 4


@pytest.mark.parametrize("max_keys", [1, 2])
def test_conflicting_keys_reduce_identically_with_and_without_broadcast(
    spark, max_keys
):
    df = make_df(spark, SUMS_SCHEMA, [(1, 1), (1, 2), (2, 5), (None, 3), (None, 4)])
    conflicting_keys_df = df.groupBy("key").count().filter("count > 1").select("key")
    reduced_df = reduce_conflicting_keys(
        df, conflicting_keys_df, make_sum_reducer("key"), max_keys
    )
    assert_same_rows(reduced_df, [(1, 3), (2, 5), (None, 7)])
    assert ("Broadcast" in get_final_plan(reduced_df)) == (max_keys == 2)


@pytest.mark.parametrize("chosen", [{}, {SPLIT_SETTING: "64m"}])
def test_sortable_splits_reduces_split_size_and_restores_it_on_exit(
    spark, folder, chosen
):
    spark.range(10_000, numPartitions=1).write.parquet(f"{folder}/rows")
    with settings(spark, {**chosen, SORTED_SPLIT_SETTING: 4096}):
        with sortable_splits(spark):
            assert spark.read.parquet(f"{folder}/rows").rdd.getNumPartitions() > 1
        assert spark.conf.get(SPLIT_SETTING, None) == chosen.get(SPLIT_SETTING)


def test_chart_history_shuffles_entries_once(spark, folder):
    tracks = [str(number) for number in range(60)]
    archived_df = entries(
        spark, *(fetch(number, tracks, chart_id=number) for number in range(40))
    )
    files.make_folder(spark, f"{folder}/landing")
    with metrics_of_writes(*SHUFFLED_ROWS_METRIC) as shuffled_rows:
        marts = refresh_chart_history(
            archived_df, f"{folder}/landing", f"{folder}/marts"
        )
    expected = [(track, rank, 40) for rank, track in enumerate(tracks, 1)]
    assert_same_rows(marts.fact.select("track_id", "best_rank", "charts"), expected)
    assert marts.passed and sum(shuffled_rows) < 1.5 * archived_df.count()


def test_compressed_and_uncompressed_documents_read_identically(spark, folder):
    documents_df = documents(
        spark,
        make_feed_row(1, [make_feed_entry("a")]),
        make_feed_row(2, "", market="gb"),
    )
    land_documents(documents_df, f"{folder}/plain")
    land_documents(documents_df, f"{folder}/packed", compress=True)
    assert {path.suffix for path in list_data_files(f"{folder}/packed")} == {".gz"}
    assert_same_rows(
        read_landed(spark, f"{folder}/packed"), read_landed(spark, f"{folder}/plain")
    )


def test_weekly_fact_backfill_adds_no_extra_shuffle(spark, folder):
    archived_df = entries(
        spark, *(fetch(n, map(str, range(50)), week_number=n) for n in range(4))
    )
    with metrics_of_writes(*SHUFFLED_ROWS_METRIC) as build_shuffled_rows:
        weekly_fact(archived_df).write.parquet(f"{folder}/built")
    with metrics_of_writes(*SHUFFLED_ROWS_METRIC) as backfill_shuffled_rows:
        stored_df = backfill_weekly_fact(archived_df, f"{folder}/stored")
    assert_same_rows(stored_df, spark.read.parquet(f"{folder}/built"))
    assert sum(backfill_shuffled_rows) == sum(build_shuffled_rows)


def test_backfill_overwrites_only_requested_weeks_even_when_empty(spark, folder):
    weekly_fetches = [fetch(number, "a", week_number=number) for number in range(3)]
    backfill_weekly_fact(entries(spark, *weekly_fetches), folder)
    original_files = list_data_files(f"{folder}/snapshot_date={week(0)}")

    corrected_df = entries(spark, fetch(5, "x"), fetch(6, "b", week_number=1))
    stored_df = backfill_weekly_fact(corrected_df, folder, week(1), week(2))
    assert_same_rows(
        stored_df.select("snapshot_date", "track_id"), [(week(0), "a"), (week(1), "b")]
    )
    assert list_data_files(f"{folder}/snapshot_date={week(0)}") == original_files


def test_late_arriving_row_does_not_overwrite_newer_track(spark, folder):
    table = CurrentTracks(spark, folder)
    table.merge(raw_tracks(spark, raw(1, track_name="New")))
    table.merge(
        raw_tracks(
            spark, raw(2, track_name="Old", extracted_at=load_time(0).isoformat())
        )
    )
    result_df = table.read().select("track_name", "first_loaded_at", "last_loaded_at")
    assert_same_rows(result_df, [("New", load_time(1), load_time(2))])


def test_artist_table_recovers_when_failed_merge_is_retried_after_newer_load(
    spark, folder
):
    table = ArtistTable(spark, folder)
    first_load = raw_tracks(spark, raw(0, price=1.0)), raw_artists(spark, raw(0))
    second_load = raw_tracks(
        spark, raw(1, price=2.0), raw(1, track_id="2")
    ), raw_artists(spark)
    third_load = raw_tracks(spark), raw_artists(spark, raw(2, genre="Jazz"))
    table.merge(*first_load)
    with stopped_at("_step_"):
        table.merge(*second_load)
    table.merge(*third_load)
    table.merge(*second_load)
    table.merge(*first_load)
    columns = ["genre", "total_tracks_charted", "genre_diversity", "avg_track_price"]
    assert_same_rows(table.read().select(*columns), [("Jazz", 2, 1, 1.5)])


def test_artist_table_skips_processed_loads_and_merges_late_arrivals(spark, folder):
    table = ArtistTable(spark, folder)
    for loads in ([2], [1, 3], [2, 3], [0, 1]):
        tracks = (raw(load, track_id=str(load)) for load in loads)
        table.merge(raw_tracks(spark, *tracks), raw_artists(spark))
    assert_same_rows(
        table.read().select("total_tracks_charted", "catalogue_count"), [(4, 4)]
    )


def test_genre_history_inserts_late_arriving_load_in_chronological_order(spark, folder):
    history = GenreHistory(spark, folder)
    for load, genre in ((0, "Pop"), (2, "Pop"), (1, "Jazz")):
        history.merge(raw_artists(spark, raw(load, genre=genre)))
    result_df = history.read().select("version", "genre", "is_current")
    assert_same_rows(
        result_df, [(1, "Pop", False), (2, "Jazz", False), (3, "Pop", True)]
    )


def test_reverted_genre_creates_new_version_and_replay_is_idempotent(spark, folder):
    history = GenreHistory(spark, folder)
    loads = [
        raw(number, genre=genre)
        for number, genre in enumerate(["Pop", None, None, "Pop"])
    ]
    for rows in (loads[:3], loads[3:], loads[2:3], loads[:1]):
        history.merge(raw_artists(spark, *rows))
    assert_same_rows(
        history.read().drop("artist_name", "chart_market"),
        [
            (1, "Pop", load_time(0), load_time(1), False),
            (2, None, load_time(1), load_time(3), False),
            (3, "Pop", load_time(3), None, True),
        ],
    )
