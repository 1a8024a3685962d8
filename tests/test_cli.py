"""End-to-end tests that run CLI commands in the order a scheduler would."""

from functools import partial

import pytest

from chartmill import commands
from chartmill.cli import main
from chartmill.commands import (
    EXIT_CHECKS_FAILED,
    ERROR,
    EXIT_LOAD_REJECTED,
    EXIT_SUCCESS,
)
from chartmill.incremental.artists import ArtistTable
from chartmill.incremental.history import GenreHistory
from chartmill.incremental.tracks import CurrentTracks
from chartmill.plans import relations
from chartmill.schemas import CHART_SOURCES_SCHEMA
from chartmill.sources.fetch import fetch_charts
from chartmill.sources.landing import land_documents, read_landed
from chartmill.sources.scratch import get_shared_folder
from chartmill.sources.tables import table_path
from tests.builders import (
    make_feed_row,
    documents,
    entries,
    make_feed_entry,
    fetch,
    make_df,
    raw,
    raw_artists,
    raw_tracks,
    week,
)
from tests.support import assert_same_rows, list_data_files


@pytest.fixture
def landing(folder):
    return f"{folder}/landing"


@pytest.fixture
def tables(warehouse):
    return ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]


def test_jobs_run_individually_and_return_expected_exit_codes(
    spark, folder, landing, tables, capsys
):
    chart = [make_feed_entry("1", "Alpha"), make_feed_entry("2", "Beta")]
    documents(spark, make_feed_row(1, chart)).write.parquet(f"{folder}/feeds")
    assert (
        main(["land", "--documents", f"{folder}/feeds", "--landing", landing])
        == EXIT_SUCCESS
    )

    assert main(["models", *tables]) == ERROR
    assert "raw_tracks has not been built" in capsys.readouterr().err
    assert main(["load", "--landing", landing, *tables]) == EXIT_SUCCESS
    assert "loaded: 2 raw tracks, 1 raw artists" in capsys.readouterr().out
    assert main(["models", *tables]) == EXIT_SUCCESS
    assert main(["checks", *tables]) == EXIT_CHECKS_FAILED
    assert main(["checks", *tables, "--skip-starters"]) == EXIT_SUCCESS
    assert main(["export", *tables, "--to", folder]) == EXIT_SUCCESS

    capsys.readouterr()
    assert (
        main(["dashboard", "--files", folder, "--search", "^bet", "--rows", "1"])
        == EXIT_SUCCESS
    )
    output = capsys.readouterr().out
    assert output.index(" All|") < output.index(" us|") < output.index("row_count")
    assert output.index("row_count") < output.index("top_artists")
    assert "Beta" in output and "Alpha" not in output and "only showing" not in output

    land_documents(documents(spark, make_feed_row(2, "", week_number=1)), landing)
    assert main(["refresh", "--landing", landing, *tables]) == EXIT_LOAD_REJECTED


def test_history_persists_across_weekly_raw_table_overwrites(
    spark, folder, landing, tables
):
    for number, genre in enumerate(["Pop", "Jazz"]):
        chart = [make_feed_entry(str(number), genre=genre)]
        land_documents(
            documents(spark, make_feed_row(number, chart, week_number=number)), landing
        )
        assert main(["load", "--landing", landing, *tables]) == EXIT_SUCCESS
        assert main(["history", *tables, "--to", folder]) == EXIT_SUCCESS

    assert CurrentTracks(spark, f"{folder}/tracks").read().count() == 2
    artists_df = ArtistTable(spark, f"{folder}/artists").read()
    assert_same_rows(artists_df.select("genre", "total_tracks_charted"), [("Jazz", 2)])
    genres_df = GenreHistory(spark, f"{folder}/genres").read()
    assert_same_rows(
        genres_df.select("genre", "is_current"), [("Pop", False), ("Jazz", True)]
    )


def test_backfills_weekly_fact_from_archive(spark, folder, landing):
    charts = [
        make_feed_row(number, [make_feed_entry(str(number))], week_number=number)
        for number in (0, 1)
    ]
    land_documents(
        documents(spark, *charts, make_feed_row(2, [], chart_id=2, week_number=1)),
        landing,
    )
    assert (
        main(["archive", "--landing", landing, "--to", f"{folder}/archive"])
        == EXIT_SUCCESS
    )
    path_args = ["--entries", f"{folder}/archive", "--to", f"{folder}/fact"]
    assert main(["backfill", *path_args, "--first-week", str(week(1))]) == EXIT_SUCCESS
    assert_same_rows(spark.read.parquet(f"{folder}/fact").select("track_id"), [("1",)])


def test_refetches_only_charts_without_valid_document(
    spark, folder, landing, monkeypatch
):
    sources = [
        (chart, "us", f"https://charts.example/us/{chart}", week(0))
        for chart in range(1, 5)
    ]
    make_df(spark, CHART_SOURCES_SCHEMA, sources).write.parquet(f"{folder}/sources")
    invalid_feeds = [make_feed_row(chart, "<html>", chart_id=chart) for chart in (2, 9)]
    land_documents(documents(spark, make_feed_row(1, []), *invalid_feeds), landing)
    archived_df = entries(spark, fetch(1, "a", chart_id=2), fetch(2, "a", chart_id=4))
    archived_df.write.parquet(f"{folder}/entries")
    responses = {
        f"https://charts.example/us/{chart}": "fetched again" for chart in range(10)
    }
    monkeypatch.setattr(
        commands, "fetch_charts", partial(fetch_charts, get=responses.get)
    )

    path_args = ["--sources", f"{folder}/sources", "--landing", landing]
    path_args += ["--archived", f"{folder}/entries"]
    assert (
        main(["fetch", *path_args, "--week", str(week(0)), "--only-failed"])
        == EXIT_SUCCESS
    )
    refetched_df = read_landed(spark, landing).filter("body = 'fetched again'")
    assert_same_rows(refetched_df.select("chart_id"), [(2,), (3,), (9,)])


def test_per_market_refresh_with_referential_integrity_checks(
    spark, landing, tables, warehouse
):
    feeds = [
        make_feed_row(n, [make_feed_entry("1")], market, n)
        for n, market in enumerate(["us", "gb"])
    ]
    land_documents(documents(spark, *feeds), landing)
    options = ["--per-market", "--references", "--skip-starters"]
    assert main(["refresh", "--landing", landing, *tables, *options]) == EXIT_SUCCESS
    assert warehouse.read(relations.TRACK_FACT).count() == 2

    us_artists_df = warehouse.read(relations.DIM_ARTISTS).filter("chart_market = 'us'")
    warehouse.replace_table(relations.DIM_ARTISTS, us_artists_df)
    assert main(["checks", *tables, *options[1:]]) == EXIT_CHECKS_FAILED
    failed_df = (
        warehouse.read(relations.CHECK_REPORT).filter("NOT passed").drop("column_name")
    )
    assert_same_rows(failed_df, [("fct_track_performance", "relationship", 1, False)])


def test_chart_history_correction_propagates_only_to_later_weeks(
    spark, folder, landing
):
    archived_df = entries(
        spark, *(fetch(number, "ba", week_number=number) for number in range(3))
    )
    archived_df.write.parquet(f"{folder}/old")
    path_args = [
        "--entries",
        f"{folder}/old",
        "--landing",
        landing,
        "--to",
        f"{folder}/marts",
    ]
    land_documents(
        documents(spark, make_feed_row(8, "", week_number=2, minute=1)), landing
    )
    assert main(["chart-history", *path_args]) == EXIT_SUCCESS
    fact_path = f"{folder}/marts/weekly_fact"
    original_files = list_data_files(f"{fact_path}/snapshot_date={week(0)}")

    correction = make_feed_row(9, [make_feed_entry("a")], week_number=1, minute=1)
    land_documents(documents(spark, correction), landing)
    assert main(["chart-history", *path_args]) == EXIT_SUCCESS
    assert original_files and original_files < list_data_files(fact_path)
    latest_df = spark.read.parquet(f"{fact_path}/snapshot_date={week(2)}")
    metrics_df = latest_df.select(
        "track_id", "best_rank", "previous_rank", "peak_rank", "weeks_charted"
    )
    assert_same_rows(metrics_df, [("a", 2, 1, 1, 3), ("b", 1, None, 1, 2)])


@pytest.mark.parametrize("job", ["track-fact", "track-artist-join"])
def test_stream_processes_files_added_since_last_run(spark, folder, job):
    raw_artists(spark, raw(genre="Soul")).write.parquet(
        table_path(folder, "raw_artists")
    )
    for track_id in "ab":
        new_tracks_df = raw_tracks(spark, raw(track_id=track_id))
        new_tracks_df.write.mode("append").parquet(table_path(folder, "raw_tracks"))
        path_args = [
            "--source",
            folder,
            "--to",
            f"{folder}/job",
            "--save",
            f"{folder}/{track_id}",
        ]
        assert main(["stream", job, *path_args, "--batch-files", "1"]) == EXIT_SUCCESS
    stored_df = spark.read.parquet(f"{folder}/b")
    assert_same_rows(
        stored_df.select("track_id", "artist_genre"), [("a", "Soul"), ("b", "Soul")]
    )


def test_lists_and_saves_query_without_leaking_scratch_files(
    spark, sample_dir, folder, capsys
):
    assert main(["list"]) == EXIT_SUCCESS
    assert "The 15 artists with the most charting rows." in capsys.readouterr().out
    scratch_files = list_data_files(f"{get_shared_folder(spark)}/chartmill")
    output_dir = f"{folder}/choices"
    assert (
        main(["query", "facet_values", "--data", sample_dir, "--save", output_dir])
        == EXIT_SUCCESS
    )
    assert (
        spark.read.parquet(output_dir).filter("facet = 'release_category'").count() == 3
    )
    assert list_data_files(f"{get_shared_folder(spark)}/chartmill") == scratch_files
