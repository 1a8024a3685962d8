"""Tests for the load, models and weekly refresh, using a small feed with hand-computed results."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartmill.dashboard.panels import compute_kpis
from chartmill.plans import ingest, load, marts, models, relations, staging
from chartmill.plans.refresh import get_finished_stages, refresh
from chartmill.quality import checks
from chartmill.schemas import CHART_SOURCES_SCHEMA
from chartmill.sources.feeds import explode_document_entries, parse_documents
from chartmill.sources.fetch import download, fetch_charts
from chartmill.sources.landing import land_documents, read_feed_files, read_landed
from chartmill.sources.warehouse import RelationNotBuiltError, Relation, Warehouse
from tests.builders import (
    ABSENT,
    NOON,
    make_feed_row,
    documents,
    make_feed_entry,
    make_df,
    raw,
    raw_artists,
    raw_tracks,
    week,
)
from tests.support import assert_same_rows, list_data_files, settings

RUN_TIME = datetime(2026, 4, 11)
NEXT_RUN_TIME = datetime(2026, 4, 18)

US_CHART = [
    make_feed_entry("t1", "Alpha", "Ana", "Pop", "1.29", "2026-03-11T00:00:00-07:00"),
    make_feed_entry("t2", " Beta ", "Ana", "Rock", "1.28", "2026-03-10"),
    make_feed_entry("t3", "Gamma (Live)", "Bo", "Jazz", "0", "2025-04-10"),
    make_feed_entry("t4", "Delta", "Bo ", "Soul", ABSENT, "2025-04-09"),
    make_feed_entry("t5", "Écho", "Cy", "Pop", "", ABSENT),
    make_feed_entry("t6", "Zeta", "Cy", "Pop", "0.99", "2026-04-17"),
    make_feed_entry("t7", None, "Di", "Pop", "0.99", "2026-01-01"),
]
GB_CHART = [
    make_feed_entry("t1", "Alpha", "Ana", "Pop", "0.99", "2026-03-11"),
    make_feed_entry("t8", "Alpha", "Ana", "Dance", "0.59", "2026-02-30"),
    make_feed_entry("t3", "Gamma (Live)", "Bo", "Jazz", "0.99", "2025-04-10"),
]
EXPECTED_ARTISTS = [
    ("Ana", "gb", "Pop", 1, 1, 0.59, "2026-02-30", "2026-02-30", 0, 1, RUN_TIME),
    ("Ana", "us", "Pop", 2, 2, 1.285, "2026-03-10", "2026-03-11", 1, 0, RUN_TIME),
    ("Bo", "us", "Jazz", 2, 2, 0.0, "2025-04-09", "2025-04-10", 0, 1, RUN_TIME),
    ("Cy", "us", "Pop", 2, 1, 0.495, "", "2026-04-17", 1, 1, RUN_TIME),
]


@pytest.fixture
def landing(spark, folder):
    charts = documents(
        spark, make_feed_row(1, GB_CHART, "gb", 1), make_feed_row(2, US_CHART, "us", 2)
    )
    land_documents(charts, f"{folder}/landing")
    return f"{folder}/landing"


def test_refresh_publishes_marts_when_starter_check_fails(warehouse, landing):
    assert refresh(warehouse, landing, RUN_TIME) == "failed"

    fact_df = warehouse.read(relations.TRACK_FACT)
    cols = [
        "chart_market",
        "artist_genre",
        "price_tier",
        "days_since_release",
        "release_category",
    ]
    assert_same_rows(
        fact_df.select("track_id", *cols),
        [
            ("t1", "us", "Pop", "premium", 30, "new_release"),
            ("t2", "us", "Pop", "standard", 31, "recent"),
            ("t3", "us", "Jazz", "free", 365, "recent"),
            ("t4", "us", "Jazz", "free", 366, "catalogue"),
            ("t5", "us", "Pop", "free", None, "catalogue"),
            ("t6", "us", "Pop", "standard", -7, "new_release"),
            ("t8", "gb", "Pop", "standard", None, "catalogue"),
        ],
    )
    assert_same_rows(warehouse.read(relations.DIM_ARTISTS), EXPECTED_ARTISTS)
    assert_same_rows(compute_kpis(fact_df), [(7, 6, 3, 5, 157, 2)])
    failed_checks_df = warehouse.read(relations.CHECK_REPORT).filter("NOT passed")
    assert_same_rows(failed_checks_df, [("starter_first", "id", "not_null", 1, False)])
    assert checks.run_checks(warehouse, checks.CHART_CHECKS).passed


def test_resumed_refresh_skips_finished_stages(spark, warehouse, landing):
    assert refresh(warehouse, landing, RUN_TIME, stop_after="load") == "stopped"
    assert not warehouse.has(relations.TRACK_FACT)
    raw_track_files = list_data_files(warehouse.folder(relations.RAW_TRACKS))

    # A different prefix has no catalog entries, which simulates a new session without a metastore.
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.prefix}later_")
    assert refresh(reopened, landing, RUN_TIME, checks=checks.CHART_CHECKS) == "passed"
    assert list_data_files(reopened.folder(relations.RAW_TRACKS)) == raw_track_files
    assert_same_rows(reopened.read(relations.DIM_ARTISTS), EXPECTED_ARTISTS)

    files_before_rerun = list_data_files(reopened.root)
    assert refresh(reopened, landing, RUN_TIME) == "passed"
    assert list_data_files(reopened.root) == files_before_rerun


def test_failed_stage_is_retried_once_and_blocks_downstream_stages(
    warehouse, landing, monkeypatch
):
    attempts = []
    original_track_fact = marts.track_fact

    def fail_first_three_attempts(tracks, artists):
        attempts.append(len(attempts))
        df = original_track_fact(tracks, artists)
        error_expr = F.when(
            F.col("track_id") == "t6", F.raise_error("made-up write failure")
        )
        return (
            df.withColumn("price", F.coalesce(error_expr, "price"))
            if len(attempts) < 4
            else df
        )

    monkeypatch.setattr(marts, "track_fact", fail_first_three_attempts)
    with pytest.raises(PySparkException, match="made-up write failure"):
        refresh(warehouse, landing, RUN_TIME)
    assert len(attempts) == 2
    assert get_finished_stages(warehouse, RUN_TIME) == {"load": "loaded"}
    assert not warehouse.has(relations.TRACK_FACT) and not warehouse.has(
        relations.DIM_ARTISTS
    )

    assert refresh(warehouse, landing, RUN_TIME, stop_after="artists") == "stopped"
    assert_same_rows(warehouse.read(relations.DIM_ARTISTS), EXPECTED_ARTISTS)


def test_replace_tables_leaves_all_tables_unchanged_when_one_write_fails(
    spark, warehouse
):
    one, two = Relation("one"), Relation("two")
    warehouse.replace_tables({one: spark.range(1), two: spark.range(1)})
    failing_df = spark.range(2).filter(F.assert_true(F.col("id") < 1).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace_tables({one: spark.range(2), two: failing_df})
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.prefix}later_")
    assert {
        wh.read(table).count() for wh in (warehouse, reopened) for table in (one, two)
    } == {1}


def test_replace_table_supports_repeated_overwrites_and_schema_changes(
    spark, warehouse
):
    table = Relation("table")
    for df in (
        spark.range(3),
        spark.range(0),
        spark.range(2),
        spark.range(1).toDF("renamed"),
    ):
        warehouse.replace_table(table, df)
        assert warehouse.read(table).columns == df.columns
        assert_same_rows(warehouse.read(table), df)


def test_link_table_does_not_replace_existing_managed_table(spark, warehouse):
    warehouse.replace_table(Relation("ours"), spark.range(1))
    managed_table = Relation("theirs")
    spark.range(3).write.saveAsTable(warehouse.published_name(managed_table))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.link_table(managed_table, warehouse.root, {"other": "string"})
    assert warehouse.read(managed_table).count() == 3


def test_json_feed_files_are_landed_and_loaded(spark, warehouse, folder):
    for market, chart in (("us", US_CHART), ("gb", GB_CHART)):
        feed_path = Path(
            folder, f"feeds/snapshot_date={week(0)}/chart_market={market}/top.json"
        )
        feed_path.parent.mkdir(parents=True)
        feed_path.write_text(json.dumps({"feed": {"entry": chart}}, indent=2))
        os.utime(feed_path, (0, NOON.replace(tzinfo=timezone.utc).timestamp()))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        land_documents(read_feed_files(spark, f"{folder}/feeds"), f"{folder}/landing")
    refresh(warehouse, f"{folder}/landing", RUN_TIME, stop_after="artists")
    assert_same_rows(warehouse.read(relations.DIM_ARTISTS), EXPECTED_ARTISTS)
    assert {
        row.chart_date for row in warehouse.read(relations.TRACK_FACT).collect()
    } == {NOON}


def test_invalid_snapshot_is_refused_until_valid_retry_lands(spark, warehouse, landing):
    first_load = load.load_week(warehouse, landing, RUN_TIME)
    assert (first_load.status, first_load.track_rows, first_load.artist_rows) == (
        "loaded",
        8,
        7,
    )
    raw_files_before = list_data_files(f"{warehouse.root}/raw")

    land_documents(documents(spark, make_feed_row(3, "<html>", week_number=1)), landing)
    assert refresh(warehouse, landing, NEXT_RUN_TIME) == "refused"
    assert list_data_files(f"{warehouse.root}/raw") == raw_files_before

    land_documents(
        documents(spark, make_feed_row(4, [], week_number=1, minute=5)), landing
    )
    assert refresh(warehouse, landing, NEXT_RUN_TIME, stop_after="load") == "stopped"
    log_df = warehouse.read(relations.LOAD_LOG)
    assert_same_rows(
        log_df.select(
            "load_number", "status", "serving_snapshot", "track_rows", "artist_rows"
        ),
        [
            (1, "loaded", week(0), 8, 7),
            (2, "refused", week(0), 8, 7),
            (3, "loaded", week(1), 0, 0),
        ],
    )


@pytest.mark.parametrize("mistake", [{"landing": "nowhere"}, {"week": week(9)}])
def test_missing_landing_path_or_week_fails_without_writing_raw_tables(
    warehouse, landing, mistake
):
    with pytest.raises(FileNotFoundError):
        load.load_week(
            warehouse, **{"landing": landing, "run_time": RUN_TIME, **mistake}
        )
    assert not warehouse.has(relations.RAW_TRACKS)


def test_tracks_can_be_deduplicated_per_market(spark, landing):
    entries_df = explode_document_entries(parse_documents(read_landed(spark, landing)))
    assert (
        load.first_seen_tracks(
            entries_df, RUN_TIME, ["track_id", "chart_market"]
        ).count()
        == 10
    )


def test_invalid_documents_are_quarantined_with_reason_and_body(spark, folder):
    # All bodies are intentionally malformed except the last, where the later duplicate key is used.
    bodies = ['{"feed": ', '{"feed": {}}', [{}], '{"feed": 1, "feed": {"entry": []}}']
    charts = documents(
        spark, *(make_feed_row(feed_id, body) for feed_id, body in enumerate(bodies))
    )
    result = ingest.validate_documents(charts, folder)
    assert_same_rows(
        result.rejected.select("feed_id", "reason", "body"),
        [
            (0, "bad_json", bodies[0]),
            (1, "no_entries", bodies[1]),
            (2, "missing_field", '{"feed": {"entry": [{}]}}'),
        ],
    )
    assert result.rows.filter("status = 'valid'").select(
        "feed_id", "entries"
    ).collect() == [(3, 0)]


def test_fetch_charts_returns_document_per_due_chart_even_if_download_fails(spark):
    sources = [
        (n, "us", f"https://charts.example/us/{n}", week(n // 3)) for n in (1, 2, 3)
    ]
    responses = {
        "https://charts.example/us/1": make_feed_row(0, [make_feed_entry("t1")])["body"]
    }
    fetched_df = fetch_charts(
        make_df(spark, CHART_SOURCES_SCHEMA, sources), week(0), responses.get
    )
    assert_same_rows(
        parse_documents(fetched_df).select("chart_id", "snapshot_date", "status"),
        [(1, week(0), "valid"), (2, week(0), "bad_json")],
    )


def test_download_rejects_local_file_urls():
    assert download(f"file://{__file__}") is None


def test_staging_views_reflect_raw_table_updates(spark, warehouse):
    warehouse.replace_table(
        relations.RAW_TRACKS, raw_tracks(spark, raw(track_name=" Old "))
    )
    models.publish_models(warehouse, [models.STG_TRACKS])
    warehouse.replace_table(
        relations.RAW_TRACKS, raw_tracks(spark, raw(track_name=" New "))
    )
    view_df = spark.table(f"{warehouse.prefix}staging.stg_tracks")
    assert_same_rows(view_df.select("track_name"), [("New",)])


def test_publish_models_fails_when_source_is_missing(warehouse):
    with pytest.raises(RelationNotBuiltError, match="raw_tracks"):
        models.publish_models(warehouse)


@pytest.mark.parametrize(
    ("layer", "namespace"), [(" marts ", "marts"), (None, "default"), (" ", "default")]
)
def test_namespace_is_trimmed_layer_or_default(layer, namespace):
    assert Relation("model", layer).namespace == namespace


@pytest.mark.parametrize("ansi", [True, False])
def test_staging_fails_on_invalid_extraction_timestamp(spark, ansi):
    row = raw(extracted_at="yesterday")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="not a timestamp: yesterday"):
            staging.build_staged_tracks(raw_tracks(spark, row)).collect()
        with pytest.raises(PySparkException, match="not a timestamp: yesterday"):
            staging.staged_artists(raw_artists(spark, row)).collect()


def test_check_report_counts_failures_per_check_type(spark):
    values = ["us", "fr", "fr", "de", None, None, None]
    model_dfs = {
        "model": make_df(spark, {"market": "string"}, [(value,) for value in values])
    }
    quality_checks = [
        *checks.not_null("model", "market"),
        *checks.unique("model", "market"),
        *checks.accepted_values("model", market=["us"]),
    ]
    report_df = checks.check_report(model_dfs, quality_checks).select(
        "check_name", "failures"
    )
    assert_same_rows(
        report_df, [("not_null", 3), ("unique", 1), ("accepted_values", 2)]
    )
