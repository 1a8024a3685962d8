"""Tests that retrying partially completed tasks (e.g. after executor loss) preserves results."""

import pytest
from pyspark import TaskContext

from chartmill.analytics.artists import find_co_charting_artists
from chartmill.incremental.archive import backfill_weekly_fact
from chartmill.incremental.tracks import CurrentTracks
from chartmill.plans import marts, staging
from chartmill.plans.ingest import store_entries
from chartmill.sources.tables import read_table
from tests.support import LARGE_SCALE_CONF, settings
from tests.verdicts import assert_matches_reference


@pytest.fixture
def flaky(spark, awkward_dir):
    """Yield a table reader whose tasks fail on their first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    def read_flaky_table(table_name):
        df = read_table(spark, awkward_dir, table_name).repartition(2)
        return df.mapInArrow(fail_first_attempt, df.schema)

    with settings(spark, LARGE_SCALE_CONF):
        yield read_flaky_table


def test_salted_join_is_retry_safe(flaky, awkward_dir):
    tracks_df = staging.build_staged_tracks(flaky("raw_tracks"))
    fact_df = marts.track_fact(tracks_df, staging.staged_artists(flaky("raw_artists")))
    assert_matches_reference("fct_track_performance", fact_df, awkward_dir)


def test_writing_entries_is_retry_safe(flaky, awkward_dir, folder):
    assert_matches_reference(
        "feed_entries", store_entries(flaky("chart_feeds"), folder).rows, awkward_dir
    )


def test_repeated_backfill_is_retry_safe(flaky, awkward_dir, folder):
    for _ in range(2):
        fact_df = backfill_weekly_fact(flaky("chart_entries"), folder)
    assert_matches_reference("weekly_fact_backfill", fact_df, awkward_dir)


def test_upsert_is_retry_safe(flaky, awkward_dir, spark, folder):
    table = CurrentTracks(spark, folder)
    for predicate in ("price < 1", "price >= 1 OR price IS NULL"):
        table.merge(flaky("raw_tracks").filter(predicate))
    assert_matches_reference("track_upsert", table.read(), awkward_dir)


def test_job_with_materialized_intermediate_results_is_retry_safe(flaky, awkward_dir):
    assert_matches_reference(
        "co_charting_artists",
        find_co_charting_artists(flaky("chart_entries")),
        awkward_dir,
    )
