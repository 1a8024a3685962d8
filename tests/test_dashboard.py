"""Tests for dashboard filters, search, panel edge cases and data loading."""

from pathlib import Path

import pytest

from chartmill.dashboard import filters, panels, precompute
from chartmill.dashboard.filters import Selection
from chartmill.dashboard.serving import Dashboard, HeldRows
from chartmill.plans import relations
from chartmill.schemas import (
    ARTIST_SUMMARY_SCHEMA,
    DASHBOARD_SELECTIONS_SCHEMA,
    TRACK_FACT_SCHEMA,
)
from chartmill.sources.warehouse import Warehouse
from tests.builders import make_df
from tests.support import assert_same_rows, get_final_plan


def fact(spark, **columns):
    return make_df(
        spark,
        TRACK_FACT_SCHEMA,
        [dict(zip(columns, row)) for row in zip(*columns.values())],
    )


def collect_track_names(df):
    return sorted(row.track_name for row in df.collect())


def test_filters_combine_and_unset_filters_keep_nulls(spark):
    df = fact(
        spark,
        track_name="abc",
        chart_market=["us", "us", None],
        track_genre=["Pop", None, "Pop"],
    )
    assert collect_track_names(Selection().tracks(df)) == ["a", "b", "c"]
    assert collect_track_names(Selection(market=None, genre="Pop").tracks(df)) == [
        "a",
        "c",
    ]
    assert collect_track_names(Selection(market="us", genre="Pop").tracks(df)) == ["a"]
    assert collect_track_names(Selection(market="US").tracks(df)) == []


def test_filters_and_track_list_ignore_missing_columns(spark):
    df = make_df(spark, {"track_name": "string", "price": "double"}, [("a", 1.0)])
    result_df = filters.select_track_list_columns(
        filters.search(Selection("us", "Pop", "recent").tracks(df), "A")
    )
    assert result_df.columns == ["track_name"] and collect_track_names(result_df) == [
        "a"
    ]


@pytest.mark.parametrize(
    ("pattern", "regex", "found"),
    [
        ("écho", True, ["ÉCHO"]),
        ("", True, ["Echo", "a\\E.", "b (Live)", "ÉCHO"]),
        ("(", False, ["b (Live)"]),
        ("\\E.", False, ["a\\E."]),
    ],
)
def test_search(spark, pattern, regex, found):
    df = fact(spark, track_name=["ÉCHO", "Echo", "b (Live)", "a\\E."])
    assert collect_track_names(filters.search(df, pattern, regex)) == found


def test_search_fails_fast_on_invalid_regex(spark):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        filters.search(fact(spark), "(")


@pytest.mark.parametrize(
    ("ages", "mean"), [([2, 3], 2), ([3, 4], 4), ([-2, -3], -2), ([None], None)]
)
def test_mean_age_rounds_half_to_even(spark, ages, mean):
    assert (
        panels.compute_kpis(fact(spark, days_since_release=ages)).first().avg_days
        == mean
    )


def test_kpis_handle_empty_input(spark):
    assert_same_rows(panels.compute_kpis(fact(spark)), [(0, 0, 0, 0, None, 0)])


def test_kpis_handle_missing_columns(spark):
    df = fact(spark, track_genre="aab").select("track_genre")
    assert_same_rows(panels.compute_kpis(df), [(3, 3, None, 2, None, None)])


def test_genre_shares_are_relative_to_top_ten_total(spark):
    df = fact(spark, track_genre="kjihgfedcba", track_name="x" * 11)
    expected = [(genre, 1, 0.1, rank) for rank, genre in enumerate("abcdefghij", 1)]
    assert_same_rows(panels.get_top_genres(df), expected)


@pytest.mark.parametrize(
    ("ages", "bins"),
    [
        ([0, 4, 5, 100], [(1, 0.0, 5.0, 2), (2, 5.0, 10.0, 1), (20, 95.0, 100.0, 1)]),
        ([7, 7, None], [(1, 7.0, 7.0, 2)]),
        ([None], []),
    ],
)
def test_histogram_edges(spark, ages, bins):
    assert_same_rows(panels.age_histogram(fact(spark, days_since_release=ages)), bins)


def test_dashboard_caches_file_data_until_reload(spark, folder):
    tracks_path = Path(folder, "tracks.csv")
    tracks_path.write_text("name,market\nOld,us\nOther,gb\n")
    Path(folder, "artists.csv").write_text("artist_name,chart_market\nAna,us\nBo,gb\n")
    us_selection = Selection(market="us", genre="Not in the file")
    with Dashboard.from_files(spark, folder) as dashboard:
        assert collect_track_names(dashboard.tracks(us_selection)) == ["Old"]
        assert [
            row.artist_name for row in dashboard.artists(us_selection).collect()
        ] == ["Ana"]
        tracks_path.write_text("chart_market,track_name\nus,New\n")
        assert collect_track_names(dashboard.tracks(us_selection)) == ["Old"]
        dashboard.reload()
        assert collect_track_names(dashboard.tracks(us_selection)) == ["New"]
        assert_same_rows(dashboard.choices(), [("chart_market", "us", 1)])
        assert dashboard.tracks().columns == ["track_name", "chart_market"]


def test_dashboard_reads_marts_from_warehouse(spark, warehouse):
    warehouse.replace_table(
        relations.TRACK_FACT, fact(spark, track_name=["Alpha", "Beta"])
    )
    warehouse.replace_table(
        relations.DIM_ARTISTS, make_df(spark, ARTIST_SUMMARY_SCHEMA, [])
    )
    with Dashboard.from_warehouse(warehouse) as dashboard:
        assert collect_track_names(dashboard.tracks(pattern="^b")) == ["Beta"]


def test_table_is_cached_by_name_and_uncached_on_exit(spark, warehouse):
    warehouse.replace_table(relations.TRACK_FACT, fact(spark, track_name=["Alpha"]))
    table_name = warehouse.published_name(relations.TRACK_FACT)
    with HeldRows.of_table(warehouse, relations.TRACK_FACT):
        assert spark.catalog.isCached(table_name)
    assert not spark.catalog.isCached(table_name)


def test_reload_reads_table_published_by_another_session(spark, warehouse):
    warehouse.replace_table(relations.TRACK_FACT, fact(spark, track_name=["Old"]))
    # A different prefix simulates a session with its own catalog: same files, different names.
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}other_")
    with HeldRows.of_table(warehouse, relations.TRACK_FACT) as cached:
        for expected_title, published_titles in [
            ("Old", ["New"]),
            ("New", ["Unseen", "Newest"]),
        ]:
            assert collect_track_names(cached.rows) == [expected_title]
            for title in published_titles:
                other_warehouse.replace_table(
                    relations.TRACK_FACT, fact(spark, track_name=[title])
                )
            cached.reload()
        assert collect_track_names(cached.rows) == ["Newest"]


def test_searches_run_in_batches_with_patterns_compiled_once(spark, monkeypatch):
    plans = []
    original_search = precompute._found_in_one_pass

    def capture_plan(*args):
        plans.append(get_final_plan(matches_df := original_search(*args)))
        return matches_df

    monkeypatch.setattr(precompute, "_found_in_one_pass", capture_plan)
    selections = [
        {"selection_id": number, "search_text": f"^t{number}$"} for number in range(70)
    ]
    df = fact(spark, track_name=["T3", "t3", "T63", "T69"])
    counts_df = precompute.count_selection_results(
        df, make_df(spark, DASHBOARD_SELECTIONS_SCHEMA, selections)
    )
    assert_same_rows(
        counts_df, [(n, 4, {3: 2, 63: 1, 69: 1}.get(n, 0)) for n in range(70)]
    )
    assert len(plans) == 2 and all(
        "(?iu)^t" in plan and "concat(" not in plan for plan in plans
    )


def test_missing_files_raise_descriptive_error(spark, folder):
    with pytest.raises(FileNotFoundError, match="Could not load the dashboard data"):
        Dashboard.from_files(spark, folder)
