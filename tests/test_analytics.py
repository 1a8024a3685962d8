"""Tests for chart analytics, using inputs small enough to verify by hand."""

from chartmill.analytics.artists import popularity
from chartmill.analytics.prices import compute_price_cut_effect
from tests.builders import entries, fetch, week
from tests.support import assert_same_rows


def test_low_ranked_artist_in_long_chart_earns_points(spark):
    chart = fetch(1, map(str, range(2000)))
    chart[59] |= {"artist_name": "Bo", "genre": "Jazz"}
    chart[1999] |= {"artist_name": "Cy"}
    result_df = popularity(entries(spark, chart)).select(
        "artist_name", "points", "genre_tags"
    )
    assert_same_rows(
        result_df, [("Ana", 1000, "Pop"), ("Bo", 17, "Jazz"), ("Cy", 1, "Pop")]
    )


def test_price_cut_effect_uses_control_tracks_with_same_starting_rank(spark):
    baseline = [fetch(1, "abc"), fetch(2, "de", chart_id=2), fetch(3, "fg", chart_id=3)]
    discounted = fetch(4, "bc", week_number=1, price=0.49)
    controls = [
        fetch(5, "de", chart_id=2, week_number=1),
        fetch(6, "fhg", chart_id=3, week_number=1),
    ]
    effect_df = compute_price_cut_effect(
        entries(spark, *baseline, discounted, *controls)
    )
    assert_same_rows(effect_df, [(week(1), "us", 2, 1, 2.0, 1.0, 2.5)])
