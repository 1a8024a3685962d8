"""Tests that models do not leak held-out data and that injected cases are detected."""

import random
from dataclasses import asdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chartmill.analytics.charts import chart_ranks, get_latest_week
from chartmill.learning import (
    anomalies,
    genres,
    identities,
    outlook,
    recommendations,
    segments,
)
from chartmill.learning.scoring import get_report
from chartmill.plans.marts import fact_rows
from chartmill.sources.tables import read_table
from tests.builders import entries, fetch, raw, raw_artists, raw_tracks, week
from tests.support import (
    LARGE_SCALE_CONF,
    BROADCAST_ROWS_METRIC,
    assert_same_rows,
    metrics_of_writes,
    settings,
)


@pytest.fixture
def archive(spark, sample_dir):
    return read_table(spark, sample_dir, "chart_entries")


def overwrite_recent_values(archive, column, value, days=1):
    latest_date = archive.agg(F.max("snapshot_date")).first()[0]
    is_recent = F.datediff(F.lit(latest_date), "snapshot_date") < days
    return archive.withColumn(column, F.when(is_recent, value).otherwise(F.col(column)))


def collect_by_chart_and_track(result, column):
    return {(row.chart_id, row.track_id): row[column] for row in result.rows.collect()}


def test_exit_probabilities_do_not_leak_latest_week_tracks(archive):
    original = outlook.predict_exits(archive)
    perturbed = outlook.predict_exits(
        overwrite_recent_values(archive, "track_id", F.reverse("track_id"))
    )
    assert collect_by_chart_and_track(perturbed, "exit_probability") == pytest.approx(
        collect_by_chart_and_track(original, "exit_probability")
    )
    assert original.score.value >= 0.75


def test_rank_forecasts_do_not_leak_latest_week_positions(archive):
    original = outlook.forecast_ranks(archive)
    perturbed = outlook.forecast_ranks(
        overwrite_recent_values(archive, "entry_pos", 99 - F.col("entry_pos"))
    )
    forecasts = collect_by_chart_and_track(original, "predicted_rank")
    assert collect_by_chart_and_track(perturbed, "predicted_rank") == pytest.approx(
        forecasts
    )
    assert original.score.value <= 0.97 * original.score.baseline


def test_next_week_predictions_beat_baseline_in_backtest(archive):
    is_latest_week = F.col("snapshot_date") == get_latest_week(archive)
    actual_df = chart_ranks(archive.filter(is_latest_week)).toDF(
        "chart_id", "forecast_week", "track_id", "now"
    )
    backtest_df = outlook.predict_next_week(archive.filter(~is_latest_week)).join(
        actual_df, actual_df.columns[:3], "left"
    )
    rmse, baseline_rmse, exited_mean_prob, retained_mean_prob = backtest_df.agg(
        F.sqrt(F.avg(F.expr("pow(predicted_rank - now, 2)"))),
        F.sqrt(F.avg(F.expr("pow(chart_rank - now, 2)"))),
        F.avg(F.expr("if(now IS NULL, exit_probability, NULL)")),
        F.avg(F.expr("if(now IS NULL, NULL, exit_probability)")),
    ).first()
    assert rmse <= 0.97 * baseline_rmse
    assert exited_mean_prob >= 2 * retained_mean_prob


def test_recommendations_do_not_leak_latest_week_tracks(archive):
    original = recommendations.recommend_tracks(archive)
    perturbed_archive = overwrite_recent_values(
        archive, "track_id", F.reverse("track_id")
    )
    perturbed = recommendations.recommend_tracks(perturbed_archive)
    assert_same_rows(perturbed.rows.drop("entered"), original.rows.drop("entered"))
    assert original.score.value >= 3 * original.score.baseline > 0


def test_recommendation_broadcast_size_is_bounded(spark):
    num_charts, chart_size = 20, 30
    history = [
        fetch(n, map(str, range(n, n + chart_size)), chart_id=n)
        for n in range(num_charts)
    ]
    latest_fetch = fetch(num_charts, "1", week_number=1)
    with metrics_of_writes(*BROADCAST_ROWS_METRIC) as broadcast_row_counts:
        recommended_df = recommendations.recommend_tracks(
            entries(spark, *history, latest_fetch)
        ).rows
    assert recommended_df.count() == num_charts * recommendations.NUM_RECOMMENDATIONS
    assert max(broadcast_row_counts) <= num_charts * chart_size


def test_genre_predictions_do_not_leak_held_out_labels(archive):
    original = genres.predict_genres(archive)
    perturbed = genres.predict_genres(
        overwrite_recent_values(archive, "genre", "Unheard Of", days=28)
    )
    assert_same_rows(
        perturbed.rows.drop("known_genre"), original.rows.drop("known_genre")
    )
    assert original.score.value >= original.score.baseline + 0.15


def test_models_fall_back_to_naive_predictions_without_training_data(spark):
    two_weeks_df = entries(spark, fetch(1, "ab"), fetch(2, "b", week_number=1))
    exits_df = outlook.predict_exits(two_weeks_df).rows
    assert_same_rows(exits_df, [(1, "a", 1, True, 0.5), (1, "b", 2, False, 0.5)])
    assert_same_rows(outlook.forecast_ranks(two_weeks_df).rows, [(1, "b", 2, 1, 2.0)])
    predictions = genres.predict_genres(two_weeks_df).rows.collect()
    assert {row.predicted_genre for row in predictions} == {None}


def test_artists_with_equal_features_share_one_segment(spark):
    fact_df = fact_rows(raw_tracks(spark, *(raw(artist_name=name) for name in "abc")))
    result = segments.segment_artists(fact_df)
    assert len({row.segment for row in result.artists.collect()}) == 1
    assert_same_rows(result.centres.select("artists", "catalogue_share"), [(3, 1.0)])


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(0)
    ranking = [str(i) for i in range(50)]
    weekly_rankings = []
    for _ in range(20):
        position = rng.randrange(49)
        ranking[position : position + 2] = reversed(ranking[position : position + 2])
        weekly_rankings.append(list(ranking))
    rank_jump_track = weekly_rankings[8][45]
    for later_ranking in weekly_rankings[9:]:
        later_ranking.insert(0, later_ranking.pop(later_ranking.index(rank_jump_track)))
    weekly_rankings[19] = [f"other{i}" for i in range(50)]
    # Add a second, deliberately corrupted fetch for each of these weeks.
    corrupt_fetches = [
        fetch(101, weekly_rankings[2][:10], week_number=2),
        fetch(102, weekly_rankings[3], week_number=3, artist_name=None),
        fetch(103, weekly_rankings[4], week_number=4, price=99.0),
        fetch(104, weekly_rankings[5][:25] * 2, week_number=5),
    ]
    regular_fetches = [
        fetch(i, tracks, week_number=i) for i, tracks in enumerate(weekly_rankings)
    ]
    small_chart_fetches = [
        fetch(200 + n, "abcde", chart_id=2, week_number=n) for n in range(20)
    ]
    anomalies_df = anomalies.find_anomalies(
        entries(spark, *regular_fetches, *corrupt_fetches, *small_chart_fetches)
    )
    assert_same_rows(
        anomalies_df.select("snapshot_date", "metric", "feed_id", "track_id"),
        [
            (week(2), "entries", 101, None),
            (week(3), "incomplete_share", 102, None),
            (week(4), "mean_price", 103, None),
            (week(5), "repeated_share", 104, None),
            (week(9), "rank_jump", None, rank_jump_track),
            (week(19), "turnover", None, None),
        ],
    )


def test_flags_anomalies_in_new_chart_but_not_differences_between_charts(spark):
    tracks = [str(i) for i in range(50)]
    regular_fetches = [fetch(i, tracks, week_number=i) for i in range(4)]
    # This fetch is deliberately corrupted.
    corrupt_fetch = fetch(4, tracks[:2], week_number=4, artist_name=None, price=99.0)
    small_chart_fetches = [
        fetch(10 + i, "abcde", chart_id=2, week_number=i) for i in range(2)
    ]
    anomalies_df = anomalies.find_anomalies(
        entries(spark, *regular_fetches, corrupt_fetch, *small_chart_fetches)
    )
    expected = [(4, "entries"), (4, "incomplete_share"), (4, "mean_price")]
    assert_same_rows(anomalies_df.select("feed_id", "metric"), expected)


def test_six_month_old_entries_contribute_to_recommendation_scores(spark):
    old_fetches = [fetch(1, "z", chart_id=2, week_number=1), fetch(2, "y", chart_id=2)]
    recent_fetches = [fetch(3, "a", week_number=25), fetch(4, "a", week_number=26)]
    recommended_df = recommendations.recommend_tracks(
        entries(spark, *old_fetches, *recent_fetches)
    ).rows
    first, second = sorted(recommended_df.filter("chart_id = 1").collect())
    assert (first.track_id, second.track_id) == (
        "z",
        "y",
    ) and first.score > second.score > 0


def test_model_score_survives_parquet_round_trip(spark, folder):
    two_weeks_df = entries(spark, fetch(1, "ab"), fetch(2, "b", week_number=1))
    result = outlook.forecast_ranks(two_weeks_df)
    result.rows.write.parquet(f"{folder}/saved")
    assert get_report(spark.read.parquet(f"{folder}/saved")) == asdict(result.score)


def resolve_artist_keys(spark, tracks):
    tracks_df = raw_tracks(
        spark, *(raw(artist_name=name, track_name=title) for name, title in tracks)
    )
    resolved_df = identities.resolve_artists(tracks_df, raw_artists(spark))
    return dict(resolved_df.select("performer", "artist_key").collect())


def test_entity_resolution_does_not_merge_distinct_artists_or_split_band_names(spark):
    # All of these artists are fictional.
    tracks = [
        (name, "Intro")
        for name in ("Cara", "Mara", "Mark", "Belinda Oak", "Melinda Oak")
    ]
    tracks += [("Unit 4", "One"), ("Unit 5", "One"), ("王", "Two"), ("李", "Two")]
    tracks += [("Salt, Smoke & Rain", "Three")]
    keys = resolve_artist_keys(
        spark, [*tracks, ("Salt, Smoke & Rain feat. Kit", "Four")]
    )
    assert keys.keys() == {"Kit", *(name for name, _ in tracks)}
    assert len(set(keys.values())) == len(keys)


@pytest.mark.parametrize("chosen", [{}, LARGE_SCALE_CONF], ids=["plain", "salted"])
def test_spelling_variants_match_when_a_non_matching_candidate_sorts_first(
    spark, chosen
):
    # All of these artists are fictional. Amrlo is too dissimilar to the other two names with the
    # same title. The Oak names need two shared titles to match, and Belinda has only one.
    artists_by_title = {
        "One": ["Amrlo", "Marlo", "Merlo"],
        "Two": ["Belinda Oak", "Melinda Oak", "Selinda Oak", "Kit"],
        "Three": ["Melinda Oak", "Selinda Oak", "Kit", "Cara"],
        "Four": ["Tobias Lander", "Tobias Lnader"],
    }
    with settings(spark, chosen):
        keys = resolve_artist_keys(
            spark,
            [
                (name, title)
                for title in artists_by_title
                for name in artists_by_title[title]
            ],
        )
    pairs = combinations(sorted(keys), 2)
    assert {(left, right) for left, right in pairs if keys[left] == keys[right]} == {
        ("Marlo", "Merlo"),
        ("Melinda Oak", "Selinda Oak"),
        ("Tobias Lander", "Tobias Lnader"),
    }


def test_entity_resolution_precision_and_recall_on_synthetic_artists(spark):
    rng, tracks, ground_truth = random.Random(0), [], {}

    def add_typo(name):
        position = rng.randrange(len(name))
        return (
            name[:position]
            + rng.choice(["", "z", "z" + name[position]])
            + name[position + 1 :]
        )

    for artist_id in range(150):
        name = "".join(
            rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(5)
        )
        variant = add_typo(name)
        hard_negative = name + "s"
        ground_truth |= {
            name: artist_id,
            variant: artist_id,
            hard_negative: -1 - artist_id,
        }
        tracks += [
            (name, f"hit {artist_id}"),
            (variant, f"HIT {artist_id}"),
            (hard_negative, f"own {artist_id}"),
        ]
        tracks += [(name, "Intro"), (hard_negative, "Intro")]
    keys = resolve_artist_keys(spark, tracks)
    predicted, expected = (
        {
            (left, right)
            for left, right in combinations(ground_truth, 2)
            if labels[left] == labels[right]
        }
        for labels in (keys, ground_truth)
    )
    assert len(predicted & expected) >= 0.99 * len(predicted) and len(
        predicted & expected
    ) >= 0.95 * len(expected)


def test_resolves_name_variants_to_canonical_artists(spark):
    # All of these artists are fictional.
    tracks = [("Zoé Møller", "One")] * 3 + [("Aleksandr Rybin", "Two")] * 3
    tracks += [
        ("ZOE  MOLLER ", "Three"),
        ("Александр Рыбин", "Four"),
        ("Alexander Ribin", " TWO"),
        ("Zoe Moller FEAT. Kit", "Five"),
        ("Aleksandr Rybin & Mara", "Six"),
        ("Cara", "Seven"),
        ("Salt, Smoke & Rain", "Eight"),
        ("!!!", "Nine"),
        ("???", "Ten"),
        (None, "Eleven"),
    ]
    resolved_df = identities.resolve_artists(
        raw_tracks(
            spark, *(raw(artist_name=name, track_name=title) for name, title in tracks)
        ),
        raw_artists(
            spark,
            raw(artist_name="zoe_moller", chart_market="gb"),
            raw(artist_name=" "),
        ),
    )
    assert_same_rows(
        resolved_df.select("artist_name", "canonical_name", "matched_by", "is_joint"),
        [
            ("Zoé Møller", "Zoé Møller", "same", False),
            ("ZOE  MOLLER ", "Zoé Møller", "spelling", False),
            ("zoe_moller", "Zoé Møller", "spelling", False),
            ("Zoe Moller FEAT. Kit", "Zoé Møller", "spelling", True),
            ("Zoe Moller FEAT. Kit", "Kit", "same", True),
            ("Aleksandr Rybin", "Aleksandr Rybin", "same", False),
            ("Александр Рыбин", "Aleksandr Rybin", "spelling", False),
            ("Alexander Ribin", "Aleksandr Rybin", "sound_and_title", False),
            ("Aleksandr Rybin & Mara", "Aleksandr Rybin", "same", True),
            ("Aleksandr Rybin & Mara", "Mara", "same", True),
            ("Cara", "Cara", "same", False),
            ("Salt, Smoke & Rain", "Salt, Smoke & Rain", "same", False),
            ("!!!", "!!!", "same", False),
            ("???", "???", "same", False),
        ],
    )
