"""Jobs that train and apply the models on a directory of input tables.

`scoring.get_report` returns the holdout score or segment centroids attached to a result.
"""

from pyspark.sql import DataFrame, SparkSession

from chartmill.learning import (
    anomalies,
    genres,
    identities,
    outlook,
    recommendations,
    segments,
)
from chartmill.plans.marts import fact_rows
from chartmill.sources.tables import read_table


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres for unlabelled tracks and for the holdout set of recent tracks."""
    return genres.predict_genres(read_table(spark, data_dir, "chart_entries")).rows


def chart_exit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's chart exit probability and actual outcome for the latest week."""
    return outlook.predict_exits(read_table(spark, data_dir, "chart_entries")).rows


def rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's predicted and actual ranks for tracks that remain on a chart."""
    return outlook.forecast_ranks(read_table(spark, data_dir, "chart_entries")).rows


def next_week_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's exit probability and rank for the week after the archive ends."""
    return outlook.predict_next_week(read_table(spark, data_dir, "chart_entries"))


def artist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into five segments by track count, genre diversity and release mix."""
    return segments.segment_artists(
        fact_rows(read_table(spark, data_dir, "raw_tracks"))
    ).artists


def chart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks most likely to enter each chart in the latest week, with outcomes."""
    return recommendations.recommend_tracks(
        read_table(spark, data_dir, "chart_entries")
    ).rows


def chart_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches, weeks and rank jumps that deviate from their chart's baseline."""
    return anomalies.find_anomalies(read_table(spark, data_dir, "chart_entries"))


def artist_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve raw names to canonical artists across spellings, scripts and joint credits."""
    raw_tracks = read_table(spark, data_dir, "raw_tracks")
    return identities.resolve_artists(
        raw_tracks, read_table(spark, data_dir, "raw_artists")
    )
