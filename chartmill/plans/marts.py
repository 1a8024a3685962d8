"""Mart models: the track fact table and the artist summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.tracks import release_age_days, release_category
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.plans.staging import build_staged_tracks
from chartmill.schemas import ARTIST_KEY, ARTIST_SUMMARY_SCHEMA, TRACK_FACT_SCHEMA


def with_track_age(cleaned_tracks: DataFrame) -> DataFrame:
    """Add release age and category as of extraction, and rename columns to match the fact table."""
    return (
        cleaned_tracks.withColumn("days_since_release", release_age_days())
        .withColumn("release_category", release_category(F.col("days_since_release")))
        .withColumnsRenamed({"genre": "track_genre", "extracted_at": "chart_date"})
    )


def fact_rows(raw_tracks: DataFrame) -> DataFrame:
    """Build fact rows without `artist_genre`, avoiding the join for callers that do not need it."""
    return with_track_age(build_staged_tracks(raw_tracks))


def with_artist_genre(
    tracks: DataFrame,
    artists: DataFrame,
    key: Sequence[str] = ARTIST_KEY,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the genre of each track's artist; `artists` must have at most one row per join key."""
    genres = artists.select(*key, F.col("genre").alias("artist_genre"))
    return salted_join(tracks, genres, key, "left", hot)


def track_fact(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the `fct_track_performance` model: one row per staged track."""
    return with_artist_genre(with_track_age(tracks), artists).select(*TRACK_FACT_SCHEMA)


def build_artist_summary(fact: DataFrame) -> DataFrame:
    """Build the `dim_artists` model: one row per artist and market in the fact table.

    Release dates are compared as strings, so a track with an empty date blanks `earliest_release`.
    """
    artist_cols = [*ARTIST_KEY, F.col("artist_genre").alias("genre")]
    category = F.col("release_category")
    # Pre-aggregate so the two distinct counts, which triple their input, avoid the full fact table.
    # Grouping by release date avoids a string min here, which would force a sort-based aggregate.
    per_track = fact.groupBy(
        *artist_cols, "track_id", "track_genre", "release_date"
    ).agg(
        F.sum("price").alias("prices"),
        F.count("price").alias("priced"),
        F.count_if(category == "new_release").alias("new_release_count"),
        F.count_if(category == "catalogue").alias("catalogue_count"),
        F.max("loaded_at").alias("last_seen_at"),
    )
    summary = per_track.groupBy(*ARTIST_KEY, "genre").agg(
        F.count_distinct("track_id").alias("total_tracks_charted"),
        F.count_distinct("track_genre").alias("genre_diversity"),
        F.try_divide(F.sum("prices"), F.sum("priced")).alias("avg_track_price"),
        F.min("release_date").alias("earliest_release"),
        F.max("release_date").alias("latest_release"),
        *(F.sum(name).alias(name) for name in ("new_release_count", "catalogue_count")),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return summary.select(*ARTIST_SUMMARY_SCHEMA)
