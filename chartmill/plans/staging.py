"""Staging models: cleaned tracks and the latest row per artist.

Catalog views require SQL text, so the cleanup rules are SQL expressions. They are shared by the
views and the DataFrame functions, which are also used for feed entries and streams.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.times import strict_timestamp_sql
from chartmill.functions.tracks import price_tier_sql
from chartmill.schemas import STAGED_ARTISTS_SCHEMA, STAGED_TRACKS_SCHEMA, Layout

TRACK_NAME_FILTER = "track_name IS NOT NULL AND artist_name IS NOT NULL"
ARTIST_NAME_FILTER = "artist_name IS NOT NULL"

ARTIST_CLEANUP = {
    "artist_name": "trim(artist_name)",
    "genre": "trim(genre)",
    "extracted_at": strict_timestamp_sql("extracted_at"),
}

TRACK_CLEANUP = {
    **ARTIST_CLEANUP,
    "track_name": "trim(track_name)",
    "album_name": "trim(album_name)",
    "release_date": "left(release_date, 10)",
    "price_tier": price_tier_sql("price"),
}

# All rows from one load have the same `loaded_at`, so the other two sort keys break ties.
ARTIST_RECENCY_RANK = """row_number() OVER (
    PARTITION BY artist_name, chart_market ORDER BY loaded_at DESC, extracted_at, genre NULLS LAST
)"""


def clean_tracks(df: DataFrame) -> DataFrame:
    """Drop tracks with null names, trim strings, truncate the release date and add the price tier."""
    return _apply_cleanup(df.filter(TRACK_NAME_FILTER), TRACK_CLEANUP)


def clean_artists(df: DataFrame) -> DataFrame:
    """Drop artists with null names and trim strings, without deduplicating."""
    return _apply_cleanup(df.filter(ARTIST_NAME_FILTER), ARTIST_CLEANUP)


def latest_artists(cleaned_artists: DataFrame) -> DataFrame:
    """Return the most recently loaded row per artist and market."""
    ranked = cleaned_artists.withColumn("recency", F.expr(ARTIST_RECENCY_RANK))
    return ranked.filter("recency = 1").select(*STAGED_ARTISTS_SCHEMA)


def build_staged_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Build the `stg_tracks` model as a DataFrame."""
    return clean_tracks(raw_tracks).select(*STAGED_TRACKS_SCHEMA)


def staged_artists(raw_artists: DataFrame) -> DataFrame:
    """Build the `stg_artists` model as a DataFrame."""
    return latest_artists(clean_artists(raw_artists))


def staged_tracks_view(raw_tracks: str) -> str:
    """Return the SQL for the `stg_tracks` view over the given table."""
    columns = _build_select_list(STAGED_TRACKS_SCHEMA, TRACK_CLEANUP)
    return f"SELECT {columns} FROM {raw_tracks} WHERE {TRACK_NAME_FILTER}"


def staged_artists_view(raw_artists: str) -> str:
    """Return the SQL for the `stg_artists` view over the given table."""
    columns = _build_select_list(STAGED_ARTISTS_SCHEMA, ARTIST_CLEANUP)
    cleaned_sql = f"SELECT {columns} FROM {raw_artists} WHERE {ARTIST_NAME_FILTER}"
    ranked_sql = f"SELECT *, {ARTIST_RECENCY_RANK} AS recency FROM ({cleaned_sql})"
    return f"SELECT {', '.join(STAGED_ARTISTS_SCHEMA)} FROM ({ranked_sql}) WHERE recency = 1"


def _apply_cleanup(df: DataFrame, cleanup_rules: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(rule) for name, rule in cleanup_rules.items()})


def _build_select_list(schema: Layout, cleanup_rules: Mapping[str, str]) -> str:
    return ", ".join(f"{cleanup_rules.get(name, name)} AS {name}" for name in schema)
