"""Schemas of the input tables and marts, as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

Layout = Mapping[str, str]

TRACK_FIELDS = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "genre": "string",
    "release_date": "string",
    "price": "double",
}

CHART_SOURCES_SCHEMA = {
    "chart_id": "bigint",
    "chart_market": "string",
    "feed_url": "string",
    "listed_on": "date",
}

CHART_FEEDS_SCHEMA = {
    "feed_id": "bigint",
    "chart_id": "bigint",
    "feed_url": "string",
    "snapshot_date": "date",
    "fetched_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

FEED_ENTRIES_SCHEMA = {
    "feed_id": "bigint",
    "chart_id": "bigint",
    "snapshot_date": "date",
    "chart_market": "string",
    "entry_pos": "bigint",
    **TRACK_FIELDS,
    "extracted_at": "timestamp_ntz",
}

CHART_ENTRIES_SCHEMA = {
    **FEED_ENTRIES_SCHEMA,
    "market_order": "int",
    "loaded_at": "timestamp_ntz",
}

RAW_TRACKS_SCHEMA = {
    **TRACK_FIELDS,
    "chart_market": "string",
    "extracted_at": "string",
    "loaded_at": "timestamp_ntz",
}

RAW_ARTISTS_SCHEMA = {
    "artist_name": "string",
    "genre": "string",
    "chart_market": "string",
    "extracted_at": "string",
    "loaded_at": "timestamp_ntz",
}

STAGED_TRACKS_SCHEMA = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "genre": "string",
    "chart_market": "string",
    "price": "double",
    "release_date": "string",
    "price_tier": "string",
    "extracted_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

STAGED_ARTISTS_SCHEMA = {**RAW_ARTISTS_SCHEMA, "extracted_at": "timestamp_ntz"}

TRACK_FACT_SCHEMA = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "chart_market": "string",
    "track_genre": "string",
    "artist_genre": "string",
    "price": "double",
    "price_tier": "string",
    "release_date": "string",
    "chart_date": "timestamp_ntz",
    "days_since_release": "int",
    "release_category": "string",
    "loaded_at": "timestamp_ntz",
}

ARTIST_SUMMARY_SCHEMA = {
    "artist_name": "string",
    "chart_market": "string",
    "genre": "string",
    "total_tracks_charted": "bigint",
    "genre_diversity": "bigint",
    "avg_track_price": "double",
    "earliest_release": "string",
    "latest_release": "string",
    "new_release_count": "bigint",
    "catalogue_count": "bigint",
    "last_seen_at": "timestamp_ntz",
}

DASHBOARD_FILES_SCHEMA = {"file_id": "bigint", "file_name": "string", "body": "string"}

DASHBOARD_SELECTIONS_SCHEMA = {
    "selection_id": "bigint",
    "chart_market": "string",
    "genre": "string",
    "release_category": "string",
    "search_text": "string",
}

ARTIST_KEY = ("artist_name", "chart_market")
CHART_WEEK_KEY = ("chart_id", "snapshot_date")
MARKET_WEEK_KEY = ("snapshot_date", "chart_market")
ENTRY_KEY = ("feed_id", "entry_pos")


def to_ddl(schema: Layout) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def select_fields(schema: Layout, *names: str) -> dict[str, str]:
    """Return the named fields of a schema, in the order given."""
    return {name: schema[name] for name in names}
