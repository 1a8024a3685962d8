"""Test data builders for chart documents, entries and raw rows, with defaults for unset fields."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartmill import schemas
from tests.awkward import ARROW_TYPES

SUNDAY = date(2026, 4, 5)
NOON = datetime(2026, 4, 10, 12)
ABSENT = object()


def week(week_number: int) -> date:
    return SUNDAY + timedelta(weeks=week_number)


def load_time(week_number: int) -> datetime:
    return NOON + timedelta(weeks=week_number)


def make_df(spark: SparkSession, schema: schemas.Layout, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schemas.to_ddl(schema)
    )


def make_feed_entry(
    track_id, title="Song", artist="Ana", genre="Pop", price=ABSENT, release=ABSENT
):
    entry = {
        "id": {"attributes": {"im:id": track_id}},
        "im:name": {"label": title},
        "im:artist": {"label": artist},
        "category": {"attributes": {"label": genre}},
    }
    if price is not ABSENT:
        entry["im:price"] = {"attributes": {"amount": price}}
    if release is not ABSENT:
        entry["im:releaseDate"] = {"label": release}
    return entry


def make_feed_row(feed_id, content, market="us", chart_id=1, week_number=0, minute=0):
    """Build a `chart_feeds` row from a list of entries or a raw body string."""
    fetched_at = load_time(week_number) + timedelta(minutes=minute)
    return {
        "feed_id": feed_id,
        "chart_id": chart_id,
        "feed_url": f"https://charts.example/{market}/{chart_id}",
        "snapshot_date": week(week_number),
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "body": (
            json.dumps({"feed": {"entry": content}})
            if isinstance(content, list)
            else content
        ),
    }


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.CHART_FEEDS_SCHEMA, list(rows))


def fetch(
    feed_id, track_ids, chart_id=1, week_number=0, market="us", **overrides
) -> list[dict]:
    """Build the `chart_entries` rows for one fetch, in `track_ids` order."""
    base_row = {
        "feed_id": feed_id,
        "chart_id": chart_id,
        "snapshot_date": week(week_number),
        "chart_market": market,
        "market_order": ["us", "gb"].index(market),
        "track_name": "Song",
        "artist_name": "Ana",
        "genre": "Pop",
        "price": 0.99,
        "extracted_at": load_time(week_number),
        "loaded_at": load_time(week_number),
        **overrides,
    }
    return [
        {**base_row, "entry_pos": pos, "track_id": track_id}
        for pos, track_id in enumerate(track_ids)
    ]


def entries(spark: SparkSession, *fetches: list[dict]) -> DataFrame:
    return make_df(
        spark, schemas.CHART_ENTRIES_SCHEMA, [row for rows in fetches for row in rows]
    )


def raw(load=0, **overrides) -> dict:
    """Build a row usable in either `raw_tracks` or `raw_artists`."""
    return {
        "track_id": "1",
        "track_name": "Song",
        "artist_name": "Ana",
        "genre": "Pop",
        "chart_market": "us",
        "extracted_at": load_time(load).isoformat(),
        "loaded_at": load_time(load),
        **overrides,
    }


def raw_tracks(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RAW_TRACKS_SCHEMA, list(rows))


def raw_artists(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RAW_ARTISTS_SCHEMA, list(rows))
