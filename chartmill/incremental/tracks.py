"""The current tracks table, maintained by idempotent upserts of one load at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.times import epoch_micros
from chartmill.plans.staging import clean_tracks
from chartmill.schemas import STAGED_TRACKS_SCHEMA, select_fields
from chartmill.sources.merged import MergedTable

TIE_BREAKERS = ("chart_market", "track_name", "artist_name", "genre", "price")

CURRENT_TRACKS_SCHEMA = {
    **select_fields(
        STAGED_TRACKS_SCHEMA,
        "track_id",
        "track_name",
        "artist_name",
        "genre",
        "chart_market",
    ),
    **select_fields(STAGED_TRACKS_SCHEMA, "price", "extracted_at"),
    "first_loaded_at": "timestamp_ntz",
    "last_loaded_at": "timestamp_ntz",
}


class CurrentTracks:
    """Stores the most recently extracted row per track ID, regardless of when it was loaded."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {**CURRENT_TRACKS_SCHEMA, "loaded_at": "timestamp_ntz"}
        self._table = MergedTable(spark, path, schema, _get_latest_per_track)

    def read(self) -> DataFrame:
        """Return the current tracks with their first and last load times."""
        return self._table.read().select(*CURRENT_TRACKS_SCHEMA)

    def merge(self, raw_tracks: DataFrame) -> None:
        """Upsert tracks. The merge is idempotent and independent of load order."""
        load_time_cols = dict.fromkeys(
            ("first_loaded_at", "last_loaded_at"), F.col("loaded_at")
        )
        updates = (
            clean_tracks(raw_tracks)
            .filter(F.col("track_id").isNotNull())
            .withColumns(load_time_cols)
        )
        self._table.merge(updates)


def _get_latest_per_track(rows: DataFrame) -> DataFrame:
    # Structs compare field by field in ascending order with nulls first. Negate the timestamps to
    # sort them descending, and prefix each tie-breaker with an is-null flag to sort its nulls last.
    timestamp_cols = ("extracted_at", "loaded_at")
    tie_break_keys = (
        key for name in TIE_BREAKERS for key in (F.col(name).isNull(), F.col(name))
    )
    sort_key = F.struct(
        *(-epoch_micros(name) for name in timestamp_cols),
        *tie_break_keys,
        *timestamp_cols
    )
    latest = rows.groupBy("track_id").agg(
        F.min(sort_key).alias("newest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return latest.withColumns(
        {name: F.col("newest")[name] for name in (*TIE_BREAKERS, *timestamp_cols)}
    )
