"""Change tracking for artist genres, load contents and track prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.tracks import price_tier
from chartmill.operators.frames import union_all
from chartmill.operators.ordering import first_per_key
from chartmill.operators.skew import salted_join
from chartmill.plans.staging import clean_artists, clean_tracks
from chartmill.schemas import ARTIST_KEY, ENTRY_KEY, STAGED_ARTISTS_SCHEMA
from chartmill.sources.merged import MergedTable

ARTIST_LOAD_KEY = (*ARTIST_KEY, "loaded_at")
TRACK_CONTENT_COLUMNS = ("track_name", "artist_name", "genre", "chart_market", "price")

GENRE_VERSIONS_SCHEMA = {
    "artist_name": "string",
    "chart_market": "string",
    "version": "int",
    "genre": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def artists_per_load(cleaned_artists: DataFrame) -> DataFrame:
    """Deduplicate to one row per artist and load.

    This runs before any window over an artist, so those partitions hold at most one row per load.
    """
    order_by = ["extracted_at", F.asc_nulls_last("genre")]
    return first_per_key(cleaned_artists, ARTIST_LOAD_KEY, order_by)


class GenreHistory:
    """SCD Type 2 history of each artist's genre per market.

    One snapshot is stored per artist and load, so late-arriving loads are ordered correctly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sightings = MergedTable(
            spark, path, STAGED_ARTISTS_SCHEMA, artists_per_load
        )

    def read(self) -> DataFrame:
        """Return one row per version. `valid_to` is exclusive, and null for the current version."""
        return _build_scd2_versions(self._sightings.read())

    def merge(self, raw_artists: DataFrame) -> None:
        """Merge full or partial loads in any order. Replaying a load creates no new versions."""
        self._sightings.merge(clean_artists(raw_artists))


def _build_scd2_versions(artist_loads: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, opening a version and closing the previous one on each genre change."""
    snapshots = artist_loads.withColumnRenamed("loaded_at", "valid_from")
    artist_window = Window.partitionBy(*ARTIST_KEY).orderBy("valid_from")
    is_first = F.lag("valid_from").over(artist_window).isNull()
    genre_changed = ~F.col("genre").eqNullSafe(F.lag("genre").over(artist_window))
    return (
        snapshots.withColumn("opens", is_first | genre_changed)
        .filter("opens")
        .withColumn("version", F.row_number().over(artist_window))
        .withColumn("valid_to", F.lead("valid_from").over(artist_window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*GENRE_VERSIONS_SCHEMA)
    )


def join_genre_as_of_load(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Join each track to its artist's genre as of the track's load time.

    The as-of lookup is resolved once per artist and load by forward-filling over a union of both
    inputs. Tracks are then equi-joined to the lookup, so each matches at most one version.
    """
    tracks = clean_tracks(raw_tracks).select("track_id", *ARTIST_LOAD_KEY)
    genre_struct = F.struct(
        F.col("genre").alias("artist_genre"),
        F.col("loaded_at").alias("artist_loaded_at"),
    )
    snapshots = artists_per_load(clean_artists(raw_artists)).withColumn(
        "known", genre_struct
    )
    # The default range frame includes timestamp ties, so tracks match artists from the same load.
    artist_window = Window.partitionBy(*ARTIST_KEY).orderBy("loaded_at")
    genre_lookup = (
        union_all(
            [
                tracks.select(*ARTIST_LOAD_KEY).distinct(),
                snapshots.select(*ARTIST_LOAD_KEY, "known"),
            ]
        )
        .withColumn("latest", F.last("known", ignorenulls=True).over(artist_window))
        .filter(F.col("known").isNull())
        .select(*ARTIST_LOAD_KEY, "latest.*")
    )
    joined = salted_join(tracks, genre_lookup, ARTIST_LOAD_KEY, "left")
    return joined.select(
        "track_id", *ARTIST_LOAD_KEY, "artist_genre", "artist_loaded_at"
    )


def diff_consecutive_loads(raw_tracks: DataFrame) -> DataFrame:
    """Return the tracks added, removed or changed in each load relative to the previous load.

    Each row is exploded into two comparisons, one for its own load and one for the next. Two
    aggregations then compare the sets of values, avoiding a join or collecting a track's rows.
    """
    load_times = raw_tracks.agg(F.sort_array(F.collect_set("loaded_at"))).scalar()
    is_current_load = F.col("comparison") == F.col("load")
    change_kind = (
        F.when(~F.col("before"), "added")
        .when(~F.col("now"), "removed")
        .otherwise("changed")
    )
    return (
        clean_tracks(raw_tracks)
        .filter(F.col("track_id").isNotNull())
        .withColumn(
            "load", F.array_position(load_times, F.col("loaded_at")).cast("int")
        )
        .withColumn("comparison", F.explode(F.array("load", F.col("load") + 1)))
        .filter(F.col("comparison").between(2, F.size(load_times)))
        .groupBy("comparison", "track_id", *TRACK_CONTENT_COLUMNS)
        .agg(
            F.bool_or(is_current_load).alias("now"),
            F.bool_or(~is_current_load).alias("before"),
        )
        .groupBy("comparison", "track_id")
        .agg(
            F.bool_or("now").alias("now"),
            F.bool_or("before").alias("before"),
            F.bool_or(F.col("now") != F.col("before")).alias("differs"),
        )
        .filter("differs")
        .select(
            F.element_at(load_times, F.col("comparison")).alias("loaded_at"),
            "track_id",
            F.element_at(load_times, F.col("comparison") - 1).alias(
                "previous_loaded_at"
            ),
            change_kind.alias("change_kind"),
        )
    )


def detect_price_changes(entries: DataFrame) -> DataFrame:
    """Return the weeks in which a track's modal price in a market differs from the previous one."""
    track_market_key = ["track_id", "chart_market"]
    weekly_prices = (
        entries.dropna(subset=["track_id", "price"])
        .groupBy(*track_market_key, "snapshot_date", "price")
        .agg(F.count_distinct(*ENTRY_KEY).alias("votes"))
        .groupBy(*track_market_key, "snapshot_date")
        .agg(F.max(F.struct("votes", "price"))["price"].alias("price"))
    )
    track_window = Window.partitionBy(*track_market_key).orderBy("snapshot_date")
    return (
        weekly_prices.select(
            *track_market_key,
            "snapshot_date",
            F.lag("snapshot_date").over(track_window).alias("previous_date"),
            "price",
            F.lag("price").over(track_window).alias("previous_price"),
        )
        .filter(F.col("price") != F.col("previous_price"))
        .withColumn("price_tier", price_tier("price"))
        .withColumn("previous_tier", price_tier("previous_price"))
    )
