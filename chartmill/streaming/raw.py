"""Streaming jobs over raw tracks and raw artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.dashboard.panels import TOP_ARTISTS
from chartmill.incremental.history import ARTIST_LOAD_KEY, artists_per_load
from chartmill.operators.frames import union_all
from chartmill.operators.ordering import first_per_key, top_per_group
from chartmill.operators.skew import salted_join
from chartmill.plans import marts, staging
from chartmill.quality.checks import CHART_CHECKS, NOT_NULL
from chartmill.schemas import (
    ARTIST_KEY,
    RAW_TRACKS_SCHEMA,
    STAGED_ARTISTS_SCHEMA,
    TRACK_FACT_SCHEMA,
    select_fields,
)
from chartmill.sources.merged import MergedTable
from chartmill.sources.scratch import written
from chartmill.streaming.runner import (
    IdempotentAppendTable,
    process_available,
    process_updates,
)

OK = "ok"

LOADED_TRACKS_SCHEMA = select_fields(
    TRACK_FACT_SCHEMA, "track_id", *ARTIST_LOAD_KEY, "track_genre"
)
# Duplicate track rows are distinguished by their batch ID and their `serial` within that batch.
TRACK_ROW_KEY_FIELDS = {"serial": "bigint", "batch_id": "bigint", "loaded_on": "date"}
MATCHES_SCHEMA = {
    **LOADED_TRACKS_SCHEMA,
    **TRACK_ROW_KEY_FIELDS,
    **select_fields(STAGED_ARTISTS_SCHEMA, "genre", "extracted_at"),
}
RANKING_SCHEMA = {
    "chart_market": "string",
    "place": "int",
    "artist_name": "string",
    "tracks": "bigint",
}
VERDICT_COUNTS_SCHEMA = {
    "loaded_at": "timestamp_ntz",
    "verdict": "string",
    "row_count": "bigint",
}


def keep_latest_artists(raw_artists: DataFrame, folder: str) -> DataFrame:
    """Upsert staged artists into `artists`. An older row never overwrites a newer one."""
    path = f"{folder}/artists"
    table = MergedTable(
        raw_artists.sparkSession, path, STAGED_ARTISTS_SCHEMA, staging.latest_artists
    )
    process_available(staging.clean_artists(raw_artists), folder, table.merge)
    return table.read()


def append_track_fact(
    raw_tracks: DataFrame, folder: str, artists: DataFrame
) -> DataFrame:
    """Append a row to `fact` for each named track, with its genre from the staged `artists`."""
    table = IdempotentAppendTable(
        raw_tracks.sparkSession, f"{folder}/fact", TRACK_FACT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(marts.track_fact(batch_df, artists), batch_id)

    process_available(staging.build_staged_tracks(raw_tracks), folder, process_batch)
    return table.read()


def join_tracks_to_artists(
    raw_tracks: DataFrame, raw_artists: DataFrame, folder: str
) -> DataFrame:
    """Left join tracks to artist rows from the same load into `joined`, whichever arrives first.

    A stream-stream outer join would delay the last load until a later one advanced the watermark.
    Instead, both sides are stored partitioned by load date. Each batch inserts its own tracks and
    updates the stored tracks for which it has a better artist match.
    """
    spark = raw_tracks.sparkSession
    artist_schema = {**STAGED_ARTISTS_SCHEMA, "loaded_on": "date"}
    artists_table = MergedTable(
        spark, f"{folder}/artists", artist_schema, artists_per_load, "loaded_on"
    )
    joined_table = MergedTable(
        spark, f"{folder}/joined", MATCHES_SCHEMA, _select_best_matches, "loaded_on"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_dates = [
            str(day) for (day,) in batch_df.select("loaded_on").distinct().collect()
        ]
        new_artists = written(
            artists_per_load(batch_df.filter("NOT is_track").select(*artist_schema))
        )
        artists_table.merge(new_artists, batch_id)
        id_cols = {
            "serial": F.monotonically_increasing_id(),
            "batch_id": F.lit(batch_id),
        }
        new_tracks = batch_df.filter("is_track").select(
            *LOADED_TRACKS_SCHEMA, "loaded_on"
        )
        new_matches = _match_tracks_to_artists(
            new_tracks, artists_table.unreduced(load_dates)
        ).withColumns(id_cols)
        improved_matches = _find_improved_matches(
            joined_table.unreduced(load_dates), new_artists
        )
        joined_table.merge(union_all([new_matches, improved_matches]), batch_id)

    tagged_streams = [
        staging.clean_tracks(raw_tracks)
        .withColumnRenamed("genre", "track_genre")
        .select(*LOADED_TRACKS_SCHEMA, F.lit(True).alias("is_track")),
        staging.clean_artists(raw_artists).withColumn("is_track", F.lit(False)),
    ]
    combined_stream = union_all(tagged_streams).withColumn(
        "loaded_on", F.col("loaded_at").cast("date")
    )
    process_available(combined_stream, folder, process_batch)
    is_matched = F.col("extracted_at").isNotNull().alias("matched")
    return joined_table.read().select(
        *LOADED_TRACKS_SCHEMA, F.col("genre").alias("artist_genre"), is_matched
    )


def keep_top_artists(
    raw_tracks: DataFrame, folder: str, k: int = TOP_ARTISTS
) -> DataFrame:
    """Publish each market's top `k` artists by row count to `ranking` after every batch.

    Spark's state store holds every artist's count on disk and emits the updated ones. Counts only
    increase, so the new top `k` can be computed from the previous top `k` and the updated artists.
    """

    def get_top_artists(counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy(*ARTIST_KEY).agg(F.max("tracks").alias("tracks"))
        return top_per_group(
            latest_counts, ["chart_market"], [F.desc("tracks"), "artist_name"], k
        )

    table = MergedTable(
        raw_tracks.sparkSession,
        f"{folder}/ranking",
        RANKING_SCHEMA,
        get_top_artists,
        max_steps=1,
    )

    def process_batch(updated_counts: DataFrame, _: int) -> None:
        # Merge retried batches too, because state is committed only when the batch is consumed.
        table.merge(updated_counts.withColumn("place", F.lit(0)))

    tracks = staging.clean_tracks(raw_tracks).dropna(subset="chart_market")
    counts = tracks.groupBy(*ARTIST_KEY).agg(F.count("*").alias("tracks"))
    process_updates(counts, folder, process_batch)
    return table.read()


def monitor_quality(raw_tracks: DataFrame, folder: str) -> DataFrame:
    """Route raw tracks to `passed` or `failed`, and return row counts per load and verdict."""
    spark = raw_tracks.sparkSession
    passed_table = IdempotentAppendTable(spark, f"{folder}/passed", RAW_TRACKS_SCHEMA)
    failed_table = IdempotentAppendTable(
        spark, f"{folder}/failed", {**RAW_TRACKS_SCHEMA, "verdict": "string"}
    )
    counts_table = IdempotentAppendTable(
        spark, f"{folder}/counts", VERDICT_COUNTS_SCHEMA
    )
    group_cols = ["loaded_at", "verdict"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        passed_table.append(batch_df.filter(F.col("verdict") == OK), batch_id)
        failed_table.append(batch_df.filter(F.col("verdict") != OK), batch_id)
        counts_table.append(
            batch_df.groupBy(*group_cols).agg(F.count("*").alias("row_count")), batch_id
        )

    process_available(
        raw_tracks.withColumn("verdict", _first_failed_check()), folder, process_batch
    )
    return (
        counts_table.read()
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("row_count"))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    order_by = [F.asc_nulls_last("extracted_at"), F.asc_nulls_last("genre")]
    return first_per_key(matches, list(TRACK_ROW_KEY_FIELDS), order_by)


def _match_tracks_to_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Left join each track to its best artist row, using a semi join to reduce the shuffle."""
    referenced_artists = artists.join(
        tracks.select(*ARTIST_LOAD_KEY).distinct(), list(ARTIST_LOAD_KEY), "left_semi"
    )
    return salted_join(
        tracks,
        artists_per_load(referenced_artists).drop("loaded_on"),
        ARTIST_LOAD_KEY,
        "left",
    )


def _find_improved_matches(matches: DataFrame, new_artists: DataFrame) -> DataFrame:
    """Return the stored matches for which a new artist row ranks higher, updated with that row."""
    sort_cols = (F.col(name) for name in ("extracted_at", "genre"))
    sort_key = F.struct(*(key for col in sort_cols for key in (col.isNull(), col)))
    existing_df = matches.withColumn("to_beat", sort_key).drop("extracted_at", "genre")
    candidates = salted_join(
        existing_df,
        new_artists.drop("loaded_on"),
        ARTIST_LOAD_KEY,
        spread_by=["serial"],
    )
    return candidates.filter(sort_key < F.col("to_beat"))


def _first_failed_check() -> Column:
    """Return the first `stg_tracks` check that a raw row fails (e.g. 'null_track_id'), or `OK`."""
    failures = (
        F.when(
            check.suspects(),
            f"{'null' if check.kind == NOT_NULL else 'bad'}_{check.column}",
        )
        for check in CHART_CHECKS
        if check.model == "stg_tracks" and check.column in RAW_TRACKS_SCHEMA
    )
    return F.coalesce(*failures, F.lit(OK))
