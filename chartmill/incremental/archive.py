"""Tables partitioned by week: the entry archive with merged corrections, and the weekly fact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.tracks import count_distinct_positions, position_block
from chartmill.operators.contested import reduce_conflicting_keys
from chartmill.operators.frames import union_all
from chartmill.operators.ordering import first_per_key
from chartmill.operators.sizes import ensure_min_parallelism
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.plans.load import CHART_SIZE
from chartmill.plans.marts import with_track_age, with_artist_genre
from chartmill.plans.staging import clean_artists, clean_tracks
from chartmill.schemas import (
    CHART_WEEK_KEY,
    ENTRY_KEY,
    FEED_ENTRIES_SCHEMA,
    MARKET_WEEK_KEY,
    TRACK_FACT_SCHEMA,
)
from chartmill.sources.feeds import (
    DOCUMENT_ID_FIELDS,
    VALID,
    explode_document_entries,
    parse_documents,
)
from chartmill.sources.merged import MergedTable
from chartmill.sources.partitioned import PartitionedTable
from chartmill.sources.scratch import written

ARCHIVED_ENTRIES_SCHEMA = {**FEED_ENTRIES_SCHEMA, "loaded_at": "timestamp_ntz"}
WEEKLY_FACT_SCHEMA = {"snapshot_date": "date", **TRACK_FACT_SCHEMA}


class EntryArchive:
    """A persistent archive of the latest fetch for each chart and week.

    Merges are idempotent and order-independent. To support this, an empty fetch is stored as a
    tombstone row with a null position. Only corrected weeks are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {**ARCHIVED_ENTRIES_SCHEMA, "from_document": "boolean"}
        self._table = MergedTable(
            spark, path, schema, _get_latest_fetches, "snapshot_date", regroup=False
        )

    def read(self) -> DataFrame:
        """Return one row per chart, week and position."""
        return (
            self._table.read()
            .filter(F.col("entry_pos").isNotNull())
            .select(*ARCHIVED_ENTRIES_SCHEMA)
        )

    def merge_entries(self, entries: DataFrame) -> None:
        """Merge complete, already flattened fetches into the archive."""
        fetches = entries.select(
            *ARCHIVED_ENTRIES_SCHEMA, F.lit(False).alias("from_document")
        )
        self._table.merge(fetches)

    def merge_documents(self, documents: DataFrame) -> None:
        """Parse chart documents and merge the valid ones into the archive."""
        parsed = written(
            parse_documents(ensure_min_parallelism(documents)).drop("body")
        )
        empty_documents = parsed.filter(
            (F.col("status") == VALID) & (F.col("entries") == 0)
        )
        rows = union_all(
            [
                explode_document_entries(parsed),
                empty_documents.select(*DOCUMENT_ID_FIELDS, "extracted_at"),
            ]
        )
        fetches = rows.withColumns(
            {"loaded_at": F.col("landed_at"), "from_document": F.lit(True)}
        )
        self._table.merge(fetches)


def _get_latest_fetches(rows: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the latest fetch for each chart and week.

    Rows are shuffled only for chart weeks with multiple fetches or duplicate positions.
    """
    fetch_key = ["feed_id", *CHART_WEEK_KEY, "from_document"]
    rows = rows.dropna(subset=fetch_key)
    block_stats = rows.groupBy(*fetch_key, position_block()).agg(
        F.max("extracted_at").alias("at"),
        F.count("*").alias("size"),
        count_distinct_positions().eqNullSafe(F.count("*")).alias("once"),
    )
    conflicting_fetches = written(
        block_stats.groupBy(*fetch_key)
        .agg(
            F.max("at").alias("at"),
            F.sum("size").alias("size"),
            F.every("once").alias("once"),
        )
        .withColumn(
            "rivals", F.count("*").over(Window.partitionBy(*CHART_WEEK_KEY)) - 1
        )
        .filter((F.col("rivals") > 0) | ~F.col("once"))
    )
    latest_first = [F.desc("at"), F.desc("feed_id"), F.desc("from_document")]
    latest_fetches = first_per_key(conflicting_fetches, CHART_WEEK_KEY, latest_first)
    hot_keys = HotKeys(conflicting_fetches, fetch_key, weight="size")

    def resolve_conflicts(conflicting_rows: DataFrame) -> DataFrame:
        return (
            salted_join(
                conflicting_rows, latest_fetches, fetch_key, "left_semi", hot_keys
            )
            .groupBy(*FEED_ENTRIES_SCHEMA, "from_document")
            .agg(F.min("loaded_at").alias("loaded_at"))
        )

    return reduce_conflicting_keys(
        rows, conflicting_fetches.select(*CHART_WEEK_KEY), resolve_conflicts
    )


def weekly_fact(entries: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """Build the historical track fact table from the first entry per week, market and track."""
    top_entries = entries.filter(F.col("entry_pos") < chart_size)
    tracks = clean_artists(
        first_per_key(top_entries, ["track_id", *MARKET_WEEK_KEY], ENTRY_KEY)
    )
    artist_key = ["artist_name", *MARKET_WEEK_KEY]
    first_genre = F.min(F.struct(*ENTRY_KEY, "genre"))["genre"].alias("genre")
    by_artist = clean_artists(top_entries).groupBy(*artist_key)
    artists = written(by_artist.agg(first_genre, F.count("*").alias("entries")))
    hot_keys = HotKeys(artists, artist_key, weight="entries")
    # Avoid a broadcast: the artist files may be small, but have nearly as many rows as the tracks.
    # Derive price tiers and ages after the join to keep them out of its shuffle.
    joined = with_artist_genre(tracks, artists.hint("merge"), artist_key, hot_keys)
    return with_track_age(clean_tracks(joined)).select(*WEEKLY_FACT_SCHEMA)


def backfill_weekly_fact(
    entries: DataFrame,
    path: str,
    first_week: date = date.min,
    last_week: date = date.max,
) -> DataFrame:
    """Rebuild a range of weekly fact partitions (all by default) and return the full table."""
    table = PartitionedTable(
        entries.sparkSession, path, WEEKLY_FACT_SCHEMA, ["snapshot_date"]
    )
    in_range = F.col("snapshot_date").between(
        first_week.isoformat(), last_week.isoformat()
    )
    fact = weekly_fact(entries.filter(in_range))
    table.replace_days(fact, first_week, last_week, regroup=False)
    return table.read()
