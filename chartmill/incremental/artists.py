"""The artist dimension table, updated incrementally with each load instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import union_all, filter_new_rows
from chartmill.operators.skew import salted_join
from chartmill.plans.marts import fact_rows
from chartmill.plans.staging import staged_artists
from chartmill.schemas import ARTIST_KEY, ARTIST_SUMMARY_SCHEMA
from chartmill.sources.merged import MergedTable
from chartmill.sources.scratch import written

# Per-artist state: the mart's columns, with the average price stored as a sum and a count.
ARTIST_TOTALS_SCHEMA = {
    **{
        name: dtype
        for name, dtype in ARTIST_SUMMARY_SCHEMA.items()
        if name != "avg_track_price"
    },
    "price_sum": "double",
    "priced_rows": "bigint",
    "genre_loaded_at": "timestamp_ntz",
}
SUM_COLUMNS = (
    "total_tracks_charted",
    "genre_diversity",
    "new_release_count",
    "catalogue_count",
    "price_sum",
    "priced_rows",
)
MAX_COLUMNS = ("latest_release", "last_seen_at", "genre_loaded_at")

# Record types in the state table, stored in the `kind` column.
TOTALS = "totals"
LOAD = "load"
COUNTED_ONCE = ["track_id", "track_genre"]
STATE_SCHEMA = {
    **ARTIST_TOTALS_SCHEMA,
    "value": "string",
    "loaded_at": "timestamp_ntz",
    "kind": "string",
}


class ArtistTable:
    """The `dim_artists` mart, updated incrementally without rereading earlier raw data.

    Sums, minima and maxima merge directly. For the two distinct counts, the table stores the track
    IDs and genres seen per artist, and each load adds only new ones. It also records processed
    loads, and commits all three record types atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergedTable(spark, folder, STATE_SCHEMA, _merge_totals, "kind")

    def read(self) -> DataFrame:
        """Return the mart, excluding artists without tracks (stored only for their genre)."""
        derived_cols = {
            "genre": F.when(F.col("chart_market").isNotNull(), F.col("genre")),
            "avg_track_price": F.try_divide("price_sum", "priced_rows"),
        }
        charted_artists = self._table.read([TOTALS]).filter(
            F.col("last_seen_at").isNotNull()
        )
        return charted_artists.withColumns(derived_cols).select(*ARTIST_SUMMARY_SCHEMA)

    def merge(self, raw_tracks: DataFrame, raw_artists: DataFrame) -> None:
        """Merge unprocessed loads, including late-arriving ones. Each load must be complete."""
        load_times = union_all(
            df.select("loaded_at") for df in (raw_tracks, raw_artists)
        )
        new_loads = written(
            filter_new_rows(
                load_times.distinct(), self._table.unreduced([LOAD]), ["loaded_at"]
            )
        )
        if new_loads.isEmpty():
            return
        fact = fact_rows(salted_join(raw_tracks, new_loads, ["loaded_at"], "left_semi"))
        artists = staged_artists(
            salted_join(raw_artists, new_loads, ["loaded_at"], "left_semi")
        )
        values = fact.unpivot(list(ARTIST_KEY), COUNTED_ONCE, "kind", "value")
        values = written(values.dropna(subset="value").distinct())
        new_values = written(
            filter_new_rows(values, self._table.unreduced(COUNTED_ONCE), values.columns)
        )
        totals = _compute_partial_totals(fact, new_values, artists).withColumn(
            "kind", F.lit(TOTALS)
        )
        self._table.merge(
            union_all([totals, new_values, new_loads.withColumn("kind", F.lit(LOAD))])
        )


def _compute_partial_totals(
    fact: DataFrame, new_values: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute partial aggregates of new loads, as several `ARTIST_TOTALS_SCHEMA` rows per artist."""
    release_date = F.col("release_date")
    category = F.col("release_category")
    kind = F.col("kind")
    # Group by release date to avoid min() on a string, which would make Spark sort every row.
    partial_sums = fact.groupBy(
        *ARTIST_KEY, release_date.alias("earliest_release")
    ).agg(
        release_date.alias("latest_release"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("priced_rows"),
        F.count_if(category == "new_release").alias("new_release_count"),
        F.count_if(category == "catalogue").alias("catalogue_count"),
        F.max("loaded_at").alias("last_seen_at"),
    )
    distinct_counts = new_values.groupBy(*ARTIST_KEY).agg(
        F.count_if(kind == "track_id").alias("total_tracks_charted"),
        F.count_if(kind == "track_genre").alias("genre_diversity"),
    )
    genres = artists.select(
        *ARTIST_KEY, "genre", F.col("loaded_at").alias("genre_loaded_at")
    )
    return union_all([partial_sums, distinct_counts, genres])


def _merge_totals(rows: DataFrame) -> DataFrame:
    is_total = F.col("kind") == TOTALS
    by_artist = rows.filter(is_total).groupBy(*ARTIST_KEY, "kind")
    totals = by_artist.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUM_COLUMNS),
        *(F.max(name).alias(name) for name in MAX_COLUMNS),
        F.min("earliest_release").alias("earliest_release"),
        F.max_by("genre", "genre_loaded_at").alias("genre"),
    )
    return union_all([totals, rows.filter(~is_total)])
