"""Data quality audits beyond the column checks: dropped rows, blank strings and name variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import name_key
from chartmill.operators.frames import union_all
from chartmill.operators.skew import salted_join
from chartmill.plans.load import CHART_SIZE
from chartmill.plans.staging import ARTIST_NAME_FILTER, TRACK_NAME_FILTER, clean_artists
from chartmill.schemas import ARTIST_KEY, MARKET_WEEK_KEY
from chartmill.sources.scratch import written


def reconcile_loads(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Count the raw rows of each load that were dropped, superseded or loaded into the models."""
    track_flags_df = raw_tracks.select(
        "loaded_at",
        F.lit(True).alias("track"),
        F.expr(TRACK_NAME_FILTER).alias("named_track"),
    )
    artist_flags_df = raw_artists.select(
        "loaded_at",
        F.lit(True).alias("artist"),
        F.expr(ARTIST_NAME_FILTER).alias("named_artist"),
    )
    staged_flags_df = (
        clean_artists(raw_artists)
        .groupBy(*ARTIST_KEY)
        .agg(F.max("loaded_at").alias("loaded_at"))
        .select("loaded_at", F.lit(True).alias("staged"))
    )
    return (
        union_all([track_flags_df, artist_flags_df, staged_flags_df])
        .groupBy("loaded_at")
        .agg(
            F.count("track").alias("raw_track_rows"),
            F.count_if(~F.col("named_track")).alias("dropped_tracks"),
            F.count_if("named_track").alias("fact_rows"),
            F.count("artist").alias("raw_artist_rows"),
            F.count_if(~F.col("named_artist")).alias("dropped_artists"),
            F.count("staged").alias("staged_artists"),
            (F.count_if("named_artist") - F.count("staged")).alias(
                "superseded_artists"
            ),
        )
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, blank, padded and distinct counts, and maximum length.

    Each table is scanned once. Rows are pre-aggregated by value, so each value is inspected once.
    """

    def count_values(table_name: str, df: DataFrame) -> DataFrame:
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        unpivoted_df = df.unpivot([], string_columns, "column_name", "value")
        # A zero count per column keeps the columns of an empty table in the profile.
        zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(string_columns)).alias("column_name"),
            F.lit(0).alias("count"),
        )
        counts_df = union_all(
            [unpivoted_df.groupBy("column_name", "value").count(), zero_counts_df]
        )
        return counts_df.withColumn("table_name", F.lit(table_name))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value, trimmed = F.col("value"), F.trim("value")
    return (
        union_all(count_values(table_name, df) for table_name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(trimmed == "").alias("blank_rows"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def count_tracks_lost_per_market(
    entries: DataFrame, chart_size: int = CHART_SIZE
) -> DataFrame:
    """Count tracks per week and market, before and after the load's cross-market deduplication."""
    first_occurrences_df = (
        entries.filter(
            (F.col("entry_pos") < chart_size) & F.col("track_id").isNotNull()
        )
        .groupBy("track_id", *MARKET_WEEK_KEY)
        .agg(F.min(F.struct("market_order", "feed_id", "entry_pos")).alias("first"))
    )
    # Each track now has one row per market and week, so the collected lists stay small.
    sorted_occurrences = F.sort_array(F.collect_list(F.struct("first", "chart_market")))
    return (
        first_occurrences_df.groupBy("track_id", "snapshot_date")
        .agg(sorted_occurrences["chart_market"].alias("markets"))
        .select("snapshot_date", F.posexplode("markets").alias("turn", "chart_market"))
        .groupBy(*MARKET_WEEK_KEY)
        .agg(
            F.count("*").alias("charted_tracks"),
            F.count_if(F.col("turn") == 0).alias("kept_tracks"),
        )
        .withColumn("lost_share", 1 - F.col("kept_tracks") / F.col("charted_tracks"))
    )


def find_name_variants(fact: DataFrame) -> DataFrame:
    """Map artist name variants (case, whitespace, Unicode form) to their most common spelling."""
    name_counts_df = written(
        fact.groupBy("artist_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("match_key", name_key(F.col("artist_name")))
    )
    most_common_name = F.min(F.struct(-F.col("row_count"), "artist_name"))[
        "artist_name"
    ]
    canonical_names_df = (
        name_counts_df.filter(F.col("match_key") != "")
        .groupBy("match_key")
        .agg(most_common_name.alias("main_name"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    variants_df = salted_join(name_counts_df, canonical_names_df, ["match_key"])
    return variants_df.select("artist_name", "match_key", "main_name", "row_count")
