"""Dashboard queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.dashboard import filters, panels, precompute
from chartmill.dashboard.filters import DEFAULT_SELECTION, Selection
from chartmill.dashboard.serving import Dashboard, HeldRows, compute_market_freshness
from chartmill.operators.frames import max_subquery
from chartmill.plans import relations
from chartmill.plans.marts import fact_rows
from chartmill.sources.scratch import checkpoint_reliably, new_scratch_path
from chartmill.sources.tables import read_table
from chartmill.sources.warehouse import Warehouse

# Default selections and search pattern for the list queries.
US_MARKET = Selection(market="us")
NEW_US_POP = Selection(market="us", genre="Glow Pop", category="new_release")
SAVED_SEARCH = "écho|^dj |folk$"


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the market, genre and release category filters."""
    return filters.get_filter_choices(_load_filtered_fact(spark, data_dir))


def filter_tracks(
    spark: SparkSession, data_dir: str, selection: Selection = NEW_US_POP
) -> DataFrame:
    """Return the track list filtered by market, genre and release category."""
    return filters.select_track_list_columns(
        _load_filtered_fact(spark, data_dir, selection)
    )


def search_tracks(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    pattern: str = SAVED_SEARCH,
) -> DataFrame:
    """Return tracks whose title, artist or genre matches a case-insensitive regex."""
    return filters.select_track_list_columns(
        filters.search(_load_filtered_fact(spark, data_dir, selection), pattern)
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the KPIs: row, title, artist, genre and new release counts, and mean release age."""
    return panels.compute_kpis(_load_filtered_fact(spark, data_dir, selection))


def top_artists(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """The 15 artists with the most charting rows."""
    return panels.get_top_artists(_load_filtered_fact(spark, data_dir, selection))


def genre_share(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top 10 genres, each with its share of the top-10 total."""
    return panels.get_top_genres(_load_filtered_fact(spark, data_dir, selection))


def top_market_genres(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top 20 (market, genre) pairs by track count."""
    return panels.get_top_market_genres(_load_filtered_fact(spark, data_dir, selection))


def release_mix(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count new, recent and catalogue tracks in each market."""
    return panels.count_categories_by_market(
        _load_filtered_fact(spark, data_dir, selection)
    )


def price_tier_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count tracks in the free, standard and premium price tiers."""
    return panels.price_tiers(_load_filtered_fact(spark, data_dir, selection))


def release_age_histogram(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute a histogram of days since release with 20 equal-width bins."""
    return panels.age_histogram(_load_filtered_fact(spark, data_dir, selection))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every combination of the three filters."""
    return precompute.build_kpi_cube(_load_filtered_fact(spark, data_dir))


def top_artists_per_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artists for every combination of the three filters."""
    return precompute.build_top_artists_cube(_load_filtered_fact(spark, data_dir))


def selection_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each user's filters, and those also matching their search."""
    selections = read_table(spark, data_dir, "dashboard_selections")
    return precompute.count_selection_results(
        _load_filtered_fact(spark, data_dir), selections
    )


def dashboard_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cached fact table freshness before and after the latest load replaces earlier ones."""
    raw_tracks = read_table(spark, data_dir, "raw_tracks")
    is_latest_load = F.col("loaded_at") == max_subquery(raw_tracks, "loaded_at")
    warehouse = Warehouse.scratch(spark)

    def snapshot_freshness(phase: str, cached_fact: HeldRows) -> DataFrame:
        return checkpoint_reliably(
            compute_market_freshness(cached_fact.rows).select(
                F.lit(phase).alias("phase"), "*"
            )
        )

    warehouse.replace_table(
        relations.TRACK_FACT, fact_rows(raw_tracks.filter(~is_latest_load))
    )
    with HeldRows.of_table(warehouse, relations.TRACK_FACT) as cached_fact:
        before = snapshot_freshness("before", cached_fact)
        warehouse.replace_table(
            relations.TRACK_FACT, fact_rows(raw_tracks.filter(is_latest_load))
        )
        cached_fact.reload()
        return before.unionByName(snapshot_freshness("after", cached_fact))


def _load_filtered_fact(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return selection.tracks(fact_rows(read_table(spark, data_dir, "raw_tracks")))
