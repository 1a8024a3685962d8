"""Dashboard KPIs and six chart aggregations, computed from the filtered fact table.

Charts exclude rows with a null grouping key and count non-null track names rather than rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.frames import union_all
from chartmill.operators.ordering import top_counts

# Number of bars, slices or bins in each chart.
TOP_ARTISTS = 15
TOP_GENRES = 10
TOP_MARKET_GENRES = 20
AGE_BINS = 20


def round_mean_age(mean_age: Column) -> Column:
    """Round a mean age to an integer for display, using half-even rounding."""
    return F.bround(mean_age).cast("bigint")


def compute_kpis(fact: DataFrame) -> DataFrame:
    """Return one row of KPIs: row count, distinct counts, mean age and new release count.

    Distinct counts cover track names, artists and genres. A KPI is null if its source column is
    missing, except for `total_tracks`, which falls back to the row count.
    """
    row_count = F.count("*")
    null_metric = F.lit(None).cast("bigint")

    def agg_if_present(
        column: str, agg_fn: Callable[[Column], Column], default: Column = null_metric
    ) -> Column:
        return agg_fn(F.col(column)) if column in fact.columns else default

    def count_distinct_with_null(value: Column) -> Column:
        return F.count_distinct(value) + (row_count > F.count(value)).cast("bigint")

    def count_new_releases(category: Column) -> Column:
        return F.count_if(category == "new_release")

    return fact.agg(
        row_count.alias("row_count"),
        agg_if_present("track_name", count_distinct_with_null, default=row_count).alias(
            "total_tracks"
        ),
        agg_if_present("artist_name", count_distinct_with_null).alias("unique_artists"),
        agg_if_present("track_genre", F.count_distinct).alias("genres"),
        agg_if_present(
            "days_since_release", lambda age: round_mean_age(F.avg(age))
        ).alias("avg_days"),
        agg_if_present("release_category", count_new_releases).alias("new_releases"),
    )


def get_top_artists(fact: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """Return the top `k` artists by track count across all markets."""
    return _get_top_groups(fact, ["artist_name"], k).drop("top_total")


def get_top_genres(fact: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Return the top `k` genres, each with its share of the top-`k` total for the pie chart."""
    share = F.try_divide("tracks", "top_total").alias("share")
    return _get_top_groups(fact, ["track_genre"], k).select(
        "track_genre", "tracks", share, "place"
    )


def get_top_market_genres(fact: DataFrame, k: int = TOP_MARKET_GENRES) -> DataFrame:
    """Return the top `k` (market, genre) pairs, ranked globally rather than per market."""
    return _get_top_groups(fact, ["chart_market", "track_genre"], k).drop("top_total")


def count_categories_by_market(fact: DataFrame) -> DataFrame:
    """Count tracks per release category and market."""
    return _count_tracks(fact, ["release_category", "chart_market"])


def price_tiers(fact: DataFrame) -> DataFrame:
    """Count tracks per price tier."""
    return _count_tracks(fact, ["price_tier"])


def age_histogram(fact: DataFrame, num_bins: int = AGE_BINS) -> DataFrame:
    """Count release ages in `num_bins` equal-width bins from min to max, omitting empty bins."""
    age_counts = (
        fact.groupBy(F.col("days_since_release").cast("bigint").alias("age")).agg(
            F.count("days_since_release").alias("tracks")
        )
        # Null ages have a count of 0. Filtering on the count stops it being pruned from the
        # subquery below, which can then reuse this shuffle instead of rescanning the fact table.
        .filter(F.col("tracks") > 0)
    )
    bounds = age_counts.agg(
        F.struct(F.min("age").alias("low"), F.max("age").alias("high"))
    )
    min_age = F.col("bounds.low")
    age_range = F.col("bounds.high") - F.col("bounds.low")
    bin_index = F.call_function(
        "div", num_bins * (F.col("age") - min_age), F.greatest(age_range, F.lit(1))
    )
    return (
        age_counts.withColumn("bounds", bounds.scalar())
        .withColumn("bin", F.least(bin_index + 1, F.lit(num_bins)).cast("int"))
        .groupBy(
            "bin",
            (min_age + (F.col("bin") - 1) * age_range / num_bins).alias("bin_low"),
            (min_age + F.col("bin") * age_range / num_bins).alias("bin_high"),
        )
        .agg(F.sum("tracks").alias("tracks"))
    )


def build_page(fact: DataFrame) -> DataFrame:
    """Return all page metrics as (panel, label, sublabel, amount) rows. Cache `fact` first."""
    kpis = compute_kpis(fact)
    unpivoted_kpis = kpis.unpivot([], kpis.columns, "figure", "tracks")
    return union_all(
        [
            _build_panel("kpi", unpivoted_kpis, "figure"),
            _build_panel("top_artists", get_top_artists(fact), "artist_name"),
            _build_panel("top_genres", get_top_genres(fact), "track_genre"),
            _build_panel(
                "market_genres",
                get_top_market_genres(fact),
                "chart_market",
                "track_genre",
            ),
            _build_panel(
                "release_mix",
                count_categories_by_market(fact),
                "release_category",
                "chart_market",
            ),
            _build_panel("price_tiers", price_tiers(fact), "price_tier"),
            _build_panel("age_histogram", age_histogram(fact), "bin"),
        ]
    )


def sort_for_display(page: DataFrame) -> DataFrame:
    """Sort a page: KPIs first, the histogram by bin and other charts by descending amount."""
    panel = F.col("panel")
    age_bin = F.when(panel == "age_histogram", F.col("label").try_cast("int"))
    return page.orderBy(
        panel != "kpi", panel, age_bin, F.desc("amount"), "label", "sublabel"
    )


def _count_tracks(fact: DataFrame, keys: list[str]) -> DataFrame:
    return (
        fact.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("track_name").alias("tracks"))
    )


def _get_top_groups(fact: DataFrame, keys: list[str], k: int) -> DataFrame:
    return top_counts(_count_tracks(fact, keys), keys, "tracks", k)


def _build_panel(
    name: str, df: DataFrame, label_col: str, sublabel_col: str | None = None
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        F.col(label_col).cast("string").alias("label"),
        (F.col(sublabel_col) if sublabel_col else F.lit(None))
        .cast("string")
        .alias("sublabel"),
        F.col("tracks").alias("amount"),
    )
