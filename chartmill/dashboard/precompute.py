"""Precomputed aggregates for many filter selections, so changing a filter needs no fact scan.

In these results, a null in a filter column represents 'All'.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.dashboard.filters import ALL, FILTER_COLUMNS, matches_any_column
from chartmill.dashboard.panels import TOP_ARTISTS, round_mean_age
from chartmill.functions.text import is_valid_pattern
from chartmill.operators.frames import union_all
from chartmill.operators.ordering import top_per_group
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

# Limited by the 64-bit mask that records which patterns are requested for each cube cell.
PATTERNS_PER_PASS = 64
TEXT_SEARCH_COLUMNS = ("track_name", "artist_name")


def explode_selections(
    rows: DataFrame, columns: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Explode each row into one row per matching selection: its value and 'All' for each column.

    Aggregate first to limit the fan-out. Unlike CUBE, a null value is counted under 'All' only.
    """
    for column in columns:
        filter_values = F.when(F.col(column).isNotNull(), F.array(column, F.lit(None)))
        rows = rows.withColumn(column, F.explode_outer(filter_values))
    return rows


def build_kpi_cube(fact: DataFrame) -> DataFrame:
    """Compute exact KPIs for every non-empty selection."""
    partial_sums = fact.groupBy(
        *FILTER_COLUMNS, F.col("track_genre").alias("genre")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("days_since_release").alias("days"),
        F.count("days_since_release").alias("known_ages"),
        F.count_if(F.col("release_category") == "new_release").alias("new"),
    )

    def sum_distinct_counts(column: str) -> Column:
        return F.sum(F.when(F.col("kind") == column, F.col("count")).otherwise(0))

    return (
        union_all(
            [
                explode_selections(partial_sums),
                _compute_partial_distinct_counts(fact, ["track_name", "artist_name"]),
            ]
        )
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_distinct_counts("track_name").alias("total_tracks"),
            sum_distinct_counts("artist_name").alias("unique_artists"),
            F.count_distinct("genre").alias("genres"),
            round_mean_age(F.try_divide(F.sum("days"), F.sum("known_ages"))).alias(
                "avg_days"
            ),
            F.sum("new").alias("new_releases"),
        )
    )


def _compute_partial_distinct_counts(fact: DataFrame, columns: list[str]) -> DataFrame:
    """Compute partial counts that sum to each column's distinct count per selection.

    Values are grouped by `footprint`, the small set of (market, category) pairs they occur in.
    Only those sets, rather than individual values, are then exploded by market and category.
    """
    market_category_cols = ["chart_market", "release_category"]
    values = fact.unpivot(list(FILTER_COLUMNS), columns, "kind", "value").dropna(
        subset="value"
    )
    partial_counts = (
        explode_selections(values, ["track_genre"])
        .groupBy("value", "kind", "track_genre")
        .agg(
            F.sort_array(F.collect_set(F.struct(*market_category_cols))).alias(
                "footprint"
            )
        )
        .groupBy("kind", "track_genre", "footprint")
        .count()
    )
    return explode_selections(
        partial_counts.select("*", F.inline("footprint")), market_category_cols
    ).distinct()


def build_top_artists_cube(fact: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """Return the top `k` artists by row count for every non-empty selection."""
    # Repartition by artist first so that the 8x exploded counts are never shuffled.
    group_cols = [*FILTER_COLUMNS, "artist_name"]
    base_counts = fact.groupBy(*group_cols).count().repartition("artist_name")
    counts = (
        explode_selections(base_counts)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("tracks"))
    )
    top_artists = top_per_group(
        counts, FILTER_COLUMNS, [F.desc("tracks"), "artist_name"], k
    )
    return top_artists.select(*FILTER_COLUMNS, "place", "artist_name", "tracks")


def count_selection_results(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """Count the rows matching each selection's filters, and those also matching its search.

    The fact table is grouped into (market, genre, category) cube cells, which are equi-joined to
    the selections. Each cell is searched once per distinct requested pattern, however many users
    request it. `listed_rows` is null for an invalid pattern.
    """
    # Struct equality is null-safe, so 'All' can be part of a join key.
    filters, cell = (
        F.struct(*FILTER_COLUMNS).alias(name) for name in ("filters", "cell")
    )
    pattern = F.col("pattern")
    query_key = ["filters", "pattern"]
    queries = (
        selections.withColumnRenamed("genre", "track_genre")
        .replace(ALL, None, list(FILTER_COLUMNS))
        .select(
            "selection_id",
            filters,
            F.coalesce("search_text", F.lit("")).alias("pattern"),
        )
    )
    cell_counts = written(
        fact.groupBy(*FILTER_COLUMNS).count().withColumn("cell", cell)
    )
    cells_by_filter = explode_selections(cell_counts).select(filters, "cell", "count")
    matches_all_rows = (pattern == "") | matches_any_column(
        pattern, ("cell.track_genre",)
    )
    cell_queries = written(
        salted_join(
            cells_by_filter, queries.select(*query_key).distinct(), ["filters"]
        ).withColumn("lists_all", F.when(is_valid_pattern(pattern), matches_all_rows))
    )
    searches = cell_queries.filter("NOT lists_all").select("cell", "pattern").distinct()
    match_counts = _count_search_matches(
        fact.withColumn("cell", cell), searches, HotKeys(cell_counts, ["cell"], "count")
    )

    cell_match_count = F.when(F.col("lists_all"), F.col("count")).otherwise(
        F.col("found")
    )
    # A cell matches at most eight filter combinations, so this join has no skewed keys.
    query_results = (
        cell_queries.join(match_counts, ["cell", "pattern"], "left")
        .groupBy(*query_key)
        .agg(
            F.sum("count").alias("filtered_rows"), F.sum(cell_match_count).alias("hits")
        )
    )
    listed_rows = F.when(is_valid_pattern(pattern), F.col("hits"))
    return (
        salted_join(queries, query_results, query_key, "left")
        .fillna(0, ["filtered_rows", "hits"])
        .select("selection_id", "filtered_rows", listed_rows.alias("listed_rows"))
    )


def _count_search_matches(
    fact: DataFrame, searches: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count rows matching on title or artist per `cell` and `pattern`, testing duplicates once.

    Spark recompiles a column-valued regex for every row. To avoid that, patterns are collected to
    the driver in batches and evaluated as literals, with one pass over the texts per batch.
    """
    texts = written(fact.groupBy("cell", *TEXT_SEARCH_COLUMNS).count())
    patterns = (
        row.pattern for row in searches.select("pattern").distinct().toLocalIterator()
    )
    batch_results = [searches.limit(0).withColumn("found", F.lit(0).cast("bigint"))]
    while batch := list(islice(patterns, PATTERNS_PER_PASS)):
        batch_results.append(
            written(_found_in_one_pass(texts, searches, batch, hot_keys))
        )
    return union_all(batch_results)


def _found_in_one_pass(
    texts: DataFrame, searches: DataFrame, patterns: list[str], hot_keys: HotKeys
) -> DataFrame:
    pattern_index = (F.array_position(F.lit(patterns), F.col("pattern")) - 1).cast(
        "int"
    )
    pattern_masks = (
        searches.select("cell", pattern_index.alias("number"))
        .filter(F.col("number") >= 0)
        .groupBy("cell")
        .agg(F.bit_or(F.expr("shiftleft(1L, number)")).alias("asked"))
    )
    matched_patterns = (
        F.when(
            (F.bit_get("asked", F.lit(i)) == 1)
            & matches_any_column(F.lit(pattern), TEXT_SEARCH_COLUMNS),
            pattern,
        )
        for i, pattern in enumerate(patterns)
    )
    return (
        salted_join(
            texts, pattern_masks, ["cell"], hot=hot_keys, spread_by=TEXT_SEARCH_COLUMNS
        )
        .withColumn("pattern", F.explode(F.array_compact(F.array(*matched_patterns))))
        .groupBy("cell", "pattern")
        .agg(F.sum("count").alias("found"))
    )
