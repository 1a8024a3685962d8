"""Market trends and cross-market comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.charts import count_entries, filter_with_track_id
from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.functions.tracks import HOME_MARKETS, best_rank
from chartmill.operators.ordering import top_per_group
from chartmill.operators.sizes import estimate_grouping_tasks
from chartmill.operators.skew import salted_join
from chartmill.plans.load import CHART_SIZE
from chartmill.schemas import MARKET_WEEK_KEY
from chartmill.sources.scratch import written


def build_combined_charts(
    entries: DataFrame, chart_size: int = CHART_SIZE
) -> DataFrame:
    """Build one weekly chart per market, ranking tracks by chart count and then by mean rank."""
    # A chart rarely lists a track twice, so map-side aggregation would hold a whole input split
    # in memory without reducing the shuffle. Repartition first so both aggregations share one.
    totals = (
        filter_with_track_id(entries)
        .repartition(estimate_grouping_tasks(entries), *MARKET_WEEK_KEY, "track_id")
        .groupBy(*MARKET_WEEK_KEY, "track_id", "chart_id")
        .agg(best_rank().alias("chart_rank"))
        .groupBy(*MARKET_WEEK_KEY, "track_id")
        .agg(F.count("*").alias("charts"), F.sum("chart_rank").alias("rank_sum"))
    )
    order_by = [F.desc("charts"), "rank_sum", "track_id"]
    mean_rank = (F.col("rank_sum") / F.col("charts")).alias("mean_rank")
    top_tracks = top_per_group(totals, MARKET_WEEK_KEY, order_by, chart_size)
    return top_tracks.select(*MARKET_WEEK_KEY, "place", "track_id", "charts", mean_rank)


def compute_genre_shares(entries: DataFrame) -> DataFrame:
    """Compute each genre's current, previous-week and rolling four-week share of market entries."""
    genre_entries = entries.withColumn("genre", F.trim("genre")).dropna(subset="genre")
    counts = written(count_entries(genre_entries, [*MARKET_WEEK_KEY, "genre"]))

    def add_window_sums(
        df: DataFrame, partition_by: list[str], column: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(F.unix_date("snapshot_date"))
        previous_week_sum = F.sum(column).over(
            window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
        )
        rolling_sum = F.sum(column).over(window.rangeBetween(-3 * DAYS_PER_WEEK, 0))
        return df.withColumns(
            {f"{column}_before": previous_week_sum, f"{column}_4w": rolling_sum}
        )

    totals = counts.groupBy(*MARKET_WEEK_KEY).agg(F.sum("entries").alias("total"))
    return salted_join(
        add_window_sums(counts, ["chart_market", "genre"], "entries"),
        add_window_sums(totals, ["chart_market"], "total"),
        MARKET_WEEK_KEY,
    ).select(
        *MARKET_WEEK_KEY,
        "genre",
        "entries",
        (F.col("entries") / F.col("total")).alias("share"),
        (F.coalesce("entries_before", F.lit(0)) / F.col("total_before")).alias(
            "previous_share"
        ),
        (F.col("entries_4w") / F.col("total_4w")).alias("share_4w"),
    )


def shared_tracks(entries: DataFrame) -> DataFrame:
    """Compute shared and exclusive track counts and Jaccard similarity per week and market pair.

    Tracks are pre-aggregated by the set of markets that they chart in, so pairs are generated per
    distinct set rather than per track.
    """
    market_set_counts = written(
        filter_with_track_id(entries)
        .groupBy("snapshot_date", "track_id")
        .agg(F.sort_array(F.collect_set("chart_market")).alias("markets"))
        .groupBy("snapshot_date", "markets")
        .count()
    )
    pair_key = ["snapshot_date", "market_a", "market_b"]
    shared_counts = (
        _explode_market_pairs(market_set_counts, "markets", "market_a", "market_b")
        .groupBy(*pair_key)
        .agg(F.sum("count").alias("shared"))
    )
    market_sizes = (
        market_set_counts.withColumn("market", F.explode("markets"))
        .groupBy("snapshot_date", "market")
        .agg(F.sum("count").alias("tracks"))
        .groupBy("snapshot_date")
        .agg(F.sort_array(F.collect_list(F.struct("market", "tracks"))).alias("sizes"))
    )
    overlap = F.coalesce("shared", F.lit(0))
    size_a = F.col("a.tracks")
    size_b = F.col("b.tracks")
    return (
        _explode_market_pairs(market_sizes, "sizes", "a", "b")
        .withColumns({"market_a": F.col("a.market"), "market_b": F.col("b.market")})
        .join(shared_counts, pair_key, "left")
        .select(
            *pair_key,
            overlap.alias("shared_tracks"),
            (size_a - overlap).alias("only_a"),
            (size_b - overlap).alias("only_b"),
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
        )
    )


def find_crossovers(
    entries: DataFrame, markets: tuple[str, str] = HOME_MARKETS
) -> DataFrame:
    """Find which of two markets each track charted in first, and the lag between its debuts."""
    market_a, market_b = markets

    def min_in_market(market: str, value: Column) -> Column:
        return F.min(F.when(F.col("chart_market") == market, value))

    lag_days = F.datediff(f"{market_b}_first", f"{market_a}_first")
    origin = (
        F.when(F.col(f"{market_b}_first").isNull(), f"{market_a}_only")
        .when(F.col(f"{market_a}_first").isNull(), f"{market_b}_only")
        .when(lag_days > 0, f"{market_a}_first")
        .when(lag_days < 0, f"{market_b}_first")
        .otherwise("same_week")
    )
    return (
        filter_with_track_id(entries)
        .filter(F.col("chart_market").isin(market_a, market_b))
        .groupBy("track_id")
        .agg(
            *(
                min_in_market(name, F.col("snapshot_date")).alias(f"{name}_first")
                for name in markets
            ),
            *(
                min_in_market(name, F.col("entry_pos") + 1).alias(f"{name}_best")
                for name in markets
            ),
        )
        .withColumns({"lag_days": lag_days, "origin": origin})
    )


def _explode_market_pairs(
    df: DataFrame, markets_column: str, left_alias: str, right_alias: str
) -> DataFrame:
    """Explode a sorted array of markets into one row per pair. Assumes the array is small."""
    remaining_markets = F.slice(
        markets_column, F.col("index") + 2, F.size(markets_column)
    )
    exploded = df.select("*", F.posexplode(markets_column).alias("index", left_alias))
    return exploded.withColumn(right_alias, F.explode(remaining_markets))
