"""The effect of price cuts on chart rank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.charts import filter_with_track_id
from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.operators.ordering import first_per_key
from chartmill.schemas import CHART_WEEK_KEY, MARKET_WEEK_KEY


def compute_price_cut_effect(entries: DataFrame) -> DataFrame:
    """Compare rank changes after a price cut with a control group, per market and week with cuts.

    Controls are tracks with an unchanged price and the same week, market and previous rank. Both
    groups are aggregated per rank, which avoids a pairwise join. The means include only cuts that
    have controls.
    """
    is_cut = F.col("is_cut")
    rank_after = F.col("rank_after")
    rank_stats = (
        _compute_weekly_transitions(entries)
        .groupBy(*MARKET_WEEK_KEY, "rank_before")
        .agg(
            F.count_if(is_cut).alias("cuts"),
            F.avg(F.when(is_cut, rank_after)).alias("rank_after"),
            F.avg(F.when(~is_cut, rank_after)).alias("expected_rank"),
        )
        .filter(F.col("cuts") > 0)
    )
    matched_cuts = F.when(F.col("expected_rank").isNotNull(), F.col("cuts")).otherwise(
        0
    )
    return rank_stats.groupBy(*MARKET_WEEK_KEY).agg(
        F.sum("cuts").alias("cuts"),
        F.sum(matched_cuts).alias("matched_cuts"),
        *(
            F.try_divide(
                F.sum(matched_cuts * F.col(column)), F.sum(matched_cuts)
            ).alias(column)
            for column in ("rank_before", "rank_after", "expected_rank")
        ),
    )


def _compute_weekly_transitions(entries: DataFrame) -> DataFrame:
    """Return week-over-week rank transitions where the price is positive and did not increase."""
    order_by = ["entry_pos", "feed_id"]
    best_entries = first_per_key(
        filter_with_track_id(entries), ["track_id", *CHART_WEEK_KEY], order_by
    )
    track_window = Window.partitionBy("track_id", "chart_id").orderBy("snapshot_date")
    previous, price = F.col("before"), F.col("price")
    lagged_entry = F.lag(F.struct("snapshot_date", "entry_pos", "price")).over(
        track_window
    )
    return (
        best_entries.withColumn("before", lagged_entry)
        .filter(F.datediff("snapshot_date", previous["snapshot_date"]) == DAYS_PER_WEEK)
        .filter((price > 0) & (price <= previous["price"]))
        .select(
            *MARKET_WEEK_KEY,
            (previous["entry_pos"] + 1).alias("rank_before"),
            (F.col("entry_pos") + 1).alias("rank_after"),
            (price < previous["price"]).alias("is_cut"),
        )
    )
