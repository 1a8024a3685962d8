"""Recommends tracks for each chart based on recent listings in similar charts.

Charts are grouped into overlapping neighborhoods by MinHash LSH (Das et al., 2007), plus a global
neighborhood of all charts. A track's score in a neighborhood is the recency-weighted share of its
charts that list the track. Its score for a chart is the maximum over the chart's neighborhoods.
No pairwise comparison of charts is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.charts import filter_with_track_id, get_latest_week
from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.learning.scoring import Score, ScoredResult, report_score
from chartmill.operators.minhash import compute_lsh_buckets
from chartmill.operators.ordering import add_row_numbers, top_per_group
from chartmill.operators.sizes import get_shuffle_partitions
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

LISTING_KEY = ["chart_id", "track_id"]

NUM_RECOMMENDATIONS = 10
NEIGHBORHOODS_PER_CHART = 6
ALL_CHARTS = 0

# Decay factor applied to a listing's weight for each week since the track was last on the chart.
WEEKLY_DECAY = 0.3
# Pseudocount added to each neighborhood's size to discount scores based on very few charts.
SMOOTHING_CHARTS = 3

RANKS_PER_BLOCK = 10_000


def recommend_tracks(entries: DataFrame, k: int = NUM_RECOMMENDATIONS) -> ScoredResult:
    """Recommend `k` previously unlisted tracks per chart, evaluated on the held-out latest week.

    The baseline is the number of hits expected from picking such tracks at random.
    """
    entries = filter_with_track_id(entries)
    latest_week = get_latest_week(entries)
    weeks_ago = F.datediff(latest_week, F.max("snapshot_date")) / DAYS_PER_WEEK - 1
    listings = written(
        entries.filter(F.col("snapshot_date") < latest_week)
        .groupBy(*LISTING_KEY)
        .agg(weeks_ago.alias("weeks_ago"))
    )
    charts = written(listings.groupBy("chart_id").agg(F.count("*").alias("listed")))
    holdout = (
        entries.filter(F.col("snapshot_date") == latest_week)
        .select(*LISTING_KEY)
        .distinct()
    )

    top_k = top_per_group(
        _score_candidates(listings, charts, k), ["chart_id"], _score_sort_keys(), k
    )
    recommendations = written(
        top_k.join(holdout.withColumn("entered", F.lit(True)), LISTING_KEY, "left")
        .fillna(False, "entered")
        .select("chart_id", "place", "track_id", "score", "entered")
    )
    cases, hits = recommendations.agg(F.count("*"), F.count_if("entered")).first()
    baseline = _compute_expected_random_hits(listings, charts, holdout, k)
    return report_score(
        recommendations,
        Score("chart recommendations", "hits", cases, float(hits), baseline),
    )


def _score_sort_keys() -> list[Column]:
    return [F.desc("score"), F.asc("track_id")]


def _build_neighborhoods(listings: DataFrame, charts: DataFrame) -> DataFrame:
    track_sets = listings.withColumnsRenamed({"chart_id": "owner", "track_id": "item"})
    lsh_buckets = compute_lsh_buckets(
        track_sets, NEIGHBORHOODS_PER_CHART, hashes_per_band=1
    ).toDF("chart_id", "circle")
    global_bucket = charts.select("chart_id", F.lit(ALL_CHARTS).alias("circle"))
    return written(lsh_buckets.unionByName(global_bucket).join(charts, "chart_id"))


def _score_candidates(listings: DataFrame, charts: DataFrame, k: int) -> DataFrame:
    """Score every unlisted track that could be in a chart's top `k`.

    For a chart with n listed tracks, these all rank in the top n + k of its neighborhoods, so
    truncating there is exact and keeps the cost linear in the size of the history.
    """
    neighborhoods = _build_neighborhoods(listings, charts)
    sizes = neighborhoods.groupBy("circle").agg(F.count("*").alias("charts"))
    hot_charts = HotKeys(charts, ["chart_id"], weight="listed")
    hot_neighborhoods = HotKeys(neighborhoods, ["circle"], weight="listed")
    # Count listings by age and sum the weights in a fixed order, so equal tracks tie exactly.
    weight = F.aggregate(
        F.sort_array(F.collect_list(F.struct("weeks_ago", "count")), asc=False),
        F.lit(0.0),
        lambda acc, age: acc + age["count"] * F.pow(WEEKLY_DECAY, age["weeks_ago"]),
    )
    weights = (
        salted_join(listings, neighborhoods, ["chart_id"], hot=hot_charts)
        .groupBy("circle", "track_id", "weeks_ago")
        .count()
        .groupBy("circle", "track_id")
        .agg(weight.alias("weight"))
    )
    score = (F.col("weight") / (F.col("charts") + SMOOTHING_CHARTS)).alias("score")
    with_sizes = salted_join(weights, sizes, ["circle"], hot=hot_neighborhoods)
    rankings = add_row_numbers(
        with_sizes.select("circle", "track_id", score), ["circle"], _score_sort_keys()
    )

    # Every chart joins to the top ranks of the global neighborhood, which makes those keys hot.
    join_key = ["circle", "place"]
    chart_counts = neighborhoods.groupBy("circle", "listed").count()
    hot_ranks = HotKeys(
        _explode_candidate_ranks(chart_counts, k), join_key, weight="count"
    )
    # Spark's size estimate ignores explode, so without the hint it would broadcast all the ranks.
    candidate_ranks = _explode_candidate_ranks(neighborhoods, k).hint("merge")
    return (
        salted_join(
            candidate_ranks, rankings, join_key, hot=hot_ranks, spread_by=["chart_id"]
        )
        .groupBy(*LISTING_KEY)
        .agg(F.max("score").alias("score"))
        .join(listings, LISTING_KEY, "left")
        .filter(F.col("weeks_ago").isNull())
    )


def _explode_candidate_ranks(df: DataFrame, k: int) -> DataFrame:
    """Explode each row by `place` from 1 to `listed` + `k`, splitting long ranges across tasks."""
    max_rank = F.col("listed") + k
    start = F.col("start")
    end = F.least(start + RANKS_PER_BLOCK - 1, max_rank)
    # Without an explicit count, Spark would coalesce to one partition just before the explode.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_BLOCK)))
        )
        .repartition(num_partitions, *df.columns, "start")
        .withColumn("place", F.explode(F.sequence(start, end)))
    )


def _compute_expected_random_hits(
    listings: DataFrame, charts: DataFrame, holdout: DataFrame, k: int
) -> float:
    tracks = listings.select("track_id").distinct()
    new_listings = holdout.join(listings, LISTING_KEY, "left_anti")
    hot_tracks = HotKeys(holdout, ["track_id"])
    eligible_listings = salted_join(
        new_listings, tracks, ["track_id"], "left_semi", hot_tracks
    )
    hit_probability = F.least(F.lit(1.0), k / (F.col("tracks") - F.col("listed")))
    expected_hits = (
        eligible_listings.groupBy("chart_id")
        .count()
        .join(charts, "chart_id")
        .withColumn("tracks", tracks.agg(F.count("*")).scalar())
        .agg(F.sum(F.col("count") * hit_probability))
    )
    return expected_hits.first()[0] or 0.0
