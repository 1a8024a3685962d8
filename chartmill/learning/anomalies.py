"""Per-chart anomaly detection for spotting faulty feeds or manipulation.

Each chart's baseline for a metric is estimated from the median and quartiles, which are robust
to outliers, unlike the mean. Baselines for charts with little history are shrunk toward the
pooled baseline of all charts, so that every observation can be scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.charts import compute_weekly_movement
from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.operators.frames import union_all
from chartmill.operators.skew import salted_join
from chartmill.schemas import CHART_WEEK_KEY, ENTRY_KEY
from chartmill.sources.scratch import written

# Standard threshold for median-based z-scores (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5
# A series with at least this many observations is scored against its own history only.
MIN_OBSERVATIONS = 6

# Distance from a normal distribution's median to either quartile, in standard deviations.
NORMAL_QUARTILE = 0.6745

# Tracks at the top can only fall and those at the bottom only climb, so rank jumps get a separate
# baseline for each zone of this many ranks.
RANKS_PER_ZONE = 10

SERIES_KEY = ["chart_id", "metric", "zone"]


def find_anomalies(
    entries: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Fit per-chart baselines from the entries and return the outlying observations."""
    observations = written(compute_observations(entries))
    return flag_outliers(observations, fit_baselines(observations), threshold)


def compute_observations(entries: DataFrame) -> DataFrame:
    """Return one row per `metric` and its `observed` value for each fetch, chart week or track.

    - Per fetch (`feed_id`): entry count, shares of incomplete and duplicate entries, mean price.
    - Per week: turnover, the share of tracks that were not on the chart the previous week.
    - Per track (`track_id`): rank_jump, the positions gained since the previous week.

    `noise` is the minimum spread used to score an observation. Without this floor, any change
    would be flagged on a chart whose history has zero variance.
    """
    ranks = written(
        compute_weekly_movement(entries).select(
            *CHART_WEEK_KEY, "track_id", "chart_rank", "previous_rank"
        )
    )
    observations = union_all(
        [
            _compute_fetch_metrics(entries),
            _compute_turnover(ranks),
            _compute_rank_jumps(ranks),
        ]
    )
    return observations.dropna(subset="observed")


def fit_baselines(observations: DataFrame) -> DataFrame:
    """Estimate the `expected` value of each series and its spread `below` and `above`.

    Short series are shrunk toward the pooled baseline of all charts, and their spread widens with
    the difference between the series and pooled medians.
    """
    metric_key = ["metric", "zone"]
    series_stats = F.col("own")
    pooled_stats = F.col("pool")
    pooled_baselines = written(
        observations.groupBy(*metric_key).agg(_baseline_stats().alias("pool"))
    )
    series_baselines = observations.groupBy(*SERIES_KEY).agg(
        _baseline_stats().alias("own"), F.count("*").alias("count")
    )
    # The pooled spread includes between-chart variance, so its weight must decay quickly.
    shortfall_ratio = F.greatest(F.lit(0), MIN_OBSERVATIONS - F.col("count")) / (
        MIN_OBSERVATIONS - 1
    )
    weight = 1 - shortfall_ratio * shortfall_ratio
    extra_spread = F.sqrt(weight * (1 - weight)) * F.abs(
        series_stats["expected"] - pooled_stats["expected"]
    )

    def blend_stat(name: str) -> Column:
        return weight * series_stats[name] + (1 - weight) * pooled_stats[name]

    return salted_join(
        series_baselines, pooled_baselines, metric_key, spread_by=["chart_id"]
    ).select(
        *SERIES_KEY,
        blend_stat("expected").alias("expected"),
        *((blend_stat(side) + extra_spread).alias(side) for side in ("below", "above")),
    )


def flag_outliers(
    observations: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Return observations whose `score` (deviation / spread) is at least `threshold` in magnitude."""
    deviation = F.col("observed") - F.col("expected")
    spread = F.greatest(
        F.when(deviation > 0, F.col("above")).otherwise(F.col("below")), "noise"
    )
    return (
        salted_join(observations, baselines, SERIES_KEY)
        .withColumn("score", deviation / spread)
        .filter(F.abs("score") >= threshold)
        .select(
            *CHART_WEEK_KEY,
            "feed_id",
            "track_id",
            "metric",
            "observed",
            "expected",
            "score",
        )
    )


def _baseline_stats() -> Column:
    """Aggregate a group into its median (`expected`) and its spread `below` and `above`."""
    quartiles = F.percentile_approx("observed", [0.25, 0.5, 0.75], 1_000)
    q1, median, q3 = (quartiles[index] for index in range(3))
    # Small-sample quartiles are often close by chance, so widen the spread for short histories.
    scale = (1 + 2 / F.sqrt(F.count("*"))) / NORMAL_QUARTILE
    return F.struct(
        median.alias("expected"),
        ((median - q1) * scale).alias("below"),
        ((q3 - median) * scale).alias("above"),
    )


def _metric_struct(
    name: str, observed: Column, noise: Column | float, zone: Column | int = 0
) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        F.lit(zone).cast("bigint").alias("zone"),
        observed.cast("double").alias("observed"),
        F.lit(noise).cast("double").alias("noise"),
    )


def _share_metric(name: str, numerator: Column) -> Column:
    """Aggregate a share of a group's rows, using the standard error of a 10% share as `noise`."""
    return _metric_struct(
        name, numerator / F.count("*"), F.sqrt(0.1 * 0.9 / F.count("*"))
    )


def _compute_fetch_metrics(entries: DataFrame) -> DataFrame:
    is_incomplete = F.expr(
        "track_id IS NULL OR track_name IS NULL OR artist_name IS NULL"
    )
    metrics = F.array(
        _metric_struct("entries", F.count("*"), noise=2),
        _share_metric("incomplete_share", F.count_if("incomplete")),
        _share_metric(
            "repeated_share", F.count("track_id") - F.count_distinct("track_id")
        ),
        _metric_struct(
            "mean_price", F.avg("price"), noise=0.05 + 0.05 * F.abs(F.avg("price"))
        ),
    )
    return (
        entries.select(
            *CHART_WEEK_KEY,
            *ENTRY_KEY,
            "track_id",
            "price",
            is_incomplete.alias("incomplete"),
        )
        .distinct()
        .groupBy(*CHART_WEEK_KEY, "feed_id")
        .agg(metrics.alias("metrics"))
        .select(*CHART_WEEK_KEY, "feed_id", F.inline("metrics"))
    )


def _compute_turnover(ranks: DataFrame) -> DataFrame:
    """Compute turnover for consecutive weeks only, since high turnover is expected after a gap."""
    previous_date = F.lag("snapshot_date").over(
        Window.partitionBy("chart_id").orderBy("snapshot_date")
    )
    return (
        ranks.groupBy(*CHART_WEEK_KEY)
        .agg(
            _share_metric("turnover", F.count("*") - F.count("previous_rank")).alias(
                "turnover"
            )
        )
        .withColumn("days", F.datediff("snapshot_date", previous_date))
        .filter(F.col("days") == DAYS_PER_WEEK)
        .select(*CHART_WEEK_KEY, "turnover.*")
    )


def _compute_rank_jumps(ranks: DataFrame) -> DataFrame:
    previous_rank = F.col("previous_rank")
    jump = _metric_struct(
        "rank_jump",
        previous_rank - F.col("chart_rank"),
        2,
        F.ceil(previous_rank / RANKS_PER_ZONE),
    )
    return ranks.withColumn("jump", jump).select(*CHART_WEEK_KEY, "track_id", "jump.*")
