"""Forecasts of next week's chart exits and the ranks of the remaining tracks.

For evaluation, the archive's latest week is held out. It is removed before feature engineering
to prevent leakage, and is used only as ground truth for the predictions.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.charts import (
    chart_ranks,
    filter_with_track_id,
    get_latest_week,
)
from chartmill.functions.times import DAYS_PER_WEEK
from chartmill.learning.scoring import Score, ScoredResult, report_score
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.schemas import CHART_WEEK_KEY
from chartmill.sources.scratch import written

LISTING_KEY = ["chart_id", "track_id"]

# Light regularization keeps the fits stable when a short history makes features collinear.
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class HoldoutSplit:
    """Training listings, listings from the week before the holdout, and the actual holdout ranks."""

    training: DataFrame
    current: DataFrame
    outcomes: DataFrame


def predict_next_week(entries: DataFrame) -> DataFrame:
    """Predict each latest-week listing's exit probability, and its next rank if it remains."""
    listings = _build_listing_features(filter_with_track_id(entries))
    training = listings.filter("has_outcome")
    return listings.filter(F.col("snapshot_date") == get_latest_week(entries)).select(
        *LISTING_KEY,
        F.date_add("snapshot_date", DAYS_PER_WEEK).alias("forecast_week"),
        "chart_rank",
        _fit_exit_model(training).alias("exit_probability"),
        _fit_rank_model(training).alias("predicted_rank"),
    )


def predict_exits(entries: DataFrame) -> ScoredResult:
    """Predict each track's chart exit probability for the latest week, evaluated by ROC AUC."""
    split = hold_out_latest_week(entries)
    fetched_charts = split.outcomes.select("chart_id").distinct()
    predictions = written(
        salted_join(split.current, fetched_charts, ["chart_id"], "left_semi")
        .join(split.outcomes, LISTING_KEY, "left")
        .select(
            *LISTING_KEY,
            "chart_rank",
            F.col("actual_rank").isNull().alias("exited"),
            _fit_exit_model(split.training).alias("exit_probability"),
        )
    )
    row_count, exit_count = predictions.agg(F.count("*"), F.count_if("exited")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="exit_probability")
    labelled = predictions.withColumn("label", F.col("exited").cast("double"))
    auc = evaluator.evaluate(labelled) if 0 < exit_count < row_count else None
    return report_score(
        predictions, Score("chart exits", "area under ROC", row_count, auc, 0.5)
    )


def forecast_ranks(entries: DataFrame) -> ScoredResult:
    """Forecast the latest week's ranks for remaining tracks, scored against a no-change baseline."""
    split = hold_out_latest_week(entries)
    predictions = written(
        split.current.join(split.outcomes, LISTING_KEY).select(
            *LISTING_KEY,
            F.col("chart_rank").alias("previous_rank"),
            "actual_rank",
            _fit_rank_model(split.training).alias("predicted_rank"),
        )
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_rank"), 2)))

    metrics = predictions.agg(
        F.count("*"), rmse("predicted_rank"), rmse("previous_rank")
    ).first()
    return report_score(
        predictions, Score("rank forecast", "root mean squared error", *metrics)
    )


def hold_out_latest_week(entries: DataFrame) -> HoldoutSplit:
    """Split the archive by time, holding out the latest week for evaluation."""
    latest_week = get_latest_week(entries)
    listings = _build_listing_features(
        filter_with_track_id(entries).filter(F.col("snapshot_date") < latest_week)
    )
    outcomes = chart_ranks(entries.filter(F.col("snapshot_date") == latest_week))
    return HoldoutSplit(
        training=listings.filter("has_outcome"),
        current=listings.filter(
            F.col("snapshot_date") == F.date_sub(latest_week, DAYS_PER_WEEK)
        ),
        outcomes=outcomes.select(
            *LISTING_KEY, F.col("chart_rank").alias("actual_rank")
        ),
    )


def _build_listing_features(history: DataFrame) -> DataFrame:
    """Materialize each listing with its rank history features and its rank the following week."""
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("snapshot_date")
    next_week = F.date_add("snapshot_date", DAYS_PER_WEEK)
    is_listed_next_week = F.lead("snapshot_date").over(listing_window) == next_week
    ranks = written(chart_ranks(history))
    listings = ranks.withColumns(
        {
            "last_rank": F.lag("chart_rank").over(listing_window),
            "peak_rank": F.min("chart_rank").over(listing_window),
            "mean_rank": F.avg("chart_rank").over(listing_window),
            "weeks": F.count("*").over(listing_window),
            "next_rank": F.when(
                is_listed_next_week, F.lead("chart_rank").over(listing_window)
            ),
        }
    )
    # A listing has no training label if its chart was not fetched the following week.
    next_fetch_date = F.lead("snapshot_date").over(
        Window.partitionBy("chart_id").orderBy("snapshot_date")
    )
    chart_weeks = written(
        ranks.groupBy(*CHART_WEEK_KEY)
        .count()
        .withColumn("has_outcome", next_fetch_date == next_week)
    )
    hot_keys = HotKeys(chart_weeks, CHART_WEEK_KEY, weight="count")
    return written(
        salted_join(listings, chart_weeks.drop("count"), CHART_WEEK_KEY, hot=hot_keys)
    )


def _fit_exit_model(training: DataFrame) -> Column:
    """Fit a logistic regression for exit probability. Fall back to 0.5 without training data."""
    if training.isEmpty():
        return F.lit(0.5)
    estimator = LogisticRegression(family="binomial", regParam=L2_PENALTY, tol=1e-4)
    model = estimator.fit(
        _build_training_examples(training, F.col("next_rank").isNull())
    )
    return 1 / (1 + F.exp(-_linear_model_expr(model)))


def _fit_rank_model(training: DataFrame) -> Column:
    """Fit a linear regression on listings that stayed on the chart. If none did, predict no change."""
    retained = training.filter(F.col("next_rank").isNotNull())
    if retained.isEmpty():
        return F.col("chart_rank").cast("double")
    estimator = LinearRegression(solver="normal", regParam=L2_PENALTY)
    return F.greatest(
        _linear_model_expr(
            estimator.fit(_build_training_examples(retained, F.col("next_rank")))
        ),
        F.lit(1.0),
    )


def _feature_columns() -> list[Column]:
    rank = F.col("chart_rank").cast("double")
    return [
        rank,
        rank * rank,
        F.coalesce(rank - F.col("last_rank"), F.lit(0.0)),
        rank - F.col("peak_rank"),
        rank - F.col("mean_rank"),
        F.log("weeks"),
        (F.col("weeks") == 1).cast("double"),
    ]


def _build_training_examples(listings: DataFrame, label: Column) -> DataFrame:
    features = array_to_vector(F.array(*_feature_columns()))
    return listings.select(
        features.alias("features"), label.cast("double").alias("label")
    )


def _linear_model_expr(
    model: LinearRegressionModel | LogisticRegressionModel,
) -> Column:
    """Convert a fitted linear model to a column expression to avoid building vectors at inference."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return sum(terms, F.lit(model.intercept))
