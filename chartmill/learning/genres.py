"""Naive Bayes classifier that predicts a track's genre from its artist, title and album.

The model is a table of feature and genre pairs, applied with a join. Artist is the strongest
feature and its cardinality grows with the data, so fixed-width vectors would cause collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.charts import filter_with_track_id
from chartmill.functions.text import null_if_empty, performers, normalize_whitespace
from chartmill.learning.scoring import Score, ScoredResult, report_score
from chartmill.operators.frames import max_subquery
from chartmill.operators.ordering import first_per_key
from chartmill.operators.skew import salted_join
from chartmill.schemas import ENTRY_KEY
from chartmill.sources.scratch import written

HOLDOUT_DAYS = 28

# Smoothing pseudocounts per feature type, in tracks that follow the overall genre distribution.
# A single track is strong evidence for its lead artist, but weak evidence for a title token.
PRIOR_PSEUDOCOUNTS = {"lead": 0.2, "guest": 20.0, "title": 50.0, "album": 100.0}

FEATURE_KEY = ["kind", "clue"]


def predict_genres(entries: DataFrame) -> ScoredResult:
    """Predict genres for unlabelled tracks and the holdout set (debuts in the last four weeks)."""
    age_days = F.datediff(max_subquery(entries, "snapshot_date"), "snapshot_date")
    tracks = written(
        first_per_key(
            filter_with_track_id(entries), ["track_id"], ["snapshot_date", *ENTRY_KEY]
        ).select(
            "track_id",
            (age_days < HOLDOUT_DAYS).alias("held_out"),
            null_if_empty(F.trim("genre")).alias("known_genre"),
            "track_name",
            "artist_name",
            "album_name",
        )
    )
    needs_prediction = F.col("held_out") | F.col("known_genre").isNull()
    to_predict = tracks.filter(needs_prediction)
    training = tracks.filter(~needs_prediction)

    genre_counts = written(
        training.groupBy(F.col("known_genre").alias("genre")).count()
    )
    genre_mode = F.min(F.struct(-F.col("count"), "genre"))["genre"]
    majority_genre, majority_count, total_tracks = genre_counts.agg(
        genre_mode, F.max("count"), F.sum("count")
    ).first()
    majority_genre = F.lit(majority_genre).cast("string")

    # Genres with no matching features keep their prior, so among them only the majority class can win.
    beats_majority = F.col("best.log_odds") > F.log(
        F.lit(majority_count).cast("double")
    )
    predictions = written(
        to_predict.join(
            _predict_top_genre(
                to_predict, _fit_log_odds(training, genre_counts, total_tracks or 1)
            ),
            "track_id",
            "left",
        )
        .withColumn(
            "predicted_genre",
            F.when(beats_majority, F.col("best.genre")).otherwise(majority_genre),
        )
        .select("track_id", "held_out", "known_genre", "predicted_genre")
    )

    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("known_genre")).cast("double"))

    metrics = predictions.agg(
        F.count("known_genre"),
        accuracy(F.col("predicted_genre")),
        accuracy(majority_genre),
    )
    return report_score(predictions, Score("genres", "accuracy", *metrics.first()))


def _extract_features(tracks: DataFrame) -> DataFrame:
    """Return one row per track and distinct feature, with its type (`kind`) and value (`clue`)."""

    def normalize(column: str) -> Column:
        return normalize_whitespace(F.lower(column))

    def tokenize(column: str) -> Column:
        return F.array_distinct(
            F.array_remove(F.split(normalize(column), r"[\s\p{P}]+"), "")
        )

    features_by_kind = {
        "lead": F.slice("line_up", 1, 1),
        "guest": F.slice("line_up", 2, F.array_size("line_up")),
        "title": tokenize("track_name"),
        "album": F.array_except(
            tokenize("album_name"), F.coalesce(tokenize("track_name"), F.array())
        ),
    }
    feature_groups = F.array(
        *(
            F.struct(F.lit(kind), features)
            for kind, features in features_by_kind.items()
        )
    )
    return (
        tracks.withColumn("line_up", performers(normalize("artist_name")))
        .select(
            "track_id", "known_genre", F.inline(feature_groups).alias("kind", "clues")
        )
        .select("track_id", "known_genre", "kind", F.explode("clues").alias("clue"))
    )


def _fit_log_odds(
    training: DataFrame, genre_counts: DataFrame, total_tracks: int
) -> DataFrame:
    """Compute each feature's log-odds contribution to every genre it co-occurs with."""
    feature_counts = written(
        _extract_features(training)
        .groupBy(*FEATURE_KEY, F.col("known_genre").alias("genre"))
        .agg(F.count("*").alias("tracks"))
    )
    pseudocount = F.coalesce(
        *(F.when(F.col("kind") == kind, n) for kind, n in PRIOR_PSEUDOCOUNTS.items())
    )
    feature_weight = F.log1p(
        F.col("tracks") / (pseudocount * F.col("count") / total_tracks)
    )
    return salted_join(feature_counts, genre_counts, ["genre"]).select(
        *FEATURE_KEY,
        "genre",
        F.log("count").alias("log_prior"),
        feature_weight.alias("support")
    )


def _predict_top_genre(tracks: DataFrame, model: DataFrame) -> DataFrame:
    # Round so that floating-point summation order does not affect tie-breaking.
    log_odds = F.bround(F.max("log_prior") + F.sum("support"), 9)
    return (
        salted_join(_extract_features(tracks), model, FEATURE_KEY)
        .groupBy("track_id", "genre")
        .agg(log_odds.alias("log_odds"))
        .groupBy("track_id")
        .agg(F.max(F.struct("log_odds", "genre")).alias("best"))
    )
