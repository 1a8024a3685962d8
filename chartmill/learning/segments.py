"""K-means segmentation of artists by track count, genre diversity and release mix."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.learning.scoring import with_report
from chartmill.schemas import ARTIST_KEY
from chartmill.sources.scratch import written

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5
FEATURES = ("log_tracks", "log_genres", "new_release_share", "catalogue_share")


@dataclass(frozen=True)
class Segmentation:
    """Each artist's `segment`, and each segment's size and centroid in unscaled features."""

    artists: DataFrame
    centres: DataFrame


def build_artist_features(fact: DataFrame) -> DataFrame:
    """Compute the four clustering features for each artist and market."""

    def category_share(category: str) -> Column:
        return F.count_if(F.col("release_category") == category) / F.count("*")

    return fact.groupBy(*ARTIST_KEY).agg(
        F.log1p(F.count_distinct("track_id")).alias("log_tracks"),
        F.log1p(F.count_distinct("track_genre")).alias("log_genres"),
        category_share("new_release").alias("new_release_share"),
        category_share("catalogue").alias("catalogue_share"),
    )


def segment_artists(
    fact: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> Segmentation:
    """Cluster the artists on their standardized features, and log the centroids."""
    features = written(build_artist_features(fact))
    if features.isEmpty():
        predictions = features.withColumn("segment", F.lit(0))
    else:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
            StandardScaler(withMean=True, inputCol="unscaled", outputCol="features"),
            # The block solver fails if there are fewer distinct artists than segments.
            KMeans(
                k=num_segments,
                seed=seed,
                solver="row",
                maxIter=100,
                tol=1e-3,
                predictionCol="segment",
            ),
        ]
        predictions = Pipeline(stages=stages).fit(features).transform(features)
    means = (F.avg(name).alias(name) for name in FEATURES)
    centroids = predictions.groupBy("segment").agg(
        F.count("*").alias("artists"), *means
    )
    report = [
        centroid.asDict()
        for centroid in centroids.orderBy("segment").take(num_segments)
    ]
    log.info("Segment centres: %s", report)
    return Segmentation(
        with_report(predictions.select(*ARTIST_KEY, "segment"), report), centroids
    )
