"""Analytics queries over the archive, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.analytics import artists, charts, markets, networks, prices
from chartmill.sources.scratch import new_scratch_path
from chartmill.sources.tables import read_table


def latest_chart_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top 50 of every chart fetched in the latest week."""
    return charts.get_latest_charts(_read_entries(spark, data_dir))


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank, previous rank, movement, peak and weeks on chart for every charting track."""
    return charts.compute_weekly_movement(_read_entries(spark, data_dir))


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rank changes after a price cut with same-rank tracks whose price was unchanged."""
    return prices.compute_price_cut_effect(_read_entries(spark, data_dir))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's runs of consecutive charting weeks in each market."""
    return charts.compute_track_runs(_read_entries(spark, data_dir))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly chart retention for debut cohorts of new, recent and catalogue tracks."""
    return charts.compute_cohort_retention(_read_entries(spark, data_dir))


def co_charting_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, find the five artists most often on the same chart in the same week."""
    return artists.find_co_charting_artists(_read_entries(spark, data_dir))


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's chart points, popularity from 0 to 100 and genre tags, per market."""
    return artists.popularity(_read_entries(spark, data_dir))


def market_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each market's charts into one weekly top 50."""
    return markets.build_combined_charts(_read_entries(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's weekly share of a market's chart entries."""
    return markets.compute_genre_shares(_read_entries(spark, data_dir))


def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charting tracks shared by each pair of markets per week."""
    return markets.shared_tracks(_read_entries(spark, data_dir))


def market_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whether each track charted first in us or gb, and the lag between its debuts."""
    return markets.find_crossovers(_read_entries(spark, data_dir))


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of performers in the joint-credit graph."""
    return networks.find_performer_components(read_table(spark, data_dir, "raw_tracks"))


def credit_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's PageRank in the joint-credit graph."""
    return networks.compute_performer_pagerank(
        read_table(spark, data_dir, "raw_tracks")
    )


def credit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances from the highest-degree performer in the joint-credit graph."""
    return networks.compute_distances_from_hub(
        read_table(spark, data_dir, "raw_tracks")
    )


def track_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster track ids that identify the same song across reissues and title changes."""
    return networks.cluster_track_ids(read_table(spark, data_dir, "raw_tracks"))


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_entries")
