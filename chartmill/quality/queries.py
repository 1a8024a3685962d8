"""Queries that run the data quality checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.plans import marts, models, staging
from chartmill.plans.models import build_scratch_warehouse
from chartmill.quality import audits, checks, supply
from chartmill.sources.tables import read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models and return the results of all 21 declared column checks."""
    return checks.run_checks(
        build_scratch_warehouse(spark, data_dir, models.ALL_MODELS)
    ).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rows that fail a not-null check, with their identifying columns."""
    id_columns = ["track_id", "artist_name", "chart_market"]
    return checks.find_null_violations(
        _publish_chart_models(spark, data_dir), checks.CHART_CHECKS, id_columns
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets, tiers and categories outside their accepted values, with row counts."""
    tracks_df = staging.build_staged_tracks(read_table(spark, data_dir, "raw_tracks"))
    model_dfs = {
        "stg_tracks": tracks_df,
        "fct_track_performance": marts.with_track_age(tracks_df),
    }
    return checks.find_unaccepted_values(model_dfs, checks.CHART_CHECKS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate track ids in staging."""
    tracks_df = staging.build_staged_tracks(read_table(spark, data_dir, "raw_tracks"))
    return checks.find_duplicate_values(tracks_df, "track_id")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (artist, market) keys of tracks that are missing from the parent artist model."""
    return checks.find_orphan_keys(
        _publish_chart_models(spark, data_dir), checks.DECLARED_RELATIONSHIPS
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows of each load that were dropped, superseded or loaded into the models."""
    return audits.reconcile_loads(**_read_raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks and padding in each string column of the raw tables."""
    return audits.profile_text_columns(_read_raw_tables(spark, data_dir))


def missed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a listed chart was expected but has no archived entries."""
    sources_df = read_table(spark, data_dir, "chart_sources")
    return supply.find_missed_chart_weeks(
        sources_df, read_table(spark, data_dir, "chart_entries")
    )


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts to refetch before each landed week can be fully loaded, with the reason."""
    table_names = ("chart_sources", "chart_feeds", "chart_entries")
    return supply.find_charts_to_refetch(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late and redelivered fetch counts and the maximum delay per week and market."""
    return supply.summarize_fetch_delays(read_table(spark, data_dir, "chart_entries"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly share of feed entries that contain each JSON key."""
    return supply.measure_entry_schema_drift(read_table(spark, data_dir, "chart_feeds"))


def market_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks each market loses because deduplication keeps only the first market."""
    return audits.count_tracks_lost_per_market(
        read_table(spark, data_dir, "chart_entries")
    )


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist names the marts treat as distinct due to case, whitespace or Unicode form."""
    return audits.find_name_variants(
        marts.fact_rows(read_table(spark, data_dir, "raw_tracks"))
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("raw_tracks", "raw_artists")
    }


def _publish_chart_models(spark: SparkSession, data_dir: str) -> checks.Models:
    """Publish the four chart models and read them back, so checks do not recompute the marts."""
    warehouse = build_scratch_warehouse(spark, data_dir, models.CHART_MODELS)
    return models.read_models(warehouse, models.CHART_MODELS)
