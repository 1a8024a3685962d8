"""Batch jobs that run on a directory of input tables. Each writes to its own scratch location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill import schemas
from chartmill.operators.frames import union_all
from chartmill.plans import ingest, load, models, relations
from chartmill.plans.models import build_scratch_warehouse
from chartmill.plans.refresh import refresh
from chartmill.sources.landing import land_documents, read_landed
from chartmill.sources.scratch import new_scratch_path
from chartmill.sources.tables import INPUT_SCHEMAS, create_literal_df, read_table
from chartmill.sources.warehouse import Relation, Warehouse

# A fixed load time makes repeated runs on the same tables comparable.
RUN_TIME = datetime(2026, 4, 20)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each chart document and quarantine the invalid ones."""
    documents = read_table(spark, data_dir, "chart_feeds")
    return ingest.validate_documents(
        documents, new_scratch_path(spark, "validation")
    ).rows


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the flattened entries of valid landed documents, numbered in chart order."""
    documents = read_landed(spark, _land_chart_feeds(spark, data_dir))
    return ingest.store_entries(documents, new_scratch_path(spark, "ingest")).rows


def extract_and_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the latest week and return the union of both raw tables, tagged with `table_name`."""
    warehouse = Warehouse.scratch(spark)
    load.load_week(warehouse, _land_chart_feeds(spark, data_dir), run_time)
    return union_all(
        _read_table_or_empty(warehouse, table, INPUT_SCHEMAS[table.name]).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (relations.RAW_TRACKS, relations.RAW_ARTISTS)
    )


def guarded_weekly_loads(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load every week and return the load log, with each week's status and serving snapshot."""
    warehouse = Warehouse.scratch(spark)
    load.load_every_week(warehouse, _land_chart_feeds(spark, data_dir), run_time)
    return _read_table_or_empty(
        warehouse, relations.LOAD_LOG, load.LOAD_LOG_SCHEMA
    ).drop("run_time", "load_number")


def weekly_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the latest week and return the track fact table, empty if the load was rejected."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, _land_chart_feeds(spark, data_dir), run_time)
    return _read_table_or_empty(
        warehouse, relations.TRACK_FACT, schemas.TRACK_FACT_SCHEMA
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the artist table from a refresh stopped and resumed after the load and fact stages."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = _land_chart_feeds(spark, data_dir)
    for stop_after in ("load", "fact", None):
        refresh(warehouse, landing_dir, run_time, stop_after=stop_after)
    return _read_table_or_empty(
        warehouse, relations.DIM_ARTISTS, schemas.ARTIST_SUMMARY_SCHEMA
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six models from the raw tables and return the layer, kind and size of each."""
    return models.describe_models(
        build_scratch_warehouse(spark, data_dir, models.ALL_MODELS)
    )


def stg_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tracks staging view: rows with non-null names, trimmed, with a price tier."""
    return build_scratch_warehouse(spark, data_dir, [models.STG_TRACKS]).read(
        relations.STG_TRACKS
    )


def stg_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists staging view: the most recently loaded row per name and market."""
    return build_scratch_warehouse(spark, data_dir, [models.STG_ARTISTS]).read(
        relations.STG_ARTISTS
    )


def fct_track_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track fact table: staged tracks with artist genre, release age and category."""
    return build_scratch_warehouse(spark, data_dir, models.FACT_MODELS).read(
        relations.TRACK_FACT
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist table: track and genre counts, mean price and release range per name and market."""
    return build_scratch_warehouse(spark, data_dir, models.CHART_MODELS).read(
        relations.DIM_ARTISTS
    )


def _land_chart_feeds(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    land_documents(read_table(spark, data_dir, "chart_feeds"), landing_dir)
    return landing_dir


def _read_table_or_empty(
    warehouse: Warehouse, table: Relation, schema: schemas.Layout
) -> DataFrame:
    """Read the table, or return an empty DataFrame if no load has created it yet."""
    return (
        warehouse.read(table)
        if warehouse.has(table)
        else create_literal_df(warehouse.spark, schema)
    )
