"""Readers for the input tables in a data directory, and a builder for small literal DataFrames."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill import schemas
from chartmill.functions.times import to_naive_utc
from chartmill.schemas import Layout, to_ddl

# zstd keeps files small even when name columns exceed Parquet's dictionary encoding limit.
TABLE_CODEC = "zstd"

INPUT_SCHEMAS = {
    "chart_sources": schemas.CHART_SOURCES_SCHEMA,
    "chart_feeds": schemas.CHART_FEEDS_SCHEMA,
    "chart_entries": schemas.CHART_ENTRIES_SCHEMA,
    "raw_tracks": schemas.RAW_TRACKS_SCHEMA,
    "raw_artists": schemas.RAW_ARTISTS_SCHEMA,
    "dashboard_files": schemas.DASHBOARD_FILES_SCHEMA,
    "dashboard_selections": schemas.DASHBOARD_SELECTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, `<name>.parquet`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input table, which must be a directory, as a file stream.

    Reader options such as `maxBytesPerTrigger` control the micro-batch size.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).options(**options)
    return reader.parquet(table_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, schema: Layout, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty, DataFrame from literals without starting Python workers."""

    def to_iso_string(value: date | datetime) -> str:
        return (
            to_naive_utc(value) if isinstance(value, datetime) else value
        ).isoformat()

    records = [dict(zip(schema, row)) for row in rows]
    json_col = F.lit(json.dumps(records, default=to_iso_string))
    parsed_col = F.from_json(
        json_col, f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    # The limit exposes the row count to the optimizer, so it can eliminate an empty relation.
    return (
        spark.range(1, numPartitions=1).select(F.inline(parsed_col)).limit(len(records))
    )
