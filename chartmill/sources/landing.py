"""The landing zone: fetched chart documents as JSON, partitioned by snapshot date and market.

Each line is one fetch: its ids, timestamps and raw body. A malformed body therefore keeps its ids,
and billions of documents can be stored in splittable files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.times import ISO_PATTERN, to_utc_ntz
from chartmill.functions.tracks import extract_feed_market
from chartmill.operators.sizes import sortable_splits
from chartmill.schemas import CHART_FEEDS_SCHEMA, MARKET_WEEK_KEY, to_ddl, select_fields
from chartmill.sources import files

LANDING_SCHEMA = {**CHART_FEEDS_SCHEMA, "chart_market": "string"}
JSON_OPTIONS = {"timestampNTZFormat": ISO_PATTERN}
# Gzip files are not splittable, so cap the records per file at what one task can handle.
COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "2000"}


def land_documents(documents: DataFrame, landing: str, compress: bool = False) -> None:
    """Append documents in the `chart_feeds` schema to the landing zone, optionally gzipped."""
    writer = (
        documents.select(*CHART_FEEDS_SCHEMA)
        .withColumn("chart_market", extract_feed_market())
        .write
    )
    options = {**JSON_OPTIONS, **(COMPRESSION_OPTIONS if compress else {})}
    with sortable_splits(documents.sparkSession):
        writer.mode("append").partitionBy(*MARKET_WEEK_KEY).options(**options).json(
            landing
        )


def read_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read externally saved feed bodies, one per file, as documents ready for the landing zone.

    Files must be under `snapshot_date=<date>/chart_market=<market>`. The market and file name
    identify the chart, and the file's modification time is used as the fetch time.
    """
    if not files.exists(spark, feed_dir):
        raise FileNotFoundError(f"There are no feed files at {feed_dir}")
    reader = spark.read.schema(
        to_ddl(select_fields(LANDING_SCHEMA, "body", *MARKET_WEEK_KEY))
    )
    file_name = F.col("_metadata.file_name")
    modified_at = to_utc_ntz("_metadata.file_modification_time")
    metadata_columns = {
        "feed_id": F.xxhash64(*MARKET_WEEK_KEY, file_name, modified_at),
        "chart_id": F.xxhash64("chart_market", file_name),
        "feed_url": F.format_string("file:///%s/%s", "chart_market", file_name),
        "fetched_at": modified_at,
        "landed_at": modified_at,
    }
    return (
        reader.text(feed_dir, wholetext=True)
        .withColumns(metadata_columns)
        .select(*CHART_FEEDS_SCHEMA)
    )


def list_landed_weeks(spark: SparkSession, landing: str) -> list[date]:
    """List the landed snapshot dates, oldest first, using only the partition directory names."""
    if not files.exists(spark, landing):
        raise FileNotFoundError(f"There is no landing folder at {landing}")
    weeks = files.list_partition_values(spark, landing, "snapshot_date")
    return [date.fromisoformat(week) for week in weeks]


def read_landed(
    spark: SparkSession, landing: str, week: date | None = None
) -> DataFrame:
    """Read the landed documents. If `week` is given, list and read only that partition."""
    reader = spark.read.schema(to_ddl(LANDING_SCHEMA)).options(
        basePath=landing, **JSON_OPTIONS
    )
    if week is None:
        return reader.json(landing)
    if week not in list_landed_weeks(spark, landing):
        raise FileNotFoundError(f"No documents of {week} have landed in {landing}")
    return reader.json(f"{landing}/snapshot_date={week}")


def stream_landed(spark: SparkSession, landing: str, **options: str) -> DataFrame:
    """Stream the landing zone; options such as `maxBytesPerTrigger` control micro-batch size."""
    return (
        spark.readStream.schema(to_ddl(LANDING_SCHEMA))
        .options(**JSON_OPTIONS, **options)
        .json(landing)
    )
