"""Blue-green table versioning, which keeps the current version readable during a rebuild."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.sources import files

SLOTS = ("blue", "green")
# An empty file named `<prefix><version>` marks a slot as complete. Spark ignores it on read.
VERSION_MARKER_PREFIX = "_version_"


def get_slot_path(table_dir: str, version: int) -> str:
    """Return the directory that the given table version is written to."""
    return f"{table_dir}/{SLOTS[version % len(SLOTS)]}"


def newest(spark: SparkSession, table_dir: str) -> int:
    """Return the latest published version number, or 0 if there is none."""
    markers = (
        files.list_name_suffixes(spark, f"{table_dir}/{slot}", VERSION_MARKER_PREFIX)
        for slot in SLOTS
    )
    return max(
        (int(version) for slot_versions in markers for version in slot_versions),
        default=0,
    )


def publish(spark: SparkSession, table_dir: str, version: int) -> None:
    """Mark a version as complete, making it visible to readers."""
    files.make_marker(
        spark, f"{get_slot_path(table_dir, version)}/{VERSION_MARKER_PREFIX}{version}"
    )


def replace(table_dir: str, df: DataFrame) -> None:
    """Write and publish `df` as the table's next version."""
    version = newest(df.sparkSession, table_dir) + 1
    df.write.mode("overwrite").parquet(get_slot_path(table_dir, version))
    publish(df.sparkSession, table_dir, version)


def read(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest published version of the table."""
    return spark.read.parquet(get_slot_path(table_dir, newest(spark, table_dir)))
