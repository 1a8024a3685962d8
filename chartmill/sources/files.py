"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and readers resolve the same location."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record completed work, unless it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_name_suffixes(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """List the sorted suffixes of names starting with `prefix`; empty if `path` does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List sorted partition values from the `column=value` directories, without reading data."""
    return list_name_suffixes(spark, path, f"{column}=")
