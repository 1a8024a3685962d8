"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs repeat their plans; a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session; master, sizes and `spark.checkpoint.dir` are the cluster's."""
    spark_conf = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("chartmill").config(map=spark_conf).getOrCreate()
    )
