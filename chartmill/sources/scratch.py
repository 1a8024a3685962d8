"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Stored in the session config so that micro-batches, which run in a cloned session, inherit it.
_OPEN_RUN_SETTING = "spark.chartmill.openRunFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="chartmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    run_dir = spark.conf.get(_OPEN_RUN_SETTING, "")
    parent_dir = run_dir or f"{get_shared_folder(spark).rstrip('/')}/chartmill"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a directory for all scratch tables written in the block, and delete it on exit.

    Results read lazily from those tables, so save or show them inside the block.
    """
    outer_run_dir = spark.conf.get(_OPEN_RUN_SETTING, "")
    run_dir = new_scratch_path(spark, "run")
    fs, run_path = files.get_filesystem_and_path(spark, run_dir)
    fs.mkdirs(run_path)
    spark.conf.set(_OPEN_RUN_SETTING, run_dir)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_RUN_SETTING, outer_run_dir)
        fs.delete(run_path, True)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for deciding whether to broadcast it.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "step"))


class IterationStateStore:
    """Materializes the state of each iteration, keeping at most two states in storage."""

    def __init__(self):
        self._own_folder: str | None = None

    def written(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a scratch table, then delete the table from the previous call."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "step")
        materialized_df = _write_and_read_back(df, path)
        if self._own_folder:
            fs, previous_path = files.get_filesystem_and_path(spark, self._own_folder)
            fs.delete(previous_path, True)
        self._own_folder = path
        return materialized_df


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` with `written` and return it with the row count observed on write."""
    observation = Observation()
    return (
        written(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` while the block runs several actions on it, and unpersist it on exit.

    Use this for parsed or aggregated data. Plain Parquet is faster to reread than to cache.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
