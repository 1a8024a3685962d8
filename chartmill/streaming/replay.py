"""Replays a stored table in chunks, to backfill a streaming job or test it on historical data."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.times import timestamp_ntz_literal
from chartmill.operators.sizes import ensure_min_parallelism, sortable_splits
from chartmill.sources import files
from chartmill.sources.landing import land_documents, stream_landed
from chartmill.sources.scratch import new_scratch_path
from chartmill.sources.tables import TABLE_CODEC

Job = Callable[[DataFrame, str], DataFrame]

# Split points between chunks, as fractions of the arrival time range.
DEFAULT_SPLIT_FRACTIONS = (1 / 3, 2 / 3)


def replay(job: Job, streams: Iterator[DataFrame]) -> DataFrame:
    """Run the job after each chunk, reusing one scratch directory, and return the final result."""
    first_stream = next(streams)
    job_dir = new_scratch_path(first_stream.sparkSession, "stream")
    result = job(first_stream, job_dir)
    for stream in streams:
        result = job(stream, job_dir)
    return result


def replay_in_load_order(
    df: DataFrame, cuts: Sequence[float] = DEFAULT_SPLIT_FRACTIONS
) -> Iterator[DataFrame]:
    """Replay `df` into a new directory in load order, yielding a file stream after each chunk.

    All chunks are staged in a single pass, then moved one by one into the stream's input directory.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    input_dir = new_scratch_path(spark, "inbox")
    chunked_df = df.withColumn("delivery", _delivery_number(df, "loaded_at", cuts))
    writer = ensure_min_parallelism(chunked_df).write.partitionBy("delivery")
    with sortable_splits(spark):
        writer.parquet(staging_dir, compression=TABLE_CODEC)
    files.make_folder(spark, input_dir)
    for chunk_id in range(len(cuts) + 1):
        fs, source_path = files.get_filesystem_and_path(
            spark, f"{staging_dir}/delivery={chunk_id}"
        )
        _, target_path = files.get_filesystem_and_path(spark, f"{input_dir}/{chunk_id}")
        if fs.exists(source_path) and not fs.rename(source_path, target_path):
            raise OSError(f"Could not move delivery {chunk_id} into {input_dir}")
        yield spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )


def replay_in_arrival_order(
    documents: DataFrame, cuts: Sequence[float] = DEFAULT_SPLIT_FRACTIONS
) -> Iterator[DataFrame]:
    """Replay documents to a new landing directory in arrival order, yielding a stream per chunk."""
    spark = documents.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    chunk_col = _delivery_number(documents, "landed_at", cuts)
    for chunk_id in range(len(cuts) + 1):
        land_documents(documents.filter(chunk_col == chunk_id), landing_dir)
        yield stream_landed(spark, landing_dir)


def _delivery_number(df: DataFrame, time_col: str, cuts: Sequence[float]) -> Column:
    time_range = df.agg(F.min(time_col), F.max(time_col)).first()
    start, end = (timestamp or datetime.min for timestamp in time_range)
    boundary_flags = (
        F.col(time_col) >= timestamp_ntz_literal(start + (end - start) * fraction)
        for fraction in cuts
    )
    return sum((flag.cast("int") for flag in boundary_flags), F.lit(0))
