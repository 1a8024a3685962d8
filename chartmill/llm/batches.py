"""Applies row-wise Python functions to Arrow batches, with bounded memory for any output size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 1024
MAX_BATCH_BYTES = 16 * 2**20


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_size: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Stream each partition through `transform`, which takes and yields rows as tuples.

    Output is flushed every `batch_size` rows, or earlier after `MAX_BATCH_BYTES` of input.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, bytes_read = [], 0

        def iter_input_rows() -> Iterator[tuple]:
            nonlocal bytes_read
            for batch in batches:
                for start in range(0, len(batch), MAX_BATCH_ROWS):
                    chunk = batch.slice(start, MAX_BATCH_ROWS)
                    bytes_read += chunk.nbytes
                    yield from zip(*(column.to_pylist() for column in chunk.columns))

        for row in transform(iter_input_rows()):
            buffer.append(row)
            if len(buffer) >= batch_size or bytes_read >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, bytes_read = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)
