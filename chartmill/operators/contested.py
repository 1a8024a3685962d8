"""Reductions that leave most rows unchanged and shuffle only the rows with conflicting keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.sources.scratch import written

# Keys are broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 1_000_000


def reduce_conflicting_keys(
    df: DataFrame,
    conflicting_keys: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Compute `reduce_fn(df)`, assuming it operates per key and changes only `conflicting_keys`.

    The columns of `conflicting_keys` define the key. Other rows are not shuffled, except on a
    harmless hash collision. With more than `max_keys` conflicting keys, all rows are reduced.
    """
    key_hash = F.xxhash64(*conflicting_keys.columns)
    hashes = written(conflicting_keys.select(key_hash.alias("_contested")).distinct())
    num_keys = hashes.count()
    if not num_keys:
        return df
    if num_keys > max_keys:
        return reduce_fn(df).select(*df.columns)
    passthrough_rows, conflicting_rows = (
        df.join(F.broadcast(hashes), key_hash == F.col("_contested"), how)
        for how in ("left_anti", "left_semi")
    )
    return passthrough_rows.unionByName(reduce_fn(conflicting_rows))
