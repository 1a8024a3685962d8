"""Salted joins for skewed data, where a few keys, such as a popular artist, dominate.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes the most common case here: a join to a table that was just grouped by the join key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.sizes import fits_broadcast, get_shuffle_partitions

# Lower bound on the target number of rows per salt.
ROWS_PER_SALT_SETTING = "spark.chartmill.minRowsPerSalt"
DEFAULT_ROWS_PER_SALT = 200

SALTS_PER_PARTITION = 2


class HotKeys:
    """Lazily detects the keys of a DataFrame that would fill over half a shuffle partition.

    There are thus at most twice as many hot keys as partitions, and any other key fits in one task.
    For pre-aggregated input, `weight` is the number of rows that each row represents.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: Column | str | None = None
    ):
        self._rows = rows
        self._keys = keys
        self._weight = weight
        self._salts: dict[int, int] | None = None

    def salts(self) -> dict[int, int]:
        """Return a mapping from each hot key's hash to its salt count."""
        if self._salts is None:
            self._salts = self._count()
        return self._salts

    def pieces(self, keys: Sequence[str]) -> Column:
        """Return an expression for the salt count of the key columns: 1 unless the key is hot."""
        if not self.salts():
            return F.lit(1)
        # Built as SQL because creating a thousand literals individually takes seconds. The IN check
        # is a set lookup, so non-hot keys skip the linear scan of the map.
        key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.salts())
        map_entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.salts().items()
        )
        return F.expr(
            f"if({key_hash_sql} IN ({hot_hashes}), map({map_entries})[{key_hash_sql}], 1)"
        )

    def _count(self) -> dict[int, int]:
        spark = self._rows.sparkSession
        max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        # The rollup adds a grand total row with a null hash.
        key_sizes = dict(
            self._rows.rollup(F.xxhash64(*self._keys).alias("key_hash"))
            .agg(
                (F.count("*") if self._weight is None else F.sum(self._weight)).alias(
                    "size"
                )
            )
            .orderBy(F.desc("size"), "key_hash")
            .take(max_salts + 1)
        )
        min_rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
        )
        threshold = max(min_rows_per_salt, (key_sizes.pop(None, None) or 0) / max_salts)
        return {
            key: math.ceil(size / threshold)
            for key, size in key_sizes.items()
            if (size or 0) > threshold
        }


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return `rows.join(other, join_keys, how)`, salting the hot keys of `rows` to reduce skew.

    Salting is skipped if `other` is small enough to auto-broadcast; no broadcast hint is added.
    Otherwise each hot-key row gets one of several salts, and `other` replicates only those keys.

    `hot` defaults to counting keys in `rows`; pass it if a cheaper DataFrame has the same keys. It
    only affects performance. Salts derive from the input partition ID and the `spread_by` columns,
    not randomness or row order, so exact duplicates also spread out and retries are deterministic.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of the salted side."
        )
    if _get_column_types(rows, join_keys) != _get_column_types(other, join_keys):
        raise TypeError(
            f"Both sides need the same types in {list(join_keys)}, to hash them alike."
        )
    hot = hot or HotKeys(rows, join_keys)
    if fits_broadcast(other) or not hot.salts():
        return rows.join(other, list(join_keys), how)
    num_salts = hot.pieces(join_keys)
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *spread_by), num_salts)
    )
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _get_column_types(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [rows.schema[column].dataType.simpleString() for column in columns]
