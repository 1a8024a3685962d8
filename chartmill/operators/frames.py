"""Helpers for DataFrame unions, joins and subqueries."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, so nulls match as they do in `groupBy`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose key is not in `existing`, using null-safe equality.

    A plain anti-join would shuffle all of `existing`. Semi-joining first lets a small `incoming`
    be broadcast, so `existing` is only scanned.
    """
    matched_keys = null_safe_join(
        existing.select(*keys), incoming.select(*keys), keys, "left_semi"
    )
    return null_safe_join(incoming, matched_keys, keys, "left_anti")


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of a column as a scalar subquery, usable in any expression."""
    return df.agg(F.max(column)).scalar()
