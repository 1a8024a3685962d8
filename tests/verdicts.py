"""Validate a query result against its reference SQL, or by brute force if it has none."""

from pyspark.sql import DataFrame

from chartmill import catalogue
from tests import brute_force
from tests.support import assert_matches_sql, connect_duckdb


def assert_matches_reference(
    query_name: str, result_df: DataFrame, data_dir: str
) -> None:
    if query_name in catalogue.list_statement_names():
        assert_matches_sql(result_df, data_dir, catalogue.load_statement(query_name))
    else:
        getattr(brute_force, query_name)(result_df.collect(), connect_duckdb(data_dir))
