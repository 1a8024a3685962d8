"""Test helpers for comparing results, inspecting query plans and overriding Spark config."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chartmill.operators.sizes import ROWS_PER_TASK_SETTING
from chartmill.operators.skew import ROWS_PER_SALT_SETTING
from chartmill.sources.tables import INPUT_SCHEMAS, table_path

# Force small tables through the large-table code paths, in a time zone with a DST gap.
LARGE_SCALE_CONF = {
    ROWS_PER_SALT_SETTING: 3,
    ROWS_PER_TASK_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
}

# (physical operator, metric name) pairs.
BROADCAST_ROWS_METRIC = ("BroadcastExchangeExec", "numOutputRows")
SHUFFLED_ROWS_METRIC = ("ShuffleExchangeExec", "shuffleRecordsWritten")

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance to allow for rounding error in sums.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for `sql`."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df, expected.fetchall())


def list_data_files(folder: str) -> set[Path]:
    """Return the data files under a local folder.

    Spark never reuses file names, so comparing listings detects rewrites.
    """
    return set(Path(folder.removeprefix("file:")).rglob("part-*"))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute the DataFrame and return `metric` for each matching operator in its final plan."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
        if node_type == operator:
            values.append(node.metrics().apply(metric).value())
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
    return values


@contextmanager
def metrics_of_writes(operator: str, metric: str) -> Iterator[list[int]]:
    """Capture `get_plan_metrics` for every DataFrame written as Parquet within the context."""
    values = []
    original_parquet = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **kwargs):
        values.extend(get_plan_metrics(writer._df, operator, metric))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield values


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
