"""Look up the built-in queries and their equivalent DuckDB SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "quality",
    "dashboard",
    "incremental",
    "analytics",
    "streaming",
    "learning",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"chartmill.{package}.queries")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = member
    return queries


def list_statement_names() -> list[str]:
    """List all SQL statement names, including those used only as dependencies."""
    return sorted(_find_statement_files())


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql` with its dependencies, ready to run on views of the input tables.

    A directive such as `-- uses: a, b as c` prepends statement a as CTE `a`, and b as CTE `c`.
    """
    sql = _find_statement_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    dependencies = (part.split(" as ") for part in uses_match[1].split(", "))
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_statement(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _find_statement_files() -> dict:
    sql_dirs = (
        resources.files(f"chartmill.{package}") / "sql" for package in QUERY_PACKAGES
    )
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {file.name.removesuffix(".sql"): file for file in files}
