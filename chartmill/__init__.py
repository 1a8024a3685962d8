"""PySpark pipelines that turn music chart feeds into marts, data quality checks and dashboards."""

__version__ = "0.1.0"
