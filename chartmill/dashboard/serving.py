"""Caches dashboard data between queries and reloads it on demand."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.dashboard import controls, filters, panels
from chartmill.dashboard.filters import DEFAULT_SELECTION, Selection
from chartmill.plans import relations
from chartmill.plans.export import ARTISTS_FILE, TRACKS_FILE
from chartmill.sources import csv_files
from chartmill.sources.csv_files import ARTISTS_CSV, TRACKS_CSV, CsvFormat, records_of
from chartmill.sources.warehouse import Relation, Warehouse


class HeldRows:
    """A reloadable cached DataFrame. As a context manager, it unpersists the data on exit.

    Pass `cache=False` if `loader` already materializes its own copy.
    """

    def __init__(self, loader: Callable[[], DataFrame], cache: bool = True):
        self._read = (lambda: loader().persist()) if cache else loader
        self.rows = self._read()

    @classmethod
    def of_files(
        cls, spark: SparkSession, path: str, csv_format: CsvFormat
    ) -> "HeldRows":
        """Parse CSV files into a single materialized copy."""
        return cls(
            lambda: csv_files.load_by_header(spark, path, csv_format), cache=False
        )

    @classmethod
    def of_table(cls, warehouse: Warehouse, table: Relation) -> "HeldRows":
        """Cache a published table. Reloading also picks up versions written by other sessions."""

        def read_latest() -> DataFrame:
            warehouse.catch_up(table)
            return warehouse.read(table)

        return cls(read_latest)

    def reload(self) -> None:
        """Drop the cached copy and reload it from storage."""
        self.release()
        self.rows = self._read()

    def release(self) -> None:
        """Unpersist the DataFrame to free executor memory."""
        self.rows.unpersist()

    def __enter__(self) -> "HeldRows":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


class Dashboard:
    """Serves the dashboard from one cached copy of each mart. Usable as a context manager."""

    def __init__(self, tracks: HeldRows, artists: HeldRows):
        self._tracks = tracks
        self._artists = artists

    @classmethod
    def from_files(cls, spark: SparkSession, data_dir: str) -> "Dashboard":
        """Load `tracks.csv` and `artists.csv` from `data_dir`; each may be a file or directory."""
        return cls(
            HeldRows.of_files(spark, f"{data_dir}/{TRACKS_FILE}", TRACKS_CSV),
            HeldRows.of_files(spark, f"{data_dir}/{ARTISTS_FILE}", ARTISTS_CSV),
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Dashboard":
        """Load the published marts directly, without an intermediate export."""
        return cls(
            HeldRows.of_table(warehouse, relations.TRACK_FACT),
            HeldRows.of_table(warehouse, relations.DIM_ARTISTS),
        )

    def choices(self) -> DataFrame:
        """Return the available values for the three filters, excluding 'All'."""
        return filters.get_filter_choices(records_of(self._tracks.rows))

    def controls(self) -> DataFrame:
        """Return the filter choices, list columns and header names of a file-backed dashboard."""
        return controls.build_file_controls(self._tracks.rows, self._artists.rows)

    def page(self, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
        """Compute the KPIs and all six charts for a selection."""
        return panels.build_page(selection.tracks(records_of(self._tracks.rows)))

    def tracks(
        self, selection: Selection = DEFAULT_SELECTION, pattern: str | None = None
    ) -> DataFrame:
        """Return tracks matching a selection and search, omitting columns absent from all files."""
        tracks_df = records_of(self._tracks.rows).drop(
            *controls.find_missing_columns(self._tracks.rows)
        )
        return filters.select_track_list_columns(
            filters.search(selection.tracks(tracks_df), pattern)
        )

    def artists(self, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
        """Return the artists in the selected market."""
        return selection.artists(records_of(self._artists.rows)).select(
            *ARTISTS_CSV.layout
        )

    def reload(self) -> None:
        """Reload both marts from storage."""
        self._tracks.reload()
        self._artists.reload()

    def __enter__(self) -> "Dashboard":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._tracks.release()
        self._artists.release()


def compute_market_freshness(fact: DataFrame) -> DataFrame:
    """Return the row count, distinct artist count and latest load time for each market."""
    return fact.groupBy("chart_market").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("artist_name").alias("unique_artists"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
