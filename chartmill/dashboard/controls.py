"""Dashboard controls derived from the CSV files: filter choices, list columns and header names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.dashboard.filters import ALL, FILTER_COLUMNS, LIST_COLUMNS
from chartmill.operators.frames import union_all
from chartmill.operators.ordering import add_row_numbers
from chartmill.sources.csv_files import records_of

LIST_COLUMN = "list_column"


def build_file_controls(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the items per `control`, numbered by `place`, with the count of `files` having each.

    Both inputs come from `read_by_header`. Track list columns follow `LIST_COLUMNS` order; all
    other items are sorted by name.
    """

    def extract_header_items(df: DataFrame, control: str, names: Column) -> DataFrame:
        item = F.explode(F.array_remove(names, "")).alias("item")
        return _filter_header_rows(df).select(
            "file_path", F.lit(control).alias("control"), item
        )

    item_dfs = [
        records_of(tracks).unpivot(
            ["file_path"], list(FILTER_COLUMNS), "control", "item"
        ),
        extract_header_items(tracks, LIST_COLUMN, _available_list_columns()),
        extract_header_items(tracks, "track_header", F.col("header")),
        extract_header_items(artists, "artist_header", F.col("header")),
    ]
    grouped_items = union_all(item_dfs).dropna().groupBy("control", "item")
    file_counts = grouped_items.agg(F.count_distinct("file_path").alias("files"))
    list_position = F.array_position(F.lit(list(LIST_COLUMNS)), F.col("item"))
    order_by = [F.when(F.col("control") == LIST_COLUMN, list_position), "item"]
    numbered = add_row_numbers(file_counts, ["control"], order_by)
    return numbered.select("control", F.col("place").cast("int"), "item", "files")


def find_missing_columns(tracks: DataFrame) -> set[str]:
    """Return the track list columns missing from every file, or an empty set for non-file input."""
    if "header" not in tracks.columns:
        return set()
    present_columns = (
        _filter_header_rows(tracks)
        .select(F.explode(_available_list_columns()))
        .distinct()
    )
    return set(LIST_COLUMNS) - {
        name for (name,) in present_columns.take(len(LIST_COLUMNS))
    }


def build_filter_menus(choices: DataFrame) -> DataFrame:
    """Sort the output of `get_filter_choices` for display, prepending 'All' to each filter."""
    first_choices = choices.filter(F.col("place") == 1)
    default_choices = first_choices.withColumns(
        {"facet_value": F.lit(ALL), "place": F.lit(0)}
    )
    return default_choices.unionByName(choices).orderBy("facet", "place").drop("place")


def _filter_header_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("header").isNotNull())


def _available_list_columns() -> Column:
    return F.array_except(F.lit(list(LIST_COLUMNS)), "absent_columns")
