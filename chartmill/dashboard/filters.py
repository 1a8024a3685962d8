"""Dashboard filters, text search and track list columns."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import make_case_insensitive, is_valid_pattern
from chartmill.operators.ordering import add_row_numbers

ALL = "All"

FILTER_COLUMNS = ("chart_market", "track_genre", "release_category")
SEARCH_COLUMNS = ("track_name", "artist_name", "track_genre")
LIST_COLUMNS = (
    *SEARCH_COLUMNS,
    "chart_market",
    "price_tier",
    "release_category",
    "days_since_release",
)


@dataclass(frozen=True)
class Selection:
    """A user's filter values. Each is matched exactly; 'All' or None disables that filter."""

    market: str | None = ALL
    genre: str | None = ALL
    category: str | None = ALL

    def tracks(self, df: DataFrame) -> DataFrame:
        """Filter track rows by market, genre and release category."""
        for column, value in zip(
            FILTER_COLUMNS, (self.market, self.genre, self.category)
        ):
            df = _filter_if_present(df, column, value)
        return df

    def artists(self, df: DataFrame) -> DataFrame:
        """Filter artist rows by market; the other two filters apply only to tracks."""
        return _filter_if_present(df, "chart_market", self.market)


DEFAULT_SELECTION = Selection()


def select_track_list_columns(df: DataFrame) -> DataFrame:
    """Select the track list columns that exist in `df`."""
    return df.select(*_get_existing_columns(df, LIST_COLUMNS))


def matches_any_column(
    pattern: Column, columns: tuple[str, ...] = SEARCH_COLUMNS
) -> Column:
    """Return whether any of the columns matches the pattern, ignoring case. Nulls never match."""
    matches = (F.rlike(column, make_case_insensitive(pattern)) for column in columns)
    return F.coalesce(reduce(or_, matches, F.lit(False)), F.lit(False))


def search(df: DataFrame, pattern: str | None, regex: bool = True) -> DataFrame:
    """Return the rows with a match in title, artist or genre, or all rows for an empty pattern.

    The pattern is a Java regular expression, or a literal string if `regex` is false.
    """
    if not pattern:
        return df
    if not regex:
        pattern = "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    if (
        not df.sparkSession.sql("VALUES (1)")
        .select(is_valid_pattern(F.lit(pattern)))
        .first()[0]
    ):
        raise ValueError(f"The search {pattern!r} is not a valid regular expression.")
    return df.filter(
        matches_any_column(F.lit(pattern), _get_existing_columns(df, SEARCH_COLUMNS))
    )


def get_filter_choices(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values for each filter, numbered in code point order."""
    facet_values = df.unpivot(
        [], list(_get_existing_columns(df, FILTER_COLUMNS)), "facet", "facet_value"
    )
    choices = add_row_numbers(
        facet_values.dropna().distinct(), ["facet"], ["facet_value"]
    )
    return choices.withColumn("place", F.col("place").cast("int"))


def _filter_if_present(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter on a column, except where it is missing from the DataFrame or a row's source file."""
    if value in (None, ALL) or column not in df.columns:
        return df
    condition = F.col(column) == value
    if "absent_columns" in df.columns:
        condition |= F.array_contains("absent_columns", column)
    return df.filter(condition)


def _get_existing_columns(df: DataFrame, columns: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(column for column in columns if column in df.columns)
