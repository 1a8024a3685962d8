"""Column expressions for names, artist credits, search patterns and numeric strings."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CREDIT_SEPARATORS = r" & | feat\. |, "
DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
WHITESPACE_PATTERN = r"[ \t\r\n\u00a0]+"


def parse_decimal(text: Column) -> Column:
    """Parse text as a double, or null if invalid. A plain cast would also accept "NaN" and "1d"."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def performers(credit: Column, separators: str = CREDIT_SEPARATORS) -> Column:
    """Split a credit such as "A, B & C" or "A feat. B" into distinct artist names."""
    names = F.transform(F.split(credit, separators), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))


def normalize_unicode(text: Column, form: str) -> Column:
    """Normalize Unicode with a pandas UDF, as Spark has no built-in. Deduplicate inputs first."""

    @F.pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize(form, value), na_action="ignore"
        )

    return normalize(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def name_key(name: Column) -> Column:
    """Build a match key by normalizing a name's case, whitespace and Unicode form."""
    return normalize_whitespace(F.lower(normalize_unicode(name, "NFC")))


def make_case_insensitive(pattern: Column) -> Column:
    """Make a regex case-insensitive for all of Unicode, not only ASCII."""
    return F.concat(F.lit("(?iu)"), pattern)


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a pattern compiles as a Java regex; matching with an invalid one would fail."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()
