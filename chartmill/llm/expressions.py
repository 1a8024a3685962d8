"""Column expressions shared by the text operators. None of them uses a Python UDF."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace separates words, which matches the default delimiters of `bytes.split`.
WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def words(text: Column) -> Column:
    """Split text on whitespace. Equivalent to extracting `WORD_PATTERN` matches, but faster."""
    for char in WHITESPACE_CHARS.strip(" "):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lines(text: Column) -> Column:
    """Split text on newlines. An empty string yields one empty line."""
    return F.split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, so 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def stretch(items: Column, start: Column, length: Column) -> Column:
    """Slice `length` items from the zero-based index `start`. `length` must be at least 1.

    Inside a higher-order function, Spark's built-in `slice` copies the whole array on every call.
    """
    return F.transform(
        F.sequence(start, start + length - 1), lambda index: F.get(items, index)
    )


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions across or within higher-order function lambdas,
    so a value referenced in one would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
