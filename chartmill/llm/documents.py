"""Document keys, and helpers that pass a document's other columns through unchanged.

A document is a row with an integer `doc_id` and a `text`. IDs may be null or duplicated, so results
computed separately from the text are joined back on a composite key of the ID and a text hash.
Rows that match on both are duplicates of the same document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.expressions import text_or_empty
from chartmill.operators.ordering import first_per_key

DOCUMENT_KEY = ["id_key", "text_key"]


def document_key() -> list[Column]:
    """Return the two `DOCUMENT_KEY` columns, which are never null."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(F.col("doc_id").isNull(), text_or_empty()).alias("text_key"),
    ]


def build_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the document key, nesting all columns in a `row` struct to avoid name collisions."""
    return documents.select(*document_key(), F.struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one `build_keyed_rows` row per key: the one with the lowest hash of non-text columns."""
    return first_per_key(
        keyed_df, key, [F.xxhash64(F.to_json(F.col("row").dropFields("text")))]
    )
