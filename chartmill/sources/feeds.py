"""Validate JSON chart documents and flatten them to entries, with one parse each and no shuffle."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import parse_decimal
from chartmill.functions.tracks import extract_feed_market
from chartmill.schemas import FEED_ENTRIES_SCHEMA, select_fields

VALID = "valid"

# The fields read from a feed entry. Text fields use VARIANT because only that type distinguishes
# a missing key from an explicit null, and the two are handled differently.
ENTRY_SCHEMA = """STRUCT<
    id: STRUCT<attributes: STRUCT<`im:id`: VARIANT>>,
    `im:name`: STRUCT<label: VARIANT>,
    `im:artist`: STRUCT<label: VARIANT>,
    `im:collection`: STRUCT<`im:name`: STRUCT<label: VARIANT>>,
    category: STRUCT<attributes: STRUCT<label: VARIANT>>,
    `im:price`: STRUCT<attributes: STRUCT<amount: STRING>>,
    `im:releaseDate`: STRUCT<label: VARIANT>
>"""

DOCUMENT_ID_FIELDS = select_fields(
    FEED_ENTRIES_SCHEMA, "feed_id", "chart_id", "snapshot_date", "chart_market"
)
REJECTED_DOCUMENTS_SCHEMA = {**DOCUMENT_ID_FIELDS, "reason": "string", "body": "string"}


def with_entry_array(documents: DataFrame, element_type: str) -> DataFrame:
    """Add `is_json` (the body is one complete JSON object) and `entry` (its feed.entry array).

    The array is null if missing, and an element is null if it cannot be cast to `element_type`.
    """
    # JSON allows duplicate keys (the last value is used), but Spark rejects them by default.
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    # The sentinel is the body's hash, so trailing content cannot spoof it.
    sentinel = F.xxhash64("body").cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(', "'), sentinel, F.lit('"]'))
    )
    ends_at_sentinel = F.try_variant_get("json", "$[1]", "string").eqNullSafe(sentinel)
    is_json = ends_at_sentinel & F.col("body").rlike(r"\A\s*\{")
    entry_array = F.try_variant_get("json", "$[0].feed.entry", f"ARRAY<{element_type}>")
    return (
        documents.withColumn("json", wrapped_json)
        .withColumns({"is_json": is_json, "entry": F.when(is_json, entry_array)})
        .drop("json")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into a row with its ids, timestamps, `status` and `entries` count.

    Valid documents include `tracks` in chart order. Invalid documents keep their `body`, and their
    status is the first match among bad_json, no_entries, missing_field and bad_price.
    """
    status = (
        F.when(~F.col("is_json"), "bad_json")
        .when(F.col("entry").isNull(), "no_entries")
        .when(F.exists("entry", _lacks_required_field), "missing_field")
        .when(
            F.exists("entry", lambda entry: _parse_price(entry).isNull()), "bad_price"
        )
        .otherwise(VALID)
    )
    is_valid = F.col("status") == VALID
    return (
        with_entry_array(documents, ENTRY_SCHEMA)
        .withColumns({"chart_market": extract_feed_market(), "status": status})
        .select(
            *DOCUMENT_ID_FIELDS,
            "status",
            F.array_size("entry").alias("entries"),
            F.col("fetched_at").alias("extracted_at"),
            "landed_at",
            "feed_url",
            F.when(is_valid, F.transform("entry", _parse_track)).alias("tracks"),
            F.when(~is_valid, F.col("body")).alias("body"),
        )
    )


def explode_document_entries(
    parsed_documents: DataFrame, chart_size: int | None = None
) -> DataFrame:
    """Explode valid documents to one row per entry, optionally only the first `chart_size` of each.

    The output has the `FEED_ENTRIES_SCHEMA` columns plus the document's `landed_at`.
    """
    tracks = F.col("tracks") if chart_size is None else F.slice("tracks", 1, chart_size)
    # Exploding a bare column makes Spark add a size filter, which would parse each body again.
    exploded_tracks = F.posexplode(F.coalesce(tracks, F.array())).alias(
        "position", "track"
    )
    return (
        parsed_documents.select(
            *DOCUMENT_ID_FIELDS, "extracted_at", "landed_at", exploded_tracks
        )
        .select("*", "track.*", F.col("position").cast("bigint").alias("entry_pos"))
        .select(*FEED_ENTRIES_SCHEMA, "landed_at")
    )


def get_rejected_documents(parsed_documents: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with the rejection reason and raw body."""
    rejected_df = parsed_documents.filter(F.col("status") != VALID).withColumnRenamed(
        "status", "reason"
    )
    return rejected_df.select(*REJECTED_DOCUMENTS_SCHEMA)


def _required_fields(entry: Column) -> dict[str, Column]:
    return {
        "track_id": entry["id"]["attributes"]["im:id"],
        "track_name": entry["im:name"]["label"],
        "artist_name": entry["im:artist"]["label"],
        "genre": entry["category"]["attributes"]["label"],
    }


def _lacks_required_field(entry: Column) -> Column:
    return reduce(or_, (field.isNull() for field in _required_fields(entry).values()))


def _optional_text(field: Column) -> Column:
    return F.when(field.isNull(), "").otherwise(field.cast("string"))


def _parse_price(entry: Column) -> Column:
    """Parse the price, returning zero if it is missing or empty and null if it is not numeric."""
    amount = entry["im:price"]["attributes"]["amount"]
    return F.when(amount != "", parse_decimal(amount)).otherwise(0.0)


def _parse_track(entry: Column) -> Column:
    return F.struct(
        *(
            field.cast("string").alias(name)
            for name, field in _required_fields(entry).items()
        ),
        _optional_text(entry["im:collection"]["im:name"]["label"]).alias("album_name"),
        _optional_text(entry["im:releaseDate"]["label"])
        .substr(1, 10)
        .alias("release_date"),
        _parse_price(entry).alias("price"),
    )
