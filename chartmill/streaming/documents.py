"""Streaming jobs that ingest chart documents from the landing directory and monitor feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.times import is_late
from chartmill.schemas import FEED_ENTRIES_SCHEMA, MARKET_WEEK_KEY
from chartmill.sources import feeds
from chartmill.sources.merged import MergedTable, make_sum_reducer
from chartmill.sources.scratch import cached
from chartmill.streaming.runner import IdempotentAppendTable, process_available

FEED_HEALTH_SCHEMA = {
    "landed_on": "date",
    "chart_market": "string",
    "documents": "bigint",
    "invalid_documents": "bigint",
    "empty_documents": "bigint",
    "late_documents": "bigint",
    "entries": "bigint",
}


def ingest_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Append the entries of valid documents to `entries`, and invalid documents to `rejected`."""
    spark = documents.sparkSession
    entries_table = IdempotentAppendTable(
        spark, f"{folder}/entries", FEED_ENTRIES_SCHEMA, MARKET_WEEK_KEY
    )
    rejected_table = IdempotentAppendTable(
        spark, f"{folder}/rejected", feeds.REJECTED_DOCUMENTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feeds.parse_documents(batch_df)) as parsed_df:
            entries_table.append(feeds.explode_document_entries(parsed_df), batch_id)
            rejected_table.append(feeds.get_rejected_documents(parsed_df), batch_id)

    process_available(documents, folder, process_batch)
    return entries_table.read()


def monitor_feed_health(documents: DataFrame, folder: str) -> DataFrame:
    """Maintain document counts and quality metrics per landing date and market in `health`.

    Each batch increments the counts, so every document is counted however late it arrives.
    """
    sum_reducer = make_sum_reducer("landed_on", "chart_market")
    table = MergedTable(
        documents.sparkSession, f"{folder}/health", FEED_HEALTH_SCHEMA, sum_reducer
    )
    is_valid = F.col("status") == feeds.VALID
    counts = feeds.parse_documents(documents).select(
        F.col("landed_at").cast("date").alias("landed_on"),
        "chart_market",
        F.lit(1).alias("documents"),
        (~is_valid).cast("int").alias("invalid_documents"),
        (is_valid & (F.col("entries") == 0)).cast("int").alias("empty_documents"),
        is_late("landed_at").cast("int").alias("late_documents"),
        F.when(is_valid, F.col("entries")).otherwise(0).alias("entries"),
    )
    process_available(counts, folder, table.merge)
    return table.read()
