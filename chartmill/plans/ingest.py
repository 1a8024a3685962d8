"""Batch jobs that validate all landed documents and flatten their entries into a table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartmill.operators.sizes import ensure_min_parallelism
from chartmill.schemas import FEED_ENTRIES_SCHEMA, MARKET_WEEK_KEY, to_ddl
from chartmill.sources.feeds import (
    DOCUMENT_ID_FIELDS,
    REJECTED_DOCUMENTS_SCHEMA,
    VALID,
    parse_documents,
    get_rejected_documents,
)
from chartmill.sources.partitioned import PartitionedTable
from chartmill.sources.scratch import written

log = logging.getLogger(__name__)

ENTRY, REJECTED = "entry", "rejected"
QUARANTINE_MESSAGE = "%d chart documents were set aside in %s"


@dataclass(frozen=True)
class IngestResult:
    """The stored output of an ingest job and the documents it quarantined."""

    rows: DataFrame
    rejected: DataFrame


def validate_documents(documents: DataFrame, output_dir: str) -> IngestResult:
    """Assign each document a status and quarantine invalid ones in `<output_dir>/rejected`."""
    validated = written(
        parse_documents(ensure_min_parallelism(documents)).drop("tracks")
    )
    rejected = _quarantine_rejected(validated, output_dir)
    return IngestResult(
        validated.select(*DOCUMENT_ID_FIELDS, "status", "entries"), rejected
    )


def store_entries(documents: DataFrame, output_dir: str) -> IngestResult:
    """Write valid documents' entries and rejected documents, partitioned by snapshot date and market.

    Both go to `<output_dir>/parsed` in one pass, partitioned first by `kind`, to avoid caching.
    """
    schema = {**FEED_ENTRIES_SCHEMA, **REJECTED_DOCUMENTS_SCHEMA, "kind": "string"}
    spark = documents.sparkSession
    is_valid = F.col("status") == VALID
    table = PartitionedTable(
        spark, f"{output_dir}/parsed", schema, ["kind", *MARKET_WEEK_KEY]
    )
    flattened = (
        parse_documents(documents)
        .select("*", F.posexplode_outer("tracks").alias("position", "track"))
        .filter(~is_valid | F.col("position").isNotNull())
        .select("*", "track.*", F.col("position").cast("bigint").alias("entry_pos"))
        .withColumns(
            {
                "reason": F.col("status"),
                "kind": F.when(is_valid, ENTRY).otherwise(REJECTED),
            }
        )
    )
    table.replace_partitions(flattened, regroup=False)
    rejected = table.read([REJECTED]).select(*REJECTED_DOCUMENTS_SCHEMA)
    if REJECTED in table.partitions():
        log.warning(
            QUARANTINE_MESSAGE, rejected.count(), f"{table.path}/kind={REJECTED}"
        )
    return IngestResult(table.read([ENTRY]).select(*FEED_ENTRIES_SCHEMA), rejected)


def _quarantine_rejected(parsed: DataFrame, output_dir: str) -> DataFrame:
    path = f"{output_dir}/rejected"
    observation = Observation()
    rejected = get_rejected_documents(parsed).observe(
        observation, F.count("*").alias("documents")
    )
    rejected.write.mode("overwrite").parquet(path)
    if observation.get["documents"]:
        log.warning(QUARANTINE_MESSAGE, observation.get["documents"], path)
    return parsed.sparkSession.read.schema(to_ddl(REJECTED_DOCUMENTS_SCHEMA)).parquet(
        path
    )
