"""Weekly load: overwrite both raw tables from a week's landed documents, unless any is invalid."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill import schemas
from chartmill.functions.times import format_iso_timestamp, timestamp_ntz_literal
from chartmill.functions.tracks import market_sort_keys
from chartmill.operators.ordering import first_per_key
from chartmill.plans import relations
from chartmill.sources.feeds import VALID, explode_document_entries, parse_documents
from chartmill.sources.landing import list_landed_weeks, read_landed
from chartmill.sources.scratch import cached
from chartmill.sources.tables import create_literal_df
from chartmill.sources.warehouse import Relation, Warehouse

log = logging.getLogger(__name__)

# Number of top positions to load from each chart.
CHART_SIZE = 50

LOADED = "loaded"
REJECTED = "refused"

LOAD_LOG_SCHEMA = {
    "snapshot_date": "date",
    "documents": "bigint",
    "invalid_documents": "bigint",
    "status": "string",
    "serving_snapshot": "date",
    "track_rows": "bigint",
    "artist_rows": "bigint",
    "run_time": "timestamp_ntz",
    "load_number": "bigint",
}


@dataclass(frozen=True)
class LoadReport:
    """A load log row: validation results and the state of the raw tables after the load."""

    snapshot_date: date | None
    documents: int
    invalid_documents: int
    status: str
    serving_snapshot: date | None
    track_rows: int
    artist_rows: int
    run_time: datetime
    load_number: int


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the week's latest document per chart, so a successful retry supersedes a failed fetch."""
    latest_first = [F.desc("extracted_at"), F.desc("feed_id")]
    return first_per_key(parsed.drop("body"), ["chart_id"], latest_first)


def first_seen_tracks(
    entries: DataFrame, run_time: datetime, key: Sequence[str] = ("track_id",)
) -> DataFrame:
    """Deduplicate entries into raw tracks, keeping the first per key in feed order.

    By default a track that charts in several markets is kept only for the first market. Add
    `chart_market` to the key to keep one row per market.
    """
    return _get_first_seen(entries, key, run_time).select(*schemas.RAW_TRACKS_SCHEMA)


def get_first_seen_artists(entries: DataFrame, run_time: datetime) -> DataFrame:
    """Return raw artists: the first entry per untrimmed name and market, duplicate tracks included."""
    return _get_first_seen(entries, schemas.ARTIST_KEY, run_time).select(
        *schemas.RAW_ARTISTS_SCHEMA
    )


def load_week(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    week: date | None = None,
    chart_size: int = CHART_SIZE,
    per_market: bool = False,
) -> LoadReport:
    """Load one week (the latest by default) and append the result to the load log.

    If any chart's latest document is invalid, the week is rejected and the raw tables are unchanged.
    With `per_market`, tracks are deduplicated within each market instead of across markets.
    """
    spark = warehouse.spark
    dedup_key = ("track_id", "chart_market") if per_market else ("track_id",)
    week = week or max(list_landed_weeks(spark, landing), default=None)
    with cached(
        get_latest_documents(parse_documents(read_landed(spark, landing, week)))
    ) as batch:
        document_count, invalid_count = batch.agg(
            F.count("*"), F.count_if(F.col("status") != VALID)
        ).first()
        if not invalid_count:
            entries = explode_document_entries(batch, chart_size)
            warehouse.replace_tables(
                {
                    relations.RAW_TRACKS: first_seen_tracks(
                        entries, run_time, dedup_key
                    ),
                    relations.RAW_ARTISTS: get_first_seen_artists(entries, run_time),
                }
            )

    previous_report = _get_last_load_report(warehouse)
    previous_snapshot = previous_report.serving_snapshot if previous_report else None
    report = LoadReport(
        snapshot_date=week,
        documents=document_count,
        invalid_documents=invalid_count,
        status=REJECTED if invalid_count else LOADED,
        serving_snapshot=previous_snapshot if invalid_count else week,
        track_rows=_count_stored_rows(warehouse, relations.RAW_TRACKS),
        artist_rows=_count_stored_rows(warehouse, relations.RAW_ARTISTS),
        run_time=run_time,
        load_number=previous_report.load_number + 1 if previous_report else 1,
    )
    warehouse.append_rows(
        relations.LOAD_LOG, create_literal_df(spark, LOAD_LOG_SCHEMA, [astuple(report)])
    )
    log.log(logging.WARNING if invalid_count else logging.INFO, "%s", report)
    return report


def load_every_week(
    warehouse: Warehouse, landing: str, run_time: datetime
) -> list[LoadReport]:
    """Run the load for each landed week, oldest first."""
    weeks = list_landed_weeks(warehouse.spark, landing)
    return [load_week(warehouse, landing, run_time, week) for week in weeks]


def _get_first_seen(
    entries: DataFrame, key: Sequence[str], run_time: datetime
) -> DataFrame:
    deduplicated = first_per_key(
        entries, key, [*market_sort_keys(), "chart_id", "entry_pos"]
    )
    timestamp_cols = {
        "extracted_at": format_iso_timestamp("extracted_at"),
        "loaded_at": timestamp_ntz_literal(run_time),
    }
    return deduplicated.withColumns(timestamp_cols)


def _count_stored_rows(warehouse: Warehouse, relation: Relation) -> int:
    return warehouse.read(relation).count() if warehouse.has(relation) else 0


def _get_last_load_report(warehouse: Warehouse) -> LoadReport | None:
    if not warehouse.has(relations.LOAD_LOG):
        return None
    return LoadReport(
        *warehouse.read(relations.LOAD_LOG).orderBy(F.desc("load_number")).first()
    )
