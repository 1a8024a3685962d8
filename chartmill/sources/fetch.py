"""Fetch the listed charts on the executors, producing documents for the landing zone."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from http.client import HTTPException
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.times import utc_now
from chartmill.schemas import CHART_FEEDS_SCHEMA, to_ddl, select_fields

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30
REQUESTS_PER_TASK = 4
CHARTS_PER_CHUNK = 256

FETCHED_SCHEMA = select_fields(
    CHART_FEEDS_SCHEMA, "chart_id", "feed_url", "fetched_at", "body"
)


def download(url: str) -> str | None:
    """Return the response body as text, or None if the URL is not HTTPS or the download fails."""
    if not url.startswith("https://"):
        log.warning("%s is not an https URL", url)
        return None
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.read().decode("utf-8")
    except (OSError, HTTPException, ValueError) as error:
        log.warning("Could not fetch %s: %s", url, error)
        return None


def fetch_charts(
    sources: DataFrame, week: date, get: Callable[[str], str | None] = download
) -> DataFrame:
    """Fetch one document per chart listed on or before `week`, in the `chart_feeds` schema.

    A failed fetch yields a null body, which validation reports. Requests run whenever the
    DataFrame is evaluated, so write it to the landing zone once and read it from there.
    """

    def fetch_chart(chart: tuple[int, str]) -> tuple:
        return *chart, utc_now(), get(chart[1])

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                charts = list(batch.itertuples(index=False, name=None))
                for start in range(0, len(charts), CHARTS_PER_CHUNK):
                    results = pool.map(
                        fetch_chart, charts[start : start + CHARTS_PER_CHUNK]
                    )
                    yield pd.DataFrame(list(results), columns=list(FETCHED_SCHEMA))

    active_charts_df = sources.where(F.col("listed_on") <= week).select(
        "chart_id", "feed_url"
    )
    return (
        active_charts_df.repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "chart_id"
        )
        .mapInPandas(fetch_partition, to_ddl(FETCHED_SCHEMA))
        .withColumns(
            {
                "feed_id": F.xxhash64("chart_id", "fetched_at"),
                "snapshot_date": F.lit(week),
                "landed_at": F.col("fetched_at"),
            }
        )
        .select(*CHART_FEEDS_SCHEMA)
    )
