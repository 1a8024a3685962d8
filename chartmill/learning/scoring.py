"""Model outputs and their evaluation metrics."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

REPORT_KEY = "model_report"


@dataclass(frozen=True)
class Score:
    """A model's metric `value` on held-out `cases`, with a naive `baseline` for comparison."""

    model: str
    metric: str
    cases: int
    value: float | None
    baseline: float | None


@dataclass(frozen=True)
class ScoredResult:
    """A model's materialized output and its score."""

    rows: DataFrame
    score: Score


def report_score(df: DataFrame, score: Score) -> ScoredResult:
    """Log the score, attach it to the DataFrame as a report, and return both."""
    log.info("%s", score)
    return ScoredResult(with_report(df, asdict(score)), score)


def with_report(df: DataFrame, report: dict | list) -> DataFrame:
    """Store a report in the schema metadata, which is preserved when writing to Parquet."""
    return df.withMetadata(df.columns[0], {REPORT_KEY: json.dumps(report)})


def get_report(df: DataFrame) -> dict | list:
    """Read a model's report (held-out score or cluster centroids) from the schema metadata."""
    return json.loads(df.schema[0].metadata[REPORT_KEY])
