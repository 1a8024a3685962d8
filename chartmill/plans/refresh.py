"""The weekly pipeline: load, fact table, artist table and checks, resumable after any stage."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import functions as F

from chartmill.functions.times import timestamp_ntz_literal
from chartmill.plans import models, relations
from chartmill.plans.load import REJECTED, load_week
from chartmill.quality.checks import DECLARED_CHECKS, Rule, run_checks
from chartmill.sources.tables import create_literal_df
from chartmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "fact", "artists", "checks")

PUBLISHED = "published"
PASSED = "passed"
FAILED = "failed"
STOPPED = "stopped"

RUN_LOG_SCHEMA = {"run_time": "timestamp_ntz", "stage": "string", "outcome": "string"}


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    checks: Sequence[Rule] = DECLARED_CHECKS,
    stop_after: str | None = None,
    retry_delay_seconds: float = 0,
    per_market: bool = False,
) -> str:
    """Start or resume the weekly run identified by `run_time` and return its status.

    - 'passed' or 'failed': the result of the quality checks. The marts are published either way.
    - 'refused': a document was invalid and no table changed. Rerunning retries the load.
    - 'stopped': the `stop_after` stage finished. The remaining stages run on the next call.

    A stage is recorded in the run log only after all its output is written; logged stages are skipped.
    A stage that raises is retried once before the error propagates.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}")

    def publish(*selected_models: models.Model) -> str:
        models.publish_models(warehouse, selected_models)
        return PUBLISHED

    stage_fns = {
        "load": lambda: load_week(
            warehouse, landing_dir, run_time, per_market=per_market
        ).status,
        "fact": lambda: publish(*models.FACT_MODELS),
        "artists": lambda: publish(models.DIM_ARTISTS, *models.STARTER_MODELS),
        "checks": lambda: PASSED if run_checks(warehouse, checks).passed else FAILED,
    }
    outcomes = get_finished_stages(warehouse, run_time)
    for stage in STAGES:
        if stage not in outcomes:
            outcomes[stage] = _run_with_one_retry(
                stage, stage_fns[stage], retry_delay_seconds
            )
            if outcomes[stage] == REJECTED:
                return REJECTED
            record = create_literal_df(
                warehouse.spark, RUN_LOG_SCHEMA, [(run_time, stage, outcomes[stage])]
            )
            warehouse.append_rows(relations.RUN_LOG, record)
        if stage == stop_after:
            break
    status = outcomes.get("checks", STOPPED)
    log.log(
        logging.WARNING if status == FAILED else logging.INFO,
        "Run %s: %s",
        run_time,
        status,
    )
    return status


def get_finished_stages(warehouse: Warehouse, run_time: datetime) -> dict[str, str]:
    """Return the outcome of each finished stage of the run."""
    if not warehouse.has(relations.RUN_LOG):
        return {}
    records = warehouse.read(relations.RUN_LOG).filter(
        F.col("run_time") == timestamp_ntz_literal(run_time)
    )
    return dict(records.select("stage", "outcome").collect())


def _run_with_one_retry(
    stage: str, stage_fn: Callable[[], str], delay_seconds: float
) -> str:
    try:
        return stage_fn()
    except Exception:
        log.exception(
            "Stage %s failed; trying once more in %s seconds", stage, delay_seconds
        )
    time.sleep(delay_seconds)
    return stage_fn()
