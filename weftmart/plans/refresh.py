"""Resumable daily refresh pipeline: load, build, validate, export and summarise."""

import logging
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from weftmart.plans.etl import run_etl
from weftmart.plans.exports import SUMMARY_COLUMNS, export_or_raise, summarise
from weftmart.quality.suite import RESULT_COLUMNS, ChecksFailed, run_suite
from weftmart.schemas import WAREHOUSE
from weftmart.sources.folders import Folder
from weftmart.warehouse.build import build_models
from weftmart.warehouse.models import LAYERS
from weftmart.warehouse.store import Table, Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = Table(WAREHOUSE, "check_results", RESULT_COLUMNS)
RUN_SUMMARY = Table(WAREHOUSE, "run_summary", SUMMARY_COLUMNS)

MAX_RETRIES = 2

_DONE_MARKER = "done"


class StageState(NamedTuple):
    """A stage's status (``success``, ``failed`` or ``skipped``) and number of attempts started."""

    name: str
    status: str
    attempts: int


def run_daily_refresh(
    warehouse: Warehouse,
    reports_path: str,
    export_folder: Folder,
    run_name: str,
    max_retries: int = MAX_RETRIES,
    retry_delay_seconds: float = 0,
) -> list[StageState]:
    """Run the stages in order until one exhausts its retries, so failed checks block the export.

    Progress is saved in the warehouse folder under ``run_name``, usually the run date. Rerunning
    with the same name, from any process, skips completed stages. Every stage fully overwrites its
    datasets, so a retry cannot drop or duplicate rows.
    """
    stages = {
        "etl": partial(run_etl, warehouse, reports_path),
        **{
            layer: partial(build_models, warehouse, models)
            for layer, models in LAYERS.items()
        },
        "checks": partial(_run_quality_checks, warehouse),
        "export": partial(export_or_raise, warehouse, export_folder),
        "summary": partial(_publish_summary, warehouse),
    }
    state_folder = warehouse.folder / "refreshes" / run_name
    for name, stage_fn in stages.items():
        if not _run_stage_with_retries(
            state_folder, name, stage_fn, max_retries, retry_delay_seconds
        ):
            break
    return [_read_stage_state(state_folder, name) for name in stages]


def _run_stage_with_retries(
    state_folder: Folder,
    name: str,
    stage_fn: Callable[[], object],
    max_retries: int,
    retry_delay_seconds: float,
) -> bool:
    """Run a stage until it succeeds or exhausts its retries, and return whether it succeeded.

    Each attempt is recorded before it starts, so a crash counts towards the limit.
    """
    while (state := _read_stage_state(state_folder, name)).status != "success":
        if state.attempts > max_retries:
            return False
        if state.attempts:
            time.sleep(retry_delay_seconds)
        (state_folder / name / f"attempt-{state.attempts + 1}").create()
        try:
            stage_fn()
        except ChecksFailed as error:
            log.error(
                "attempt %d at stage %s failed: %s", state.attempts + 1, name, error
            )
        except Exception:
            log.exception("attempt %d at stage %s failed", state.attempts + 1, name)
        else:
            (state_folder / name / _DONE_MARKER).create()
    return True


def _read_stage_state(state_folder: Folder, name: str) -> StageState:
    markers = (state_folder / name).names()
    if _DONE_MARKER in markers:
        return StageState(name, "success", len(markers) - 1)
    return StageState(name, "failed" if markers else "skipped", len(markers))


def _run_quality_checks(warehouse: Warehouse) -> None:
    result = run_suite(warehouse)
    warehouse.replace(CHECK_RESULTS, result.to_frame(warehouse.spark))
    result.raise_on_failure()


def _publish_summary(warehouse: Warehouse) -> None:
    summary = summarise(warehouse)
    warehouse.replace(RUN_SUMMARY, summary)
    for metric, value, status in summary.collect():
        log.info("%-28s %s", metric, value if status == "ok" else status)
