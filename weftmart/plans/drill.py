"""Crash recovery drill: interrupt the daily refresh mid-stage and restart it."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from weftmart.plans.refresh import StageState, run_daily_refresh
from weftmart.sources.folders import Folder
from weftmart.warehouse.store import Table, Warehouse

log = logging.getLogger(__name__)


class SimulatedCrash(BaseException):
    """An injected crash. Like an interrupt, it bypasses ``except Exception`` and aborts the run."""


class _FaultInjectingWarehouse(Warehouse):
    """Crashes instead of replacing a table in ``crash_tables``, and removes it from the set."""

    def __init__(self, folder: Folder, crash_tables: set[Table]):
        super().__init__(folder.spark, folder.path)
        self._stops = crash_tables

    def replace(self, table: Table, df: DataFrame) -> None:
        if table in self._stops:
            self._stops.remove(table)
            raise SimulatedCrash(f"before {table.qualified_name} was written")
        super().replace(table, df)


def refresh_with_simulated_crashes(
    folder: Folder, reports_path: str, exports: Folder, crash_before: Iterable[Table]
) -> list[StageState]:
    """Refresh the warehouse in ``folder``, crashing once before writing each of the given tables.

    Each restart relies only on the state that the crashed run persisted in the folder.
    """
    crash_tables = set(crash_before)
    while True:
        try:
            return run_daily_refresh(
                _FaultInjectingWarehouse(folder, crash_tables),
                reports_path,
                exports,
                "drill",
            )
        except SimulatedCrash as crash:
            log.warning("stopped %s; starting again", crash)
