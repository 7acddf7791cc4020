"""ETL run log that records an event when a step starts, when it succeeds, and when the run ends."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from secrets import token_hex

from pyspark.sql import functions as F

from weftmart.quality.monitoring import FINAL_STEP, FAILED, STARTED, SUCCESS
from weftmart.schemas import AMOUNT, ETL_LOG, RAW, create_small_dataframe
from weftmart.warehouse.store import Table, Warehouse

log = logging.getLogger(__name__)

# The row count of a single run can overflow a 32-bit integer.
_EVENT_COLUMNS = {**ETL_LOG, "rows_processed": "bigint"}
RUN_LOG = Table(
    RAW, "etl_log", {**_EVENT_COLUMNS, "mode": "string", "duration_seconds": AMOUNT}
)

MAX_ERROR_LENGTH = 500


class RunLog:
    """Event logger for one new run. Events are written immediately so that they survive a crash.

    Every event includes the run's ``mode``, and the final event also includes its duration.
    """

    def __init__(self, warehouse: Warehouse, mode: str):
        self.started_at = _utc_now()
        self.completed_at: datetime | None = None
        self.run_id = f"run_{self.started_at:%Y%m%d_%H%M%S}_{token_hex(3)}"
        self._mode = mode
        self._warehouse = warehouse
        last_id = warehouse.stored(RUN_LOG).read().agg(F.max("id")).first()[0]
        self._ids = count((last_id or 0) + 1)

    @property
    def duration_seconds(self) -> Decimal | None:
        """The run duration in seconds, or ``None`` if the run has not finished."""
        if self.completed_at is None:
            return None
        seconds = Decimal(str((self.completed_at - self.started_at).total_seconds()))
        return seconds.quantize(Decimal("0.01"), ROUND_HALF_UP)

    def started(self, step: str) -> None:
        """Record that the step started."""
        self._append(step, STARTED)

    def succeeded(self, step: str, row_counts: Mapping[str, int]) -> None:
        """Record that the step succeeded, with the row count for each section."""
        details = ", ".join(
            f"{row_count} {section} rows" for section, row_count in row_counts.items()
        )
        self._append(step, SUCCESS, sum(row_counts.values()), details)

    @contextmanager
    def recording_failure(self) -> Iterator[None]:
        """Mark the run as failed if the block raises or is interrupted, then re-raise."""
        try:
            yield
        except BaseException as error:
            try:
                self._append(FINAL_STEP, FAILED, details=describe_error(error))
            except Exception:
                log.exception("could not record the failure of %s", self.run_id)
            raise

    def _append(
        self,
        step: str,
        status: str,
        row_count: int | None = None,
        details: str | None = None,
    ) -> None:
        now = _utc_now()
        if step == FINAL_STEP:
            self.completed_at = now
        completed_at = None if status == STARTED else now
        event = (
            next(self._ids),
            self.run_id,
            step,
            status,
            row_count,
            details,
            now,
            completed_at,
        )
        event += (self._mode, self.duration_seconds)
        warehouse = self._warehouse
        warehouse.append(
            RUN_LOG, create_small_dataframe(warehouse.spark, [event], RUN_LOG.columns)
        )
        log.info("%s: %s %s %s", self.run_id, step, status, details or "")


def describe_error(error: BaseException) -> str:
    """Return the exception type and message, truncated to ``MAX_ERROR_LENGTH``."""
    return f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
