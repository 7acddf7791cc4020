"""Build warehouse models and compute their control totals."""

import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from weftmart.schemas import TOTAL
from weftmart.session import map_concurrently
from weftmart.sources.scratch import temporary_storage
from weftmart.warehouse.models import MODELS
from weftmart.warehouse.store import Model, Table, Warehouse

log = logging.getLogger(__name__)

REVENUE_COLUMNS = ("gross_amount", "total_revenue", "daily_revenue")
CONTROL_COLUMNS = {"row_count": "bigint", "revenue": TOTAL}


class ControlTotals(NamedTuple):
    """Totals used to reconcile two representations of a dataset."""

    row_count: int
    revenue: Decimal | None = None


def build_models(warehouse: Warehouse, models: Sequence[Model] = MODELS) -> None:
    """Build tables and views in dependency order, running independent models concurrently.

    Pass one of ``models.LAYERS`` to build only that layer; its upstream layers must exist.
    """
    sorter = TopologicalSorter(
        {model: model.upstream() & set(models) for model in models}
    )
    sorter.prepare()
    while ready_models := sorter.get_ready():
        map_concurrently(
            warehouse.spark, partial(_build_model, warehouse), ready_models
        )
        sorter.done(*ready_models)


def compute_control_totals(df: DataFrame) -> ControlTotals:
    """Return the row count and the sum of the revenue column, if there is one."""
    revenue_sums = [F.sum(column) for column in REVENUE_COLUMNS if column in df.columns]
    return ControlTotals(*df.agg(count("*"), *revenue_sums[:1]).first())


@temporary_storage()
def _build_model(warehouse: Warehouse, model: Model) -> None:
    if isinstance(model, Table):
        inputs = {
            input_name: warehouse.read(source, bookkeeping=True)
            for input_name, source in model.inputs.items()
        }
        warehouse.replace(model, model.compute(**inputs))
    else:
        warehouse.publish(model)
    log.info("built %s", model.qualified_name)
