"""Warehouse exports: CSV datasets for a dashboard tool, and the end-of-run summary."""

import logging
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from weftmart.functions.amounts import mean
from weftmart.operators.joins import can_broadcast
from weftmart.schemas import TOTAL, create_small_dataframe
from weftmart.session import map_concurrently
from weftmart.sources.csv_files import read_csv, write_csv
from weftmart.sources.folders import Folder
from weftmart.warehouse import models
from weftmart.warehouse.build import CONTROL_COLUMNS, compute_control_totals
from weftmart.warehouse.store import Model, Warehouse

log = logging.getLogger(__name__)

EXPORTED_MODELS = (*models.LAYERS["analytics"], *models.LAYERS["marts"])
SUMMARY_MODELS = (
    *models.RAW_TABLES,
    *models.LAYERS["marts"],
    models.MONTHLY_REVENUE,
    models.TOP_PRODUCTS,
)

EXPORT_COLUMNS = {
    "dataset": "string",
    "status": "string",
    **CONTROL_COLUMNS,
    "error": "string",
}
SUMMARY_COLUMNS = {"metric": "string", "value": TOTAL, "status": "string"}


class ExportResult(NamedTuple):
    """The result of exporting one dataset. Control totals are read back from the written files."""

    dataset: str
    status: str
    row_count: int | None = None
    revenue: Decimal | None = None
    error: str | None = None


class ExportFailed(Exception):
    """At least one dataset could not be exported."""


def export_datasets(warehouse: Warehouse, exports: Folder) -> list[ExportResult]:
    """Write each of the nine datasets to its own CSV folder. One failure doesn't stop the rest."""
    return map_concurrently(
        warehouse.spark, partial(_export_dataset, warehouse, exports), EXPORTED_MODELS
    )


def export_or_raise(warehouse: Warehouse, exports: Folder) -> None:
    """Attempt every export, then raise ``ExportFailed`` if any of them failed."""
    failures = [
        result for result in export_datasets(warehouse, exports) if result.error
    ]
    if failures:
        raise ExportFailed(
            "; ".join(f"{result.dataset}: {result.error}" for result in failures)
        )


def summarise(warehouse: Warehouse) -> DataFrame:
    """Return eight dataset row counts and four fact table metrics, ``missing`` if unreadable."""
    metrics_per_model = map_concurrently(
        warehouse.spark, partial(_compute_metrics, warehouse), SUMMARY_MODELS
    )
    metrics = [
        metric for model_metrics in metrics_per_model for metric in model_metrics
    ]
    return create_small_dataframe(warehouse.spark, metrics, SUMMARY_COLUMNS)


def _export_dataset(
    warehouse: Warehouse, exports: Folder, model: Model
) -> ExportResult:
    try:
        df = warehouse.read(model)
        # Spark scans the largest files first. Restoring the order is cheap for a small fact table.
        if model is models.FACT_SALES and can_broadcast(df):
            df = df.orderBy("sale_id")
        write_csv(df, exports, model.name)
        control_totals = compute_control_totals(
            read_csv(exports, model.name, df.schema)
        )
    except Exception as error:
        log.exception("could not export %s", model.name)
        return ExportResult(
            model.name, "failed", error=f"{type(error).__name__}: {error}"
        )
    return ExportResult(model.name, "success", *control_totals)


def _compute_metrics(warehouse: Warehouse, model: Model) -> list[tuple]:
    aggregates = {model.qualified_name: count("*")}
    if model is models.FACT_SALES:
        aggregates |= {
            "customers": count_distinct("customer_key"),
            "total_units": F.sum("quantity"),
            "total_revenue": F.sum("gross_amount"),
            "avg_order_value": mean("gross_amount"),
        }
    try:
        values = (
            warehouse.read(model)
            .agg(*(expr.cast(TOTAL) for expr in aggregates.values()))
            .first()
        )
    except Exception as error:
        log.warning("could not read %s: %s", model.qualified_name, error)
        return [(metric, None, "missing") for metric in aggregates]
    return [
        (metric, value, "ok") for metric, value in zip(aggregates, values, strict=True)
    ]
