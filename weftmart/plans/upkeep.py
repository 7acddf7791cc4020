"""Warehouse maintenance to limit file build-up from daily loads. Never deletes files."""

from collections.abc import Iterable

from weftmart.sources.folders import REPLACED, UNFINISHED, Folder
from weftmart.warehouse.models import FACT_SALES, RAW_TABLES
from weftmart.warehouse.store import Table, Warehouse


def compact(warehouse: Warehouse) -> dict[str, list[str]]:
    """Compact month partitions fragmented by multiple appends and return those months by table.

    Rows, ids and receipts are unchanged, other partitions are not rewritten, and a rerun is a no-op.
    """
    compacted_months = {}
    for table in (*RAW_TABLES, FACT_SALES):
        stored_table = warehouse.stored(table)
        if months := stored_table.scattered_months():
            warehouse.rewrite_months(table, stored_table.in_months(months), months)
            compacted_months[table.name] = months
    return compacted_months


def find_superseded_folders(
    warehouse: Warehouse, tables: Iterable[Table], export_folder: Folder | None = None
) -> list[Folder]:
    """Return the folders under ``tables`` and ``export_folder`` that contain no current rows.

    An operator can delete them once no job is writing and no earlier query is still reading.
    """
    folders = (
        [export_folder / REPLACED, export_folder / UNFINISHED] if export_folder else []
    )
    for stored_table in map(warehouse.stored, tables):
        folders += [*stored_table.superseded(), stored_table.folder / UNFINISHED]
    return [folder for folder in folders if folder.names()]
