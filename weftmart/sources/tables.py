"""Parquet tables with atomic writes.

Spark's built-in overwrite truncates a table before writing, and its append duplicates rows when a
job is rerun. Here Spark writes to a hidden folder, and a single rename commits the result::

    sales/v000001/...                      an older version, retained for active readers
    sales/v000002/write=000001/            the current version, as written by ``replace``
    sales/v000002/write=000002_<label>/    one folder per ``append``

Like a streaming checkpoint, a table requires a single writer at a time and atomic renames.
"""

import re

from pyspark.sql import DataFrame

from weftmart.schemas import Columns, conform_to_schema, to_ddl, create_small_dataframe
from weftmart.sources.folders import Folder

_RECEIPT_PATH = "_receipt/rows"


class StoredTable:
    """A table with a declared schema, stored in ``folder``.

    If ``seed`` is the path of existing Parquet data, the table starts as a copy of that data.
    The copy is made on the first write; the seed itself is never modified.
    """

    def __init__(self, folder: Folder, columns: Columns, seed: str | None = None):
        self.folder = folder
        self.columns = columns
        self._seed = seed

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return max(self._version_numbers(), default=0)

    def location(self) -> str | None:
        """Return the path of the current data, or None if the table doesn't exist."""
        return self._current().path if self.version() else self._seed

    def read(self) -> DataFrame:
        """Return a snapshot unaffected by later writes; empty if the table doesn't exist."""
        location = self.location()
        return self._scan([location] if location else [], self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._start_version(self._draft(rows, anew=True))

    def append(
        self, rows: DataFrame, label: str = "", receipt: DataFrame | None = None
    ) -> bool:
        """Append ``rows``, or return False if ``label`` is already in the current version.

        ``receipt`` is an optional audit record for the append, committed atomically with the rows.
        """
        self.take_over_seed()
        if label in self.labels():
            return False
        temp_folder = self._draft(rows, anew=False)
        if receipt is not None:
            receipt.write.parquet((temp_folder / _RECEIPT_PATH).path)
        temp_folder.rename_to(self._next_write(label))
        return True

    def take_over_seed(self) -> None:
        """Copy the seed data now, if the table has a seed and has never been written."""
        if self._seed and not self.version():
            self._copy_seed()

    def labels(self) -> list[str]:
        """Return the labels of the appends to the current version."""
        return [
            name.partition("_")[2] for name in self._current().names() if "_" in name
        ]

    def receipts(self, columns: Columns) -> DataFrame:
        """Return the audit records of all appends since the table was last overwritten."""
        version_folder = self._current()
        folders = [
            version_folder / name / _RECEIPT_PATH for name in version_folder.names()
        ]
        return self._scan(
            [folder.path for folder in folders if folder.exists()], columns
        )

    def superseded(self) -> list[Folder]:
        """Return the folders with no current data, safe to delete once their readers finish."""
        return [
            self._version(number) for number in sorted(self._version_numbers())[:-1]
        ]

    def _copy_seed(self) -> None:
        self.replace(self.read())

    def _start_version(self, temp_folder: Folder) -> None:
        version_folder = self.folder.draft()
        temp_folder.rename_to(version_folder / _format_write_folder_name(1))
        version_folder.rename_to(self._version(self.version() + 1))

    def _draft(self, rows: DataFrame, anew: bool) -> Folder:
        """Write the rows to a hidden temporary folder. ``anew`` indicates a full overwrite."""
        temp_folder = self.folder.draft()
        conform_to_schema(rows, self.columns).write.parquet(temp_folder.path)
        return temp_folder

    def _scan(self, paths: list[str], columns: Columns) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_small_dataframe(spark, [], columns)
        return spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _next_write(self, label: str = "") -> Folder:
        version_folder = self._current()
        return version_folder / _format_write_folder_name(
            len(version_folder.names()) + 1, label
        )

    def _current(self) -> Folder:
        return self._version(max(self.version(), 1))

    def _version_numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v[0-9]+", name)
        ]

    def _version(self, number: int) -> Folder:
        return self.folder / f"v{number:06d}"


def _format_write_folder_name(number: int, label: str = "") -> str:
    return f"write={number:06d}_{label}".removesuffix("_")
