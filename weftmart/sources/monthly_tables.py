"""Tables partitioned by month, so that an update rewrites only the affected partitions.

Each write is partitioned by Spark and includes a metadata file that records the table's
watermarks and which months have been rewritten::

    sales/v000002/write=000001/month=2021-06/    superseded, retained for active readers
    sales/v000002/write=000001/month=2021-07/
    sales/v000002/write=000002/month=2021-06/    written by ``rewrite_months``
"""

import json
from collections.abc import Collection, Iterator, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from weftmart.functions.dates import UNDATED, date_literal, month_key, month_of
from weftmart.operators.periods import on_days
from weftmart.schemas import Columns, conform_to_schema, to_ddl
from weftmart.session import SMALL_PARTITION_SETTINGS, changed_settings
from weftmart.sources.folders import Folder
from weftmart.sources.tables import StoredTable

_METADATA_FILE = "_note.json"

# Spark splits scans by bytes and files. Cap rows per file so compressed data can't overload a task.
_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 250_000}


class DatePartitionSpec(NamedTuple):
    """A table's date and ID columns, and whether its rows arrive in date order (``in_order``)."""

    day: str
    key: str
    in_order: bool = False


RAW_PARTITION_SPEC = DatePartitionSpec("transaction_date", "id")


class Watermarks(NamedTuple):
    """A table's high watermarks: its latest date, if any, and the highest ID assigned."""

    last_date: date | None = None
    last_id: int = 0


def read_marks(
    rows: DataFrame,
    dating: DatePartitionSpec = RAW_PARTITION_SPEC,
    least: Watermarks = Watermarks(),
) -> Watermarks:
    """Compute watermarks by scanning ``rows``, using ``least`` as the lower bound."""
    last_date = greatest(F.max(dating.day), date_literal(least.last_date))
    return Watermarks(
        *rows.agg(last_date, greatest(F.max(dating.key), lit(least.last_id))).first()
    )


class MonthlyTable(StoredTable):
    """A ``StoredTable`` whose month partitions can be read and overwritten independently."""

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        dating: DatePartitionSpec,
        seed: str | None = None,
    ):
        super().__init__(folder, columns, seed)
        self._dating = dating

    def marks(self) -> Watermarks:
        """Return the last committed watermarks from metadata, or scan the seed before any write."""
        return (
            self._note()[0] if self.version() else read_marks(self.read(), self._dating)
        )

    def location(self) -> str | None:
        """Return the path of the current data, as a glob pattern if any month was rewritten."""
        if not self._note()[1]:
            return super().location()
        version_folder = self._current()
        partition_paths = [
            f"{write}/month={month}" for write, month in self._partitions(live=True)
        ]
        return (
            version_folder
            / f"{{{','.join(partition_paths or version_folder.names()[-1:])}}}"
        ).path

    def in_months(self, months: Collection[str]) -> DataFrame:
        """Return the rows for the given months (yyyy-MM)."""
        return self._where(col("month").isin(list(months)))

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Return the rows for the given dates."""
        return self.in_months(set(map(month_of, days))).filter(
            on_days(self._dating.day, days)
        )

    def after(self, day: date | None) -> DataFrame:
        """Return the rows dated after ``day``, or all rows if ``day`` is None."""
        if day is None:
            return self.read()
        is_after_day = col(self._dating.day) > date_literal(day)
        return self._where(is_after_day & (col("month") >= month_of(day)))

    def rewrite_months(
        self, rows: DataFrame, months: Collection[str], dealt: bool = False
    ) -> None:
        """Atomically overwrite ``months`` with ``rows``, preserving other files and audit records.

        Set ``dealt`` if the rows are already partitioned by month, as in the table's own files.
        This skips the shuffle, both for them and for any remaining seed rows.
        """
        if not self.version():
            unchanged_df = self._where(~col("month").isin(list(months)))
            combined_df = unchanged_df.union(conform_to_schema(rows, self.columns))
            self._start_version(
                self._write(
                    combined_df, Watermarks(), {}, dealt or self._dating.in_order
                )
            )
        elif months:
            watermarks, rewritten_after = self._note()
            other_months = {month for _, month in self._partitions(live=True)} - {
                UNDATED,
                *months,
            }
            retained_watermarks = read_marks(
                self.in_months(sorted(other_months)[-1:]), self._dating
            )
            rewritten_after |= dict.fromkeys(months, len(self._current().names()))
            temp_folder = self._write(
                rows,
                Watermarks(retained_watermarks.last_date, watermarks.last_id),
                rewritten_after,
                dealt,
            )
            temp_folder.rename_to(self._next_write())

    def scattered_months(self) -> list[str]:
        """Return the months fragmented across several writes. Rewriting compacts their files."""
        months = [month for _, month in self._partitions(live=True)]
        return sorted({month for month in months if months.count(month) > 1})

    def superseded(self) -> list[Folder]:
        """Return the folders of older versions and the stale partitions of rewritten months."""
        version_folder = self._current()
        stale_partitions = self._partitions(live=False)
        return [
            *super().superseded(),
            *(
                version_folder / f"{write}/month={month}"
                for write, month in stale_partitions
            ),
        ]

    def _where(self, condition: Column) -> DataFrame:
        if self.version():
            columns = {**self.columns, "write": "string", "month": "string"}
            reader = self.folder.spark.read.schema(to_ddl(columns))
            rows = reader.option("basePath", self._current().path).parquet(
                self.location()
            )
        else:
            rows = self.read().withColumn("month", month_key(self._dating.day))
        return rows.filter(condition).select(*self.columns)

    def _copy_seed(self) -> None:
        """Copy the seed without a shuffle, since rows in load order span few months per task."""
        with changed_settings(self.folder.spark, SMALL_PARTITION_SETTINGS):
            self._start_version(
                self._write(self.read(), Watermarks(), {}, in_order=True)
            )

    def _draft(self, rows: DataFrame, anew: bool) -> Folder:
        watermarks, rewritten_after = (Watermarks(), {}) if anew else self._note()
        return self._write(rows, watermarks, rewritten_after, self._dating.in_order)

    def _write(
        self,
        rows: DataFrame,
        watermarks: Watermarks,
        rewritten_after: Mapping[str, int],
        in_order: bool,
    ) -> Folder:
        """Write the rows, partitioned by month, and their metadata to a temporary folder.

        Rebalancing keeps the file count per month low while splitting skewed months across tasks.
        """
        date_col = self._dating.day
        temp_folder = self.folder.draft()
        with_month_df = conform_to_schema(rows, self.columns).withColumn(
            "month", month_key(date_col)
        )
        partitioned_df = (
            with_month_df if in_order else with_month_df.hint("rebalance", "month")
        )
        writer = partitioned_df.sortWithinPartitions("month", date_col).write.options(
            **_WRITE_OPTIONS
        )
        writer.partitionBy("month").parquet(temp_folder.path)
        # Using observe() on the write would avoid this scan, but in Spark 4.1 that leaves the
        # session unable to send fitted MLlib models to its tasks.
        watermarks = read_marks(
            self._scan([temp_folder.path], self.columns), self._dating, least=watermarks
        )
        metadata = {**watermarks._asdict(), "rewritten_after": rewritten_after}
        (temp_folder / _METADATA_FILE).write_bytes(
            json.dumps(metadata, default=str).encode()
        )
        return temp_folder

    def _note(self) -> tuple[Watermarks, dict[str, int]]:
        """Read the watermarks and, per rewritten month, how many initial writes are superseded."""
        version_folder = self._current()
        if not (writes := version_folder.names()):
            return Watermarks(), {}
        metadata = json.loads(
            (version_folder / writes[-1] / _METADATA_FILE).read_bytes()
        )
        last_date = metadata["last_date"] and date.fromisoformat(metadata["last_date"])
        return Watermarks(last_date, metadata["last_id"]), metadata["rewritten_after"]

    def _partitions(self, live: bool) -> Iterator[tuple[str, str]]:
        """Yield (write, month) for each current partition if ``live``, else each superseded one."""
        version_folder = self._current()
        rewritten_after = self._note()[1]
        for write_index, write in enumerate(version_folder.names()):
            for name in (version_folder / write).names():
                column, _, month = name.partition("=")
                if (
                    column == "month"
                    and (write_index >= rewritten_after.get(month, 0)) == live
                ):
                    yield write, month
