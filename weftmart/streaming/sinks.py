"""Streaming jobs and table sinks with exactly-once semantics.

On restart, Spark retries the unfinished batch with the same batch ID. Every write is labelled
with that ID, which makes retries idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from weftmart.operators.versions import keep_last
from weftmart.schemas import Columns
from weftmart.session import changed_settings, get_shuffle_partitions
from weftmart.sources.folders import Folder
from weftmart.sources.tables import StoredTable

COMPACT_AFTER_BATCHES = 20

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream, its ``foreachBatch`` handler, and a function that reads the current result.

    A job recreated with the same ``folder`` resumes from the previous job's checkpoint.

    Every batch commits one state store per shuffle partition, and Spark can't coalesce nearly
    empty ones, so set ``max_partitions`` on the first run of a small stream.
    """

    stream: DataFrame
    folder: Folder
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def catch_up(self, max_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self._start(max_partitions, availableNow=True).awaitTermination()

    def start(
        self, interval: str = "1 minute", max_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._start(max_partitions, processingTime=interval)

    def _start(
        self, max_partitions: int | None, **trigger: str | bool
    ) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        spark = self.stream.sparkSession
        # A query copies the session's settings on start, so they can be restored immediately.
        with _QUERY_START_LOCK:
            session_partitions = get_shuffle_partitions(spark)
            num_partitions = min(
                session_partitions, max_partitions or session_partitions
            )
            with changed_settings(
                spark, {"spark.sql.shuffle.partitions": num_partitions}
            ):
                return writer.start()


class MergeOnReadTable:
    """A table with one current row per key, where an upsert writes only the changed rows.

    Changes are appended, and reads return the latest row per key. After ``compact_after``
    batches, the table is compacted into a new version without the superseded rows.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        key: Sequence[str],
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        self._columns = columns
        self._key = key
        self._compact_after = compact_after
        self._changes = StoredTable(folder, {**columns, "batch_id": "bigint"})

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df`` into the table by key."""
        append_batch(
            self._changes, updates_df.withColumn("batch_id", lit(batch_id)), batch_id
        )
        if len(self._changes.labels()) >= self._compact_after:
            self._changes.replace(self._current())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current().select(*self._columns)

    def _current(self) -> DataFrame:
        return keep_last(self._changes.read(), self._key, ["batch_id"])


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if an earlier attempt already committed it."""
    if not table.append(batch_df, f"batch-{batch_id:09d}"):
        # Spark commits streaming state only when the batch is fully consumed.
        batch_df.write.format("noop").mode("append").save()


def create_upsert_job(
    aggregated_df: DataFrame, folder: Folder, key: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregate into a table."""
    table = MergeOnReadTable(folder / "table", dict(aggregated_df.dtypes), key)
    return StreamJob(aggregated_df, folder, table.merge, table.read)
