"""Replay of an archived table through a streaming job, batch by batch, as in a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx

from weftmart.schemas import Columns, to_ddl
from weftmart.sources.folders import NO_FILE_AGE_LIMIT_OPTIONS, Folder
from weftmart.sources.scratch import new_scratch_folder
from weftmart.streaming.sinks import StreamJob

NUM_REPLAY_BATCHES = 3

_MIN_ROWS_PER_PARTITION = 20_000


def read_parquet_stream(input_folder: Folder, columns: Columns) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_folder`` or any of its subfolders."""
    input_folder.create()
    reader = input_folder.spark.readStream.schema(to_ddl(columns)).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.parquet(input_folder.path, recursiveFileLookup=True)


class TableReplay:
    """A table split by ``order`` into similarly sized batches; ``stream`` reads those released."""

    def __init__(self, rows: DataFrame, order: str):
        spark = rows.sparkSession
        folder = new_scratch_folder(spark, "replay")
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        percentiles = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
        self.size, boundaries = rows.agg(
            count("*"), percentile_approx(order, percentiles, 100)
        ).first()
        batch_index = sum(
            ((col(order) > boundary).cast("int") for boundary in boundaries or []),
            lit(0),
        )
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._waiting.path
        )
        self.stream = read_parquet_stream(self._inbox, dict(rows.dtypes))

    def release(self, batch_index: int) -> None:
        """Atomically move all files of one batch into the stream's input folder."""
        batch_folder = self._waiting / f"delivery={batch_index}"
        if batch_folder.exists():
            batch_folder.rename_to(self._inbox / f"delivery-{batch_index}")


def run_replay(job: StreamJob, *replays: TableReplay) -> DataFrame:
    """Release the batches in order, restarting the job from its checkpoint for each."""
    max_partitions = (
        2 + sum(replay.size for replay in replays) // _MIN_ROWS_PER_PARTITION
    )
    for batch_index in range(NUM_REPLAY_BATCHES):
        for replay in replays:
            replay.release(batch_index)
        job.catch_up(max_partitions)
    return job.read()
