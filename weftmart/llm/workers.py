"""Helpers for running NumPy and Arrow code on text batches in Spark tasks with bounded memory."""

import io
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from weftmart.sources.scratch import new_scratch_folder

Source = TypeVar("Source")
Helper = TypeVar("Helper")

BATCH_BYTES = 3 << 20

# Batches are processed in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

MAX_VOCABULARY_BYTES = 64 << 20

_SHIP_LOCK = Lock()


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def map_texts(
    text: Column | str,
    compute: Callable[[list[bytes]], Iterable],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` as an Arrow UDF that produces one ``return_type`` value per text.

    Lowers the session's Arrow batch size limit to ``BATCH_BYTES``. Several copies of each batch
    are held off-heap, so Spark's default size needs too much memory for a small executor.
    """
    spark = SparkSession.active()
    ship_library(spark.sparkContext)
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(batch).to_numpy(), slice_bytes
            ):
                yield pa.array(
                    list(compute(batch[batch_slice].to_pylist())), arrow_type
                )
            # Workers are reused across tasks, and allocators would otherwise retain peak memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    # Spark would inline a deterministic UDF into each filter on its result and re-evaluate it.
    return arrow_udf(process_batches, data_type).asNondeterministic()(encode_utf8(text))


def slice_by_size(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive items into slices that exceed ``budget`` by less than their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // budget
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


@lru_cache(maxsize=1)
def resident(build: Callable[[Source], Helper], source: Source) -> Helper:
    """Return ``build(source)``, cached across a worker's tasks until another operator evicts it."""
    return build(source)


class BoundedCache(dict):
    """Memoizes ``compute`` by key, clearing all entries once their size exceeds ``megabytes``."""

    _ENTRY_BYTES = 150

    def __init__(self, compute: Callable, megabytes: float):
        super().__init__()
        self._compute = compute
        self._room = self._capacity = megabytes * 1e6

    def __missing__(self, key):
        value = self._compute(key)
        if self._room <= 0:
            self.clear()
            self._room = self._capacity
        self._room -= len(key) + len(value) + self._ENTRY_BYTES
        self[key] = value
        return value


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that executors don't need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is over {MAX_VOCABULARY_BYTES} bytes; is it a vocabulary?"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def ship_library(context: SparkContext) -> None:
    """Ship this library to the executors, unless it was already submitted as an archive."""
    with _SHIP_LOCK:
        _ship_once(context)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_path = (
        new_scratch_folder(SparkSession.active(), "code") / "weftmart-workers.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    context.addPyFile(archive_path.uri())
