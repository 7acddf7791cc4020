"""Scratch storage in the cluster's shared folder, where it survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weftmart.session import changed_settings
from weftmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark splits scans by bytes and files. Cap rows per file so compressed data can't overload a task.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 100_000}

# Without an open writer per output partition, a task must first sort by the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="weftmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder for one job, under this application's folder."""
    app_folder_name = f"weftmart-{spark.sparkContext.applicationId}"
    return get_shared_folder(spark) / app_folder_name / f"{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage. Best for narrow rows read back in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, compact: bool = False, by: str | None = None
) -> DataFrame:
    """Write the rows to Parquet and read them back, so later scans benefit from column pruning.

    This also gives Spark accurate size statistics, so it can plan a broadcast join for small data
    without first shuffling the other side. ``compact`` trades a slightly slower write for much
    smaller files.

    ``by`` names a low-cardinality partition column, which moves to the end of the schema. Later
    filters on that column benefit from partition pruning.
    """
    return _write_and_read_back(
        rows, _scoped_folders.get([]), by, **(_COMPACT_WRITE_OPTIONS if compact else {})
    )


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate scratch data."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope_folders = _scoped_folders.get([])
        with temporary_storage():
            return _write_and_read_back(step(*args, **kwargs), outer_scope_folders)

    return wrapper


@contextmanager
def temporary_storage() -> Iterator[None]:
    """Delete the folders that ``materialize`` creates within a block or function when it exits.

    DataFrames backed by them must not be used afterwards. The library deletes nothing else.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = folder.resolve()
            file_system.delete(path, True)


def _write_and_read_back(
    rows: DataFrame,
    created_folders: list[Folder],
    by: str | None = None,
    **options: str | int,
) -> DataFrame:
    folder = new_scratch_folder(rows.sparkSession, "rows")
    created_folders.append(folder)
    writer = rows.write.options(**options)
    if by:
        with changed_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy(by).parquet(folder.path)
    else:
        writer.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
