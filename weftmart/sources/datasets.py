"""Read input tables from a data folder.

A data folder contains ``<table>.parquet`` for each table, as a single file or a folder of files.
A warehouse can also be used as a data folder, in which case its raw tables are read.
"""

from pyspark.sql import DataFrame, SparkSession

from weftmart.schemas import INPUT_TABLES, RAW, to_ddl
from weftmart.sources.folders import Folder
from weftmart.sources.monthly_tables import RAW_PARTITION_SPEC, MonthlyTable
from weftmart.sources.tables import StoredTable


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to a table's current data."""
    return _find_warehouse_path(spark, data_dir, name) or f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or its stored schema if in a warehouse."""
    if location := _find_warehouse_path(spark, data_dir, name):
        return spark.read.parquet(location, recursiveFileLookup=True)
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def _find_warehouse_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    folder = Folder(spark, str(data_dir)) / RAW / name
    columns = INPUT_TABLES[name]
    if RAW_PARTITION_SPEC.day in columns:
        return MonthlyTable(folder, columns, RAW_PARTITION_SPEC).location()
    return StoredTable(folder, columns).location()
