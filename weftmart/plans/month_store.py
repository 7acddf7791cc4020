"""Store staged sales partitioned by month, so that a correction rewrites only its own partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weftmart.schemas import SALES_TRANSACTIONS, create_small_dataframe
from weftmart.sources.folders import Folder
from weftmart.warehouse.staging import stage_sales


def write_months(store: Folder, staged_df: DataFrame) -> None:
    """Write a new store. Rebalancing spreads a skewed month over many tasks and files."""
    staged_df.hint("rebalance", "month_key").write.partitionBy("month_key").parquet(
        store.path
    )


def read_months(store: Folder) -> DataFrame:
    """Read all monthly partitions of the store."""
    schema = stage_sales(
        create_small_dataframe(store.spark, [], SALES_TRANSACTIONS)
    ).schema
    return store.spark.read.schema(schema).parquet(store.path).select(*schema.names)


def refresh_months(store: Folder, staged_df: DataFrame, months: Sequence[str]) -> None:
    """Overwrite the given monthly partitions from ``staged_df``, dropping any left empty.

    Other partitions aren't touched. If interrupted, rerun it to complete the refresh.
    """
    if not months:
        return
    # Filter on a date range per month so that Parquet statistics can prune the other months.
    date_ranges = (
        f"DATE '{month}-01' AND last_day(DATE '{month}-01')" for month in months
    )
    predicate = " OR ".join(
        f"transaction_date BETWEEN {date_range}" for date_range in date_ranges
    )
    temp_folder = store.draft()
    write_months(temp_folder, staged_df.filter(predicate))
    for month in months:
        partition = f"month_key={month}"
        store.swap_in(partition, temp_folder / partition)
