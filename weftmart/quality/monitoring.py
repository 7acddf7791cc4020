"""Load metrics from the run log. Events are selected by id, so duplicates don't affect metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from weftmart.functions.dates import month_key
from weftmart.operators.joins import lookup
from weftmart.operators.ordering import add_row_numbers

FINAL_STEP = "pipeline"
STARTED = "started"
SUCCESS = "success"
FAILED = "failed"

_ROW_COUNT_COLUMN_BY_STEP = {
    "extract": "rows_extracted",
    "transform": "rows_cleaned",
    "load": "rows_loaded",
}


def order_events(events: DataFrame) -> DataFrame:
    """Format the log for display, numbering runs in start order and events within each run."""
    run_starts = events.groupBy("run_id").agg(F.min("id").alias("first_id"))
    runs = add_row_numbers(run_starts, ["first_id"], "run_no")
    numbered = add_row_numbers(
        lookup(events, runs, ["run_id"]), ["run_no", "id"], "position"
    )
    offsets = numbered.groupBy("run_id").agg(
        (F.min("position") - 1).alias("earlier_events")
    )
    return lookup(numbered, offsets, ["run_id"]).select(
        col("run_no").cast("int"),
        (col("position") - col("earlier_events")).cast("int").alias("event_no"),
        "run_id",
        "step",
        "status",
        "rows_processed",
        col("completed_at").isNotNull().alias("completed"),
        "details",
    )


def run_history(events: DataFrame) -> DataFrame:
    """Return each run's outcome, last step, row counts per step, start time and duration."""
    step = col("step")
    succeeded = col("status") == SUCCESS
    is_final = step == FINAL_STEP
    return events.groupBy("run_id").agg(
        coalesce(_latest_value("status", is_final), lit("unfinished")).alias("outcome"),
        _latest_value("step", ~is_final).alias("last_step"),
        *(
            _latest_value("rows_processed", succeeded & (step == name))
            .cast("bigint")
            .alias(column)
            for name, column in _ROW_COUNT_COLUMN_BY_STEP.items()
        ),
        F.min("started_at").alias("started_at"),
        _micros_between(
            F.min("started_at"), _latest_value("completed_at", is_final)
        ).alias("duration_micros"),
    )


def step_statistics(events: DataFrame) -> DataFrame:
    """Aggregate attempts, successes, row counts, and total and max duration by month and step."""
    started = col("status") == STARTED
    succeeded = col("status") == SUCCESS
    started_at = min_by("started_at", when(started, col("id")))
    attempts = events.groupBy("run_id", "step").agg(
        bool_or(started).alias("attempted"),
        bool_or(succeeded).alias("succeeded"),
        month_key(started_at).alias("month_key"),
        _latest_value("rows_processed", succeeded).alias("rows"),
        _micros_between(started_at, _latest_value("completed_at", succeeded)).alias(
            "micros"
        ),
    )
    return (
        attempts.filter("attempted")
        .groupBy("month_key", "step")
        .agg(
            count("*").alias("attempts"),
            count_if("succeeded").alias("successes"),
            coalesce(F.sum("rows"), lit(0)).alias("rows_processed"),
            F.sum("micros").alias("total_micros"),
            F.max("micros").alias("max_micros"),
        )
    )


def _latest_value(column: str, condition: Column) -> Column:
    return max_by(column, when(condition, col("id")))


def _micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in microseconds, ignoring session time zone transitions."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
