"""Load, build, validate and export a sales and stock warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame

from weftmart.named_queries import get_named_queries
from weftmart.plans import deliveries, exports, upkeep
from weftmart.plans.comparison import compare_warehouses
from weftmart.plans.etl import REJECTED_LINES, LoadMode, NoAcceptedReport, run_etl
from weftmart.plans.publishing import (
    QUARANTINED_SALES,
    publish_if_valid,
    quarantine_offenders,
)
from weftmart.plans.refresh import (
    CHECK_RESULTS,
    MAX_RETRIES,
    RUN_SUMMARY,
    run_daily_refresh,
)
from weftmart.plans.run_log import RUN_LOG
from weftmart.plans.star_corrections import correct_star
from weftmart.plans.star_updates import STOCK_TOTALS, extend_star
from weftmart.quality.checks import CheckKind
from weftmart.quality.suite import get_failing_rows, run_suite
from weftmart.schemas import PENDING_SALES, to_ddl, create_small_dataframe
from weftmart.session import get_or_create_session
from weftmart.sources.folders import Folder
from weftmart.sources.report_files import watch_reports
from weftmart.streaming.intake import ingest_reports
from weftmart.warehouse.build import build_models
from weftmart.warehouse.models import DATASETS, FACT_SALES, LAYERS, MODELS
from weftmart.warehouse.reports import daily_sales_trend_view
from weftmart.warehouse.store import MissingTableError, Table, Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

# Tables in which jobs record their audit trail.
AUDIT_TABLES = (
    RUN_LOG,
    REJECTED_LINES,
    QUARANTINED_SALES,
    CHECK_RESULTS,
    RUN_SUMMARY,
    STOCK_TOTALS,
)

CLI_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "rebuilt": {"help": "folder of the warehouse that is to replace it"},
    "reports": {"help": "report file, or folder of them"},
    "exports": {"help": "folder for the CSV datasets"},
    "pending": {"help": "Parquet data with the columns of pending_sales"},
    "intake": {"help": "folder for the stream's tables and its checkpoint"},
    "data": {"help": "warehouse, or folder of <table>.parquet"},
    "name": {
        "help": "one of the named queries",
        "choices": get_named_queries(),
        "metavar": "name",
    },
    "model": {"help": "checked table or view", "choices": DATASETS, "metavar": "model"},
    "column": {"help": "checked column"},
    "kind": {"help": "kind of check", "choices": list(CheckKind)},
    "statement": {"help": "Spark SQL"},
    "first": {"help": "first day, as yyyy-mm-dd", "type": date.fromisoformat},
    "last": {"help": "last day, as yyyy-mm-dd", "type": date.fromisoformat},
    "--name": {"help": "run to start or resume; today's date by default"},
    "--retries": {"help": "retries per stage", "type": int, "default": MAX_RETRIES},
    "--pause": {"help": "seconds before a retry", "type": float, "default": 60},
    "--incremental": {"help": "append only newer days", "action": "store_true"},
    "--layer": {"help": "build only this layer", "choices": LAYERS},
    "--files": {"help": "most files in one batch", "type": int, "default": 1000},
    "--once": {
        "help": "stop when all files that have landed are done",
        "action": "store_true",
    },
    "--output": {"help": "new folder for the whole result, as Parquet"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if it or any of its checks, exports or stages fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weftmart").setLevel(logging.INFO)
    try:
        return 0 if args.run(args) else 1
    except (MissingTableError, NoAcceptedReport, exports.ExportFailed) as error:
        log.error("%s", error)
        return 1


def _refresh(args: Namespace) -> bool:
    """Run or resume the daily refresh pipeline."""
    warehouse = _warehouse(args)
    export_folder = Folder(warehouse.spark, args.exports)
    run_name = args.name or str(date.today())
    stages = run_daily_refresh(
        warehouse, args.reports, export_folder, run_name, args.retries, args.pause
    )
    for stage in stages:
        print(f"{stage.name:<10} {stage.status:<8} attempts: {stage.attempts}")
    return all(stage.status == "success" for stage in stages)


def _load(args: Namespace) -> bool:
    """Load report files into the raw tables."""
    mode = LoadMode.INCREMENTAL if args.incremental else LoadMode.FULL
    print(run_etl(_warehouse(args), args.reports, mode))
    return True


def _verify(args: Namespace) -> bool:
    """Show verification metrics for the raw tables without modifying them."""
    print(run_etl(_warehouse(args), None, LoadMode.VERIFY_ONLY).verification)
    return True


def _catch_up(args: Namespace) -> bool:
    """Append pending deliveries of typed sales rows incrementally by date."""
    warehouse = _warehouse(args)
    deliveries.catch_up(warehouse, _read_pending_sales(args))
    return _show(
        deliveries.read_delivery_receipts(warehouse).orderBy(
            "delivered_on", ascending=False
        )
    )


def _merge(args: Namespace) -> bool:
    """Merge typed sales rows into the raw table by business key."""
    return _show(
        deliveries.merge_sales(_warehouse(args), _read_pending_sales(args))
        .groupBy("action")
        .count()
    )


def _build(args: Namespace) -> bool:
    """Build all models, or one layer."""
    build_models(_warehouse(args), LAYERS[args.layer] if args.layer else MODELS)
    return True


def _extend(args: Namespace) -> bool:
    """Append newly loaded dates to the star schema without a full rebuild."""
    print(f"appended {extend_star(_warehouse(args)).count()} fact rows")
    return True


def _correct(args: Namespace) -> bool:
    """Merge typed sales rows and update the star schema, preserving its keys."""
    warehouse = _warehouse(args)
    pending_df = _read_pending_sales(args)
    deliveries.merge_sales(warehouse, pending_df)
    print(f"changed, added or removed {correct_star(warehouse, pending_df)} fact rows")
    return True


def _compare(args: Namespace) -> bool:
    """List what a rebuilt warehouse adds, removes or changes."""
    current = _warehouse(args)
    return _output_rows(
        compare_warehouses(current, Warehouse(current.spark, args.rebuilt)), args.output
    )


def _compact(args: Namespace) -> bool:
    """Compact the small files created by appends without changing the data."""
    for table, months in upkeep.compact(_warehouse(args)).items():
        print(f"{table}: merged {', '.join(months)}")
    return True


def _superseded(args: Namespace) -> bool:
    """List table and export folders that contain no current rows and can be expired."""
    warehouse = _warehouse(args)
    tables = [
        model
        for model in (*DATASETS.values(), *AUDIT_TABLES)
        if isinstance(model, Table)
    ]
    export_folder = Folder(warehouse.spark, args.exports)
    for folder in upkeep.find_superseded_folders(warehouse, tables, export_folder):
        print(folder.uri())
    return True


def _check(args: Namespace) -> bool:
    """Run the data quality checks."""
    warehouse = _warehouse(args)
    result = run_suite(warehouse)
    return _show(result.to_frame(warehouse.spark)) and result.passed


def _failing_rows(args: Namespace) -> bool:
    """Show the rows that fail a given check."""
    return _show(get_failing_rows(_warehouse(args), args.model, args.column, args.kind))


def _export(args: Namespace) -> bool:
    """Export the tables and views as CSV, regardless of data quality results."""
    warehouse = _warehouse(args)
    results = exports.export_datasets(warehouse, Folder(warehouse.spark, args.exports))
    _show(create_small_dataframe(warehouse.spark, results, exports.EXPORT_COLUMNS))
    return not any(result.error for result in results)


def _publish(args: Namespace) -> bool:
    """Quarantine the raw rows that fail checks, then rebuild, validate and export."""
    warehouse = _warehouse(args)
    print(f"quarantined {quarantine_offenders(warehouse)} rows")
    result = publish_if_valid(warehouse, Folder(warehouse.spark, args.exports))
    print(result)
    return result.exported


def _summary(args: Namespace) -> bool:
    """Show row counts and key metrics."""
    return _show(exports.summarise(_warehouse(args)))


def _sql(args: Namespace) -> bool:
    """Run a SQL query on the warehouse's tables and views, such as warehouse.fact_sales."""
    warehouse = _warehouse(args)
    for model in (*DATASETS.values(), *AUDIT_TABLES):
        with suppress(MissingTableError):
            warehouse.publish(model)
    return _output_rows(warehouse.spark.sql(args.statement), args.output)


def _trend(args: Namespace) -> bool:
    """Show daily sales and their moving average for a date range."""
    warehouse = _warehouse(args)
    view_sql = daily_sales_trend_view(args.first, args.last)
    return _output_rows(
        warehouse.spark.sql(view_sql, facts=warehouse.read(FACT_SALES)), args.output
    )


def _watch(args: Namespace) -> bool:
    """Stream report files from a folder, cleaning and appending each exactly once."""
    spark = get_or_create_session()
    job = ingest_reports(
        watch_reports(spark, args.reports, args.files), Folder(spark, args.intake)
    )
    if args.once:
        job.catch_up()
    else:
        job.start().awaitTermination()
    return _show(job.read())


def _queries(_: Namespace) -> bool:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:<28} {query.__doc__.splitlines()[0]}")
    return True


def _query(args: Namespace) -> bool:
    """Run a named query on a warehouse or on a folder of input tables."""
    # Queries register intermediate tables, whose names must stay out of a persistent metastore.
    spark = get_or_create_session({"spark.sql.catalogImplementation": "in-memory"})
    return _output_rows(get_named_queries()[args.name](spark, args.data), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weftmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], bool], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **CLI_ARGUMENTS[arg_name])

    retry_options = ("--name", "--retries", "--pause")
    add_command("refresh", _refresh, "warehouse", "reports", "exports", *retry_options)
    add_command("load", _load, "warehouse", "reports", "--incremental")
    add_command("verify", _verify, "warehouse")
    add_command("catch-up", _catch_up, "warehouse", "pending")
    add_command("merge", _merge, "warehouse", "pending")
    add_command("build", _build, "warehouse", "--layer")
    add_command("extend", _extend, "warehouse")
    add_command("correct", _correct, "warehouse", "pending")
    add_command("compare", _compare, "warehouse", "rebuilt", "--output")
    add_command("compact", _compact, "warehouse")
    add_command("superseded", _superseded, "warehouse", "exports")
    add_command("check", _check, "warehouse")
    add_command("failing-rows", _failing_rows, "warehouse", "model", "column", "kind")
    add_command("export", _export, "warehouse", "exports")
    add_command("publish", _publish, "warehouse", "exports")
    add_command("summary", _summary, "warehouse")
    add_command("sql", _sql, "warehouse", "statement", "--output")
    add_command("trend", _trend, "warehouse", "first", "last", "--output")
    add_command("watch", _watch, "reports", "intake", "--files", "--once")
    add_command("queries", _queries)
    add_command("query", _query, "name", "data", "--output")
    return parser


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_or_create_session(), args.warehouse)


def _read_pending_sales(args: Namespace) -> DataFrame:
    return (
        get_or_create_session().read.schema(to_ddl(PENDING_SALES)).parquet(args.pending)
    )


def _output_rows(df: DataFrame, output_path: str | None) -> bool:
    if not output_path:
        return _show(df)
    df.write.parquet(output_path)
    return True


def _show(df: DataFrame) -> bool:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
    return True
