"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from weftmart.schemas import AMOUNT, INPUT_TABLES, QUANTITY, to_ddl

SALES_HEADER = "index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT"
STOCK_HEADER = "index,CUSTOMER,DATE,Months,Style,SKU,PCS,RATE,GROSS AMT,Stock"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    QUANTITY: pa.decimal128(10, 2),
    AMOUNT: pa.decimal128(12, 2),
}


def make_row(number: int, day: str = "2021-06-05", **overrides) -> dict:
    """Build a valid row for any typed table, with ``overrides`` replacing column defaults."""
    return {
        "id": number,
        "pending_id": number,
        "delivered_on": date(2021, 7, 1),
        "transaction_date": date.fromisoformat(day),
        "month_year": "Jun-21",
        "customer_name": "ANN",
        "style": "A1",
        "sku": "A1-KR-M",
        "size": "M",
        "quantity": Decimal(1),
        "unit_price": Decimal(100),
        "gross_amount": Decimal(100),
        "stock": 7,
        "loaded_at": datetime(2021, 6, 6, 2),
        **overrides,
    }


def report_rows(reports: Mapping[int, Sequence[str]]) -> list[dict]:
    """Build ``report_lines`` rows from a mapping of report ID to text lines."""
    return [
        {"report_id": report_id, "line_no": line_no, "line_text": text}
        for report_id, lines in reports.items()
        for line_no, text in enumerate(lines)
    ]


def make_report_text(sales: Sequence[tuple], stock: Sequence[tuple] = ()) -> str:
    """Build a valid CSV report from (date, customer, gross amount) tuples."""
    return "\n".join(
        [
            SALES_HEADER,
            *(
                f"0,{day},Jun-21,{name},A1,A1-KR-M,M,1,100,{gross}"
                for day, name, gross in sales
            ),
            "0,A1,12,,,,,,,",
            STOCK_HEADER,
            *(
                f"0,{name},{day},Jun-21,A1,A1-KR-M,1,100,{gross},7"
                for day, name, gross in stock
            ),
        ]
    )


def write_reports(report_dir: Path, *reports: str) -> str:
    """Write each report as a CSV file in a new directory and return the directory path."""
    report_dir.mkdir()
    for number, text in enumerate(reports):
        (report_dir / f"report_{number}.csv").write_text(text, encoding="utf-8")
    return str(report_dir)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named input table's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in INPUT_TABLES[name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as row tuples, sorted ascending with nulls last."""
    table = _as_arrow(result)
    rows = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_result(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, allowing a tolerance only for floats."""
    actual = _as_arrow(result)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert sorted_rows(actual) == [
        tuple(map(_approx_if_float, row)) for row in sorted_rows(expected)
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write in the block, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_parquet)
        yield plans


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _approx_if_float(value):
    return (
        pytest.approx(value, abs=1e-9, rel=1e-9) if isinstance(value, float) else value
    )
