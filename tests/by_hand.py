"""Helpers for building input rows and formatting results in tests with hand-computed values."""

from decimal import Decimal

import pyarrow as pa

from tests.support import make_row, sorted_rows

_COLUMN_ALIASES = {
    "who": "customer_name",
    "qty": "quantity",
    "price": "unit_price",
    "gross": "gross_amount",
}
_AMOUNT_COLUMNS = ("quantity", "unit_price", "gross_amount")


def lines(columns: str, *rows: tuple) -> list[dict]:
    """Build rows from valid defaults, overriding ``columns``.

    IDs start at 1. Dates without a year default to 2021.
    """
    names = [_COLUMN_ALIASES.get(name, name) for name in columns.split()]
    records = []
    for row_id, row in enumerate(rows, start=1):
        values = dict(zip(names, row, strict=True))
        non_null_columns = (
            name for name in _AMOUNT_COLUMNS if values.get(name) is not None
        )
        amounts = {name: Decimal(str(values[name])) for name in non_null_columns}
        day = values.pop("day", "06-05")
        records.append(
            make_row(row_id, day if len(day) > 5 else f"2021-{day}", **values | amounts)
        )
    return records


def shown(result: pa.Table, *columns: str) -> list[str]:
    """Format sorted rows as strings, with nulls as dashes and decimals without trailing zeros."""

    def format_value(value: object) -> str:
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return "-" if value is None else str(value)

    return [" ".join(map(format_value, row)) for row in sorted_rows(result, *columns)]
