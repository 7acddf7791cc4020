"""Small input tables sampled from a few edge-case values to exercise their combinations.

All names, codes and malformed records are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import SALES_HEADER, STOCK_HEADER, report_rows
from weftmart.schemas import SALES_HEADINGS, STOCK_HEADINGS

NAMES = [
    *[
        "Ann",
        "ANN",
        " ann ",
        "Anne",
        "Bnne",
        "Ann\t",
        "\xa0Ann",
        "",
        "  ",
        "X",
        "null",
        "NaN",
    ],
    *[
        'Bo "B", & Co',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\nend",
        "#first",
        '"',
        "Émile",
    ],
    *["衣料", "Ａ", "\U0001f9f5", "\U0001f9f5s", "L" * 201],
]
STYLES = [None, "", "A1", "a1 ", "B2", "C3", "D4", "E5", "F6", "G7", "H8"]
SKUS = [
    None,
    "",
    " ",
    "A1-KR-M",
    "a1-kr-m",
    "B2-KR-L",
    "C3-KR-",
    "-KR-S",
    "D4-WV-S",
    "NULL",
]
SIZES = [None, "", "M", "m", "Xl", "xs", "Free", "unknown", "UNKNOWN", "all", "S" * 21]
DAYS = [
    *[
        date(1969, 9, 14),
        date(2009, 12, 31),
        date(2010, 1, 1),
        date(2021, 1, 3),
        date(2021, 3, 14),
    ],
    *[
        date(2021, 5, 31),
        date(2021, 6, 1),
        date(2021, 6, 2),
        date(2021, 6, 8),
        date(2021, 8, 31),
    ],
    *[date(2022, 4, 3), date(2022, 4, 4), date(2022, 4, 30), date(2022, 5, 1)],
]
LATER_DAYS = [date(2022, 5, 2), date(2022, 5, 3), date(2022, 7, 1), date(2031, 1, 1)]
QUANTITIES = [
    None,
    *map(Decimal, ["0", "-1", "0.01", "0.5", "1", "1", "1", "2", "2", "3.25"]),
]
PRICES = [
    None,
    *map(Decimal, ["0", "-5", "0.01", "33.33", "100", "100", "300", "300.01", "2500"]),
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0.01", "99", "100", "101", "101.01", "150", "150.01", "-9999.99"],
    ),
    *map(Decimal, ["9999.99", "10000", "50000", "-50000"]),
]
LEVELS = [None, -(2**31), -3, 0, 0, 1, 4, 5, 2**31 - 1]

DATE_TEXTS = [
    *[
        "06-05-21",
        "6-5-21",
        " 06-05-21\t",
        "07-01-21",
        "05-02-22",
        "02-29-20",
        "03-09-68",
    ],
    *[
        "03-09-69",
        None,
        "",
        " ",
        "02-29-21",
        "13-05-21",
        "99-99-99",
        "06-05-2021",
        "0-0-00",
    ],
]
NUMBER_TEXTS = [
    *[
        "1",
        "1.00",
        "2",
        "100",
        " 100\xa0",
        "1,275.00",
        "+3",
        "-2.5",
        ".5",
        "5.",
        "1.005",
        "-1.005",
    ],
    *[
        "1e3",
        "25E-1",
        "99999999.995",
        "2147483647",
        "2147483648",
        "1e30",
        "7.00",
        None,
        "",
        " ",
    ],
    *["inf", "x", "1.2.3", "1 000", "٣", "1d", "0x1F", "e5", "-"],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sales = [
        _random_typed_row(rng, row_id) for row_id in rng.sample(range(-20, 2000), 700)
    ]
    return {
        "sales_transactions": sales + _isolated_edge_case_rows(),
        "stock_inventory": _random_stock_rows(rng, sales),
        "pending_sales": _random_pending_rows(rng, sales),
        "sales_extract": [
            _random_text_row(rng, row_id) for row_id in rng.sample(range(900), 400)
        ],
        "stock_extract": [
            _random_text_row(rng, row_id) for row_id in rng.sample(range(900), 300)
        ],
        "report_lines": report_rows(_random_reports(rng)),
        "etl_log": [_random_log_event(rng, row_id) for row_id in range(150)],
        "quality_rules": _validation_rules(),
    }


def _random_typed_row(rng: random.Random, row_id: int) -> dict:
    day = rng.choice([None, *DAYS, *DAYS[6:8] * 6])
    loaded_at = datetime.fromordinal((day or DAYS[3]).toordinal()) + timedelta(
        hours=rng.choice([2.5, 26, 47.99, 48]), microseconds=rng.randrange(3)
    )
    return {
        "id": row_id,
        "transaction_date": day,
        "month_year": rng.choice([None, "", "Jun-21", " see, below "]),
        "customer_name": rng.choice([None, *NAMES, *NAMES[:5] * 3]),
        "style": rng.choice(STYLES),
        "sku": rng.choice(SKUS),
        "size": rng.choice(SIZES + ["M", None] * 4),
        "quantity": rng.choice(QUANTITIES),
        "unit_price": rng.choice(PRICES),
        "gross_amount": rng.choice(AMOUNTS),
        "stock": rng.choice(LEVELS),
        "loaded_at": rng.choice([None, loaded_at, loaded_at]),
    }


def _isolated_edge_case_rows() -> list[dict]:
    """Build null and boundary amount rows, each with its own customer, product, size and month."""
    max_amount = Decimal("9999999999.99")
    return [
        {
            "id": 5000 + month,
            "transaction_date": date(2020, month, 1),
            **dict.fromkeys(["customer_name", "style", "sku", "size"], f"ONLY {month}"),
            "quantity": Decimal(1),
            "gross_amount": amount,
        }
        for month, amount in enumerate(
            [None, Decimal(0), Decimal("0.01"), max_amount, None], start=1
        )
    ]


def _random_stock_rows(rng: random.Random, sales: list[dict]) -> list[dict]:
    matching_rows = [{**rng.choice(sales), "id": row_id} for row_id in range(120)]
    random_rows = [_random_typed_row(rng, row_id) for row_id in range(200, 330)]
    unsold = {"transaction_date": DAYS[0], "customer_name": "Nobody"}
    return [
        *matching_rows,
        *random_rows,
        {**unsold, "id": 400, "sku": "NO LEVEL", "style": "Z9"},
    ]


def _random_pending_rows(rng: random.Random, sales: list[dict]) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(1000), 200):
        new_row = {
            **_random_typed_row(rng, row_id),
            "transaction_date": rng.choice(DAYS + LATER_DAYS * 3),
        }
        row = dict(
            rng.choice([new_row, new_row, rng.choice(sales), rng.choice(rows or sales)])
        )
        if rng.random() < 0.3:
            row["quantity"] = rng.choice(QUANTITIES)
        if row["transaction_date"] and row["customer_name"] is not None:
            delivered_on = max(row["transaction_date"], DAYS[-1]) + timedelta(
                rng.randrange(4)
            )
            rows.append({**row, "pending_id": row_id, "delivered_on": delivered_on})
    return rows


def _random_text_row(rng: random.Random, row_index: int) -> dict:
    numeric_columns = ("pcs_text", "rate_text", "gross_text", "stock_text")
    return {
        "row_index": row_index,
        "date_text": rng.choice(DATE_TEXTS + DATE_TEXTS[:3] * 5),
        "month_text": rng.choice([None, " Jun-21", "M" * 20, "\U0001f9f5" * 21]),
        "customer_text": rng.choice([None, *NAMES, *["Ann", " Ann\u3000"] * 10]),
        "style_text": rng.choice(STYLES[:5]),
        "sku_text": rng.choice(SKUS),
        "size_text": rng.choice(SIZES),
        **{name: rng.choice(NUMBER_TEXTS + ["1"] * 40) for name in numeric_columns},
    }


def _random_reports(rng: random.Random) -> dict[int, list[str]]:
    bad_lines = [
        "",
        " \t",
        "7,06-05-21",
        '8,06-05-21,"open',
        '9,06-05-21,a"b',
        "1,6-5-21" + "," * 12,
    ]
    summary = ["0,Style,Count,,,,,,,", "", "1,06-05-21,Jun-21,Ann,A1,A1-KR-M,M,1,1,1"]

    def format_csv_field(value: str | None) -> str:
        if value is None:
            return rng.choice(["", "N/A", '"NULL"', "nan", '""'])
        value = value.replace("\n", " ")
        must_quote = "," in value or '"' in value
        quote = must_quote or (
            "-" not in value and rng.random() < 0.1 and value.strip()
        )
        return '"' + value.replace('"', '""') + '"' if quote else value

    def make_section(header: str, num_rows: int) -> list[str]:
        columns = [
            {**SALES_HEADINGS, **STOCK_HEADINGS}.get(name) for name in header.split(",")
        ]
        rows = (_random_text_row(rng, row_index) for row_index in range(num_rows))
        lines = [
            ",".join(format_csv_field(row.get(column, "0")) for column in columns)
            for row in rows
        ]
        return [
            header,
            *rng.sample([*lines, *bad_lines, header], num_rows + len(bad_lines) + 1),
        ]

    shuffled_sales_header = (
        "GROSS AMT,DATE,SKU,SKU,CUSTOMER,style,Size,RATE,PCS,Months,extra"
    )
    shuffled_stock_header = (
        "77,CUSTOMER,DATE,SKU,Style,Months,RATE,PCS,GROSS AMT,Stock level "
    )
    return {
        3: [*make_section(SALES_HEADER, 90), *summary, *make_section(STOCK_HEADER, 60)],
        10: [
            *make_section(shuffled_sales_header, 40),
            *make_section(shuffled_stock_header, 30),
        ],
        -2: [*make_section(SALES_HEADER, 20), STOCK_HEADER],
        4: [*make_section(SALES_HEADER, 10), *summary],
        5: [STOCK_HEADER, *make_section(STOCK_HEADER, 5)],
        6: [STOCK_HEADER],
        2**40: ["", *make_section(SALES_HEADER, 5), *make_section(STOCK_HEADER, 5)],
    }


def _random_log_event(rng: random.Random, event_id: int) -> dict:
    timestamps = [
        None,
        *(datetime(2021, 3, 14, hour, 30, 0, hour) for hour in (1, 2, 3)),
    ]
    return {
        "id": event_id,
        "run_id": rng.choice(["run", "RUN", ""]) + "x" * rng.randrange(5),
        "step": rng.choice(["extract", "transform", "load", "pipeline", "Load"]),
        "status": rng.choice(["started", "success", "success", "failed"]),
        "rows_processed": rng.choice([None, 0, 12, 2**31 - 1]),
        "details": rng.choice([None, "text"]),
        "started_at": rng.choice([*timestamps, datetime(2021, 2, 28, 23, 59)]),
        "completed_at": rng.choice(timestamps),
    }


def _validation_rules() -> list[dict]:
    sales = "sales_transactions"
    stock = "stock_inventory"
    rules = [
        (sales, "id", "unique", None),
        (sales, "loaded_at", "unique", "warn"),
        (sales, "sku", "not_null", "WARN"),
        (sales, "sku", "not_null", "warn"),
        (sales, "SKU", "not_null", None),
        (sales, "sku", "business_rule", None),
        (sales, "size", "accepted_values", None, ["M", None, ""]),
        (sales, "size", "accepted_values", "warn", None),
        (sales, "quantity", "accepted_values", None, ["1.00"]),
        (stock, "sku", "relationships", None, None, sales, "sku"),
        (stock, "stock", "relationships", None, None, "etl_log", "rows_processed"),
        (sales, "unit_price", "relationships", None, None, sales, "gross_amount"),
        (sales, "quantity", "relationships", None, None, sales, "unit_price"),
        (sales, "sku", "relationships", None, None, None, "sku"),
        (sales, "sku", "unique", None, ["M"], "nowhere", "nothing"),
        ("report_lines", "line_no", "not_null", None),
    ]
    columns = (
        "checked_table checked_column kind severity accepted parent_table parent_column"
    )
    return [
        {"rule_id": rule_id, **dict(zip(columns.split(), rule, strict=False))}
        for rule_id, rule in enumerate(rules)
    ]
