"""Test warehouse models, builds and catalog publishing on a small hand-written dataset."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import get_final_plan, make_df, make_row, sorted_rows
from weftmart.session import changed_settings
from weftmart.warehouse import dimensions, facts, models, queries
from weftmart.warehouse.build import build_models
from weftmart.warehouse.staging import read_staged_sales
from weftmart.warehouse.store import MissingTableError, Warehouse

SALES = [
    make_row(1, customer_name=" ann "),
    make_row(2, style="B2", gross_amount=Decimal(90)),
    make_row(3, "2021-08-02", sku="C3", size=None, gross_amount=Decimal(570)),
    make_row(4, "1969-01-01", customer_name="Bo", sku=None, gross_amount=None),
    make_row(5, quantity=Decimal(0)),
    make_row(6, customer_name=None),
]
STOCK = [
    make_row(1, stock=3),
    make_row(2, stock=4, quantity=None),
    make_row(3, sku="C3", stock=None),
]


def load(warehouse: Warehouse, sales: list[dict]) -> Warehouse:
    warehouse.replace(
        models.RAW_SALES, make_df(warehouse.spark, "sales_transactions", sales)
    )
    warehouse.replace(
        models.RAW_STOCK, make_df(warehouse.spark, "stock_inventory", STOCK)
    )
    return warehouse


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    warehouse = load(Warehouse(spark, str(tmp_path_factory.mktemp("built"))), SALES)
    build_models(warehouse)
    return warehouse


def test_dim_date_matches_python_datetime_for_every_day(spark):
    def make_expected_row(day: date) -> tuple:
        quarter = (day.month + 2) // 3
        is_weekend = day.weekday() >= 5
        month_fields = (day.month, f"{day:%B}".ljust(9), f"{day:%b}", f"{day:%Y-%m}")
        week_fields = (
            day.isocalendar().week,
            day.isoweekday() % 7,
            f"{day:%A}".ljust(9),
            f"{day:%a}",
        )
        day_fields = (
            day.day,
            int(f"{day:%j}"),
            is_weekend,
            not is_weekend,
            day.year,
            quarter,
        )
        return (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            quarter,
            *month_fields,
            *week_fields,
            *day_fields,
        )

    days = (date(2010, 1, 1) + timedelta(offset) for offset in range(7670))
    assert sorted_rows(dimensions.dim_date(spark)) == [
        make_expected_row(day) for day in days
    ]


def test_dim_product_sums_stock_by_sku(built):
    columns = ("product_key", "style", "size", "total_stock", "stock_status")
    assert sorted_rows(built.read(models.DIM_PRODUCT), *columns) == [
        (1, "A1", "M", 7, "In Stock"),
        (2, "A1", "UNKNOWN", 0, "Out of Stock"),
        (3, "B2", "M", 7, "In Stock"),
    ]


def test_sku_with_two_styles_fans_out_fact_rows(built):
    columns = ("sale_id", "date_key", "customer_key", "product_key", "discount_amount")
    assert sorted_rows(built.read(models.FACT_SALES), *columns) == [
        (1, None, 2, None, None),
        (2, 20210605, 1, 1, 0),
        (3, 20210605, 1, 3, 0),
        (4, 20210605, 1, 1, -10),
        (5, 20210605, 1, 3, -10),
        (6, 20210802, 1, 2, 470),
    ]


def test_unkeyed_facts_match_fact_table_rows(built, as_if_large):
    unkeyed_df = facts.unkeyed_facts(built.read(models.STG_SALES)).drop("customer_key")
    assert sorted_rows(unkeyed_df) == sorted_rows(
        built.read(models.FACT_SALES), *unkeyed_df.columns
    )


def test_mom_growth_skips_months_without_sales(built):
    monthly_df = built.read(models.MONTHLY_REVENUE)
    assert monthly_df.select(
        "year_month", "total_revenue", "mom_growth_pct"
    ).collect() == [
        ("2021-06", 380, None),
        ("2021-08", 570, 50),
    ]


def test_moving_average_includes_zero_sales_days_only_within_report_period(built):
    daily_rows = built.read(models.DAILY_SALES_TREND).collect()
    averages = [str(row.moving_avg_7d_revenue) for row in daily_rows[3:12]]
    assert len(daily_rows) == 334
    assert averages == ["0.00", "76.00", "63.33", *["54.29"] * 5, "0.00"]


def test_null_revenue_ranks_first(built):
    segments_df = built.read(models.CUSTOMER_SEGMENTS)
    ranks_df = segments_df.select(
        "customer_name", "total_revenue", "customer_revenue_rank"
    )
    assert ranks_df.collect() == [("BO", None, 1), ("ANN", 760, 2)]


def test_building_layer_requires_upstream_layers(warehouse):
    with pytest.raises(MissingTableError):
        build_models(load(warehouse, SALES), models.LAYERS["analytics"])


def test_reports_use_stored_star_schema_until_marts_are_rebuilt(spark, warehouse):
    def count_reported_transactions() -> int:
        size_rows = spark.table("warehouse.size_distribution").collect()
        return sum(row.transaction_count for row in size_rows)

    build_models(load(warehouse, SALES))
    load(warehouse, SALES[:1])
    assert (
        spark.table("staging.stg_sales").count(),
        count_reported_transactions(),
    ) == (1, 6)

    build_models(warehouse, models.LAYERS["marts"])
    assert count_reported_transactions() == 1
    assert spark.table("warehouse.dim_product").columns == list(
        dimensions.PRODUCT_COLUMNS
    )


def test_warehouses_sharing_catalog_read_their_own_data(built, warehouse):
    other_df = load(warehouse, SALES[:1]).read_published(models.STG_SALES)
    built_df = built.read_published(models.STG_SALES)
    load(warehouse, SALES[:2])
    reread_df = built.read_published(models.STG_SALES)
    assert (other_df.count(), built_df.count(), reread_df.count()) == (1, 4, 4)


def test_named_queries_do_not_overwrite_published_catalog_entries(
    spark, built, small_data
):
    published_models = [models.RAW_SALES, models.STG_SALES, models.SIZE_DISTRIBUTION]
    rows_before = [
        sorted_rows(built.read_published(model)) for model in published_models
    ]
    assert queries.stg_sales(spark, small_data).count() > 1000
    assert queries.size_distribution(spark, small_data).count() > 5
    assert [
        sorted_rows(spark.table(model.qualified_name)) for model in published_models
    ] == rows_before


def test_save_does_not_overwrite_externally_defined_view(spark, built):
    spark.sql("CREATE VIEW warehouse.hand_made AS SELECT 1 AS id")
    with pytest.raises(RuntimeError, match="hand_made"):
        built.save("hand_made", spark.range(3))
    assert spark.table("warehouse.hand_made").count() == 1


def test_staging_allows_predicate_pushdown_and_column_pruning(spark, small_data):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(read_staged_sales(spark, small_data).select("size"))
    assert "GreaterThan(quantity,0.00)" in plan
    assert "md5" not in plan and "gross_amount" not in plan


def test_active_day_count_is_exact_without_shuffling_by_date(spark):
    days = [
        date(1970, 1, 1) + timedelta(n)
        for n in (-65, -64, -1, 0, 0, 1, 63, 63, 64, 20_000)
    ]
    rows = [make_row(n, str(day)) for n, day in enumerate(days)] + [
        make_row(99, customer_name="BO")
    ]

    totals_df = dimensions.customer_totals(make_df(spark, "sales_transactions", rows))

    assert sorted_rows(totals_df) == [
        ("ANN", days[0], days[-1], 8, 10, 10, 1000, 10),
        ("BO", date(2021, 6, 5), date(2021, 6, 5), 1, 1, 1, 100, 1),
    ]
    assert not re.search(
        r"hashpartitioning\([^)]*transaction_date", get_final_plan(totals_df)
    )
