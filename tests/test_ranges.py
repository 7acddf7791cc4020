"""Test range-partitioned lookups against plain joins, and check how fact rows are shuffled."""

import random
from datetime import date

import pytest

from tests.support import get_final_plan, make_df, make_row, sorted_rows, written_plans
from weftmart.operators import ranges
from weftmart.operators.joins import lookup
from weftmart.operators.ordering import nulls_last, add_row_numbers_by_range
from weftmart.operators.ranges import RANGE_COLUMN, lookup_in_ranges
from weftmart.schemas import create_small_dataframe
from weftmart.session import changed_settings
from weftmart.warehouse import dimensions, facts
from weftmart.warehouse.staging import stage_sales


@pytest.mark.parametrize("range_rows", [6, 150, 1000])
def test_range_lookup_matches_plain_joins_and_numbers_rows_in_order(
    spark, as_if_large, monkeypatch, range_rows
):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", range_rows)
    rng = random.Random(1)
    days = [None, date(1969, 1, 1), date(2021, 6, 5)]
    names = [None, "", 'a"', "é", *"bbbbbcd"]
    rows = [
        (rng.choice(days), rng.choice(names), n, rng.randrange(30)) for n in range(400)
    ]
    df = create_small_dataframe(
        spark, rows, {"day": "date", "name": "string", "id": "int", "k": "int"}
    )
    name_rows = [(None, 1), ("b", 2), ("b", 3), ("é", None), ("z", 4)]
    name_lookup = create_small_dataframe(
        spark, name_rows, {"name": "string", "x": "int"}
    ), ["name"]
    k_lookup = create_small_dataframe(
        spark, [(k, -k) for k in range(20)], {"k": "int", "y": "int"}
    ), ["k"]

    joined_df = lookup_in_ranges(df, ["day", "name", "id"], name_lookup, k_lookup)
    numbered_df = add_row_numbers_by_range(
        joined_df, RANGE_COLUMN, nulls_last("day", "name", "id", "x"), "n", after=9
    )

    expected = sorted_rows(lookup(lookup(df, *name_lookup), *k_lookup))
    assert sorted_rows(numbered_df) == [
        (*row, n) for n, row in enumerate(expected, start=10)
    ]


def test_sales_are_shuffled_once_before_hash_keys_are_computed(spark, as_if_large):
    spellings = [
        (" ann ", "a1 "),
        ("ANN", "A1"),
        ("Bo", None),
        ("", ""),
        ("straße", " "),
    ]
    raw_rows = [
        make_row(n, customer_name=name, sku=sku)
        for n, (name, sku) in enumerate(spellings)
    ]
    sales_df = stage_sales(
        make_df(spark, "sales_transactions", raw_rows), bookkeeping=True
    )
    keyed_df = facts.keyed_lines(sales_df, *dimensions.build_dimension_keys(sales_df))

    post_shuffle_plan, _, pre_shuffle_plan = get_final_plan(keyed_df).partition(
        "Exchange"
    )
    assert "md5(" in post_shuffle_plan and "Union" in pre_shuffle_plan.splitlines()[1]
    assert sorted_rows(keyed_df, "raw_id", "transaction_id") == sorted_rows(
        sales_df, "raw_id", "transaction_id"
    )


@pytest.mark.parametrize(
    "query", ["fact_sales", "export_read_back", "fact_incremental_append"]
)
def test_shuffle_input_excludes_hash_key(ask, monkeypatch, query):
    shuffled_columns = []

    def lookup_spy(df, *args):
        shuffled_columns.extend(df.columns)
        return lookup_in_ranges(df, *args)

    monkeypatch.setattr(facts, "lookup_in_ranges", lookup_spy)
    assert (
        ask(query, [make_row(1)], pending_sales=[make_row(2, "2021-06-06")]).num_rows
        == 1
    )
    assert "raw_id" in shuffled_columns and "transaction_id" not in shuffled_columns


def test_build_writes_sales_rows_only_to_fact_table(ask):
    with written_plans() as plans:
        ask("warehouse_build", [make_row(1), make_row(2, style="B2")])
    sales_paths = [path for path, plan in plans.items() if "loaded_at" in plan]
    assert len(sales_paths) == 1 and "/fact_sales/" in sales_paths[0]


def test_shuffle_input_has_one_variant_of_each_string_column(ask, monkeypatch):
    shuffled_strings = []

    def lookup_spy(df, *args):
        shuffled_strings.extend(value for value in df.first() if isinstance(value, str))
        return lookup_in_ranges(df, *args)

    monkeypatch.setattr(facts, "lookup_in_ranges", lookup_spy)
    assert sorted_rows(
        ask("fact_sales", [make_row(1, customer_name="Ann", sku="c3")]), "sku"
    ) == [("C3",)]
    assert sorted(shuffled_strings) == ["A1", "Ann", "Jun-21", "M", "c3"]


def test_range_sizing_accounts_for_lookup_rows(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", 90)
    df = spark.range(180)
    lookups = ((df.selectExpr("id", f"id AS {name}"), ["id"]) for name in "xy")
    sizes_df = lookup_in_ranges(df, ["id"], *lookups).groupBy(RANGE_COLUMN).count()
    assert sorted_rows(sizes_df) == [(range_id, 30) for range_id in range(6)]


@pytest.mark.parametrize("bookkeeping", [True, False])
@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_sale_ids_are_sequential_across_ranges(
    spark, monkeypatch, bookkeeping, broadcast_limit
):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", 50)
    rng = random.Random(1)
    choices = {
        "day": ["1969-01-01", "2021-06-05"],
        "customer_name": [" ann ", "ANN", "Bo", "", "straße", "Zoe"],
        "sku": [None, "", "a1 ", "A1", "B2"],
        "size": [None, "unknown", "M"],
        "style": [None, *"AAAAAAB"],
    }
    raw_rows = [
        make_row(n, **{name: rng.choice(values) for name, values in choices.items()})
        for n in range(200)
    ]
    sales_df = stage_sales(make_df(spark, "sales_transactions", raw_rows), bookkeeping)
    customers_df, products_df = dimensions.build_dimension_keys(sales_df)
    duplicate_customer_df = customers_df.filter("customer_name = 'BO'").selectExpr(
        "customer_name", "99L"
    )
    customers_df = customers_df.filter("customer_name != 'ZOE'").union(
        duplicate_customer_df
    )
    product_lookup_df = products_df.selectExpr(
        "sku", "nvl(staged_size, 'UNKNOWN') AS shown", "product_key"
    )
    filled_sales_df = sales_df.selectExpr("*", "nvl(size, 'UNKNOWN') AS shown")
    joined_df = lookup(
        lookup(filled_sales_df, product_lookup_df, ["sku", "shown"]),
        customers_df,
        ["customer_name"],
    )
    columns = ("raw_id", "product_key", "transaction_id", "sku", "size")
    ordered_rows = sorted_rows(joined_df, *facts.FACT_ORDER, *columns)

    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = facts.fact_sales(
            sales_df, customers_df, products_df, after=9
        ).toArrow()

    expected = [
        (n, *row[-len(columns) :]) for n, row in enumerate(ordered_rows, start=10)
    ]
    assert sorted_rows(actual, "sale_id", *columns) == expected
    assert sorted_rows(actual, *columns, "customer_key") == sorted_rows(
        joined_df, *columns, "customer_key"
    )
