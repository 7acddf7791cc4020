"""Check that approximate aggregates stay within their error bounds of exact Python results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.support import sorted_rows, run_sql
from weftmart.analytics import estimates, queries
from weftmart.cross_checks import cross_check_sql


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def staged(data_dir: str, columns: str) -> list[tuple]:
    return sorted_rows(
        run_sql(f"SELECT {columns} FROM ({cross_check_sql('stg_sales')})", data_dir)
    )


def assert_frequency_estimates(result_df, exact_counts: Counter) -> None:
    total_lines = exact_counts.total()
    approx_counts = {sku: estimate for sku, estimate, _ in result_df.collect()}
    assert sorted_rows(result_df, "total_lines") == [(total_lines,)] * len(
        approx_counts
    )
    assert {
        sku for sku, count in exact_counts.items() if count >= total_lines * 0.001
    } <= approx_counts.keys()
    for sku, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[sku])
            <= total_lines * 0.0005
            <= exact_counts[sku]
        )


def test_active_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for month, *values in staged(data_dir, "month_key, customer_name, sku"):
        for period in (month, month[:4], "all"):
            rows_by_period[period].append(values)

    result = sorted_rows(queries.approx_active_counts(spark, data_dir))

    assert [row[:2] for row in result] == [
        (name, len(rows_by_period[name])) for name in sorted(rows_by_period)
    ]
    for period, _, *approx_counts in result:
        for estimate, values in zip(
            approx_counts, zip(*rows_by_period[period], strict=True), strict=True
        ):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts_by_size = defaultdict(list)
    for size, amount in staged(data_dir, "ifnull(size, 'UNKNOWN'), gross_amount"):
        if amount is not None:
            amounts_by_size[size].append(amount)

    result = sorted_rows(queries.approx_line_value_quantiles(spark, data_dir))

    assert [row[:2] for row in result] == [
        (size, len(amounts_by_size[size])) for size in sorted(amounts_by_size)
    ]
    for size, line_count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            count_below = amounts_by_size[size].index(value)
            assert count_below <= (probability + 0.002) * line_count
            assert (
                count_below + amounts_by_size[size].count(value)
                >= (probability - 0.002) * line_count
            )


def test_finds_all_frequent_skus_with_counts_within_tolerance(spark, data_dir):
    exact_counts = Counter(sku for (sku,) in staged(data_dir, "sku") if sku is not None)
    assert_frequency_estimates(
        queries.approx_frequent_skus(spark, data_dir), exact_counts
    )


def test_finds_frequent_skus_when_cardinality_exceeds_tracking_limit(spark):
    sku = expr("string(if(id % 10 = 0, id % 1000, id))").alias("sku")
    sales_df = spark.range(300_000, numPartitions=3).select(sku)
    exact_counts = Counter(str(n % 1000 if n % 10 == 0 else n) for n in range(300_000))
    assert len(exact_counts) > 10 * estimates.MAX_TRACKED_SKUS
    assert_frequency_estimates(estimates.frequent_skus(sales_df), exact_counts)
