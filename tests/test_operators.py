"""Test the generic operators against brute-force results on multi-partition data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from statistics import median_low

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from tests.support import get_final_plan, sorted_rows
from weftmart.operators.balance import repartition_if_skewed
from weftmart.operators.components import label_components
from weftmart.operators.cooccurrence import find_frequent_pairs
from weftmart.operators.joins import as_of_join, lookup, salted_lookup
from weftmart.operators.misspellings import find_one_edit_edges
from weftmart.operators.ordering import (
    add_dense_rank,
    compute_lower_median,
    nulls_last,
    add_row_numbers,
    add_running_total,
)
from weftmart.operators.periods import (
    date_spine,
    fill_missing_days,
    build_validity_periods,
)
from weftmart.operators.versions import keep_first, keep_last
from weftmart.schemas import TOTAL, create_small_dataframe
from weftmart.session import changed_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def june_date(day: int) -> date:
    return date(2021, 6, day)


def reference_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_rows_are_numbered_in_code_point_order_with_nulls_last(spark):
    rng = random.Random(1)
    names = [None, "", "B", "a", "é", "\uffff", "\U0001f9f5", *["hot"] * 7]
    rows = [(rng.choice(names), row_id) for row_id in rng.sample(range(5000), 1000)]
    df = create_small_dataframe(spark, rows, {"name": "string", "id": "int"})

    numbered_df = add_row_numbers(df, nulls_last("name", "id"), "key", after=2**40)

    assert sorted_rows(numbered_df) == [
        (*row, key) for key, row in enumerate(sorted_rows(df), 2**40 + 1)
    ]


def test_row_numbering_distributes_hot_key_across_tasks(spark):
    df = spark.range(7000).withColumn("name", lit("hot"))
    numbered_df = add_row_numbers(df, ["name", "id"], "key")
    assert (
        max(
            size for _, size in numbered_df.groupBy(input_file_name()).count().collect()
        )
        < 2000
    )


def test_row_numbers_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a fault made up for the test")

    df = spark.range(500, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    assert sorted_rows(add_row_numbers(df, [desc("id")], "key")) == [
        (n, 500 - n) for n in range(500)
    ]


def test_running_totals_carry_across_bands_within_each_group(spark):
    rng = random.Random(2)
    sort_keys = sorted(rng.sample(range(-200, 200), 120))
    amounts = [rng.randrange(-50, 50) for _ in sort_keys]
    expected = [
        (group, *row)
        for group in ("a", None)
        for row in zip(sort_keys, amounts, accumulate(amounts), strict=True)
    ]
    df = create_small_dataframe(
        spark, expected, {"group": "string", "place": "int", "amount": "int"}
    )

    totals_df = add_running_total(
        df, "amount", "place", "so_far", by=["group"], band_width=16
    )

    assert sorted_rows(totals_df) == expected


def test_dense_rank_puts_nulls_first_and_has_no_gaps(spark):
    rng = random.Random(3)
    distinct_values = {
        Decimal(rng.randrange(-300_000, 900_000)) / 100 for _ in range(80)
    }
    descending = [
        None,
        *sorted(
            distinct_values | {Decimal(0), Decimal(1000), Decimal(-1000)}, reverse=True
        ),
    ]
    df = create_small_dataframe(
        spark, [(value,) for value in descending * 3], {"revenue": TOTAL}
    )

    rank_counts = Counter(sorted_rows(add_dense_rank(df, "revenue", "rank")))

    assert rank_counts == {
        (value, rank): 3 for rank, value in enumerate(descending, start=1)
    }


def test_lower_median_is_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(9) * 700 for _ in range(size)]
        for size in (1, 2, 5, 6, 400)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, {"key": "int", "price": "int"})

    medians_df = compute_lower_median(df, "key", "price", "median")

    assert sorted_rows(medians_df) == [
        (key, key, median_low(values)) for key, values in groups.items()
    ]


def test_repartitions_only_skewed_data(spark):
    balanced_df = spark.range(120_000, numPartitions=4)
    assert repartition_if_skewed(balanced_df, ["id"]) is balanced_df
    sizes_df = (
        repartition_if_skewed(balanced_df.filter("id < 32000"), ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert [size for _, size in sizes_df.collect()] == pytest.approx(
        [8000] * 4, rel=0.05
    )


def test_lookup_is_null_safe(spark):
    df = create_small_dataframe(spark, [("a",), ("b",), (None,)], {"key": "string"})
    lookup_df = create_small_dataframe(
        spark, [("a", 1), (None, 2)], {"key": "string", "value": "int"}
    )
    assert sorted_rows(lookup(df, lookup_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]


def test_lookup_against_own_aggregate_uses_aqe_skew_join(spark):
    key = expr("if(id % 2 = 0, 0, id % 99)")
    df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, skew_settings):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_salting_distributes_hot_keys_without_changing_results(spark):
    key = expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id % 5000 END")
    df = spark.range(30_000).withColumn("key", key)
    lookup_rows = [(None, 0), (7, -1), *((key, key) for key in range(4000))]
    lookup_df = create_small_dataframe(
        spark, lookup_rows, {"key": "int", "value": "int"}
    )

    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = salted_lookup(df, lookup_df, ["key"], "id")
        partition_sizes = [
            size
            for _, size in salted_df.groupBy(spark_partition_id()).count().collect()
        ]

    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert sorted_rows(salted_df) == sorted_rows(lookup(df, lookup_df, ["key"]))


def test_as_of_join_matches_latest_state_on_or_before_date(spark):
    schema = {"sku": "string", "day": "date"}
    states = [
        ("a", june_date(2), 5),
        ("a", june_date(4), None),
        ("a", june_date(6), 0),
        ("b", june_date(1), 9),
    ]
    levels = [None, 5, 5, None, None, 0, 0]
    expected = [
        ("a", june_date(day), level) for day, level in enumerate(levels, start=1)
    ]
    expected += [("c", june_date(3), None)] * 2

    states_df = create_small_dataframe(spark, states, {**schema, "level": "int"})
    df = create_small_dataframe(spark, expected, schema).withColumn("id", F.day("day"))
    joined_df = as_of_join(df, states_df, "sku", "day", "id").drop("id")

    assert sorted_rows(joined_df) == expected


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [(None, 2, "b"), (None, 1, None), ("k", 3, "z"), ("k", 4, "a")]
    df = create_small_dataframe(
        spark, rows, {"key": "string", "place": "int", "value": "string"}
    )
    latest_df = keep_last(df, ["key"], ["place"], copies=count("*"))
    assert sorted_rows(keep_first(df, ["key"], ["place"])) == [
        ("k", 3, "z"),
        (None, 1, None),
    ]
    assert sorted_rows(latest_df) == [("k", 4, "a", 2), (None, 2, "b", 2)]


def test_date_spine_respects_end_date_and_grain(spark):
    start_date = date(2021, 1, 1)
    end_date = date(2021, 7, 1)
    weeks = [(start_date + timedelta(weeks=offset),) for offset in range(26)]
    assert sorted_rows(date_spine(spark, start_date, end_date, "week")) == weeks
    assert date_spine(spark, start_date, end_date, "quarter").count() == 3
    assert date_spine(spark, end_date, start_date).isEmpty()
    with pytest.raises(ValueError, match="fortnight"):
        date_spine(spark, start_date, end_date, "fortnight")


def test_fill_missing_days_fills_leading_interior_and_trailing_gaps(spark):
    rows = [
        ("a", june_date(2), 5),
        ("a", june_date(4), 6),
        ("b", june_date(1), 7),
        ("b", june_date(5), 8),
    ]
    daily_df = create_small_dataframe(
        spark, rows, {"key": "string", "day": "date", "units": "int"}
    )
    filled_rows = sorted_rows(
        fill_missing_days(daily_df, "key", "day", june_date(1), june_date(5))
    )
    assert [units for _, _, units in filled_rows] == [0, 5, 0, 6, 0, 7, 0, 0, 0, 8]


def test_recurring_state_starts_new_validity_period(spark):
    rows = [
        (1, june_date(1), "x"),
        (1, june_date(9), "x"),
        (1, june_date(10), None),
        (1, june_date(20), "x"),
    ]
    daily_df = create_small_dataframe(
        spark, rows, {"key": "int", "day": "date", "state": "string"}
    )
    periods_df = build_validity_periods(daily_df, "key", "day", "state")
    assert sorted_rows(
        periods_df, "valid_from", "valid_to", "state", "recorded_days"
    ) == [
        (june_date(1), june_date(10), "x", 2),
        (june_date(10), june_date(20), None, 1),
        (june_date(20), None, "x", 1),
    ]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    hub_edges = [(150, leaf) for leaf in range(100, 200)]
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges
    edges_df = create_small_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})

    components_df = label_components(spark.range(310), "id", edges_df, "component")

    assert dict(components_df.collect()) == reference_component_labels(
        range(310), edges
    )


def test_one_edit_edges_connect_all_strings_at_edit_distance_one(spark):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(6)
    random_names = (
        "".join(rng.choices("ab \U0001f9f5", k=rng.randrange(4, 8))) for _ in range(250)
    )
    names = sorted({"", "a", *random_names}, key=len)
    expected_edges = [
        pair for pair in combinations(names, 2) if is_one_edit_apart(*pair)
    ]

    edges_df = find_one_edit_edges(
        create_small_dataframe(spark, [(name,) for name in names], {"name": "string"})
    )

    assert reference_component_labels(
        names, edges_df.collect()
    ) == reference_component_labels(names, expected_edges)


@pytest.mark.parametrize("min_buyers", [1, 3])
def test_frequent_pairs_are_exact_when_large_baskets_are_tiled(spark, min_buyers):
    rng = random.Random(7)
    baskets = {
        (buyer, day): rng.sample(range(40), 30 if buyer < 4 else rng.randrange(1, 5))
        for buyer in range(25)
        for day in range(2)
    }
    buyers = defaultdict(set)
    for (buyer, _), items in baskets.items():
        for itemset in (*items, *combinations(sorted(items), 2)):
            buyers[itemset].add(buyer)
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    purchases_df = create_small_dataframe(
        spark, rows, dict.fromkeys(["buyer", "day", "item"], "int")
    )

    pairs_df = find_frequent_pairs(purchases_df, min_buyers, tile_items=8)

    assert sorted_rows(pairs_df) == [
        (a, b, len(buyers[a, b]), len(buyers[a]), len(buyers[b]))
        for a, b in combinations(range(40), 2)
        if len(buyers[a, b]) >= min_buyers
    ]
