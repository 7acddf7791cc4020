"""Tests for analytics queries against hand-computed results, covering ties, nulls and thresholds."""

from tests.by_hand import lines, shown


def test_kpi_cards_count_line_once_per_matching_product(ask):
    sales = lines(
        "who style sku qty gross",
        (" ann", "A1", "x", 1, 0.01),
        ("ANN", "B2", "X", 2, None),
        ("BO", "A1", "", 3, 0.02),
        ("BO", "A1", None, 4, 0.06),
        ("CY", "A1", "Y", 0, 9),
    )
    assert shown(ask("kpi_cards", sales)) == ["0.1 6 13 2 0.03 2"]


def test_tied_products_share_rank_and_null_revenue_ranks_first(ask):
    rows = [
        ("A", 1, 999.99),
        ("B", 3, 1000),
        ("C", 3, 1000),
        ("D", 2, None),
        ("E", 1000, -1),
    ]
    result = ask("top_products", lines("sku qty gross", *rows))
    ranks = shown(result, "sku", "revenue_rank", "units_rank")
    assert ranks == ["A 3 4", "B 2 2", "C 2 2", "D 1 3", "E 4 1"]


def test_top_eight_products_break_ties_by_style_with_nulls_last(ask):
    rows = [
        (None, "A", 5),
        ("S", "C", 5),
        ("S", "B", 5),
        ("R", "Z", 5),
        ("A", "N", None),
    ]
    rows += [("T", f"K{n}", 10 + n) for n in range(5)]
    result = ask("top_eight_products", lines("style sku gross", *rows))
    assert shown(result, "place", "sku")[4:] == ["5 K0", "6 Z", "7 B", "8 C"]


def test_size_shares_round_half_away_from_zero(ask):
    rows = [
        ("A", None, 1, 0.5),
        ("B", "unknown", 1, 0.5),
        ("C", "", 1, None),
        ("D", "S", 3, 799),
    ]
    result = ask("size_distribution", lines("sku size qty gross", *rows))
    shares = shown(result, "size", "pct_of_revenue", "pct_of_units")
    assert shares == [" - 16.67", "S 99.88 50", "UNKNOWN 0.13 33.33"]


def test_period_spine_has_no_gaps_and_weeks_start_on_monday(ask):
    sales = lines(
        "day who gross", ("06-27", "A", 1), ("06-28", "A", 2), ("07-12", "B", None)
    )
    assert shown(ask("period_spine_totals", sales)) == [
        *("month 2021-06-01 2 1 3", "month 2021-07-01 1 1 0"),
        *("quarter 2021-04-01 2 1 3", "quarter 2021-07-01 1 1 0"),
        *("week 2021-06-21 1 1 1", "week 2021-06-28 1 1 2"),
        *("week 2021-07-05 0 0 0", "week 2021-07-12 1 1 0"),
    ]


def test_sales_calendar_excludes_out_of_range_dates(ask):
    sales = lines(
        "day gross", ("2009-12-31", 1), ("2010-01-01", 2), ("2030-12-31", None)
    )
    days = shown(ask("sales_calendar", sales), "date_key", "line_count", "revenue")
    assert [day for day in days if not day.endswith(" 0 0")] == [
        "20100101 1 2",
        "20301231 1 0",
    ]


def test_sales_cube_counts_distinct_customers_per_subtotal(ask):
    sales = lines("day size gross", ("06-01", None, 9999), ("07-01", "M", 1))
    cells = shown(ask("sales_cube", sales))
    assert len(cells) == 14
    assert {"all all all 2 1 2 10000", "2021-06 Silver UNKNOWN 1 1 1 9999"} <= set(
        cells
    )


def test_top_styles_take_previous_rank_from_prior_calendar_month(ask):
    june_rows = [("06-01", f"S{n:02}", min(100 - n, 99)) for n in range(12)]
    sales = lines(
        "day style gross", *june_rows, ("07-01", "S11", None), ("09-01", "S11", 5)
    )
    ranks = shown(ask("top_styles_by_month", sales))
    assert ranks[:2] == ["2021-06 S00 99 1 1 -", "2021-06 S01 99 1 1 -"]
    assert ranks[10:] == [
        "2021-06 S10 90 1 10 -",
        "2021-07 S11 0 1 1 11",
        "2021-09 S11 5 1 1 -",
    ]


def test_abc_class_upper_bounds_are_inclusive(ask):
    sales = lines(
        "sku gross", ("A", 80), ("B", 15), ("D", 2.5), ("C", 2.5), ("E", 0), ("F", -9)
    )
    classes = shown(ask("product_abc_classes", sales))
    assert classes == ["A 80 1 80 A", "B 15 2 95 B", "C 2.5 3 97.5 C", "D 2.5 4 100 C"]


def test_style_moving_average_zero_fills_gaps_and_excludes_days_before_window(ask):
    sales = lines(
        "day style gross", ("05-31", "A", 9), ("06-02", "A", 1), ("05-31", "B", 1)
    )
    averages = shown(
        ask("style_daily_trend", sales), "sale_date", "moving_avg_7d_revenue"
    )
    assert len(averages) == 334
    assert [
        day[11:] for day in averages[:9]
    ] == "0 0.5 0.33 0.25 0.2 0.17 0.14 0.14 0".split()


def test_difference_of_exactly_one_is_neither_rebate_nor_surcharge(ask):
    sales = lines("gross", (99,), (98.99,), (101,), (101.01,), (None,))
    assert shown(ask("discount_by_tier", sales)) == [
        "2021-06 Bronze 4 1 1 400 -1.01 1.01"
    ]


def test_revenue_bridge_skips_months_without_sales(ask):
    rows = [
        ("01-01", "A", 10),
        ("01-01", "B", 20),
        ("04-01", "A", 13),
        ("04-01", "C", 5),
    ]
    sales = lines("day who gross", *rows, ("05-01", "B", 7), ("05-01", "C", None))
    months = shown(ask("revenue_bridge", sales))
    assert months == [
        "2021-01 30 30 0 0 0",
        "2021-04 18 5 0 3 20",
        "2021-05 7 0 7 -5 13",
    ]


def test_tied_metrics_get_equal_rfm_scores(ask):
    rows = [
        ("06-01", "A", 1),
        ("06-09", "A", 1),
        ("06-09", "B", 2),
        ("06-05", "C", None),
    ]
    scores = shown(ask("customer_rfm_scores", lines("day who gross", *rows)))
    assert scores == ["A 0 2 2 2 4 2", "B 0 1 2 2 1 2", "C 4 1 0 1 1 1"]


def test_cohort_retention_uses_calendar_months(ask):
    rows = [
        ("01-31", "A"),
        ("01-01", "B"),
        ("01-01", "C"),
        ("02-01", "A"),
        ("02-02", "A"),
    ]
    sales = lines("day who", *rows, ("2022-01-01", "A"), ("2022-01-31", "B"))
    assert shown(ask("cohort_retention", sales)) == [
        "2021-01 0 3 3 100 300",
        "2021-01 1 3 1 33.33 200",
        "2021-01 12 3 2 66.67 200",
    ]


def test_refund_reverts_customer_to_previous_tier(ask):
    sales = lines(
        "day gross", ("06-01", None), ("06-02", 9999.99), ("06-03", 0.01), ("06-09", -1)
    )
    assert shown(ask("customer_tier_history", sales)) == [
        "ANN 2021-06-01 2021-06-03 Bronze 0 False",
        "ANN 2021-06-03 2021-06-09 Silver 10000 False",
        "ANN 2021-06-09 - Bronze 9999 True",
    ]


def test_name_clusters_are_transitive_and_exclude_transpositions(ask):
    sales = lines("who", ("ANNA",), ("ANNE",), ("ANE",), ("ANE",), ("ANNE",), ("NANA",))
    clusters = shown(ask("customer_name_clusters", sales))
    assert clusters == [
        "ANE ANE 3 500",
        "ANNA ANE 3 500",
        "ANNE ANE 3 500",
        "NANA NANA 1 100",
    ]


def test_style_pairs_require_three_customers_with_same_day_purchases(ask):
    rows = [("06-01", customer, style) for customer in "ABC" for style in "XY"]
    rows += [
        ("06-01", "A", "Z"),
        ("06-01", "B", "Z"),
        ("06-02", "C", "Z"),
        ("06-01", "D", "X"),
    ]
    assert shown(ask("style_pairs", lines("day who style", *rows))) == ["X Y 3 4 3 1.0"]


def test_style_families_are_linked_by_non_empty_skus_in_sales_or_stock(ask):
    sales = lines("style sku", ("C", "1"), ("B", "1"), ("B", "2"), ("D", ""), ("C", ""))
    families = shown(ask("style_families", sales, lines("style sku", ("A", "2"))))
    assert families == ["A A 3 400", "B A 3 400", "C A 3 400", "D D 1 100"]


def test_daily_price_is_mode_with_ties_broken_by_lowest_price(ask):
    rows = [("06-01", 9), ("06-01", 5), ("06-04", 5), ("06-05", 0)]
    rows += [("06-06", 7), ("06-06", 7), ("06-06", 1)]
    history = shown(ask("sku_price_history", lines("day price", *rows)))
    assert history == [
        "A1-KR-M 2021-06-01 2021-06-06 5 - 2",
        "A1-KR-M 2021-06-06 - 7 5 1",
    ]


def test_price_change_windows_are_clipped_to_price_periods(ask):
    sales = lines(
        "day price qty",
        *(("01-01", 9, 50), ("01-31", 9, 60), ("02-01", 9, 7), ("03-01", 8, 70)),
        *(("03-04", None, 1), ("03-05", 7, 80), ("03-06", 6, 90)),
        *(("04-03", 6, 2), ("04-04", 6, 99)),
    )
    assert [row[13:] for row in shown(ask("price_change_effect", sales))] == [
        "03-01 9 8 28 3 7 1 0.25 0.3333 33.33",
        "03-05 8 7 3 0 1 0 0.3333 - -",
        "03-06 7 6 0 28 0 2 - 0.0714 -",
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_three(ask):
    rows = (
        [("A", price) for price in (2.99, 3, 9, 10, 27, 27.01)]
        + [("B", 1)] * 3
        + [("B", 99)]
    )
    outliers = shown(ask("price_outliers", lines("sku price", *rows)))
    assert outliers == ["1 A 2.99 9 low", "6 A 27.01 9 high"]


def test_price_elasticity_requires_ten_lines_and_two_distinct_prices(ask):
    rows = (
        [("A", 1, 16), ("A", 2, 4)] * 5
        + [("B", 1, 1), ("B", 2, 2)] * 4
        + [("C", 3, 1)] * 10
    )
    (fit,) = ask("price_elasticity", lines("style price qty", *rows)).to_pylist()
    assert (fit["style"], fit["line_count"], round(fit["elasticity"], 9)) == (
        "A",
        10,
        -2,
    )


def test_returns_are_matched_fifo_and_never_to_later_sales(ask):
    sales = lines(
        "day sku qty gross",
        *(("06-02", "A", 3, 10), ("06-01", "a", 1, None), ("06-02", "A", -2, 0)),
        *(("06-03", "A", -2.5, 0), ("06-04", "A", -1, 0), ("06-05", "A", -1, 0)),
        *(("06-05", "A", 4, 0.1), ("06-01", None, 1, 1), ("06-02", None, -1, 1)),
    )
    matches = ask("returns_matching", sales)
    assert shown(
        matches, "return_id", "part_no", "units", "sales_id", "reversed_revenue"
    ) == [
        *("3 1 1 2 -", "3 2 1 1 3.33", "4 1 2 1 6.67", "4 2 0.5 - -"),
        *("5 1 1 - -", "6 1 1 7 0.03", "9 1 1 - -"),
    ]


def test_month_end_stock_is_carried_forward(ask):
    rows = [
        ("01-31", "A", 9),
        ("01-31", "A", 0),
        ("02-10", "A", None),
        ("03-01", "A", -1),
    ]
    stock = lines("day sku stock", *rows, ("02-01", "B", 5), ("04-01", "B", None))
    assert shown(ask("month_end_stock", [], stock)) == [
        *("A 2021-01 0 2021-01-31 Out of Stock", "A 2021-02 0 2021-01-31 Out of Stock"),
        "A 2021-03 -1 2021-03-01 Low Stock",
        *("B 2021-02 5 2021-02-01 In Stock", "B 2021-03 5 2021-02-01 In Stock"),
    ]


def test_sale_equal_to_stock_level_is_not_oversold(ask):
    stock = lines("day stock", ("06-02", 9), ("06-02", 2), ("06-03", None))
    sales = lines("day qty", ("06-01", 1), ("06-02", 2), ("06-09", 2.01))
    actual = shown(
        ask("stock_at_sale", sales, stock), "raw_id", "stock_level", "oversold"
    )
    assert actual == ["1 - -", "2 2 False", "3 2 True"]


def test_stock_cover_uses_trailing_28_days(ask):
    sales = lines(
        "day sku qty", ("06-01", "A", 50), ("06-02", "A", 3), ("06-29", "B", 1)
    )
    stock = lines("sku stock", ("A", 2), ("B", -4), ("C", 1))
    cover = shown(ask("stock_cover", sales, stock))
    assert cover == ["A 2 3 18.67 2021-06-02", "B -4 1 0 2021-06-29", "C 1 0 - -"]


def test_stockout_period_excludes_restock_date(ask):
    levels = [("06-02", 0), ("06-04", -1), ("06-06", 0), ("06-06", 1), ("06-08", 0)]
    stock = lines("day stock", *levels)
    sales = lines("day qty", ("06-01", 1), ("06-02", 2), ("06-05", 4), ("06-06", 8))
    stockouts = shown(ask("stockout_spells", sales, stock))
    assert stockouts == [
        "A1-KR-M 2021-06-02 2021-06-06 4 6",
        "A1-KR-M 2021-06-08 - - 0",
    ]


def test_broken_size_run_requires_at_least_one_size_in_stock(ask):
    rows = [
        ("A", "1", "S", 1),
        ("A", "2", "M", 2),
        ("A", "3", "L", 9),
        ("B", "4", "S", 1),
    ]
    stock = lines("sku stock", ("1", 0), ("2", 1), ("4", 0))
    size_runs = shown(
        ask("broken_size_runs", lines("style sku size qty", *rows), stock)
    )
    assert size_runs == ["A 2 1 3 33.33"]


def test_sales_stock_reconciliation_compares_total_quantities(ask):
    sales = lines("sku qty", ("A", 1), ("A", 2), ("B", 1), ("C", 5), (None, 1))
    stock = lines("sku qty", ("a", 3), ("B", None), ("D", 0))
    outcomes = [
        row[8:] for row in shown(ask("sales_stock_reconciliation", sales, stock))
    ]
    assert outcomes == [
        "different 1 1 0",
        "equal 1 3 3",
        "sales_only 1 5 0",
        "stock_only 1 0 0",
    ]
