"""Test ML models against simple baselines on holdout data and against exact solutions."""

import random
from collections import Counter
from decimal import Decimal
from itertools import islice
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import make_df, make_row, sorted_rows, run_sql, write_tables
from weftmart.analytics.customers import rfm_measures
from weftmart.cross_checks import cross_check_sql
from weftmart.learning import queries, recommendations
from weftmart.learning.churn import coming_churn, predict_churn
from weftmart.learning.demand import coming_demand, forecast_demand
from weftmart.learning.holdout import with_age
from weftmart.learning.pricing import like_for_like_index
from weftmart.learning.recommendations import recommend_styles
from weftmart.learning.segments import assign_segments, fit_segments
from weftmart.warehouse.staging import stage_sales, read_staged_sales


def load_sales_history(data_dir: str, held_out_days: int) -> pd.DataFrame:
    """Load staged sales with ``day`` as the offset from the cutoff; ``day > 0`` is the holdout."""
    day_expr = (
        f"transaction_date - max(transaction_date) OVER () + {held_out_days} AS day"
    )
    subquery = f"({cross_check_sql('stg_sales')})"
    sql = f"SELECT customer_name, style AS item, quantity::DOUBLE AS units, {day_expr} FROM {subquery}"
    return run_sql(sql, data_dir).to_pandas()


def staged(spark, rows: list[dict]):
    return stage_sales(make_df(spark, "sales_transactions", rows))


def replace_holdout_sales(sales_df, held_out_days: int):
    """Assign all holdout rows to one new customer and style, and triple their quantities."""
    is_holdout = col("age") < 0
    replacements = {
        "customer_name": "ANOTHER",
        "style": "ANOTHER",
        "quantity": col("quantity") * 3,
    }
    columns = {
        name: when(is_holdout, value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return with_age(sales_df, held_out_days).withColumns(columns).drop("age")


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_saved_model_reproduces_segment_assignments(spark, awkward_data, tmp_path):
    customers_df = rfm_measures(read_staged_sales(spark, awkward_data))
    fitted_df = fit_segments(customers_df, str(tmp_path / "model")).filter(
        "revenue > 0"
    )
    assigned_df = assign_segments(
        customers_df.filter("revenue > 0"), str(tmp_path / "model")
    )
    assert sorted_rows(assigned_df) == sorted_rows(fitted_df)


def test_churn_model_beats_constant_baseline_with_auc_comparable_to_recency(
    spark, medium_data
):
    history = load_sales_history(medium_data, 60)
    recency = -history[history.day <= 0].groupby("customer_name").day.max()
    retained_customers = set(history[history.day > 0].customer_name)

    result = queries.churn_prediction(spark, medium_data).toArrow()

    expected = [
        (name, days, name not in retained_customers)
        for name, days in sorted(recency.items())
    ]
    assert sorted_rows(result, "customer_name", "recency_days", "churned") == expected
    scored = result.to_pandas()
    probability = scored.churn_probability
    churned = scored.churned
    assert probability.between(0, 1).all()
    assert (
        roc_area(probability, churned) >= roc_area(scored.recency_days, churned) - 0.03
    )
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_forecast_error_is_comparable_to_four_week_mean_baseline(spark, medium_data):
    history = load_sales_history(medium_data, 28).dropna(subset="item")
    weekly_units = history.groupby(["item", (history.day + 6) // 7]).units.sum()
    known_styles = sorted(set(history[history.day <= 0].item))
    style_weeks = [(style, week) for style in known_styles for week in range(1, 5)]
    actual = np.array([weekly_units.get(key, 0) for key in style_weeks])
    baseline = np.array(
        [
            sum(weekly_units.get((style, -n), 0) for n in range(4)) / 4
            for style, _ in style_weeks
        ]
    )

    result = sorted_rows(queries.style_demand_forecast(spark, medium_data))

    assert [row[:2] for row in result] == style_weeks
    assert [float(row[2]) for row in result] == pytest.approx(actual)
    forecast = np.array([row[3] for row in result])
    assert (forecast >= 0).all()
    assert np.linalg.norm(forecast - actual) <= 1.05 * np.linalg.norm(baseline - actual)


def get_recommendations_and_purchases(
    spark, data_dir: str
) -> tuple[pd.Series, pd.Series, pd.Series]:
    """Validate recommendations and return recommended, training and holdout styles per customer."""
    history = load_sales_history(data_dir, 60).dropna(subset="item")
    train_styles, holdout_styles = (
        split.groupby("customer_name").item.agg(set)
        for _, split in history.groupby(history.day > 0)
    )
    known_styles = set().union(*train_styles)
    recs_by_customer = {name: [] for name in train_styles.index}
    for name, *rec in sorted_rows(queries.style_recommendations(spark, data_dir)):
        recs_by_customer[name].append(rec)
    for name, rows in recs_by_customer.items():
        ranks, styles, scores = ([row[column] for row in rows] for column in range(3))
        assert ranks == list(
            range(1, min(5, len(known_styles) - len(train_styles[name])) + 1)
        )
        assert len((set(styles) & known_styles) - train_styles[name]) == len(rows)
        assert all(map(isfinite, scores)) and scores == sorted(scores, reverse=True)
    recommended_styles = {
        name: {style for _, style, _ in rows} for name, rows in recs_by_customer.items()
    }
    return pd.Series(recommended_styles), train_styles, holdout_styles


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_data):
    recommended_styles, train_styles, holdout_styles = (
        get_recommendations_and_purchases(spark, large_data)
    )
    buyer_counts = Counter(style for styles in train_styles for style in styles)
    popular_styles = sorted(
        buyer_counts, key=lambda style: (-buyer_counts[style], style)
    )

    hits = baseline_hits = 0
    for name in train_styles.index.intersection(holdout_styles.index):
        unpurchased_styles = (
            style for style in popular_styles if style not in train_styles[name]
        )
        hits += not holdout_styles[name].isdisjoint(recommended_styles[name])
        baseline_hits += not holdout_styles[name].isdisjoint(
            islice(unpurchased_styles, 5)
        )
    assert hits > baseline_hits


def test_recommendations_are_invariant_to_order_preserving_id_changes(
    spark, small_data
):
    sales_df = read_staged_sales(spark, small_data)
    remapped_df = sales_df.withColumn("raw_id", col("raw_id") * 1_000_003 - 10**12)
    assert sorted_rows(recommend_styles(remapped_df).rows) == sorted_rows(
        recommend_styles(sales_df).rows
    )


def test_top_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    # Some customers have bought most styles, so the search must go well past the top candidates.
    rows = [
        make_row(
            100 * customer_id + position,
            customer_name=f"C{customer_id}",
            style=f"S{style}",
        )
        for customer_id in range(150)
        for position, style in enumerate(
            rng.sample(range(90), rng.choice([1, 3, 40, 84, 88]))
        )
    ]
    sales_df = stage_sales(make_df(spark, "sales_transactions", rows))
    model = recommendations.learn_tastes(
        recommendations.styles_by_order(sales_df, held_out_days=0)
    )
    popularity = dict(sorted_rows(model.styles, "style", "appeal"))
    affinities = {
        (style, candidate): affinity
        for style, candidate, affinity, _ in sorted_rows(model.ties)
    }
    expected = []
    for name, purchases in model.habits.toPandas().groupby("customer_name"):
        style_weights = dict(zip(purchases["style"], purchases.weight, strict=True))
        scores = {
            candidate: max(
                recommendations.POPULARITY_WEIGHT * popularity[candidate],
                *(
                    weight * affinities.get((style, candidate), 0)
                    for style, weight in style_weights.items()
                ),
            )
            for candidate in popularity.keys() - style_weights.keys()
        }
        top_recs = sorted(scores.items(), key=lambda rec: (-rec[1], rec[0]))[:5]
        expected += [(name, rank, *rec) for rank, rec in enumerate(top_recs, start=1)]
    assert sorted_rows(recommendations.top_recommendations(model, 5)) == expected


def test_recommendations_are_valid_for_edge_case_names(spark, awkward_data):
    recommended_styles, _, _ = get_recommendations_and_purchases(spark, awkward_data)
    assert "" in recommended_styles


def test_recommendation_count_is_capped_by_unpurchased_styles(spark, tmp_path):
    rows = [
        make_row(
            style_count * 100 + style,
            customer_name=f"HAS {style_count:02}",
            style=f"S{style}",
        )
        for style_count in (1, 12, 18, 20)
        for style in range(style_count)
    ]
    data_dir = write_tables(
        tmp_path, sales_transactions=[*rows, make_row(0, "2021-12-01")]
    )
    recommended_styles, _, _ = get_recommendations_and_purchases(spark, data_dir)
    assert dict(recommended_styles.map(len)) == {
        "HAS 01": 5,
        "HAS 12": 5,
        "HAS 18": 2,
        "HAS 20": 0,
    }


@pytest.mark.parametrize(
    ("backtest", "days", "outcome"),
    [
        (predict_churn, 60, "churned"),
        (forecast_demand, 28, "actual_units"),
        (lambda sales_df, _: recommend_styles(sales_df), 60, None),
    ],
    ids=["churn", "demand", "offers"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_data, tmp_path, backtest, days, outcome
):
    def get_predictions(sales_df, model_name: str) -> list[tuple]:
        result_df = backtest(sales_df, str(tmp_path / model_name)).rows
        return sorted_rows(
            result_df, *(column for column in result_df.columns if column != outcome)
        )

    sales_df = read_staged_sales(spark, small_data)
    expected = [
        pytest.approx(row, abs=1e-9) for row in get_predictions(sales_df, "real")
    ]
    assert get_predictions(replace_holdout_sales(sales_df, days), "other") == expected


@pytest.mark.parametrize(
    ("backtest", "predict", "days"),
    [(predict_churn, coming_churn, 60), (forecast_demand, coming_demand, 28)],
)
def test_saved_model_reproduces_backtest_predictions(
    spark, medium_data, folder, backtest, predict, days
):
    sales_df = read_staged_sales(spark, medium_data)
    model_path = (folder / "model").path
    backtest_df = backtest(sales_df, model_path).rows
    predictions_df = predict(
        with_age(sales_df, days).filter("age >= 0").drop("age"), model_path
    )
    assert sorted_rows(predictions_df) == sorted_rows(
        backtest_df, *predictions_df.columns
    )


@pytest.mark.parametrize("backtest", [predict_churn, forecast_demand])
def test_predictions_are_finite_with_insufficient_training_history(
    spark, tmp_path, backtest
):
    sales_df = staged(spark, [make_row(1, "2021-06-01"), make_row(2, "2021-08-01")])
    rows = backtest(sales_df, str(tmp_path / "model")).rows.collect()
    assert rows and all(isfinite(row[-1]) and row[-1] >= 0 for row in rows)
    assert (tmp_path / "model" / "metadata").exists()


def test_single_customer_forms_one_cluster(spark, tmp_path):
    segments_df = fit_segments(
        rfm_measures(staged(spark, [make_row(1)])), str(tmp_path / "model")
    )
    assert sorted_rows(segments_df, "customer_name", "cluster_id") == [("ANN", 0)]


def test_price_index_matches_least_squares_solution(spark, as_if_large):
    rng = random.Random(1)
    sku_months = [
        (rng.randrange(12), rng.choice([1, 2, 3, 3, 3, 4, 5])) for _ in range(150)
    ]
    prices = [rng.randrange(50, 100) * (sku + month) for sku, month in sku_months]
    rows = [
        make_row(0, f"2021-0{month}-09", sku=f"S{sku}", unit_price=Decimal(price))
        for (sku, month), price in zip(sku_months, prices, strict=True)
    ]
    disconnected_rows = [
        make_row(0, "2021-08-01", sku="LONE"),
        make_row(0, "2021-09-01", sku="LONE"),
    ]
    ignored_rows = [
        make_row(0, sku=None),
        make_row(0, unit_price=Decimal(0)),
        make_row(0, unit_price=None),
    ]
    design_matrix = [
        np.concatenate([np.eye(5)[month - 1], np.eye(12)[sku]])
        for sku, month in sku_months
    ]
    month_effects = np.linalg.lstsq(design_matrix, np.log(prices), rcond=None)[0][:5]

    result = sorted_rows(
        like_for_like_index(staged(spark, rows + disconnected_rows + ignored_rows))
    )

    line_counts = Counter(month for _, month in sku_months)
    assert [row[:2] for row in result[:5]] == [
        (f"2021-0{m}", line_counts[m]) for m in range(1, 6)
    ]
    assert [row[2] for row in result[:5]] == pytest.approx(
        100 * np.exp(month_effects - month_effects[2])
    )
    assert result[5:] == [("2021-08", 1, None), ("2021-09", 1, None)]


def test_recommender_trains_on_integer_ids_and_matches_string_key_results(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = [
        make_row(n, customer_name=f"C{n // 6}", style=f"S{rng.randrange(25)}")
        for n in range(240)
    ]
    sales_df = stage_sales(make_df(spark, "sales_transactions", rows))
    input_dtypes = set()
    fit = recommendations.learn_tastes
    expected_df = recommendations.top_recommendations(
        fit(recommendations.styles_by_order(sales_df, 0)), 5
    )

    def spy_fit(orders):
        input_dtypes.update(dtype for _, dtype in orders.dtypes)
        return fit(orders)

    monkeypatch.setattr(recommendations, "learn_tastes", spy_fit)
    monkeypatch.setattr(recommendations, "_STRETCH_LINES", 4)
    assert sorted_rows(recommend_styles(sales_df, held_out_days=0).rows) == sorted_rows(
        expected_df
    )
    assert input_dtypes == {"bigint", "int"}
