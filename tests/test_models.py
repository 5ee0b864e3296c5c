"""Test that each model beats a simple baseline on post-cutoff orders, with no leakage from those orders."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom import OrderBook
from orderloom.functions.clock import is_before
from orderloom.models import (
    conversion,
    demand,
    queries,
    recommendations,
    rejection,
    segments,
    unsold,
)
from tests.books import NOON, rows
from tests.compare import collect_rows, collect_sorted_rows, fetch_duckdb_rows


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return OrderBook.from_parquet(spark, sample_folder)


def filter_orders_before(book, cutoff):
    return book.replacing(
        order_header=book.orders.where(is_before("order_date", cutoff))
    )


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores, dtype=float).rank().to_numpy()
    labels = np.array(labels)
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def assert_beats_baseline(predictions, baseline):
    """Assert that the model beats the baseline on ROC AUC. Both inputs are sorted (key, score, label) rows."""
    (keys, scores, labels), (baseline_keys, baseline_scores, expected_labels) = zip(
        *predictions
    ), zip(*baseline)
    assert (keys, labels) == (baseline_keys, expected_labels)
    assert 0 <= min(scores) and max(scores) <= 1
    assert (
        compute_roc_auc(scores, labels)
        > compute_roc_auc(baseline_scores, labels) + 0.02
    )


def test_conversion_propensity(spark, sample, sample_folder):
    cutoff = queries.CAMPAIGN_TIME
    baseline_sql = f"""
        SELECT customer_id, count(*) FILTER (order_date < cutoff),
               count(*) FILTER (order_date >= cutoff AND order_date < cutoff + INTERVAL 30 DAY) > 0
        FROM customer_account
        LEFT JOIN (SELECT *, TIMESTAMP '{cutoff}' AS cutoff FROM order_header WHERE online_flag) USING (customer_id)
        GROUP BY 1 HAVING count(*) FILTER (order_date >= cutoff - INTERVAL 30 DAY AND order_date < cutoff) = 0
        ORDER BY 1"""
    predictions = collect_sorted_rows(
        queries.conversion_propensity(spark, sample_folder)
    )
    assert_beats_baseline(predictions, fetch_duckdb_rows(sample_folder, baseline_sql))
    no_leakage_df = conversion.conversion_propensity(
        filter_orders_before(sample, cutoff), cutoff
    )
    assert collect_sorted_rows(no_leakage_df, "customer_id", "score") == [
        row[:2] for row in predictions
    ]


def test_unsold_product_risk(spark, sample, sample_folder):
    cutoff = datetime(2014, 6, 24, 12)
    baseline_sql = f"""
        SELECT product_id, -count(*) FILTER (order_date >= cutoff - INTERVAL 28 DAY AND order_date < cutoff),
               count(*) FILTER (order_date >= cutoff AND order_date < cutoff + INTERVAL 7 DAY) = 0
        FROM (SELECT *, TIMESTAMP '{cutoff}' AS cutoff FROM product)
        LEFT JOIN (FROM order_detail JOIN order_header USING (order_id) WHERE online_flag) USING (product_id)
        WHERE (sell_start_date > cutoff OR sell_end_date <= cutoff) IS NOT TRUE GROUP BY 1 ORDER BY 1"""
    predictions = collect_sorted_rows(queries.unsold_product_risk(spark, sample_folder))
    assert_beats_baseline(predictions, fetch_duckdb_rows(sample_folder, baseline_sql))
    no_leakage_df = unsold.unsold_product_risk(
        filter_orders_before(sample, cutoff), cutoff
    )
    assert collect_sorted_rows(no_leakage_df, "product_id", "score") == [
        row[:2] for row in predictions
    ]


def test_order_rejection_risk(spark, sample, sample_folder):
    cutoff = datetime(2014, 5, 1, 12)
    baseline_sql = f"""SELECT order_id, total_due, status = 4 FROM order_header
               WHERE status IN (4, 5) AND order_date >= '{cutoff}' ORDER BY 1"""
    predictions = collect_sorted_rows(
        queries.order_rejection_risk(spark, sample_folder)
    )
    assert_beats_baseline(predictions, fetch_duckdb_rows(sample_folder, baseline_sql))
    masked_orders_df = sample.orders.withColumn(
        "status", F.when(is_before("order_date", cutoff), F.col("status"))
    )
    no_leakage_df = rejection.order_rejection_risk(
        sample.replacing(order_header=masked_orders_df), cutoff
    )
    assert {row[:2] for row in predictions} < set(
        collect_rows(no_leakage_df, "order_id", "score")
    )


def test_rejection_risk_falls_back_to_base_rate_with_single_class(make_book):
    book = make_book(
        order_header=[{"status": 5}, {"status": 5}, {"status": 1, "order_date": NOON}]
    )
    assert collect_rows(rejection.order_rejection_risk(book, NOON)) == [(3, 0.25, None)]


def test_customer_segments_are_compact_and_ordered_by_spend(spark, sample_folder):
    segment_rows = collect_sorted_rows(queries.customer_segments(spark, sample_folder))
    assert [row[:4] for row in segment_rows] == fetch_duckdb_rows(
        sample_folder,
        """SELECT customer_id, DATE '2014-07-01' - max(order_date)::DATE, count(*), sum(total_due)
           FROM order_header SEMI JOIN customer_account USING (customer_id)
           WHERE order_date < '2014-07-01 12:00:00' GROUP BY 1 ORDER BY 1""",
    )
    labels = np.array([row[4] for row in segment_rows])
    features = np.log1p(
        np.array([row[1:4] for row in segment_rows], dtype=float).clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize(
    ("spends", "labels"), [([5, 5], [0, 0]), ([9, 5, 9], [1, 0, 1])]
)
def test_identical_customers_share_a_segment(make_book, spends, labels):
    book = make_book(
        order_header=rows("customer_id total_due", *enumerate(spends, 1)),
        customer_account=3 * [{}],
    )
    assert collect_sorted_rows(
        segments.customer_segments(book, NOON), "customer_id", "segment"
    ) == list(enumerate(labels, 1))


def test_recommendations_are_eligible_and_beat_popularity_baseline(
    spark, sample, sample_folder
):
    cutoff = queries.CAMPAIGN_TIME
    purchase_history = fetch_duckdb_rows(
        sample_folder,
        f"""SELECT customer_id, list(product_id) FILTER (order_date < '{cutoff}') AS owned,
                   coalesce(list(product_id) FILTER (order_date >= '{cutoff}'), [])
            FROM order_header JOIN order_detail USING (order_id) SEMI JOIN customer_account USING (customer_id)
            WHERE customer_id NOT IN (
                SELECT customer_id FROM order_header WHERE online_flag AND order_date < '{cutoff}'
                AND order_date >= TIMESTAMP '{cutoff}' - INTERVAL 30 DAY)
            GROUP BY 1 HAVING owned IS NOT NULL""",
    )
    products_by_popularity = fetch_duckdb_rows(
        sample_folder,
        f"""SELECT product_id FROM product
            LEFT JOIN (FROM order_detail JOIN order_header USING (order_id) WHERE order_date < '{cutoff}')
            USING (product_id)
            WHERE (sell_start_date > '{cutoff}' OR sell_end_date <= '{cutoff}') IS NOT TRUE
            GROUP BY 1 ORDER BY count(DISTINCT customer_id) DESC, 1""",
    )
    recommendation_rows = collect_sorted_rows(
        queries.win_back_recommendations(spark, sample_folder)
    )
    product_by_customer_rank = {
        (customer_id, rank): product_id
        for customer_id, rank, product_id in recommendation_rows
    }
    assert len(recommendation_rows) == 5 * len(purchase_history)
    model_hits = baseline_hits = 0
    for customer_id, past_purchases, holdout_purchases in purchase_history:
        eligible_ids = [
            product_id
            for (product_id,) in products_by_popularity
            if product_id not in past_purchases
        ]
        recommended_ids = {
            product_by_customer_rank[customer_id, rank] for rank in range(1, 6)
        }
        assert len(recommended_ids) == 5 and recommended_ids <= set(eligible_ids)
        model_hits += not recommended_ids.isdisjoint(holdout_purchases)
        baseline_hits += not set(eligible_ids[:5]).isdisjoint(holdout_purchases)
    assert model_hits > 1.2 * baseline_hits
    assert (
        collect_sorted_rows(
            recommendations.win_back_recommendations(
                filter_orders_before(sample, cutoff), cutoff
            )
        )
        == recommendation_rows
    )


def test_recommends_remaining_products_when_customer_bought_most_of_catalog(make_book):
    book = make_book(
        order_header=rows("customer_id online_flag", (1, False), (2, False)),
        order_detail=[
            *({"product_id": product_id} for product_id in range(1, 1499)),
            {"order_id": 2, "product_id": -1},
        ],
        customer_account=[{}, {}],
        product=[{"subcategory_id": i % 2 or None} for i in range(1500)],
    )
    recommendation_rows = collect_sorted_rows(
        recommendations.win_back_recommendations(book, NOON, n=3),
        "customer_id",
        "product_id",
    )
    assert recommendation_rows == [(1, 1499), (1, 1500), (2, 1), (2, 2), (2, 3)]


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample, sample_folder):
    forecast_start = date(2014, 5, 26)
    daily_sales = fetch_duckdb_rows(
        sample_folder,
        """SELECT category_id, order_date::DATE, sum(order_qty)::BIGINT
           FROM order_detail JOIN order_header USING (order_id) JOIN product USING (product_id)
           JOIN product_subcategory USING (subcategory_id) WHERE online_flag AND order_qty > 0 GROUP BY ALL""",
    )
    units_sold = {(category, day): count for category, day, count in daily_sales}
    forecast = collect_sorted_rows(
        queries.category_demand_forecast(spark, sample_folder)
    )
    assert len(forecast) == 28 * len({category for category, _ in units_sold})
    model_error = baseline_error = 0
    for category, day, predicted, actual in forecast:
        assert predicted >= 0 and actual == units_sold.get((category, day), 0)
        model_error += abs(predicted - actual)
        baseline_error += abs(
            units_sold.get((category, forecast_start + timedelta(day.weekday() - 7)), 0)
            - actual
        )
    assert model_error < 0.9 * baseline_error
    no_leakage_forecast = collect_sorted_rows(
        demand.category_demand_forecast(
            filter_orders_before(sample, forecast_start), forecast_start
        )
    )
    assert [row[2] for row in no_leakage_forecast] == pytest.approx(
        [row[2] for row in forecast]
    )


def test_demand_forecast_uses_orders_older_than_one_year(make_book):
    def run_forecast(old_units):
        ages_in_days = range(1, 800)
        book = make_book(
            order_header=[
                {"order_date": NOON - timedelta(days=age)} for age in ages_in_days
            ],
            order_detail=[
                {"order_id": age, "order_qty": old_units if age > 400 else 10}
                for age in ages_in_days
            ],
            product=[{"subcategory_id": 1}],
            product_subcategory=rows("category_id name", (1, "Road Bikes")),
        )
        return (
            demand.category_demand_forecast(book, NOON.date(), days=1)
            .first()
            .forecast_units
        )

    assert run_forecast(old_units=10) == pytest.approx(10)
    assert run_forecast(old_units=5) > 10.5


@pytest.mark.parametrize(
    "model",
    [
        queries.conversion_propensity,
        queries.order_rejection_risk,
        queries.unsold_product_risk,
        queries.customer_segments,
        queries.win_back_recommendations,
        queries.category_demand_forecast,
    ],
)
def test_boundary_values_produce_no_nulls_or_infinities(spark, awkward_folder, model):
    values = np.array(
        collect_rows(model(spark, awkward_folder).drop("forecast_day")), dtype=float
    )
    assert values.size and np.isfinite(values).all()
