"""Test analyses with no exact SQL equivalent: estimates against error bounds, itemsets against brute force."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from orderloom.insights import products, queries, sales
from tests.brute_force import sets_by_intersection
from tests.compare import collect_rows, collect_sorted_rows, fetch_duckdb_rows


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = fetch_duckdb_rows(
        folder,
        """SELECT date_trunc('month', order_date)::DATE, if(online_flag, 'AWD', 'B2B'), list_sort(list(total_due))
           FROM order_header GROUP BY ALL ORDER BY 1, 2""",
    )
    approx_rows = collect_sorted_rows(queries.order_value_quantiles(spark, folder))
    for (month, channel, amounts), row in zip(groups, approx_rows, strict=True):
        order_count = len(amounts)
        assert row[:3] == (month, channel, order_count)
        for probability, estimate in zip(
            sales.QUANTILES.values(), row[3:], strict=True
        ):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * order_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * order_count
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "amount", [Decimal("99999999999.9997"), Decimal("-999999999999999.9997")]
)
def test_quantiles_preserve_precision_of_large_amounts(make_book, amount):
    quantiles_df = sales.order_value_quantiles(
        make_book(order_header=[{"total_due": amount}])
    )
    assert collect_rows(quantiles_df, "p50", "p99") == [(amount, amount)]


def test_active_customers_are_estimated_within_three_percent(spark, folder):
    exact_rows = fetch_duckdb_rows(
        folder,
        """WITH online AS (SELECT order_date::DATE AS day, customer_id FROM order_header WHERE online_flag)
           SELECT r.day, count(*), count(DISTINCT customer_id)
           FROM (SELECT DISTINCT day FROM online) r JOIN online o ON o.day BETWEEN r.day - 29 AND r.day
           GROUP BY 1 ORDER BY 1""",
    )
    approx_rows = collect_sorted_rows(queries.active_online_customers(spark, folder))
    for (*expected_fields, exact_count), (*actual_fields, approx_count) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert actual_fields == expected_fields
        assert abs(approx_count - exact_count) <= max(0.03 * exact_count, 1)


def test_frequent_product_sets_match_brute_force(spark, folder):
    order_items = fetch_duckdb_rows(
        folder,
        """SELECT order_id, product_id FROM order_detail
           SEMI JOIN order_header USING (order_id) SEMI JOIN product USING (product_id)""",
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), order_count)
        for itemset, order_count in sets_by_intersection(order_items, 20).items()
    ]
    assert expected and collect_sorted_rows(
        queries.frequent_product_sets(spark, folder)
    ) == sorted(expected)


def test_best_seller_at_threshold_is_found_among_many_rare_products(spark, shop):
    lines_df = spark.range(100_000).selectExpr(
        "if(id % 500 = 0, -1, if(id % 501 = 0, -2, id)) AS product_id"
    )
    assert collect_rows(
        products.best_sellers(shop.replacing(order_detail=lines_df))
    ) == [(-1, 200, 100_000)]
