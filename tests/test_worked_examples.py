"""Test audit and historical queries against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from orderloom.insights import queries as insights
from orderloom.quality import queries as quality
from tests.books import NOON, rows, write_order_book
from tests.compare import collect_sorted_rows

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_order_book(tmp_path, **tables))
    )


def test_lapse_requires_more_than_thirty_days_between_online_orders(run):
    first = datetime(2014, 1, 1, 9)
    second = first + 30 * DAY
    third = first + 60 * DAY + SECOND
    orders = rows(
        "order_date online_flag",
        (first, True),
        (second, True),
        (second + DAY, False),
        (third, True),
    )
    assert run(
        insights.customer_lapses, order_header=orders, customer_account=[{}]
    ) == [
        (1, second, third, 30),
        (1, third, None, 121),
    ]


def test_order_excludes_customer_from_conversion_gap_for_thirty_daily_snapshots(run):
    history = run(
        insights.conversion_gap_history,
        order_header=rows(
            "customer_id order_date",
            (1, datetime(2014, 3, 1, 12)),
            (3, datetime(2014, 5, 1)),
        ),
        customer_account=[{"store_id": 1}, {"store_id": 1}, {}],
        retail_store=[{"name": ""}],
    )
    assert len(history) == 335 and {row[1:3] for row in history} == {("Store", 2)}
    assert [day for day, *_, gap_count in history if gap_count == 1] == [
        date(2014, 3, day) for day in range(2, 32)
    ]


def test_reports_earliest_of_longest_unsold_streaks(run):
    def week_start(week_index):
        return datetime(2013, 7, 7) + 7 * week_index * DAY

    streaks = run(
        insights.unsold_week_streaks,
        product=rows(
            "sell_start_date sell_end_date",
            (week_start(10), week_start(18)),
            (week_start(60), None),
        ),
        order_header=rows(
            "order_date online_flag",
            (week_start(11), True),
            (week_start(15) - SECOND, True),
            (week_start(9), False),
        ),
        order_detail=rows("order_id", (1,), (2,), (3,)),
    )
    # Listed in weeks 9 to 16 and sold online in weeks 11 and 14, which leaves three two-week unsold streaks.
    assert streaks == [(1, 8, 6, 2, week_start(9).date())]


def test_duplicate_submission_requires_identical_lines_within_ten_minutes(run):
    ten_minutes = timedelta(minutes=10)
    order_values = [
        (1, NOON),
        (1, NOON + ten_minutes),
        (1, NOON + 2 * ten_minutes + SECOND),
        (2, NOON),
        (1, NOON),
    ]
    products_by_order = {1: [1, 2], 2: [2, 1], 3: [1, 2], 4: [1, 2], 5: [1, 2, 2]}
    lines = [
        {"order_id": order, "product_id": product}
        for order, products in products_by_order.items()
        for product in products
    ]
    orders = rows("customer_id order_date", *order_values)
    assert run(
        quality.double_submitted_orders, order_header=orders, order_detail=lines
    ) == [(2, 1, 1, 10)]


def test_price_outliers_differ_at_least_tenfold_from_lower_median(run):
    lines = rows("unit_price", *zip([2, "2.0001", 20, 30, "199.9999", 200, 0, -900]))
    assert run(quality.price_outlier_lines, order_detail=lines) == [
        (1, 1, 1, 2, 20),
        (6, 1, 1, 200, 20),
    ]


def test_late_arrival_thresholds_are_exclusive(run):
    lags = [24 * HOUR, 24 * HOUR + SECOND, 48 * HOUR, 48 * HOUR + SECOND, -99 * HOUR]
    audit = run(
        quality.late_arrival_audit,
        order_header=[{"order_date": NOON, "recorded_at": NOON + lag} for lag in lags],
        order_detail=rows(
            "order_id recorded_at",
            (1, NOON + DAY),
            (1, NOON + 2 * DAY),
            (2, NOON + 2 * DAY),
        ),
    )
    assert audit == [(NOON.date(), "AWD", 5, 3, 1, 30, 1)]
