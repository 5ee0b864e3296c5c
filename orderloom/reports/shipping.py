"""Ready-to-ship and hold reason reports.

An order is ready when its account exists, it has at least one valid line, and its valid lines sum to the header
subtotal. A line is valid when its quantity and price are positive and its product exists and is not discontinued.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    Period,
    is_before,
    hours_crossed,
    resolve_report_time,
    timestamp,
)
from orderloom.functions.customers import shipping_name
from orderloom.functions.money import amounts_within_tolerance, total
from orderloom.functions.orders import is_billable
from orderloom.functions.products import is_retired
from orderloom.functions.promo import distinct_shipping_codes
from orderloom.functions.text import contains_pattern, matches_name
from orderloom.operators.joins import salted_join, with_presence
from orderloom.reports.customers import with_names, with_region
from orderloom.sources.order_book import OrderBook

SHIPPING_WINDOW = timedelta(hours=24)


def ready_to_ship(
    book: OrderBook,
    last_24h: bool = True,
    region: str | None = None,
    promo: str | None = None,
    priority_threshold: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return ready-to-ship orders from the 24 hours before ``as_of``, or its calendar day if ``last_24h`` is False.

    ``region`` filters on the account's territory. ``promo`` is matched against the codes of all lines,
    including invalid ones. ``priority_threshold`` is the minimum order age, in hour boundaries crossed.
    Filters set to None are ignored, and ``as_of`` defaults to the current time.
    """
    as_of = resolve_report_time(book.spark, as_of)
    period = (
        Period.trailing(as_of, SHIPPING_WINDOW)
        if last_24h
        else Period.calendar_day(as_of)
    )
    age_hours = hours_crossed(F.col("order_date"), timestamp(as_of))
    meets_threshold = (
        F.lit(True) if priority_threshold is None else age_hours >= priority_threshold
    )
    recent_book = book.narrowed(period.holds("order_date") & meets_threshold)

    lines = recent_book.lines.join(book.offers, "special_offer_id", "left")
    totals = valid_line_totals(
        book, lines, as_of, distinct_shipping_codes().alias("codes")
    )
    if promo is not None:
        totals = totals.filter(
            F.exists("codes", lambda code: contains_pattern(code, promo))
        )
    shippable_orders = with_region(book, ready_orders(recent_book, totals)).filter(
        matches_name("region", region)
    )
    return with_names(book, shippable_orders).select(
        "order_id",
        F.col("order_date").alias("order_date_time"),
        "customer_id",
        shipping_name().alias("customer_name"),
        "region",
        F.col("valid_lines").alias("lines_count"),
        "total_due",
        F.lit("No").alias("exceptions_flag"),
        age_hours.alias("priority_score"),
        F.concat_ws(",", "codes").alias("promo_codes"),
    )


def hold_reasons(book: OrderBook, as_of: datetime | None = None) -> DataFrame:
    """Label each order placed before ``as_of`` with its first failed check, or ``Ready`` if all checks pass."""
    as_of = resolve_report_time(book.spark, as_of)
    orders = (
        book.orders.filter(is_before("order_date", as_of))
        .transform(
            with_presence,
            book.accounts.select("customer_id"),
            "has_account",
            book.hot_customers,
        )
        .join(valid_line_totals(book, book.lines, as_of), "order_id", "left")
        .fillna(0, ["line_count", "valid_lines", "valid_total"])
    )
    hold_reason = (
        F.when(~F.col("has_account"), "NoCustomer")
        .when(F.col("line_count") == 0, "NoLines")
        .when(F.col("valid_lines") == 0, "NoValidLines")
        .when(~lines_match_subtotal(), "SubtotalMismatch")
        .otherwise("Ready")
    )
    return orders.select(
        "order_id",
        "line_count",
        "valid_lines",
        "valid_total",
        hold_reason.alias("verdict"),
    )


def order_promo_codes(book: OrderBook) -> DataFrame:
    """Return each order's distinct short promo codes as a sorted, comma-separated string."""
    return (
        book.lines.join(book.offers, "special_offer_id", "left")
        .groupBy("order_id")
        .agg(distinct_shipping_codes().alias("codes"))
        .select(
            "order_id",
            F.size("codes").alias("code_count"),
            F.concat_ws(",", "codes").alias("promo_codes"),
        )
    )


def valid_line_totals(
    book: OrderBook, lines: DataFrame, as_of: datetime, *extra_aggs: Column
) -> DataFrame:
    """Compute ``line_count``, ``valid_lines``, ``valid_total`` and any ``extra_aggs`` per order."""
    active_products = book.products.filter(~is_retired(timestamp(as_of))).select(
        "product_id"
    )
    is_valid = F.col("still_sold") & is_billable()
    return (
        with_presence(lines, active_products, "still_sold", book.hot_products)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_valid).alias("valid_lines"),
            total("line_total", is_valid).alias("valid_total"),
            *extra_aggs,
        )
    )


def ready_orders(book: OrderBook, totals: DataFrame) -> DataFrame:
    """Return ready-to-ship orders joined to their valid line ``totals`` and their accounts."""
    reconciled_orders = (
        book.orders.drop("territory_id")
        .join(totals, "order_id")
        .filter(lines_match_subtotal())
    )
    return salted_join(
        reconciled_orders, book.accounts, "customer_id", book.hot_customers
    )


def lines_match_subtotal() -> Column:
    """Check that an order has valid lines that sum to its subtotal. Requires a prior join to the valid line totals."""
    return (F.col("valid_lines") > 0) & amounts_within_tolerance(
        F.col("sub_total"), F.col("valid_total")
    )
