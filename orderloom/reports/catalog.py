"""Catalog reports on sellable products and those with no recent online sales."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    Period,
    is_before,
    days_crossed,
    resolve_report_time,
    timestamp,
)
from orderloom.functions.products import is_on_sale
from orderloom.functions.text import matches_name
from orderloom.sources.order_book import OrderBook

ROLLING_WEEK = timedelta(days=7)


def with_category(book: OrderBook, products: DataFrame) -> DataFrame:
    """Add each product's ``category`` and ``subcategory`` names, with nulls for unmatched lookups."""
    category_lookup = book.subcategories.select(
        "subcategory_id",
        F.col("category_name").alias("category"),
        F.col("name").alias("subcategory"),
    )
    return products.join(category_lookup, "subcategory_id", "left")


def sellable_products(
    book: OrderBook,
    as_of: datetime,
    category: str | None = None,
    subcategory: str | None = None,
) -> DataFrame:
    """Return products whose selling period contains ``as_of``, ignoring the discontinued flag."""
    return (
        with_category(book, book.products.filter(is_on_sale(timestamp(as_of))))
        .filter(
            matches_name("category", category)
            & matches_name("subcategory", subcategory)
        )
        .select(
            "product_id",
            F.col("product_number").alias("sku"),
            "name",
            F.col("list_price").alias("unit_price"),
            "category",
            "subcategory",
            days_crossed(F.col("sell_start_date"), timestamp(as_of)).alias(
                "days_listed"
            ),
        )
    )


def never_sold(
    book: OrderBook,
    rolling_7: bool = False,
    category: str | None = None,
    subcategory: str | None = None,
    as_of: datetime | None = None,
    first_weekday: int = calendar.SUNDAY,
) -> DataFrame:
    """Return sellable products with no online sales in the week to date, or the last seven days if ``rolling_7``.

    Any order line counts as a sale, regardless of quantity, price or order status. Passing None for
    ``category`` or ``subcategory`` disables that filter. ``as_of`` defaults to the current time.
    """
    as_of = resolve_report_time(book.spark, as_of)
    period = (
        Period.trailing(as_of, ROLLING_WEEK)
        if rolling_7
        else Period.week_to_date(as_of, first_weekday)
    )
    sold_product_ids = book.narrowed(
        F.col("online_flag") & period.holds("order_date")
    ).lines.select("product_id")
    return (
        sellable_products(book, as_of, category, subcategory)
        .join(sold_product_ids.distinct(), "product_id", "left_anti")
        .select(
            "product_id",
            "sku",
            "name",
            "unit_price",
            F.lit(0).alias("discontinued_flag"),
            "days_listed",
            F.lit(True).alias("zero_sales_flag"),
        )
    )


def sellable_catalog(book: OrderBook, as_of: datetime | None = None) -> DataFrame:
    """Return all sellable products with the timestamp of their latest online sale before ``as_of``."""
    as_of = resolve_report_time(book.spark, as_of)
    online_orders = book.orders.filter(
        F.col("online_flag") & is_before("order_date", as_of)
    )
    last_sales = (
        book.lines.join(online_orders, "order_id")
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_online_sale"))
    )
    return (
        sellable_products(book, as_of)
        .drop("name")
        .join(last_sales, "product_id", "left")
    )
