"""Recipes for filtering rows and selecting columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.curated.staging import LoadWindow
from orderloom.functions.clock import Period, timestamp
from orderloom.functions.money import DISCOUNT_CAP, amounts_within_tolerance
from orderloom.functions.orders import OPEN_STATUSES, is_unpriced
from orderloom.functions.products import is_on_sale
from orderloom.functions.text import contains_pattern
from orderloom.reports.catalog import sellable_products
from orderloom.reports.exceptions import EXCEPTION_WINDOW
from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.order_book import OrderBook

_ORDER_SUMMARY_COLUMNS = ["order_id", "customer_id", "order_date", "total_due"]


def price_list(spark: SparkSession, path: str) -> DataFrame:
    """Return each product's SKU, list price and margin."""
    margin = F.col("list_price") - F.col("standard_cost")
    products = OrderBook.from_parquet(spark, path).products
    return products.select(
        F.col("product_number").alias("sku"), "list_price", margin.alias("margin")
    )


def unusual_orders(spark: SparkSession, path: str) -> DataFrame:
    """Return online orders totaling 10,000 or more, and any order with a negative subtotal."""
    is_unusual = (F.col("online_flag") & (F.col("total_due") >= 10_000)) | (
        F.col("sub_total") < 0
    )
    return (
        OrderBook.from_parquet(spark, path)
        .orders.filter(is_unusual)
        .select(_ORDER_SUMMARY_COLUMNS)
    )


def orders_taxed_by_territory(spark: SparkSession, path: str) -> DataFrame:
    """Return orders whose tax region falls back to their territory because they have no ship-to address."""
    has_territory_only = (
        F.col("ship_to_address_id").isNull() & F.col("territory_id").isNotNull()
    )
    return (
        OrderBook.from_parquet(spark, path)
        .orders.filter(has_territory_only)
        .select(_ORDER_SUMMARY_COLUMNS)
    )


def orders_in_load_window(spark: SparkSession, path: str) -> DataFrame:
    """Return orders from both channels in the 2014-02-11 to 2014-02-28 load window."""
    load_window = LoadWindow(date(2014, 2, 11), date(2014, 2, 28), online=None)
    return (
        OrderBook.from_parquet(spark, path)
        .orders.filter(load_window.holds_order())
        .select(_ORDER_SUMMARY_COLUMNS)
    )


def open_orders(spark: SparkSession, path: str) -> DataFrame:
    """Return orders that are in process, approved or backordered."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.filter(F.col("status").isin(*OPEN_STATUSES)).select(
        _ORDER_SUMMARY_COLUMNS
    )


def seasonal_feed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return feed rows whose promo code has no spaces and matches ``%sea_on%event%``, ignoring case."""
    promo_code = F.col("promo_code")
    is_seasonal = contains_pattern(promo_code, "sea_on%event") & ~promo_code.like("% %")
    return (
        OrderBook.from_parquet(spark, path)
        .feed.filter(is_seasonal)
        .select("entry_id", "promo_code")
    )


def bikes_on_sale(spark: SparkSession, path: str) -> DataFrame:
    """Return sellable products in the Bikes category, across all subcategories."""
    book = OrderBook.from_parquet(spark, path)
    return sellable_products(book, REPORT_TIME, category="Bikes").select(
        "product_id", "category", "subcategory"
    )


def orders_of_last_48_hours(spark: SparkSession, path: str) -> DataFrame:
    """Return orders in the exception report's lookback window."""
    return _orders_in_period(
        spark, path, Period.trailing(REPORT_TIME, EXCEPTION_WINDOW)
    )


def orders_of_the_day(spark: SparkSession, path: str) -> DataFrame:
    """Return all orders placed on the report's calendar day."""
    return _orders_in_period(spark, path, Period.calendar_day(REPORT_TIME))


def orders_of_the_week(spark: SparkSession, path: str) -> DataFrame:
    """Return week-to-date orders, from Sunday up to the report time."""
    return _orders_in_period(spark, path, Period.week_to_date(REPORT_TIME))


def products_on_sale(spark: SparkSession, path: str) -> DataFrame:
    """Return products whose selling period contains the report time."""
    products = OrderBook.from_parquet(spark, path).products.filter(
        is_on_sale(timestamp(REPORT_TIME))
    )
    return products.select("product_id", "sell_start_date", "sell_end_date")


def orders_that_do_not_add_up(spark: SparkSession, path: str) -> DataFrame:
    """Return orders whose total differs from the sum of subtotal, tax and freight by more than one cent."""
    is_reconciled = amounts_within_tolerance(
        F.col("total_due"), F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    )
    return (
        OrderBook.from_parquet(spark, path)
        .orders.filter(~is_reconciled)
        .select(_ORDER_SUMMARY_COLUMNS)
    )


def line_remarks(spark: SparkSession, path: str) -> DataFrame:
    """Return the first data quality issue found on each order line, or null if there is none."""
    remark = (
        F.when(F.col("order_qty") <= 0, "no quantity")
        .when(is_unpriced(), "no price")
        .when(F.col("unit_price_discount") > DISCOUNT_CAP, "discount capped")
    )
    return OrderBook.from_parquet(spark, path).lines.select(
        "detail_id", remark.alias("remark")
    )


def _orders_in_period(spark: SparkSession, path: str, period: Period) -> DataFrame:
    return (
        OrderBook.from_parquet(spark, path)
        .orders.filter(period.holds("order_date"))
        .select(_ORDER_SUMMARY_COLUMNS)
    )
