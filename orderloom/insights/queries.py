"""Predefined analyses over a directory of source tables, covering the year to mid-2014."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.insights import products, retention, sales
from orderloom.reports.queries import REPORT_TIME, SHIPPING_TIME
from orderloom.sources.order_book import OrderBook


def revenue_at_risk_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Return revenue and revenue at risk by region and month, with subtotals."""
    return sales.revenue_at_risk_rollup(OrderBook.from_parquet(spark, path))


def promo_performance(spark: SparkSession, path: str) -> DataFrame:
    """Return order count, revenue and discount by promo code and channel."""
    return sales.promo_performance(OrderBook.from_parquet(spark, path))


def tax_region_monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return billed amounts by tax region, month and channel."""
    return sales.tax_region_monthly_totals(OrderBook.from_parquet(spark, path))


def top_products_by_territory(spark: SparkSession, path: str) -> DataFrame:
    """Return the top ten products by revenue in each territory and channel."""
    return sales.top_products_by_territory(OrderBook.from_parquet(spark, path))


def open_order_aging(spark: SparkSession, path: str) -> DataFrame:
    """Return the backlog of unshipped orders by territory, status and age."""
    return sales.open_order_aging(OrderBook.from_parquet(spark, path), SHIPPING_TIME)


def order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value by month and channel."""
    return sales.order_value_quantiles(OrderBook.from_parquet(spark, path))


def conversion_gap_history(spark: SparkSession, path: str) -> DataFrame:
    """Return each segment's daily conversion gap, measured at noon, over eleven months."""
    book = OrderBook.from_parquet(spark, path)
    return retention.conversion_gap_history(book, date(2013, 8, 1), REPORT_TIME.date())


def customer_lapses(spark: SparkSession, path: str) -> DataFrame:
    """Return each period of inactivity that put an online customer in the conversion gap."""
    return retention.customer_lapses(OrderBook.from_parquet(spark, path), REPORT_TIME)


def active_online_customers(spark: SparkSession, path: str) -> DataFrame:
    """Return the approximate number of online customers in each day's trailing 30-day window."""
    return retention.active_online_customers(OrderBook.from_parquet(spark, path))


def linked_account_groups(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's linked-account group and whether the whole group is in the conversion gap."""
    return retention.linked_account_groups(
        OrderBook.from_parquet(spark, path), REPORT_TIME
    )


def unsold_week_streaks(spark: SparkSession, path: str) -> DataFrame:
    """Return each product's unsold week count and longest unsold streak over 52 weeks."""
    return products.unsold_week_streaks(
        OrderBook.from_parquet(spark, path), date(2013, 7, 7)
    )


def frequent_product_sets(spark: SparkSession, path: str) -> DataFrame:
    """Return product sets that appear in at least 20 orders."""
    return products.frequent_product_sets(OrderBook.from_parquet(spark, path))


def best_sellers(spark: SparkSession, path: str) -> DataFrame:
    """Return products that account for at least 0.2% of all order lines."""
    return products.best_sellers(OrderBook.from_parquet(spark, path))
