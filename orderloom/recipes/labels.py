"""Recipes that derive name, code and date/time columns for each row."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.curated.derive import with_tax_region
from orderloom.functions import customers, promo
from orderloom.functions.clock import (
    is_before,
    days_crossed,
    hours_crossed,
    resolve_report_time,
    timestamp,
    week_of,
)
from orderloom.functions.money import RATE
from orderloom.functions.orders import channel, status_description
from orderloom.functions.text import remove_spaces
from orderloom.reports.customers import with_names
from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.order_book import OrderBook


def report_names(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's name as used in the exception and conversion reports."""
    return _account_names(spark, path, customers.store_or_person_name())


def shipping_names(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's name as used in the ready-to-ship list."""
    return _account_names(spark, path, customers.shipping_name())


def billing_names(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's name as used in the top orders report and the exports."""
    return _account_names(spark, path, customers.person_or_store_name())


def curated_line_codes(spark: SparkSession, path: str) -> DataFrame:
    """Return each order line's promo code as stored in the curated tables."""
    return _line_codes(spark, path, promo.curated_code())


def shipping_line_codes(spark: SparkSession, path: str) -> DataFrame:
    """Return each order line's promo code as used in the ready-to-ship list."""
    return _line_codes(spark, path, promo.shipping_code())


def exception_line_codes(spark: SparkSession, path: str) -> DataFrame:
    """Return each order line's promo code as used in the exception report's filter."""
    return _line_codes(spark, path, promo.exception_code())


def order_channels(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's channel code."""
    return OrderBook.from_parquet(spark, path).orders.select(
        "order_id", channel().alias("channel")
    )


def order_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's status description."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.select("order_id", status_description().alias("status_desc"))


def order_tax_regions(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's tax region."""
    book = OrderBook.from_parquet(spark, path)
    return with_tax_region(book, book.orders).select("order_id", "tax_region")


def tidied_feed_codes(spark: SparkSession, path: str) -> DataFrame:
    """Return each feed promo code's right-trimmed length and its normalized form for the line table."""
    normalized_code = F.substring(
        F.upper(remove_spaces("promo_code")), 1, promo.CURATED_CODE_LENGTH
    )
    return OrderBook.from_parquet(spark, path).feed.select(
        "entry_id",
        F.length(F.rtrim("promo_code")).alias("code_length"),
        normalized_code.alias("tidied_code"),
    )


def product_fallbacks(spark: SparkSession, path: str) -> DataFrame:
    """Return each product's variant and asking price, with fallbacks for missing values.

    The variant falls back from size to color to "standard". A null or zero list price falls back to standard cost.
    """
    return OrderBook.from_parquet(spark, path).products.select(
        "product_id",
        F.coalesce("size", "color", F.lit("standard")).alias("variant"),
        F.coalesce(F.nullif("list_price", F.lit(0)), "standard_cost").alias(
            "asking_price"
        ),
    )


def feed_in_table_types(spark: SparkSession, path: str) -> DataFrame:
    """Cast the feed's loosely typed columns to the line table's types; values that do not fit become null."""
    return OrderBook.from_parquet(spark, path).feed.select(
        F.col("entry_id").cast("string"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("discount_rate").try_cast(RATE).alias("discount_rate"),
        F.col("discount_rate").cast("boolean").alias("discounted"),
        F.col("sent_at").cast("date").alias("sent_on"),
    )


def order_report_deadlines(spark: SparkSession, path: str) -> DataFrame:
    """Return the times at which each order ages out of the exception report and the conversion window."""
    return OrderBook.from_parquet(spark, path).orders.select(
        "order_id",
        (F.col("order_date") + timedelta(hours=48)).alias("reported_until"),
        (F.col("order_date") + timedelta(days=30)).alias("converts_until"),
    )


def order_ages(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's age at the report time, counted in hour and day boundaries crossed."""
    time_range = (F.col("order_date"), timestamp(REPORT_TIME))
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.select(
        "order_id",
        hours_crossed(*time_range).alias("age_hours"),
        days_crossed(*time_range).alias("age_days"),
    )


def order_weeks(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's week start date (Sunday)."""
    return OrderBook.from_parquet(spark, path).orders.select(
        "order_id", week_of("order_date").alias("week_start")
    )


def orders_placed_so_far(spark: SparkSession, path: str) -> DataFrame:
    """Return orders dated before the current time."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.filter(
        is_before("order_date", resolve_report_time(spark, None))
    ).select("order_id", "order_date")


def _account_names(spark: SparkSession, path: str, name_expr: Column) -> DataFrame:
    book = OrderBook.from_parquet(spark, path)
    return with_names(book, book.accounts).select(
        "customer_id", name_expr.alias("customer_name")
    )


def _line_codes(spark: SparkSession, path: str, code_expr: Column) -> DataFrame:
    book = OrderBook.from_parquet(spark, path)
    return book.lines.join(book.offers, "special_offer_id", "left").select(
        "detail_id", code_expr.alias("promo_code")
    )
