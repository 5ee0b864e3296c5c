"""Standalone queries for the amounts and rates used in the curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.curated import derive, staging
from orderloom.functions.money import RATE, gross_amount, net_amount
from orderloom.sources.order_book import OrderBook


def line_facts(spark: SparkSession, path: str) -> DataFrame:
    """Return every line with its gross amount, capped discount rate and net amount."""
    return staging.build_line_facts(OrderBook.from_parquet(spark, path).lines)


def line_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Compute the amount that the curated table stores for each line."""
    return derive.with_line_amount(OrderBook.from_parquet(spark, path).lines).select(
        "detail_id", "line_amount"
    )


def discount_effects(spark: SparkSession, path: str) -> DataFrame:
    """Compute each line's capped discount amount, absolute billed-to-net difference and net unit price."""
    return OrderBook.from_parquet(spark, path).lines.select(
        "detail_id",
        (gross_amount() - net_amount()).alias("discount_given"),
        F.abs(net_amount() - F.col("line_total")).alias("billing_gap"),
        F.try_divide(net_amount().cast("double"), "order_qty").alias("net_unit_price"),
    )


def order_promo_rates(spark: SparkSession, path: str) -> DataFrame:
    """Compute the gross-weighted discount rate of every order with lines, or null if it overflows ``RATE``."""
    return _summaries_by_promo(spark, path).select(
        "order_id", F.col("promo_rate").try_cast(RATE).alias("promo_rate")
    )


def order_net_totals(spark: SparkSession, path: str) -> DataFrame:
    """Compute the curated total of every order with lines: the sum of net amounts, excluding tax and freight."""
    lines = OrderBook.from_parquet(spark, path).lines
    return lines.groupBy("order_id").agg(F.sum(net_amount()).alias("total_due"))


def dominant_promos(spark: SparkSession, path: str) -> DataFrame:
    """Return the promo code with the largest share of each order's gross amount."""
    return _summaries_by_promo(spark, path).select(
        "order_id", F.col("dominant").alias("promo_code")
    )


def dominant_products(spark: SparkSession, path: str) -> DataFrame:
    """Return the product with the largest share of each order's gross amount."""
    summaries = derive.summarize_orders(
        OrderBook.from_parquet(spark, path).lines, "product_id"
    )
    return summaries.select("order_id", F.col("dominant").alias("product_id"))


def _summaries_by_promo(spark: SparkSession, path: str) -> DataFrame:
    book = OrderBook.from_parquet(spark, path)
    return derive.summarize_orders(
        derive.with_promo_code(book, book.lines), "promo_code"
    )
