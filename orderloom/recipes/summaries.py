"""Recipes for aggregation, ranking and sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import day_of, epoch_micros
from orderloom.functions.money import discount_rate, gross_amount, mean_rate, total
from orderloom.functions.orders import channel
from orderloom.functions.promo import distinct_shipping_codes
from orderloom.operators.ordered import with_row_number
from orderloom.operators.ranking import top_per_group
from orderloom.sources.order_book import OrderBook


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Return the order count and total due per day and channel."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.groupBy(
        day_of("order_date").alias("order_day"), channel().alias("channel")
    ).agg(F.count("*").alias("orders"), F.sum("total_due").alias("total_due"))


def largest_order_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Return the maximum order total per customer."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.groupBy("customer_id").agg(
        F.max("total_due").alias("largest_total_due")
    )


def buyers_per_territory(spark: SparkSession, path: str) -> DataFrame:
    """Count the distinct customers with orders in each territory."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.groupBy("territory_id").agg(
        F.countDistinct("customer_id").alias("buyers")
    )


def order_book_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the overall order count and total due, or zeros if there are no orders."""
    orders = OrderBook.from_parquet(spark, path).orders
    return orders.agg(
        F.count("*").alias("orders"), total("total_due").alias("total_due")
    )


def mean_discount_per_product(spark: SparkSession, path: str) -> DataFrame:
    """Return each product's mean capped discount rate, weighted by gross amount."""
    weighted_rate = mean_rate(
        F.sum(gross_amount() * discount_rate()), F.sum(gross_amount())
    )
    return (
        OrderBook.from_parquet(spark, path)
        .lines.groupBy("product_id")
        .agg(weighted_rate.alias("mean_rate"))
    )


def promo_codes_per_product(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct short promo codes on each product's order lines as a comma-separated string."""
    book = OrderBook.from_parquet(spark, path)
    promo_codes = F.concat_ws(",", distinct_shipping_codes()).alias("promo_codes")
    return (
        book.lines.join(book.offers, "special_offer_id", "left")
        .groupBy("product_id")
        .agg(promo_codes)
    )


def repeat_customers(spark: SparkSession, path: str) -> DataFrame:
    """Return customers with more than one order."""
    orders = OrderBook.from_parquet(spark, path).orders
    return (
        orders.groupBy("customer_id")
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") > 1)
    )


def products_and_their_offers(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct product and offer pairs in the order lines."""
    return (
        OrderBook.from_parquet(spark, path)
        .lines.select("product_id", "special_offer_id")
        .distinct()
    )


def order_sequence_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Number each customer's orders chronologically, starting at 1."""
    orders = OrderBook.from_parquet(spark, path).orders.withColumn(
        "time", epoch_micros("order_date")
    )
    numbered_orders = with_row_number(
        orders, ["customer_id"], ["time", "order_id"], "order_number"
    )
    return numbered_orders.select("customer_id", "order_number", "order_id")


def best_products_per_offer(spark: SparkSession, path: str) -> DataFrame:
    """Return the top three products by gross amount for each offer."""
    lines = OrderBook.from_parquet(spark, path).lines
    sales = lines.groupBy("special_offer_id", "product_id").agg(
        F.sum(gross_amount()).alias("gross")
    )
    return top_per_group(
        sales, ["special_offer_id"], [F.desc("gross"), "product_id"], 3, "place"
    )


def orders_by_day_and_size(spark: SparkSession, path: str) -> DataFrame:
    """Return all orders sorted by day, then by absolute total due, both descending."""
    orders = OrderBook.from_parquet(spark, path).orders
    order_totals = orders.select(
        day_of("order_date").alias("order_day"), "order_id", "total_due"
    )
    return order_totals.orderBy(
        F.desc("order_day"), F.abs("total_due").desc(), "order_id"
    )


def largest_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the top 50 order lines by line total."""
    lines = OrderBook.from_parquet(spark, path).lines.select(
        "detail_id", "order_id", "line_total"
    )
    return lines.orderBy(F.desc("line_total"), "detail_id").limit(50)
