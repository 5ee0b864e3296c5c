"""Recipes for reading, copying, appending to and overwriting tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse


def all_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the order headers with their declared schema."""
    return OrderBook.from_parquet(spark, path).orders


def copy_of_products(spark: SparkSession, path: str) -> DataFrame:
    """Copy the product table's schema and data to a scratch warehouse."""
    return Warehouse.scratch(spark).store(
        "product", OrderBook.from_parquet(spark, path).products
    )


def orders_loaded_by_channel(spark: SparkSession, path: str) -> DataFrame:
    """Write the online orders, then append the B2B orders using a different column order."""
    orders = OrderBook.from_parquet(spark, path).orders
    table = Warehouse.scratch(spark).table("order_value")
    table.replace(
        orders.filter("online_flag").select("order_id", "customer_id", "total_due")
    )
    table.append(
        orders.filter("NOT online_flag").select("total_due", "customer_id", "order_id")
    )
    return table.read()


def feed_rebuilt_without_redeliveries(spark: SparkSession, path: str) -> DataFrame:
    """Write the raw feed to a table, then overwrite that table with its deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    raw_feed = warehouse.store("line_feed", OrderBook.from_parquet(spark, path).feed)
    return warehouse.store("line_feed", raw_feed.distinct())
