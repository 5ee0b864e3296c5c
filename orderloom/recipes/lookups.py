"""Recipes for joins, lookups and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import Period, day_of, timestamp
from orderloom.functions.money import DISCOUNT_CAP
from orderloom.operators.joins import salted_join, with_presence
from orderloom.operators.ranking import top_per_group
from orderloom.reports.customers import GAP_WINDOW
from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.order_book import OrderBook


def sales_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Return order lines with their order date and SKU, dropping lines without a matching order or product."""
    book = OrderBook.from_parquet(spark, path)
    sales = salted_join(
        book.lines.join(book.orders, "order_id"),
        book.products,
        "product_id",
        book.hot_products,
    )
    return sales.select(
        "detail_id", "order_date", F.col("product_number").alias("sku"), "line_total"
    )


def order_destinations(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's ship-to state and territory, with nulls for unmatched lookups."""
    book = OrderBook.from_parquet(spark, path)
    return (
        book.orders.join(
            book.addresses, F.col("ship_to_address_id") == F.col("address_id"), "left"
        )
        .join(book.states, "state_province_id", "left")
        .join(book.territories, "territory_id", "left")
        .select(
            "order_id",
            F.col("code").alias("state_code"),
            F.col("name").alias("territory"),
        )
    )


def orders_with_largest_line(spark: SparkSession, path: str) -> DataFrame:
    """Return each order with its largest line by line total, or nulls if it has no lines."""
    book = OrderBook.from_parquet(spark, path)
    largest_lines = top_per_group(
        book.lines, ["order_id"], [F.desc("line_total"), "detail_id"], 1, "place"
    )
    return book.orders.join(largest_lines, "order_id", "left").select(
        "order_id", "detail_id", "line_total"
    )


def orders_against_gap_window(spark: SparkSession, path: str) -> DataFrame:
    """Return each order with the conversion-gap window bounds, flagging online orders within the window."""
    period = Period.trailing(REPORT_TIME, GAP_WINDOW)
    return OrderBook.from_parquet(spark, path).orders.select(
        "order_id",
        timestamp(period.start).alias("window_start"),
        timestamp(period.end).alias("window_end"),
        (F.col("online_flag") & period.holds("order_date")).alias("converts"),
    )


def orders_with_a_capped_discount(spark: SparkSession, path: str) -> DataFrame:
    """Return orders with at least one line whose discount exceeds the cap."""
    book = OrderBook.from_parquet(spark, path)
    capped_order_ids = (
        book.lines.filter(F.col("unit_price_discount") > DISCOUNT_CAP)
        .select("order_id")
        .distinct()
    )
    return book.orders.join(capped_order_ids, "order_id", "left_semi").select(
        "order_id", "total_due"
    )


def accounts_that_never_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Return accounts with no orders."""
    book = OrderBook.from_parquet(spark, path)
    buyer_ids = book.orders.select("customer_id").distinct()
    return book.accounts.join(buyer_ids, "customer_id", "left_anti").select(
        "customer_id", "account_number"
    )


def products_flagged_as_sold(spark: SparkSession, path: str) -> DataFrame:
    """Return each product with a flag indicating whether it appears on any order line."""
    book = OrderBook.from_parquet(spark, path)
    return with_presence(
        book.products.select("product_id"),
        book.lines.select("product_id").distinct(),
        "sold",
    )


def accounts_with_first_order(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's first order timestamp, or null if it has no orders."""
    book = OrderBook.from_parquet(spark, path)
    first_orders = book.orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    return book.accounts.select("customer_id").join(first_orders, "customer_id", "left")


def orders_of_the_last_trading_day(spark: SparkSession, path: str) -> DataFrame:
    """Return all orders from the latest calendar day that has orders."""
    orders = OrderBook.from_parquet(spark, path).orders
    last_day = orders.agg(F.max(day_of("order_date"))).scalar()
    return orders.filter(day_of("order_date") == last_day).select(
        "order_id", "order_date"
    )


def recording_log(spark: SparkSession, path: str) -> DataFrame:
    """Return the union of order header and order line ingestion timestamps."""
    book = OrderBook.from_parquet(spark, path)
    headers = book.orders.select(
        "order_id", F.lit("header").alias("part"), "recorded_at"
    )
    return headers.unionByName(
        book.lines.select("order_id", F.lit("line").alias("part"), "recorded_at")
    )


def order_completion_times(spark: SparkSession, path: str) -> DataFrame:
    """Return each order's completion time: the latest of its order date and its header and line ingestion times."""
    book = OrderBook.from_parquet(spark, path)
    latest_line_times = book.lines.groupBy("order_id").agg(
        F.max("recorded_at").alias("last_line_at")
    )
    complete_at = F.greatest("order_date", "recorded_at", "last_line_at").alias(
        "complete_at"
    )
    return book.orders.join(latest_line_times, "order_id", "left").select(
        "order_id", complete_at
    )
