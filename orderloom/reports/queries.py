"""Predefined report queries over a directory of source tables, with report times in mid-2014."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import (
    catalog,
    customers,
    exceptions,
    exports,
    shipping,
    sql_access,
)
from orderloom.reports import top_orders as largest
from orderloom.session import new_temp_path
from orderloom.sources.order_book import OrderBook

SHIPPING_TIME = datetime(2014, 6, 30, 12)
EXCEPTION_TIME = datetime(2014, 5, 1, 12)
REPORT_TIME = datetime(2014, 7, 1, 12)


def ready_to_ship_last_24h(spark: SparkSession, path: str) -> DataFrame:
    """Return ready-to-ship orders from the last 24 hours, with their age and promo codes."""
    return shipping.ready_to_ship(
        OrderBook.from_parquet(spark, path), last_24h=True, as_of=SHIPPING_TIME
    )


def ready_to_ship_today(spark: SparkSession, path: str) -> DataFrame:
    """Return ready-to-ship orders for the calendar day, including those placed after the report time."""
    return shipping.ready_to_ship(
        OrderBook.from_parquet(spark, path), last_24h=False, as_of=SHIPPING_TIME
    )


def ready_to_ship_in_region(spark: SparkSession, path: str) -> DataFrame:
    """Return ready-to-ship orders from the last 24 hours, filtered by region."""
    return shipping.ready_to_ship(
        OrderBook.from_parquet(spark, path), region="Northwest", as_of=SHIPPING_TIME
    )


def ready_to_ship_filtered(spark: SparkSession, path: str) -> DataFrame:
    """Query the SQL table function for ready-to-ship orders at least 12 hours old, filtered by region and promotion."""
    sql_access.register_ready_to_ship(OrderBook.from_parquet(spark, path))
    return spark.sql(
        """
        SELECT order_id, order_date_time, customer_id, region, lines_count, total_due, priority_score
        FROM ready_to_ship(true, 'Northwest', 'BLACK', 12, CAST(:as_of AS TIMESTAMP_NTZ))
        """,
        args={"as_of": SHIPPING_TIME.isoformat()},
    )


def order_hold_reasons(spark: SparkSession, path: str) -> DataFrame:
    """Return the hold reason, or ``Ready``, for every order placed before the report time."""
    return shipping.hold_reasons(OrderBook.from_parquet(spark, path), SHIPPING_TIME)


def order_promo_codes(spark: SparkSession, path: str) -> DataFrame:
    """Return the short promo codes used on each order."""
    return shipping.order_promo_codes(OrderBook.from_parquet(spark, path))


def valid_line_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the count and total value of valid lines for each order that has at least one."""
    book = OrderBook.from_parquet(spark, path)
    return shipping.valid_line_totals(book, book.lines, SHIPPING_TIME).filter(
        "valid_lines > 0"
    )


def order_exceptions_48h(spark: SparkSession, path: str) -> DataFrame:
    """Return all exceptions for orders from the last 48 hours."""
    return _exception_report(spark, path).rows()


def order_exceptions_filtered(spark: SparkSession, path: str) -> DataFrame:
    """Return exceptions for orders from the last 48 hours, filtered by region and promotion."""
    return _exception_report(spark, path, region="Northwest", promo="DISC").rows()


def orders_missing_a_customer(spark: SparkSession, path: str) -> DataFrame:
    """Return orders from the last 48 hours with a missing account or customer name."""
    return _exception_report(
        spark, path, exception_type=exceptions.MISSING_CUSTOMER
    ).rows()


def orders_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return orders from the last 48 hours that have no lines."""
    return _exception_report(spark, path, exception_type=exceptions.NO_LINES).rows()


def orders_with_unpriced_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return orders from the last 48 hours with lines priced at or below zero."""
    return _exception_report(
        spark, path, exception_type=exceptions.NEGATIVE_PRICE
    ).rows()


def orders_with_discontinued_products(spark: SparkSession, path: str) -> DataFrame:
    """Return orders from the last 48 hours that contain discontinued products."""
    return _exception_report(
        spark, path, exception_type=exceptions.DISCONTINUED_SKU
    ).rows()


def exception_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the exception report's row count and total revenue at risk."""
    return _exception_report(spark, path).totals()


def exception_json_document(spark: SparkSession, path: str) -> DataFrame:
    """Return the price exceptions as a single sorted JSON array."""
    return _exception_report(
        spark, path, exception_type=exceptions.NEGATIVE_PRICE
    ).json_document()


def exception_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Run the unfiltered exception report once and return one row per JSON fragment plus a grand total row."""
    report = _exception_report(spark, path).computed()
    return report.json_fragments().unionByName(
        report.totals(), allowMissingColumns=True
    )


def order_exceptions_sql(spark: SparkSession, path: str) -> DataFrame:
    """Query the SQL table function for 48-hour exceptions: unfiltered, by type, by region and by promotion."""
    sql_access.register_order_exceptions(OrderBook.from_parquet(spark, path))
    return spark.sql(
        """
        SELECT 'all' AS call_name, * FROM order_exceptions(as_of => CAST(:as_of AS TIMESTAMP_NTZ))
        UNION ALL SELECT 'type', * FROM order_exceptions('NegativePrice', NULL, NULL, CAST(:as_of AS TIMESTAMP_NTZ))
        UNION ALL SELECT 'region', * FROM order_exceptions(NULL, 'Northwest', NULL, CAST(:as_of AS TIMESTAMP_NTZ))
        UNION ALL SELECT 'promo', * FROM order_exceptions(NULL, NULL, 'DISC', CAST(:as_of AS TIMESTAMP_NTZ))
        """,
        args={"as_of": EXCEPTION_TIME.isoformat()},
    )


def daily_exception_trend(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest daily counts of orders with price or discontinued-product exceptions."""
    return exceptions.daily_exception_trend(OrderBook.from_parquet(spark, path))


def ready_orders_with_exceptions(spark: SparkSession, path: str) -> DataFrame:
    """Return the exceptions for orders that also appear in the ready-to-ship report."""
    return exceptions.ready_orders_with_exceptions(
        OrderBook.from_parquet(spark, path), SHIPPING_TIME
    )


def customer_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's name, region, segment and last-modified time."""
    return customers.customer_profiles(OrderBook.from_parquet(spark, path))


def customer_directory(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's name, region, segment and last-seen time."""
    return customers.customer_directory(OrderBook.from_parquet(spark, path))


def conversion_gap(spark: SparkSession, path: str) -> DataFrame:
    """Create and read the view of named customers with no online order in the 30 days before the report time."""
    sql_access.create_conversion_gap_view(
        OrderBook.from_parquet(spark, path), "conversion_gap", REPORT_TIME
    )
    return spark.table("conversion_gap")


def conversion_gap_preview(spark: SparkSession, path: str) -> DataFrame:
    """Return the first 50 rows of the conversion gap view as of the report time."""
    return customers.preview(conversion_gap(spark, path))


def conversion_gap_live_preview(spark: SparkSession, path: str) -> DataFrame:
    """Create a conversion gap view evaluated as of query time and return its first 50 rows."""
    sql_access.create_conversion_gap_view(
        OrderBook.from_parquet(spark, path), "conversion_gap_live"
    )
    return customers.preview(spark.table("conversion_gap_live"))


def never_sold_this_week(spark: SparkSession, path: str) -> DataFrame:
    """Return sellable products with no online sales since Sunday."""
    return catalog.never_sold(
        OrderBook.from_parquet(spark, path), rolling_7=False, as_of=REPORT_TIME
    )


def never_sold_last_7_days(spark: SparkSession, path: str) -> DataFrame:
    """Return sellable products with no online sales in the last seven days."""
    return catalog.never_sold(
        OrderBook.from_parquet(spark, path), rolling_7=True, as_of=REPORT_TIME
    )


def never_sold_rolling_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Query the SQL table function for sellable bikes with no online sales in the last seven days."""
    sql_access.register_never_sold(OrderBook.from_parquet(spark, path))
    return spark.sql(
        "SELECT * FROM never_sold(true, 'Bikes', NULL, CAST(:as_of AS TIMESTAMP_NTZ))",
        args={"as_of": REPORT_TIME.isoformat()},
    )


def sellable_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Return all sellable products, with category, days listed and last online sale."""
    return catalog.sellable_catalog(OrderBook.from_parquet(spark, path), REPORT_TIME)


def top_orders(spark: SparkSession, path: str) -> DataFrame:
    """Return the top ten orders by total due, with the customer name and amount breakdown."""
    return largest.top_orders(OrderBook.from_parquet(spark, path))


def top_orders_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Export the top ten orders as a single CSV file and read it back."""
    return exports.export_top_orders(
        OrderBook.from_parquet(spark, path), new_temp_path(spark)
    )


def order_book_csv_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Export the full order book as CSV and read it back."""
    return exports.export_order_book(
        OrderBook.from_parquet(spark, path), new_temp_path(spark)
    )


def exception_history_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Export the full exception history as JSON Lines and read it back."""
    book = OrderBook.from_parquet(spark, path)
    return exports.export_exception_history(book, new_temp_path(spark), REPORT_TIME)


def _exception_report(
    spark: SparkSession, path: str, **filters: str
) -> exceptions.ExceptionReport:
    return exceptions.exception_report(
        OrderBook.from_parquet(spark, path), as_of=EXCEPTION_TIME, **filters
    )
