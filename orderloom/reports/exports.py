"""File exports for downstream systems. Each export overwrites ``path`` and returns the records read back from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.customers import person_or_store_name
from orderloom.operators.joins import salted_join
from orderloom.reports.customers import with_names
from orderloom.reports.exceptions import JSON_KEYS, exception_history
from orderloom.reports.top_orders import top_orders
from orderloom.sources.exports import write_export
from orderloom.sources.formats import CSV, JSON_LINES
from orderloom.sources.order_book import OrderBook


def export_top_orders(book: OrderBook, path: str, n: int = 10) -> DataFrame:
    """Write the top ``n`` orders by descending total due to a single CSV file without a header or padding."""
    records = top_orders(book, n, breakdown=False).withColumn(
        "customer_name", F.nullif(F.trim("customer_name"), F.lit(""))
    )
    return write_export(
        records.coalesce(1).sortWithinPartitions(F.desc("total_due"), "order_id"),
        path,
        CSV,
    )


def export_order_book(book: OrderBook, path: str) -> DataFrame:
    """Write every order whose account exists, with the customer's name, as CSV files without a header."""
    customer_name = F.nullif(F.rtrim(person_or_store_name()), F.lit(""))
    customers = with_names(book, book.accounts).select(
        "customer_id", customer_name.alias("customer_name")
    )
    records = salted_join(
        book.orders, customers, "customer_id", book.hot_customers
    ).select(
        "order_id",
        "order_date",
        "customer_name",
        "status",
        "sub_total",
        "tax_amt",
        "freight",
        "total_due",
    )
    return write_export(records, path, CSV)


def export_exception_history(
    book: OrderBook, path: str, as_of: datetime | None = None
) -> DataFrame:
    """Write the exceptions for all orders placed before ``as_of`` as JSON Lines."""
    return export_exceptions(exception_history(book, as_of), path)


def export_exceptions(exceptions: DataFrame, path: str) -> DataFrame:
    """Write any number of exception rows as JSON Lines, using the same keys as the JSON document."""
    return write_export(
        exceptions.select(*JSON_KEYS).withColumnsRenamed(JSON_KEYS), path, JSON_LINES
    ).toDF(*JSON_KEYS)
