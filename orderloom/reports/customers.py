"""Reports on customer profiles and customers with no recent online orders."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import timestamp
from orderloom.functions.customers import segment, store_or_person_name
from orderloom.functions.text import normalize_text
from orderloom.operators.joins import optional_join
from orderloom.sources.order_book import OrderBook

# Customers with no online orders in this lookback window appear in the conversion-gap report.
GAP_WINDOW = timedelta(days=30)


def with_names(book: OrderBook, accounts: DataFrame) -> DataFrame:
    """Add person and store name columns and modification timestamps, with nulls for unmatched lookups."""
    persons = book.persons.withColumnRenamed("modified_date", "person_modified")
    stores = book.stores.withColumnsRenamed(
        {"name": "store_name", "modified_date": "store_modified"}
    )
    accounts_with_person = optional_join(
        accounts, persons, "person_id", spread_by="customer_id"
    )
    return optional_join(
        accounts_with_person, stores, "store_id", spread_by="customer_id"
    )


def with_region(book: OrderBook, accounts: DataFrame) -> DataFrame:
    """Add a ``region`` column containing each row's territory name."""
    regions = book.territories.select("territory_id", F.col("name").alias("region"))
    return accounts.join(regions, "territory_id", "left")


def customer_profiles(book: OrderBook) -> DataFrame:
    """Return each account's name, region, segment and latest account, person or store modification time."""
    return with_region(book, with_names(book, book.accounts)).select(
        "customer_id",
        store_or_person_name().alias("customer_name"),
        "region",
        segment().alias("segment"),
        F.greatest("modified_date", "person_modified", "store_modified").alias(
            "last_modified"
        ),
    )


def customer_directory(book: OrderBook) -> DataFrame:
    """Return all accounts with their last-seen time: the latest order in any channel or profile update."""
    return _with_order_history(book).select(
        "customer_id", "customer_name", "region", "segment", "last_seen_date"
    )


def conversion_gap(
    book: OrderBook, as_of: datetime | None = None, gap: timedelta = GAP_WINDOW
) -> DataFrame:
    """Return customers with a non-null name and no online orders in the ``gap`` before ``as_of``.

    Includes customers who have never ordered. If ``as_of`` is omitted, the current timestamp is evaluated
    at query time, so a view over this report uses the time of each read.
    """
    report_time = timestamp(as_of) if as_of else F.localtimestamp()
    is_recent_online = (
        F.col("online_flag")
        & (F.col("order_date") >= report_time - gap)
        & (F.col("order_date") < report_time)
    )
    customers = _with_order_history(
        book, F.bool_or(is_recent_online).alias("converted")
    )
    return customers.filter(
        F.col("customer_name").isNotNull() & ~F.col("converted").eqNullSafe(True)
    ).select(
        "customer_id",
        "customer_name",
        "region",
        "last_seen_date",
        F.lit("No").alias("has_order_flag"),
        "segment",
    )


def preview(gap_report: DataFrame, n: int = 50) -> DataFrame:
    """Return the first ``n`` rows of the conversion-gap report, sorted by region, segment and name."""
    return gap_report.orderBy(
        normalize_text("region"),
        "segment",
        normalize_text("customer_name"),
        "customer_id",
    ).limit(n)


def _with_order_history(book: OrderBook, *agg_exprs: Column) -> DataFrame:
    order_history = book.orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), *agg_exprs
    )
    customers = customer_profiles(book).join(order_history, "customer_id", "left")
    return customers.withColumn(
        "last_seen_date", F.greatest("last_modified", "last_order_date")
    )
