"""Order exception reports, including the revenue at risk."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    Period,
    is_before,
    day_of,
    resolve_report_time,
    timestamp,
)
from orderloom.functions.customers import store_or_person_name
from orderloom.functions.money import MONEY, total
from orderloom.functions.orders import is_unpriced
from orderloom.functions.products import is_retired
from orderloom.functions.promo import exception_code
from orderloom.functions.text import contains_pattern, matches_name
from orderloom.operators.joins import salted_join
from orderloom.reports.customers import with_names, with_region
from orderloom.reports.shipping import SHIPPING_WINDOW, ready_orders, valid_line_totals
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook

EXCEPTION_WINDOW = timedelta(hours=48)

# The four exception types.
MISSING_CUSTOMER = "MissingCustomer"
NO_LINES = "NoLines"
NEGATIVE_PRICE = "NegativePrice"
DISCONTINUED_SKU = "DiscontinuedSKU"

# Maps report columns to the JSON keys that downstream systems expect.
JSON_KEYS = {
    "order_id": "OrderID",
    "exception_type": "ExceptionType",
    "count_affected_lines": "CountAffectedLines",
    "revenue_at_risk": "RevenueAtRisk",
}

# Each JSON fragment covers 2 ** 16 consecutive order IDs for one exception type, which caps its row count.
FRAGMENT_ID_BITS = 16


@dataclass(frozen=True)
class ExceptionReport:
    """The result of an exception report run, available as rows, totals or JSON."""

    as_of: datetime
    exceptions: DataFrame

    def computed(self) -> Self:
        """Return a copy eagerly checkpointed to shared storage, so multiple outputs can reuse the result."""
        return replace(self, exceptions=checkpoint(self.exceptions))

    def rows(self) -> DataFrame:
        """Return one row per order and exception type, sorted by type and order ID."""
        return self.exceptions.orderBy("exception_type", "order_id")

    def totals(self) -> DataFrame:
        """Return one row with the row count and total revenue at risk. A line counts once per exception type."""
        return self.exceptions.agg(*_totals())

    def json_fragments(self) -> DataFrame:
        """Serialize the report in parallel into JSON arrays of bounded size, each with its own totals.

        Ordering the fragments by ``exception_type`` and ``first_order_id`` yields the rows in sorted order.
        """
        record = F.struct(
            *[F.col(column).alias(key) for column, key in JSON_KEYS.items()]
        )
        records_json = F.to_json(
            F.sort_array(F.collect_list(record)), {"ignoreNullFields": "false"}
        )
        return (
            self.exceptions.groupBy(
                "exception_type",
                F.shiftright("order_id", FRAGMENT_ID_BITS).alias("block"),
            )
            .agg(
                F.min("order_id").alias("first_order_id"),
                *_totals(),
                records_json.alias("report_json"),
            )
            .drop("block")
        )

    def json_document(self) -> DataFrame:
        """Return one row with the fragments concatenated into a single JSON array, or null for an empty report."""
        array_contents = F.substr(
            "report_json", F.lit(2), F.length("report_json") - 2
        ).alias("records")
        fragments = F.sort_array(
            F.collect_list(F.struct("exception_type", "first_order_id", array_contents))
        )
        document = F.concat(
            F.lit("["),
            F.nullif(F.array_join(fragments["records"], ","), F.lit("")),
            F.lit("]"),
        )
        return self.json_fragments().agg(document.alias("report_json"))


def exception_report(
    book: OrderBook,
    exception_type: str | None = None,
    region: str | None = None,
    promo: str | None = None,
    as_of: datetime | None = None,
) -> ExceptionReport:
    """Report exceptions for orders in the 48 hours before ``as_of`` (default: now). Filters set to None are ignored."""
    as_of = resolve_report_time(book.spark, as_of)
    recent_book = book.narrowed(
        Period.trailing(as_of, EXCEPTION_WINDOW).holds("order_date")
    )
    exceptions = find_exceptions(recent_book.with_own_accounts(), as_of, region, promo)
    return ExceptionReport(
        as_of, exceptions.filter(matches_name("exception_type", exception_type))
    )


def exception_history(book: OrderBook, as_of: datetime | None = None) -> DataFrame:
    """Return the exceptions for all orders placed before ``as_of``."""
    as_of = resolve_report_time(book.spark, as_of)
    return find_exceptions(
        book.replacing(order_header=book.orders.filter(is_before("order_date", as_of))),
        as_of,
    )


def ready_orders_with_exceptions(
    book: OrderBook, as_of: datetime | None = None
) -> DataFrame:
    """Return the exceptions for orders that also appear in the 24-hour ready-to-ship report."""
    as_of = resolve_report_time(book.spark, as_of)
    recent_book = book.narrowed(
        Period.trailing(as_of, SHIPPING_WINDOW).holds("order_date"), reused=True
    )
    shippable_orders = ready_orders(
        recent_book, valid_line_totals(book, recent_book.lines, as_of)
    )
    return find_exceptions(recent_book.with_own_accounts(), as_of).join(
        shippable_orders.select("order_id", "total_due"), "order_id"
    )


def find_exceptions(
    book: OrderBook,
    as_of: datetime,
    region: str | None = None,
    promo: str | None = None,
) -> DataFrame:
    """Return one row per order and exception type, scanning the order lines once.

    Lines whose product is missing from the catalog prevent a ``NoLines`` exception but are otherwise ignored.
    The two line-level exceptions require an existing account. ``promo`` restricts them to matching lines,
    restricts ``MissingCustomer`` to orders with a matching line, and excludes ``NoLines``.
    """
    accounts = with_names(book, book.accounts)
    if region is not None:
        accounts = with_region(book, accounts).filter(matches_name("region", region))
    accounts = accounts.select(
        "customer_id", store_or_person_name().isNotNull().alias("is_named")
    )
    join_type = "left" if region is None else "inner"
    orders = salted_join(
        book.orders, accounts, "customer_id", book.hot_customers, join_type
    )
    orders = orders.join(
        _aggregate_line_metrics(book, as_of, promo), "order_id", "left"
    )
    if promo is not None:
        orders = orders.filter(F.col("matching_lines") > 0)

    has_account = F.col("is_named").isNotNull()
    candidates = F.array(
        _exception_struct(
            MISSING_CUSTOMER, ~F.col("is_named").eqNullSafe(True), "known"
        ),
        _exception_struct(NO_LINES, F.col("known_lines").isNull(), "known"),
        _exception_struct(
            NEGATIVE_PRICE, has_account & (F.col("unpriced_lines") > 0), "unpriced"
        ),
        _exception_struct(
            DISCONTINUED_SKU, has_account & (F.col("retired_lines") > 0), "retired"
        ),
    )
    return (
        orders.select("order_id", F.inline(candidates))
        .filter("applies")
        .drop("applies")
    )


def flagged_lines(book: OrderBook) -> DataFrame:
    """Return lines with an exception as of their order date, one type each. ``NegativePrice`` takes precedence."""
    exception_type = F.when(is_unpriced(), NEGATIVE_PRICE).when(
        is_retired(F.col("order_date")), DISCONTINUED_SKU
    )
    return (
        salted_join(
            book.lines,
            book.products.select("product_id", "sell_end_date"),
            "product_id",
            book.hot_products,
        )
        .filter(is_unpriced() | F.col("sell_end_date").isNotNull())
        .join(book.orders.select("order_id", "order_date"), "order_id")
        .withColumns(
            {"order_day": day_of("order_date"), "exception_type": exception_type}
        )
        .filter(F.col("exception_type").isNotNull())
        .select("order_day", "exception_type", "order_id", "line_total")
    )


def daily_exception_trend(book: OrderBook, n: int = 20) -> DataFrame:
    """Aggregate flagged lines by day and type across all history and accounts, and return the latest ``n`` rows."""
    return (
        flagged_lines(book)
        .groupBy("order_day", "exception_type")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum("line_total").alias("revenue_at_risk"),
        )
        .orderBy(F.desc("order_day"), "exception_type")
        .limit(n)
    )


def _totals() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        total("revenue_at_risk").cast(MONEY).alias("revenue_at_risk_total"),
    ]


def _aggregate_line_metrics(
    book: OrderBook, as_of: datetime, promo: str | None
) -> DataFrame:
    """Compute the line count and revenue of each line category for every order that has lines."""
    products = book.products.select(
        "product_id", "sell_end_date", F.lit(True).alias("in_catalog")
    )
    lines = salted_join(book.lines, products, "product_id", book.hot_products, "left")
    if promo is not None:
        lines = lines.join(book.offers, "special_offer_id", "left")
    in_catalog = F.col("in_catalog").isNotNull()
    is_match = in_catalog & contains_pattern(exception_code(), promo)
    conditions = {
        "known": in_catalog,
        "matching": is_match,
        "unpriced": is_match & is_unpriced(),
        "retired": is_match & is_retired(timestamp(as_of)),
    }
    counts = [
        F.count_if(condition).alias(f"{prefix}_lines")
        for prefix, condition in conditions.items()
    ]
    revenues = [
        total("line_total", condition).alias(f"{prefix}_revenue")
        for prefix, condition in conditions.items()
    ]
    return lines.groupBy("order_id").agg(*counts, *revenues)


def _exception_struct(
    exception_type: str, condition: Column, metric_prefix: str
) -> Column:
    return F.struct(
        condition.alias("applies"),
        F.lit(exception_type).alias("exception_type"),
        F.coalesce(f"{metric_prefix}_lines", F.lit(0)).alias("count_affected_lines"),
        F.coalesce(f"{metric_prefix}_revenue", F.lit(0)).alias("revenue_at_risk"),
    )
