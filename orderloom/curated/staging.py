"""Build staging tables for a date window and channel."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.curated.derive import enrich_orders, summarize_orders
from orderloom.curated.specs import SALES_ORDER
from orderloom.functions.clock import timestamp
from orderloom.functions.money import (
    MONEY,
    RATE,
    discount_rate,
    gross_amount,
    net_amount,
)
from orderloom.operators.joins import with_presence
from orderloom.sources.order_book import OrderBook


@dataclass(frozen=True)
class LoadWindow:
    """An order date range from midnight on ``start`` to midnight on ``end``, inclusive.

    Orders after 00:00 on ``end`` are excluded. ``online`` selects a channel, or both if it is None.
    """

    start: date
    end: date
    online: bool | None = True

    def holds_order(self) -> Column:
        """Return a predicate matching order headers in the window's date range and channel."""
        in_channel = (
            F.lit(True) if self.online is None else F.col("online_flag") == self.online
        )
        return (
            F.col("order_date").between(timestamp(self.start), timestamp(self.end))
            & in_channel
        )


def build_staged_customers(book: OrderBook, window: LoadWindow) -> DataFrame:
    """Return all accounts, with ``awd_flag`` set to 1 for those with an order in the window."""
    active_customers = (
        book.orders.filter(window.holds_order()).select("customer_id").distinct()
    )
    flagged = with_presence(
        book.accounts.drop("modified_date"), active_customers, "awd_flag"
    )
    return flagged.withColumn("awd_flag", F.col("awd_flag").cast("int"))


def build_staged_products(book: OrderBook) -> DataFrame:
    """Return all products with their category. ``awd_eligible`` is 1 only when ``discontinued_flag`` is 0."""
    categories = book.subcategories.select("subcategory_id", "category_id")
    return book.products.join(categories, "subcategory_id", "left").select(
        "product_id",
        "name",
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        "size",
        "weight",
        "category_id",
        "subcategory_id",
        "discontinued_flag",
        F.col("discontinued_flag").eqNullSafe(0).cast("int").alias("awd_eligible"),
    )


def build_staged_lines(book: OrderBook, window: LoadWindow) -> DataFrame:
    """Return all lines for orders in the window, with their computed amounts."""
    return build_line_facts(book.narrowed(window.holds_order()).lines)


def build_staged_orders(book: OrderBook, window: LoadWindow) -> DataFrame:
    """Return orders in the window, with totals aggregated from their lines."""
    return build_order_facts(book.narrowed(window.holds_order()))


def build_order_facts(book: OrderBook) -> DataFrame:
    """Return orders in the staging schema, with ``promo_code`` set to the dominant product's ID."""
    return SALES_ORDER.conform(
        enrich_orders(book, summarize_orders(book.lines, "product_id"))
    )


def build_line_facts(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return source lines with their gross amount, capped discount rate and net amount."""
    return lines.select(
        "detail_id",
        "order_id",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        gross_amount().try_cast(MONEY).alias("line_amount_full"),
        discount_rate().try_cast(RATE).alias("disc_rate_capped"),
        net_amount().try_cast(MONEY).alias("line_amount_net"),
        *extra_columns,
    )
