"""Derive unvalidated rows for the curated order and line tables from the source.

Amounts and rates have wider types than the target schema. Each table's ``conform`` downcasts them for storage.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.curated.specs import LINE_AMOUNT, SALES_ORDER, SALES_ORDER_LINE
from orderloom.functions.money import (
    cap_discount,
    discount_rate,
    gross_amount,
    mean_rate,
    net_amount,
)
from orderloom.functions.orders import channel, status_description
from orderloom.functions.promo import curated_code
from orderloom.operators.joins import optional_join, salted_join
from orderloom.operators.ordered import numbered_in_ranges, with_row_number
from orderloom.session import materialize
from orderloom.sources.order_book import OrderBook

TAX_REGION_LENGTH = 4


def build_sales_orders(
    book: OrderBook,
    loaded_at: datetime | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one curated order per header, using the promo code with the largest gross amount."""
    summaries = _summarize_order_promos(book, with_promo_code(book, book.lines))
    return SALES_ORDER.complete(
        enrich_orders(book, summaries, *extra_columns), loaded_at, extra_columns
    )


def build_sales_order_lines(
    book: OrderBook,
    loaded_at: datetime | None = None,
    extra_columns: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Build one curated line per source line, including lines whose order or product is missing."""
    lines = with_promo_code(
        book,
        assign_line_numbers(
            book.lines, "special_offer_id", *extra_columns, in_ranges=in_ranges
        ),
    )
    return SALES_ORDER_LINE.complete(
        lines.drop("special_offer_id"), loaded_at, extra_columns
    )


def build_orders_and_lines(
    book: OrderBook, loaded_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the same rows as :func:`build_sales_orders` and :func:`build_sales_order_lines`, for loads that reuse both.

    Line numbers and promo codes are computed once and materialized in the shared directory.
    """
    numbered = with_row_number(
        book.lines.drop("line_total", "recorded_at"),
        ["order_id"],
        ["detail_id"],
        "line_number",
    )
    lines = materialize(
        with_promo_code(book, numbered).drop("detail_id", "special_offer_id")
    )
    orders = enrich_orders(book, _summarize_order_promos(book, lines))
    return SALES_ORDER.complete(orders, loaded_at), SALES_ORDER_LINE.complete(
        _select_curated_line_columns(lines, "promo_code"), loaded_at
    )


def drop_orphan_lines(book: OrderBook, lines: DataFrame) -> DataFrame:
    """Drop lines whose order or product is missing. Line numbers are preserved, so they may have gaps."""
    lines_with_order = lines.join(book.orders, "order_id", "left_semi")
    return salted_join(
        lines_with_order, book.products, "product_id", book.hot_products, "left_semi"
    ).select(lines.columns)


def assign_line_numbers(
    lines: DataFrame, *extra_columns: str, in_ranges: bool = False
) -> DataFrame:
    """Number each order's lines from 1 in ``detail_id`` order and map them to the curated column names.

    With ``in_ranges``, the result is range-partitioned by order id and line number.
    """
    add_row_number = numbered_in_ranges if in_ranges else with_row_number
    return _select_curated_line_columns(
        add_row_number(lines, ["order_id"], ["detail_id"], "line_number"),
        *extra_columns,
    )


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Add the curated ``line_amount`` to source lines without assigning line numbers."""
    curated = lines.withColumns(
        {"quantity": F.col("order_qty"), "discount_rate": discount_rate()}
    )
    return curated.select(*lines.columns, F.expr(LINE_AMOUNT).alias("line_amount"))


def with_promo_code(book: OrderBook, lines: DataFrame) -> DataFrame:
    """Add each line's curated ``promo_code``, computed once per offer rather than per line."""
    promo_codes = book.offers.select(
        "special_offer_id", curated_code().alias("promo_code")
    )
    return lines.join(promo_codes, "special_offer_id", "left").fillna("-", "promo_code")


def with_tax_region(book: OrderBook, orders: DataFrame) -> DataFrame:
    """Add ``tax_region``: the ship-to state code, falling back to a prefix of the order's territory group."""
    addresses = book.addresses.withColumnRenamed("address_id", "ship_to_address_id")
    return (
        optional_join(orders, addresses, "ship_to_address_id", spread_by="order_id")
        .join(book.states, "state_province_id", "left")
        .join(book.territories, "territory_id", "left")
        .select(
            *orders.columns,
            F.coalesce("code", F.substring("group_name", 1, TAX_REGION_LENGTH)).alias(
                "tax_region"
            ),
        )
    )


def summarize_orders(lines: DataFrame, group_column: str) -> DataFrame:
    """Compute each order's ``net`` total, gross-weighted ``promo_rate`` and ``dominant`` value of ``group_column``.

    The dominant value has the largest total gross amount; ties resolve to the smallest value.
    Both steps are plain aggregations over a single scan, so even very large orders are summed in parallel.
    """
    subtotals = lines.groupBy("order_id", group_column).agg(
        F.sum(gross_amount()).alias("gross"),
        F.sum(gross_amount() * discount_rate()).alias("discounted"),
        F.sum(net_amount()).alias("net"),
    )
    summaries = subtotals.groupBy("order_id").agg(
        F.min(F.struct(-F.col("gross"), group_column))[group_column].alias("dominant"),
        mean_rate(F.sum("discounted"), F.sum("gross")).alias("promo_rate"),
        F.sum("net").alias("net"),
    )
    # The cap references the rate twice, so applying it inside the aggregation would repeat the division.
    return summaries.withColumn("promo_rate", cap_discount(F.col("promo_rate")))


def enrich_orders(
    book: OrderBook, summaries: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map order headers to the curated schema, without audit timestamps. The total excludes tax and freight."""
    return (
        with_tax_region(book, book.orders)
        .join(summaries, "order_id", "left")
        .select(*_order_columns(), *extra_columns)
    )


def _summarize_order_promos(book: OrderBook, lines: DataFrame) -> DataFrame:
    """Summarize each order with its dominant promo code.

    Unless an order is too large for one task, both aggregations and the header join share a single shuffle.
    """
    return summarize_orders(
        lines.repartition("order_id") if book.hot_orders is None else lines,
        "promo_code",
    )


def _select_curated_line_columns(
    numbered_lines: DataFrame, *extra_columns: str
) -> DataFrame:
    return numbered_lines.select(
        "order_id",
        "line_number",
        "product_id",
        F.col("order_qty").alias("quantity"),
        "unit_price",
        discount_rate().alias("discount_rate"),
        *extra_columns,
    )


def _order_columns() -> list[Column | str]:
    return [
        "order_id",
        "customer_id",
        "order_date",
        channel().alias("channel"),
        "status",
        status_description().alias("status_desc"),
        "territory_id",
        "tax_region",
        "sub_total",
        "tax_amt",
        "freight",
        F.col("dominant").cast("string").alias("promo_code"),
        F.coalesce("promo_rate", F.lit(0)).alias("promo_rate"),
        F.col("net").alias("total_due"),
    ]
