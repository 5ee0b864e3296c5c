"""Reconcile curated order totals against the sum of their line amounts.

Small differences come from rounding the stored rate, large ones from lines that were not loaded. Orders
with no loaded lines are skipped.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.curated.derive import with_line_amount
from orderloom.functions.money import MONEY, TOLERANCE, net_amount
from orderloom.operators.joins import with_presence
from orderloom.sources.order_book import OrderBook


def line_sums(lines: DataFrame) -> DataFrame:
    """Aggregate lines per order into ``lines_total_due`` and ``repeats``, the count of duplicate line numbers.

    Line numbers are tracked in a bitmap, so key uniqueness is checked in the same pass without shuffling raw lines.
    Only lines numbered outside the bitmap's first 64-bit word are pre-aggregated by word index.
    """
    word_index = F.shiftright("line_number", 6)
    bit_mask = F.expr("shiftleft(1L, line_number & 63)")
    first_word = lines.filter(word_index.eqNullSafe(0)).select(
        "order_id", "line_amount", F.lit(1), bit_mask
    )
    other_words = (
        lines.filter(~word_index.eqNullSafe(0))
        .groupBy("order_id", word_index)
        .agg(
            F.sum("line_amount").alias("amount"),
            (F.count("*") - F.bit_count(F.bit_or(bit_mask))).alias("repeats"),
        )
        .select("order_id", "amount", "repeats", F.lit(0))
    )
    partials = first_word.union(other_words).toDF(
        "order_id", "amount", "suspects", "bits"
    )
    duplicate_count = F.sum("suspects") - F.bit_count(F.bit_or("bits"))
    return partials.groupBy("order_id").agg(
        F.sum("amount").alias("lines_total_due"), duplicate_count.alias("repeats")
    )


def find_total_mismatches(
    orders: DataFrame, line_totals: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return stored orders whose total differs from their :func:`line_sums` by more than ``tolerance``."""
    headers = orders.select("order_id", F.col("total_due").alias("header_total_due"))
    return _filter_outside_tolerance(
        headers.join(line_totals.select("order_id", "lines_total_due"), "order_id"),
        tolerance,
    )


def find_expected_mismatches(
    book: OrderBook, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the mismatches expected if every line with a matching product is loaded, in one source scan."""
    lines = with_line_amount(
        with_presence(
            book.lines, book.products.select("product_id"), "loads", book.hot_products
        )
    )
    totals = lines.groupBy("order_id").agg(
        F.sum(net_amount()).try_cast(MONEY).alias("header_total_due"),
        F.sum(F.when(F.col("loads"), F.col("line_amount"))).alias("lines_total_due"),
    )
    return _filter_outside_tolerance(totals, tolerance).join(
        book.orders, "order_id", "left_semi"
    )


def get_largest_mismatches(mismatches: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` mismatches by absolute difference, largest first."""
    return mismatches.orderBy(F.abs("delta").desc(), "order_id").limit(n)


def _filter_outside_tolerance(totals: DataFrame, tolerance: Decimal) -> DataFrame:
    # Subtraction with a maximum-precision decimal would lose the seventh decimal place.
    delta = F.col("header_total_due") - F.col("lines_total_due").cast("decimal(37,7)")
    return totals.withColumn("delta", delta).filter(F.abs("delta") > tolerance)
