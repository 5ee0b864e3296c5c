"""Data quality audits for source rows that violate no declared constraint but are likely incorrect."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import MICROSECOND, day_of, epoch_micros
from orderloom.functions.money import MONEY_SUM, TOLERANCE, total
from orderloom.functions.orders import channel
from orderloom.operators.joins import join_aggregate, salted_join
from orderloom.operators.ordered import with_previous, with_running_totals
from orderloom.operators.proximity import count_nearby
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook


def header_amount_audit(book: OrderBook) -> DataFrame:
    """Return orders whose subtotal differs from their line sum, or whose total differs from subtotal + tax + freight."""
    expected_total = F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    return (
        _with_subtotal_gap(book)
        .withColumn("total_gap", (F.col("total_due") - expected_total).cast(MONEY_SUM))
        .filter((F.abs("subtotal_gap") > TOLERANCE) | (F.abs("total_gap") > TOLERANCE))
        .select("order_id", "line_count", "lines_total", "subtotal_gap", "total_gap")
    )


def late_arrival_audit(book: OrderBook) -> DataFrame:
    """Summarize records that arrived too late for the 24-hour and 48-hour reports, by day and channel.

    ``late_lines`` counts only lines whose order header arrived on time.
    """
    arrival_lag = F.col("recorded_at") - F.col("order_date")
    is_late_24h = arrival_lag > timedelta(hours=24)
    is_late_48h = arrival_lag > timedelta(hours=48)
    day_and_channel = [
        day_of("order_date").alias("order_day"),
        channel().alias("channel"),
    ]
    header_stats = book.orders.groupBy(day_and_channel).agg(
        F.count("*").alias("orders"),
        F.count_if(is_late_24h).alias("late_24h"),
        F.count_if(is_late_48h).alias("late_48h"),
        total("total_due", is_late_24h).cast(MONEY_SUM).alias("late_total_due"),
    )
    late_lines = (
        book.lines.join(
            book.orders.filter(~is_late_24h).drop("recorded_at"), "order_id"
        )
        .filter(is_late_24h)
        .groupBy(day_and_channel)
        .agg(F.count("*").alias("late_lines"))
    )
    return header_stats.join(late_lines, ["order_day", "channel"], "left").fillna(
        0, "late_lines"
    )


def double_submitted_orders(
    book: OrderBook, time_tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return orders placed within ``time_tolerance`` of an earlier order with the same customer and lines.

    Each order is fingerprinted by its line count and the sums of two 64-bit line hashes. The sums ignore line
    order but reflect duplicates, and are partially aggregated before the shuffle, so lines are never collected.
    """
    hash_cols = ("product_id", "order_qty", "unit_price")
    fingerprints = book.lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.xxhash64(F.lit(1), *hash_cols).cast("decimal(20,0)")).alias(
            "first_hash"
        ),
        F.sum(F.xxhash64(F.lit(2), *hash_cols).cast("decimal(20,0)")).alias(
            "second_hash"
        ),
    )
    headers = book.orders.select(
        "order_id", "customer_id", "total_due", epoch_micros("order_date").alias("time")
    )
    orders = checkpoint(headers.join(fingerprints, "order_id"))
    duplicate_key = ["customer_id", "line_count", "first_hash", "second_hash"]
    return (
        with_previous(orders, duplicate_key, ["time", "order_id"], "previous")
        .filter(F.col("time") - F.col("previous.time") <= time_tolerance // MICROSECOND)
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            "total_due",
        )
    )


def price_outlier_lines(book: OrderBook, factor: int = 10) -> DataFrame:
    """Return lines whose positive price is at least ``factor`` times higher or lower than the product's exact median.

    Uses the lower median, computed from cumulative counts per distinct price to avoid sorting all lines.
    """
    priced_lines = book.lines.filter(F.col("unit_price") > 0)
    price_counts = checkpoint(
        priced_lines.groupBy("product_id", "unit_price").agg(
            F.count("*").alias("lines")
        )
    )
    product_counts = price_counts.groupBy("product_id").agg(
        F.sum("lines").alias("all_lines")
    )
    cumulative_counts = with_running_totals(
        price_counts, ["product_id"], ["unit_price"], {"lines_so_far": "lines"}
    )
    medians = (
        join_aggregate(cumulative_counts, product_counts, "product_id")
        .filter(2 * F.col("lines_so_far") >= F.col("all_lines"))
        .groupBy("product_id")
        .agg(F.min("unit_price").alias("median_price"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        salted_join(
            priced_lines, medians.hint("rebalance"), "product_id", book.hot_products
        )
        .filter((price >= median * factor) | (price * factor <= median))
        .select("detail_id", "order_id", "product_id", "unit_price", "median_price")
    )


def orphan_line_reassignment(
    book: OrderBook, time_tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count the candidate orders for each orphan line, and return the order id when there is exactly one.

    An order is a candidate if it was recorded within ``time_tolerance`` of the line and its subtotal exceeds
    the sum of its own lines by the orphan line's amount.
    """
    recorded_time = epoch_micros("recorded_at").alias("time")
    orphan_lines = book.lines.join(book.orders, "order_id", "left_anti")
    orphan_lines = orphan_lines.select(
        "detail_id", "order_id", F.col("line_total").alias("amount"), recorded_time
    )
    mismatched_orders = (
        _with_subtotal_gap(book)
        .filter(F.abs("subtotal_gap") > TOLERANCE)
        .select(
            F.col("order_id").alias("id"),
            F.col("subtotal_gap").alias("amount"),
            recorded_time,
        )
    )
    return count_nearby(
        checkpoint(orphan_lines),
        mismatched_orders,
        TOLERANCE,
        time_tolerance // MICROSECOND,
    ).select(
        "detail_id",
        F.col("order_id").alias("old_order_id"),
        F.col("nearby").alias("candidates"),
        F.col("only_id").alias("new_order_id"),
    )


def line_sums(lines: DataFrame) -> DataFrame:
    """Aggregate lines per order into ``line_count`` and ``lines_total``, the sum of the billed line amounts."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total")
    )


def _with_subtotal_gap(book: OrderBook) -> DataFrame:
    orders = book.orders.join(line_sums(book.lines), "order_id", "left").fillna(
        0, ["line_count", "lines_total"]
    )
    return orders.withColumn("subtotal_gap", F.col("sub_total") - F.col("lines_total"))
