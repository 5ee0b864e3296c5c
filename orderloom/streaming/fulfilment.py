"""Streaming jobs that combine order headers and lines: ready orders, orders without lines, and exceptions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import timestamp
from orderloom.functions.orders import is_billable
from orderloom.functions.products import is_retired
from orderloom.operators.joins import (
    build_key_range_filter,
    join_aggregate,
    salted_join,
    with_presence,
)
from orderloom.reports.exceptions import flagged_lines
from orderloom.reports.shipping import lines_match_subtotal
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import StreamRunner
from orderloom.streaming.state import BlockIndexedState

READY_ORDERS_TABLE = "ready_order"
LINE_ALERTS_TABLE = "order_without_lines"
EXCEPTION_TREND_TABLE = "exception_trend"

_HEADER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "sub_total",
    "total_due",
    "recorded_at",
]
_LINE_COLUMNS = ["order_id", "product_id", "line_total", "recorded_at"]


def start_ready_orders(runner: StreamRunner) -> StreamingQuery:
    """Start a query that maintains the ready orders table. A late-arriving line can add or remove an order.

    A line's validity depends on its order date, and the header may not have arrived yet. Headers and billable
    lines are therefore stored on arrival, and each micro-batch re-evaluates the orders it affects.
    """
    table = runner.warehouse.table(READY_ORDERS_TABLE)
    state = runner.state_by_id(
        runner.warehouse.table(f"{READY_ORDERS_TABLE}_arrival"), "order_id"
    )
    headers = runner.read("order_header").select(_HEADER_COLUMNS)
    lines = runner.read("order_detail").filter(is_billable()).select(_LINE_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected = state.read(state.append_once(batch_df, batch_id))
        if batch_id > 0:
            pruned = affected.filter(build_key_range_filter(batch_df, "order_id"))
            affected = checkpoint(
                join_aggregate(
                    pruned,
                    batch_df.select("order_id").distinct(),
                    "order_id",
                    "left_semi",
                )
            )
        table.upsert(
            _evaluate_order_readiness(runner.static_tables(), affected),
            ["order_id"],
            withdrawn="held",
        )

    return runner.start(
        READY_ORDERS_TABLE,
        headers.unionByName(lines, allowMissingColumns=True),
        "append",
        write_batch,
    )


def start_line_alerts(
    runner: StreamRunner, grace_period: timedelta = timedelta(hours=1)
) -> StreamingQuery:
    """Start a query that maintains alerts for orders with no line recorded by ``grace_period`` after the header.

    Alerts depend only on event time: a late-arriving line that was recorded by the deadline retracts the alert.
    """
    table = runner.warehouse.table(LINE_ALERTS_TABLE)
    header_columns = ["customer_id", "total_due", "deadline"]
    headers = runner.read("order_header").withColumn(
        "deadline", F.col("recorded_at") + grace_period
    )
    lines = runner.read("order_detail").select(
        "order_id", F.col("recorded_at").alias("line_at")
    )
    orders = (
        headers.select("order_id", *header_columns)
        .unionByName(lines, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *[F.max(column).alias(column) for column in header_columns],
            F.min("line_at").alias("line_at"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        is_on_time = (F.col("line_at") <= F.col("deadline")).eqNullSafe(True)
        changes = (
            batch_df.filter(F.col("deadline").isNotNull())
            .withColumn("in_time", is_on_time)
            .drop("line_at")
        )
        if table.exists():
            # Most orders receive their lines on time and have no alert to retract.
            changes = with_presence(changes, table.read().select("order_id"), "alerted")
            changes = changes.filter(F.col("alerted") | ~F.col("in_time")).drop(
                "alerted"
            )
        table.upsert(changes, ["order_id"], withdrawn="in_time")

    return runner.start(LINE_ALERTS_TABLE, orders, "update", write_batch)


def line_alerts(warehouse: Warehouse, due_by: datetime | None = None) -> DataFrame:
    """Return alerts with a deadline at or before ``due_by``. If it is None, assume complete input and return all."""
    alerts = warehouse.table(LINE_ALERTS_TABLE).read()
    return alerts.filter(F.col("deadline") <= timestamp(due_by)) if due_by else alerts


def start_exception_trend(runner: StreamRunner) -> StreamingQuery:
    """Start a query that updates the daily exception trend as lines arrive.

    Each micro-batch stores its flagged lines aggregated by order, so an order that spans batches is counted
    once. Only the affected days and exception types are recomputed.
    """
    table = runner.warehouse.table(EXCEPTION_TREND_TABLE)
    state = BlockIndexedState(
        runner.warehouse.table(f"{EXCEPTION_TREND_TABLE}_order"),
        F.unix_date("order_day"),
    )
    key_columns = ["order_day", "exception_type"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        book = runner.static_tables()
        orders = book.orders.filter(build_key_range_filter(batch_df, "order_id"))
        order_totals = (
            flagged_lines(book.replacing(order_header=orders, order_detail=batch_df))
            .groupBy(*key_columns, "order_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("line_total").alias("revenue_at_risk"),
            )
        )
        day_mask = state.append_once(
            order_totals.withColumn("increment", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        candidates = state.read(day_mask)
        # There are at most two keys per day, which bounds the broadcast size.
        affected_keys = (
            candidates.filter(F.col("increment") == batch_id)
            .select(key_columns)
            .distinct()
        )
        trend = (
            candidates.join(F.broadcast(affected_keys), key_columns, "left_semi")
            .groupBy(key_columns)
            .agg(
                F.countDistinct("order_id").alias("orders"),
                F.sum("line_count").alias("line_count"),
                F.sum("revenue_at_risk").alias("revenue_at_risk"),
            )
        )
        table.upsert(trend, key_columns)

    lines = runner.read("order_detail").select(
        "order_id", "product_id", "unit_price", "line_total"
    )
    return runner.start(EXCEPTION_TREND_TABLE, lines, "append", write_batch)


def _evaluate_order_readiness(book: OrderBook, events: DataFrame) -> DataFrame:
    """Given a union of headers and lines, return orders that have an account and a valid line, with a ``held`` flag."""
    is_line = F.col("product_id").isNotNull()
    orders = events.filter(~is_line).select(_HEADER_COLUMNS)
    book = book.replacing(
        order_header=orders, order_detail=events.filter(is_line).select(_LINE_COLUMNS)
    )
    totals = (
        salted_join(
            book.lines,
            book.products.select("product_id", "sell_end_date"),
            "product_id",
            book.hot_products,
        )
        .join(orders.select("order_id", "order_date"), "order_id")
        .filter(~is_retired(F.col("order_date")))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("valid_lines"),
            F.sum("line_total").alias("valid_total"),
            F.max("recorded_at").alias("last_line_at"),
        )
    )
    return (
        orders.join(totals, "order_id")
        .transform(
            salted_join, book.accounts, "customer_id", book.hot_customers, "left_semi"
        )
        .select(
            "order_id",
            "customer_id",
            F.col("valid_lines").alias("lines_count"),
            "total_due",
            F.greatest("recorded_at", "last_line_at").alias("complete_at"),
            (~lines_match_subtotal()).alias("held"),
        )
    )
