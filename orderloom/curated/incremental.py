"""Incrementally update order totals from newly recorded rows, without a full rebuild."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import is_before, resolve_load_time, timestamp
from orderloom.functions.money import MONEY, net_amount
from orderloom.operators.changes import WITHDRAWN, changed_rows
from orderloom.operators.joins import build_key_range_filter, build_key_prefilter
from orderloom.session import materialize
from orderloom.sources.order_book import OrderBook
from orderloom.sources.tables import StoredTable


def loaded_through(table: StoredTable) -> datetime | None:
    """Return the table's inclusive ``recorded_at`` watermark, or None before the first load."""
    watermark = table.notes().get("loaded_through")
    return datetime.fromisoformat(watermark) if watermark else None


def merge_orders_incrementally(
    book: OrderBook,
    table: StoredTable,
    until: datetime | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Update the table from the rows recorded before ``until``, or from all rows if it is None.

    An order is recomputed if its header or any of its lines was recorded after the saved watermark, and written only
    if it has changed. The watermark never exceeds the load time, so a future-dated row is merged without causing
    later loads to skip rows recorded before that date.
    """
    loaded_at = resolve_load_time(loaded_at)
    previous_watermark = loaded_through(table)
    if previous_watermark and until and until <= previous_watermark:
        return
    snapshot = filter_recorded_before(book, until)
    watermark = get_high_watermark(snapshot, loaded_at).isoformat()
    if not previous_watermark:
        table.replace(
            _compute_order_totals(snapshot, loaded_at), loaded_through=watermark
        )
        return
    filter_affected = make_order_filter(
        get_changed_order_ids(snapshot, previous_watermark)
    )
    affected_book = book.replacing(
        order_header=filter_affected(snapshot.orders),
        order_detail=filter_affected(snapshot.lines),
    )
    changes = materialize(
        changed_rows(
            filter_affected(table.read()),
            _compute_order_totals(affected_book, loaded_at),
            ["order_id"],
        )
    )
    if changes.isEmpty():
        table.annotate(loaded_through=watermark)
    else:
        table.upsert(changes, ["order_id"], WITHDRAWN, loaded_through=watermark)


def filter_recorded_before(book: OrderBook, until: datetime | None) -> OrderBook:
    """Filter the book to the headers and lines recorded before ``until``, keeping all rows if it is None."""
    predicate = is_before("recorded_at", until) if until else F.lit(True)
    return book.replacing(
        order_header=book.orders.filter(predicate),
        order_detail=book.lines.filter(predicate),
    )


def get_high_watermark(book: OrderBook, loaded_at: datetime) -> datetime:
    """Return the latest header or line ``recorded_at`` that is at or before ``loaded_at``."""
    recorded_times = _get_recorded_times(book).filter(
        F.col("recorded_at") <= timestamp(loaded_at)
    )
    return recorded_times.agg(F.max("recorded_at")).first()[0] or datetime.min


def get_changed_order_ids(book: OrderBook, watermark: datetime) -> DataFrame:
    """Return the ``order_id`` of each header and line recorded after ``watermark``."""
    return (
        _get_recorded_times(book)
        .filter(F.col("recorded_at") > timestamp(watermark))
        .select("order_id")
    )


def make_order_filter(order_ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to these orders by ID range, key prefilter and then semi join."""
    order_ids = materialize(order_ids.select("order_id").distinct())
    range_filter = build_key_range_filter(order_ids, "order_id")
    prefilter = build_key_prefilter(order_ids, "order_id")
    return (
        lambda df: prefilter(df.filter(range_filter))
        .join(order_ids, "order_id", "left_semi")
        .select(df.columns)
    )


def _get_recorded_times(book: OrderBook) -> DataFrame:
    return book.orders.select("order_id", "recorded_at").union(
        book.lines.select("order_id", "recorded_at")
    )


def _compute_order_totals(book: OrderBook, loaded_at: datetime) -> DataFrame:
    totals = book.lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(net_amount()).alias("net")
    )
    return book.orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.col("net").try_cast(MONEY).alias("total_due"),
        timestamp(loaded_at).alias("created_at"),
        timestamp(loaded_at).alias("updated_at"),
    )
