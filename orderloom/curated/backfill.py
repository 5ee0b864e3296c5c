"""Resumable backfill of all historical staged lines into monthly partitions."""

from datetime import date

from pyspark.sql import functions as F

from orderloom.curated.staging import build_line_facts
from orderloom.functions.clock import month_of
from orderloom.sources.order_book import OrderBook
from orderloom.sources.tables import StagedWrite, StoredTable


def complete_months(table: StoredTable) -> list[date]:
    """Return the months that have been fully backfilled."""
    return [
        date.fromisoformat(month) for month in table.notes().get("complete_months", [])
    ]


def backfill_lines(
    book: OrderBook,
    table: StoredTable,
    stop_after: int | None = None,
    months_per_pass: int = 6,
) -> list[date]:
    """Backfill the lines of pending months, oldest first, and return the months written.

    Lines have no order date, so each scan covers several months. A month's partition and its completion
    marker are committed atomically: partial output from an interrupted run is never read, and the month
    is rewritten on the next run. ``stop_after`` limits the number of months per run, to fit a batch window.
    """
    orders = book.orders.select("order_id", month_of("order_date").alias("order_month"))
    facts = build_line_facts(book.lines.join(orders, "order_id"), "order_month")
    if not table.exists():
        table.publish(StagedWrite((), facts.schema))
    completed = complete_months(table)
    # Collects one row per month. The order id ranges let each scan skip lines from other months.
    id_ranges = orders.groupBy("order_month").agg(
        F.min("order_id").alias("low"), F.max("order_id").alias("high")
    )
    pending = sorted(
        row for row in id_ranges.collect() if row.order_month not in completed
    )[:stop_after]

    for start in range(0, len(pending), months_per_pass):
        months, min_ids, max_ids = zip(*pending[start : start + months_per_pass])
        batch = facts.filter(
            F.col("order_month").isin(*months)
            & F.col("order_id").between(min(min_ids), max(max_ids))
        )
        partitions = table.stage_parts(
            batch,
            "month",
            F.col("order_month"),
            [month.isoformat() for month in months],
        )
        for month, staged in zip(months, partitions):
            completed.append(month)
            table.publish_more(
                staged,
                complete_months=[month.isoformat() for month in sorted(completed)],
            )
    return [row.order_month for row in pending]
