"""Apply late-arriving order headers and lines to the curated and quarantine tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.curated import derive, incremental
from orderloom.curated.overlay import MISMATCHES, Overlay
from orderloom.curated.reconcile import line_sums, find_total_mismatches
from orderloom.curated.specs import LINE_KEY, SALES_ORDER, SALES_ORDER_LINE
from orderloom.functions.clock import resolve_load_time
from orderloom.operators.changes import WITHDRAWN, changed_rows
from orderloom.session import materialize, run_concurrently
from orderloom.sizing import rebind_to_session
from orderloom.sources.tables import StoredTable
from orderloom.sources.warehouse import Warehouse

_ORDER_KEY = ["order_id"]


def replay_late_rows(
    overlay: Overlay, until: datetime | None = None, loaded_at: datetime | None = None
) -> None:
    """Update orders and lines to match a full load of the rows recorded before ``until``.

    The first run is a full load. Later runs revalidate only orders with new rows: orders that become valid are
    released from quarantine, and those that become invalid are withdrawn along with their lines. Only changed rows
    are written and the watermark advances last, so an interrupted or repeated run is safe. Customers and products
    are not updated after the full load.
    """
    warehouse = overlay.warehouse
    loaded_at = resolve_load_time(loaded_at)
    orders = warehouse.table(SALES_ORDER.name)
    snapshot = incremental.filter_recorded_before(overlay.book, until)
    watermark = incremental.loaded_through(orders)
    if watermark and until and until <= watermark:
        return
    if watermark:
        _revalidate_orders(
            Overlay(snapshot, warehouse),
            incremental.get_changed_order_ids(snapshot, watermark),
            loaded_at,
        )
    else:
        Overlay(snapshot, warehouse).load_full(loaded_at)
    orders.annotate(
        loaded_through=incremental.get_high_watermark(snapshot, loaded_at).isoformat()
    )


def get_order_load_status(warehouse: Warehouse) -> DataFrame:
    """Return ``is_loaded`` for each loaded or quarantined order, with ``total_due`` for the loaded ones."""
    loaded = (
        warehouse.table(SALES_ORDER.name)
        .read()
        .select("order_id", F.lit(True).alias("is_loaded"), "total_due")
    )
    return loaded.union(
        warehouse.quarantine(SALES_ORDER.name)
        .read()
        .select("order_id", F.lit(False), F.lit(None))
    )


def summarize_replay_outcomes(
    warehouse: Warehouse, status_by_round: Sequence[DataFrame]
) -> DataFrame:
    """Summarize each order's final state, load history, and counts of loaded and quarantined lines."""
    snapshots = [
        status.withColumn("round", F.lit(round_num))
        for round_num, status in enumerate(status_by_round, 1)
    ]
    headers = (
        reduce(DataFrame.union, snapshots)
        .groupBy("order_id")
        .agg(
            F.max_by("is_loaded", "round").alias("ends_loaded"),
            F.bool_or(~F.col("is_loaded")).alias("was_quarantined"),
            F.min(F.when(F.col("is_loaded"), F.col("round"))).alias(
                "first_loaded_round"
            ),
            F.max_by("total_due", "round").alias("total_due"),
        )
    )
    line_counts = (
        warehouse.table(SALES_ORDER_LINE.name)
        .read()
        .select("order_id", F.lit(True).alias("is_loaded"))
        .union(
            warehouse.quarantine(SALES_ORDER_LINE.name)
            .read()
            .select("order_id", F.lit(False))
        )
        .groupBy("order_id")
        .agg(
            F.count_if("is_loaded").alias("loaded_lines"),
            F.count_if(~F.col("is_loaded")).alias("quarantined_lines"),
        )
    )
    state = (
        F.when(F.col("ends_loaded").isNull(), "no_header")
        .when(F.col("ends_loaded") & F.col("was_quarantined"), "released")
        .when(F.col("ends_loaded"), "loaded")
        .when(F.col("first_loaded_round").isNotNull(), "withdrawn")
        .otherwise("quarantined")
    )
    count_columns = ["loaded_lines", "quarantined_lines"]
    outcomes = headers.join(line_counts, "order_id", "full").fillna(0, count_columns)
    return outcomes.select(
        "order_id",
        state.alias("state"),
        "first_loaded_round",
        *count_columns,
        "total_due"
    )


def _revalidate_orders(
    overlay: Overlay, order_ids: DataFrame, loaded_at: datetime
) -> None:
    book = overlay.book
    warehouse = overlay.warehouse
    order_filter = incremental.make_order_filter(order_ids)
    # These rows are reused several times below, so materialize them to scan the source only once.
    scan_tasks = [
        partial(materialize, order_filter(df)) for df in (book.orders, book.lines)
    ]
    headers, details = run_concurrently(book.spark, scan_tasks)
    affected = Overlay(
        book.replacing(order_header=headers, order_detail=details).sized(), warehouse
    )
    orders, lines = derive.build_orders_and_lines(affected.book, loaded_at)
    valid_orders, invalid_orders = _split_valid_invalid(
        affected.judged(SALES_ORDER, orders, {})
    )
    valid_lines, invalid_lines = _split_valid_invalid(
        affected.judged(SALES_ORDER_LINE, lines, {SALES_ORDER.name: valid_orders})
    )

    def compute_changes(
        table: StoredTable, desired: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return materialize(
            changed_rows(
                rebind_to_session(table.read(order_filter), affected.book.spark),
                desired,
                key,
            )
        )

    order_table = warehouse.table(SALES_ORDER.name)
    other_targets = [
        (warehouse.table(SALES_ORDER_LINE.name), valid_lines, LINE_KEY),
        (warehouse.quarantine(SALES_ORDER.name), invalid_orders, _ORDER_KEY),
        (warehouse.quarantine(SALES_ORDER_LINE.name), invalid_lines, LINE_KEY),
        (
            warehouse.table(MISMATCHES),
            find_total_mismatches(valid_orders, line_sums(valid_lines)),
            _ORDER_KEY,
        ),
    ]
    targets = [(order_table, valid_orders, _ORDER_KEY), *other_targets]
    order_changes, *other_changes = run_concurrently(
        book.spark, [partial(compute_changes, *target) for target in targets]
    )
    # Upsert orders before their lines and delete them afterwards, so readers never see orphaned lines.
    _apply_changes(order_table, order_changes.filter(~F.col(WITHDRAWN)), _ORDER_KEY)
    for (table, _, key), changes in zip(other_targets, other_changes):
        _apply_changes(table, changes, key)
    _apply_changes(order_table, order_changes.filter(WITHDRAWN), _ORDER_KEY)


def _split_valid_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    validated = materialize(validated)
    is_valid = F.col("broken_rules").isNull()
    return validated.filter(is_valid).drop("broken_rules"), validated.filter(~is_valid)


def _apply_changes(table: StoredTable, changes: DataFrame, key: Sequence[str]) -> None:
    if not changes.isEmpty():
        table.upsert(changes, key, WITHDRAWN)
