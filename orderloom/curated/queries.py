"""Predefined jobs that load a directory of source tables into a scratch warehouse and return the results."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.curated import (
    backfill,
    bridge,
    derive,
    feed,
    hardening,
    history,
    incremental,
    ledger,
    reconcile,
    replay,
    restate,
    staging,
)
from orderloom.curated.overlay import (
    ACCESS_PATHS,
    LoadRejectedError,
    Overlay,
    resolve_source_parents,
)
from orderloom.curated.specs import (
    CURATED_TABLES,
    LINE_KEY,
    SALES_ORDER,
    SALES_ORDER_LINE,
)
from orderloom.functions.clock import is_before
from orderloom.functions.money import MONEY_SUM, gross_amount, net_amount, total
from orderloom.quality.governed import GovernedTable
from orderloom.quality.rules import TableSpec
from orderloom.sizing import rebind_to_session
from orderloom.sources import layout
from orderloom.sources.literals import create_literal_df
from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED_AT = datetime(2014, 7, 7)
FIRST_LOADED_AT = datetime(2014, 6, 30)
RESTATED_AT = datetime(2014, 7, 8)
REPLAY_CUTOFFS = (
    datetime(2014, 6, 15),
    datetime(2014, 6, 29),
    datetime(2014, 7, 1),
    None,
)
WINDOW = staging.LoadWindow(date(2014, 2, 11), date(2014, 2, 28), online=True)


def overlay_create_empty(spark: SparkSession, path: str) -> DataFrame:
    """Create the four empty curated tables and describe their stored schemas."""
    overlay = _create_scratch_overlay(spark, path)
    overlay.create_empty()

    def describe_table(spec: TableSpec) -> DataFrame:
        df = overlay.table(spec).read()
        columns = [
            (spec.name, name, position, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ]
        schema = "table_name string, column_name string, column_position int, data_type string"
        return create_literal_df(spark, columns, schema).withColumn(
            "row_count", df.agg(F.count("*")).scalar()
        )

    return _union_all(describe_table(spec) for spec in CURATED_TABLES)


def overlay_full_load(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the curated tables, and count the rows that were loaded and quarantined."""
    overlay = _create_scratch_overlay(spark, path)
    overlay.load_full(LOADED_AT)

    def count_rows(name: str) -> DataFrame:
        rejected = overlay.warehouse.quarantine(name).read().agg(F.count("*")).scalar()
        loaded = (
            overlay.warehouse.table(name).read().agg(F.count("*").alias("rows_loaded"))
        )
        return loaded.select(
            F.lit(name).alias("table_name"),
            "rows_loaded",
            rejected.alias("rows_rejected"),
        )

    return _union_all(count_rows(spec.name) for spec in CURATED_TABLES)


def overlay_strict_load(spark: SparkSession, path: str) -> DataFrame:
    """Attempt an all-or-nothing load, and count each table's candidate, invalid and written rows."""
    try:
        tallies, succeeded = (
            _create_scratch_overlay(spark, path).load_strict(LOADED_AT),
            True,
        )
    except LoadRejectedError as error:
        log.warning("Nothing was written. %s", error)
        tallies, succeeded = error.tallies, False
    counts = [
        (name, tally.rows, tally.bad_rows, tally.rows if succeeded else 0)
        for name, tally in tallies.items()
    ]
    return create_literal_df(
        spark,
        counts,
        "table_name string, candidate_rows bigint, bad_rows bigint, rows_written bigint",
    )


def overlay_window_load(spark: SparkSession, path: str) -> DataFrame:
    """Load one window of online orders, and return summary metrics for the four stored tables."""
    overlay = _create_scratch_overlay(spark, path)
    overlay.load_window(WINDOW, LOADED_AT)
    null_col = F.lit(None)
    metrics = {
        "customer": (total("awd_flag"), null_col),
        "product": (total("awd_eligible"), null_col),
        "sales_order": (null_col, total("total_due")),
        "sales_order_line": (null_col, total("line_amount_net")),
    }
    return _union_all(
        overlay.warehouse.table(name)
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            flagged_count.cast("bigint").alias("flagged_rows"),
            net_total.cast(MONEY_SUM).alias("net_amount"),
        )
        for name, (flagged_count, net_total) in metrics.items()
    )


def overlay_constraint_status(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated tables without validation, revalidate them, and report the status of all 21 rules."""
    overlay = _create_scratch_overlay(spark, path)
    overlay.load_unchecked(LOADED_AT)
    return overlay.revalidate()


def overlay_access_paths(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated tables with all five access paths, and aggregate each path by its leading sort column."""
    overlay = _create_scratch_overlay(spark, path)
    overlay.load_full(LOADED_AT, all_paths=True)
    amount_columns = {
        SALES_ORDER.name: "total_due",
        SALES_ORDER_LINE.name: "line_amount",
    }
    return _union_all(
        overlay.read_by(name)
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(amount_columns[spec.name]).cast("decimal(38,7)").alias("amount"),
        )
        .select(
            F.lit(name).alias("access_path"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "amount",
        )
        for name, (spec, (key, *_)) in ACCESS_PATHS.items()
    )


def curated_sql_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated tables, register them as SQL views, and query each customer's order and line totals."""
    overlay = _create_loaded_overlay(spark, path)
    overlay.publish_to_sql()
    return ledger.run_sized_sql(overlay.book, ledger.CUSTOMER_LEDGER)


def curated_sql_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated tables, register them as SQL views, and query the 20 largest header/line total mismatches."""
    overlay = _create_loaded_overlay(spark, path)
    overlay.publish_to_sql()
    return ledger.run_sized_sql(overlay.book, ledger.LARGEST_MISMATCHES)


def billed_to_curated_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated tables, and reconcile billed revenue to curated revenue by month."""
    return bridge.build_revenue_bridge(_create_loaded_overlay(spark, path))


def quarantine_replay(spark: SparkSession, path: str) -> DataFrame:
    """Replay late-arriving orders over four incremental loads, and summarize their load outcomes."""
    overlay = _create_scratch_overlay(spark, path)
    status_snapshots = []
    for until in REPLAY_CUTOFFS:
        replay.replay_late_rows(overlay, until, loaded_at=until or LOADED_AT)
        status_snapshots.append(replay.get_order_load_status(overlay.warehouse))
    return replay.summarize_replay_outcomes(overlay.warehouse, status_snapshots)


def restate_corrected_orders(spark: SparkSession, path: str) -> DataFrame:
    """Merge the feed into stored lines, and list the orders whose total and promo rate are restated by it."""
    book = OrderBook.from_parquet(spark, path).sized()
    warehouse = Warehouse.scratch(book.spark)
    orders, lines = (
        _get_governed_table(warehouse, book, spec)
        for spec in (SALES_ORDER, SALES_ORDER_LINE)
    )
    for table, df in zip(
        (orders, lines), derive.build_orders_and_lines(book, LOADED_AT)
    ):
        table.bulk_load(df)
    return rebind_to_session(
        restate.restate_orders(warehouse, lines, book.feed, RESTATED_AT), spark
    )


def add_rules_with_check(spark: SparkSession, path: str) -> DataFrame:
    """Load orders and lines without constraints, then add eight check constraints in two attempts."""
    book = OrderBook.from_parquet(spark, path)
    warehouse = Warehouse.scratch(spark)
    orders, lines = (
        _get_governed_table(warehouse, book, replace(spec, rules=()))
        for spec in (SALES_ORDER, SALES_ORDER_LINE)
    )
    orders_df, lines_df = derive.build_orders_and_lines(book, LOADED_AT)
    orders.bulk_load(orders_df)
    lines.bulk_load(derive.drop_orphan_lines(book, lines_df))
    order_checks = [
        SALES_ORDER.rule(name)
        for name in ("Channel", "Status", "TaxRegionLen", "NonNeg", "Timestamps")
    ]
    line_checks = [
        SALES_ORDER_LINE.rule(name)
        for name in ("LineNumberPos", "LineAmountNonNeg", "PromoCode_NoSpaces")
    ]
    return hardening.enforce_check_constraints(
        warehouse, orders, order_checks, lines, line_checks
    )


def line_version_history(spark: SparkSession, path: str) -> DataFrame:
    """Build the line history from feed entries received by the end of June, then merge in the later entries."""
    entries = OrderBook.from_parquet(spark, path).feed
    warehouse = Warehouse.scratch(spark)
    in_initial_load = is_before("received_at", FIRST_LOADED_AT)
    history.merge_line_history(warehouse, entries.filter(in_initial_load))
    history.merge_line_history(warehouse, entries.filter(~in_initial_load))
    return warehouse.table(history.LINE_HISTORY).read()


def load_sales_orders(spark: SparkSession, path: str) -> DataFrame:
    """Store the curated order table without validation."""
    orders = derive.build_sales_orders(OrderBook.from_parquet(spark, path), LOADED_AT)
    return Warehouse.scratch(spark).store(SALES_ORDER.name, SALES_ORDER.conform(orders))


def load_sales_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Store the curated lines whose order and product exist, without further validation."""
    book = OrderBook.from_parquet(spark, path)
    lines = derive.drop_orphan_lines(
        book, derive.build_sales_order_lines(book, LOADED_AT)
    )
    return Warehouse.scratch(spark).store(
        SALES_ORDER_LINE.name, SALES_ORDER_LINE.conform(lines)
    )


def stage_customers(spark: SparkSession, path: str) -> DataFrame:
    """Store every customer, flagging those with an order in the load window."""
    customers = staging.build_staged_customers(
        OrderBook.from_parquet(spark, path), WINDOW
    )
    return Warehouse.scratch(spark).store("staged_customer", customers)


def stage_products(spark: SparkSession, path: str) -> DataFrame:
    """Store every product with its category and an online sale eligibility flag."""
    products = staging.build_staged_products(OrderBook.from_parquet(spark, path))
    return Warehouse.scratch(spark).store("staged_product", products)


def stage_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Store the load window's lines with their gross amount, capped discount rate and net amount."""
    lines = staging.build_staged_lines(OrderBook.from_parquet(spark, path), WINDOW)
    return Warehouse.scratch(spark).store("staged_order_line", lines)


def stage_orders(spark: SparkSession, path: str) -> DataFrame:
    """Store the load window's orders with tax region, dominant product, promo rate and total."""
    orders = staging.build_staged_orders(OrderBook.from_parquet(spark, path), WINDOW)
    return Warehouse.scratch(spark).store("staged_order", orders)


def reconcile_order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the 20 curated orders whose total differs most from the sum of their line amounts."""
    return reconcile.get_largest_mismatches(
        reconcile.find_expected_mismatches(OrderBook.from_parquet(spark, path))
    )


def append_with_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Append online and then B2B orders with a subset of columns, using defaults for the rest."""
    book = OrderBook.from_parquet(spark, path)
    orders = _create_scratch_table(book, SALES_ORDER)
    orders.create()
    orders.disable(*SALES_ORDER.rule_names)
    insert_columns = ["total_due", "status", "order_date", "customer_id", "order_id"]
    orders.append(book.orders.filter("online_flag").select(insert_columns), LOADED_AT)
    b2b_orders = book.orders.filter("NOT online_flag").withColumn(
        "channel", F.lit("B2B")
    )
    orders.append(
        b2b_orders.select(*insert_columns, "territory_id", "channel"), LOADED_AT
    )
    return orders.read().drop(
        "status_desc", "tax_region", "sub_total", "tax_amt", "freight"
    )


def revalidate_line_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load all lines without validation, re-enable each rule that passes, and report every rule's status."""
    book = OrderBook.from_parquet(spark, path)
    lines = _create_scratch_table(book, SALES_ORDER_LINE)
    lines.bulk_load(derive.build_sales_order_lines(book, LOADED_AT))
    return lines.status(lines.revalidate()).drop("table_name", "rule_kind")


def checked_batch_append(spark: SparkSession, path: str) -> DataFrame:
    """Append the feed's batches to a table of all source lines, and report each batch's outcome."""
    book = OrderBook.from_parquet(spark, path)
    lines = _create_scratch_table(book, SALES_ORDER_LINE)
    lines.bulk_load(derive.assign_line_numbers(book.lines), LOADED_AT)
    return feed.append_batches(lines, book.feed, LOADED_AT)


def line_feed_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Upsert the feed into a table of all source lines, and return each line with its merge action."""
    book = OrderBook.from_parquet(spark, path)
    lines = _create_scratch_table(book, SALES_ORDER_LINE)
    lines.bulk_load(derive.assign_line_numbers(book.lines), LOADED_AT)
    actions = feed.merge_entries(
        lines, Warehouse.scratch(spark).quarantine("line_feed"), book.feed, LOADED_AT
    )
    merged = lines.read().join(actions, LINE_KEY, "left").fillna("kept", "merge_action")
    return merged.drop("promo_code", "created_at", "updated_at")


def incremental_order_merge(spark: SparkSession, path: str) -> DataFrame:
    """Load order totals as recorded by the end of June, then incrementally merge all later rows."""
    book = OrderBook.from_parquet(spark, path)
    table = Warehouse.scratch(spark).table("order_totals")
    incremental.merge_orders_incrementally(
        book, table, until=FIRST_LOADED_AT, loaded_at=FIRST_LOADED_AT
    )
    incremental.merge_orders_incrementally(book, table, loaded_at=LOADED_AT)
    return table.read()


def monthly_backfill_restart(spark: SparkSession, path: str) -> DataFrame:
    """Backfill the staged lines, stopping after one month and resuming, and aggregate the result by month."""
    book = OrderBook.from_parquet(spark, path)
    table = Warehouse.scratch(spark).table("staged_line_history")
    backfill.backfill_lines(book, table, stop_after=1)
    backfill.backfill_lines(book, table)
    return (
        table.read()
        .groupBy("order_month")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count("*").alias("line_count"),
            F.sum(gross_amount()).alias("amount_full"),
            F.sum(net_amount()).alias("amount_net"),
        )
    )


def cluster_orders_by_customer(spark: SparkSession, path: str) -> DataFrame:
    """Store the orders clustered by customer and date, and aggregate the stored table by customer."""
    orders = layout.cluster_by_layout(
        OrderBook.from_parquet(spark, path).orders, layout.BY_CUSTOMER, ["order_id"]
    )
    return (
        Warehouse.scratch(spark)
        .store("orders_by_customer", orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max_by("order_id", F.struct("order_date", "order_id")).alias(
                "last_order_id"
            ),
            F.sum("total_due").cast(MONEY_SUM).alias("total_due"),
        )
    )


def cluster_lines_by_product(spark: SparkSession, path: str) -> DataFrame:
    """Store the lines clustered by product in similarly sized files, and aggregate the stored table by product."""
    lines = layout.cluster_by_layout(
        OrderBook.from_parquet(spark, path).lines, layout.BY_PRODUCT, ["detail_id"]
    )
    return (
        Warehouse.scratch(spark)
        .store("lines_by_product", lines)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )


def cluster_sales_orders_by_promo(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated orders, recluster them by promo code and rate, and read them back."""
    book = OrderBook.from_parquet(spark, path)
    orders = _create_scratch_table(book, SALES_ORDER)
    orders.bulk_load(derive.build_sales_orders(book, LOADED_AT))
    orders.recluster(layout.BY_PROMO)
    return orders.read()


def _create_scratch_overlay(spark: SparkSession, path: str) -> Overlay:
    return Overlay(OrderBook.from_parquet(spark, path), Warehouse.scratch(spark))


def _create_loaded_overlay(spark: SparkSession, path: str) -> Overlay:
    overlay = _create_scratch_overlay(spark, path)
    overlay.load_full(LOADED_AT)
    return overlay


def _create_scratch_table(book: OrderBook, spec: TableSpec) -> GovernedTable:
    return _get_governed_table(Warehouse.scratch(book.spark), book, spec)


def _get_governed_table(
    warehouse: Warehouse, book: OrderBook, spec: TableSpec
) -> GovernedTable:
    return GovernedTable(spec, warehouse.table(spec.name), resolve_source_parents(book))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
