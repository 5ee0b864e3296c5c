"""Predefined data quality checks, audits and repairs for a folder of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.curated.derive import build_sales_orders
from orderloom.curated.specs import LINE_KEY, SALES_ORDER, SALES_ORDER_LINE
from orderloom.functions.money import MONEY
from orderloom.functions.orders import REJECTED
from orderloom.quality import audits, repair, screening, violations
from orderloom.quality.governed import GovernedTable
from orderloom.quality.rules import Check, Field, TableSpec
from orderloom.session import run_concurrently
from orderloom.sources.literals import create_literal_df
from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse

# A landing table that accepts any raw line, as long as its order exists.
LANDED_LINES = TableSpec(
    "landed_line",
    (
        Field("order_id", "bigint", required=True),
        Field("product_id", "bigint"),
        Field("quantity", "bigint"),
        Field("unit_price", MONEY),
        Field("discount_rate", "decimal(8,4)"),
    ),
    (repair.LINE_ORDER,),
)


def primary_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """Find null and duplicate line keys among the feed entries."""
    entries = (
        OrderBook.from_parquet(spark, path)
        .feed.select("entry_id", "batch_id", *LINE_KEY)
        .distinct()
    )
    aggregations = (
        F.min("entry_id").alias("first_entry_id"),
        F.countDistinct("batch_id").alias("batches"),
    )
    return violations.key_violations(entries, LINE_KEY, *aggregations).select(
        "first_entry_id",
        *LINE_KEY,
        "violation",
        F.col("row_count").alias("entries"),
        "batches"
    )


def foreign_key_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Find all source rows that reference a missing parent row."""
    return repair.source_orphans(OrderBook.from_parquet(spark, path))


def order_check_violations(spark: SparkSession, path: str) -> DataFrame:
    """List the curated order table's check constraints that each derived order violates."""
    orders = build_sales_orders(OrderBook.from_parquet(spark, path))
    return violations.check_violations(orders, SALES_ORDER.rules_of(Check)).select(
        "order_id", "rule_name"
    )


def line_check_violations(spark: SparkSession, path: str) -> DataFrame:
    """List the curated line table's check constraints that each feed entry violates."""
    feed = OrderBook.from_parquet(spark, path).feed
    violations_df = violations.check_violations(feed, SALES_ORDER_LINE.rules_of(Check))
    return violations_df.select("entry_id", "rule_name", *LINE_KEY).distinct()


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    """Find feed values that violate the curated line table's column constraints."""
    violations_df = violations.column_violations(
        OrderBook.from_parquet(spark, path).feed, SALES_ORDER_LINE.fields
    )
    return violations_df.select(
        "entry_id", "column_name", "batch_id", "problem"
    ).distinct()


def foreign_key_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """Load the feed with the line-to-order foreign key disabled, then delete the orphans and revalidate the key.

    Returns the state of the table and of the key after each of the five steps.
    """
    book = OrderBook.from_parquet(spark, path)
    fk_name = repair.LINE_ORDER.name
    table = GovernedTable(
        LANDED_LINES, Warehouse.scratch(spark).table(LANDED_LINES.name), book.table
    )
    matched_lines = book.lines.join(
        book.orders, "order_id", "left_semi"
    ).withColumnsRenamed(
        {"order_qty": "quantity", "unit_price_discount": "discount_rate"}
    )
    table.stored.replace(
        LANDED_LINES.conform(matched_lines.select(LANDED_LINES.columns))
    )
    entries = book.feed.filter(F.col("order_id").isNotNull()).select(
        "entry_id", *LANDED_LINES.columns
    )
    states = []

    def record_step(action: str, tally: violations.Tally) -> None:
        flags = (fk_name in table.disabled_rules(), fk_name in table.untrusted_rules())
        states.append(
            (len(states) + 1, action, tally.rows, tally.violations[fk_name], *flags)
        )

    table.disable(fk_name)
    record_step("disable", table.check())
    table.append(entries.distinct().drop("entry_id"))
    record_step("append", table.check())
    record_step("revalidate", table.revalidate(fk_name))
    record_step("delete", table.delete_violations(fk_name))
    record_step("revalidate", table.revalidate(fk_name))
    schema = (
        "step_number int, action string, row_count bigint, orphan_count bigint, "
        "is_disabled boolean, is_not_trusted boolean"
    )
    return create_literal_df(spark, states, schema)


def repair_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Write the orders and lines with orphans removed, and list the removed rows."""
    return repair.repair_orphans(
        OrderBook.from_parquet(spark, path), Warehouse.scratch(spark)
    )


def delete_rejected_orders(spark: SparkSession, path: str) -> DataFrame:
    """Delete rejected orders and their lines from stored copies, and summarize the remaining rows per order."""
    book = OrderBook.from_parquet(spark, path)
    warehouse = Warehouse.scratch(spark)
    orders = warehouse.table("order_header")
    lines = warehouse.table("order_detail")
    run_concurrently(
        spark,
        [partial(orders.replace, book.orders), partial(lines.replace, book.lines)],
    )
    repair.delete_orders(orders, lines, F.col("status") == REJECTED)
    headers = orders.read().select(
        "order_id", F.lit(True).alias("has_header"), "status"
    )
    remaining_df = headers.join(audits.line_sums(lines.read()), "order_id", "full")
    return remaining_df.fillna({"has_header": False, "line_count": 0, "lines_total": 0})


def header_amount_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find orders whose billed amounts do not reconcile with their lines or with each other."""
    return audits.header_amount_audit(OrderBook.from_parquet(spark, path))


def late_arrival_audit(spark: SparkSession, path: str) -> DataFrame:
    """Return daily counts of orders and lines that arrived too late to be included in reports."""
    return audits.late_arrival_audit(OrderBook.from_parquet(spark, path))


def double_submitted_orders(spark: SparkSession, path: str) -> DataFrame:
    """Find orders that duplicate one placed by the same customer in the previous ten minutes."""
    return audits.double_submitted_orders(OrderBook.from_parquet(spark, path))


def price_outlier_lines(spark: SparkSession, path: str) -> DataFrame:
    """Find lines priced at ten times, or a tenth of, their product's median price."""
    return audits.price_outlier_lines(OrderBook.from_parquet(spark, path))


def orphan_line_reassignment(spark: SparkSession, path: str) -> DataFrame:
    """Find the most likely order for each line with an invalid order id."""
    return audits.orphan_line_reassignment(OrderBook.from_parquet(spark, path))


def key_profile(spark: SparkSession, path: str) -> DataFrame:
    """Profile the large tables' key columns: row count, null count, min, max and approximate distinct count."""
    return screening.key_profile(OrderBook.from_parquet(spark, path))


def orphan_screen(spark: SparkSession, path: str) -> DataFrame:
    """Find missing orders referenced by lines, without a row-level join of the two tables."""
    return screening.orphan_screen(OrderBook.from_parquet(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return a single row with the row counts of the four source tables that feed the curated tables."""
    book = OrderBook.from_parquet(spark, path)
    tables = {
        "customers": book.accounts,
        "products": book.products,
        "orders": book.orders,
        "lines": book.lines,
    }
    return screening.row_counts(tables)
