"""Find and remove orphaned source rows, and cascade order deletes to their lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import with_presence
from orderloom.quality.governed import delete_rows
from orderloom.quality.quarantine import stage_split
from orderloom.quality.rules import ForeignKey
from orderloom.quality.violations import RuleViolationError, orphans, validate
from orderloom.sources.order_book import OrderBook
from orderloom.sources.schemas import get_source_key
from orderloom.sources.tables import StoredTable
from orderloom.sources.warehouse import Warehouse

ORDER_CUSTOMER = ForeignKey("FK_Customer", ("customer_id",), "customer_account")
LINE_ORDER = ForeignKey("FK_Order", ("order_id",), "order_header")
LINE_PRODUCT = ForeignKey("FK_Product", ("product_id",), "product")

# Every foreign key between the source tables, by child table.
SOURCE_FOREIGN_KEYS = {
    "order_header": (
        ORDER_CUSTOMER,
        ForeignKey("FK_Territory", ("territory_id",), "sales_territory"),
        ForeignKey(
            "FK_Address", ("ship_to_address_id",), "ship_address", ("address_id",)
        ),
    ),
    "order_detail": (
        LINE_ORDER,
        LINE_PRODUCT,
        ForeignKey("FK_Offer", ("special_offer_id",), "special_offer"),
    ),
    "customer_account": (
        ForeignKey("FK_Person", ("person_id",), "person"),
        ForeignKey("FK_Store", ("store_id",), "retail_store"),
        ForeignKey("FK_Territory", ("territory_id",), "sales_territory"),
    ),
    "product": (
        ForeignKey("FK_Subcategory", ("subcategory_id",), "product_subcategory"),
    ),
    "ship_address": (ForeignKey("FK_State", ("state_province_id",), "state_province"),),
}


def source_orphans(book: OrderBook) -> DataFrame:
    """Return one row per source row and violated foreign key."""
    orphan_dfs = [
        orphans(book.table(child), rule, book.table(rule.parent)).select(
            F.lit(child).alias("child_table"),
            F.lit(rule.columns[0]).alias("child_column"),
            F.col(get_source_key(child)).alias("child_id"),
            F.col(rule.columns[0]).alias("missing_key"),
        )
        for child, rules in SOURCE_FOREIGN_KEYS.items()
        for rule in rules
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)


def repair_orphans(book: OrderBook, warehouse: Warehouse) -> DataFrame:
    """Write the orders and lines with orphans removed, and list each removed row with its reason.

    Orders without an account are removed first, cascading to their lines. Removed rows are quarantined with all
    their columns. The three foreign keys are revalidated on the staged rows before anything is published.
    """
    orders = with_presence(
        book.orders,
        book.accounts.select("customer_id"),
        "has_account",
        book.hot_customers,
    )
    orders = _with_reason(
        orders, {"customer_absent": (~F.col("has_account"), "customer_id")}
    )
    order_split = stage_split(
        warehouse, "order_header", orders.drop("has_account"), "reason", "missing_key"
    )

    order_flags = order_split.kept.select(
        "order_id", F.lit(True).alias("order_kept")
    ).unionByName(
        order_split.set_aside.select("order_id", F.lit(False).alias("order_kept"))
    )
    lines = with_presence(
        book.lines, book.products.select("product_id"), "has_product", book.hot_products
    )
    line_reasons = {
        "order_absent": (F.col("order_kept").isNull(), "order_id"),
        "order_removed": (~F.col("order_kept"), "order_id"),
        "product_absent": (~F.col("has_product"), "product_id"),
    }
    lines = _with_reason(lines.join(order_flags, "order_id", "left"), line_reasons)
    lines = lines.select(*book.lines.columns, "reason", "missing_key")
    line_split = stage_split(warehouse, "order_detail", lines, "reason", "missing_key")

    repaired = book.replacing(
        order_header=order_split.kept, order_detail=line_split.kept
    )
    violations = validate(repaired.orders, [ORDER_CUSTOMER], repaired.table).broken
    violations |= validate(
        repaired.lines, [LINE_ORDER, LINE_PRODUCT], repaired.table
    ).broken
    if violations:
        raise RuleViolationError("The repaired order book", violations)

    removed = []
    for split in (order_split, line_split):
        split.publish()
        row_id = F.col(get_source_key(split.name)).alias("row_id")
        removed.append(
            split.set_aside.select(
                F.lit(split.name).alias("table_name"), row_id, "reason", "missing_key"
            )
        )
    return reduce(DataFrame.unionByName, removed)


def delete_orders(orders: StoredTable, lines: StoredTable, condition: Column) -> None:
    """Delete the orders where ``condition`` is true, cascading to their lines.

    Lines are deleted first, so an interrupted run leaves no orphans and a rerun completes the delete.
    """
    ids_to_delete = orders.read().filter(condition).select("order_id")
    staged = lines.stage_without(
        lambda df: with_presence(df, ids_to_delete, "_doomed"), "_doomed"
    )
    lines.publish(staged, **lines.notes())
    delete_rows(orders, condition)


def _with_reason(df: DataFrame, reasons: Mapping[str, tuple[Column, str]]) -> DataFrame:
    """Add the first ``reason`` whose condition is true, and the value of its key column as ``missing_key``."""
    return df.withColumns(
        {
            "reason": F.coalesce(
                *[
                    F.when(condition, reason)
                    for reason, (condition, _) in reasons.items()
                ]
            ),
            "missing_key": F.coalesce(
                *[
                    F.when(condition, F.col(column))
                    for condition, column in reasons.values()
                ]
            ),
        }
    )
