"""Propagate line corrections from the feed to curated order totals and promo rates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.curated.feed import prepare_line_upserts
from orderloom.curated.incremental import make_order_filter
from orderloom.curated.specs import LINE_KEY, SALES_ORDER
from orderloom.functions.clock import resolve_load_time, timestamp
from orderloom.functions.money import cap_discount, mean_rate
from orderloom.quality.governed import GovernedTable
from orderloom.session import materialize
from orderloom.sources.warehouse import Warehouse

RESTATEMENTS = "order_restatement"

_LOG_COLUMNS = [
    "order_id",
    "inserted_lines",
    "updated_lines",
    "old_total_due",
    "total_due",
    "old_promo_rate",
    "promo_rate",
]


def restate_orders(
    warehouse: Warehouse,
    lines: GovernedTable,
    feed: DataFrame,
    restated_at: datetime | None = None,
) -> DataFrame:
    """Merge the feed into ``lines``, recompute the affected stored orders, and log and return the restatements.

    Values are recomputed over all of an order's lines and are null on overflow. Lines are written last, so a retry
    after an interruption detects the same corrections and no restatement is lost. A rerun after success finds none.
    """
    restated_at = resolve_load_time(restated_at)
    orders = warehouse.table(SALES_ORDER.name)
    changes = prepare_line_upserts(
        lines, warehouse.quarantine("line_feed"), feed, restated_at
    )
    order_filter = make_order_filter(changes)
    unchanged = lines.stored.read(order_filter).join(changes, LINE_KEY, "left_anti")
    restated = materialize(
        orders.read(order_filter)
        .withColumnsRenamed(
            {"total_due": "old_total_due", "promo_rate": "old_promo_rate"}
        )
        .join(
            _compute_order_values(
                unchanged.unionByName(changes, allowMissingColumns=True)
            ),
            "order_id",
        )
        .withColumn("updated_at", F.greatest("created_at", timestamp(restated_at)))
    )
    if not changes.isEmpty():
        log_entries = restated.select(
            *_LOG_COLUMNS, timestamp(restated_at).alias("restated_at")
        )
        warehouse.table(RESTATEMENTS).append(log_entries)
        orders.upsert(restated.select(SALES_ORDER.columns), ["order_id"])
        lines.stored.upsert(changes.drop("merge_action"), LINE_KEY)
    return restated.select(_LOG_COLUMNS)


def _compute_order_values(lines: DataFrame) -> DataFrame:
    gross = F.col("quantity") * F.col("unit_price")
    order_values = lines.groupBy("order_id").agg(
        *[
            F.count_if(F.col("merge_action") == action).alias(f"{action}_lines")
            for action in ("inserted", "updated")
        ],
        F.sum(F.round("line_amount", 4)).alias("total_due"),
        cap_discount(
            mean_rate(F.sum(gross * F.col("discount_rate")), F.sum(gross))
        ).alias("promo_rate"),
    )
    return SALES_ORDER.conform(order_values)
