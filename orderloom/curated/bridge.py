"""Exact monthly reconciliation of billed revenue to the curated line table."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.curated.derive import with_line_amount
from orderloom.curated.overlay import Overlay
from orderloom.curated.specs import LINE_KEY, SALES_ORDER, SALES_ORDER_LINE
from orderloom.functions.clock import month_of
from orderloom.functions.money import net_amount, total
from orderloom.operators.joins import with_presence
from orderloom.operators.ordered import with_running_totals
from orderloom.session import materialize
from orderloom.sizing import rebind_to_session


class ReconciliationError(ValueError):
    """The curated tables do not reconcile with the source, so the load cannot be signed off."""


def build_revenue_bridge(overlay: Overlay) -> DataFrame:
    """Break each month's billed total into seven components. Raises unless they sum to it exactly.

    Rejected orders are deducted first. Loaded orders are then adjusted for tax and freight, the header-to-line
    variance, the discount cap, rejected lines and rate rounding. The remainder must equal the curated total.
    """
    is_loaded = F.col("is_loaded")
    tax_and_freight = F.col("tax_amt") + F.col("freight")
    book = overlay.book.sized()
    headers = with_presence(
        book.orders, overlay.table(SALES_ORDER).read().select("order_id"), "is_loaded"
    )
    orders = headers.join(
        _aggregate_line_variances(book.lines, overlay.table(SALES_ORDER_LINE).read()),
        "order_id",
        "left",
    )
    # Each component's aggregate and the decimal scale needed to represent it exactly.
    components = {
        "rejected_order_amount": (total("total_due", ~is_loaded), 4),
        "tax_and_freight": (total(tax_and_freight, is_loaded), 4),
        "header_gap": (
            total(
                F.col("total_due") - tax_and_freight - F.coalesce("billed", F.lit(0)),
                is_loaded,
            ),
            6,
        ),
        "repricing": (total("repricing", is_loaded), 6),
        "rejected_line_amount": (total("rejected", is_loaded), 4),
        "rate_rounding": (total("rounding", is_loaded), 7),
        "curated_total": (total("stored", is_loaded), 7),
    }
    amounts = {"billed_total": (total("total_due"), 4), **components}
    bridge = materialize(
        orders.groupBy(month_of("order_date").alias("order_month")).agg(
            *[
                amount.cast(f"decimal(38,{scale})").alias(name)
                for name, (amount, scale) in amounts.items()
            ]
        )
    )
    # Reduce the precision so that the additions preserve a scale of 7.
    billed, *component_amounts = (F.col(name).cast("decimal(31,7)") for name in amounts)
    if (
        unbalanced_months := bridge.filter(
            billed != reduce(operator.add, component_amounts)
        )
        .select("order_month")
        .collect()
    ):
        raise ReconciliationError(
            f"These months do not balance: {', '.join(sorted(str(month) for (month,) in unbalanced_months))}."
        )
    return rebind_to_session(bridge, overlay.book.spark)


def _aggregate_line_variances(
    source_lines: DataFrame, curated_lines: DataFrame
) -> DataFrame:
    """Aggregate source amounts, curated amounts and their variances per order.

    Uses a union instead of a join, so one shuffle on the order id covers line numbering, matching and aggregation.
    """
    # Curated lines add 0 to the running count, so their sort position does not affect the numbering.
    curated_lines = curated_lines.selectExpr(
        *LINE_KEY, "line_amount AS stored", "line_number AS detail_id", "0 AS number"
    )
    all_lines = source_lines.withColumn("number", F.lit(1)).unionByName(
        curated_lines, allowMissingColumns=True
    )
    is_stored = F.col("is_stored")
    return (
        with_running_totals(
            all_lines, ["order_id"], ["detail_id"], {"number": "number"}
        )
        .withColumn("line_number", F.coalesce("line_number", "number"))
        .withColumn(
            "is_stored", F.count("stored").over(Window.partitionBy(*LINE_KEY)) > 0
        )
        .transform(with_line_amount)
        .groupBy("order_id")
        .agg(
            F.sum("line_total").alias("billed"),
            F.sum(F.col("line_total") - net_amount()).alias("repricing"),
            total(net_amount(), ~is_stored).alias("rejected"),
            total(net_amount() - F.col("line_amount"), is_stored).alias("rounding"),
            F.sum("stored").alias("stored"),
        )
    )
