"""Add new check constraints to the loaded order and line tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import with_presence
from orderloom.quality.governed import GovernedTable
from orderloom.quality.quarantine import stage_split
from orderloom.quality.rules import Check
from orderloom.quality.violations import with_broken_rules
from orderloom.session import run_concurrently
from orderloom.sources.warehouse import Warehouse

# Quarantine reason recorded for a line whose parent order was quarantined.
ORDER_FK_RULE = "FK_Order"


def enforce_check_constraints(
    warehouse: Warehouse,
    orders: GovernedTable,
    order_checks: Sequence[Check],
    lines: GovernedTable,
    line_checks: Sequence[Check],
) -> DataFrame:
    """Try to add check constraints to the tables, quarantine any violating rows, and retry.

    Quarantining an order cascades to its lines. Returns each check's outcome for both attempts.
    """

    def try_add_constraints(attempt: int) -> DataFrame:
        actions = [
            lambda: orders.add_rules(*order_checks),
            lambda: lines.add_rules(*line_checks),
        ]
        return DataFrame.union(*run_concurrently(warehouse.spark, actions)).select(
            F.lit(attempt).alias("attempt"), "*"
        )

    first_results = try_add_constraints(1)
    if not first_results.filter(F.col("violations") > 0).isEmpty():
        checked_orders = with_broken_rules(orders.read(), order_checks, orders.parents)
        order_split = stage_split(
            warehouse, orders.declared.name, checked_orders, "broken_rules"
        )
        quarantined_ids = order_split.set_aside.select("order_id")
        checked_lines = with_presence(
            with_broken_rules(lines.read(), line_checks, lines.parents),
            quarantined_ids,
            "_lost",
        )
        reasons = F.nullif(
            F.concat_ws(",", F.when(F.col("_lost"), ORDER_FK_RULE), "broken_rules"),
            F.lit(""),
        )
        checked_lines = checked_lines.withColumn("broken_rules", reasons).drop("_lost")
        line_split = stage_split(
            warehouse, lines.declared.name, checked_lines, "broken_rules"
        )
        for split in (line_split, order_split):
            split.publish_remainder()
    return first_results.union(try_add_constraints(2))
