"""Predicates on a product's selling period. A null start or end date is treated as unbounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_retired(as_of: Column) -> Column:
    """Return whether the selling period ended at or before ``as_of``. Never null."""
    return F.col("sell_end_date").isNotNull() & (F.col("sell_end_date") <= as_of)


def is_on_sale(as_of: Column) -> Column:
    """Return whether the selling period has started and not yet ended at ``as_of``. Never null."""
    has_started = F.col("sell_start_date").isNull() | (
        F.col("sell_start_date") <= as_of
    )
    return has_started & ~is_retired(as_of)
