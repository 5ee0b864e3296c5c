"""Order channel and status labels, and order line predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Online and trade channel codes.
ONLINE_CHANNEL = "AWD"
TRADE_CHANNEL = "B2B"

# Order statuses and their descriptions.
STATUS_NAMES = {
    1: "InProcess",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
}
OPEN_STATUSES = (1, 2, 3)
REJECTED = 4
SHIPPED = 5


def channel() -> Column:
    """Return the channel code. A false or null ``online_flag`` maps to the trade channel."""
    return F.when(F.col("online_flag"), ONLINE_CHANNEL).otherwise(TRADE_CHANNEL)


def status_description() -> Column:
    """Return the status label, or ``Unknown`` for a null or unrecognized status."""
    labels = [
        F.when(F.col("status") == status, name) for status, name in STATUS_NAMES.items()
    ]
    return F.coalesce(*labels, F.lit("Unknown"))


def is_billable() -> Column:
    """Return whether a line has both a positive quantity and a positive price."""
    return (F.col("order_qty") > 0) & (F.col("unit_price") > 0)


def is_unpriced() -> Column:
    """Return whether a line's price is zero or negative."""
    return F.col("unit_price") <= 0
