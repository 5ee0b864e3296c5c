"""Streaming jobs over order headers: customer conversion state and rolling order volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import is_before, resolve_report_time, timestamp
from orderloom.functions.money import MONEY_SUM
from orderloom.functions.orders import channel
from orderloom.reports.customers import GAP_WINDOW
from orderloom.streaming.runner import StreamRunner

CUSTOMER_ACTIVITY_TABLE = "customer_activity"
ORDER_VOLUME_TABLE = "rolling_order_volume"

_HOUR = timedelta(hours=1)

# A year has under 18,000 hourly totals regardless of order volume, so a few state store partitions are enough.
_HOURLY_STATE_PARTITIONS = 8


def start_customer_activity(
    runner: StreamRunner, as_of: datetime | None = None
) -> StreamingQuery:
    """Start a query that maintains each customer's order count, last order date and last online order date.

    If ``as_of`` is set, only orders before it count towards the last online order date. The streaming state
    depends on ``as_of``, so it must not change when the job is resumed.
    """
    table = runner.warehouse.table(CUSTOMER_ACTIVITY_TABLE)
    as_of_iso = as_of and as_of.isoformat()
    if table.notes().get("as_of", as_of_iso) != as_of_iso:
        raise ValueError(
            f"{CUSTOMER_ACTIVITY_TABLE} was started with as_of {table.notes()['as_of']}."
        )
    is_eligible_online_order = F.col("online_flag") & (
        is_before("order_date", as_of) if as_of else F.lit(True)
    )
    activity = (
        runner.read("order_header")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.max("order_date").alias("last_order_date"),
            F.max(F.when(is_eligible_online_order, F.col("order_date"))).alias(
                "last_online_date"
            ),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["customer_id"], as_of=as_of_iso)

    return runner.start(CUSTOMER_ACTIVITY_TABLE, activity, "update", write_batch)


def conversion_state(runner: StreamRunner) -> DataFrame:
    """Return each account's stored activity and conversion gap flag at the job's ``as_of`` (default: now)."""
    table = runner.warehouse.table(CUSTOMER_ACTIVITY_TABLE)
    as_of_iso = table.notes().get("as_of")
    cutoff = timestamp(
        resolve_report_time(
            table.spark, as_of_iso and datetime.fromisoformat(as_of_iso)
        )
        - GAP_WINDOW
    )
    return (
        runner.static_tables()
        .accounts.select("customer_id")
        .join(table.read(), "customer_id", "left")
        .fillna(0, "orders")
        .withColumn(
            "in_gap", F.coalesce(F.col("last_online_date") < cutoff, F.lit(True))
        )
    )


def start_rolling_order_volume(runner: StreamRunner, hours: int = 24) -> StreamingQuery:
    """Start a query that maintains order count and value per channel over a window of ``hours``, sliding hourly.

    The state holds one row per hour and channel. These aggregates, not the raw orders, are exploded into windows.
    """
    runner = runner.with_partitions(_HOURLY_STATE_PARTITIONS)
    table = runner.warehouse.table(ORDER_VOLUME_TABLE)
    hourly_totals = (
        runner.read("order_header")
        .groupBy(F.window("order_date", "1 hour"), channel().alias("channel"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_due").alias("due"),
            F.max("total_due").alias("largest"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        window_ends = F.sequence(
            "window.end", F.col("window.start") + hours * _HOUR, F.lit(_HOUR)
        )
        table.replace(
            batch_df.withColumn("window_end", F.explode(window_ends))
            .groupBy("window_end", "channel")
            .agg(
                F.sum("orders").alias("orders"),
                F.sum("due").cast(MONEY_SUM).alias("total_due"),
                F.max("largest").alias("max_total_due"),
            )
        )

    return runner.start(ORDER_VOLUME_TABLE, hourly_totals, "complete", write_batch)
