"""Entry points that run each streaming job to completion on a source directory and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import feed, fulfilment, orders
from orderloom.streaming.runner import StreamRunner


def stream_line_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Return the validation result for each line feed entry."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    feed.start_line_ingest(runner).awaitTermination()
    return feed.read_ingest_verdicts(runner.warehouse)


def stream_line_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest version of each order line in the feed."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    feed.start_line_upsert(runner).awaitTermination()
    return runner.warehouse.table(feed.LATEST_LINES_TABLE).read()


def stream_exception_trend(spark: SparkSession, path: str) -> DataFrame:
    """Return the daily exception trend over the full history."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    fulfilment.start_exception_trend(runner).awaitTermination()
    return runner.warehouse.table(fulfilment.EXCEPTION_TREND_TABLE).read()


def stream_ready_orders(spark: SparkSession, path: str) -> DataFrame:
    """Return the orders that are ready to ship after all headers and lines are processed."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    fulfilment.start_ready_orders(runner).awaitTermination()
    return runner.warehouse.table(fulfilment.READY_ORDERS_TABLE).read()


def stream_orders_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the orders that still had no line an hour after their header was recorded."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    fulfilment.start_line_alerts(runner).awaitTermination()
    return fulfilment.line_alerts(runner.warehouse)


def stream_conversion_gap(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's last order dates and whether it is in the conversion gap."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    orders.start_customer_activity(runner, REPORT_TIME).awaitTermination()
    return orders.conversion_state(runner)


def stream_rolling_order_volume(spark: SparkSession, path: str) -> DataFrame:
    """Return order count and value per channel over a 24-hour window that slides hourly."""
    runner = StreamRunner(path, Warehouse.scratch(spark))
    orders.start_rolling_order_volume(runner).awaitTermination()
    return runner.warehouse.table(orders.ORDER_VOLUME_TABLE).read()
