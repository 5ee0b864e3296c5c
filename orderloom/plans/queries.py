"""Preconfigured nightly run that reads a folder of source tables and writes to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.curated.queries import LOADED_AT
from orderloom.plans.nightly import run_nightly
from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse


def nightly_run(spark: SparkSession, path: str) -> DataFrame:
    """Run the load, validation, reconciliation, report and export steps, and return each step's row count."""
    return run_nightly(
        OrderBook.from_parquet(spark, path),
        Warehouse.scratch(spark),
        REPORT_TIME,
        LOADED_AT,
    )
