"""Preconfigured model runs on a folder of source tables, using 2014 cutoffs with known outcomes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import (
    conversion,
    demand,
    recommendations,
    rejection,
    segments,
    unsold,
)
from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.order_book import OrderBook

CAMPAIGN_TIME = datetime(2014, 6, 1, 12)


def conversion_propensity(spark: SparkSession, path: str) -> DataFrame:
    """Predict the probability that each customer in the conversion gap orders online within 30 days."""
    return conversion.conversion_propensity(
        OrderBook.from_parquet(spark, path), CAMPAIGN_TIME
    )


def order_rejection_risk(spark: SparkSession, path: str) -> DataFrame:
    """Predict the rejection probability of each shipped or rejected order placed since May."""
    book = OrderBook.from_parquet(spark, path)
    return rejection.order_rejection_risk(
        book, datetime(2014, 5, 1, 12), decided_only=True
    )


def unsold_product_risk(spark: SparkSession, path: str) -> DataFrame:
    """Predict the probability that each sellable product has no online sales in the next week."""
    return unsold.unsold_product_risk(
        OrderBook.from_parquet(spark, path), datetime(2014, 6, 24, 12)
    )


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.customer_segments(OrderBook.from_parquet(spark, path), REPORT_TIME)


def win_back_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Recommend five products for each past buyer in the conversion gap."""
    return recommendations.win_back_recommendations(
        OrderBook.from_parquet(spark, path), CAMPAIGN_TIME
    )


def category_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Return four weeks of forecast and actual daily online units per category."""
    return demand.category_demand_forecast(
        OrderBook.from_parquet(spark, path), date(2014, 5, 26)
    )
