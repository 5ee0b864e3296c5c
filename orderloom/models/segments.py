"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    is_before,
    days_crossed,
    resolve_report_time,
    timestamp,
)
from orderloom.functions.money import MONEY_SUM
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook


def customer_segments(
    book: OrderBook, as_of: datetime | None = None, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster accounts that ordered before ``as_of`` using k-means on standardised, log-transformed RFM features.

    Segments are numbered by ascending centroid spend, so the numbers are comparable across runs.
    """
    as_of = resolve_report_time(book.spark, as_of)
    customers = checkpoint(
        book.orders.filter(is_before("order_date", as_of))
        .groupBy("customer_id")
        .agg(
            days_crossed(F.max("order_date"), timestamp(as_of)).alias("recency_days"),
            F.count("*").alias("orders"),
            F.sum("total_due").cast(MONEY_SUM).alias("spend"),
        )
        .join(book.accounts, "customer_id", "left_semi")
    )
    log_features = F.array(
        F.log1p(F.greatest("spend", F.lit(0))),
        F.log1p("orders"),
        F.log1p("recency_days"),
    )
    # Cap the number of segments at the number of distinct feature vectors.
    num_segments = len(customers.select(log_features).distinct().take(num_segments))
    if num_segments < 2:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn("logarithms", array_to_vector(log_features))
    features_df = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    clusters_by_spend = sorted(
        enumerate(model.clusterCenters()),
        key=lambda indexed_center: indexed_center[1][0],
    )
    segment = (
        F.array_position(
            F.lit([cluster for cluster, _ in clusters_by_spend]), F.col("prediction")
        )
        - 1
    )
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
