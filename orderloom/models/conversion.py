"""Predict conversion propensity for customers in the conversion gap."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import Period, is_before
from orderloom.models.scoring import (
    feature_array,
    fit_probability_model,
    order_age,
    with_snapshots,
)
from orderloom.operators.joins import with_presence
from orderloom.reports.customers import GAP_WINDOW
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook


def conversion_propensity(
    book: OrderBook, cutoff: datetime, num_snapshots: int = 3
) -> DataFrame:
    """Predict the probability that each account in the conversion gap at ``cutoff`` orders online within 30 days.

    The model trains on the accounts that were in the gap at each of ``num_snapshots`` earlier monthly snapshots.
    """
    features_df = checkpoint(_build_gap_account_features(book, cutoff, num_snapshots))
    score = fit_probability_model(features_df.filter(F.col("days_back") > 0))
    scored = features_df.filter(F.col("days_back") == 0).select(
        "customer_id", score.alias("score")
    )
    conversions = book.orders.filter(
        F.col("online_flag") & Period(cutoff, cutoff + GAP_WINDOW).holds("order_date")
    )
    return with_presence(
        scored, conversions.select("customer_id").distinct(), "converted"
    )


def _build_gap_account_features(
    book: OrderBook, cutoff: datetime, num_snapshots: int
) -> DataFrame:
    age = F.col("age") - F.col("days_back")
    is_online = F.col("online_flag")
    orders = book.orders.filter(is_before("order_date", cutoff)).withColumn(
        "age", order_age(cutoff)
    )
    history = (
        with_snapshots(orders, GAP_WINDOW.days, num_snapshots)
        .groupBy("customer_id", "days_back")
        .agg(
            F.count_if(is_online & age.between(-GAP_WINDOW.days, -1)).alias(
                "online_next_month"
            ),
            F.count_if(is_online & age.between(0, GAP_WINDOW.days - 1)).alias(
                "online_last_month"
            ),
            F.count_if(is_online & age.between(0, 90)).alias("online_last_quarter"),
            F.count_if(~is_online & age.between(0, 90)).alias("trade_last_quarter"),
            F.count_if(is_online & (age >= 0)).alias("online_orders"),
            F.count_if(~is_online & (age >= 0)).alias("trade_orders"),
            F.min(F.when(age >= 0, age)).alias("recency"),
            F.max(F.when(age >= 0, age)).alias("tenure"),
        )
    )
    order_count = F.col("online_orders") + F.col("trade_orders")
    features = {
        "online_orders": F.log1p("online_orders"),
        "trade_orders": F.log1p("trade_orders"),
        "online_last_quarter": F.log1p("online_last_quarter"),
        "trade_last_quarter": F.log1p("trade_last_quarter"),
        "has_ordered": order_count > 0,
        "has_ordered_online": F.col("online_orders") > 0,
        "recency": F.log1p("recency"),
        "tenure": F.log1p("tenure"),
        "orders_missed_at_usual_pace": F.log1p(
            F.col("recency") * order_count / (F.col("tenure") + GAP_WINDOW.days)
        ),
        "has_person": F.col("person_id").isNotNull(),
        "has_store": F.col("store_id").isNotNull(),
    }
    return (
        with_snapshots(book.accounts, GAP_WINDOW.days, num_snapshots)
        .join(history, ["customer_id", "days_back"], "left")
        .fillna(0, ["online_next_month", "online_last_month"])
        .filter(F.col("online_last_month") == 0)
        .select(
            "customer_id",
            "days_back",
            feature_array(features),
            (F.col("online_next_month") > 0).alias("label"),
        )
    )
