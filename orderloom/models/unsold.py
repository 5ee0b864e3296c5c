"""Predict which products will appear in next week's never-sold report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import Period, is_before, days_crossed, timestamp
from orderloom.functions.money import total
from orderloom.functions.products import is_on_sale, is_retired
from orderloom.models.scoring import (
    feature_array,
    fit_probability_model,
    order_age,
    with_snapshots,
)
from orderloom.operators.joins import with_presence
from orderloom.reports.catalog import ROLLING_WEEK
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook


def unsold_product_risk(
    book: OrderBook, cutoff: datetime, num_snapshots: int = 4
) -> DataFrame:
    """Predict the probability that each product sellable at ``cutoff`` has no online sales in the next seven days.

    The model trains on the products that were sellable at each of ``num_snapshots`` earlier weekly snapshots.
    """
    features_df = checkpoint(_build_product_features(book, cutoff, num_snapshots))
    score = fit_probability_model(features_df.filter(F.col("days_back") > 0))
    scored = features_df.filter(F.col("days_back") == 0).select(
        "product_id", score.alias("score")
    )
    next_week = book.narrowed(
        F.col("online_flag") & Period(cutoff, cutoff + ROLLING_WEEK).holds("order_date")
    )
    outcomes = with_presence(
        scored, next_week.lines.select("product_id").distinct(), "sold"
    )
    return outcomes.select("product_id", "score", (~F.col("sold")).alias("unsold"))


def _build_product_features(
    book: OrderBook, cutoff: datetime, num_snapshots: int
) -> DataFrame:
    age = F.col("age") - F.col("days_back")
    is_online = F.col("online_flag")
    orders = book.orders.filter(is_before("order_date", cutoff)).withColumn(
        "age", order_age(cutoff)
    )
    sales_filters = {
        "online_last_week": is_online & age.between(0, 6),
        "online_last_month": is_online & age.between(0, 27),
        "online_last_quarter": is_online & age.between(0, 90),
        "online_ever": is_online & (age >= 0),
        "trade_ever": ~is_online & (age >= 0),
    }
    # Every period is a whole number of weeks, so pre-aggregate lines by week before replicating them per snapshot.
    week_start = (F.floor(F.col("age") / ROLLING_WEEK.days) * ROLLING_WEEK.days).alias(
        "age"
    )
    weekly_counts = (
        book.lines.join(orders, "order_id")
        .groupBy("product_id", "online_flag", week_start)
        .count()
    )
    history = (
        with_snapshots(weekly_counts, ROLLING_WEEK.days, num_snapshots)
        .groupBy("product_id", "days_back")
        .agg(
            F.bool_or(is_online & age.between(-ROLLING_WEEK.days, -1)).alias(
                "sold_next_week"
            ),
            *[
                total("count", condition).alias(name)
                for name, condition in sales_filters.items()
            ],
        )
    )
    snapshot_time = timestamp(cutoff) - F.make_dt_interval("days_back")
    features = {
        **{name: F.log1p(name) for name in sales_filters},
        "days_listed": F.log1p(
            F.least(days_crossed(F.col("sell_start_date"), snapshot_time), F.lit(365))
        ),
        "retires_next_week": is_retired(snapshot_time + ROLLING_WEEK),
        "list_price": F.log1p(F.abs("list_price")),
    }
    is_unsold = ~F.col("sold_next_week").eqNullSafe(True)
    return (
        with_snapshots(book.products, ROLLING_WEEK.days, num_snapshots)
        .filter(is_on_sale(snapshot_time))
        .join(history, ["product_id", "days_back"], "left")
        .select(
            "product_id", "days_back", feature_array(features), is_unsold.alias("label")
        )
    )
