"""Predict rejection risk for new orders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import is_before
from orderloom.functions.money import DISCOUNT_CAP, amounts_within_tolerance
from orderloom.functions.orders import REJECTED, SHIPPED, is_unpriced
from orderloom.functions.products import is_retired
from orderloom.models.scoring import feature_array, fit_probability_model
from orderloom.operators.joins import salted_join
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook


def order_rejection_risk(
    book: OrderBook, cutoff: datetime, decided_only: bool = False
) -> DataFrame:
    """Predict the probability that each order placed at or after ``cutoff`` is rejected rather than shipped.

    The model trains on earlier orders that were rejected or shipped. ``rejected`` is null for orders with any
    other status; ``decided_only`` excludes those orders.
    """
    is_training = is_before("order_date", cutoff)
    is_decided = F.col("status").isin(REJECTED, SHIPPED)
    orders = book.orders.filter(
        is_decided if decided_only else is_decided | ~is_training
    )
    features_df = checkpoint(
        _with_features(book, orders).select(
            "order_id",
            "order_date",
            "features",
            F.when(is_decided, F.col("status") == REJECTED).alias("label"),
        )
    )
    score = fit_probability_model(features_df.filter(is_training))
    return features_df.filter(~is_training).select(
        "order_id", score.alias("score"), F.col("label").alias("rejected")
    )


def _with_features(book: OrderBook, orders: DataFrame) -> DataFrame:
    products = book.products.select("product_id", "sell_end_date", "list_price")
    line_stats = (
        salted_join(book.lines, products, "product_id", book.hot_products, "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("lines_total"),
            F.max("unit_price_discount").alias("deepest_discount"),
            F.min("sell_end_date").alias("sell_end_date"),
            F.bool_or(is_unpriced()).alias("unpriced_line"),
            F.bool_or(F.col("order_qty") <= 0).alias("empty_line"),
            F.bool_or(F.col("list_price").isNull()).alias("absent_product"),
        )
    )
    accounts = book.accounts.select(
        "customer_id", F.col("store_id").isNotNull().alias("is_reseller")
    )
    features = {
        "online": F.col("online_flag"),
        "value": F.log1p(F.abs("total_due")),
        "no_address": F.col("ship_to_address_id").isNull(),
        "no_lines": F.col("line_count").isNull(),
        "line_count": F.log1p("line_count"),
        "units": F.log1p(F.abs("units")),
        "subtotal_mismatch": ~amounts_within_tolerance(
            F.col("sub_total"), F.col("lines_total")
        ),
        "deepest_discount": F.col("deepest_discount"),
        "discount_over_cap": F.col("deepest_discount") > DISCOUNT_CAP,
        "unpriced_line": F.col("unpriced_line"),
        "empty_line": F.col("empty_line"),
        "absent_product": F.col("absent_product"),
        "retired_product": is_retired(F.col("order_date")),
        "absent_account": F.col("is_reseller").isNull(),
        "reseller": F.col("is_reseller"),
    }
    joined = salted_join(
        orders, accounts, "customer_id", book.hot_customers, "left"
    ).join(line_stats, "order_id", "left")
    return joined.select(*orders.columns, feature_array(features))
