"""Recommend products to past buyers in the conversion gap.

A product's score is its popularity multiplied by the customer's affinity for its subcategory, smoothed
towards the global average. Products are ranked by popularity once per product group (the ``shelf`` column):
one group per subcategory and one for the whole catalog. A customer's best products rank near the top of the
catalog or of a subcategory they have bought from, so only those candidates are scored. This avoids a cross
join of customers and products.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import Period, is_before, timestamp
from orderloom.functions.products import is_on_sale
from orderloom.operators.joins import join_aggregate, salted_join
from orderloom.operators.ordered import with_row_number
from orderloom.operators.ranking import top_per_group
from orderloom.reports.customers import GAP_WINDOW
from orderloom.session import checkpoint
from orderloom.sizing import materialize_to_session
from orderloom.sources.order_book import OrderBook

_CATALOG = "catalog"
_RANKS_PER_ROW = 1024
_HOT_RANKS = 32


def win_back_recommendations(
    book: OrderBook, cutoff: datetime, n: int = 5, smoothing: float = 6
) -> DataFrame:
    """Return the top ``n`` sellable products for each past buyer in the conversion gap, ranked from 1.

    Products the customer has already bought are excluded. ``smoothing`` is the number of a customer's own
    purchases that carry the same weight as global popularity.
    """
    spark, book = book.spark, book.sized()
    purchases = checkpoint(
        book.lines.join(book.orders.filter(is_before("order_date", cutoff)), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("purchases"))
    )
    recent_orders = book.orders.filter(
        F.col("online_flag") & Period.trailing(cutoff, GAP_WINDOW).holds("order_date")
    )
    lapsed_accounts = book.accounts.join(
        recent_orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    lapsed_purchases = join_aggregate(
        purchases, lapsed_accounts.select("customer_id"), "customer_id", "left_semi"
    )

    product_ranks = checkpoint(_rank_products_by_group(book, purchases, cutoff))
    # Nearly every customer joins to a group's top ranks, so those keys are skewed.
    is_hot_rank = F.col("place") <= _HOT_RANKS
    candidate_ranks = _candidate_ranks(book, lapsed_purchases, n)
    candidates = salted_join(
        candidate_ranks,
        product_ranks,
        ["shelf", "place"],
        is_hot_rank,
        spread_by="customer_id",
    )
    affinity = F.when(
        F.col("shelf") != _CATALOG, F.try_divide("purchases", "shelf_share")
    )
    scores = (
        candidates.groupBy("customer_id", "product_id")
        .agg(
            F.max(F.col("buyers") * (smoothing + F.coalesce(affinity, F.lit(0)))).alias(
                "score"
            )
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    ranked = top_per_group(
        scores, ["customer_id"], [F.desc("score"), "product_id"], n, "product_rank"
    )
    return materialize_to_session(
        ranked.select("customer_id", "product_rank", "product_id"), spark
    )


def _explode_product_groups() -> Column:
    return F.explode(
        F.array_compact(
            F.array(F.lit(_CATALOG), F.col("subcategory_id").cast("string"))
        )
    )


def _rank_products_by_group(
    book: OrderBook, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Rank sellable products by buyer count within each group (``place``) and add the group's share of all buyers."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = checkpoint(
        book.products.filter(is_on_sale(timestamp(cutoff)))
        .join(buyer_counts, "product_id", "left")
        .fillna(0, "buyers")
        .select(
            "product_id",
            "buyers",
            (-F.col("buyers")).alias("obscurity"),
            _explode_product_groups().alias("shelf"),
        )
    )
    total_buyers = (
        products.filter(F.col("shelf") == _CATALOG).agg(F.sum("buyers")).scalar()
    )
    shares = products.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    shares = shares.select(
        "shelf", F.try_divide("shelf_buyers", total_buyers).alias("shelf_share")
    )
    return join_aggregate(
        with_row_number(products, ["shelf"], ["obscurity", "product_id"], "place"),
        shares,
        "shelf",
    )


def _candidate_ranks(book: OrderBook, purchases: DataFrame, n: int) -> DataFrame:
    """Generate enough top ranks per customer and group to cover ``n`` products the customer has not bought."""
    group_purchases = (
        purchases.join(
            book.products.select("product_id", "subcategory_id"), "product_id", "left"
        )
        .withColumn("shelf", _explode_product_groups())
        .groupBy("customer_id", "shelf")
        .agg(F.sum("purchases").alias("purchases"), (F.count("*") + n).alias("depth"))
    )
    # Explode in two steps so that a customer who has bought much of the catalog is spread across many tasks.
    chunk_starts = F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    ranks = F.explode(
        F.sequence("start", F.least("depth", F.col("start") + (_RANKS_PER_ROW - 1)))
    )
    return (
        group_purchases.withColumn("start", chunk_starts)
        .hint("rebalance")
        .withColumn("place", ranks)
    )
