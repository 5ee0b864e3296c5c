"""Product analyses: best sellers, frequent itemsets and streaks of weeks without sales."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import Period, days_crossed, timestamp
from orderloom.functions.products import is_on_sale
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.sketching import coalesce_for_sketching
from orderloom.sizing import rebind_to_session
from orderloom.sources.order_book import OrderBook

WEEK = timedelta(weeks=1)


def unsold_week_streaks(
    book: OrderBook, start_date: date, num_weeks: int = 52
) -> DataFrame:
    """Return each product's listed and unsold week counts and longest unsold streak from ``start_date``.

    A product is listed in a week if it is on sale when the week ends. Only online sales are counted.
    """
    start = datetime.combine(start_date, time.min)
    in_range = F.col("online_flag") & Period(start, start + num_weeks * WEEK).holds(
        "order_date"
    )
    week_number = F.floor(days_crossed(timestamp(start), F.col("order_date")) / 7).cast(
        "int"
    )
    sales = (
        book.lines.join(book.orders.filter(in_range), "order_id")
        .groupBy("product_id")
        .agg(F.collect_set(week_number).alias("sold_weeks"))
    )

    def encode_week_status(week: Column) -> Column:
        is_listed = is_on_sale(timestamp(start) + (week + 1) * WEEK)
        return (
            F.when(~is_listed, "-")
            .when(F.array_contains("sold_weeks", week), "s")
            .otherwise("u")
        )

    # Encode the history as one character per week: "s" sold, "u" unsold, "-" unlisted. Streaks are runs of "u".
    history = F.concat_ws(
        "", F.transform(F.sequence(F.lit(0), F.lit(num_weeks - 1)), encode_week_status)
    )
    streak = F.array_max(F.split("history", "[^u]+"))
    streak_start = F.date_add(
        F.lit(start_date), (F.instr("history", F.col("streak")) - 1) * 7
    )
    return (
        book.products.join(sales, "product_id", "left")
        .select("product_id", history.alias("history"))
        .withColumn("streak", streak)
        .select(
            "product_id",
            F.regexp_count("history", F.lit("[su]")).alias("listed_weeks"),
            F.regexp_count("history", F.lit("u")).alias("unsold_weeks"),
            F.length("streak").alias("longest_streak"),
            F.when(F.col("streak") != "", streak_start).alias("streak_start"),
        )
        .filter(F.col("listed_weeks") > 0)
    )


def frequent_product_sets(book: OrderBook, min_orders: int = 20) -> DataFrame:
    """Return all sets of two or more products found in at least ``min_orders`` orders, ignoring orphaned lines."""
    sized_book = book.sized()
    order_products = (
        sized_book.lines.select("order_id", "product_id")
        .distinct()
        .join(sized_book.products, "product_id", "left_semi")
        .join(sized_book.orders, "order_id", "left_semi")
        .select("order_id", "product_id")
    )
    return rebind_to_session(
        find_frequent_itemsets(order_products, min_orders), book.spark
    ).select(
        F.concat_ws(",", F.col("items").cast("array<string>")).alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
    )


def best_sellers(book: OrderBook, min_share: float = 0.002) -> DataFrame:
    """Return products that account for at least ``min_share`` of all order lines.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    A second scan counts each candidate exactly and puts all other lines in one group, so the
    shuffle does not grow with the catalog.
    """
    sketch = coalesce_for_sketching(book.lines.select("product_id")).freqItems(
        ["product_id"], min_share / 2
    )
    candidates = sketch.select(F.explode("product_id_freqItems").alias("candidate"))
    return (
        book.lines.join(
            F.broadcast(candidates), F.col("product_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("product_id"))
        .agg(F.count("*").alias("line_count"))
        .withColumn("total_lines", F.sum("line_count").over(Window.partitionBy()))
        .filter(
            F.col("product_id").isNotNull()
            & (F.col("line_count") / F.col("total_lines") >= min_share)
        )
    )
