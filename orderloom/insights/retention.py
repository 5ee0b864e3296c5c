"""Customer retention metrics: how customers enter and leave the conversion gap."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    Period,
    is_before,
    day_of,
    days_crossed,
    resolve_report_time,
    timestamp,
)
from orderloom.functions.customers import segment, store_or_person_name
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_aggregate, optional_join, with_presence
from orderloom.reports.customers import GAP_WINDOW, with_names
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook

# A HyperLogLog sketch of 2**14 registers has a standard error of about 0.8%.
_SKETCH_BITS = 14


def customer_lapses(book: OrderBook, as_of: datetime | None = None) -> DataFrame:
    """Return every inactive period of more than 30 days between an account's online orders, or since its last one."""
    as_of = resolve_report_time(book.spark, as_of)
    inactive_until = F.coalesce("next_order_at", timestamp(as_of))
    return (
        _aggregate_activity_periods(book.orders.filter(is_before("order_date", as_of)))
        .filter(inactive_until - F.col("last_order_at") > GAP_WINDOW)
        .join(book.accounts, "customer_id", "left_semi")
        .select(
            "customer_id",
            "last_order_at",
            F.col("next_order_at").alias("returned_at"),
            days_crossed(F.col("last_order_at"), inactive_until).alias("days_silent"),
        )
    )


def conversion_gap_history(
    book: OrderBook, first_day: date, last_day: date, hour: int = 12
) -> DataFrame:
    """Return the size of the conversion gap per segment, as the report would have shown it each day at ``hour``.

    To avoid rerunning the report for every day, each activity period emits one delta when its customer leaves
    the gap and another when they re-enter it. A running sum of the deltas over the calendar gives the daily counts.
    """

    def next_report_day(event_time: Column) -> Column:
        return F.date_add((event_time - timedelta(hours=hour)).cast("date"), 1)

    named_accounts = with_names(book, book.accounts).filter(
        store_or_person_name().isNotNull()
    )
    named_accounts = named_accounts.select("customer_id", segment().alias("segment"))
    period = Period(
        datetime.combine(first_day, time(hour)) - GAP_WINDOW,
        datetime.combine(last_day, time(hour)),
    )
    gap_exit_day = next_report_day(F.col("first_order_at"))
    gap_entry_day = next_report_day(
        F.least(F.col("last_order_at") + GAP_WINDOW, "next_order_at")
    )
    deltas = (
        _aggregate_activity_periods(book.orders.filter(period.holds("order_date")))
        .join(named_accounts, "customer_id")
        .select(
            "segment",
            F.stack(F.lit(2), gap_exit_day, F.lit(1), gap_entry_day, F.lit(-1)).alias(
                "day", "move"
            ),
        )
        .groupBy("segment", F.greatest("day", F.lit(first_day)).alias("report_day"))
        .agg(F.sum("move").alias("move"))
    )
    calendar = (
        named_accounts.groupBy("segment")
        .agg(F.count("*").alias("named_customers"))
        .withColumn(
            "report_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
    )
    active_count = F.sum(F.coalesce("move", F.lit(0))).over(
        Window.partitionBy("segment").orderBy("report_day")
    )
    return calendar.join(deltas, ["segment", "report_day"], "left").select(
        "report_day",
        "segment",
        "named_customers",
        (F.col("named_customers") - active_count).alias("gap_customers"),
    )


def active_online_customers(book: OrderBook, days: int = GAP_WINDOW.days) -> DataFrame:
    """For each day with online orders, count orders and approximate distinct customers over the trailing ``days``.

    Orders are pre-aggregated to one sketch per day, so only the sketches are exploded across the rolling windows.
    """
    daily_sketches = (
        book.orders.filter("online_flag")
        .groupBy(day_of("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "report_day", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("report_day")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
            F.max("day").alias("last_order_day"),
        )
        .filter(F.col("last_order_day") == F.col("report_day"))
        .drop("last_order_day")
    )


def linked_account_groups(book: OrderBook, as_of: datetime | None = None) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared person or store.

    A group is in the gap if none of its accounts ordered online in the 30 days before ``as_of``. Stores are only
    linked by a person with accounts at several of them, so connected components are computed for just those stores.
    """
    is_recent = F.col("online_flag") & Period.trailing(
        resolve_report_time(book.spark, as_of), GAP_WINDOW
    ).holds("order_date")
    recent_buyers = book.orders.filter(is_recent).select("customer_id").distinct()

    person_stores = book.accounts.select("person_id", "store_id").dropna()
    home_stores = person_stores.groupBy("person_id").agg(
        F.min("store_id").alias("home_store_id")
    )
    components = connected_components(
        join_aggregate(person_stores, home_stores, "person_id").drop("person_id")
    )
    keyed_accounts = (
        optional_join(
            book.accounts,
            home_stores.hint("rebalance"),
            "person_id",
            spread_by="customer_id",
        )
        .withColumn("node", F.coalesce("store_id", "home_store_id"))
        .transform(optional_join, components, "node", spread_by="customer_id")
        .select(
            "customer_id",
            F.when(F.col("node").isNotNull(), "store")
            .when(F.col("person_id").isNotNull(), "person")
            .otherwise("account")
            .alias("anchor_kind"),
            F.coalesce("component", "node", "person_id", "customer_id").alias(
                "anchor_id"
            ),
        )
    )
    accounts = checkpoint(with_presence(keyed_accounts, recent_buyers, "ordered"))
    group_keys = ["anchor_kind", "anchor_id"]
    groups = accounts.groupBy(group_keys).agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.bool_and(~F.col("ordered")).alias("group_in_gap"),
    )
    return join_aggregate(accounts, groups, group_keys).drop(*group_keys, "ordered")


def _aggregate_activity_periods(orders: DataFrame) -> DataFrame:
    """Return each customer's first and last online order time per 30-day bucket, and their next order time.

    A lapse cannot fit inside a bucket, so none is lost. The window function then processes about 13 rows per
    account per year, regardless of order volume.
    """
    bucket = F.floor(F.unix_date(day_of("order_date")) / GAP_WINDOW.days).alias("block")
    return (
        orders.filter("online_flag")
        .groupBy("customer_id", bucket)
        .agg(
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
        .withColumn(
            "next_order_at",
            F.lead("first_order_at").over(
                Window.partitionBy("customer_id").orderBy("block")
            ),
        )
    )
