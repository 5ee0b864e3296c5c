"""Sales metrics: revenue by region, promotion, tax region and product, and the unshipped order backlog."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.curated.derive import with_promo_code, with_tax_region
from orderloom.functions.clock import (
    is_before,
    hours_crossed,
    month_of,
    resolve_report_time,
    timestamp,
)
from orderloom.functions.money import (
    DISCOUNT_CAP,
    MONEY,
    MONEY_SUM,
    gross_amount,
    net_amount,
    total,
)
from orderloom.functions.orders import (
    OPEN_STATUSES,
    channel,
    is_unpriced,
    status_description,
)
from orderloom.functions.products import is_retired
from orderloom.operators.joins import salted_join
from orderloom.operators.ranking import top_per_group
from orderloom.operators.sketching import coalesce_for_sketching
from orderloom.reports.customers import with_region
from orderloom.session import checkpoint
from orderloom.sizing import materialize_to_session
from orderloom.sources.order_book import OrderBook

# Maximum age in hours for each open-order age band. Anything beyond is "older".
AGE_BANDS = {"day": 24, "two_days": 48, "week": 168}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Amounts below this have at most 15 significant digits, so they round-trip through a double.
_DOUBLE_PRECISION_LIMIT = 1e11


def revenue_at_risk_rollup(book: OrderBook) -> DataFrame:
    """Roll up revenue and revenue at risk per customer region and month, per region, and in total.

    A line is at risk if it has no positive price or its product was retired when it was ordered. A line that
    meets both conditions is counted once.
    """
    regions = with_region(book, book.accounts).select("customer_id", "region")
    is_at_risk = is_unpriced() | is_retired(F.col("order_date"))
    monthly_totals = (
        salted_join(
            book.lines,
            book.products.select("product_id", "sell_end_date"),
            "product_id",
            book.hot_products,
        )
        .join(
            salted_join(
                book.orders, regions, "customer_id", book.hot_customers, "left"
            ),
            "order_id",
        )
        .groupBy("region", month_of("order_date").alias("order_month"))
        .agg(
            F.sum("line_total").alias("revenue"),
            total("line_total", is_at_risk).alias("revenue_at_risk"),
            F.countDistinct(F.when(is_at_risk, F.col("order_id"))).alias(
                "orders_at_risk"
            ),
        )
    )
    # Each order belongs to one region and month, so all three measures are additive. A placeholder row with a
    # null month guarantees a grand total row even for an empty order book.
    placeholder_row = book.spark.range(1).select(
        F.lit(None).cast("date").alias("order_month")
    )
    level = F.when(F.grouping("region") == 1, "total").when(
        F.grouping("order_month") == 1, "region"
    )
    measures = ["revenue", "revenue_at_risk", "orders_at_risk"]
    return (
        monthly_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("region", "order_month")
        .agg(
            level.otherwise("month").alias("level"),
            F.count("revenue").alias("months"),
            *[total(measure).alias(measure) for measure in measures],
        )
        .filter((F.col("months") > 0) | (F.col("level") == "total"))
        .select("level", "region", "order_month", *measures)
    )


def promo_performance(book: OrderBook) -> DataFrame:
    """Aggregate orders, revenue, discount and lines over the discount cap per promo code and channel."""
    gross = F.col("amount_full")
    net = F.col("amount_net")
    # The distinct count holds state for every (order, promo code) pair in a task.
    sized_book = book.sized()
    performance = (
        with_promo_code(
            sized_book, sized_book.lines.join(sized_book.orders, "order_id")
        )
        .groupBy("promo_code", channel().alias("channel"))
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("unit_price_discount") > DISCOUNT_CAP).alias(
                "capped_lines"
            ),
            F.sum(gross_amount()).alias("amount_full"),
            F.sum(net_amount()).alias("amount_net"),
        )
        .withColumn(
            "discount_share",
            F.try_divide((gross - net).cast("double"), gross.cast("double")),
        )
    )
    return materialize_to_session(performance, book.spark)


def tax_region_monthly_totals(book: OrderBook) -> DataFrame:
    """Sum the billed amounts of all orders per tax region, month and channel."""
    amounts = [
        F.sum(name).cast(MONEY_SUM).alias(name)
        for name in ("sub_total", "tax_amt", "freight")
    ]
    return (
        with_tax_region(book, book.orders)
        .groupBy(
            F.rtrim("tax_region").alias("tax_region"),
            month_of("order_date").alias("order_month"),
            channel().alias("channel"),
        )
        .agg(F.count("*").alias("orders"), *amounts)
    )


def top_products_by_territory(book: OrderBook, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue per order territory and channel, excluding unknown products."""
    sales = (
        book.lines.join(book.orders, "order_id")
        .groupBy("territory_id", channel().alias("channel"), "product_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("units"))
        .join(
            book.products.select("product_id", F.col("product_number").alias("sku")),
            "product_id",
        )
    )
    ranked = top_per_group(
        sales,
        ["territory_id", "channel"],
        [F.desc("revenue"), "product_id"],
        n,
        "product_rank",
    )
    return ranked.select(
        "territory_id",
        "channel",
        "product_rank",
        "product_id",
        "sku",
        "revenue",
        "units",
    )


def open_order_aging(book: OrderBook, as_of: datetime | None = None) -> DataFrame:
    """Summarize open orders (neither shipped nor rejected) per territory, status and age band."""
    as_of = resolve_report_time(book.spark, as_of)
    bands = [F.when(F.col("age") <= hours, band) for band, hours in AGE_BANDS.items()]
    return (
        book.orders.filter(
            is_before("order_date", as_of) & F.col("status").isin(*OPEN_STATUSES)
        )
        .withColumn("age", hours_crossed(F.col("order_date"), timestamp(as_of)))
        .groupBy(
            "territory_id",
            status_description().alias("status_desc"),
            F.coalesce(*bands, F.lit("older")).alias("age_band"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_due").cast(MONEY_SUM).alias("total_due"),
            F.max("age").alias("max_age_hours"),
            F.min_by("order_id", F.struct("order_date", "order_id")).alias(
                "oldest_order_id"
            ),
        )
    )


def order_value_quantiles(
    book: OrderBook, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return approximate quantiles of the total due per month and channel. Each is an actual amount in its group."""
    group_keys = ["order_month", "channel"]
    orders = book.orders.select(month_of("order_date"), channel(), "total_due").toDF(
        *group_keys, "total_due"
    )
    value = F.col("total_due").cast("double")
    sketch = F.percentile_approx(
        value, list(quantiles.values()), _QUANTILE_ACCURACY
    ).alias("estimates")
    groups = checkpoint(
        coalesce_for_sketching(orders)
        .groupBy(group_keys)
        .agg(F.count("*").alias("orders"), sketch)
    )
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(quantiles)
    }
    if groups.filter(
        F.exists(
            "estimates", lambda estimate: F.abs(estimate) >= _DOUBLE_PRECISION_LIMIT
        )
    ).isEmpty():
        return groups.select(
            *group_keys,
            "orders",
            *[col.cast(MONEY).alias(name) for name, col in estimates.items()],
        )

    # Very large amounts lose precision as doubles in the sketch, so a second scan recovers the exact decimal
    # values. There are only two groups per month, which bounds the broadcast size.
    exact_amounts = [
        F.min(F.when(value == col, F.col("total_due"))).alias(name)
        for name, col in estimates.items()
    ]
    return (
        orders.join(F.broadcast(groups), group_keys)
        .groupBy(*group_keys, "orders")
        .agg(*exact_amounts)
    )
