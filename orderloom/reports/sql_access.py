"""SQL access to the reports through session-scoped views and table functions.

Table function bodies must be written in SQL. Logic that does not depend on the arguments comes from views built
from the same expressions as the Python reports, so only the time window, filters and aggregations are duplicated.
Each function has its own views, so registering one never affects another.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.customers import shipping_name, store_or_person_name
from orderloom.functions.money import TOLERANCE
from orderloom.functions.orders import is_billable, is_unpriced
from orderloom.functions.promo import exception_code, shipping_code
from orderloom.operators.joins import salted_join
from orderloom.reports.catalog import with_category
from orderloom.reports.customers import conversion_gap, with_names, with_region
from orderloom.reports.exceptions import (
    DISCONTINUED_SKU,
    MISSING_CUSTOMER,
    NEGATIVE_PRICE,
    NO_LINES,
)
from orderloom.sources.order_book import OrderBook

_NOW = "coalesce(as_of, localtimestamp())"
_CURRENT_DATE = f"CAST({_NOW} AS DATE)"

_SHIPPING_WINDOW_FILTER = f"""order_date >= if(last_24h, {_NOW} - INTERVAL 24 HOURS, CAST({_CURRENT_DATE} AS TIMESTAMP_NTZ))
    AND order_date < if(last_24h, {_NOW}, CAST(date_add({_CURRENT_DATE}, 1) AS TIMESTAMP_NTZ))"""
_LAST_48_HOURS_FILTER = (
    f"order_date >= {_NOW} - INTERVAL 48 HOURS AND order_date < {_NOW}"
)
_REGION_FILTER = "(in_region IS NULL OR lower(rtrim(region)) = lower(rtrim(in_region)))"
_PROMO_FILTER = r"code ILIKE '%' || replace(promo, '\\', '\\\\') || '%'"

_READY_TO_SHIP_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ready_to_ship(
    last_24h BOOLEAN DEFAULT true,
    in_region STRING DEFAULT NULL,
    promo STRING DEFAULT NULL,
    priority_threshold INT DEFAULT NULL,
    as_of TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE
RETURN
WITH recent AS (
    SELECT order_id FROM orderloom_shipping_orders WHERE {_SHIPPING_WINDOW_FILTER}),
named AS (
    SELECT *, datediff({_CURRENT_DATE}, CAST(order_date AS DATE)) * 24 + hour({_NOW}) - hour(order_date) AS age
    FROM orderloom_shipping_customers
    WHERE has_account AND {_SHIPPING_WINDOW_FILTER}),
judged AS (
    SELECT order_id, line_total, code,
           in_catalog AND billable AND coalesce(sell_end_date > {_NOW}, true) AS valid,
           {_PROMO_FILTER} AS matches_promo
    FROM orderloom_shipping_lines LEFT SEMI JOIN recent USING (order_id)
    WHERE order_id >= (SELECT min(order_id) FROM recent)),
totals AS (
    SELECT order_id,
           count_if(valid) AS lines_count,
           sum(line_total) FILTER (WHERE valid) AS valid_total,
           concat_ws(',', sort_array(collect_set(code))) AS promo_codes,
           bool_or(matches_promo) AS has_promo
    FROM judged
    GROUP BY order_id)
SELECT order_id, order_date AS order_date_time, customer_id, customer_name, region, lines_count, total_due,
       'No' AS exceptions_flag, age AS priority_score, promo_codes
FROM named JOIN totals USING (order_id)
WHERE abs(sub_total - valid_total) <= {TOLERANCE}
  AND {_REGION_FILTER}
  AND (promo IS NULL OR has_promo)
  AND (priority_threshold IS NULL OR age >= priority_threshold)
"""

_NEVER_SOLD_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION never_sold(
    rolling_7 BOOLEAN DEFAULT false,
    in_category STRING DEFAULT NULL,
    in_subcategory STRING DEFAULT NULL,
    as_of TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE
RETURN
WITH recent AS (
    SELECT order_id
    FROM orderloom_unsold_orders
    WHERE online_flag
      AND order_date < {_NOW}
      AND order_date >= if(rolling_7, {_NOW} - INTERVAL 7 DAYS,
                           CAST(date_sub({_CURRENT_DATE}, dayofweek({_CURRENT_DATE}) - 1) AS TIMESTAMP_NTZ))),
sold AS (
    SELECT DISTINCT product_id
    FROM orderloom_unsold_lines LEFT SEMI JOIN recent USING (order_id)
    WHERE order_id >= (SELECT min(order_id) FROM recent))
SELECT product_id, product_number AS sku, name, list_price AS unit_price, 0 AS discontinued_flag,
       datediff({_CURRENT_DATE}, CAST(sell_start_date AS DATE)) AS days_listed, true AS zero_sales_flag
FROM orderloom_unsold_catalog LEFT ANTI JOIN sold USING (product_id)
WHERE coalesce(sell_start_date <= {_NOW}, true)
  AND coalesce(sell_end_date > {_NOW}, true)
  AND (in_category IS NULL OR lower(rtrim(category)) = lower(rtrim(in_category)))
  AND (in_subcategory IS NULL OR lower(rtrim(subcategory)) = lower(rtrim(in_subcategory)))
"""

_ORDER_EXCEPTIONS_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION order_exceptions(
    of_type STRING DEFAULT NULL,
    in_region STRING DEFAULT NULL,
    promo STRING DEFAULT NULL,
    as_of TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE
RETURN
WITH recent AS (
    SELECT order_id FROM orderloom_exception_orders WHERE {_LAST_48_HOURS_FILTER}),
judged AS (
    SELECT order_id, line_total, in_catalog, unpriced, sell_end_date <= {_NOW} AS retired,
           in_catalog AND (promo IS NULL OR {_PROMO_FILTER}) AS matching
    FROM orderloom_exception_lines LEFT SEMI JOIN recent USING (order_id)
    WHERE order_id >= (SELECT min(order_id) FROM recent)),
totals AS (
    SELECT order_id, bool_or(matching) AS has_promo,
           count_if(in_catalog) AS known_lines, sum(line_total) FILTER (WHERE in_catalog) AS known_revenue,
           count_if(matching AND unpriced) AS unpriced_lines,
           sum(line_total) FILTER (WHERE matching AND unpriced) AS unpriced_revenue,
           count_if(matching AND retired) AS retired_lines,
           sum(line_total) FILTER (WHERE matching AND retired) AS retired_revenue
    FROM judged
    GROUP BY order_id),
candidates AS (
    SELECT order_id,
           stack(4, '{MISSING_CUSTOMER}', customer_name IS NULL, known_lines, known_revenue,
                    '{NO_LINES}', known_lines IS NULL, known_lines, known_revenue,
                    '{NEGATIVE_PRICE}', has_account AND unpriced_lines > 0, unpriced_lines, unpriced_revenue,
                    '{DISCONTINUED_SKU}', has_account AND retired_lines > 0, retired_lines, retired_revenue)
               AS (exception_type, applies, affected_lines, revenue)
    FROM orderloom_exception_customers LEFT JOIN totals USING (order_id)
    WHERE {_LAST_48_HOURS_FILTER} AND {_REGION_FILTER} AND (promo IS NULL OR has_promo))
SELECT order_id, exception_type, coalesce(affected_lines, 0) AS count_affected_lines,
       coalesce(revenue, 0) AS revenue_at_risk
FROM candidates
WHERE applies AND (of_type IS NULL OR lower(exception_type) = lower(rtrim(of_type)))
"""


def register_ready_to_ship(book: OrderBook) -> None:
    """Register the ``ready_to_ship(last_24h, in_region, promo, priority_threshold, as_of)`` table function."""
    lines = _enrich_order_lines(book, code=shipping_code(), billable=is_billable())
    _create_views(
        "shipping",
        orders=book.orders,
        lines=lines,
        customers=_get_orders_with_customer_names(book, shipping_name()),
    )
    book.spark.sql(_READY_TO_SHIP_DDL)


def register_order_exceptions(book: OrderBook) -> None:
    """Register the ``order_exceptions(of_type, in_region, promo, as_of)`` table function."""
    lines = _enrich_order_lines(book, code=exception_code(), unpriced=is_unpriced())
    _create_views(
        "exception",
        orders=book.orders,
        lines=lines,
        customers=_get_orders_with_customer_names(book, store_or_person_name()),
    )
    book.spark.sql(_ORDER_EXCEPTIONS_DDL)


def register_never_sold(book: OrderBook) -> None:
    """Register the ``never_sold(rolling_7, in_category, in_subcategory, as_of)`` table function.

    Calendar weeks start on Sunday.
    """
    _create_views(
        "unsold",
        orders=book.orders,
        lines=book.lines,
        catalog=with_category(book, book.products),
    )
    book.spark.sql(_NEVER_SOLD_DDL)


def create_conversion_gap_view(
    book: OrderBook, view_name: str, as_of: datetime | None = None
) -> None:
    """Create or replace a temporary view of the conversion gap at ``as_of``, or at query time if it is None."""
    conversion_gap(book, as_of).createOrReplaceTempView(view_name)


def _enrich_order_lines(book: OrderBook, **columns: Column) -> DataFrame:
    products = book.products.select(
        "product_id", "sell_end_date", F.lit(True).alias("in_catalog")
    )
    lines = salted_join(book.lines, products, "product_id", book.hot_products, "left")
    return lines.join(book.offers, "special_offer_id", "left").withColumns(columns)


def _get_orders_with_customer_names(
    book: OrderBook, customer_name: Column
) -> DataFrame:
    """Enrich orders with their account, region and customer name.

    Orders are joined first so that names are only looked up for accounts in the table function's time window.
    """
    accounts = book.accounts.withColumn("has_account", F.lit(True))
    orders = salted_join(
        book.orders.drop("territory_id"),
        accounts,
        "customer_id",
        book.hot_customers,
        "left",
    )
    return with_names(book, with_region(book, orders)).withColumn(
        "customer_name", customer_name
    )


def _create_views(prefix: str, **views: DataFrame) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(f"orderloom_{prefix}_{name}")
