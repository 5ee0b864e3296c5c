"""Spark SQL queries over the curated tables, using the default view names from ``Overlay.publish_to_sql``."""

from pyspark.sql import DataFrame

from orderloom.curated.specs import CURATED_TABLES
from orderloom.functions.money import TOLERANCE
from orderloom.sizing import materialize_to_session, rebind_to_session
from orderloom.sources.order_book import OrderBook

# Header and line totals for every customer, with the number of orders where the two do not reconcile.
CUSTOMER_LEDGER = f"""
WITH line_sums AS (
    SELECT order_id, count(*) AS line_count, sum(line_amount) AS amount, sum(quantity * standard_cost) AS cost
    FROM curated_sales_order_line LEFT JOIN curated_product USING (product_id)
    GROUP BY order_id),
order_sums AS (
    SELECT customer_id, count(*) AS orders, sum(total_due) AS due, sum(line_count) AS line_count,
           sum(amount) AS amount, sum(cost) AS cost,
           count_if(abs(total_due - CAST(amount AS DECIMAL(37,7))) > {TOLERANCE}) AS mismatches
    FROM curated_sales_order LEFT JOIN line_sums USING (order_id)
    GROUP BY customer_id)
SELECT customer_id, account_number, coalesce(orders, 0) AS orders,
       CAST(coalesce(due, 0) AS DECIMAL(38,4)) AS header_total_due, coalesce(line_count, 0) AS line_count,
       coalesce(amount, 0) AS lines_total_due, coalesce(cost, 0) AS lines_cost,
       coalesce(mismatches, 0) AS mismatched_orders
FROM curated_customer LEFT JOIN order_sums USING (customer_id)
"""

# The 20 orders with the largest absolute difference between the header total and the sum of their lines.
LARGEST_MISMATCHES = f"""
WITH line_sums AS (
    SELECT order_id, sum(line_amount) AS lines_total_due FROM curated_sales_order_line GROUP BY order_id),
compared AS (
    SELECT order_id, total_due AS header_total_due, lines_total_due,
           total_due - CAST(lines_total_due AS DECIMAL(37,7)) AS delta
    FROM curated_sales_order JOIN line_sums USING (order_id))
SELECT * FROM compared WHERE abs(delta) > {TOLERANCE} ORDER BY abs(delta) DESC, order_id LIMIT 20
"""

ROW_COUNTS = """
SELECT (SELECT count(*) FROM curated_customer) AS customers,
       (SELECT count(*) FROM curated_product) AS products,
       (SELECT count(*) FROM curated_sales_order) AS orders,
       (SELECT count(*) FROM curated_sales_order_line) AS lines
"""


def run_sized_sql(book: OrderBook, query: str) -> DataFrame:
    """Run SQL over the four curated views in the book's session, with the same parallelism as the book's load."""
    spark = book.spark
    sized_spark = book.sized().spark
    if sized_spark is not spark:
        for view in (f"curated_{spec.name}" for spec in CURATED_TABLES):
            rebind_to_session(spark.table(view), sized_spark).createTempView(view)
    return materialize_to_session(sized_spark.sql(query), spark)
