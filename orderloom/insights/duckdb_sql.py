"""Independent DuckDB SQL reference implementations of the predefined analyses, used in tests."""

from orderloom.curated.duckdb_sql import PRICED_LINES, TAXED_ORDERS
from orderloom.reports.duckdb_sql import CUSTOMER_PROFILES

_REPORT_TIME = "TIMESTAMP '2014-07-01 12:00:00'"

REVENUE_AT_RISK_ROLLUP = """
    WITH sales AS (
        SELECT order_id, line_total, t.name AS region, date_trunc('month', order_date)::DATE AS order_month,
               unit_price <= 0 OR sell_end_date <= order_date AS at_risk
        FROM order_detail JOIN order_header USING (order_id) JOIN product USING (product_id)
        LEFT JOIN customer_account a USING (customer_id)
        LEFT JOIN sales_territory t ON t.territory_id = a.territory_id)
    SELECT CASE grouping(region, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'region' ELSE 'total' END AS level,
           region, order_month, coalesce(sum(line_total), 0) AS revenue,
           coalesce(sum(line_total) FILTER (at_risk), 0) AS revenue_at_risk,
           count(DISTINCT order_id) FILTER (at_risk) AS orders_at_risk
    FROM sales GROUP BY ROLLUP (region, order_month)"""

PROMO_PERFORMANCE = f"""
    SELECT *, (amount_full - amount_net)::DOUBLE / nullif(amount_full, 0)::DOUBLE AS discount_share
    FROM (SELECT promo_code, if(online_flag, 'AWD', 'B2B') AS channel, count(DISTINCT order_id) AS orders,
                 count(*) AS line_count, count(*) FILTER (unit_price_discount > 0.5) AS capped_lines,
                 sum(gross) AS amount_full, sum(net) AS amount_net
          FROM {PRICED_LINES} JOIN order_header USING (order_id) GROUP BY ALL)"""

TAX_REGION_MONTHLY_TOTALS = f"""
    SELECT rtrim(tax_region, ' ') AS tax_region, date_trunc('month', order_date)::DATE AS order_month, channel,
           count(*) AS orders, sum(sub_total) AS sub_total, sum(tax_amt) AS tax_amt, sum(freight) AS freight
    FROM {TAXED_ORDERS} GROUP BY ALL"""

TOP_PRODUCTS_BY_TERRITORY = """
    WITH sales AS (
        SELECT territory_id, if(online_flag, 'AWD', 'B2B') AS channel, product_id, product_number AS sku,
               sum(line_total) AS revenue, sum(order_qty)::BIGINT AS units
        FROM order_detail JOIN order_header USING (order_id) JOIN product USING (product_id) GROUP BY ALL)
    SELECT territory_id, channel, (row_number() OVER best)::INT AS product_rank, product_id, sku, revenue, units
    FROM sales WINDOW best AS (PARTITION BY territory_id, channel ORDER BY revenue DESC, product_id)
    QUALIFY product_rank <= 10"""

OPEN_ORDER_AGING = """
    WITH backlog AS (
        SELECT *, date_diff('hour', order_date, TIMESTAMP '2014-06-30 12:00:00') AS age
        FROM order_header WHERE status IN (1, 2, 3) AND order_date < TIMESTAMP '2014-06-30 12:00:00')
    SELECT territory_id, ['InProcess', 'Approved', 'Backordered'][status] AS status_desc,
           CASE WHEN age > 168 THEN 'older' WHEN age > 48 THEN 'week' WHEN age > 24 THEN 'two_days'
                ELSE 'day' END AS age_band,
           count(*) AS orders, sum(total_due) AS total_due, max(age)::INT AS max_age_hours,
           first(order_id ORDER BY order_date, order_id) AS oldest_order_id
    FROM backlog GROUP BY ALL"""

CONVERSION_GAP_HISTORY = f"""
    WITH named AS (FROM ({CUSTOMER_PROFILES}) WHERE customer_name IS NOT NULL),
    reports AS (
        SELECT segment, count(*) AS named_customers,
               unnest(generate_series(TIMESTAMP '2013-08-01 12:00:00', {_REPORT_TIME}, INTERVAL 1 DAY)) AS as_of
        FROM named GROUP BY segment),
    sales AS (SELECT segment, customer_id, order_date FROM order_header JOIN named USING (customer_id)
              WHERE online_flag)
    SELECT as_of::DATE AS report_day, r.segment, named_customers,
           named_customers - count(DISTINCT customer_id) AS gap_customers
    FROM reports r LEFT JOIN sales s
      ON s.segment = r.segment AND order_date >= as_of - INTERVAL 30 DAY AND order_date < as_of
    GROUP BY as_of, r.segment, named_customers"""

CUSTOMER_LAPSES = f"""
    WITH visits AS (
        SELECT customer_id, order_date AS last_order_at,
               lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_at
        FROM order_header SEMI JOIN customer_account USING (customer_id)
        WHERE online_flag AND order_date < {_REPORT_TIME})
    SELECT *, date_diff('day', last_order_at, coalesce(returned_at, {_REPORT_TIME}))::INT AS days_silent
    FROM visits WHERE coalesce(returned_at, {_REPORT_TIME}) > last_order_at + INTERVAL 720 HOUR"""

LINKED_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE ties AS (
        SELECT customer_id, unnest(['p' || person_id, 's' || store_id]) AS tie FROM customer_account),
    reach(customer_id, reached) AS (
        SELECT customer_id, customer_id FROM customer_account
        UNION
        SELECT reach.customer_id, far.customer_id
        FROM reach JOIN ties near ON near.customer_id = reached JOIN ties far ON far.tie = near.tie)
    SELECT customer_id, min(reached) AS group_id, count(*) AS group_size,
           bool_and(reached NOT IN (
               SELECT customer_id FROM order_header
               WHERE online_flag AND order_date >= {_REPORT_TIME} - INTERVAL 30 DAY
                 AND order_date < {_REPORT_TIME})) AS group_in_gap
    FROM reach GROUP BY customer_id"""

UNSOLD_WEEK_STREAKS = """
    WITH sold AS (
        SELECT DISTINCT product_id, order_date::DATE - dayofweek(order_date)::INT AS sunday, true AS sold
        FROM order_detail JOIN order_header USING (order_id) WHERE online_flag),
    listed AS (
        SELECT product_id, week, DATE '2013-07-07' + 7 * week::INT AS sunday
        FROM (SELECT *, unnest(range(52)) AS week FROM product)
        WHERE (sell_start_date > sunday + 7 OR sell_end_date <= sunday + 7) IS NOT TRUE),
    runs AS (
        SELECT product_id, count(*) AS length, min(sunday) AS start
        FROM (SELECT *, week - row_number() OVER (PARTITION BY product_id ORDER BY week) AS run
              FROM listed ANTI JOIN sold USING (product_id, sunday))
        GROUP BY product_id, run)
    SELECT product_id, listed_weeks, coalesce(sum(length), 0)::INT AS unsold_weeks,
           coalesce(max(length), 0)::INT AS longest_streak,
           first(start ORDER BY length DESC, start) AS streak_start
    FROM (SELECT product_id, count(*)::INT AS listed_weeks FROM listed GROUP BY product_id)
    LEFT JOIN runs USING (product_id) GROUP BY product_id, listed_weeks"""

BEST_SELLERS = """
    SELECT product_id, count(*) AS line_count, (SELECT count(*) FROM order_detail) AS total_lines
    FROM order_detail GROUP BY product_id HAVING 500 * line_count >= total_lines"""
