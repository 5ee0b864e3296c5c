"""DuckDB reference queries for tests, giving each stream's expected output after all input is processed."""

from orderloom.curated.duckdb_sql import VALIDATED_ENTRIES

STREAM_LINE_INGEST = f"""
    SELECT entry_id, batch_id, order_id, line_number, verdict, line_amount::DECIMAL(36,7) AS line_amount
    FROM {VALIDATED_ENTRIES}"""

STREAM_LINE_UPSERT = """
    SELECT order_id, line_number, entry_id, product_id, quantity, unit_price, discount_rate, promo_code,
           min(sent_at) OVER (PARTITION BY order_id, line_number) AS created_at, sent_at AS updated_at
    FROM line_feed WHERE order_id IS NOT NULL AND line_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY sent_at DESC, entry_id DESC) = 1"""

STREAM_EXCEPTION_TREND = """
    SELECT order_date::DATE AS order_day,
           if(unit_price <= 0, 'NegativePrice', 'DiscontinuedSKU') AS exception_type,
           count(DISTINCT order_id) AS orders, count(*) AS line_count, sum(line_total) AS revenue_at_risk
    FROM order_detail JOIN order_header USING (order_id) JOIN product USING (product_id)
    WHERE unit_price <= 0 OR sell_end_date <= order_date GROUP BY ALL"""

STREAM_READY_ORDERS = """
    SELECT order_id, customer_id, count(*) AS lines_count, total_due,
           max(greatest(h.recorded_at, d.recorded_at)) AS complete_at
    FROM order_header h JOIN order_detail d USING (order_id) JOIN product USING (product_id)
    SEMI JOIN customer_account USING (customer_id)
    WHERE order_qty > 0 AND unit_price > 0 AND (sell_end_date <= order_date) IS NOT TRUE
    GROUP BY order_id, customer_id, total_due, sub_total HAVING abs(sub_total - sum(line_total)) <= 0.01"""

STREAM_ORDERS_WITHOUT_LINES = """
    SELECT order_id, customer_id, total_due, recorded_at + INTERVAL 1 HOUR AS deadline
    FROM order_header h
    ANTI JOIN order_detail d ON d.order_id = h.order_id AND d.recorded_at <= h.recorded_at + INTERVAL 1 HOUR"""

STREAM_CONVERSION_GAP = """
    SELECT customer_id, count(order_id) AS orders, max(order_date) AS last_order_date,
           max(order_date) FILTER (online_flag AND order_date < TIMESTAMP '2014-07-01 12:00:00')
               AS last_online_date,
           (last_online_date >= TIMESTAMP '2014-06-01 12:00:00') IS NOT TRUE AS in_gap
    FROM customer_account LEFT JOIN order_header USING (customer_id) GROUP BY customer_id"""

STREAM_ROLLING_ORDER_VOLUME = """
    SELECT date_trunc('hour', order_date) + to_hours(ahead) AS window_end,
           if(online_flag, 'AWD', 'B2B') AS channel, count(*) AS orders, sum(total_due) AS total_due,
           max(total_due) AS max_total_due
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM order_header) GROUP BY ALL"""
