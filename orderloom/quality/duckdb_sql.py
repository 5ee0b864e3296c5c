"""Independent DuckDB reference queries used by the tests to verify the preconfigured data quality jobs."""

from orderloom.curated.duckdb_sql import derived_orders_sql

_BILLED_ORDERS = """(
    SELECT h.*, count(detail_id) AS line_count, coalesce(sum(line_total), 0) AS lines_total
    FROM order_header h LEFT JOIN order_detail USING (order_id) GROUP BY ALL)"""

PRIMARY_KEY_VIOLATIONS = """
    SELECT min(entry_id) AS first_entry_id, order_id, line_number,
           if(order_id IS NULL OR line_number IS NULL, 'null_key', 'duplicate_key') AS violation,
           count(DISTINCT entry_id) AS entries, count(DISTINCT batch_id) AS batches
    FROM line_feed GROUP BY order_id, line_number HAVING violation = 'null_key' OR entries > 1"""

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {key} AS child_id, {column} AS missing_key
        FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent})"""
    for child, key, column, parent in [
        ("order_header", "order_id", "customer_id", "customer_account"),
        ("order_header", "order_id", "territory_id", "sales_territory"),
        ("order_header", "order_id", "ship_to_address_id", "ship_address"),
        ("order_detail", "detail_id", "order_id", "order_header"),
        ("order_detail", "detail_id", "product_id", "product"),
        ("order_detail", "detail_id", "special_offer_id", "special_offer"),
        ("customer_account", "customer_id", "person_id", "person"),
        ("customer_account", "customer_id", "store_id", "retail_store"),
        ("customer_account", "customer_id", "territory_id", "sales_territory"),
        ("product", "product_id", "subcategory_id", "product_subcategory"),
        ("ship_address", "address_id", "state_province_id", "state_province"),
    ]
)

ORDER_CHECK_VIOLATIONS = f"""
    FROM (
        SELECT order_id, unnest([
            CASE WHEN status NOT BETWEEN 1 AND 5 THEN 'Status' END,
            CASE WHEN length(rtrim(tax_region, ' ')) NOT BETWEEN 2 AND 4 THEN 'TaxRegionLen' END,
            CASE WHEN sub_total < 0 OR tax_amt < 0 OR freight < 0 OR net < 0 THEN 'NonNeg' END,
            CASE WHEN thousandths < 0 THEN 'PromoRate' END]) AS rule_name
        FROM {derived_orders_sql()})
    WHERE rule_name IS NOT NULL"""

LINE_CHECK_VIOLATIONS = """
    SELECT DISTINCT * FROM (
        SELECT entry_id, unnest([
            CASE WHEN quantity <= 0 THEN 'Qty' END,
            CASE WHEN unit_price < 0.01 THEN 'Price' END,
            CASE WHEN discount_rate < 0 OR discount_rate > 0.5 THEN 'Discount' END,
            CASE WHEN line_number < 1 THEN 'LineNumberPos' END,
            CASE WHEN quantity::DOUBLE * unit_price * (1 - discount_rate) < 0 THEN 'LineAmountNonNeg' END,
            CASE WHEN promo_code LIKE '% %' THEN 'PromoCode_NoSpaces' END]) AS rule_name, order_id, line_number
        FROM line_feed)
    WHERE rule_name IS NOT NULL"""

COLUMN_VIOLATIONS = """
    WITH problems AS (
        SELECT DISTINCT entry_id, batch_id,
               CASE WHEN COLUMNS(['order_id', 'line_number', 'product_id', 'unit_price']) IS NULL THEN 'null' END,
               CASE WHEN quantity IS NULL THEN 'null'
                    WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow' END AS quantity,
               CASE WHEN discount_rate IS NULL THEN 'null'
                    WHEN abs(discount_rate) > 9.999 THEN 'overflow' END AS discount_rate,
               CASE WHEN length(rtrim(promo_code, ' ')) > 32 THEN 'too_long' END AS promo_code
        FROM line_feed)
    SELECT entry_id, column_name, batch_id, problem
    FROM (UNPIVOT problems ON COLUMNS(* EXCLUDE (entry_id, batch_id)) INTO NAME column_name VALUE problem)"""

FOREIGN_KEY_LIFECYCLE = """
    WITH sizes AS (
        SELECT (SELECT count(*) FROM order_detail SEMI JOIN order_header USING (order_id)) AS seeded,
               count(DISTINCT entry_id) AS fed,
               count(DISTINCT entry_id) FILTER (order_id NOT IN (SELECT order_id FROM order_header)) AS strays
        FROM line_feed WHERE order_id IS NOT NULL),
    steps(step_number, action, row_count, orphan_count, is_disabled) AS (
        SELECT 1, 'disable', seeded, 0, true FROM sizes
        UNION ALL SELECT 2, 'append', seeded + fed, strays, true FROM sizes
        UNION ALL SELECT 3, 'revalidate', seeded + fed, strays, strays > 0 FROM sizes
        UNION ALL SELECT 4, 'delete', seeded + fed - strays, 0, strays > 0 FROM sizes
        UNION ALL SELECT 5, 'revalidate', seeded + fed - strays, 0, false FROM sizes)
    SELECT *, is_disabled AS is_not_trusted FROM steps"""

REPAIR_ORPHANS = """
    WITH removed AS (FROM order_header ANTI JOIN customer_account USING (customer_id))
    SELECT 'order_header' AS table_name, order_id AS row_id, 'customer_absent' AS reason,
           customer_id AS missing_key
    FROM removed
    UNION ALL
    SELECT 'order_detail', detail_id, reason, if(reason = 'product_absent', product_id, order_id)
    FROM (SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM order_header) THEN 'order_absent'
                         WHEN order_id IN (SELECT order_id FROM removed) THEN 'order_removed'
                         WHEN product_id NOT IN (SELECT product_id FROM product) THEN 'product_absent'
                    END AS reason
          FROM order_detail)
    WHERE reason IS NOT NULL"""

DELETE_REJECTED_ORDERS = """
    SELECT order_id, customer_id IS NOT NULL AS has_header, status, count(detail_id) AS line_count,
           coalesce(sum(line_total), 0) AS lines_total
    FROM order_header FULL JOIN order_detail USING (order_id)
    WHERE status IS DISTINCT FROM 4 GROUP BY ALL"""

HEADER_AMOUNT_AUDIT = f"""
    SELECT order_id, line_count, lines_total, sub_total - lines_total AS subtotal_gap,
           total_due::DECIMAL(38,4) - sub_total - tax_amt - freight AS total_gap
    FROM {_BILLED_ORDERS} WHERE abs(subtotal_gap) > 0.01 OR abs(total_gap) > 0.01"""

LATE_ARRIVAL_AUDIT = """
    WITH lags AS (
        SELECT *, recorded_at > order_date + INTERVAL 24 HOUR AS late,
               (SELECT count(*) FROM order_detail d
                WHERE d.order_id = h.order_id AND d.recorded_at > h.order_date + INTERVAL 24 HOUR) AS stragglers
        FROM order_header h)
    SELECT order_date::DATE AS order_day, if(online_flag, 'AWD', 'B2B') AS channel, count(*) AS orders,
           count(*) FILTER (late) AS late_24h,
           count(*) FILTER (recorded_at > order_date + INTERVAL 48 HOUR) AS late_48h,
           sum(if(late, total_due, 0)) AS late_total_due, sum(if(late, 0, stragglers))::BIGINT AS late_lines
    FROM lags GROUP BY ALL"""

DOUBLE_SUBMITTED_ORDERS = """
    WITH contents AS (
        SELECT order_id, list_sort(list((product_id, order_qty, unit_price))) AS content
        FROM order_detail GROUP BY order_id)
    SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, total_due
    FROM order_header JOIN contents USING (order_id)
    WINDOW alike AS (PARTITION BY customer_id, content ORDER BY order_date, order_id)
    QUALIFY order_date <= lag(order_date) OVER alike + INTERVAL 10 MINUTE"""

PRICE_OUTLIER_LINES = """
    WITH medians AS (
        SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
        FROM order_detail WHERE unit_price > 0 GROUP BY product_id)
    SELECT detail_id, order_id, product_id, unit_price, median_price
    FROM order_detail JOIN medians USING (product_id)
    WHERE unit_price > 0 AND (unit_price >= 10 * median_price OR 10 * unit_price <= median_price)"""

ORPHAN_LINE_REASSIGNMENT = f"""
    WITH strays AS (FROM order_detail ANTI JOIN order_header USING (order_id)),
    short AS (SELECT *, sub_total - lines_total AS shortfall FROM {_BILLED_ORDERS} WHERE abs(shortfall) > 0.01)
    SELECT detail_id, d.order_id AS old_order_id, count(h.order_id) AS candidates,
           if(candidates = 1, min(h.order_id), NULL) AS new_order_id
    FROM strays d LEFT JOIN short h
      ON shortfall BETWEEN line_total - 0.01 AND line_total + 0.01
     AND h.recorded_at BETWEEN d.recorded_at - INTERVAL 24 HOUR AND d.recorded_at + INTERVAL 24 HOUR
    GROUP BY detail_id, d.order_id"""

ORPHAN_SCREEN = """
    SELECT order_id, count(*) AS orphan_lines, sum(line_total) AS lines_total
    FROM order_detail ANTI JOIN order_header USING (order_id) GROUP BY order_id"""

TABLE_ROW_COUNTS = """
    SELECT (SELECT count(*) FROM customer_account) AS customers, (SELECT count(*) FROM product) AS products,
           (SELECT count(*) FROM order_header) AS orders, (SELECT count(*) FROM order_detail) AS lines"""
