"""Independent DuckDB reference queries that give tests the expected results of the predefined loads."""

_LOADED_AT = "TIMESTAMP '2014-07-07'"
_FIRST_LOADED_AT = "TIMESTAMP '2014-06-30'"
_IN_WINDOW = "online_flag AND order_date BETWEEN TIMESTAMP '2014-02-11' AND TIMESTAMP '2014-02-28'"

# Source lines with their line number, amounts and promo code.
PRICED_LINES = """(
    SELECT d.*, (row_number() OVER (PARTITION BY order_id ORDER BY detail_id))::INT AS line_number,
           least(unit_price_discount, 0.5) AS capped, round(capped::DECIMAL(9,4), 3) AS rate,
           order_qty * unit_price AS gross, round(gross * (1 - capped), 4) AS net,
           upper(replace(concat(category, '-', type), ' ', ''))[1:32] AS promo_code,
           order_id IN (SELECT order_id FROM order_header) AS has_order,
           product_id IN (SELECT product_id FROM product) AS has_product
    FROM order_detail d LEFT JOIN special_offer USING (special_offer_id))"""

# Order headers with their channel and tax region.
TAXED_ORDERS = """(
    SELECT h.*, if(online_flag, 'AWD', 'B2B') AS channel, coalesce(code, group_name[1:4]) AS tax_region
    FROM order_header h
    LEFT JOIN ship_address ON address_id = ship_to_address_id
    LEFT JOIN state_province USING (state_province_id)
    LEFT JOIN sales_territory USING (territory_id))"""

# Deduplicated feed entries with their validation result.
VALIDATED_ENTRIES = """(
    WITH verdicts AS (
        SELECT DISTINCT *,
               CASE WHEN order_id IS NULL OR line_number IS NULL OR product_id IS NULL OR quantity IS NULL
                         OR unit_price IS NULL OR discount_rate IS NULL THEN 'null_value'
                    WHEN line_number < 1 OR quantity NOT BETWEEN 1 AND 2147483647 OR unit_price < 0.01
                         OR discount_rate NOT BETWEEN 0 AND 0.5 OR promo_code LIKE '% %'
                         OR length(promo_code) > 32 THEN 'bad_value'
                    WHEN order_id NOT IN (SELECT order_id FROM order_header) THEN 'order_absent'
                    WHEN product_id NOT IN (SELECT product_id FROM product) THEN 'product_absent'
                    ELSE 'accepted' END AS verdict
        FROM line_feed)
    SELECT *, if(verdict = 'accepted', quantity, NULL)::INT * unit_price * (1 - discount_rate) AS line_amount
    FROM verdicts)"""


# Aggregate for the gross-weighted mean rate, in thousandths. Uses integers because DuckDB divides decimals as doubles.
MEAN_THOUSANDTHS = """coalesce(
    sign(sum(gross * rate)) * sign(sum(gross))
    * ((2 * abs(sum(gross * rate) * 10000000)::HUGEINT + abs(sum(gross) * 10000)::HUGEINT)
       // nullif(2 * abs(sum(gross) * 10000)::HUGEINT, 0)), 0)"""

STORED_RATE = "(if(thousandths > -10000, least(thousandths, 500), NULL)::INT * 0.001)::DECIMAL(4,3)"


def derived_orders_sql(group_column: str = "promo_code") -> str:
    """Return a subquery for the curated orders before they are cast to the target schema."""
    return f"""(
        WITH sums AS (
            SELECT order_id, sum(net) AS net, {MEAN_THOUSANDTHS} AS mean FROM {PRICED_LINES} GROUP BY order_id),
        leaders AS (
            SELECT DISTINCT ON (order_id) order_id, {group_column}::VARCHAR AS leader
            FROM {PRICED_LINES} GROUP BY order_id, {group_column} ORDER BY sum(gross) DESC, {group_column})
        SELECT o.*, net, leader, coalesce(mean, 0) AS thousandths,
               coalesce(['InProcess', 'Approved', 'Backordered', 'Rejected', 'Shipped'][greatest(status, 0)],
                        'Unknown') AS status_desc
        FROM {TAXED_ORDERS} o LEFT JOIN sums USING (order_id) LEFT JOIN leaders USING (order_id))"""


_ORDER_COLUMNS = f"""
    order_id, customer_id, order_date, channel, status, status_desc, territory_id, tax_region,
    sub_total, tax_amt, freight, leader AS promo_code, {STORED_RATE} AS promo_rate,
    try_cast(net AS DECIMAL(19,4)) AS total_due"""

_VALIDATED_ORDERS = f"""(
    SELECT order_id,
           customer_id IN (SELECT customer_id FROM customer_account) AND net IS NOT NULL
           AND coalesce(status BETWEEN 1 AND 5, true)
           AND coalesce(length(rtrim(tax_region, ' ')) BETWEEN 2 AND 4, true)
           AND sub_total >= 0 AND tax_amt >= 0 AND freight >= 0 AND net >= 0 AND thousandths >= 0 AS sound
    FROM {derived_orders_sql()})"""

_VALID_LINE_PREDICATE = "order_qty > 0 AND unit_price >= 0.01 AND rate >= 0"

LOAD_SALES_ORDERS = f"""
    SELECT {_ORDER_COLUMNS}, {_LOADED_AT} AS created_at, {_LOADED_AT} AS updated_at FROM {derived_orders_sql()}"""

LOAD_SALES_ORDER_LINES = f"""
    SELECT order_id, line_number, product_id, order_qty AS quantity, unit_price,
           rate::DECIMAL(4,3) AS discount_rate, promo_code,
           {_LOADED_AT} AS created_at, {_LOADED_AT} AS updated_at,
           (gross * (1 - rate))::DECIMAL(36,7) AS line_amount
    FROM {PRICED_LINES} WHERE has_order AND has_product"""

STAGE_CUSTOMERS = f"""
    SELECT * EXCLUDE (modified_date),
           (customer_id IN (SELECT customer_id FROM order_header WHERE {_IN_WINDOW}))::INT AS awd_flag
    FROM customer_account"""

STAGE_PRODUCTS = """
    SELECT product_id, p.name, product_number, color, standard_cost, list_price, size, weight, category_id,
           p.subcategory_id, discontinued_flag, ((discontinued_flag = 0) IS TRUE)::INT AS awd_eligible
    FROM product p LEFT JOIN product_subcategory USING (subcategory_id)"""

STAGE_ORDER_LINES = f"""
    SELECT detail_id, order_id, product_id, order_qty, unit_price, unit_price_discount,
           gross::DECIMAL(19,4) AS line_amount_full, rate::DECIMAL(4,3) AS disc_rate_capped,
           net::DECIMAL(19,4) AS line_amount_net
    FROM {PRICED_LINES} JOIN order_header USING (order_id) WHERE {_IN_WINDOW}"""

STAGE_ORDERS = f"SELECT {_ORDER_COLUMNS} FROM {derived_orders_sql('product_id')} WHERE {_IN_WINDOW}"

OVERLAY_FULL_LOAD = f"""
    WITH judged_orders AS {_VALIDATED_ORDERS},
    fates(table_name, loaded) AS (
        SELECT 'customer', true FROM customer_account
        UNION ALL SELECT 'product', true FROM product
        UNION ALL SELECT 'sales_order', sound FROM judged_orders
        UNION ALL SELECT 'sales_order_line', sound IS TRUE AND has_product AND {_VALID_LINE_PREDICATE}
                  FROM {PRICED_LINES} LEFT JOIN judged_orders USING (order_id)
        UNION ALL SELECT unnest(['customer', 'product', 'sales_order', 'sales_order_line']), NULL)
    SELECT table_name, count(*) FILTER (loaded) AS rows_loaded, count(*) FILTER (NOT loaded) AS rows_rejected
    FROM fates GROUP BY table_name"""

OVERLAY_STRICT_LOAD = f"""
    WITH offered(table_name, candidate_rows, bad_rows) AS (
        SELECT 'customer', count(*), 0 FROM customer_account
        UNION ALL SELECT 'product', count(*), 0 FROM product
        UNION ALL SELECT 'sales_order', count(*), count(*) FILTER (NOT sound) FROM {_VALIDATED_ORDERS}
        UNION ALL SELECT 'sales_order_line', count(*), count(*) FILTER (NOT ({_VALID_LINE_PREDICATE}))
                  FROM {PRICED_LINES} WHERE has_order AND has_product)
    SELECT *, if(max(bad_rows) OVER () = 0, candidate_rows, 0) AS rows_written FROM offered"""

OVERLAY_WINDOW_LOAD = f"""
    SELECT 'customer' AS table_name, count(*) AS row_count, count(*) FILTER (awd_flag = 1) AS flagged_rows,
           NULL::DECIMAL(38,4) AS net_amount
    FROM ({STAGE_CUSTOMERS})
    UNION ALL SELECT 'product', count(*), count(*) FILTER (discontinued_flag = 0), NULL FROM product
    UNION ALL SELECT 'sales_order', count(*), NULL, coalesce(sum(total_due), 0) FROM ({STAGE_ORDERS})
    UNION ALL SELECT 'sales_order_line', count(*), NULL, coalesce(sum(line_amount_net), 0)
              FROM ({STAGE_ORDER_LINES})"""

RECONCILE_ORDER_TOTALS = f"""
    SELECT order_id, sum(net)::DECIMAL(19,4) AS header_total_due,
           sum(gross * (1 - rate)) FILTER (has_product) AS lines_total_due,
           header_total_due - lines_total_due AS delta
    FROM {PRICED_LINES} WHERE has_order
    GROUP BY order_id HAVING abs(delta) > 0.01 ORDER BY abs(delta) DESC, order_id LIMIT 20"""

APPEND_WITH_DEFAULTS = f"""
    SELECT order_id, customer_id, order_date, if(online_flag, 'AWD', 'B2B') AS channel, status,
           if(online_flag, NULL, territory_id) AS territory_id, NULL::VARCHAR AS promo_code,
           0::DECIMAL(4,3) AS promo_rate, total_due, {_LOADED_AT} AS created_at, {_LOADED_AT} AS updated_at
    FROM order_header"""

REVALIDATE_LINE_CONSTRAINTS = f"""
    WITH counts AS (
        SELECT count(*) - count(DISTINCT (order_id, line_number)) AS PK,
               count(*) FILTER (NOT has_order) AS FK_Order, count(*) FILTER (NOT has_product) AS FK_Product,
               count(*) FILTER (order_qty <= 0) AS Qty, count(*) FILTER (unit_price < 0.01) AS Price,
               count(*) FILTER (rate < 0) AS Discount, count(*) FILTER (line_number < 1) AS LineNumberPos,
               count(*) FILTER (gross * (1 - rate) < 0) AS LineAmountNonNeg,
               count(*) FILTER (promo_code LIKE '% %') AS PromoCode_NoSpaces
        FROM {PRICED_LINES})
    SELECT *, violations > 0 AS is_disabled, violations > 0 AS is_not_trusted
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE violations)"""

LINE_FEED_UPSERT = f"""
    WITH stored AS (
        SELECT order_id, line_number,
               struct_pack(product_id, quantity := order_qty, unit_price,
                           discount_rate := rate::DECIMAL(4,3)) AS earlier
        FROM {PRICED_LINES}),
    fed AS (
        SELECT DISTINCT ON (order_id, line_number) order_id, line_number,
               struct_pack(product_id, quantity := quantity::INT, unit_price,
                           discount_rate := discount_rate::DECIMAL(4,3)) AS later
        FROM {VALIDATED_ENTRIES} WHERE verdict = 'accepted' ORDER BY sent_at DESC, entry_id DESC),
    merged AS (
        SELECT order_id, line_number, unnest(coalesce(later, earlier)),
               CASE WHEN earlier IS NULL THEN 'inserted'
                    WHEN later <> earlier THEN 'updated' ELSE 'kept' END AS merge_action
        FROM stored FULL JOIN fed USING (order_id, line_number))
    SELECT * EXCLUDE (merge_action),
           (quantity * unit_price * (1 - discount_rate))::DECIMAL(36,7) AS line_amount, merge_action
    FROM merged"""

INCREMENTAL_ORDER_MERGE = f"""
    SELECT order_id, customer_id, count(detail_id) AS line_count, sum(net)::DECIMAL(19,4) AS total_due,
           if(h.recorded_at < {_FIRST_LOADED_AT}, {_FIRST_LOADED_AT}, {_LOADED_AT}) AS created_at,
           if(greatest(h.recorded_at, max(d.recorded_at)) < {_FIRST_LOADED_AT},
              {_FIRST_LOADED_AT}, {_LOADED_AT}) AS updated_at
    FROM order_header h LEFT JOIN {PRICED_LINES} d USING (order_id)
    GROUP BY order_id, customer_id, h.recorded_at"""

MONTHLY_BACKFILL_RESTART = f"""
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_id) AS orders,
           count(*) AS line_count, sum(gross) AS amount_full, sum(net) AS amount_net
    FROM {PRICED_LINES} JOIN order_header USING (order_id) GROUP BY ALL"""

CLUSTER_SALES_ORDERS_BY_PROMO = LOAD_SALES_ORDERS

CLUSTER_ORDERS_BY_CUSTOMER = """
    SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, last(order_id ORDER BY order_date, order_id) AS last_order_id,
           sum(total_due) AS total_due
    FROM order_header GROUP BY customer_id"""

CLUSTER_LINES_BY_PRODUCT = """
    SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS orders,
           sum(order_qty)::BIGINT AS units, sum(line_total) AS revenue
    FROM order_detail GROUP BY product_id"""

# Source orders and lines, each flagged with whether a full load accepts it.
_LOAD_OUTCOME_CTES = f"""
    fated_orders AS MATERIALIZED (FROM {derived_orders_sql()} JOIN {_VALIDATED_ORDERS} USING (order_id)),
    fated_lines AS MATERIALIZED (
        SELECT l.*, (gross * (1 - rate))::DECIMAL(36,7) AS line_amount, sound AS order_loaded,
               sound AND has_product AND {_VALID_LINE_PREDICATE} AS loaded, customer_id, order_date
        FROM {PRICED_LINES} l JOIN fated_orders USING (order_id))"""

OVERLAY_ACCESS_PATHS = f"""
    WITH {_LOAD_OUTCOME_CTES},
    keyed(access_path, key_value, amount) AS (
        SELECT unnest(['customer', 'territory', 'promo']), unnest([customer_id::TEXT, territory_id::TEXT, leader]),
               net::DECIMAL(36,7)
        FROM fated_orders WHERE sound
        UNION ALL
        SELECT unnest(['order', 'product']), unnest([order_id::TEXT, product_id::TEXT]), line_amount
        FROM fated_lines WHERE loaded)
    SELECT access_path, key_value, count(*) AS row_count, sum(amount) AS amount FROM keyed GROUP BY ALL"""

_LOADED_TOTALS = f"""(
    WITH {_LOAD_OUTCOME_CTES}
    SELECT order_id, o.customer_id, o.net::DECIMAL(19,4) AS header_total_due, count(detail_id) AS line_count,
           sum(line_amount) AS lines_total_due, sum(order_qty * standard_cost) AS cost,
           header_total_due - lines_total_due AS delta
    FROM fated_orders o
    LEFT JOIN (FROM fated_lines JOIN product USING (product_id) WHERE loaded) USING (order_id)
    WHERE sound GROUP BY order_id, o.customer_id, o.net)"""

CURATED_SQL_LEDGER = f"""
    SELECT customer_id, account_number, count(order_id) AS orders,
           coalesce(sum(header_total_due), 0) AS header_total_due, coalesce(sum(line_count), 0)::BIGINT AS line_count,
           coalesce(sum(lines_total_due), 0) AS lines_total_due, coalesce(sum(cost), 0) AS lines_cost,
           count(*) FILTER (abs(delta) > 0.01) AS mismatched_orders
    FROM customer_account LEFT JOIN {_LOADED_TOTALS} USING (customer_id) GROUP BY ALL"""

CURATED_SQL_MISMATCHES = f"""
    SELECT order_id, header_total_due, lines_total_due, delta FROM {_LOADED_TOTALS}
    WHERE abs(delta) > 0.01 ORDER BY abs(delta) DESC, order_id LIMIT 20"""

BILLED_TO_CURATED_BRIDGE = f"""
    WITH {_LOAD_OUTCOME_CTES},
    postings AS (
        SELECT order_date, total_due AS billed_total, if(sound, 0, total_due) AS rejected_order_amount,
               if(sound, tax_amt + freight, 0) AS tax_and_freight,
               if(sound, total_due - tax_amt - freight, 0)::DECIMAL(38,6) AS header_gap
        FROM fated_orders
        UNION ALL BY NAME
        SELECT order_date, -line_total AS header_gap, line_total - net::DECIMAL(30,4) AS repricing,
               if(loaded, 0, net) AS rejected_line_amount,
               if(loaded, net::DECIMAL(30,4) - line_amount, 0) AS rate_rounding,
               if(loaded, line_amount, 0) AS curated_total
        FROM fated_lines WHERE order_loaded)
    SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(COLUMNS(* EXCLUDE order_date)), 0)
    FROM postings GROUP BY ALL"""


def _validated_orders_before_sql(cutoff: str) -> str:
    cutoff_filter = f"WHERE recorded_at < TIMESTAMP '{cutoff}'"
    ctes = f"order_header AS (FROM main.order_header {cutoff_filter}), order_detail AS (FROM main.order_detail {cutoff_filter})"
    return f"(WITH {ctes} FROM {_VALIDATED_ORDERS})"


QUARANTINE_REPLAY = f"""
    WITH {_LOAD_OUTCOME_CTES},
    fates AS (
        SELECT order_id, net, o.sound AS loaded, [a.sound, b.sound, c.sound, o.sound] AS rounds
        FROM fated_orders o
        LEFT JOIN {_validated_orders_before_sql("2014-06-15")} a USING (order_id)
        LEFT JOIN {_validated_orders_before_sql("2014-06-29")} b USING (order_id)
        LEFT JOIN {_validated_orders_before_sql("2014-07-01")} c USING (order_id)),
    lines AS (
        SELECT d.order_id, count(*) FILTER (loaded) AS kept, count(*) AS known
        FROM order_detail d LEFT JOIN fated_lines USING (detail_id) GROUP BY d.order_id)
    SELECT order_id,
           CASE WHEN loaded IS NULL THEN 'no_header'
                WHEN loaded THEN if(list_contains(rounds, false), 'released', 'loaded')
                ELSE if(list_contains(rounds, true), 'withdrawn', 'quarantined') END AS state,
           list_position(rounds, true)::INT AS first_loaded_round, coalesce(kept, 0) AS loaded_lines,
           coalesce(known - kept, 0) AS quarantined_lines, if(loaded, net, NULL)::DECIMAL(19,4) AS total_due
    FROM fates FULL JOIN lines USING (order_id)"""

RESTATE_CORRECTED_ORDERS = f"""
    WITH merged AS (SELECT *, quantity * unit_price AS gross, discount_rate AS rate FROM ({LINE_FEED_UPSERT})),
    sums AS (
        SELECT order_id, count(*) FILTER (merge_action = 'inserted') AS inserted_lines,
               count(*) FILTER (merge_action = 'updated') AS updated_lines,
               sum(round(line_amount, 4)) AS net, {MEAN_THOUSANDTHS} AS thousandths
        FROM merged GROUP BY order_id)
    SELECT order_id, inserted_lines, updated_lines, o.total_due AS old_total_due,
           try_cast(net AS DECIMAL(19,4)) AS total_due, o.promo_rate AS old_promo_rate, {STORED_RATE} AS promo_rate
    FROM sums JOIN ({LOAD_SALES_ORDERS}) o USING (order_id) WHERE inserted_lines + updated_lines > 0"""

ADD_RULES_WITH_CHECK = f"""
    WITH orders AS (
        SELECT order_id, [channel NOT IN ('AWD', 'B2B'), status NOT BETWEEN 1 AND 5,
                          length(rtrim(tax_region, ' ')) NOT BETWEEN 2 AND 4,
                          least(sub_total, tax_amt, freight, total_due) < 0, updated_at < created_at] AS breaks
        FROM ({LOAD_SALES_ORDERS})),
    judged AS MATERIALIZED (
        SELECT 'sales_order' AS table_name, breaks, list_contains(breaks, true) AS removed FROM orders
        UNION ALL
        SELECT 'sales_order_line', [line_number < 1, line_amount < 0, promo_code LIKE '% %'] AS own,
               list_contains(own || breaks, true)
        FROM ({LOAD_SALES_ORDER_LINES}) JOIN orders USING (order_id)),
    checks(table_name, names) AS (
        VALUES ('sales_order', ['Channel', 'Status', 'TaxRegionLen', 'NonNeg', 'Timestamps']),
               ('sales_order_line', ['LineNumberPos', 'LineAmountNonNeg', 'PromoCode_NoSpaces'])),
    counts AS (
        SELECT rule_name, table_name, count(removed) AS row_count, count(*) FILTER (NOT removed) AS remaining,
               count(*) FILTER (breaks[place]) AS violations
        FROM (SELECT table_name, unnest(names) AS rule_name, generate_subscripts(names, 1) AS place FROM checks)
        LEFT JOIN judged USING (table_name) GROUP BY ALL)
    SELECT 1 AS attempt, rule_name, table_name, row_count, violations,
           if(violations = 0, 'added', 'refused') AS outcome, violations = 0 AS is_enforced
    FROM counts
    UNION ALL SELECT 2, rule_name, table_name, remaining, 0, if(violations = 0, 'exists', 'added'), true FROM counts"""

LINE_VERSION_HISTORY = """
    WITH counted AS (
        SELECT DISTINCT ON (order_id, line_number, sent_at) *,
               (product_id, quantity, unit_price, discount_rate, promo_code) AS content
        FROM line_feed WHERE order_id IS NOT NULL AND line_number IS NOT NULL ORDER BY entry_id DESC),
    openers AS (
        FROM counted
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id, line_number ORDER BY sent_at))
    SELECT order_id, line_number, (row_number() OVER line)::INT AS version_number, entry_id, product_id, quantity,
           unit_price, discount_rate, promo_code, sent_at AS valid_from, lead(sent_at) OVER line AS valid_to
    FROM openers WINDOW line AS (PARTITION BY order_id, line_number ORDER BY sent_at)"""
