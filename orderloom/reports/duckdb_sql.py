"""Independent DuckDB SQL implementations of the predefined report queries, used as expected results in tests."""

_SHIPPING_TIME = "TIMESTAMP '2014-06-30 12:00:00'"
_EXCEPTION_TIME = "TIMESTAMP '2014-05-01 12:00:00'"
_REPORT_TIME = "TIMESTAMP '2014-07-01 12:00:00'"

_CUSTOMERS = """(
    SELECT a.customer_id, t.name AS region,
           coalesce(s.name, p.first_name || ' ' || p.last_name) AS customer_name,
           coalesce(p.first_name || ' ' || p.last_name, s.name) AS billing_name,
           coalesce(s.name, concat(p.first_name, ' ', p.last_name)) AS shipping_name,
           CASE WHEN a.person_id IS NOT NULL THEN 'Consumer'
                WHEN a.store_id IS NOT NULL THEN 'Store' ELSE 'Unknown' END AS segment,
           greatest(a.modified_date, p.modified_date, s.modified_date) AS last_modified
    FROM customer_account a
    LEFT JOIN person p USING (person_id)
    LEFT JOIN retail_store s USING (store_id)
    LEFT JOIN sales_territory t USING (territory_id))"""

_LINES = """(
    SELECT d.*, p.sell_end_date, p.product_id IS NOT NULL AS in_catalog,
           replace(o.description, ' ', '')[1:12] AS shortened,
           coalesce(shortened, concat('SO', d.special_offer_id)) AS code
    FROM order_detail d
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN special_offer o ON o.special_offer_id = d.special_offer_id)"""

_VALID_LINE_CONDITION = f"in_catalog AND order_qty > 0 AND unit_price > 0 AND (sell_end_date <= {_SHIPPING_TIME}) IS NOT TRUE"

_LINE_TOTALS = f"""(
    SELECT order_id, count(*) AS line_count, count(*) FILTER ({_VALID_LINE_CONDITION}) AS valid_lines,
           coalesce(sum(line_total) FILTER ({_VALID_LINE_CONDITION}), 0) AS valid_total,
           list_sort(list(DISTINCT code)) AS codes
    FROM {_LINES} GROUP BY order_id)"""


def _lookback_condition(interval: str, as_of: str) -> str:
    return f"order_date >= {as_of} - INTERVAL {interval} AND order_date < {as_of}"


def _ready_to_ship_sql(condition: str) -> str:
    return f"""
        SELECT order_id, order_date AS order_date_time, customer_id, shipping_name AS customer_name, region,
               valid_lines AS lines_count, total_due, 'No' AS exceptions_flag,
               date_diff('hour', order_date, {_SHIPPING_TIME})::INT AS priority_score,
               list_aggregate(codes, 'string_agg', ',') AS promo_codes
        FROM order_header JOIN {_CUSTOMERS} USING (customer_id) JOIN {_LINE_TOTALS} USING (order_id)
        WHERE valid_lines > 0 AND abs(sub_total - valid_total) <= 0.01 AND {condition}"""


def _exceptions_sql(
    as_of: str, order_condition: str, line_condition: str = "true"
) -> str:
    return f"""
        WITH scope AS (
            SELECT order_id, c.customer_id IS NOT NULL AS has_account, customer_name IS NULL AS nameless,
                   unnest(['MissingCustomer', 'NoLines', 'NegativePrice', 'DiscontinuedSKU']) AS exception_type
            FROM order_header h LEFT JOIN {_CUSTOMERS} c ON c.customer_id = h.customer_id
            WHERE {order_condition}),
        marked AS (
            SELECT scope.*, detail_id, line_total,
                   in_catalog AND CASE exception_type
                       WHEN 'NegativePrice' THEN unit_price <= 0 AND {line_condition}
                       WHEN 'DiscontinuedSKU' THEN sell_end_date <= {as_of} AND {line_condition}
                       ELSE true END AS affected
            FROM scope LEFT JOIN {_LINES} USING (order_id))
        SELECT order_id, exception_type, count(*) FILTER (affected) AS count_affected_lines,
               coalesce(sum(line_total) FILTER (affected), 0) AS revenue_at_risk
        FROM marked
        GROUP BY order_id, exception_type, has_account, nameless
        HAVING CASE exception_type WHEN 'MissingCustomer' THEN nameless
                                   WHEN 'NoLines' THEN count(detail_id) = 0
                                   ELSE has_account AND count_affected_lines > 0 END"""


_JSON_ARRAY = """'[' || string_agg(
    printf('{"OrderID":%d,"ExceptionType":"%s","CountAffectedLines":%d,"RevenueAtRisk":%s}',
           order_id, exception_type, count_affected_lines, revenue_at_risk::VARCHAR),
    ',' ORDER BY exception_type, order_id) || ']'"""


def _preview_sql(gap_sql: str) -> str:
    return f"""
        {gap_sql}
        ORDER BY lower(rtrim(region, ' ')) NULLS FIRST, segment, lower(rtrim(customer_name, ' ')), customer_id
        LIMIT 50"""


def _conversion_gap_sql(as_of: str) -> str:
    return f"""
        SELECT customer_id, customer_name, region, last_seen_date, 'No' AS has_order_flag, segment
        FROM ({CUSTOMER_DIRECTORY})
        ANTI JOIN (FROM order_header WHERE online_flag AND {_lookback_condition("30 DAY", as_of)}) USING (customer_id)
        WHERE customer_name IS NOT NULL"""


def _unsold_since_sql(start: str, condition: str = "true") -> str:
    return f"""
        SELECT product_id, sku, name, unit_price, 0 AS discontinued_flag, days_listed, true AS zero_sales_flag
        FROM ({SELLABLE_CATALOG}) JOIN product USING (product_id)
        WHERE (last_online_sale >= {start}) IS NOT TRUE AND {condition}"""


READY_TO_SHIP_LAST_24H = _ready_to_ship_sql(
    _lookback_condition("24 HOUR", _SHIPPING_TIME)
)

READY_TO_SHIP_TODAY = _ready_to_ship_sql(f"order_date::DATE = {_SHIPPING_TIME}::DATE")

READY_TO_SHIP_IN_REGION = (
    f"FROM ({READY_TO_SHIP_LAST_24H}) WHERE lower(rtrim(region, ' ')) = 'northwest'"
)

READY_TO_SHIP_FILTERED = f"""
    SELECT * EXCLUDE (customer_name, exceptions_flag, promo_codes)
    FROM ({READY_TO_SHIP_IN_REGION}) SEMI JOIN (FROM {_LINES} WHERE code ILIKE '%black%') USING (order_id)
    WHERE priority_score >= 12"""

ORDER_HOLD_REASONS = f"""
    SELECT order_id, coalesce(t.line_count, 0) AS line_count, coalesce(t.valid_lines, 0) AS valid_lines,
           coalesce(t.valid_total, 0) AS valid_total,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_account) THEN 'NoCustomer'
                WHEN t.line_count IS NULL THEN 'NoLines'
                WHEN t.valid_lines = 0 THEN 'NoValidLines'
                WHEN abs(sub_total - t.valid_total) > 0.01 THEN 'SubtotalMismatch'
                ELSE 'Ready' END AS verdict
    FROM order_header LEFT JOIN {_LINE_TOTALS} t USING (order_id)
    WHERE order_date < {_SHIPPING_TIME}"""

ORDER_PROMO_CODES = f"""
    SELECT order_id, len(codes)::INT AS code_count, list_aggregate(codes, 'string_agg', ',') AS promo_codes
    FROM {_LINE_TOTALS}"""

VALID_LINE_TOTALS = (
    f"SELECT * EXCLUDE (codes) FROM {_LINE_TOTALS} WHERE valid_lines > 0"
)

ORDER_EXCEPTIONS_48H = _exceptions_sql(
    _EXCEPTION_TIME, _lookback_condition("48 HOUR", _EXCEPTION_TIME)
)

ORDER_EXCEPTIONS_FILTERED = _exceptions_sql(
    _EXCEPTION_TIME,
    f"""{_lookback_condition("48 HOUR", _EXCEPTION_TIME)} AND lower(rtrim(region, ' ')) = 'northwest'
        AND order_id IN (SELECT order_id FROM {_LINES} WHERE in_catalog AND code ILIKE '%disc%')""",
    "code ILIKE '%disc%'",
)

ORDERS_MISSING_A_CUSTOMER = (
    f"FROM ({ORDER_EXCEPTIONS_48H}) WHERE exception_type = 'MissingCustomer'"
)

ORDERS_WITHOUT_LINES = f"FROM ({ORDER_EXCEPTIONS_48H}) WHERE exception_type = 'NoLines'"

ORDERS_WITH_UNPRICED_LINES = (
    f"FROM ({ORDER_EXCEPTIONS_48H}) WHERE exception_type = 'NegativePrice'"
)

ORDERS_WITH_DISCONTINUED_PRODUCTS = (
    f"FROM ({ORDER_EXCEPTIONS_48H}) WHERE exception_type = 'DiscontinuedSKU'"
)

EXCEPTION_TOTALS = f"""
    SELECT count(*) AS row_count,
           round(coalesce(sum(revenue_at_risk), 0), 4)::DECIMAL(19,4) AS revenue_at_risk_total
    FROM ({ORDER_EXCEPTIONS_48H})"""

EXCEPTION_JSON_DOCUMENT = (
    f"SELECT {_JSON_ARRAY} AS report_json FROM ({ORDERS_WITH_UNPRICED_LINES})"
)

EXCEPTION_OUTPUTS = f"""
    SELECT exception_type, min(order_id) AS first_order_id, count(*) AS row_count,
           round(sum(revenue_at_risk), 4)::DECIMAL(19,4) AS revenue_at_risk_total, {_JSON_ARRAY} AS report_json
    FROM ({ORDER_EXCEPTIONS_48H}) GROUP BY exception_type, order_id >> 16
    UNION ALL BY NAME {EXCEPTION_TOTALS}"""

_RECENT_IN_REGION = f"{_lookback_condition('48 HOUR', _EXCEPTION_TIME)} AND lower(rtrim(region, ' ')) = 'northwest'"
_RECENT_WITH_PROMO = f"""{_lookback_condition("48 HOUR", _EXCEPTION_TIME)}
    AND order_id IN (SELECT order_id FROM {_LINES} WHERE in_catalog AND code ILIKE '%disc%')"""

ORDER_EXCEPTIONS_SQL = f"""
    SELECT 'all' AS call_name, * FROM ({ORDER_EXCEPTIONS_48H})
    UNION ALL SELECT 'type', * FROM ({ORDERS_WITH_UNPRICED_LINES})
    UNION ALL SELECT 'region', * FROM ({_exceptions_sql(_EXCEPTION_TIME, _RECENT_IN_REGION)})
    UNION ALL SELECT 'promo', * FROM ({_exceptions_sql(_EXCEPTION_TIME, _RECENT_WITH_PROMO, "code ILIKE '%disc%'")})"""

EXCEPTION_HISTORY_JSON_EXPORT = _exceptions_sql(
    _REPORT_TIME, f"order_date < {_REPORT_TIME}"
)

READY_ORDERS_WITH_EXCEPTIONS = f"""
    SELECT flagged.*, ready.total_due
    FROM ({_exceptions_sql(_SHIPPING_TIME, _lookback_condition("24 HOUR", _SHIPPING_TIME))}) flagged
    JOIN ({READY_TO_SHIP_LAST_24H}) ready USING (order_id)"""

DAILY_EXCEPTION_TREND = """
    SELECT order_date::DATE AS order_day,
           if(unit_price <= 0, 'NegativePrice', 'DiscontinuedSKU') AS exception_type,
           count(DISTINCT order_id) AS orders, sum(line_total) AS revenue_at_risk
    FROM order_detail JOIN order_header USING (order_id) JOIN product USING (product_id)
    WHERE unit_price <= 0 OR sell_end_date <= order_date
    GROUP BY ALL ORDER BY order_day DESC, exception_type LIMIT 20"""

CUSTOMER_PROFILES = f"SELECT customer_id, customer_name, region, segment, last_modified FROM {_CUSTOMERS}"

CUSTOMER_DIRECTORY = f"""
    SELECT customer_id, customer_name, region, segment,
           max(greatest(last_modified, order_date)) AS last_seen_date
    FROM {_CUSTOMERS} LEFT JOIN order_header USING (customer_id)
    GROUP BY ALL"""

CONVERSION_GAP = _conversion_gap_sql(_REPORT_TIME)

CONVERSION_GAP_PREVIEW = _preview_sql(CONVERSION_GAP)

CONVERSION_GAP_LIVE_PREVIEW = _preview_sql(
    _conversion_gap_sql("current_localtimestamp()")
)

SELLABLE_CATALOG = f"""
    SELECT product_id, product_number AS sku, list_price AS unit_price, category_name AS category,
           s.name AS subcategory, date_diff('day', sell_start_date, {_REPORT_TIME})::INT AS days_listed,
           (SELECT max(order_date) FROM order_detail d JOIN order_header USING (order_id)
            WHERE d.product_id = p.product_id AND online_flag AND order_date < {_REPORT_TIME}
           ) AS last_online_sale
    FROM product p LEFT JOIN product_subcategory s USING (subcategory_id)
    WHERE (sell_start_date > {_REPORT_TIME} OR sell_end_date <= {_REPORT_TIME}) IS NOT TRUE"""

NEVER_SOLD_THIS_WEEK = _unsold_since_sql("TIMESTAMP '2014-06-29'")

NEVER_SOLD_LAST_7_DAYS = _unsold_since_sql(f"{_REPORT_TIME} - INTERVAL 7 DAY")

NEVER_SOLD_ROLLING_BY_CATEGORY = _unsold_since_sql(
    f"{_REPORT_TIME} - INTERVAL 7 DAY", "lower(rtrim(category, ' ')) = 'bikes'"
)

TOP_ORDERS = f"""
    SELECT order_id, order_date::DATE AS order_date, billing_name AS customer_name,
           sub_total, tax_amt, freight, total_due
    FROM order_header JOIN {_CUSTOMERS} USING (customer_id)
    ORDER BY total_due DESC, order_id LIMIT 10"""

TOP_ORDERS_CSV_EXPORT = f"""
    SELECT order_id, order_date, nullif(trim(customer_name, ' '), '') AS customer_name, total_due
    FROM ({TOP_ORDERS})"""

ORDER_BOOK_CSV_ROUND_TRIP = f"""
    SELECT order_id, order_date, nullif(rtrim(billing_name, ' '), '') AS customer_name, status,
           sub_total, tax_amt, freight, total_due
    FROM order_header JOIN {_CUSTOMERS} USING (customer_id)"""
