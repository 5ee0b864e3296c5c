"""DuckDB SQL reference queries that independently compute each recipe's expected result for the tests."""

from orderloom.curated.duckdb_sql import (
    MEAN_THOUSANDTHS,
    PRICED_LINES,
    STORED_RATE,
    TAXED_ORDERS,
    derived_orders_sql,
)

_REPORT_TIME = "TIMESTAMP '2014-07-01 12:00:00'"
_ORDERS_WHERE = (
    "SELECT order_id, customer_id, order_date, total_due FROM order_header WHERE"
)
_ON_SALE = (
    f"(sell_start_date > {_REPORT_TIME} OR sell_end_date <= {_REPORT_TIME}) IS NOT TRUE"
)
_NAMED_ACCOUNTS = "customer_account LEFT JOIN person USING (person_id) LEFT JOIN retail_store USING (store_id)"
_LINES_WITH_OFFERS = "order_detail LEFT JOIN special_offer USING (special_offer_id)"
_SHORT_DESCRIPTION = "replace(description, ' ', '')[1:12]"

# Filters and projections

PRICE_LIST = "SELECT product_number AS sku, list_price, list_price - standard_cost AS margin FROM product"

UNUSUAL_ORDERS = f"{_ORDERS_WHERE} online_flag AND total_due >= 10000 OR sub_total < 0"

ORDERS_TAXED_BY_TERRITORY = (
    f"{_ORDERS_WHERE} ship_to_address_id IS NULL AND territory_id IS NOT NULL"
)

ORDERS_IN_LOAD_WINDOW = f"{_ORDERS_WHERE} order_date BETWEEN TIMESTAMP '2014-02-11' AND TIMESTAMP '2014-02-28'"

OPEN_ORDERS = f"{_ORDERS_WHERE} status IN (1, 2, 3)"

SEASONAL_FEED_ROWS = """
    SELECT entry_id, promo_code FROM line_feed
    WHERE promo_code ILIKE '%sea_on%event%' AND promo_code NOT LIKE '% %'"""

BIKES_ON_SALE = f"""
    SELECT product_id, category_name AS category, s.name AS subcategory
    FROM product JOIN product_subcategory s USING (subcategory_id)
    WHERE lower(rtrim(category_name, ' ')) = 'bikes' AND {_ON_SALE}"""

ORDERS_OF_LAST_48_HOURS = f"""
    {_ORDERS_WHERE} order_date >= TIMESTAMP '2014-06-29 12:00:00' AND order_date < {_REPORT_TIME}"""

ORDERS_OF_THE_DAY = f"{_ORDERS_WHERE} order_date::DATE = DATE '2014-07-01'"

ORDERS_OF_THE_WEEK = f"{_ORDERS_WHERE} order_date >= TIMESTAMP '2014-06-29' AND order_date < {_REPORT_TIME}"

PRODUCTS_ON_SALE = (
    f"SELECT product_id, sell_start_date, sell_end_date FROM product WHERE {_ON_SALE}"
)

ORDERS_THAT_DO_NOT_ADD_UP = (
    f"{_ORDERS_WHERE} abs(total_due - sub_total - tax_amt - freight) > 0.01"
)

LINE_REMARKS = """
    SELECT detail_id, CASE WHEN order_qty <= 0 THEN 'no quantity' WHEN unit_price <= 0 THEN 'no price'
                           WHEN unit_price_discount > 0.5 THEN 'discount capped' END AS remark
    FROM order_detail"""

# Joins and lookups

SALES_LEDGER = """
    SELECT detail_id, order_date, product_number AS sku, line_total
    FROM order_detail JOIN order_header USING (order_id) JOIN product USING (product_id)"""

ORDER_DESTINATIONS = """
    SELECT order_id,
           (SELECT code FROM ship_address JOIN state_province USING (state_province_id)
            WHERE address_id = ship_to_address_id) AS state_code,
           (SELECT name FROM sales_territory t WHERE t.territory_id = h.territory_id) AS territory
    FROM order_header h"""

ORDERS_WITH_LARGEST_LINE = """
    SELECT DISTINCT ON (order_id) order_id, detail_id, line_total
    FROM order_header LEFT JOIN order_detail USING (order_id) ORDER BY line_total DESC, detail_id"""

ORDERS_AGAINST_GAP_WINDOW = f"""
    SELECT order_id, {_REPORT_TIME} - INTERVAL 30 DAY AS window_start, {_REPORT_TIME} AS window_end,
           online_flag AND order_date >= window_start AND order_date < window_end AS converts
    FROM order_header"""

ORDERS_WITH_A_CAPPED_DISCOUNT = """
    SELECT order_id, total_due FROM order_header h
    WHERE EXISTS (FROM order_detail d WHERE d.order_id = h.order_id AND unit_price_discount > 0.5)"""

ACCOUNTS_THAT_NEVER_ORDERED = """
    SELECT customer_id, account_number FROM customer_account LEFT JOIN order_header USING (customer_id)
    WHERE order_id IS NULL"""

PRODUCTS_FLAGGED_AS_SOLD = """
    SELECT product_id, EXISTS (FROM order_detail d WHERE d.product_id = p.product_id) AS sold FROM product p"""

ACCOUNTS_WITH_FIRST_ORDER = """
    SELECT customer_id,
           (SELECT min(order_date) FROM order_header h WHERE h.customer_id = a.customer_id) AS first_order_date
    FROM customer_account a"""

ORDERS_OF_THE_LAST_TRADING_DAY = """
    SELECT order_id, order_date FROM order_header
    WHERE order_date >= (SELECT max(order_date)::DATE FROM order_header)"""

RECORDING_LOG = """
    SELECT order_id, 'header' AS part, recorded_at FROM order_header
    UNION ALL SELECT order_id, 'line', recorded_at FROM order_detail"""

ORDER_COMPLETION_TIMES = """
    SELECT order_id, max(greatest(order_date, h.recorded_at, d.recorded_at)) AS complete_at
    FROM order_header h LEFT JOIN order_detail d USING (order_id) GROUP BY order_id"""

# Aggregations and rankings

DAILY_SALES = """
    SELECT order_date::DATE AS order_day, if(online_flag, 'AWD', 'B2B') AS channel, count(*) AS orders,
           sum(total_due) AS total_due
    FROM order_header GROUP BY ALL"""

LARGEST_ORDER_PER_CUSTOMER = """
    SELECT customer_id, max(total_due) AS largest_total_due FROM order_header GROUP BY ALL"""

BUYERS_PER_TERRITORY = "SELECT territory_id, count(DISTINCT customer_id) AS buyers FROM order_header GROUP BY ALL"

ORDER_BOOK_TOTALS = "SELECT count(*) AS orders, coalesce(sum(total_due), 0) AS total_due FROM order_header"

MEAN_DISCOUNT_PER_PRODUCT = f"""
    SELECT product_id, {MEAN_THOUSANDTHS}::DECIMAL(32,0) * 0.001 AS mean_rate FROM {PRICED_LINES} GROUP BY product_id"""

PROMO_CODES_PER_PRODUCT = f"""
    SELECT product_id, string_agg(code, ',' ORDER BY code) AS promo_codes
    FROM (SELECT DISTINCT product_id, coalesce({_SHORT_DESCRIPTION}, concat('SO', special_offer_id)) AS code
          FROM {_LINES_WITH_OFFERS})
    GROUP BY product_id"""

REPEAT_CUSTOMERS = "SELECT customer_id, count(*) AS orders FROM order_header GROUP BY ALL HAVING orders > 1"

PRODUCTS_AND_THEIR_OFFERS = (
    "SELECT DISTINCT product_id, special_offer_id FROM order_detail"
)

ORDER_SEQUENCE_PER_CUSTOMER = """
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS order_number, order_id
    FROM order_header"""

BEST_PRODUCTS_PER_OFFER = """
    SELECT special_offer_id, product_id, sum(order_qty * unit_price) AS gross,
           (row_number() OVER (PARTITION BY special_offer_id ORDER BY gross DESC, product_id))::INT AS place
    FROM order_detail GROUP BY special_offer_id, product_id QUALIFY place <= 3"""

ORDERS_BY_DAY_AND_SIZE = """
    SELECT order_date::DATE AS order_day, order_id, total_due FROM order_header
    ORDER BY order_day DESC, abs(total_due) DESC, order_id"""

LARGEST_LINES = """
    SELECT detail_id, order_id, line_total FROM order_detail ORDER BY line_total DESC, detail_id LIMIT 50"""

# Derived columns

REPORT_NAMES = f"""
    SELECT customer_id, coalesce(name, first_name || ' ' || last_name) AS customer_name FROM {_NAMED_ACCOUNTS}"""

SHIPPING_NAMES = f"""
    SELECT customer_id, coalesce(name, concat(first_name, ' ', last_name)) AS customer_name
    FROM {_NAMED_ACCOUNTS}"""

BILLING_NAMES = f"""
    SELECT customer_id, coalesce(first_name || ' ' || last_name, name) AS customer_name FROM {_NAMED_ACCOUNTS}"""

CURATED_LINE_CODES = f"SELECT detail_id, promo_code FROM {PRICED_LINES}"

SHIPPING_LINE_CODES = f"""
    SELECT detail_id, coalesce({_SHORT_DESCRIPTION}, concat('SO', special_offer_id)) AS promo_code
    FROM {_LINES_WITH_OFFERS}"""

EXCEPTION_LINE_CODES = f"""
    SELECT detail_id, if({_SHORT_DESCRIPTION} <> '', {_SHORT_DESCRIPTION}, concat('SO', special_offer_id)) AS promo_code
    FROM {_LINES_WITH_OFFERS}"""

ORDER_CHANNELS = f"SELECT order_id, channel FROM {TAXED_ORDERS}"

ORDER_STATUSES = f"SELECT order_id, status_desc FROM {derived_orders_sql()}"

ORDER_TAX_REGIONS = f"SELECT order_id, tax_region FROM {TAXED_ORDERS}"

TIDIED_FEED_CODES = """
    SELECT entry_id, length(rtrim(promo_code, ' '))::INT AS code_length,
           upper(replace(promo_code, ' ', ''))[1:32] AS tidied_code
    FROM line_feed"""

PRODUCT_FALLBACKS = """
    SELECT product_id, coalesce(size, color, 'standard') AS variant,
           if(list_price = 0, standard_cost, list_price) AS asking_price
    FROM product"""

FEED_IN_TABLE_TYPES = """
    SELECT entry_id::VARCHAR AS entry_id, try_cast(quantity AS INT) AS quantity,
           try_cast(f.discount_rate AS DECIMAL(4,3)) AS discount_rate, f.discount_rate <> 0 AS discounted,
           sent_at::DATE AS sent_on
    FROM line_feed f"""

ORDER_REPORT_DEADLINES = """
    SELECT order_id, order_date + INTERVAL 48 HOUR AS reported_until,
           order_date + INTERVAL 30 DAY AS converts_until
    FROM order_header"""

ORDER_AGES = f"""
    SELECT order_id, date_diff('hour', order_date, {_REPORT_TIME})::INT AS age_hours,
           date_diff('day', order_date, {_REPORT_TIME})::INT AS age_days
    FROM order_header"""

ORDER_WEEKS = "SELECT order_id, order_date::DATE - dayofweek(order_date)::INT AS week_start FROM order_header"

ORDERS_PLACED_SO_FAR = "SELECT order_id, order_date FROM order_header WHERE order_date < current_localtimestamp()"

# Amounts

LINE_FACTS = f"""
    SELECT detail_id, order_id, product_id, order_qty, unit_price, unit_price_discount,
           try_cast(gross AS DECIMAL(19,4)) AS line_amount_full, rate::DECIMAL(4,3) AS disc_rate_capped,
           try_cast(net AS DECIMAL(19,4)) AS line_amount_net
    FROM {PRICED_LINES}"""

LINE_AMOUNTS = (
    f"SELECT detail_id, gross * (1 - rate) AS line_amount FROM {PRICED_LINES}"
)

DISCOUNT_EFFECTS = f"""
    SELECT detail_id, gross - net AS discount_given, abs(net - line_total) AS billing_gap,
           net::DOUBLE / nullif(order_qty, 0) AS net_unit_price
    FROM {PRICED_LINES}"""

ORDER_PROMO_RATES = f"""
    SELECT order_id, {STORED_RATE} AS promo_rate
    FROM (SELECT order_id, {MEAN_THOUSANDTHS} AS thousandths FROM {PRICED_LINES} GROUP BY order_id)"""

ORDER_NET_TOTALS = (
    f"SELECT order_id, sum(net) AS total_due FROM {PRICED_LINES} GROUP BY order_id"
)

DOMINANT_PROMOS = f"""
    SELECT DISTINCT ON (order_id) order_id, promo_code FROM {PRICED_LINES}
    GROUP BY order_id, promo_code ORDER BY sum(gross) DESC, promo_code"""

DOMINANT_PRODUCTS = """
    SELECT DISTINCT ON (order_id) order_id, product_id FROM order_detail
    GROUP BY order_id, product_id ORDER BY sum(order_qty * unit_price) DESC, product_id"""

# Storage

ALL_ORDERS = "SELECT * FROM order_header"

COPY_OF_PRODUCTS = "SELECT * FROM product"

ORDERS_LOADED_BY_CHANNEL = "SELECT order_id, customer_id, total_due FROM order_header"

FEED_REBUILT_WITHOUT_REDELIVERIES = "SELECT DISTINCT * FROM line_feed"
