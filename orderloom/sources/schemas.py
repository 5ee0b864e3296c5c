"""Source table schemas. The first column is the primary key, except in the line feed."""

from orderloom.functions.money import MONEY

SOURCE_COLUMNS = {
    "order_header": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp_ntz",
        "online_flag": "boolean",
        "status": "smallint",
        "territory_id": "bigint",
        "ship_to_address_id": "bigint",
        "sub_total": MONEY,
        "tax_amt": MONEY,
        "freight": MONEY,
        "total_due": MONEY,
        "recorded_at": "timestamp_ntz",
    },
    "order_detail": {
        "detail_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "order_qty": "int",
        "unit_price": MONEY,
        "unit_price_discount": "decimal(5,4)",
        "special_offer_id": "bigint",
        "line_total": "decimal(28,6)",
        "recorded_at": "timestamp_ntz",
    },
    "line_feed": {
        "entry_id": "bigint",
        "batch_id": "bigint",
        "order_id": "bigint",
        "line_number": "int",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": MONEY,
        "discount_rate": "decimal(7,3)",
        "promo_code": "string",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "customer_account": {
        "customer_id": "bigint",
        "person_id": "bigint",
        "store_id": "bigint",
        "territory_id": "bigint",
        "account_number": "string",
        "modified_date": "timestamp_ntz",
    },
    "person": {
        "person_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "modified_date": "timestamp_ntz",
    },
    "retail_store": {
        "store_id": "bigint",
        "name": "string",
        "modified_date": "timestamp_ntz",
    },
    "ship_address": {"address_id": "bigint", "state_province_id": "bigint"},
    "product": {
        "product_id": "bigint",
        "name": "string",
        "product_number": "string",
        "color": "string",
        "standard_cost": MONEY,
        "list_price": MONEY,
        "size": "string",
        "weight": "decimal(8,2)",
        "subcategory_id": "bigint",
        "sell_start_date": "timestamp_ntz",
        "sell_end_date": "timestamp_ntz",
        "discontinued_flag": "int",
    },
    "product_subcategory": {
        "subcategory_id": "bigint",
        "category_id": "bigint",
        "name": "string",
        "category_name": "string",
    },
    "special_offer": {
        "special_offer_id": "bigint",
        "description": "string",
        "type": "string",
        "category": "string",
    },
    "sales_territory": {
        "territory_id": "bigint",
        "name": "string",
        "group_name": "string",
    },
    "state_province": {"state_province_id": "bigint", "code": "string"},
}


def get_source_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_COLUMNS[table].items()
    )


def get_source_key(table: str) -> str:
    """Return the name of the table's key column."""
    return next(iter(SOURCE_COLUMNS[table]))
