"""Schemas and defaults for the four curated tables, with their 21 primary key, foreign key and check constraints."""

from orderloom.functions.money import DISCOUNT_CAP, MONEY, RATE
from orderloom.functions.orders import ONLINE_CHANNEL, TRADE_CHANNEL
from orderloom.quality.rules import (
    LOAD_TIME,
    Check,
    Field,
    ForeignKey,
    PrimaryKey,
    TableSpec,
)
from orderloom.sources.schemas import SOURCE_COLUMNS, get_source_key

# Marks a foreign key's parent as a source table rather than a curated one.
SOURCE_PREFIX = "source."

_AUDIT_FIELDS = (
    Field("created_at", "timestamp_ntz", required=True, default=LOAD_TIME),
    Field("updated_at", "timestamp_ntz", required=True, default=LOAD_TIME),
)

# Line amount computed from the stored values. Unlike the net amount, it uses the rounded discount rate.
LINE_AMOUNT = f"try_cast(quantity AS int) * try_cast(unit_price AS {MONEY}) * (1 - try_cast(discount_rate AS {RATE}))"


def _spec_from_source(name: str, source: str) -> TableSpec:
    key = get_source_key(source)
    fields = [
        Field(column, data_type, column == key)
        for column, data_type in SOURCE_COLUMNS[source].items()
    ]
    rules = (
        PrimaryKey("PK", (key,)),
        ForeignKey("FK_Source", (key,), SOURCE_PREFIX + source),
    )
    return TableSpec(name, tuple(fields), rules)


CUSTOMER = _spec_from_source("customer", "customer_account")

PRODUCT = _spec_from_source("product", "product")

SALES_ORDER = TableSpec(
    "sales_order",
    (
        Field("order_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True),
        Field("order_date", "timestamp_ntz", required=True),
        Field("channel", "string", required=True, max_length=8, default=ONLINE_CHANNEL),
        Field("status", "smallint"),
        Field("status_desc", "string", max_length=20),
        Field("territory_id", "bigint"),
        Field("tax_region", "string", max_length=4),
        Field("sub_total", MONEY),
        Field("tax_amt", MONEY),
        Field("freight", MONEY),
        Field("promo_code", "string", max_length=32),
        Field("promo_rate", RATE, required=True, default=0),
        Field("total_due", MONEY, required=True),
        *_AUDIT_FIELDS,
    ),
    (
        PrimaryKey("PK", ("order_id",)),
        ForeignKey("FK_Customer", ("customer_id",), CUSTOMER.name),
        Check("PromoRate", f"promo_rate BETWEEN 0 AND {DISCOUNT_CAP}"),
        Check("Channel", f"channel IN ('{ONLINE_CHANNEL}', '{TRADE_CHANNEL}')"),
        Check("Status", "status BETWEEN 1 AND 5"),
        Check("TaxRegionLen", "length(rtrim(tax_region)) BETWEEN 2 AND 4"),
        Check("NonNeg", "least(sub_total, tax_amt, freight, total_due) >= 0"),
        Check("Timestamps", "updated_at >= created_at"),
    ),
)

SALES_ORDER_LINE = TableSpec(
    "sales_order_line",
    (
        Field("order_id", "bigint", required=True),
        Field("line_number", "int", required=True),
        Field("product_id", "bigint", required=True),
        Field("quantity", "int", required=True),
        Field("unit_price", MONEY, required=True),
        Field("discount_rate", RATE, required=True, default=0),
        Field("promo_code", "string", max_length=32),
        *_AUDIT_FIELDS,
        Field("line_amount", "decimal(36,7)", computed=LINE_AMOUNT),
    ),
    (
        PrimaryKey("PK", ("order_id", "line_number")),
        ForeignKey("FK_Order", ("order_id",), SALES_ORDER.name),
        ForeignKey("FK_Product", ("product_id",), PRODUCT.name),
        Check("Qty", "quantity > 0"),
        Check("Price", "unit_price >= 0.01"),
        Check("Discount", f"discount_rate BETWEEN 0 AND {DISCOUNT_CAP}"),
        Check("LineNumberPos", "line_number >= 1"),
        # Multiply the signs so the check still works when the amount would overflow or underflow a decimal.
        Check(
            "LineAmountNonNeg",
            "sign(quantity) * sign(unit_price) * sign(1 - discount_rate) >= 0",
        ),
        Check("PromoCode_NoSpaces", "NOT contains(promo_code, ' ')"),
    ),
)

LINE_KEY = list(SALES_ORDER_LINE.rule("PK").columns)

# Curated tables in dependency order, parents first.
CURATED_TABLES = (CUSTOMER, PRODUCT, SALES_ORDER, SALES_ORDER_LINE)
