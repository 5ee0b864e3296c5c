"""Order book test data. All names, codes and amounts are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.schemas import SOURCE_COLUMNS, get_source_key

NOON = datetime(2014, 6, 30, 12)
LONG_AGO = datetime(2013, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default values for required columns that a test row omits.
_COLUMN_DEFAULTS = {
    "order_header": dict(
        customer_id=1,
        order_date=NOON - timedelta(hours=1),
        online_flag=True,
        sub_total=10,
        tax_amt=0,
        freight=0,
        total_due=10,
        recorded_at=NOON,
    ),
    "order_detail": dict(
        order_id=1,
        product_id=1,
        order_qty=1,
        unit_price=10,
        unit_price_discount=0,
        line_total=10,
        recorded_at=NOON,
    ),
    "line_feed": dict(
        batch_id=1,
        order_id=1,
        line_number=1,
        product_id=1,
        quantity=1,
        unit_price=10,
        discount_rate=0,
        sent_at=NOON,
        received_at=NOON,
    ),
    "customer_account": dict(account_number="A", modified_date=LONG_AGO),
    "person": dict(modified_date=LONG_AGO),
    "retail_store": dict(modified_date=LONG_AGO),
    "product": dict(name="Widget", product_number="W", standard_cost=1, list_price=10),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Ana",
    "ana  ",
    "  Émile",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "dos\r\nbreak\r\n",
    "#hash,\0tab\t",
    "null",
    "自転車 🚲",
    "long" * 2000,
]


def rows(columns, *values):
    """Build row dictionaries from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def to_arrow(table, partial_rows):
    """Build an Arrow source table from partial rows. Keys default to the 1-based row number."""
    defaults = _COLUMN_DEFAULTS.get(table, {})
    full_rows = [
        {get_source_key(table): row_num, **defaults, **row}
        for row_num, row in enumerate(partial_rows, 1)
    ]
    columns = {}
    for name, data_type in SOURCE_COLUMNS[table].items():
        values = [row.get(name) for row in full_rows]
        if data_type.startswith("decimal"):
            precision_and_scale = map(
                int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
            )
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(decimals, pa.decimal128(*precision_and_scale))
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_order_book(output_dir, **tables):
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table in SOURCE_COLUMNS:
        pq.write_table(
            to_arrow(table, tables.get(table, [])),
            Path(output_dir) / f"{table}.parquet",
        )
    return str(output_dir)


def make_shop_tables():
    """Build a dataset of eight orders around noon on Monday 30 June 2014, small enough to verify by hand."""
    new_year = datetime(2014, 1, 1)
    lines = rows(
        "order_id product_id order_qty unit_price unit_price_discount special_offer_id line_total",
        (101, 1, 2, 100, 0, 1, 200),
        (101, 1, 1, 100, 0.1, 2, 90),
        (102, 1, 1, 50, 0, 7, 50),
        (104, 1, 1, 40, 0, 1, 40),
        (104, 2, 1, -10, 0, 1, -10),
        (105, 1, 1, 100, 0.6, 2, 40),
        (105, 1, 1, 0, 0, 1, 0),
        (106, 3, 1, 10, 0, 3, 10),
        (107, 1, 1, -5, 0, 1, -5),
        (108, 3, 1, 1000, 0.0125, 2, 987.5),
    )
    orders = rows(
        "order_id customer_id order_date online_flag territory_id ship_to_address_id sub_total",
        (101, 1, datetime(2014, 6, 30, 10, 59), True, 1, 1, 290),
        (102, 3, datetime(2014, 6, 29, 12), True, 2, None, 50.01),
        (103, 2, datetime(2014, 6, 30, 8), False, 2, None, 0),
        (104, 1, datetime(2014, 6, 30, 9), True, 1, 1, 30),
        (105, 1, datetime(2014, 6, 30, 11), True, 1, None, 40),
        (106, 2, datetime(2014, 6, 30, 15), False, 2, None, 10),
        (107, 99, datetime(2014, 6, 30, 7), True, None, None, -5),
        (108, 1, datetime(2014, 6, 25), True, None, None, 987.5),
    )
    return dict(
        order_header=[{**order, "total_due": order["sub_total"]} for order in orders],
        order_detail=lines,
        customer_account=rows(
            "person_id store_id territory_id",
            (1, None, 1),
            (2, 1, 2),
            (None, None, 1),
            (None, 1, None),
        ),
        person=rows("first_name last_name", ("Ana", "Lee"), ("Bo", "Ray")),
        retail_store=rows("name modified_date", ("Bike Hub", datetime(2014, 2, 1))),
        sales_territory=rows(
            "name group_name", ("Northwest", "North America"), ("France", "Europe")
        ),
        ship_address=[{"state_province_id": 1}],
        state_province=[{"code": "WA"}],
        product=rows(
            "subcategory_id sell_start_date sell_end_date",
            (1, new_year, None),
            (1, new_year, NOON),
            (None, None, None),
            (1, datetime(2014, 6, 29, 23), None),
            (1, datetime(2015, 1, 1), None),
        ),
        product_subcategory=rows(
            "category_id name category_name", (1, "Road Bikes", "Bikes")
        ),
        special_offer=rows(
            "description type category",
            ("List Price", "Plain", "All"),
            ("Bulk Discount 11 to 14", "Bulk Rate", "Trade"),
            (" ", "Clearance", None),
        ),
    )


def make_edge_case_tables(seed):
    """Generate a random order book from edge cases: ties, nulls, orphan keys, extreme ids and unusual text."""
    rng = random.Random(seed)
    choice = rng.choice
    timestamps = [
        anchor + offset + delta
        for anchor in (NOON, datetime(2014, 5, 1, 12), datetime(2014, 7, 1, 12))
        for offset in (
            timedelta(hours=hours)
            for hours in (12, 0, -1, -12, -13, -24, -48, -60, -168, -720, -1440)
        )
        for delta in (timedelta(0), timedelta(microseconds=-1), timedelta(minutes=10))
    ]
    # Both load window boundaries, and a wall-clock time that daylight saving skips in some time zones.
    timestamps += 4 * [
        datetime(2014, 2, 11),
        datetime(2014, 2, 28),
        datetime(2014, 2, 28, 0, 0, 0, 1),
    ]
    timestamps += 2 * [datetime(2014, 3, 9, 2, 30)]
    # The start times of the history replays, and a timestamp before the Unix epoch.
    timestamps += 2 * [
        datetime(2013, 7, 7),
        datetime(2013, 7, 2, 12),
        datetime(1969, 12, 31, 23),
    ]
    lags = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-30, 0, 0, 1, 24, 48, 400)
        for micros in (0, 1)
    ]

    def make_ids(count):
        return [-(2**63), -7, 0, 2**63 - 1, *range(2**40, 2**40 + count - 4)]

    def sample_foreign_key(keys):
        return choice([None, 999, *rng.choices(keys, k=4)])

    def with_modified_date(**columns):
        return dict(columns, modified_date=choice(timestamps))

    customer_ids = make_ids(60)
    product_ids = make_ids(40)
    order_ids = make_ids(600)
    lookup_ids = make_ids(17)
    skewed_customer_ids = [999] * 4 + customer_ids[:2] * 20 + customer_ids[:50]
    skewed_product_ids = [999] * 2 + product_ids[:3] * 15 + product_ids[:30]

    def make_line():
        return dict(
            product_id=choice(skewed_product_ids),
            order_qty=choice([1] * 12 + [2, 3, 0, -1]),
            unit_price=choice(
                ["10"] * 14
                + ["1", "100", "99.9999", "0.0099", "0.01", "0", "-10", "-9.9999"]
            ),
            unit_price_discount=choice(
                ["0"] * 6
                + ["0.0125", "0.5", "0.5001", "1.5", "-0.0004", "-0.0005", "-0.2"]
            ),
            special_offer_id=sample_foreign_key(lookup_ids[:6]),
            line_total=Decimal(
                choice(
                    ["10"] * 4
                    + ["0", "0", "10.01", "9.989999", "-10", "0.000001", "0.00005"]
                )
            ),
        )

    orders, lines = [], []
    frequent_baskets = [[make_line() for _ in range(size)] for size in (1, 2, 2)]
    for order_id in order_ids:
        order_date = choice(timestamps)
        basket = choice(
            [
                choice(frequent_baskets),
                *3 * [[make_line() for _ in range(choice([0, 1, 1, 2, 2, 3, 6]))]],
            ]
        )
        for line in rng.sample(basket, len(basket)):
            is_orphan = rng.random() < 0.05
            lines.append(
                dict(
                    line,
                    order_id=choice([-8, 5, 64]) if is_orphan else order_id,
                    recorded_at=order_date + choice(lags),
                )
            )
        billing_error = Decimal(choice(["0"] * 6 + ["0.01", "-0.0101"]))
        sub_total = round(sum(line["line_total"] for line in basket) + billing_error, 4)
        orders.append(
            dict(
                order_id=order_id,
                customer_id=choice(skewed_customer_ids),
                order_date=order_date,
                online_flag=rng.random() < 0.7,
                status=choice([None, -1, 0, 1, 2, 3, 4, 4, 5, 5, 5, 6]),
                territory_id=sample_foreign_key(lookup_ids[:4]),
                ship_to_address_id=sample_foreign_key(lookup_ids),
                sub_total=sub_total,
                freight=choice([0] * 9 + [-1]),
                total_due=choice(
                    [sub_total] * 60
                    + [sub_total + Decimal("0.01")] * 9
                    + ["99999999999.9999"]
                ),
                recorded_at=order_date + choice(lags),
            )
        )
    for line, detail_id in zip(lines, rng.sample(make_ids(len(lines)), len(lines))):
        line["detail_id"] = detail_id

    defects = [
        *(
            {column: None}
            for column in "order_id line_number product_id quantity unit_price discount_rate".split()
        ),
        *({"quantity": quantity} for quantity in (0, -1, 2**31 - 1, 2**31, -(2**63))),
        *(
            {"discount_rate": rate}
            for rate in ("-0.001", "0.501", "9.999", "10", "-9999.999")
        ),
        *(
            {"promo_code": code}
            for code in ("a b", "end ", "tab\t", "é" * 32, "x" * 33, "x" * 32 + "  ")
        ),
        {"order_id": 999},
        {"product_id": 999},
        {"order_id": 999, "product_id": 999},
        {"line_number": 0},
        {"unit_price": "0.0001", "discount_rate": "1.001"},
    ]
    feed = [
        {
            "entry_id": entry_id,
            "batch_id": rng.randrange(250),
            "order_id": choice(order_ids[:20]),
            "line_number": rng.randint(1, 9),
            "product_id": choice(product_ids[:3]),
            "discount_rate": choice(["0", "0", "0.5", "0.013"]),
            "promo_code": choice([None, "", "Season-Event"]),
            "sent_at": choice(timestamps[:4]),
            **(defects[index % len(defects)] if index < 2 * len(defects) else {}),
        }
        for index, entry_id in enumerate(rng.sample(make_ids(500), 500))
    ]

    return dict(
        order_header=orders,
        order_detail=lines,
        line_feed=feed + rng.choices(feed, k=100),
        customer_account=[
            with_modified_date(
                customer_id=key,
                person_id=sample_foreign_key(lookup_ids),
                store_id=choice([None, sample_foreign_key(lookup_ids)]),
                territory_id=(
                    lookup_ids[index]
                    if index < 2
                    else sample_foreign_key(lookup_ids[:4])
                ),
            )
            for index, key in enumerate(customer_ids)
        ],
        person=[
            with_modified_date(
                person_id=key,
                first_name=choice(EDGE_CASE_TEXTS),
                last_name=choice(EDGE_CASE_TEXTS),
            )
            for key in lookup_ids
        ],
        retail_store=[
            with_modified_date(store_id=key, name=name)
            for key, name in zip(lookup_ids, EDGE_CASE_TEXTS)
        ],
        ship_address=[
            dict(address_id=key, state_province_id=rng.randint(1, 7))
            for key in lookup_ids
        ],
        state_province=[
            {"code": code} for code in ("WA", "WA ", "W ", "ABCD  ", "ABCDE", "")
        ],
        sales_territory=rows(
            "territory_id name group_name",
            *zip(
                lookup_ids,
                ("Northwest", "NORTHWEST  ", " Northwest", "Ärmel"),
                ("Nord", "É", "Os Tarn", "A   B"),
            ),
        ),
        product=[
            dict(
                product_id=key,
                product_number=f"SKU{key}",
                list_price=choice([0, 10]),
                subcategory_id=sample_foreign_key([1, 2, 3]),
                sell_start_date=choice([None, LONG_AGO, choice(timestamps)]),
                sell_end_date=(
                    None if index < 2 else choice([None, None, choice(timestamps)])
                ),
                discontinued_flag=choice([None, 0, 1, 2]),
            )
            for index, key in enumerate(product_ids)
        ],
        product_subcategory=rows(
            "category_id name category_name",
            (1, "a", "Bikes"),
            (2, "b", "BIKES "),
            (2, "c", None),
        ),
        special_offer=rows(
            "special_offer_id description type category",
            *zip(
                lookup_ids,
                (
                    "Bl ack Disc, 5%",
                    "bLaCkdisc",
                    "  ",
                    None,
                    "Fête très longue black",
                    "SO",
                ),
                ("a b", "é", None, None, "long " * 9, "a b"),
                ("x", None, "y", None, "z", "X "),
            ),
        ),
    )
