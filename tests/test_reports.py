"""Test the reports on a dataset small enough to verify by hand."""

import csv
import json
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom.functions.clock import resolve_report_time
from orderloom.reports import (
    catalog,
    customers,
    exceptions,
    exports,
    shipping,
    sql_access,
)
from orderloom.reports.top_orders import top_orders
from orderloom.sources.formats import CSV
from tests.books import EDGE_CASE_TEXTS, NOON, rows
from tests.compare import collect_rows, collect_sorted_rows

SQL_NOON = "TIMESTAMP_NTZ '2014-06-30 12:00:00'"


def test_ready_to_ship_defaults_to_last_24_hours(shop):
    ready_df = shipping.ready_to_ship(shop, as_of=NOON)
    assert collect_sorted_rows(
        ready_df,
        "order_id",
        "customer_name",
        "lines_count",
        "priority_score",
        "promo_codes",
    ) == [
        (101, "Ana Lee", 2, 2, "BulkDiscount,ListPrice"),
        (102, " ", 1, 24, "SO7"),
        (105, "Ana Lee", 1, 1, "BulkDiscount,ListPrice"),
    ]


def test_calendar_day_window_includes_orders_after_report_time(shop):
    ready_df = shipping.ready_to_ship(
        shop, last_24h=False, region="FRANCE ", as_of=NOON
    )
    assert collect_rows(ready_df, "order_id", "priority_score", "promo_codes") == [
        (106, -3, "")
    ]


@pytest.mark.parametrize(
    ("arguments", "order_ids"),
    [
        ((True, None, None, None), [101, 102, 105]),
        ((False, "northwest ", None, None), [101, 105]),
        ((False, None, "l_st%ce", 2), [101]),
        ((True, None, "so7", 24), [102]),
        ((True, None, "\\", None), []),
    ],
)
def test_ready_to_ship_sql_matches_python(spark, shop, arguments, order_ids):
    sql_access.register_ready_to_ship(shop)
    sql_rows = collect_sorted_rows(
        spark.sql(
            f"SELECT * FROM ready_to_ship(?, ?, ?, ?, {SQL_NOON})", list(arguments)
        )
    )
    assert sql_rows == collect_sorted_rows(
        shipping.ready_to_ship(shop, *arguments, NOON)
    )
    assert [row[0] for row in sql_rows] == order_ids


def test_exception_report_returns_sorted_rows_totals_and_json(shop):
    report = exceptions.exception_report(shop, as_of=NOON)
    expected = [
        (104, "DiscontinuedSKU", 1, -10),
        (102, "MissingCustomer", 1, 50),
        (107, "MissingCustomer", 1, -5),
        (104, "NegativePrice", 1, -10),
        (105, "NegativePrice", 1, 0),
        (103, "NoLines", 0, 0),
    ]
    assert collect_rows(report.rows()) == expected
    assert collect_rows(report.totals()) == [(6, 25)]
    records = json.loads(
        report.json_document().first().report_json, parse_float=Decimal
    )
    assert [tuple(record.values()) for record in records] == expected
    assert list(records[0]) == [
        "OrderID",
        "ExceptionType",
        "CountAffectedLines",
        "RevenueAtRisk",
    ]


def test_json_fragments_are_bounded_and_concatenated_in_order(make_book):
    order_ids = [2**40, -1, 65_536, 3, 65_535]
    book = make_book(order_header=rows("order_id", *zip(order_ids)))
    report = exceptions.exception_report(book, as_of=NOON).computed()
    fragments = collect_sorted_rows(
        report.json_fragments(), "exception_type", "first_order_id", "report_json"
    )
    assert [len(json.loads(text)) for *_, text in fragments] == 2 * [1, 2, 1, 1]
    document = json.loads(report.json_document().first().report_json)
    assert [record["OrderID"] for record in document] == 2 * sorted(order_ids)


@pytest.mark.parametrize(
    ("filters", "row_count"),
    [
        ((None, None, None), 6),
        (("nolines ", "FRANCE", None), 1),
        ((None, None, "list_r%e"), 4),
        (("Bent", None, None), 0),
    ],
)
def test_order_exceptions_sql_matches_python(spark, shop, filters, row_count):
    sql_access.register_order_exceptions(shop)
    sql_rows = collect_sorted_rows(
        spark.sql(f"SELECT * FROM order_exceptions(?, ?, ?, {SQL_NOON})", list(filters))
    )
    assert sql_rows == collect_sorted_rows(
        exceptions.exception_report(shop, *filters, NOON).rows()
    )
    assert len(sql_rows) == row_count


def test_registering_sql_function_does_not_affect_others(spark, shop, make_book):
    sql_access.register_ready_to_ship(shop)
    sql_access.register_never_sold(make_book())
    sql_access.register_order_exceptions(make_book())
    assert spark.sql(f"SELECT * FROM ready_to_ship(as_of => {SQL_NOON})").count() == 3


def test_unknown_exception_type_returns_empty_report(shop):
    report = exceptions.exception_report(shop, exception_type="Damaged", as_of=NOON)
    assert (collect_rows(report.totals()), collect_rows(report.json_document())) == (
        [(0, 0)],
        [(None,)],
    )


def test_promo_filter_keeps_missing_accounts_and_drops_orders_without_lines(shop):
    report = exceptions.exception_report(shop, promo="list_rice", as_of=NOON)
    assert [order_id for order_id, *_ in collect_rows(report.rows())] == [
        104,
        107,
        104,
        105,
    ]


def test_exception_trend_classifies_each_line_once_and_ignores_accounts(shop):
    assert collect_rows(exceptions.daily_exception_trend(shop)) == [
        (NOON.date(), "NegativePrice", 3, -15)
    ]


def test_create_conversion_gap_view_replaces_existing_view(spark, shop):
    sql_access.create_conversion_gap_view(shop, "gap", NOON + timedelta(days=90))
    assert spark.table("gap").count() == 3
    sql_access.create_conversion_gap_view(shop, "gap", NOON)
    assert collect_sorted_rows(spark.sql("SELECT * FROM gap")) == [
        (2, "Bike Hub", "France", datetime(2014, 6, 30, 15), "No", "Consumer"),
        (4, "Bike Hub", None, datetime(2014, 2, 1), "No", "Store"),
    ]


def test_live_view_includes_customer_who_lapses_after_view_creation(spark, make_book):
    lapses_at = resolve_report_time(spark, None) + timedelta(seconds=3)
    book = make_book(
        order_header=rows(
            "customer_id order_date",
            (1, lapses_at - customers.GAP_WINDOW),
            (2, lapses_at - timedelta(days=1)),
        ),
        customer_account=2 * [{"store_id": 1}],
        retail_store=[{"name": "Hub"}],
    )
    sql_access.create_conversion_gap_view(book, "live_gap")
    while resolve_report_time(spark, None) <= lapses_at:
        time.sleep(0.2)
    assert collect_rows(spark.table("live_gap"), "customer_id") == [(1,)]


def test_reports_default_to_current_time(spark, make_book):
    one_minute_ago = resolve_report_time(spark, None) - timedelta(minutes=1)
    book = make_book(
        order_header=2 * [{"order_date": one_minute_ago}],
        order_detail=[{}],
        customer_account=[{}],
        product=[{}, {}],
    )
    sql_access.register_ready_to_ship(book)
    assert collect_rows(spark.sql("SELECT order_id FROM ready_to_ship()")) == [(1,)]
    assert collect_rows(shipping.ready_to_ship(book), "order_id") == [(1,)]
    assert collect_rows(
        exceptions.exception_report(book, "nolines").rows(), "order_id"
    ) == [(2,)]
    assert collect_rows(catalog.never_sold(book, rolling_7=True), "product_id") == [
        (2,)
    ]


@pytest.mark.parametrize(
    ("arguments", "days_listed"),
    [
        ((True, None, None), {4: 1}),
        ((False, None, None), {3: None, 4: 1}),
        ((False, "BIKES", "road bikes "), {4: 1}),
        ((False, None, "Tandems"), {}),
    ],
)
def test_never_sold_sql_matches_python(spark, shop, arguments, days_listed):
    sql_access.register_never_sold(shop)
    sql_rows = collect_sorted_rows(
        spark.sql(
            f"SELECT * FROM never_sold(?, ?, ?, as_of => {SQL_NOON})", list(arguments)
        )
    )
    assert sql_rows == collect_sorted_rows(catalog.never_sold(shop, *arguments, NOON))
    assert {row[0]: row[5] for row in sql_rows} == days_listed


def test_top_orders_skips_larger_orders_with_missing_accounts(make_book):
    orders = [
        {"total_due": 5},
        {"total_due": 7},
        {"total_due": 5},
        *50 * [{"customer_id": 9, "total_due": 99}],
    ]
    book = make_book(order_header=orders, customer_account=[{}])
    assert collect_rows(top_orders(book, n=2), "order_id") == [(2,), (1,)]


def test_top_orders_export_writes_single_csv_in_descending_order(shop, warehouse):
    export_dir = warehouse.export_path("top_orders")
    exports.export_top_orders(shop, export_dir, n=5)
    exports.export_top_orders(shop, export_dir, n=3)
    (file,) = Path(export_dir).rglob("*.csv")
    assert file.read_text().splitlines() == [
        "108,2014-06-25,Ana Lee,987.5000",
        "101,2014-06-30,Ana Lee,290.0000",
        "102,2014-06-29,,50.0100",
    ]


def test_csv_export_round_trips_edge_case_names_in_spark_and_python(
    make_book, warehouse
):
    row_ids = range(1, len(EDGE_CASE_TEXTS) + 1)
    book = make_book(
        order_header=[{"customer_id": row_id} for row_id in row_ids],
        customer_account=[{"store_id": row_id} for row_id in row_ids],
        retail_store=[{"name": name} for name in EDGE_CASE_TEXTS],
    )
    expected = [
        (row_id, (name or "").rstrip(" ") or None)
        for row_id, name in zip(row_ids, EDGE_CASE_TEXTS)
    ]
    export_dir = warehouse.export_path("order_book")
    assert (
        collect_sorted_rows(
            exports.export_order_book(book, export_dir), "order_id", "customer_name"
        )
        == expected
    )
    records = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (int(record[0]), record[2] or None) for record in csv.reader(file)
            ]
    assert sorted(records) == expected


def test_csv_read_fails_on_malformed_record(shop, warehouse):
    export_dir = warehouse.export_path("order_book")
    schema = exports.export_order_book(shop, export_dir).schema
    # Inject a synthetic record that does not match the schema.
    (Path(export_dir) / "damaged.csv").write_text("1,not a date,x,5,1,1,1,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        shop.spark.read.load(export_dir, CSV.name, schema, **CSV.options).collect()


def test_json_export_writes_one_record_per_line(shop, warehouse):
    export_dir = warehouse.export_path("exception_history")
    exports.export_exception_history(shop, export_dir, NOON - timedelta(hours=3))
    exports.export_exception_history(shop, export_dir, NOON)
    records = [
        line
        for path in Path(export_dir).rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(records) == shop.spark.read.json(export_dir).count() == 6
    assert len(warehouse.superseded_folders()) == 1
    assert (
        '{"OrderID":103,"ExceptionType":"NoLines","CountAffectedLines":0,"RevenueAtRisk":0.000000}'
        in records
    )


def test_export_does_not_overwrite_unrelated_files(shop, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.export_order_book(shop, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
