from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom import OrderBook
from orderloom.curated import backfill, derive, feed, incremental, queries, staging
from orderloom.curated.duckdb_sql import VALIDATED_ENTRIES, PRICED_LINES
from orderloom.curated.overlay import (
    MISMATCHES,
    LoadRejectedError,
    Overlay,
    resolve_source_parents,
)
from orderloom.curated.specs import CURATED_TABLES, SALES_ORDER, SALES_ORDER_LINE
from orderloom.quality.governed import GovernedTable
from orderloom.quality.violations import RuleViolationError
from orderloom.sources import layout
from orderloom.sources.order_book import MissingTableError
from orderloom.sources.tables import StoredTable
from tests.books import NOON, rows
from tests.compare import collect_rows, collect_sorted_rows, fetch_duckdb_rows

LATER = NOON + timedelta(days=1)


def collect_curated_rows(warehouse):
    return {
        spec.name: collect_sorted_rows(warehouse.table(spec.name).read())
        for spec in CURATED_TABLES
    }


def create_line_table(book, warehouse):
    line_table = GovernedTable(
        SALES_ORDER_LINE, warehouse.table("lines"), resolve_source_parents(book)
    )
    line_table.bulk_load(derive.build_sales_order_lines(book, NOON))
    return line_table


def test_curated_tables_declare_21_rules():
    rule_kinds = [rule.kind for spec in CURATED_TABLES for rule in spec.rules]
    assert [
        rule_kinds.count(kind) for kind in ("primary_key", "foreign_key", "check")
    ] == [4, 5, 12]


def test_sales_orders_use_capped_weighted_promo_rate_and_territory_fallback(shop):
    orders_df = derive.build_sales_orders(shop, NOON).filter(
        "order_id IN (101, 102, 103, 105, 108)"
    )
    assert collect_sorted_rows(
        orders_df, "order_id", "promo_code", "promo_rate", "total_due", "tax_region"
    ) == [
        (101, "ALL-PLAIN", Decimal("0.033"), 290, "WA"),
        (102, "-", 0, 50, "Euro"),
        (103, None, 0, None, "Euro"),
        (105, "TRADE-BULKRATE", Decimal("0.5"), 50, "Nort"),
        (108, "TRADE-BULKRATE", Decimal("0.013"), Decimal("987.5"), None),
    ]


def test_rate_or_total_overflow_is_stored_as_null(make_book):
    lines = rows(
        "order_id order_qty unit_price unit_price_discount",
        (1, 1, "100.0001", 0),
        (1, -1, 100, 0.5),
        (2, 2**31 - 1, "999999999999999", 0),
    )
    orders_df = SALES_ORDER.conform(
        derive.build_sales_orders(make_book(order_header=[{}, {}], order_detail=lines))
    )
    assert collect_sorted_rows(orders_df, "order_id", "promo_rate", "total_due") == [
        (1, None, Decimal("50.0001")),
        (2, 0, None),
    ]


def test_empty_tables_match_declared_schemas(spark, shop, shop_folder):
    schemas = defaultdict(list)
    columns = ("table_name", "column_position", "column_name", "data_type", "row_count")
    for table_name, _, column_name, data_type, row_count in collect_sorted_rows(
        queries.overlay_create_empty(spark, shop_folder), *columns
    ):
        assert row_count == 0
        schemas[table_name].append((column_name, data_type))
    assert (schemas["customer"], schemas["product"]) == (
        shop.accounts.dtypes,
        shop.products.dtypes,
    )
    assert (len(schemas["sales_order"]), schemas["sales_order_line"][9]) == (
        16,
        ("line_amount", "decimal(36,7)"),
    )


def test_create_empty_writes_nothing_when_source_tables_are_missing(
    spark, tmp_path, warehouse
):
    with pytest.raises(MissingTableError, match="customer_account"):
        Overlay(OrderBook.from_parquet(spark, str(tmp_path)), warehouse).create_empty()
    assert not Path(warehouse.root).exists()


def test_full_load_quarantines_with_reasons_reconciles_and_is_idempotent(
    shop, warehouse
):
    overlay = Overlay(shop, warehouse)
    overlay.load_full(NOON)
    first_load_rows = collect_curated_rows(warehouse)
    overlay.load_full(NOON)
    assert collect_curated_rows(warehouse) == first_load_rows
    assert collect_sorted_rows(
        warehouse.quarantine("sales_order").read(), "order_id", "broken_rules"
    ) == [
        (103, "total_due:null"),
        (107, "FK_Customer,NonNeg"),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("sales_order_line").read(), "order_id", "broken_rules"
    ) == [
        (104, "Price,LineAmountNonNeg"),
        (105, "Price"),
        (107, "FK_Order,Price,LineAmountNonNeg"),
    ]
    assert collect_sorted_rows(
        warehouse.table(MISMATCHES).read(), "order_id", "delta"
    ) == [(104, -10), (108, Decimal("0.5"))]
    assert collect_rows(overlay.revalidate(), "violations", "is_not_trusted") == 21 * [
        (0, False)
    ]
    overlay.create_empty()
    assert not any(collect_curated_rows(warehouse).values())


def test_duplicate_source_key_aborts_full_load_before_publishing(shop, warehouse):
    with pytest.raises(LoadRejectedError, match="product.PK"):
        Overlay(
            shop.replacing(product=shop.products.union(shop.products)), warehouse
        ).load_full()
    assert not any(warehouse.table(spec.name).exists() for spec in CURATED_TABLES)


def test_strict_load_is_all_or_nothing(shop, warehouse):
    Overlay(shop.narrowed(F.col("order_id").isin(101, 102)), warehouse).load_strict(
        NOON
    )
    assert [
        len(table_rows) for table_rows in collect_curated_rows(warehouse).values()
    ] == [4, 5, 2, 3]
    files_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(
        LoadRejectedError, match="sales_order.FK_Customer.*sales_order_line.Price"
    ):
        Overlay(shop, warehouse).load_strict(NOON)
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_deleting_order_with_lines_requires_disabled_foreign_key(shop, warehouse):
    overlay = Overlay(shop, warehouse)
    overlay.load_unchecked(NOON)
    overlay.delete(SALES_ORDER, F.col("order_id") == 102)
    overlay.table(SALES_ORDER_LINE).enable("FK_Order")
    overlay.delete(SALES_ORDER, F.col("order_id") == 103)
    with pytest.raises(RuleViolationError, match=r"FK_Order \(2 rows\)"):
        overlay.delete(SALES_ORDER, F.col("order_id") == 101)
    assert overlay.table(SALES_ORDER).read().count() == 6


def test_recluster_sorts_files_and_preserves_rows_and_rule_states(shop, warehouse):
    overlay = Overlay(shop, warehouse)
    overlay.load_unchecked(NOON)
    rows_before = collect_curated_rows(warehouse)
    for spec, sort_columns in (
        (SALES_ORDER, layout.BY_TERRITORY),
        (SALES_ORDER_LINE, layout.BY_ORDER),
    ):
        table = overlay.table(spec)
        table.recluster(sort_columns, files=1)
        assert collect_rows(table.read(), *sort_columns) == collect_sorted_rows(
            table.read(), *sort_columns
        )
        assert table.disabled_rules() == set(spec.rule_names)
    assert collect_curated_rows(warehouse) == rows_before


def test_only_violated_rules_stay_untrusted_after_unchecked_load(spark, shop_folder):
    status_rows = collect_rows(queries.overlay_constraint_status(spark, shop_folder))
    assert len(status_rows) == 21
    assert all(
        disabled == untrusted == (count > 0)
        for *_, count, disabled, untrusted in status_rows
    )
    violation_counts = {rule: count for _, rule, _, count, *_ in status_rows if count}
    assert violation_counts == {
        "FK_Customer": 1,
        "NonNeg": 1,
        "Price": 3,
        "LineAmountNonNeg": 2,
    }


@pytest.mark.parametrize(
    ("online", "order_ids"), [(True, [1]), (False, [2]), (None, [1, 2])]
)
def test_load_window_ends_at_midnight_and_filters_by_channel(
    make_book, online, order_ids
):
    orders = [
        (datetime(2014, 2, 11), True),
        (datetime(2014, 2, 28), False),
        (datetime(2014, 2, 28, 0, 0, 1), True),
    ]
    book = make_book(order_header=rows("order_date online_flag", *orders))
    window = staging.LoadWindow(date(2014, 2, 11), date(2014, 2, 28), online)
    assert collect_sorted_rows(
        staging.build_staged_orders(book, window), "order_id"
    ) == list(zip(order_ids))


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_append_batches_matches_sequential_processing(spark, request, warehouse, data):
    folder = request.getfixturevalue(data)
    existing_keys = set(
        fetch_duckdb_rows(folder, f"SELECT order_id, line_number FROM {PRICED_LINES}")
    )
    batches = defaultdict(list)
    entries_sql = (
        f"SELECT batch_id, order_id, line_number, line_amount FROM {VALIDATED_ENTRIES}"
    )
    for batch_id, order_id, line_number, amount in fetch_duckdb_rows(
        folder, entries_sql
    ):
        batches[batch_id].append(((order_id, line_number), amount))
    expected = []
    for batch_id, batch in sorted(batches.items()):
        batch_keys, amounts = zip(*batch)
        if None in amounts:
            expected.append((batch_id, len(batch), "invalid", 0))
        elif len(set(batch_keys) - existing_keys) < len(batch):
            expected.append((batch_id, len(batch), "duplicate_key", 0))
        else:
            expected.append((batch_id, len(batch), "accepted", sum(amounts)))
            existing_keys.update(batch_keys)

    book = OrderBook.from_parquet(spark, folder)
    line_table = create_line_table(book, warehouse)
    assert (
        collect_sorted_rows(feed.append_batches(line_table, book.feed, LATER))
        == expected
    )
    assert collect_sorted_rows(line_table.read(), "order_id", "line_number") == sorted(
        existing_keys
    )
    appended_amounts = [
        amount
        for created_at, amount in collect_rows(
            line_table.read(), "created_at", "line_amount"
        )
        if created_at == LATER
    ]
    assert sum(appended_amounts) == sum(outcome[3] for outcome in expected)


def test_keys_from_rejected_batch_do_not_block_later_batches(
    spark, make_book, warehouse
):
    entries = rows("batch_id line_number", (1, 1), (2, 1), (2, 2), (3, 2))
    book = make_book(order_header=[{}], product=[{}], line_feed=entries)
    outcomes_df = feed.append_batches(create_line_table(book, warehouse), book.feed)
    assert collect_sorted_rows(outcomes_df, "batch_id", "outcome") == [
        (1, "accepted"),
        (2, "duplicate_key"),
        (3, "accepted"),
    ]


def test_feed_merge_is_idempotent_for_lines_and_quarantine(make_book, warehouse):
    entries = rows(
        "line_number quantity sent_at",
        (1, 2, NOON),
        (1, 3, NOON),
        (1, -4, LATER),
        (2, 1, NOON),
    )
    book = make_book(
        order_header=[{}], order_detail=[{}], product=[{}], line_feed=entries
    )
    line_table = create_line_table(book, warehouse)
    quarantine = warehouse.quarantine("feed")
    changes_df = feed.merge_entries(line_table, quarantine, book.feed, LATER)
    assert collect_sorted_rows(changes_df) == [(1, 1, "updated"), (1, 2, "inserted")]
    assert feed.merge_entries(line_table, quarantine, book.feed).isEmpty()
    assert collect_sorted_rows(
        line_table.read(),
        "line_number",
        "line_amount",
        "promo_code",
        "created_at",
        "updated_at",
    ) == [
        (1, 30, "-", NOON, LATER),
        (2, 10, None, LATER, LATER),
    ]
    assert collect_rows(quarantine.read(), "entry_id", "broken_rules") == [
        (3, "Qty,LineAmountNonNeg")
    ]


def test_incremental_load_writes_only_changed_orders_and_persists_watermark(
    spark, make_book, warehouse
):
    early = NOON - timedelta(days=1)
    late = NOON + timedelta(days=30)
    book = make_book(
        order_header=rows("recorded_at", (early,), (early,), (NOON,)),
        order_detail=rows(
            "order_id recorded_at", (1, early), (2, early), (2, late), (3, early)
        ),
    )
    table = warehouse.table("totals")
    for until, loaded_at in (
        (NOON, NOON),
        (NOON, None),
        (None, LATER),
        (None, None),
        (NOON, None),
    ):
        incremental.merge_orders_incrementally(book, table, until, loaded_at)
    assert collect_sorted_rows(
        table.read(), "order_id", "total_due", "created_at", "updated_at"
    ) == [
        (1, 10, NOON, NOON),
        (2, 20, NOON, LATER),
        (3, 10, LATER, LATER),
    ]
    assert incremental.loaded_through(table) == late
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [2, 2]


def test_future_dated_row_does_not_block_later_loads(make_book, warehouse):
    headers = rows("recorded_at", (NOON,), (datetime(2099, 1, 1),))
    table = warehouse.table("totals")
    incremental.merge_orders_incrementally(
        make_book(order_header=headers), table, loaded_at=NOON
    )
    next_day_book = make_book(order_header=[*headers, {"recorded_at": LATER}])
    incremental.merge_orders_incrementally(next_day_book, table, loaded_at=LATER)
    assert collect_sorted_rows(table.read(), "order_id", "updated_at") == [
        (1, NOON),
        (2, NOON),
        (3, LATER),
    ]
    assert incremental.loaded_through(table) == LATER


def test_backfill_resumes_after_failure_between_partition_write_and_publish(
    make_book, warehouse, monkeypatch
):
    months = [date(2014, month, 1) for month in (1, 2, 3, 4)]
    book = make_book(
        order_header=[
            {"order_date": datetime(2014, month.month, 28, 23)} for month in months
        ],
        order_detail=[{"order_id": order_id} for order_id in (1, 2, 2, 4, 9)],
    )
    table = warehouse.table("history")
    assert backfill.backfill_lines(book, table, stop_after=1) == months[:1]

    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(StoredTable, "publish_more", raise_connection_error)
        backfill.backfill_lines(book, table)
    assert backfill.backfill_lines(book, table, months_per_pass=2) == months[1:]
    assert backfill.backfill_lines(book, table) == []
    assert collect_sorted_rows(table.read(), "detail_id", F.month("order_month")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert [Path(folder).name for folder in table.folders()] == [
        f"month=2014-0{month}-01" for month in (1, 2, 4)
    ]
