"""Test curated table maintenance: access paths, SQL access, replays, restatements, history and new constraints."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from orderloom import OrderBook, Warehouse
from orderloom.curated import bridge, hardening, history, ledger, replay, restate
from orderloom.curated.overlay import (
    ACCESS_PATHS,
    MISMATCHES,
    LoadRejectedError,
    Overlay,
    resolve_source_parents,
)
from orderloom.curated.specs import SALES_ORDER, SALES_ORDER_LINE
from orderloom.quality.governed import GovernedTable
from orderloom.quality.rules import Check, PrimaryKey
from tests.books import NOON, rows
from tests.compare import collect_rows, collect_sorted_rows

DAY = timedelta(days=1)


def collect_table_rows(warehouse, *ignored_columns):
    table_names = (SALES_ORDER.name, SALES_ORDER_LINE.name)
    tables = [
        *map(warehouse.table, (*table_names, MISMATCHES)),
        *map(warehouse.quarantine, table_names),
    ]
    return [
        collect_sorted_rows(table.read().drop(*ignored_columns)) for table in tables
    ]


def test_access_path_file_key_ranges_overlap_only_at_boundaries(
    spark, sample_folder, warehouse, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    overlay = Overlay(OrderBook.from_parquet(spark, sample_folder), warehouse)
    overlay.load_full(NOON, all_paths=True)
    for path, (_, (key, *_)) in ACCESS_PATHS.items():
        file_stats_df = (
            overlay.read_by(path)
            .groupBy("_metadata.file_path")
            .agg(F.min(key), F.max(key))
            .drop("file_path")
        )
        key_ranges = collect_sorted_rows(file_stats_df.dropna())
        assert len(key_ranges) > 4 and all(
            left[1] <= right[0] for left, right in pairwise(key_ranges)
        )


def test_access_paths_and_sql_queries_reflect_deletes_and_reloads(
    spark, shop, warehouse
):
    overlay = Overlay(shop, warehouse)
    overlay.load_full(NOON, all_paths=True)
    overlay.publish_to_sql()
    assert collect_rows(spark.sql(ledger.ROW_COUNTS)) == [(4, 5, 6, 7)]
    assert collect_rows(spark.sql(ledger.LARGEST_MISMATCHES), "order_id") == [
        (104,),
        (108,),
    ]
    assert collect_rows(bridge.build_revenue_bridge(overlay))[0][1:] == tuple(
        map(Decimal, ["1402.51", "-5", "0", "0.01", "-10", "-10", "0.5", "1427"])
    )
    overlay.delete(SALES_ORDER_LINE, F.col("order_id") == 101)
    assert (
        spark.table("curated_sales_order_line").count()
        == overlay.read_by("product").count()
        == 5
    )
    overlay.table(SALES_ORDER_LINE).append(
        overlay.read_by("order").limit(1).withColumn("line_number", F.lit(9))
    )
    with pytest.raises(bridge.ReconciliationError, match="2014-06-01"):
        bridge.build_revenue_bridge(overlay)

    overlay.table(SALES_ORDER_LINE).add_rules(Check("Single", "quantity = 1"))
    overlay.load_full(NOON)
    assert collect_sorted_rows(
        spark.sql("SELECT quantity FROM curated_sales_order_line")
    ) == 6 * [(1,)]
    assert all(
        "_by_product" in file for file in overlay.read_by("product").inputFiles()
    )


def test_full_load_rejects_duplicate_source_lines(shop, warehouse):
    with pytest.raises(LoadRejectedError, match="sales_order_line.PK"):
        Overlay(
            shop.replacing(order_detail=shop.lines.union(shop.lines)), warehouse
        ).load_full()


def test_full_load_enforces_primary_key_added_to_line_table(shop, warehouse):
    overlay = Overlay(shop, warehouse)
    overlay.create_empty()
    overlay.table(SALES_ORDER_LINE).add_rules(
        PrimaryKey("OneLineANumber", ("line_number",))
    )
    with pytest.raises(LoadRejectedError, match="sales_order_line.OneLineANumber"):
        overlay.load_full(NOON)
    assert overlay.table(SALES_ORDER_LINE).read().isEmpty()


def test_late_row_replay_is_idempotent_and_matches_full_load(
    spark, make_book, warehouse
):
    early, late = NOON - DAY, NOON + DAY
    book = make_book(
        order_header=rows("recorded_at", (early,), (early,), (early,), (late,)),
        order_detail=rows(
            "order_id unit_price recorded_at",
            *[
                (1, 10, early),
                (2, 10, late),
                (3, -50, late),
                (3, 10, early),
                (4, 10, early),
                (9, 10, early),
            ],
        ),
        customer_account=[{}],
        product=[{}],
    )
    status_snapshots = []
    for cutoff, loaded_at in ((NOON, NOON), (None, late)):
        replay.replay_late_rows(Overlay(book, warehouse), cutoff, loaded_at)
        status_snapshots.append(replay.get_order_load_status(warehouse))
    assert collect_sorted_rows(
        replay.summarize_replay_outcomes(warehouse, status_snapshots)
    ) == [
        (1, "loaded", 1, 1, 0, 10),
        (2, "released", 2, 1, 0, 10),
        (3, "withdrawn", 1, 0, 2, None),
        (4, "loaded", 2, 1, 0, 10),
        (9, "no_header", None, 0, 1, None),
    ]
    replayed_rows = collect_table_rows(warehouse)
    full_load_warehouse = Warehouse.scratch(spark)
    replay.replay_late_rows(Overlay(book, warehouse))
    Overlay(book, full_load_warehouse).load_full()
    assert collect_table_rows(warehouse) == replayed_rows
    assert collect_table_rows(
        warehouse, "created_at", "updated_at"
    ) == collect_table_rows(full_load_warehouse, "created_at", "updated_at")


def test_order_restatement_is_idempotent(make_book, warehouse):
    values = [(1, 1, 3, 0), (1, 2, 1, 0.5), (2, 1, 1, 0), (2, 2, 0, 0)]
    feed_rows = rows("order_id line_number quantity discount_rate", *values)
    book = make_book(
        order_header=[{}, {}],
        order_detail=rows("order_id", (1,), (2,)),
        product=[{}],
        line_feed=feed_rows,
    )
    overlay = Overlay(book, warehouse)
    overlay.load_unchecked(NOON)
    for restated_at in (NOON + DAY, NOON + 2 * DAY):
        restate.restate_orders(
            warehouse, overlay.table(SALES_ORDER_LINE), book.feed, restated_at
        )
    assert collect_rows(warehouse.table(restate.RESTATEMENTS).read()) == [
        (1, 1, 1, 10, 35, 0, Decimal("0.125"), NOON + DAY)
    ]
    orders = collect_sorted_rows(
        overlay.table(SALES_ORDER).read(),
        "order_id",
        "total_due",
        "created_at",
        "updated_at",
    )
    assert orders == [(1, 35, NOON, NOON + DAY), (2, 10, NOON, NOON)]


def test_late_records_split_and_merge_history_versions(make_book, warehouse):
    feed_rows = rows(
        "batch_id line_number quantity sent_at",
        *[(1, 1, 5, NOON), (1, 1, 5, NOON + 2 * DAY), (2, 1, None, NOON + DAY)],
        *[
            (1, 2, 5, NOON),
            (1, 2, 6, NOON + DAY),
            (2, 2, 5, NOON + DAY),
            (2, None, 1, NOON),
        ],
    )
    feed_df = make_book(line_feed=feed_rows).feed
    for batch_id in (1, 2, 2, 1):
        history.merge_line_history(
            warehouse, feed_df.filter(F.col("batch_id") == batch_id)
        )
    history_df = warehouse.table(history.LINE_HISTORY).read()
    assert collect_sorted_rows(
        history_df,
        "line_number",
        "version_number",
        "quantity",
        "valid_from",
        "valid_to",
    ) == [
        (1, 1, 5, NOON, NOON + DAY),
        (1, 2, None, NOON + DAY, NOON + 2 * DAY),
        (1, 3, 5, NOON + 2 * DAY, None),
        (2, 1, 5, NOON, None),
    ]
    assert collect_sorted_rows(
        history.read_lines_as_of(warehouse, NOON + DAY), "line_number", "quantity"
    ) == [(1, None), (2, 5)]


def test_enforcing_constraints_quarantines_invalid_rows_with_violated_rules(
    shop, warehouse
):
    Overlay(shop, warehouse).load_unchecked(NOON)
    orders_table, lines_table = (
        GovernedTable(
            replace(spec, rules=()),
            warehouse.table(spec.name),
            resolve_source_parents(shop),
        )
        for spec in (SALES_ORDER, SALES_ORDER_LINE)
    )
    total_check = Check("Small", "total_due < 900")
    price_check = Check("Priced", "unit_price <> 0")
    outcomes_df = hardening.enforce_check_constraints(
        warehouse, orders_table, [total_check], lines_table, [price_check]
    )
    assert collect_sorted_rows(
        outcomes_df, "attempt", "rule_name", "row_count", "outcome"
    ) == [
        (1, "Priced", 10, "refused"),
        (1, "Small", 8, "refused"),
        (2, "Priced", 8, "added"),
        (2, "Small", 7, "added"),
    ]
    quarantined_df = warehouse.quarantine(SALES_ORDER_LINE.name).read()
    assert collect_sorted_rows(quarantined_df, "order_id", "broken_rules") == [
        (105, "Priced"),
        (108, "FK_Order"),
    ]
