"""Test physical plan properties that affect performance at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderloom import OrderBook
from orderloom.curated import derive
from orderloom.insights import products, sales
from orderloom.operators.joins import detect_hot_keys, join_aggregate, salted_join
from orderloom.quality import audits, duckdb_sql, screening
from orderloom.reports import customers, exceptions, shipping
from orderloom.session import FORCE_SKEW_JOIN_KEY
from orderloom.sources.layout import write_bucketed_order_tables
from tests.books import NOON
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
)
from tests.test_results_match_sql import compare


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows count as skew."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def find_scan_nodes(df, table):
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if f"/{table}.parquet" in node
    ]


def get_max_partition_size(df):
    return max(
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_time_window_is_pushed_down_to_header_and_detail_scans(shop):
    report_df = shipping.ready_to_ship(shop, as_of=NOON)
    assert all(
        "GreaterThanOrEqual(order_date,2014-06-29T12:00)" in scan
        for scan in find_scan_nodes(report_df, "order_header")
    )
    (line_scan,) = find_scan_nodes(report_df, "order_detail")
    assert (
        "GreaterThanOrEqual(order_id,101), LessThanOrEqual(order_id,107)" in line_scan
    )
    assert "detail_id" not in line_scan and "recorded_at" not in line_scan


def test_jobs_scan_fact_table_once(shop):
    assert (
        len(find_scan_nodes(exceptions.exception_history(shop, NOON), "order_detail"))
        == 1
    )
    assert len(find_scan_nodes(derive.build_sales_orders(shop), "order_detail")) == 1
    assert len(find_scan_nodes(sales.revenue_at_risk_rollup(shop), "order_detail")) == 1
    assert (
        len(find_scan_nodes(customers.conversion_gap(shop, NOON), "order_header")) == 1
    )
    assert len(find_scan_nodes(screening.orphan_screen(shop), "order_detail")) == 1


def test_best_sellers_scans_once_for_candidates_and_once_for_counts(shop):
    assert len(find_scan_nodes(products.best_sellers(shop), "order_detail")) == 2


def test_load_reuses_numbered_lines_without_rescanning_source(shop):
    assert not any(
        find_scan_nodes(df, "order_detail")
        for df in derive.build_orders_and_lines(shop, NOON)
    )


def test_loading_order_book_does_not_modify_session_config(spark, shop_folder):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOIN_KEY)
    original_conf = session.conf.getAll
    OrderBook.from_parquet(session, shop_folder).require("order_header")
    assert session.conf.getAll == original_conf


def test_name_lookup_is_limited_to_accounts_in_time_window(shop, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        exceptions,
        "with_names",
        lambda *args: captured_dfs.append(args[1]) or customers.with_names(*args),
    )
    exceptions.exception_report(shop, as_of=NOON - timedelta(days=4))
    assert collect_rows(captured_dfs[0], "customer_id") == [(1,)]


def test_null_store_ids_do_not_cause_partition_skew(
    make_book, like_a_cluster, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    book = make_book(
        customer_account=4000 * [{}], retail_store=[{"name": "Hub"}], person=[{}]
    )
    assert get_max_partition_size(customers.with_names(book, book.accounts)) < 1000


def test_salted_join_distributes_hot_product_without_aqe(
    make_book, like_a_cluster, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    lines = [{"order_id": i, "product_id": 1 if i % 2 else i} for i in range(4000)]
    book = make_book(order_detail=lines, product=100 * [{}])
    joined_df = salted_join(
        book.lines, book.products, "product_id", book.hot_products, "left"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        book.lines.join(book.products, "product_id", "left")
    )
    assert get_max_partition_size(joined_df) < 1000


def test_detects_hot_key_at_end_of_sorted_table(spark, like_a_cluster):
    skewed_df = spark.range(0, 6_000_000, 1, 12).select(
        F.least("id", F.lit(4_000_000)).alias("key")
    )
    lookup_df = spark.range(3_999_990, 4_000_010).toDF("key")
    assert collect_rows(
        lookup_df.filter(detect_hot_keys(skewed_df, "key", lookup_df))
    ) == [(4_000_000,)]
    assert detect_hot_keys(skewed_df.filter("key < 100000"), "key", lookup_df) is None
    assert detect_hot_keys(skewed_df.limit(0), "key", lookup_df) is None


def test_hot_products_are_recomputed_for_filtered_order_book(
    spark, shop, like_a_cluster
):
    lines_df = spark.range(500_000).selectExpr(
        "if(id < 1000, 101, -1) AS order_id", "if(id < 1000, -7, id) AS product_id"
    )
    book = shop.replacing(order_detail=lines_df)
    assert book.hot_products is None
    assert (
        lines_df.filter(book.narrowed(F.col("order_id") == 101).hot_products).count()
        == 1000
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_exceptions_sql",
        "order_hold_reasons",
        "overlay_full_load",
        "repair_orphans",
    ],
)
def test_salted_joins_do_not_change_results(spark, sample_folder, like_a_cluster, name):
    assert OrderBook.from_parquet(spark, sample_folder).hot_customers is not None
    assert compare(spark, sample_folder, name) > 0


def test_top_n_applies_partial_window_limit_before_shuffle(shop):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(sales.top_products_by_territory(shop)),
    )


def test_bucketed_tables_join_and_aggregate_without_shuffle(
    spark, awkward_folder, like_a_cluster
):
    book = write_bucketed_order_tables(
        OrderBook.from_parquet(spark, awkward_folder), "bucketed", 4
    )
    audit_df = audits.header_amount_audit(book)
    assert (
        assert_matches_sql(audit_df, duckdb_sql.HEADER_AMOUNT_AUDIT, awkward_folder) > 0
    )
    assert "Exchange" not in get_physical_plan(audit_df)


def test_join_aggregate_uses_skew_join_for_hot_key(spark, like_a_cluster):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skew_join_applies_despite_downstream_aggregation_on_join_key(
    spark, shop, like_a_cluster
):
    lines_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 101, id) AS order_id", "xxhash64(id) AS value"
    )
    online_book = shop.replacing(order_detail=lines_df).narrowed(F.col("online_flag"))
    aggregated_df = online_book.lines.groupBy("order_id").agg(F.max("value"))
    aggregated_df.toArrow()
    assert "skew=true" in get_physical_plan(aggregated_df)
