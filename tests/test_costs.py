"""Tests for the shuffles, writes and partitioning of the large jobs."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderloom import OrderBook, sizing
from orderloom.curated import incremental, ledger, overlay, queries, reconcile
from orderloom.curated.overlay import Overlay
from orderloom.insights.products import frequent_product_sets
from orderloom.models.recommendations import win_back_recommendations
from orderloom.operators import joins, ordered
from orderloom.plans import nightly
from tests.books import NOON
from tests.compare import get_physical_plan, collect_rows, collect_sorted_rows
from tests.test_results_match_sql import compare


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def small_tasks(monkeypatch, settings):
    """Return a function that sizes tasks so a book's lines need ten of them, and disables auto-broadcast joins."""

    def configure_task_size(book):
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", book.lines.count() / 9.5)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    return configure_task_size


@pytest.fixture
def sample(spark, sample_folder):
    return OrderBook.from_parquet(spark, sample_folder)


def find_shuffle_nodes(plans, column=""):
    nodes = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    return [node for node in nodes if f"{column}#" in node]


def get_shuffle_partition_counts(plans):
    return {
        int(count)
        for node in find_shuffle_nodes(plans)
        for count in re.findall(r"partitioning\(.*, (\d+)\),", node)
    }


def test_sized_session_inherits_config_without_modifying_caller_session(
    spark, settings
):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    original_conf = spark.conf.getAll
    df = spark.range(3).cache()
    session = sizing.get_sized_session(spark, 100 * sizing.ROWS_PER_TASK)
    conf_keys = ("shuffle.partitions", "session.timeZone", "files.maxPartitionBytes")
    assert [session.conf.get(f"spark.sql.{key}") for key in conf_keys] == [
        "100",
        "Asia/Tokyo",
        "1m",
    ]
    assert collect_sorted_rows(sizing.rebind_to_session(df, session)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert spark.conf.getAll == original_conf and df.storageLevel.useMemory
    assert sizing.get_sized_session(session, 100 * sizing.ROWS_PER_TASK) is session
    df.unpersist()


def test_full_load_checks_foreign_keys_without_extra_shuffles(
    sample, warehouse, written, settings, monkeypatch
):
    # A book with a skewed order key would use two-stage aggregation instead.
    monkeypatch.setattr(OrderBook, "hot_orders", None)
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    Overlay(sample, warehouse).load_full(NOON)
    # One shuffle to aggregate the lines, and one to both number and sort them.
    assert len(find_shuffle_nodes(written.values(), "unit_price")) == 2
    assert len(find_shuffle_nodes(written.values(), "quantity")) == 0
    assert len(find_shuffle_nodes(written.values(), "promo_rate")) == 1


def test_many_foreign_key_violations_add_no_shuffle_of_derived_rows(
    make_book, warehouse, written, settings, monkeypatch
):
    monkeypatch.setattr(OrderBook, "hot_orders", None)
    order_ids = range(1, 6001)
    book = make_book(
        order_header=[
            {"order_id": order_id, "customer_id": 1 if order_id % 2 else order_id}
            for order_id in order_ids
        ],
        order_detail=[
            {"order_id": order_id, "product_id": 1 if order_id % 3 else order_id}
            for order_id in order_ids
        ],
        customer_account=[{}],
        product=[{}],
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    Overlay(book, warehouse).load_full(NOON)
    assert collect_sorted_rows(
        warehouse.quarantine("sales_order_line").read().groupBy("broken_rules").count()
    ) == [
        ("FK_Order", 2000),
        ("FK_Order,FK_Product", 1000),
        ("FK_Product", 1000),
    ]
    lines_df = warehouse.table("sales_order_line").read()
    assert collect_sorted_rows(lines_df, "order_id") == [
        (order_id,) for order_id in order_ids if order_id % 2 and order_id % 3
    ]
    file_stats_df = lines_df.groupBy("_metadata.file_path").agg(
        F.min("order_id"), F.max("order_id")
    )
    key_ranges = collect_sorted_rows(file_stats_df.drop("file_path"))
    assert len(key_ranges) > 4 and all(
        left[1] < right[0] for left, right in pairwise(key_ranges)
    )
    assert (
        not find_shuffle_nodes(written.values(), "quantity")
        and len(find_shuffle_nodes(written.values(), "promo_rate")) == 1
    )


def test_sparse_presence_is_exact_despite_prefilter_false_positives(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(300).selectExpr("id", "nullif(id % 100, 0) AS key")
    flagged_df = joins.with_sparse_presence(
        df.union(df), {"found": spark.range(5).toDF("key")}
    )
    assert collect_sorted_rows(flagged_df, "id", "found") == sorted(
        2 * [(row_id, 0 < row_id % 100 < 5) for row_id in range(300)]
    )


def test_range_partitioned_numbering_splits_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr("id", "greatest(id - 19999, 0) AS key")
    numbered_df = ordered.numbered_in_ranges(df, ["key"], ["id"], "number").withColumn(
        "task", F.spark_partition_id()
    )
    numbered_rows = collect_sorted_rows(numbered_df, "key", "number", "task")
    assert [row_number for _, row_number, _ in numbered_rows] == [
        *range(1, 20_001),
        *10_000 * [1],
    ]
    partition_ids = [partition_id for *_, partition_id in numbered_rows]
    assert (
        partition_ids == sorted(partition_ids) and len(set(partition_ids[:20_000])) > 3
    )


def test_nightly_reports_scale_partitions_with_line_count(
    shop, warehouse, written, small_tasks, monkeypatch
):
    monkeypatch.setattr(
        nightly,
        "REPORTS",
        {"order_hold_reasons": nightly.REPORTS["order_hold_reasons"]},
    )
    for builder_name in ("_curated_steps", "_exception_steps", "_export_steps"):
        monkeypatch.setattr(nightly, builder_name, lambda *_: {})
    small_tasks(shop)
    assert collect_sorted_rows(
        nightly.run_nightly(shop, warehouse, NOON), "outcome"
    ) == [("done",)]
    assert get_shuffle_partition_counts(written.values()) == {10}


def test_promo_performance_scales_partitions_with_line_count(
    spark, sample, sample_folder, written, small_tasks
):
    small_tasks(sample)
    assert compare(spark, sample_folder, "promo_performance") > 0
    assert get_shuffle_partition_counts(written.values()) == {10}


def test_key_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(-5000, 5000).selectExpr(
        "if(id % 2 = 0, id, xxhash64(id)) AS key", "id % 7 = 0 AS wanted"
    )
    matching_df = df.filter("wanted")
    prefiltered_df = joins.build_key_prefilter(matching_df, "key")(df)
    assert not find_shuffle_nodes([get_physical_plan(prefiltered_df)])
    assert collect_sorted_rows(prefiltered_df.filter("wanted")) == collect_sorted_rows(
        matching_df
    )
    assert prefiltered_df.filter("NOT wanted").count() < 50


def test_filtered_read_returns_latest_rows_for_selected_orders(
    spark, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.table("totals")
    table.replace(spark.range(9).selectExpr("id AS order_id", "0 AS amount"))
    for amount in (1, 2):
        changes_df = spark.range(amount, 6).selectExpr(
            "id AS order_id", f"{amount} AS amount", "id = 3 AS gone"
        )
        table.upsert(changes_df, ["order_id"], "gone")
    filtered_df = table.read(
        incremental.make_order_filter(spark.range(4).toDF("order_id"))
    )
    assert collect_sorted_rows(filtered_df) == [(0, 0), (1, 1), (2, 2)]


def test_strict_load_validation_scales_partitions_with_line_count(
    spark, shop, shop_folder, small_tasks, monkeypatch
):
    plans, original_validate = [], overlay.validate
    monkeypatch.setattr(
        overlay,
        "validate",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_validate(df, *args),
    )
    small_tasks(shop)
    assert compare(spark, shop_folder, "overlay_strict_load") == 4
    assert get_shuffle_partition_counts(plans) == {10}


def test_billed_to_curated_bridge_shuffles_source_lines_once(
    spark, shop, shop_folder, written, small_tasks
):
    small_tasks(shop)
    assert compare(spark, shop_folder, "billed_to_curated_bridge") > 0
    assert len(find_shuffle_nodes(written.values(), "line_total")) == 1


def test_low_cardinality_access_paths_are_written_without_shuffle(
    spark, sample, warehouse, written
):
    curated = Overlay(sample, warehouse)
    curated.load_full(NOON, all_paths=True)
    for access_path in ("territory", "promo"):
        (plan,) = (
            plan
            for output_path, plan in written.items()
            if f"_by_{access_path}/" in output_path
        )
        assert not find_shuffle_nodes([plan])
        df = curated.read_by(access_path)
        sort_columns = overlay.ACCESS_PATHS[access_path][1]
        assert collect_sorted_rows(df) == collect_sorted_rows(
            curated.read_by("customer")
        )
        file_stats_df = df.groupBy("_metadata.file_path", sort_columns[0]).count()
        assert file_stats_df.count() == len(df.inputFiles())
        largest_file_df = spark.read.parquet(
            file_stats_df.orderBy(F.desc("count")).first()[0]
        )
        assert collect_rows(largest_file_df, *sort_columns) == collect_sorted_rows(
            largest_file_df, *sort_columns
        )


def test_frequent_product_sets_scale_partitions_with_line_count(
    spark, make_book, written, small_tasks
):
    lines = [
        {"order_id": order_id, "product_id": product_id}
        for order_id in (1, 2, 3)
        for product_id in (1, 2, 3)
    ]
    book = make_book(order_header=3 * [{}], order_detail=lines[1:], product=3 * [{}])
    small_tasks(book)
    itemsets_df = frequent_product_sets(book, min_orders=2)
    assert collect_sorted_rows(itemsets_df) == [
        ("1,2", 2, 2),
        ("1,2,3", 3, 2),
        ("1,3", 2, 2),
        ("2,3", 2, 3),
    ]
    assert (
        itemsets_df.sparkSession is spark
        and min(get_shuffle_partition_counts(written.values())) > 10
    )


def test_large_load_publishes_ledger_to_caller_session(
    spark, shop, shop_folder, written, small_tasks
):
    small_tasks(shop)
    assert compare(spark, shop_folder, "curated_sql_ledger") == 4
    assert get_shuffle_partition_counts(written.values()) == {10}


def test_ledger_aggregation_scales_partitions_with_line_count(
    spark, shop, shop_folder, written, small_tasks
):
    small_tasks(shop)
    assert compare(spark, shop_folder, "curated_sql_ledger") == 4
    assert get_shuffle_partition_counts(
        plan for plan in written.values() if "mismatched_orders" in plan
    ) == {10}


def test_sql_mismatch_query_reflects_subsequent_large_load(
    spark, shop, warehouse, written, small_tasks
):
    curated = Overlay(shop, warehouse)
    curated.create_empty()
    curated.publish_to_sql()
    small_tasks(shop)
    curated.load_full(NOON)
    assert collect_rows(spark.sql(ledger.LARGEST_MISMATCHES), "order_id") == [
        (104,),
        (108,),
    ]
    assert not find_shuffle_nodes(written.values(), "line_amount")


def test_load_shuffles_line_sums_once_to_find_mismatches(
    spark, shop, shop_folder, written, small_tasks
):
    small_tasks(shop)
    assert collect_rows(
        queries.curated_sql_mismatches(spark, shop_folder), "order_id"
    ) == [(104,), (108,)]
    (mismatches_plan,) = (
        plan
        for output_path, plan in written.items()
        if overlay.MISMATCHES in output_path
    )
    assert "/sales_order_line/" in mismatches_plan and not find_shuffle_nodes(
        written.values(), "lines_total_due"
    )
    assert get_shuffle_partition_counts(
        plan for plan in written.values() if "TakeOrderedAndProject" in plan
    ) == {10}


def test_line_sums_count_duplicate_line_numbers_of_any_magnitude(spark):
    line_numbers = {
        1: [1, 2, 63],
        2: [1, 1, 1, 63, 63, 64, 65, 65, 129, -1, -1],
        3: [64, 128],
        4: [None, 5, 5],
    }
    rows = [
        (order_id, line_number, 1)
        for order_id in line_numbers
        for line_number in line_numbers[order_id]
    ]
    lines_df = spark.createDataFrame(
        rows, "order_id long, line_number int, line_amount long"
    )
    assert collect_sorted_rows(reconcile.line_sums(lines_df)) == [
        (1, 3, 0),
        (2, 11, 5),
        (3, 2, 0),
        (4, 3, 1),
    ]


def test_stored_tables_use_zstd_compression(spark, warehouse):
    files = warehouse.store("numbers", spark.range(3)).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_recommendations_scale_partitions_with_line_count(
    spark, make_book, written, small_tasks
):
    book = make_book(
        order_header=[
            {"customer_id": customer_id, "online_flag": False} for customer_id in (1, 2)
        ],
        order_detail=[
            {"order_id": 1, "product_id": 1},
            {"order_id": 2, "product_id": 3},
        ],
        customer_account=2 * [{}],
        product=3 * [{}],
    )
    small_tasks(book)
    recommendations_df = win_back_recommendations(book, NOON)
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 1),
        (2, 2, 2),
    ]
    assert recommendations_df.sparkSession is spark and get_shuffle_partition_counts(
        written.values()
    ) == {10}


def test_restatement_prefilters_stored_tables_before_shuffle(
    spark, sample, sample_folder, written, small_tasks
):
    small_tasks(sample)
    assert compare(spark, sample_folder, "restate_corrected_orders") > 0
    prefilter_counts = [
        len(re.findall(r"Join condition: .*_bits#", plan)) for plan in written.values()
    ]
    # The merge prefilters the lines table; recomputing the totals then prefilters both tables.
    assert [count for count in prefilter_counts if count] == [1, 2]
