from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom import OrderBook, Warehouse, session
from orderloom.quality.quarantine import stage_split
from orderloom.sources import layout
from orderloom.sources.folders import Folder
from orderloom.sources.literals import create_literal_df
from orderloom.sources.order_book import MissingTableError
from orderloom.sources.tables import StoredTable
from tests.compare import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key int, value string")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="order_header"):
        OrderBook.from_parquet(spark, str(tmp_path)).table("order_header")


def test_order_book_loads_from_catalog(spark, shop):
    spark.sql("CREATE DATABASE shop")
    shop.states.selectExpr("code", "CAST(state_province_id AS int)").write.saveAsTable(
        "shop.state_province"
    )
    book = OrderBook.from_catalog(spark, "shop")
    assert (book.states.dtypes, collect_sorted_rows(book.states)) == (
        shop.states.dtypes,
        [(1, "WA")],
    )
    with pytest.raises(MissingTableError, match="person"):
        book.table("person")


def test_filter_matching_no_orders_returns_no_lines(shop):
    assert shop.narrowed(F.col("order_id") < 0).lines.isEmpty()


def test_scratch_warehouse_uses_checkpoint_dir(spark):
    assert Warehouse.scratch(spark).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "other")
    assert folder.read_text("note") == "é"


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path, pairs):
    table = Warehouse(spark, tmp_path.as_uri()).table("pairs")
    table.replace(pairs((1, "a"), (2, "b")), mark=1)
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 2"))
    assert (collect_sorted_rows(table.read()), table.notes()) == ([(2, "b")], {})
    assert snapshot_df.count() == 2


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse, pairs):
    table = warehouse.table("pairs")
    table.replace(pairs((1, "a")), mark=1)
    failing_df = spark.range(8).selectExpr(
        "CAST(id AS int) AS key", "if(id < 7, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, mark=2)
    reopened_table = warehouse.table("pairs")
    assert (collect_sorted_rows(reopened_table.read()), reopened_table.notes()) == (
        [(1, "a")],
        {"mark": 1},
    )


def test_append_rejects_schema_mismatch(warehouse, pairs):
    table = warehouse.table("pairs")
    table.create(pairs().schema)
    with pytest.raises(ValueError, match="columns"):
        table.append(pairs((1, "a")).drop("value"))
    assert table.read().isEmpty()


def test_upserts_apply_updates_and_deletes_and_trigger_compaction(
    spark, tmp_path, pairs
):
    table = StoredTable(spark, str(tmp_path), max_upserts=3)
    expected = {}
    for changes in (
        {1: "a", 2: "b", 3: None},
        {2: "c", 3: "d"},
        {1: None, 3: "e"},
        {1: "f", 2: None},
    ):
        table.upsert(
            pairs(*changes.items()).withColumn("gone", F.isnull("value")),
            ["key"],
            withdrawn="gone",
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(
            pair for pair in expected.items() if pair[1]
        )
    assert len(table.folders()) == 1


def test_small_upserts_are_compacted_without_rewriting_base_data(
    spark, tmp_path, pairs
):
    table = StoredTable(spark, str(tmp_path), max_upserts=3)
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    (base_dir,), expected = table.folders(), dict(collect_sorted_rows(table.read()))
    for changes in (
        {1: "a", 2: None},
        {1: "b", 3: None},
        {-1: "c"},
        {3: "d"},
        {1: None},
        {-1: "e", 4: "f"},
    ):
        table.upsert(
            pairs(*changes.items()).withColumn("gone", F.isnull("value")),
            ["key"],
            withdrawn="gone",
            mark=7,
        )
        expected |= changes
        assert table.folders()[0] == base_dir and len(table.folders()) <= 3
        assert collect_sorted_rows(table.read()) == sorted(
            pair for pair in expected.items() if pair[1]
        )
        assert table.notes() == {"mark": 7}


def test_deleted_key_can_be_reinserted(warehouse, pairs):
    table = warehouse.table("pairs")
    table.replace(pairs((1, "a")))
    table.upsert(
        pairs((1, "a")).withColumn("gone", F.lit(True)), ["key"], withdrawn="gone"
    )
    table.append(pairs((1, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_delete_rewrites_only_affected_folders(warehouse, pairs):
    table = warehouse.table("pairs")
    table.replace(pairs((1, "a"), (2, None)))
    table.append(pairs((3, "b"), (4, "c"), (5, None)))
    unaffected_dir, affected_dir = table.folders()
    table.publish(
        table.stage_without(
            lambda df: df.withColumn("gone", F.col("value") == "b"), "gone"
        )
    )
    assert unaffected_dir in table.folders() and affected_dir not in table.folders()
    assert collect_sorted_rows(table.read(), "key") == [(1,), (2,), (4,), (5,)]


def test_folder_is_superseded_only_when_unreferenced_by_table_and_quarantine(
    warehouse, pairs
):
    assert warehouse.superseded_folders() == []
    stage_split(warehouse, "pairs", pairs((1, None), (2, "faulty")), "value").publish()
    shared_dir = str(Path(warehouse.table("pairs").folders()[0]).parent)
    warehouse.table("pairs").compact()
    assert warehouse.superseded_folders() == []
    warehouse.quarantine("pairs").compact()
    assert warehouse.superseded_folders() == [shared_dir]


def test_clustered_files_are_sorted_balanced_and_overlap_only_at_boundaries(
    spark, warehouse
):
    lines_df = spark.range(24_000).selectExpr(
        "id", "if(id % 3 = 0, 500, pmod(xxhash64(id), 1000)) AS product_id"
    )
    table = warehouse.table("lines")
    table.replace(layout.cluster_by_layout(lines_df, layout.BY_PRODUCT, ["id"]))
    paths = sorted(Path(table.folders()[0]).glob("*.parquet"))
    ids_per_file = [pq.read_table(path)["product_id"].to_pylist() for path in paths]
    all_ids = [product_id for product_ids in ids_per_file for product_id in product_ids]
    assert len(all_ids) == 24_000 and all_ids == sorted(all_ids)
    assert max(map(len, ids_per_file)) < 2 * min(map(len, ids_per_file))
    assert sum(500 in product_ids for product_ids in ids_per_file) > 2
