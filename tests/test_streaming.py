"""Test that streaming results match batch results regardless of arrival order, restarts and failures."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.reports.queries import REPORT_TIME
from orderloom.sources.folders import Folder
from orderloom.sources.schemas import SOURCE_COLUMNS
from orderloom.streaming import duckdb_sql, feed, fulfilment, orders
from orderloom.streaming.runner import StreamRunner
from tests import books
from tests.books import NOON
from tests.compare import assert_matches_sql, collect_sorted_rows


def stored(name):
    return lambda streams: streams.warehouse.table(name).read()


# Job name -> (start function, streaming source tables, result reader, SQL for the expected rows).
JOBS = {
    "line_ingest": (
        feed.start_line_ingest,
        ["line_feed"],
        lambda streams: feed.read_ingest_verdicts(streams.warehouse),
        duckdb_sql.STREAM_LINE_INGEST,
    ),
    "line_upsert": (
        feed.start_line_upsert,
        ["line_feed"],
        stored(feed.LATEST_LINES_TABLE),
        duckdb_sql.STREAM_LINE_UPSERT,
    ),
    "exception_trend": (
        fulfilment.start_exception_trend,
        ["order_detail"],
        stored(fulfilment.EXCEPTION_TREND_TABLE),
        duckdb_sql.STREAM_EXCEPTION_TREND,
    ),
    "ready_orders": (
        fulfilment.start_ready_orders,
        ["order_header", "order_detail"],
        stored(fulfilment.READY_ORDERS_TABLE),
        duckdb_sql.STREAM_READY_ORDERS,
    ),
    "line_alerts": (
        fulfilment.start_line_alerts,
        ["order_header", "order_detail"],
        lambda streams: fulfilment.line_alerts(streams.warehouse),
        duckdb_sql.STREAM_ORDERS_WITHOUT_LINES,
    ),
    "customer_activity": (
        partial(orders.start_customer_activity, as_of=REPORT_TIME),
        ["order_header"],
        orders.conversion_state,
        duckdb_sql.STREAM_CONVERSION_GAP,
    ),
    "order_volume": (
        orders.start_rolling_order_volume,
        ["order_header"],
        stored(orders.ORDER_VOLUME_TABLE),
        duckdb_sql.STREAM_ROLLING_ORDER_VOLUME,
    ),
}


@pytest.fixture
def streams(tmp_path, warehouse):
    return StreamRunner(str(tmp_path / "source"), warehouse)


def write_source_files(streams, **tables):
    """Add one Parquet file to each of the given source tables."""
    for table, rows in tables.items():
        table_dir = Path(streams.source) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
        pq.write_table(books.to_arrow(table, rows), table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    streams, monkeypatch, job
):
    start_query, streaming_tables, read_result, expected_sql = JOBS[job]
    tables = books.make_edge_case_tables(seed=2)
    for rows in tables.values():
        random.Random(3).shuffle(rows)
    write_source_files(
        streams,
        **{
            table: tables[table]
            for table in SOURCE_COLUMNS
            if table not in streaming_tables
        },
    )

    def run_increment(index):
        write_source_files(
            streams, **{table: tables[table][index::3] for table in streaming_tables}
        )
        start_query(streams).awaitTermination()

    def fail_after_write(*args, create_text=Folder.create_text):
        create_text(*args)
        raise ConnectionError

    run_increment(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", fail_after_write)
        run_increment(1)
    run_increment(2)
    assert assert_matches_sql(read_result(streams), expected_sql, streams.source) > 0


def test_late_arrivals_add_and_remove_ready_orders(streams):
    def ingest_and_get_ready_orders(**tables):
        write_source_files(streams, **tables)
        fulfilment.start_ready_orders(streams).awaitTermination()
        return collect_sorted_rows(
            stored(fulfilment.READY_ORDERS_TABLE)(streams), "order_id"
        )

    assert (
        ingest_and_get_ready_orders(
            order_detail=[{}], order_header=[], product=[{}], customer_account=[{}]
        )
        == []
    )
    assert ingest_and_get_ready_orders(order_header=[{}]) == [(1,)]
    assert ingest_and_get_ready_orders(order_detail=[{"detail_id": 2}]) == []


def test_alert_fires_at_deadline_and_is_cleared_only_by_on_time_line(
    tmp_path, warehouse
):
    streams = StreamRunner(
        str(tmp_path / "source"), warehouse, poll_interval="100 milliseconds"
    )
    deadline = NOON + timedelta(hours=1)
    write_source_files(streams, order_header=[{}, {}], order_detail=[])
    query = fulfilment.start_line_alerts(streams)
    try:
        query.processAllAvailable()
        assert fulfilment.line_alerts(warehouse, due_by=NOON).isEmpty()
        assert fulfilment.line_alerts(warehouse, due_by=deadline).count() == 2
        after_deadline = deadline + timedelta(seconds=1)
        write_source_files(
            streams,
            order_detail=books.rows(
                "order_id recorded_at", (1, deadline), (2, after_deadline)
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(fulfilment.line_alerts(warehouse), "order_id") == [(2,)]


def test_with_partitions_inherits_config_without_modifying_parent_session(
    spark, streams, settings
):
    settings({"fs.example.endpoint": "set at run time"})
    stream_conf = streams.with_partitions(2).warehouse.spark.conf
    assert (
        stream_conf.get("spark.sql.shuffle.partitions"),
        stream_conf.get("fs.example.endpoint"),
    ) == ("2", "set at run time")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, streams):
    state = streams.state_by_id(streams.warehouse.table("numbers"), "id")
    state.append_once(spark.range(1), 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        state.append_once(spark.range(1), 0)


def test_micro_batch_reads_only_affected_state_blocks(spark, streams):
    state = streams.state_by_id(streams.warehouse.table("numbers"), "id")
    block_size = 2**streams.id_block_bits
    for batch_id in range(49):
        state.append_once(
            spark.range(batch_id * block_size, batch_id * block_size + 1, 1, 1),
            batch_id,
        )
    late_and_new_df = spark.range(
        7 * block_size + 1, 50 * block_size, 42 * block_size, 1
    )
    affected_state_df = state.read(state.append_once(late_and_new_df, 49))
    assert collect_sorted_rows(affected_state_df) == [
        (7 * block_size,),
        (7 * block_size + 1,),
        (49 * block_size + 1,),
    ]
    assert len(affected_state_df.inputFiles()) == 2


def test_customer_activity_cannot_be_resumed_with_another_report_time(streams):
    write_source_files(streams, order_header=[{}])
    orders.start_customer_activity(streams).awaitTermination()
    with pytest.raises(ValueError, match="as_of"):
        orders.start_customer_activity(streams, NOON)
