"""Streaming jobs for the line feed: validated ingestion, and upserts of the latest version of each line."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.curated.feed import validate_entries
from orderloom.curated.overlay import resolve_source_parents
from orderloom.curated.specs import LINE_AMOUNT, LINE_KEY
from orderloom.operators.joins import build_key_range_filter
from orderloom.quality.quarantine import stage_split
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import StreamRunner

INGESTED_LINES_TABLE = "ingested_line"
LATEST_LINES_TABLE = "latest_fed_line"


def start_line_ingest(runner: StreamRunner) -> StreamingQuery:
    """Start a stream that stores each valid feed entry once and quarantines invalid entries with a verdict."""
    warehouse = runner.warehouse
    accepted_state = runner.state_by_id(
        warehouse.table(INGESTED_LINES_TABLE), "entry_id"
    )
    rejected_state = runner.state_by_id(
        warehouse.quarantine(INGESTED_LINES_TABLE), "entry_id"
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        book = runner.static_tables()
        book = book.replacing(
            order_header=book.orders.filter(
                build_key_range_filter(batch_df, "order_id")
            )
        )
        # Deduplicate against stored entries to handle both redelivered entries and replayed micro-batches.
        if states := [
            state for state in (accepted_state, rejected_state) if state.table.exists()
        ]:
            blocks = accepted_state.blocks_of(batch_df)
            stored_id_dfs = [state.read(blocks).select("entry_id") for state in states]
            existing_ids = reduce(DataFrame.union, stored_id_dfs).filter(
                build_key_range_filter(batch_df, "entry_id")
            )
            batch_df = batch_df.join(existing_ids, "entry_id", "left_anti")
        entries = validate_entries(batch_df, resolve_source_parents(book)).withColumns(
            {
                "verdict": _build_verdict_column(),
                "line_amount": F.when(
                    F.col("broken_rules").isNull(), F.expr(LINE_AMOUNT)
                ),
            }
        )
        split = stage_split(warehouse, INGESTED_LINES_TABLE, entries, "broken_rules")
        rejected_state.publish(split.staged_aside)
        accepted_state.publish(split.staged_kept)

    return runner.start(
        INGESTED_LINES_TABLE, runner.read("line_feed"), "append", write_batch
    )


def read_ingest_verdicts(warehouse: Warehouse) -> DataFrame:
    """Return the validation verdict for every entry processed so far, whether accepted or rejected."""
    columns = ["entry_id", "batch_id", *LINE_KEY, "verdict", "line_amount"]
    accepted = warehouse.table(INGESTED_LINES_TABLE).read()
    rejected = warehouse.quarantine(INGESTED_LINES_TABLE).read()
    return accepted.select(columns).union(rejected.select(columns))


def start_line_upsert(runner: StreamRunner) -> StreamingQuery:
    """Upsert the latest entry per line key by ``sent_at``, regardless of arrival order and without validation."""
    table = runner.warehouse.table(LATEST_LINES_TABLE)
    value_cols = [
        "entry_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_rate",
        "promo_code",
    ]
    latest = (
        runner.read("line_feed")
        .dropna(subset=LINE_KEY)
        .groupBy(LINE_KEY)
        .agg(
            F.max(F.struct("sent_at", *value_cols)).alias("latest"),
            F.min("sent_at").alias("created_at"),
        )
        .select(
            *LINE_KEY,
            *[f"latest.{column}" for column in value_cols],
            "created_at",
            F.col("latest.sent_at").alias("updated_at"),
        )
    )
    return runner.start(
        LATEST_LINES_TABLE,
        latest,
        "update",
        lambda batch_df, _: table.upsert(batch_df, LINE_KEY),
    )


def _build_verdict_column() -> Column:
    """Map ``broken_rules`` to one verdict, prioritizing nulls, then invalid values, then foreign key violations."""
    failed_rules = F.split("broken_rules", ",")
    return (
        F.when(F.col("broken_rules").isNull(), "accepted")
        .when(F.col("broken_rules").contains(":null"), "null_value")
        .when(
            F.size(F.array_except(failed_rules, F.lit(["FK_Order", "FK_Product"]))) > 0,
            "bad_value",
        )
        .when(F.array_contains(failed_rules, "FK_Order"), "order_absent")
        .otherwise("product_absent")
    )
