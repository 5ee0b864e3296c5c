"""Ingest the feed of new and corrected lines into the curated line table.

Feed rows that share an ``entry_id`` are redeliveries of the same entry and are exact duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.curated.specs import LINE_AMOUNT, LINE_KEY, SALES_ORDER_LINE
from orderloom.functions.clock import resolve_load_time, timestamp
from orderloom.functions.money import total
from orderloom.operators.claims import grant_in_order
from orderloom.operators.joins import (
    join_aggregate,
    matching,
    build_key_prefilter,
    with_presence,
)
from orderloom.operators.ranking import latest_per_key
from orderloom.quality.governed import GovernedTable
from orderloom.quality.rules import TableSpec
from orderloom.quality.violations import ParentLookup, with_broken_rules
from orderloom.session import materialize
from orderloom.sources.tables import StoredTable

_LINE_VALUE_COLUMNS = ["product_id", "quantity", "unit_price", "discount_rate"]
_FEED_COLUMNS = [*LINE_KEY, *_LINE_VALUE_COLUMNS, "promo_code"]


def validate_entries(
    feed: DataFrame, parents: ParentLookup, spec: TableSpec = SALES_ORDER_LINE
) -> DataFrame:
    """Deduplicate the feed and validate it against all line table rules, adding ``broken_rules`` (null if valid)."""
    metadata_columns = [column for column in feed.columns if column not in spec.columns]
    validated = with_broken_rules(
        spec.complete(feed.distinct(), extras=metadata_columns),
        spec.rules,
        parents,
        spec.fields,
    )
    return validated.select(*feed.columns, "broken_rules")


def append_batches(
    lines: GovernedTable, feed: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Append each feed batch atomically and return the outcome per batch.

    The result is equivalent to processing the batches sequentially by id. A batch is ``invalid`` if any entry
    fails validation, and ``duplicate_key`` if a key repeats within it or already exists in the table or an
    earlier accepted batch. However, all batches are validated together and appended in a single write.
    """
    entries = materialize(validate_entries(feed, lines.parents, lines.spec))
    existing_keys = (
        matching(lines.read(), entries, LINE_KEY).select(LINE_KEY).distinct()
    )
    is_valid = F.col("broken_rules").isNull()
    key_stats = entries.groupBy("batch_id", *LINE_KEY).agg(
        F.count("*").alias("entries"),
        F.bool_and(is_valid).alias("sound"),
        total(F.expr(LINE_AMOUNT), is_valid).alias("amount"),
    )
    batches = materialize(
        join_aggregate(
            key_stats, existing_keys.withColumn("stored", F.lit(True)), LINE_KEY, "left"
        )
        .groupBy("batch_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.bool_and("sound").alias("sound"),
            F.bool_or(F.col("stored").isNotNull() | (F.col("entries") > 1)).alias(
                "repeats_a_key"
            ),
            F.sum("amount").alias("amount"),
        )
    )
    candidate_batches = batches.filter(F.col("sound") & ~F.col("repeats_a_key"))
    accepted_batches = grant_in_order(
        entries.join(candidate_batches, "batch_id", "left_semi"), "batch_id", LINE_KEY
    )

    new_lines = entries.join(accepted_batches, "batch_id", "left_semi").select(
        _FEED_COLUMNS
    )
    lines.stored.append(lines.spec.conform(lines.spec.complete(new_lines, loaded_at)))

    outcome = (
        F.when(F.col("accepted"), "accepted")
        .when(F.col("sound"), "duplicate_key")
        .otherwise("invalid")
    )
    return with_presence(batches, accepted_batches, "accepted").select(
        "batch_id",
        "entries",
        outcome.alias("outcome"),
        F.when(F.col("accepted"), F.col("amount")).otherwise(0).alias("amount_added"),
    )


def merge_entries(
    lines: GovernedTable,
    quarantine: StoredTable,
    feed: DataFrame,
    merged_at: datetime | None = None,
) -> DataFrame:
    """Upsert the latest valid entry for each key and quarantine invalid entries.

    Only changed lines are written. Returns their keys and ``merge_action``: ``inserted`` for a new key and
    ``updated`` for a changed product, quantity, price or rate. Repeating a merge therefore returns no rows.
    An entry with a null promo code preserves the existing code.
    """
    changes = prepare_line_upserts(
        lines, quarantine, feed, resolve_load_time(merged_at)
    )
    lines.stored.upsert(changes.drop("merge_action"), LINE_KEY)
    return changes.select(*LINE_KEY, "merge_action")


def prepare_line_upserts(
    lines: GovernedTable, quarantine: StoredTable, feed: DataFrame, merged_at: datetime
) -> DataFrame:
    """Quarantine invalid entries and return the lines :func:`merge_entries` would upsert, with ``merge_action``."""
    entries = materialize(validate_entries(feed, lines.parents, lines.spec))
    invalid_entries = entries.filter(F.col("broken_rules").isNotNull())
    quarantine.upsert(invalid_entries, ["entry_id"])

    latest_entries = latest_per_key(
        entries.filter(F.col("broken_rules").isNull()),
        LINE_KEY,
        ["sent_at", "entry_id"],
    )
    existing_lines = matching(
        lines.stored.read(build_key_prefilter(entries, "order_id")), entries, LINE_KEY
    ).select(
        *LINE_KEY,
        "created_at",
        F.col("promo_code").alias("stored_code"),
        F.struct(*_LINE_VALUE_COLUMNS).alias("stored"),
    )
    changes = (
        lines.spec.conform(latest_entries.select(_FEED_COLUMNS))
        .join(existing_lines, LINE_KEY, "left")
        .filter(~F.col("stored").eqNullSafe(F.struct(*_LINE_VALUE_COLUMNS)))
        .select(
            *LINE_KEY,
            *_LINE_VALUE_COLUMNS,
            F.coalesce("promo_code", "stored_code").alias("promo_code"),
            F.coalesce("created_at", timestamp(merged_at)).alias("created_at"),
            F.greatest("created_at", timestamp(merged_at)).alias("updated_at"),
            F.when(F.col("stored").isNull(), "inserted")
            .otherwise("updated")
            .alias("merge_action"),
        )
    )
    return materialize(
        lines.spec.conform(lines.spec.complete(changes, extras=["merge_action"]))
    )
