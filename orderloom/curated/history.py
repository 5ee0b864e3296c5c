"""SCD Type 2 history of the order lines in the feed, with each version's validity period for auditing."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.curated.specs import LINE_KEY
from orderloom.functions.clock import epoch_micros, timestamp
from orderloom.operators.changes import WITHDRAWN, changed_rows
from orderloom.operators.joins import build_key_range_filter, matching
from orderloom.operators.ordered import with_previous, with_row_number
from orderloom.operators.ranking import latest_per_key
from orderloom.session import materialize
from orderloom.sources.warehouse import Warehouse

LINE_HISTORY = "line_history"
# Retain all entries: a no-op entry creates no version, but may do so once a late-arriving entry precedes it.
_ENTRY_TABLE = "line_history_entry"

_VALUE_COLUMNS = ["product_id", "quantity", "unit_price", "discount_rate", "promo_code"]


def merge_line_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge feed entries into the history. Batches in any order give the same result as a single full load.

    Only lines with new entries are recomputed, and only changed versions are written. Entries are marked as
    processed last, so an interrupted merge can be completed by rerunning it.
    """
    history = warehouse.table(LINE_HISTORY)
    entry_table = warehouse.table(_ENTRY_TABLE)
    incoming = (
        feed.dropna(subset=LINE_KEY)
        .select("entry_id", *LINE_KEY, *_VALUE_COLUMNS, "sent_at")
        .distinct()
    )
    if not entry_table.exists():
        staged = entry_table.stage(incoming)
        history.replace(build_line_versions(entry_table.preview(staged)))
    else:
        staged = entry_table.stage(
            incoming.join(
                entry_table.read().filter(build_key_range_filter(feed, "entry_id")),
                "entry_id",
                "left_anti",
            )
        )
        new_entries = entry_table.preview(staged)
        if new_entries.isEmpty():
            return
        range_filter = build_key_range_filter(new_entries, "order_id")
        entries, versions = (
            matching(table.read().filter(range_filter), new_entries, LINE_KEY)
            for table in (entry_table, history)
        )
        key = [*LINE_KEY, "version_number"]
        history.upsert(
            changed_rows(
                versions, build_line_versions(entries.unionByName(new_entries)), key
            ),
            key,
            WITHDRAWN,
        )
    entry_table.publish_more(staged)


def read_lines_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the version of each line that was valid at ``as_of``."""
    is_expired = (F.col("valid_to") <= timestamp(as_of)).eqNullSafe(True)
    return (
        warehouse.table(LINE_HISTORY)
        .read()
        .filter((F.col("valid_from") <= timestamp(as_of)) & ~is_expired)
    )


def build_line_versions(entries: DataFrame) -> DataFrame:
    """Build a numbered version for each entry that changes a line's values, valid until the next change.

    Entries with the same line key and ``sent_at`` are deduplicated by highest ``entry_id``. Comparisons are null-safe.
    """
    latest = latest_per_key(entries, [*LINE_KEY, "sent_at"], ["entry_id"])
    timestamped = materialize(latest.withColumn("time", epoch_micros("sent_at")))
    is_unchanged = F.struct(
        *[F.col("previous")[name] for name in _VALUE_COLUMNS]
    ).eqNullSafe(F.struct(*_VALUE_COLUMNS))
    changes = materialize(
        with_previous(timestamped, LINE_KEY, ["time"], "previous", _VALUE_COLUMNS)
        .filter(F.col("previous").isNull() | ~is_unchanged)
        .select(*timestamped.columns, (-F.col("time")).alias("countdown"))
    )
    changes_with_next = with_previous(
        changes, LINE_KEY, ["countdown"], "next", ["sent_at"]
    )
    return with_row_number(
        changes_with_next, LINE_KEY, ["time"], "version_number"
    ).select(
        *LINE_KEY,
        F.col("version_number").cast("int"),
        "entry_id",
        *_VALUE_COLUMNS,
        F.col("sent_at").alias("valid_from"),
        F.col("next.sent_at").alias("valid_to"),
    )
