"""Lightweight pre-load checks on the large tables, with little or no shuffling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sketching import coalesce_for_sketching
from orderloom.sources.order_book import OrderBook

# The key columns of the three large tables.
KEY_COLUMNS = {
    "order_header": ("order_id", "customer_id", "territory_id", "ship_to_address_id"),
    "order_detail": ("detail_id", "order_id", "product_id", "special_offer_id"),
    "line_feed": ("entry_id", "batch_id", "order_id", "product_id"),
}

# A HyperLogLog sketch of 2**15 registers has a standard error of about 0.6%.
_SKETCH_BITS = 15


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name")) for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("table_name") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).agg(*counts)


def key_profile(
    book: OrderBook, key_columns: Mapping[str, Sequence[str]] = KEY_COLUMNS
) -> DataFrame:
    """Compute row count, null count, min, max and approximate distinct count per key column, in one scan per table."""
    profiles = [
        coalesce_for_sketching(book.table(table).select(*columns))
        .agg(
            F.array(*[_profile_column(column) for column in columns]).alias("profiles")
        )
        .select(F.lit(table).alias("table_name"), F.inline("profiles"))
        for table, columns in key_columns.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def orphan_screen(book: OrderBook) -> DataFrame:
    """Find order ids that have lines but no header, with the count and total amount of those lines.

    Each table is scanned once. Before the shuffle, lines are pre-aggregated to one row per order, and headers
    to one 64-bit bitmap per block of 64 ids. Unlike a Bloom filter, the bitmaps are exact and are never collected
    on a single node.
    """
    block = F.shiftright("order_id", 6).alias("block")
    bit_mask = F.expr("shiftleft(1L, CAST(order_id & 63 AS INT))")
    line_totals = book.lines.groupBy("order_id").agg(
        F.count("*").alias("orphan_lines"), F.sum("line_total").alias("lines_total")
    )
    bitmaps = book.orders.groupBy(block).agg(F.bit_or(bit_mask).alias("known"))
    is_missing = bit_mask.bitwiseAND(F.coalesce("known", F.lit(0))) == 0
    return (
        line_totals.select("*", block)
        .join(bitmaps, "block", "left")
        .filter(is_missing)
        .select(line_totals.columns)
    )


def _profile_column(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.col(column).isNull()).alias("null_count"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
        F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS)).alias(
            "distinct_values"
        ),
    )
