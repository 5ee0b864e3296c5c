"""File layouts: clustering for data skipping, and bucketing to avoid shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.session import get_shuffle_partitions
from orderloom.sources.order_book import OrderBook

# Clustering columns for common access patterns on the order and line tables.
BY_CUSTOMER = ("customer_id", "order_date")
BY_TERRITORY = ("territory_id",)
BY_PROMO = ("promo_code", "promo_rate")
BY_ORDER = ("order_id", "line_number")
BY_PRODUCT = ("product_id",)


def cluster_by_layout(
    df: DataFrame,
    cluster_cols: Sequence[str],
    key_cols: Sequence[str],
    num_files: int | None = None,
) -> DataFrame:
    """Range-partition and sort ``df`` so the ``cluster_cols`` ranges of output files overlap only at boundaries.

    Parquet column statistics then limit a lookup to a few files. The unique key ``key_cols`` is appended to the
    sort order so that a skewed value can span several normally sized files.
    """
    sort_cols = list(dict.fromkeys([*cluster_cols, *key_cols]))
    num_files = num_files or get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(*sort_cols)


def write_bucketed_order_tables(
    book: OrderBook, database: str, num_buckets: int
) -> OrderBook:
    """Copy order headers and lines to new catalog tables bucketed by ``order_id``, and return a book using them.

    Joins between the two tables and per-order aggregations then need no shuffle, which helps when many jobs read
    the same data. All lines of an order share a bucket, so avoid bucketing if ``order_id`` is heavily skewed.
    """
    book.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    table_names = ("order_header", "order_detail")
    for name in table_names:
        writer = (
            book.table(name)
            .repartition(num_buckets, "order_id")
            .write.format("parquet")
        )
        writer.bucketBy(num_buckets, "order_id").sortBy("order_id").saveAsTable(
            f"{database}.{name}"
        )
    bucketed_book = OrderBook.from_catalog(book.spark, database)
    return book.replacing(**{name: bucketed_book.table(name) for name in table_names})
