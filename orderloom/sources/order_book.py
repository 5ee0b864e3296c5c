"""Access to the source tables used by all jobs."""

from collections.abc import Callable
from functools import cache, cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import detect_hot_keys, build_key_range_filter, matching
from orderloom.session import materialize
from orderloom.sizing import rebind_to_session, get_sized_session
from orderloom.sources.folders import Folder
from orderloom.sources.schemas import SOURCE_COLUMNS, get_source_schema


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


def _table_property(name: str) -> property:
    return property(lambda book: book.table(name), doc=f"The ``{name}`` table.")


class OrderBook:
    """Orders, order lines and the tables they reference. Each table is loaded lazily on first access."""

    orders = _table_property("order_header")
    lines = _table_property("order_detail")
    feed = _table_property("line_feed")
    accounts = _table_property("customer_account")
    persons = _table_property("person")
    stores = _table_property("retail_store")
    addresses = _table_property("ship_address")
    products = _table_property("product")
    subcategories = _table_property("product_subcategory")
    offers = _table_property("special_offer")
    territories = _table_property("sales_territory")
    states = _table_property("state_province")

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        """Create an order book that resolves table names through ``load_table``."""
        self.spark = spark
        self.table = cache(load_table)

    @cached_property
    def hot_products(self) -> Column | None:
        """Hot ``product_id`` keys in the order lines, which need skew handling in joins."""
        return detect_hot_keys(self.lines, "product_id", self.products)

    @cached_property
    def hot_customers(self) -> Column | None:
        """Hot ``customer_id`` keys in the orders, which need skew handling in joins."""
        return detect_hot_keys(self.orders, "customer_id", self.accounts)

    @cached_property
    def hot_orders(self) -> Column | None:
        """Hot ``order_id`` keys, which have too many lines for a single task."""
        return detect_hot_keys(self.lines, "order_id", self.lines)

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> Self:
        """Read each table from ``<path>/<table>.parquet`` (a file or directory) with its declared schema."""
        folder = Folder(spark, path)

        def load_table(name: str) -> DataFrame:
            if not folder.has(f"{name}.parquet"):
                raise MissingTableError(
                    f"The source table {name} is missing from {path}."
                )
            return spark.read.schema(get_source_schema(name)).parquet(
                folder.path_of(f"{name}.parquet")
            )

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Read ``<database>.<table>`` from the session's catalog, casting columns to the declared types."""

        def load_table(name: str) -> DataFrame:
            if not spark.catalog.tableExists(f"{database}.{name}"):
                raise MissingTableError(
                    f"The source table {name} is missing from {database}."
                )
            columns = [
                F.col(column).cast(data_type)
                for column, data_type in SOURCE_COLUMNS[name].items()
            ]
            return spark.table(f"{database}.{name}").select(columns)

        return cls(spark, load_table)

    def require(self, *names: str) -> None:
        """Fail fast if any of the named tables is missing."""
        for name in names:
            self.table(name)

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden, keyed by source table name."""
        return type(self)(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def sized(self) -> Self:
        """Return this order book bound to a session sized for its order and line counts."""
        session = get_sized_session(
            self.spark, max(self.orders.count(), self.lines.count())
        )
        return (
            self
            if session is self.spark
            else type(self)(
                session, lambda name: rebind_to_session(self.table(name), session)
            )
        )

    def narrowed(self, condition: Column, reused: bool = False) -> Self:
        """Return a copy filtered to the orders matching ``condition`` and their lines.

        Set ``reused`` to materialize the filtered lines in the shared directory and avoid repeated scans.
        """
        range_filter = build_key_range_filter(self.orders.filter(condition), "order_id")
        orders = self.orders.filter(range_filter & condition)
        lines = (
            self.lines.filter(range_filter)
            .join(orders, "order_id", "left_semi")
            .select(self.lines.columns)
        )
        return self.replacing(
            order_header=orders, order_detail=materialize(lines) if reused else lines
        )

    def with_own_accounts(self) -> Self:
        """Return a copy with only the accounts its orders reference. Worth the extra lookup when there are few."""
        return self.replacing(
            customer_account=matching(self.accounts, self.orders, ["customer_id"])
        )
