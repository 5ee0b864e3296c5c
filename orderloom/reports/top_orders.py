"""Top orders by total due, with customer names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import day_of
from orderloom.functions.customers import person_or_store_name
from orderloom.reports.customers import with_names
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook

_CANDIDATE_MULTIPLIER = 10


def top_orders(book: OrderBook, n: int = 10, breakdown: bool = True) -> DataFrame:
    """Return the top ``n`` orders with an existing account, sorted by descending total due.

    ``breakdown`` adds the subtotal, tax and freight columns.
    """
    # Try a small candidate set first: it avoids a shuffle and almost always contains enough orders
    # with an account. Otherwise, fall back to all orders.
    for candidates in (
        _get_top_n_orders(book.orders, n * _CANDIDATE_MULTIPLIER),
        book.orders,
    ):
        top_n = checkpoint(
            _get_top_n_orders(
                candidates.join(book.accounts.drop("territory_id"), "customer_id"), n
            )
        )
        if top_n.count() == n:
            break
    filtered_book = book.replacing(
        person=book.persons.join(top_n, "person_id", "left_semi"),
        retail_store=book.stores.join(top_n, "store_id", "left_semi"),
    )
    orders_with_names = with_names(filtered_book, top_n).select(
        "order_id",
        day_of("order_date").alias("order_date"),
        person_or_store_name().alias("customer_name"),
        *(("sub_total", "tax_amt", "freight") if breakdown else ()),
        "total_due",
    )
    return _get_top_n_orders(orders_with_names, n)


def _get_top_n_orders(orders: DataFrame, n: int) -> DataFrame:
    return orders.orderBy(F.desc("total_due"), "order_id").limit(n)
