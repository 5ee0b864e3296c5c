"""Order reports, curated sales tables and data-quality jobs on Apache Spark."""

from orderloom.session import build_session
from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse

__all__ = ["OrderBook", "Warehouse", "build_session"]
